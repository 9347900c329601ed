import numpy as np

from tidyspark.llm.bitmap import Bitmap, bits_for


def test_holds_all_hashes_and_few_others(spark):
    values = np.random.default_rng(2).integers(-(2**63), 2**63, 30_000)
    inside, outside = np.append(values[:5000], [0, -1, 2**63 - 1, -(2**63)]), values[5000:]
    halves = [spark.createDataFrame([(int(v),) for v in part], "hash long") for part in (inside[::2], inside[1::2])]
    bitmap = Bitmap(bits_for(len(inside))).with_all(halves[0]).with_all(halves[1])
    assert bitmap.has(inside.view(np.uint64)).all()
    assert bitmap.has(outside.view(np.uint64)).mean() < 0.1
    assert not Bitmap(1 << 16).with_all(halves[0].limit(0)).has(inside.view(np.uint64)).any()

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tidyspark.llm import simhash
from tidyspark.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    return value - 2**64 if value >> 63 else value


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {n: root(n) for n in nodes}


def test_fingerprints_of_odd_texts():
    texts = ["", " \t\n", "one", "Two words", "É É É é", "a b c d e f g", "x y z\x1cw q", "word " * 70000 + "END"]
    assert [simhash.text_fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_ignores_any_few_bits(radius):
    masks = simhash.covering_masks(radius)
    random.seed(radius)
    for _ in range(3000):
        bits = random.sample(range(64), radius)
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize("crowded", [1, 5, 10**6])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowded):
    """A chain, a dense crowd around one value and unrelated values, with few and with many in a bucket."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random.seed(7)
    signed = lambda x: x - 2**64 if x >> 63 else x
    centre = random.getrandbits(64)
    values = {random.getrandbits(64) for _ in range(60)} | {centre ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(60)}
    chain = random.getrandbits(64)
    for i in range(0, 40, 2):
        chain ^= 3 << i
        values.add(chain)
    values |= {v ^ (1 << 63) ^ 1 for v in random.sample(sorted(values), 20)} | {0, 2**64 - 1}
    values = sorted(signed(v) for v in values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.near_pairs(df)).collect()}
    wanted = plain_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {v: got.get(v, v) for v in values} == wanted


def test_documents(spark):
    texts = ["same text here now", "SAME text here  now", None, "", "other words in this one", "same text here now"]
    df = spark.createDataFrame([(i + 10, t, i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
    assert rows == {i + 10: (plain_fingerprint(t), {1: 10, 5: 10, 3: 12}.get(i, i + 10)) for i, t in enumerate(texts)}
    assert simhash.near_duplicate_groups(df.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100)] + [(i + 1, i) for i in range(100)] + [(3, 3)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 1299)]
    rows = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {n: 0 for n in range(101)} | {n: 1000 for n in [*range(1000, 1300), 5000]}
    assert len(rows) == 402

import numpy as np
import pytest

from tidyspark.llm import neighbours


def plain_nearest(rows, queries, count):
    found = {}
    for q in queries:
        own = np.array(rows[q], float)
        scored = sorted((-float(np.dot(own, np.array(v, float))), i) for i, v in rows.items() if i != q)
        found[q] = [i for _, i in scored[:count]]
    return found


@pytest.mark.parametrize("region", [neighbours.REGION, 300])
def test_recall_with_copies_and_odd_vectors(spark, monkeypatch, region):
    monkeypatch.setattr(neighbours, "REGION", region)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    rows = {i: (centres[i % 8] + 0.5 * rng.normal(size=12)).astype(np.float32).tolist() for i in range(1200)}
    rows |= {i: rows[7] for i in range(2000, 2400)}
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12)]
    df = spark.createDataFrame([*rows.items(), *odd], "id long, vector array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("id % 40 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.id)
    wanted = plain_nearest(rows, [i for i in rows if i % 40 == 0], 10)
    assert got.keys() == wanted.keys() and all(len(g) == 10 for g in got.values())
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 10 for q in wanted]) >= 0.9


def test_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 2.0])], "id long, vector array<double>")
    rows = [tuple(r) for r in neighbours.nearest_neighbours(df, df, 5).orderBy("query_id", "rank").collect()]
    assert rows == [(1, 1, 2, 1.0), (1, 2, 3, 0.5), (2, 1, 1, 1.0), (2, 2, 3, 0.5), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(0), df, 5).count() == 0


def test_links_lead_into_further_regions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REGION", 40)
    monkeypatch.setattr(neighbours, "VISITS", 2)
    rng = np.random.default_rng(6)
    rows = {i: rng.normal(size=16).astype(np.float32).tolist() for i in range(3000)}
    df = spark.createDataFrame([*rows.items()], "id long, vector array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("id % 40 = 0"), 10).collect():
        got.setdefault(r.query_id, []).append(r.id)
    wanted = plain_nearest(rows, [i for i in rows if i % 40 == 0], 10)
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 10 for q in wanted]) >= 0.9

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidyspark.llm import sharding


def best_capacity(sizes, shards):
    """Smallest capacity found by trying a greedy walk over single groups for every value."""

    def fits(capacity):
        used, room = 0, 0
        for size in sizes:
            if size > capacity:
                return False
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used <= shards

    low, high = 0, sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


@pytest.mark.parametrize("kind", ["even", "close keys", "one huge group", "few groups"])
def test_largest_shard_is_as_small_as_possible(spark, kind):
    random.seed(kind)
    keys = {"even": lambda: random.randrange(-(2**63), 2**63), "few groups": lambda: random.choice([-5, 7, 9])}.get(kind, lambda: random.randrange(-3000, 3000))
    rows = [(keys(), random.randrange(1, 500)) for _ in range(2000)]
    if kind == "one huge group":
        rows += [(17, 100)] * 3000
    df = spark.createDataFrame(rows, "group_key long, size long")
    starts = sharding.shard_starts(df, 7)
    totals = Counter()
    for key, size in rows:
        totals[key] += size
    loads = defaultdict(int)
    for key, size in totals.items():
        loads[sum(key >= s for s in starts)] += size
    assert len(starts) < 7
    assert max(loads.values()) == best_capacity([totals[k] for k in sorted(totals)], 7)


def test_slots_have_no_gaps(spark):
    df = spark.range(20000).withColumn("shard", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5).cast("int"))
    rows = sharding.with_slots(df, "shard", "id", 20000).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 20000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    df = spark.createDataFrame([], "group_key long, size long")
    assert sharding.shard_starts(df, 4) == []
    assert sharding.with_slots(df.withColumn("shard", F.lit(0)), "shard", "group_key", 0).count() == 0


def test_groups_around_a_large_one_are_shared_out_evenly(spark):
    for place in (0, 300, 999):
        sizes = [1000 if i == place else 2 for i in range(1000)]
        groups = spark.createDataFrame([((i - 500) << 50, n) for i, n in enumerate(sizes)], "group_key long, size long")
        starts = sharding.shard_starts(groups, 16)
        totals = sorted(r["sum(size)"] for r in groups.withColumn("shard", sharding.shard_of(groups["group_key"], starts)).groupBy("shard").sum("size").collect())
        assert len(totals) == 16 and totals[-1] == 1000 and totals[0] >= 100 and totals[-2] <= 170

"""Contiguous shards of nearly equal size that never split a group.

Groups lie in the order of their key. The best contiguous partition has the smallest possible
largest shard. Whether a capacity is feasible shows in one greedy walk that fills each shard as far
as it goes, so the smallest feasible capacity is found by binary search, and the shards are cut
there.

The walk runs on totals of key ranges, not on groups: 65,536 ranges at first. Only ranges in which
a cut may fall are divided further, until such a range is a single group. So the result is exact,
while the session's driver holds a bounded number of totals, however many groups there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 64
FIRST_BITS = 16
MORE_BITS = 8
ROWS_PER_CELL = 4096
MAX_CELLS = 65536


class Range(NamedTuple):
    """Total size of the groups whose keys lie in [first, last]; one group if both are equal."""

    first: int
    last: int
    size: int


class Walk:
    """Greedy filling of shards over sorted ranges, in bytes from the start."""

    def __init__(self, ranges: list[Range], shards: int):
        self.ranges, self.shards = ranges, shards
        self.ends = list(accumulate(r.size for r in ranges))
        self.total = self.ends[-1] if ranges else 0

    def ends_of_shards(self, capacity: int, whole: bool) -> list[int]:
        """Where each shard ends. Ranges of several groups stay whole, or may be cut at any byte."""
        at, found = 0, []
        for _ in range(self.shards):
            at += capacity
            i = bisect_right(self.ends, at)
            if i == len(self.ranges):
                at = self.total
            elif whole or self.ranges[i].first == self.ranges[i].last:
                at = self.ends[i] - self.ranges[i].size
            found.append(at)
        return found

    def smallest_capacity(self, whole: bool) -> int:
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.ends_of_shards(middle, whole)[-1] < self.total:
                low = middle + 1
            else:
                high = middle
        return low

    def undecided(self) -> set[int]:
        """Ranges of several groups in which a shard of the best partition may end."""
        low, high = self.smallest_capacity(False), self.smallest_capacity(True)
        earliest, latest = self.ends_of_shards(low, True), self.ends_of_shards(high, False)
        found = set()
        for a, b in zip([0, *earliest], [0, *latest]):
            for i in range(bisect_right(self.ends, a + low), min(bisect_right(self.ends, b + high) + 1, len(self.ranges))):
                if self.ranges[i].first != self.ranges[i].last:
                    found.add(i)
        return found


def _totals(groups: DataFrame, key: str, size: str, bits: int) -> list[Range]:
    cell = F.shiftright(F.col(key), KEY_BITS - bits)
    rows = groups.groupBy(cell.alias("cell")).agg(F.min(key).alias("first"), F.max(key).alias("last"), F.sum(size).alias("size")).collect()
    return [Range(r["first"], r["last"], r["size"]) for r in rows]


def shard_starts(groups: DataFrame, shards: int, key: str = "group_key", size: str = "size") -> list[int]:
    """Keys at which shards 1, 2, ... begin; fewer than ``shards - 1`` if fewer shards suffice.

    ``groups`` has a non-null long ``key`` and a positive long ``size``; rows of equal key form one
    group. Returns [] for an empty table. The largest shard is as small as the groups allow; where one
    group sets its size, so are those before and behind it.
    """
    bits = FIRST_BITS
    ranges = sorted(_totals(groups, key, size, bits))
    while undecided := Walk(ranges, shards).undecided():
        # The bounds only close in, so every undecided range has the present number of bits.
        cells = sorted({ranges[i].first >> (KEY_BITS - bits) for i in undecided})
        inside = groups.where(F.shiftright(F.col(key), KEY_BITS - bits).isin(cells))
        bits = min(KEY_BITS, bits + MORE_BITS)
        ranges = sorted([r for i, r in enumerate(ranges) if i not in undecided] + _totals(inside, key, size, bits))
    walk = Walk(ranges, shards)
    capacity = walk.smallest_capacity(True)
    ends = walk.ends_of_shards(capacity, True)
    for r, end in zip(ranges, walk.ends):
        if shards > 1 and r.first == r.last and r.size == capacity:
            # This group alone sets the capacity and fills a shard. The others are shared out evenly before and behind it.
            before, behind = end - r.size, walk.total - end
            needed = ends.index(before) + 1 if before else 0
            most = shards - 1 - (ends.index(walk.total) - needed if behind else 0)
            fullest = lambda n: max(before / n if before else 0, behind / (shards - 1 - n) if behind else 0)
            left = min(range(needed, most + 1), key=fullest)
            starts = [*shard_starts(groups.where(F.col(key) < r.first), left, key, size), r.first] if before else []
            return starts + ([r.first + 1, *shard_starts(groups.where(F.col(key) > r.first), shards - 1 - left, key, size)] if behind else [])
    starts = {end - r.size: r.first for r, end in zip(ranges, walk.ends)}
    return [starts[at] for at in dict.fromkeys(ends) if at in starts]


def shard_of(key: Column, starts: list[int]) -> Column:
    """The shard of a group: the number of shards that begin at or before its key."""
    return sum((F.when(key >= F.lit(start), 1).otherwise(0) for start in starts), F.lit(0)).cast("int")


def with_slots(rows: DataFrame, shard: str, order: str, n_rows: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Rows are spread over small cells by a hash of ``order`` and numbered there, after the rows of
    the cells before; so no task orders a whole shard. ``n_rows`` only sets the number of cells.
    """
    cells = max(1, min(MAX_CELLS, n_rows // ROWS_PER_CELL))
    celled = rows.withColumn("cell", F.pmod(F.xxhash64(order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(shard).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = celled.groupBy(shard, "cell").count().select(shard, "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(shard, "cell").orderBy(order))
    return celled.withColumn("inside", inside).join(offsets, [shard, "cell"]).withColumn("slot", F.col("before") + F.col("inside") - 1).drop("cell", "inside", "before")

"""Finds what conversations have in common at their beginning: a trie of their turns, with subtree totals.

A node stands for a sequence of first turns. Its totals over all nodes below it come from parallel
tree contraction, which takes few rounds of joins however deep or lopsided the trie is. Each round
rakes the leaves, adding them to their parents, and compresses the chains of nodes with one child:
links jump over links, so that a chain halves with every join. What was contracted is then expanded
again in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.storage import stored

#: Turns of a conversation, or numbers of conversations, that one task puts in order together.
RANGE_BITS = 12
_PARTITION_BITS = 33
TOTALS = ("n_leaves", "saved_tokens")


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``position`` from 0 without gaps, ``role`` and ``text`` of every turn.

    Turns are ordered by ``turn``, NULL first, then by role and text; repeated rows stay. NULL roles
    and texts become empty. Rows without a conversation id belong to none and are left out. A long
    conversation is ordered by several tasks, each of which counts its own share.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), *[F.coalesce(c, F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()).drop("turn", "copy"), "ordered-turns")
    rows = rows.withColumn("task", F.shiftright("place", _PARTITION_BITS))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = rows.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("turns"))
    shares = shares.select("conv_id", "task", (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(shares, ["conv_id", "task"]).select("conv_id", (F.col("place") + F.col("shift")).alias("position"), "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """``turns`` with 128-bit hashes of all turns up to each one (``a``, ``b``) and up to the one before.

    The hash of a beginning is the exclusive or of its turns' hashes, each taken with its position.
    So ranges of a long conversation are hashed apart and joined by their totals.
    """
    own = {"own_a": F.xxhash64("position", "role", "text"), "own_b": F.xxhash64("text", "position", "role")}
    turns = stored(turns.select("conv_id", "position", F.length("text").alias("chars"), *[h.alias(n) for n, h in own.items()], F.shiftright("position", RANGE_BITS).alias("range")), "turn-hashes")
    ranges = turns.groupBy("conv_id", "range").agg(F.bit_xor("own_a").alias("all_a"), F.bit_xor("own_b").alias("all_b"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    ranges = ranges.select("conv_id", "range", *[F.coalesce(F.bit_xor(f"all_{h}").over(earlier), zero).alias(f"before_{h}") for h in "ab"])
    so_far = Window.partitionBy("conv_id", "range").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = turns.select("*", *[F.bit_xor(f"own_{h}").over(so_far).alias(f"inside_{h}") for h in "ab"]).join(ranges, ["conv_id", "range"])
    hashes = {h: F.col(f"inside_{h}").bitwiseXOR(F.col(f"before_{h}")) for h in "ab"}
    return inside.select("conv_id", (F.col("position") + 1).alias("depth"), "chars", *[x.alias(h) for h, x in hashes.items()], *[x.bitwiseXOR(F.col(f"own_{h}")).alias(f"parent_{h}") for h, x in hashes.items()])


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the hash of its ``conv_id`` values, ascending and joined by commas.

    The ids are put in order range by range; then one task reads the joined ranges of a node one after
    the other, and holds a single one.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        finished = lambda nodes, found: pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.string())], ["node", "ends_sha256"])
        for batch in batches:
            nodes, found = [], []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == last:
                    state.update(b",")
                else:
                    if last is not None:
                        nodes.append(last), found.append(state.hexdigest())
                    last, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield finished(nodes, found)
        if last is not None:
            yield finished([last], [state.hexdigest()])

    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(digest, "node long, ends_sha256 string")


def _plus(*columns: str) -> list[Column]:
    """For each total, the sum of its columns ``<name>_<total>``; missing ones count as 0."""
    return [sum((F.coalesce(F.col(f"{c}_{t}"), F.lit(0)) for c in columns[1:]), F.coalesce(F.col(f"{columns[0]}_{t}"), F.lit(0))) for t in TOTALS]


def _named(columns: list[Column], prefix: str) -> list[Column]:
    return [c.alias(f"{prefix}_{t}") for c, t in zip(columns, TOTALS)]


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node`` and the sum of each of ``TOTALS`` over its subtree, itself included.

    ``nodes`` has a unique long ``node``, its ``parent`` (NULL for roots) and its own values. While a
    tree is contracted, ``own`` holds what a node has gathered and ``link`` what its links have.
    """
    alive = nodes.select("node", "parent", *_named([F.col(t).cast("long") for t in TOTALS], "own"), *_named([F.lit(0).cast("long") for _ in TOTALS], "link"))
    alive = stored(alive, "alive")
    raked, compressed = [], []
    while True:
        children = alive.where("parent is not null").groupBy(F.col("parent").alias("node"))
        has_children = children.agg(F.lit(True).alias("inner"))
        alive = stored(alive.join(has_children, "node", "left"), "alive")
        leaves = alive.where("inner is null")
        raked.append(leaves.select("node", *_named(_plus("own"), "all")))
        gathered = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*_named([F.sum(c) for c in _plus("own", "link")], "new"))
        inner = alive.where("inner").drop("inner")
        only = inner.where("parent is not null").groupBy(F.col("parent").alias("node")).agg((F.count("*") == 1).alias("only"))
        inner = inner.join(gathered, "node", "left").join(only, "node", "left")
        chained = F.coalesce(F.col("only") & F.col("parent").isNotNull(), F.lit(False))
        alive = stored(inner.select("node", "parent", *_named(_plus("own", "new"), "own"), *_named(_plus("link"), "link"), chained.alias("chained"), F.col("node").alias("top")), "alive")
        if alive.isEmpty():
            break
        while True:
            over = alive.where("chained").select(F.col("node").alias("parent"), F.col("parent").alias("next"), F.col("top").alias("next_top"), *_named(_plus("own", "link"), "over"))
            jumped = alive.join(over, "parent", "left")
            jumped = stored(jumped.select("node", F.coalesce("next", "parent").alias("parent"), *_named(_plus("own"), "own"), *_named(_plus("link", "over"), "link"), "chained", F.coalesce("next_top", "top").alias("top"), F.col("next").isNotNull().alias("moved")), "alive")
            alive = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        compressed.append(alive)
        alive = alive.where("not chained").drop("chained", "top")
    totals = raked.pop()
    for chains in reversed(compressed):
        totals = stored(totals.union(raked.pop()), "totals")
        # A whole chain hands the same sum to the node above it, so the lowest node's total gives those of all others.
        handed = chains.where("not chained").join(totals, "node").select("top", *_named(_plus("all", "link"), "sum"))
        above = chains.where("chained").join(handed, "top").select("node", *[(F.col(f"sum_{t}") - F.col(f"link_{t}")).alias(f"all_{t}") for t in TOTALS])
        totals = totals.union(above)
    return stored(totals.select("node", *[F.col(f"all_{t}").alias(t) for t in TOTALS]), "totals")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of any conversation, the empty one included.

    ``turns`` has ``conv_id``, ``position`` (from 0, without gaps), ``role`` and ``text``, none NULL, as
    ``numbered_turns`` gives them; ``conversations`` has the ``conv_id`` of all, also of those without turns.

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``, its number of
    turns. ``n_convs`` counts these conversations, ``n_children`` the nodes one turn longer and ``n_leaves``
    the nodes below (or itself) without children. ``saved_tokens`` sums, over the subtree, the characters of
    a node's last text for every conversation but one: what sharing saves. ``ends_sha256`` hashes the ids of
    the conversations that end here. No conversations give no rows.
    """
    beginnings = stored(_beginnings(turns), "beginnings")
    everyone = stored(conversations.select("conv_id").where("conv_id is not null").distinct(), "conversations")
    key = ["depth", "a", "b"]
    nodes = beginnings.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"))
    zero = F.lit(0).cast("long")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*[zero.alias(k) for k in key], "conv_id", "n_convs", F.lit(0).alias("chars"), zero.alias("parent_a"), zero.alias("parent_b"))
    nodes = stored(nodes.union(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, ["depth", "parent_a", "parent_b"], "left"), "linked-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie")

    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{k}", zero).alias(k) for k in key])
    digests = _id_digests(ends.join(nodes.select(*key, "node"), key).select("node", "conv_id"))
    found = nodes.join(subtree_totals(own), "node").join(digests, "node", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

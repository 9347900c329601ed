"""Approximate nearest neighbours by largest inner product, over a graph built with NN-descent.

Every vector starts with neighbours from its surroundings. Then each round joins the graph with the
vectors, so that all neighbours of a node meet and may become neighbours of each other. A query walks
the finished graph greedily: it looks at the neighbours of the nearest vectors found so far, until
all vectors of its beam have been looked at.

The graph is searched in regions of bounded size, each in the memory of one task. A query first enters
the regions around the centres nearest to it and the region of its own vector, if that is indexed.
Then it follows the links of the nearest vectors found so far into further regions, until they lead
to no new one.

Equal vectors are one node, so a large group of copies cannot cut itself off from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.storage import stored

#: Neighbours kept for each node, how many of them (and of its reverse neighbours) meet in a round, and how many each takes along.
DEGREE = 32
MEETING = 10
TAKEN = 8
ROUNDS = 2
#: Vectors known to all tasks, around which the first neighbours are sought.
PIVOTS = 4096
HOMES = 8
CELL = 512
#: Nodes whose neighbours are merged in one task step.
BLOCK = 4096
#: Nodes of a region, regions that a query enters first, and queries that walk a region together.
REGION = 1 << 16
VISITS = 8
PARTY = 1024
BEAM = 256
STEP = 128


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL or zero, and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(vector: Column, length: float | None = None) -> Column:
    """Vectors as bytes of 32-bit floats with one more component.

    For indexed vectors it fills their norm up to ``length``, the largest one. Then nearness on the
    sphere and inner products agree. For queries it is 0.
    """

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        rows = np.stack(vectors.to_list()).astype(np.float64) if len(vectors) else np.zeros((0, 1))
        last = np.zeros(len(rows)) if length is None else np.sqrt(np.maximum(0, length**2 - (rows**2).sum(axis=1)))
        return pd.Series([row.tobytes() for row in np.column_stack([rows, last]).astype(np.float32)], dtype=object)

    return pack(vector)


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float32).reshape(len(packed), -1)


def _nearest_pivots(packed: Column, pivots: pd.DataFrame, count: int) -> Column:
    """Ids of the ``count`` nearest pivots."""
    nodes, matrix = pivots["id"].to_numpy(), _matrix(pivots["vector"])

    @F.pandas_udf("array<long>")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(vectors), BLOCK):
            scores = _matrix(vectors.iloc[at : at + BLOCK]) @ matrix.T
            found += list(nodes[np.argsort(-scores, axis=1, kind="stable")[:, :count]])
        return pd.Series(found, dtype=object)

    return nearest(packed)


def _sparse_top(ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, keep: int) -> pd.DataFrame:
    """The best ``keep`` distinct nodes of each id, best first."""
    order = np.lexsort((-scores, nodes, ids))
    ids, nodes, scores = ids[order], nodes[order], scores[order]
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (nodes[1:] != nodes[:-1]))
    ids, nodes, scores = ids[fresh], nodes[fresh], scores[fresh]
    order = np.lexsort((nodes, -scores, ids))
    ids, nodes, scores = ids[order], nodes[order], scores[order]
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    ends = np.minimum(np.append(starts[1:], len(ids)), starts + keep)
    return pd.DataFrame({"id": ids[starts], "near": [nodes[a:b] for a, b in zip(starts, ends)], "scores": [scores[a:b] for a, b in zip(starts, ends)]})


LISTS = "id long, near array<long>, scores array<float>"


def _merged(lists: DataFrame, n_nodes: int) -> DataFrame:
    """One list of the nearest ``DEGREE`` neighbours for each id, from several."""

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        sizes = part["near"].map(len).to_numpy()
        return _sparse_top(np.repeat(part["id"].to_numpy(), sizes), np.concatenate(part["near"].to_list()), np.concatenate(part["scores"].to_list()), DEGREE)

    blocks = F.pmod(F.xxhash64("id"), F.lit(n_nodes // BLOCK + 1))
    return stored(lists.withColumn("block", blocks).groupBy("block").applyInPandas(merge, LISTS), "graph")


def _fellows(names: np.ndarray, matrix: np.ndarray, take: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the vectors its nearest others among them."""
    if len(names) < 2:
        return
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    take = min(take, len(names) - 1)
    best = np.argpartition(-scores, take - 1, axis=1)[:, :take]
    yield from zip(names, names[best], np.take_along_axis(scores, best, axis=1))


def _surroundings(nodes: DataFrame, pivots: pd.DataFrame) -> DataFrame:
    """First neighbours: the nearest fellows in the cells around a node's nearest pivots.

    A cell with far more than ``CELL`` nodes is dealt into parts at random, so that no task compares all of it.
    """
    homes = stored(nodes.select("id", "vector", F.explode(_nearest_pivots(F.col("vector"), pivots, HOMES)).alias("cell")), "cells")
    parts = stored(homes.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts")), "cell-sizes")
    dealt = homes.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_fellows(cell["id"].to_numpy(), _matrix(cell["vector"]), DEGREE), columns=["id", "near", "scores"])

    return dealt.groupBy("cell", "part").applyInPandas(meet, LISTS)


def _introductions(graph: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Neighbours of neighbours: each node brings some of its neighbours and of those that name it together."""
    ahead = graph.select("id", F.posexplode(F.slice("near", 1, MEETING)).alias("place", "other"))
    first = F.row_number().over(Window.partitionBy("other").orderBy("place", "id"))
    back = ahead.withColumn("n", first).where(F.col("n") <= MEETING).select(F.col("other").alias("host"), F.col("id").alias("guest"))
    guests = ahead.select(F.col("id").alias("host"), F.col("other").alias("guest")).union(back).distinct()
    invited = guests.join(nodes.select(F.col("id").alias("guest"), "vector"), "guest")

    def meet(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("host")
        hosts, names, matrix = block["host"].to_numpy(), block["guest"].to_numpy(), _matrix(block["vector"])
        bounds = [*np.flatnonzero(np.append(True, hosts[1:] != hosts[:-1])), len(hosts)]
        return pd.DataFrame((row for a, b in zip(bounds, bounds[1:]) for row in _fellows(names[a:b], matrix[a:b], TAKEN)), columns=["id", "near", "scores"])

    return invited.withColumn("block", F.pmod(F.xxhash64("host"), F.lit(n_nodes // BLOCK + 1))).groupBy("block").applyInPandas(meet, LISTS)


def neighbour_graph(nodes: DataFrame, pivots: pd.DataFrame, n_nodes: int, rounds: int = ROUNDS) -> DataFrame:
    """``id``, ``near`` and ``scores``: up to ``DEGREE`` near neighbours of each of the ``nodes`` (``id``, ``vector``)."""
    graph = _merged(_surroundings(nodes, pivots), n_nodes)
    for _ in range(rounds):
        graph = _merged(_introductions(graph, nodes, n_nodes).union(graph), n_nodes)
    return graph


def walk(query: np.ndarray, matrix: np.ndarray, links: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search from the best of ``entries``: row numbers and scores of the final beam, best first.

    ``links`` has the neighbours' row numbers of each row of ``matrix``, or -1.
    """
    scores = matrix[entries] @ query
    best = np.argsort(-scores, kind="stable")[:STEP]
    beam, scores = entries[best], scores[best]
    seen, done = np.zeros(len(matrix) + 1, bool), np.zeros(len(matrix), bool)
    seen[beam] = seen[-1] = True
    while len(ahead := beam[~done[beam]][:STEP]):
        done[ahead] = True
        reached = links[ahead].ravel()
        reached = np.unique(reached[~seen[reached]])
        seen[reached] = True
        beam, scores = np.append(beam, reached), np.append(scores, matrix[reached] @ query)
        best = np.argsort(-scores, kind="stable")[:BEAM]
        beam, scores = beam[best], scores[best]
    return beam, scores


def _search(visits: DataFrame, homes: DataFrame, parts: DataFrame, keep: int) -> DataFrame:
    """``id``, ``node`` and ``score``: the best ``keep`` nodes that each seeker finds in each region (``centre``) of its ``visits``."""
    parties = stored(visits.groupBy("centre").agg(F.ceil(F.count("*") / PARTY).alias("parties")), "visitors")
    plan = stored(parts.join(parties, "centre"), "search-plan")
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
    regions = homes.join(plan, "centre").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).withColumn("party", each("parties"))
    walkers = visits.join(plan, "centre").withColumn("party", F.pmod(F.xxhash64("id"), F.col("parties"))).withColumn("part", each("parts"))

    def search(party: pd.DataFrame, region: pd.DataFrame) -> pd.DataFrame:
        if party.empty or region.empty:
            return pd.DataFrame({"id": [], "node": [], "score": []})
        region = region.sort_values("id")
        names, matrix = region["id"].to_numpy(), _matrix(region["vector"])
        links = np.full((len(names), DEGREE), -1)
        for row, near in enumerate(region["near"]):
            if near is not None:
                at = np.minimum(np.searchsorted(names, near), len(names) - 1)
                links[row, : len(near)] = np.where(names[at] == near, at, -1)
        entries = np.unique(np.linspace(0, len(names) - 1, 8 * STEP).astype(int))
        found = [walk(query, matrix, links, entries) for query in _matrix(party["vector"])]
        beams, scores = [names[beam[:keep]] for beam, _ in found], [scores[:keep] for _, scores in found]
        return pd.DataFrame({"id": np.repeat(party["id"].to_numpy(), [len(b) for b in beams]), "node": np.concatenate(beams), "score": np.concatenate(scores)})

    keys = ["centre", "part", "party"]
    return walkers.select(*keys, "id", "vector").groupBy(*keys).cogroup(regions.select(*[F.col(k).alias(f"region_{k}") for k in keys], F.col("id").alias("id"), "vector", "near").groupBy(*[f"region_{k}" for k in keys])).applyInPandas(search, "id long, node long, score float")


def _search_all(seekers: DataFrame, own: DataFrame, graph: DataFrame, nodes: DataFrame, centres: pd.DataFrame, keep: int) -> DataFrame:
    """``id`` and ``node``: the best ``keep`` nodes of each seeker in all regions that it reaches.

    ``own`` has the ``node`` of each seeker (``id``) whose vector is indexed.
    """
    homes = nodes.join(graph.select("id", "near"), "id", "left").withColumn("centre", _nearest_pivots(F.col("vector"), centres, 1)[0])
    homes = stored(homes, "regions")
    parts = stored(homes.groupBy("centre").agg(F.ceil(F.count("*") / (2 * REGION)).alias("parts")), "region-sizes")
    visits = seekers.select("id", F.explode(_nearest_pivots(F.col("vector"), centres, VISITS)).alias("centre"))
    if len(centres) <= VISITS:
        return _search(stored(visits.join(seekers, "id"), "visits"), homes, parts, keep).select("id", "node")
    places = homes.select(F.col("id").alias("node"), "centre")
    links = homes.select(F.col("id").alias("from"), F.explode("near").alias("node")).join(places, "node")
    links = stored(links.groupBy("from").agg(F.collect_set("centre").alias("centres")).withColumnRenamed("from", "node"), "links-between-regions")
    visits = stored(visits.union(own.join(places, "node").select("id", "centre")).distinct(), "visits")
    entered, best = visits, None
    order = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "node"))
    while not visits.isEmpty():
        found = _search(stored(visits.join(seekers, "id"), "visits"), homes, parts, keep)
        found = found if best is None else found.union(best)
        best = stored(found.withColumn("place", order).where(F.col("place") <= keep).drop("place"), "best")
        linked = best.join(links, "node").select("id", F.explode("centres").alias("centre")).distinct()
        visits = stored(linked.join(entered, ["id", "centre"], "left_anti"), "visits")
        entered = entered.union(visits)
    return best.select("id", "node")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest ``vectors`` of each of the ``queries`` by inner product in double precision.

    Both have ``id`` (long, unique) and ``vector`` (array of numbers, all of one length). A vector with
    a query's id is not a neighbour of it. Returns ``query_id``, ``rank`` (from 1), ``id`` and
    ``score``; ties go to the smaller id. Vectors and queries that are not ``usable`` are left out.
    """
    vectors, queries = vectors.where(usable(F.col("vector"))), queries.where(usable(F.col("vector")))
    # A query needs at most ``count`` copies of a vector, and one more in case it is one itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = stored(vectors.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= count + 1), "vectors")
    members = stored(copies.groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = members.agg(F.count("*").alias("n"), F.max(squares).alias("longest")).first()
    if not size["n"]:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    nodes = stored(members.select(F.col("node").alias("id"), _packed(F.col("vector"), size["longest"] ** 0.5).alias("vector")), "nodes")
    seekers = stored(queries.select("id", _packed(F.col("vector")).alias("vector")), "seekers")
    pivots = nodes.orderBy(F.xxhash64("id", F.lit(1))).limit(min(PIVOTS, size["n"] * HOMES // CELL + HOMES)).toPandas()
    graph = neighbour_graph(nodes, pivots, size["n"])
    own = queries.join(members, "vector").select("id", "node")
    found = _search_all(seekers, own, graph, nodes, pivots.head(size["n"] // REGION + 1), 2 * count + 1)
    found = stored(found.select(F.col("id").alias("query_id"), "node"), "found").join(members, "node")
    product = F.aggregate(F.zip_with("vector", "query", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
    scored = found.join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id").select("query_id", product.alias("score"), F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return scored.where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")

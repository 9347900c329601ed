"""Near-duplicate groups from SimHash fingerprints and covering locality-sensitive hashing.

Each table of the hash looks at the fingerprint through a bit mask. The masks are built so that for
any set of up to ``radius`` bits one mask ignores them all; two fingerprints within the radius thus
surely agree in some table, and no pair is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.components import connected_components
from tidyspark.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16
CROWDED = 32


def text_fingerprint(text: str, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    Words lie between spaces, tabs and line ends; A-Z count as lower case. A bit is set if more than
    half of the shingles' hashes have it. A text with fewer words is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[words_in_shingle - 1 :].tolist() or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE])]
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_in_shingle: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a column; NULL counts as a text without words."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or "", words_in_shingle) for t in texts], pa.int64())

    return simhash(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed numbers, of which one ignores any given ``radius`` bits.

    Each bit has a code of ``radius + 1`` binary digits, not all 0. Each mask belongs to such a code
    too and holds the bits whose codes share an odd number of ones with it. The codes of ``radius``
    bits never span the whole space, so some mask's code is orthogonal to all of them.
    """
    codes = range(1, 1 << (radius + 1))
    code_of = [codes[bit % len(codes)] for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (code_of[bit] & code).bit_count() % 2) for code in codes]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def near_pairs(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fingerprint`` values at most ``radius`` bits apart.

    ``radius`` is 0, 2 or another even number. In a bucket of few fingerprints, each close pair is
    returned. In a crowded one, each fingerprint also names all values within half the radius; those
    that name the same value are surely within the radius and are linked to the smallest of them.
    That gives the same groups without comparing all pairs of the bucket.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = F.array(*[F.lit(mask).cast("long") for mask in covering_masks(radius)])
    hashed = fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
    hashed = stored(hashed, "hash-tables")
    sizes = stored(hashed.groupBy("table", "bucket").count().where("count > 1"), "bucket-sizes")
    met = hashed.join(sizes, ["table", "bucket"])
    few = met.where(F.col("count") <= CROWDED).groupBy("table", "bucket").agg(F.collect_list("fingerprint").alias("members"))
    few = few.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    close = few.where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
    named = met.where(F.col("count") > CROWDED).withColumn("named", F.col("fingerprint"))
    for _ in range(radius // 2):
        flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << bit) - (1 << BITS) * (bit == BITS - 1)).cast("long") for bit in range(BITS)])
        named = named.withColumn("flip", F.explode(F.filter(flips, lambda flip: flip.bitwiseAND(F.col("mask")) == 0))).withColumn("named", F.col("named").bitwiseXOR(F.col("flip")))
    # At most BITS ** (radius / 2) fingerprints name one value, so these sets are small.
    stars = named.groupBy("table", "named").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    stars = stars.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a > b")
    return close.select("a", "b").union(stars)


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words_in_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is
    the smallest ``doc_id`` reachable over links. NULL and empty texts have fingerprint 0 and are
    linked like any others. Copies meet as one fingerprint, so large groups of them cost nothing extra.
    """
    rows = stored(documents.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words_in_shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(near_pairs(distinct, radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = stored(grouped, "groups")
    firsts = stored(grouped.groupBy("component").agg(F.min("first_doc").alias("component_id")), "first-documents")
    named = stored(grouped.join(firsts, "component").select("fingerprint", "component_id"), "named-groups")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Removes passages of documents that occur more than once, byte for byte.

In suffix order, suffixes with a common beginning lie side by side, and among them the previous and
next smaller positions name the earlier matches. A suffix array of a whole corpus fits no machine.
So the suffixes are dealt out first: the smallest hash of 64 bytes inside the next ``length`` bytes
is the same wherever these bytes occur, and all suffixes with the same one form a group. Each group
is put into suffix order by itself and finds every match of ``length`` bytes.

The suffixes of a document that have their smallest hash at the same place form a stretch. Stretches
of equal text are matches as they stand; they meet as one row, so copies are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.bitmap import Bitmap, bits_for, may_be_in
from tidyspark.llm.storage import stored

LENGTH = 200
HASHED_BYTES = 64
#: Bytes searched at once; a number of so many bits fits beside a hash.
PLACE_BITS = 20
#: Stretches in one bucket of groups, and the size from which a group is ordered by Spark instead of in one task.
STRETCHES_IN_BUCKET = 8192
CROWDED = 2048

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = (np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER) ^ (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(29))


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``HASHED_BYTES`` bytes from each place on, put together from those of half the size."""
    found, size = _BYTE_CODES[data], 1
    while size < HASHED_BYTES:
        left = found[:-size] ^ (found[:-size] >> np.uint64(31))
        left *= _MULTIPLIER
        left += found[size:]
        found, size = left, 2 * size
    return found * _MULTIPLIER


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def stretches(data: bytes, ends: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group hash, start and end of each stretch in joined texts that end at ``ends``.

    The smallest hashes begin with zeros; one more factor spreads them evenly again. A stretch holds ``length - 1`` bytes more than it has suffixes. Each suffix of at least
    ``length`` bytes lies in exactly one.
    """
    values = np.frombuffer(data, np.uint8)
    place = np.uint64((1 << PLACE_BITS) - 1)
    step = (1 << PLACE_BITS) - length
    for first in range(0, len(values) - length + 1, step):
        part = values[first : first + step + length - 1]
        hashes = _hashes(part)
        least = _smallest((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - HASHED_BYTES + 1)
        chosen = (least & place).astype(np.int64)
        inside = ends[np.searchsorted(ends, first) : np.searchsorted(ends, first + len(part) + length)] - first
        for end in inside.tolist():
            chosen[max(0, end - length + 1) : max(0, end)] = -1
        starts = np.flatnonzero(np.diff(chosen, prepend=-2))
        stops = np.append(starts[1:], len(chosen))
        real = chosen[starts] >= 0
        starts, stops = starts[real], stops[real]
        yield (hashes[chosen[starts]] * _MULTIPLIER).view(np.int64), starts + first, stops + first + length - 1


def _stretches_of_documents(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for rows, texts in _in_parts(batches):
            data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
            view = memoryview(data)
            for groups, starts, stops in stretches(data, ends, length):
                owner = np.searchsorted(ends, starts, "right")
                begin = np.append(0, ends)[owner]
                kinds = np.array([digest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64).view(np.int64)
                columns = [groups, kinds, np.array(rows, np.int64)[owner], (starts - begin).astype(np.int32), (stops - starts).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "kind", "row", "start", "size"])

    return find


def _in_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[tuple[list[int], list[bytes]]]:
    """Rows and texts, so many that their texts have about ``size`` bytes; longer texts stay whole."""
    rows, texts, held = [], [], 0
    for batch in batches:
        for row, text in zip(batch["row"], batch["text"]):
            rows.append(row.as_py()), texts.append(text.as_py())
            held += len(texts[-1])
            if held >= size:
                yield rows, texts
                rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def long_matches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of at least ``length`` bytes of ``texts``: has it an earlier and a later match of that length?

    Suffixes are ordered by their first ``length`` bytes and, where these are equal, by position. So
    the previous smaller position of a suffix with an earlier match is that of its neighbour.
    """
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    places = np.concatenate([np.arange(end - size, end - length + 1) for end, size in zip(np.cumsum(sizes), sizes)])
    suffixes = np.ascontiguousarray(sliding_window_view(data, length)[places]).view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    same = suffixes[order[1:]] == suffixes[order[:-1]]
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _matches_in_bucket(length: int, keep_first: bool):
    def find(bucket: pd.DataFrame) -> pd.DataFrame:
        bucket = bucket.sort_values(["group", "row", "start"])
        groups, texts = bucket["group"].to_numpy(), bucket["text"].tolist()
        borders = [*np.flatnonzero(np.diff(groups)) + 1, len(groups)]
        found, first = [], 0
        for border, after in zip(borders, [*borders[1:], None]):
            if after is not None and after - first <= CROWDED:
                continue
            part = texts[first:border]
            earlier, later = long_matches(part, length)
            wanted = earlier if keep_first else earlier | later
            suffixes = np.array([len(t) - length + 1 for t in part])
            owner = np.repeat(np.arange(first, border), suffixes)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
            starts = np.flatnonzero(wanted & ~(np.append(False, wanted[:-1]) & (offset > 0)))
            stops = np.flatnonzero(wanted & ~(np.append(wanted[1:], False) & np.append(offset[1:] > 0, False)))
            begin = bucket["start"].to_numpy()[owner[starts]]
            found.append(pd.DataFrame({"row": bucket["row"].to_numpy()[owner[starts]], "start": begin + offset[starts], "end": begin + offset[stops] + length}))
            first = border
        return pd.concat(found)

    return find


def _matches_in_crowd(crowd: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for groups that are too large for a task: one row for each suffix, ordered and matched by Spark."""
    suffixes = crowd.select("row", "start", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)).alias("offset"), "text")
    beginning = F.expr(f"substring(text, offset + 1, {length})")
    suffixes = stored(suffixes.select(F.xxhash64(beginning).alias("a"), F.xxhash64(F.lit(1), beginning).alias("b"), F.struct("row", (F.col("start") + F.col("offset")).alias("start")).alias("at")), "crowded-suffixes")
    ends = suffixes.groupBy("a", "b").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    matched = suffixes.join(ends, ["a", "b"])
    if keep_first:
        matched = matched.where("at > first")
    return matched.select("at.row", "at.start", (F.col("at.start") + length).alias("end"))


def _in_shared_groups(found: DataFrame) -> DataFrame:
    """The stretches whose group has another one, and a few more.

    Most groups have a single stretch and no match. Only their hashes are shuffled; a bitmap then leaves them out.
    """
    shared = stored(found.groupBy("group").count().where("count > 1").select("group"), "shared-groups")
    known = found.sparkSession.sparkContext.broadcast(Bitmap(bits_for(shared.count())).with_all(shared))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known.value.has(batch["group"].to_numpy().view(np.uint64))))

    return found.mapInArrow(keep, found.schema)


def repeated_ranges(texts: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``row``, ``start`` and ``end`` of byte ranges covered by matches of ``length`` bytes; they may overlap.

    ``texts`` has a unique long ``row`` and a binary ``text`` without NULLs; the order of rows is that
    of the texts. With ``keep_first`` only later copies are returned, otherwise all copies.
    """
    if length < HASHED_BYTES:
        raise ValueError(f"the length must be at least {HASHED_BYTES} bytes")
    long_texts = texts.where(F.octet_length("text") >= length)
    found = stored(long_texts.mapInArrow(_stretches_of_documents(length), "group long, kind long, row long, start int, size int"), "stretches")
    found = stored(_in_shared_groups(found), "shared-stretches")
    at = F.struct("row", "start")
    kinds = stored(found.groupBy("group", "kind").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.first("size").alias("size")), "kinds")
    copies = found.join(kinds.where("first < last").select("group", "kind", "first"), ["group", "kind"])
    if keep_first:
        copies = copies.where(at > F.col("first"))
    whole = copies.select("row", "start", (F.col("start") + F.col("size")).alias("end"))

    sizes = stored(kinds.groupBy("group").agg(F.count("*").alias("kinds")).where("kinds > 1"), "groups")
    wanted = kinds.join(sizes, "group").select("group", "kinds", "first.row", "first.start", "size")
    wanted = stored(wanted.groupBy("row").agg(F.collect_list(F.struct("group", "kinds", "start", "size")).alias("wanted")), "wanted")
    cut = long_texts.where(may_be_in(wanted, "row")).join(wanted, "row").select("row", "text", F.explode("wanted").alias("w"))
    cut = stored(cut.select("row", "w.group", "w.kinds", "w.start", F.expr("substring(text, w.start + 1, w.size)").alias("text")), "stretch-texts")
    buckets = cut.count() // STRETCHES_IN_BUCKET + 1
    few = cut.where(F.col("kinds") <= CROWDED).groupBy(F.pmod(F.xxhash64("group"), F.lit(buckets)))
    few = few.applyInPandas(_matches_in_bucket(length, keep_first), "row long, start int, end int")
    return whole.union(few).union(_matches_in_crowd(cut.where(F.col("kinds") > CROWDED), length, keep_first))


def _without(text: Column, ranges: Column) -> Column:
    """Struct ``kept`` (binary), ``n_removed`` and ``n_spans`` of a text without the given ranges."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for text, found in zip(texts, ranges):
            text = text.as_py()
            if not found.is_valid:
                kept.append(text), removed.append(0), spans.append(0)
                continue
            starts, ends = (found.values.field(name).to_numpy() for name in ("start", "end"))
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            new = np.append(True, starts[1:] > ends[:-1])
            starts, ends = starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]
            kept.append(b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])))
            removed.append(len(text) - len(kept[-1])), spans.append(len(starts))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return cut(text, ranges)


def without_repeats(documents: DataFrame, length: int = LENGTH, keep_first: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (binary), ``n_removed`` and ``n_spans`` of every row of ``documents``.

    Each byte that a repeated string of ``length`` bytes covers is removed, in later copies only or,
    without ``keep_first``, in all. Matches are judged on the input and never cross documents; a text
    may repeat itself. ``n_spans`` counts the removed runs. NULL counts as an empty text; ids may be
    NULL or repeat. A cut may fall inside a character, so ``kept`` holds bytes.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    rows = stored(rows, "texts")
    ranges = repeated_ranges(rows.select("row", "text"), length, keep_first).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    ranges = stored(ranges, "ranges")
    repeating = may_be_in(ranges, "row")
    cut = rows.where(repeating).join(ranges, "row", "left").select("doc_id", "text", _without(F.col("text"), F.col("ranges")).alias("cut"))
    none = F.lit(0).cast("long")
    whole = rows.where(~repeating).select("doc_id", "text", F.col("text").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))
    found = cut.select("doc_id", "text", "cut.*").union(whole)
    return found.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "kept", "n_removed", "n_spans")

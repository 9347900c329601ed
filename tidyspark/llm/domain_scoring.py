"""Scores documents by how much better a target model predicts them than a background model.

Both models are n-gram models over characters. They share one vocabulary, order and smoothing and
differ only in their corpora, so the difference of their losses per character shows the domain and
not the length or rarity of a text. All documents of both corpora are counted.

The symbols are UTF-16 code units: four of them fit into a 64-bit number, and all characters of all
scripts stay apart. The counts are Spark tables that grow with the corpora. Documents are scored in
blocks; each block is joined with the losses of the n-grams that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.storage import stored

ORDER = 4
SYMBOL_BITS = 16
PRIOR = 5.0
#: Longer texts are cut into pieces of so many characters. About as many are counted or scored at once.
CHARS_AT_ONCE = 1 << 20
#: Characters of a block of documents that is scored together; the larger, the fewer n-grams are joined with several blocks.
BLOCK_CHARS = 1 << 23
SIDES = ("target", "background")


def _pieces(texts: DataFrame) -> DataFrame:
    """``texts`` with ``text`` cut into pieces, each with ``before`` characters of context in front; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    numbers = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(text) - 1) / CHARS_AT_ONCE).cast("int")))
    cut = texts.withColumn("text", text).withColumn("start", F.explode(F.transform(numbers, lambda n: n * CHARS_AT_ONCE))).withColumn("before", F.least("start", F.lit(ORDER - 1)))
    return cut.withColumn("text", F.substring("text", F.col("start") - F.col("before") + 1, F.col("before") + CHARS_AT_ONCE))


def _grams(text: str, before: int) -> np.ndarray:
    """The number of the n-gram that ends at each symbol after the first ``before`` characters."""
    units = lambda part: np.frombuffer(part.lower().encode("utf-16-le", "replace"), "<u2")
    symbols = np.concatenate([np.zeros(ORDER - 1, np.uint64), units(text).astype(np.uint64)])
    size = len(symbols) - ORDER + 1
    grams = symbols[:size].copy()
    for i in range(1, ORDER):
        grams = (grams << np.uint64(SYMBOL_BITS)) | symbols[i : i + size]
    return grams[len(units(text[:before])) :].view(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of n-grams for a bounded number of characters at a time."""
    waiting, chars = ([], []), 0

    def counts() -> Iterator[pa.RecordBatch]:
        for side, parts in enumerate(waiting):
            if parts:
                grams, n = np.unique(np.concatenate(parts), return_counts=True)
                none = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (grams, *((none, n) if side else (n, none)))], ["gram", *SIDES])
                parts.clear()

    for batch in batches:
        for is_target, text, before in zip(*(batch[name].to_pylist() for name in ("is_target", "text", "before"))):
            waiting[0 if is_target else 1].append(_grams(text, before))
            chars += len(text)
            if chars >= CHARS_AT_ONCE:
                yield from counts()
                chars = 0
    yield from counts()


def _summed(counts: DataFrame, gram: Column, label: str) -> DataFrame:
    return stored(counts.groupBy(gram.alias("gram")).agg(*[F.sum(side).alias(side) for side in SIDES]), label)


class DomainModels(NamedTuple):
    """For each order from 1 on, the counts of its n-grams and of their contexts (``gram``, ``target``, ``background``)."""

    grams: list[DataFrame]
    contexts: list[DataFrame]

    def losses(self, wanted: DataFrame) -> DataFrame:
        """``target_loss`` and ``background_loss`` in bits of the last symbol of each distinct ``gram``; shorter contexts smooth longer ones."""
        found = wanted.select("gram", *[F.lit(2.0**-SYMBOL_BITS).alias(side) for side in SIDES])
        for order, (grams, contexts) in enumerate(zip(self.grams, self.contexts), 1):
            named = lambda table, name: table.select(F.col("gram").alias(name), *[F.col(side).alias(f"{name}_{side}") for side in SIDES])
            seen, total = named(grams, "seen"), named(contexts, "total")
            # At most 65,536 rows, while very many n-grams share a last symbol.
            seen, total = F.broadcast(seen) if order == 1 else seen, F.broadcast(total) if order <= 2 else total
            suffix = _suffix(F.col("gram"), order)
            found = found.join(seen, suffix == F.col("seen"), "left").join(total, F.shiftrightunsigned(suffix, SYMBOL_BITS) == F.col("total"), "left")
            count = lambda name: F.coalesce(F.col(name), F.lit(0))
            found = found.select("gram", *[((count(f"seen_{s}") + PRIOR * F.col(s)) / (count(f"total_{s}") + PRIOR)).alias(s) for s in SIDES])
        return found.select("gram", *[(-F.log2(side)).cast("float").alias(f"{side}_loss") for side in SIDES])


def _suffix(gram: Column, order: int) -> Column:
    return gram if order == ORDER else gram.bitwiseAND(F.lit((1 << SYMBOL_BITS * order) - 1).cast("long"))


def train(corpus: DataFrame) -> DomainModels:
    """Count both corpora: rows of ``corpus`` with a true ``is_target`` and all others (false or NULL).

    NULL and empty texts add nothing. An empty corpus gives a uniform model.
    """
    parts = _pieces(corpus.select("is_target", "text")).mapInArrow(_counted, "gram long, target long, background long")
    grams = [_summed(parts, F.col("gram"), "grams")]
    for order in range(ORDER - 1, 0, -1):
        grams.insert(0, _summed(grams[0], _suffix(F.col("gram"), order), "grams"))
    return DomainModels(grams, [_summed(table, F.shiftrightunsigned("gram", SYMBOL_BITS), "contexts") for table in grams])


def scored(documents: DataFrame, models: DomainModels, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``target_loss``, ``background_loss`` and ``score``, their difference, per symbol in bits, for every row.

    The lower the score, the more a text belongs to the target domain. NULL for NULL and empty texts.
    """
    rows = _pieces(documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), "text"))
    pieces = stored(rows, "pieces")
    blocks = (pieces.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("row", "start"), F.lit(blocks)))

    def occurring(block: pd.DataFrame) -> pd.DataFrame:
        found, fresh, held = np.zeros(0, np.int64), [], 0
        for piece in zip(block["text"], block["before"]):
            fresh.append(_grams(*piece))
            held += len(fresh[-1])
            if held >= CHARS_AT_ONCE:
                found, fresh, held = np.unique(np.concatenate([found, *fresh])), [], 0
        return pd.DataFrame({"block": block["block"].iloc[0], "gram": np.unique(np.concatenate([found, *fresh]))})

    def add_up(block: pd.DataFrame, losses: pd.DataFrame) -> pd.DataFrame:
        losses = losses.sort_values("gram")
        known, tables = losses["gram"].to_numpy(), [losses[f"{side}_loss"].to_numpy() for side in SIDES]
        sums = np.zeros((3, len(block)))
        for i, piece in enumerate(zip(block["text"], block["before"])):
            at = np.searchsorted(known, _grams(*piece))
            sums[:, i] = [*(table[at].sum(dtype=np.float64) for table in tables), len(at)]
        return pd.DataFrame({"row": block["row"], "target": sums[0], "background": sums[1], "symbols": sums[2].astype(np.int64)})

    needed = stored(pieces.groupBy("block").applyInPandas(occurring, "block long, gram long"), "block-grams")
    losses = stored(models.losses(needed.select("gram").distinct()), "losses")
    by_block = needed.join(losses, "gram").groupBy("block")
    sums = pieces.groupBy("block").cogroup(by_block).applyInPandas(add_up, "row long, target double, background double, symbols long")
    mean = lambda side: F.try_divide(F.sum(side), F.sum("symbols")).alias(f"{side}_loss")
    means = stored(sums.groupBy("row").agg(*map(mean, SIDES)), "document-losses")
    ids = pieces.where("start = 0").select("row", "doc_id")
    return ids.join(means, "row").select("doc_id", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))

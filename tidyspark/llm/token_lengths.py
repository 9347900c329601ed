"""Exact token-length histogram that answers every question about context limits.

Documents are encoded once; after that only (length, number of documents) pairs matter. Running
sums over the lengths tell, for any limit, how many documents fit, how many tokens they hold and
how many tokens remain when longer documents are cut at the limit.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 16384, 32768, 131072)


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column, rank_path: str) -> Column:
    """Number of tokens of each text under a byte-level vocabulary of ranked tokens.

    NULL and empty texts have 0 tokens. Special-token strings inside a text are ordinary text.
    The vocabulary file is read here, so executors need no copy of it.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding = _encoding(rank_file)
        return pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_table(lengths: DataFrame, length: str = "n_tokens", limits: Iterable[int] = CONTEXT_LIMITS) -> DataFrame:
    """One row for each distinct document length and each of ``limits``, seen as a context limit.

    Columns: ``context_limit``, ``n_docs`` (documents of exactly this length), ``docs_fitting``
    and ``tokens_fitting`` (documents no longer than the limit), ``docs_cut`` (longer ones),
    ``tokens_kept`` (all tokens left when every document is cut at the limit) and ``quantile``
    (share of documents that fit; NULL for an empty table). NULL lengths count as 0.

    Only the histogram is ordered in one task. It has at most as many rows as the longest
    document has tokens, whatever the number of documents.
    """
    spark = lengths.sparkSession
    counted = lengths.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("context_limit")).agg(F.count("*").alias("n"))
    asked = spark.range(1).select(F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])).alias("context_limit"), F.lit(0).cast("long").alias("n"))
    histogram = counted.unionByName(asked).groupBy("context_limit").agg(F.sum("n").alias("n_docs"))
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_docs") * F.col("context_limit")
    return (
        histogram.withColumns({
            "docs_cut": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)),
            "tokens_in_longer": F.coalesce(F.sum(tokens).over(longer), F.lit(0)),
            "all_docs": F.sum("n_docs").over(everything),
            "all_tokens": F.sum(tokens).over(everything),
        })
        .select(
            "context_limit", "n_docs",
            (F.col("all_docs") - F.col("docs_cut")).alias("docs_fitting"),
            (F.col("all_tokens") - F.col("tokens_in_longer")).alias("tokens_fitting"),
            "docs_cut",
            (F.col("all_tokens") - F.col("tokens_in_longer") + F.col("docs_cut") * F.col("context_limit")).alias("tokens_kept"),
            F.try_divide(F.col("all_docs") - F.col("docs_cut"), F.col("all_docs")).alias("quantile"),
        )
    )


def rank_file(folder: str | None = None) -> str:
    """The ranked vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

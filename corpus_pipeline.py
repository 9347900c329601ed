"""Prepares a text corpus for training: four stages from raw documents to tokens.

Each stage takes (spark, documents, folder) and returns the documents it keeps, with their columns
unchanged; the last one adds the tokens. ``folder`` holds the other tables, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm import bpe, decontamination, jobs, language_id, simhash
from tidyspark.llm.storage import small, stored
from tidyspark.tables import read_table

ROW_KEY = "row_key"


def with_known_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be determined: NULL texts and texts without a letter."""
    return documents.where(jobs.language(documents)["language"] != language_id.UNDETERMINED)


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with a number for each row, as ids may repeat or be NULL, and the new column's name.

    The name is one that the documents do not use. The rows are stored, so that all readers see the same numbers.
    """
    key = "row_key"
    while key in documents.columns:
        key += "_"
    return stored(documents.withColumn(key, F.monotonically_increasing_id()), "numbered-documents"), key


def without_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id; NULL comes last.

    The texts are joined with the rows to drop, which are far fewer than those to keep, so they seldom need a shuffle.
    """
    rows, key = numbered(documents)
    groups = stored(simhash.near_duplicate_groups(rows, key).select(F.col("doc_id").alias(key), "component_id"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order)[key].alias(key))
    dropped = stored(groups.select(key).join(kept.select(key), key, "left_anti"), "dropped")
    return rows.join(small(dropped, 40), key, "left_anti").select(documents.columns)


def without_benchmark_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item, or a whole shorter item."""
    rows, key = numbered(documents)
    found = decontamination.contamination(rows, read_table(spark, folder, "benchmark"), doc_id=key)
    contaminated = stored(found.where("n_hit > 0").select(F.col("doc_id").alias(key)), "contaminated")
    return rows.join(small(contaminated, 40), key, "left_anti").select(documents.columns)


def as_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``, and ``round_trip``: whether they decode to the same text again (all should).

    Raises ValueError if the documents have a column of one of these names.
    """
    if taken := {"token_ids", "round_trip"} & set(documents.columns):
        raise ValueError(f"the documents already have the columns {sorted(taken)}")
    coded = documents.select(F.struct(*documents.columns).alias("document"), bpe.encode_checked(F.col("text"), bpe.read_vocabulary()).alias("coded"))
    return coded.select("document.*", F.col("coded.ids").alias("token_ids"), F.col("coded.same").alias("round_trip"))


STAGES = [
    ("language identification", with_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("token encoding", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored for the next."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents

"""Streaming ingest of upload lines into a deduplicated lines table.

Lines arrive as Parquet files in a folder (any number, any time, repeats
allowed). A Structured Streaming query reads them in arrival order and, for every
micro-batch, writes that batch's per-line summary (earliest arrival, number of
deliveries, the line itself) to its own ``batch_id=<n>`` folder of the table.
The write overwrites only that folder, so a batch replayed after a failure
replaces its own earlier output: with the query's checkpoint this gives
exactly-once results across stops and restarts. No watermark is used, so a line
that arrives late, however late, is kept; and no per-key streaming state is
kept, so the job's memory does not grow with the number of distinct lines.

``ingested_lines`` folds the per-batch summaries into the final table: one row
per (file_id, line_no).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINES_SCHEMA = "file_id bigint, line_no bigint, line string, raw binary, ingested_at timestamp_ntz"


def _summarise(batch: DataFrame) -> DataFrame:
    return batch.groupBy("file_id", "line_no").agg(
        F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("deliveries"),
        F.min_by("line", "ingested_at").alias("line"), F.min_by("raw", "ingested_at").alias("raw"))


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) the ingest of the Parquet line files under ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(table_dir, f"batch_id={batch_id}")
        _summarise(batch).write.mode("overwrite").parquet(target)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SUMMARY_SCHEMA = ("file_id bigint, line_no bigint, first_ingested_at timestamp_ntz, deliveries bigint, "
                  "line string, raw binary, batch_id bigint")


def ingested_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """(file_id, line_no, line, raw, first_ingested_at, deliveries): one row per distinct line."""
    try:
        parts = spark.read.schema(SUMMARY_SCHEMA).parquet(table_dir)
    except AnalysisException:
        # nothing ingested yet
        parts = spark.createDataFrame([], SUMMARY_SCHEMA)
    return parts.groupBy("file_id", "line_no").agg(
        F.min_by("line", "first_ingested_at").alias("line"), F.min_by("raw", "first_ingested_at").alias("raw"),
        F.min("first_ingested_at").alias("first_ingested_at"), F.sum("deliveries").alias("deliveries"))


def ingest_once(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything available under ``source_dir`` (resuming any earlier run) and return the table."""
    query = start_ingest(spark, source_dir, table_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingested_lines(spark, table_dir)

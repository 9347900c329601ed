"""Loading CSV files found by a path or glob, whatever their charset, separator and quoting.

A large file is read by many tasks. Each task numbers the lines of its own share of the file; the
lines are counted per share first, and the counts before a share are added to its numbers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written
from . import loader, records, uploads


def _plain_path(url: str) -> str:
    """A file's URL with one slash after the scheme, so that Spark's two ways to write it agree."""
    return re.sub("^([a-z0-9]+:)/+", r"\1/", url)


def numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(path, file_id, line_no, line, raw) for every line of the files under ``path``, in bytes split at ``\\n``.

    line_no counts from 0 without gaps; nothing follows a final ``\\n``, and an empty file has no
    lines. line is the text as UTF-8, invalid bytes replaced by U+FFFD; raw are the bytes, without a
    byte-order mark at the start of the file. path is a URL, and the file id a 64-bit hash of it.
    """
    found = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.regexp_replace("_metadata.file_path", "^([a-z0-9]+:)/+", "$1/").alias("path"), F.col("_metadata.file_block_start").alias("share"),
        F.monotonically_increasing_id().alias("place"))
    before = Window.partitionBy("path").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = found.groupBy("path", "share").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    shares = shares.select("path", "share", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return records.attach_per_file(found, shares, ["path", "share"]).select(
        "path", F.xxhash64("path").alias("file_id"), (F.col("place") + F.col("shift")).alias("line_no"),
        F.make_valid_utf8("value").alias("line"), F.col("value").cast("binary").alias("raw"))


@dataclass
class LoadedFolder:
    cells: DataFrame   # path, record_no, position, column_name, value: data records with a value
    report: DataFrame  # one row per file, empty and header-only ones included


def load_folder(spark: SparkSession, path: str | list[str]) -> LoadedFolder:
    """Load every file under ``path`` into text columns with clean, unique names.

    Each file is decoded with the charset that damages it least and parsed with the quoting dialect
    that leaves the fewest sparse last columns. Its table is as wide as its widest record; short
    records are padded with NULL, and records that are NULL in every field are left out.
    """
    lines = numbered_lines(spark, path)
    repaired = written(uploads.encoding_repair(lines), "repaired-lines")
    recs, choice = loader.chosen_records(repaired.select("file_id", "line_no", "line"))
    columns = uploads.table_columns(recs)
    data = recs.filter(F.col("record_no") >= 1)
    kept = data.filter(F.exists("values", lambda v: v.isNotNull()))
    # the list of files is the driver's own; reads skip empty ones
    files = spark.createDataFrame([(_plain_path(p),) for p in spark.read.text(path).inputFiles()], "path string")
    files = files.withColumn("file_id", F.xxhash64("path"))
    counts = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.forall("values", lambda v: v.isNull())).alias("empty_records"))
    charsets = repaired.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.first("charset").alias("charset"))
    heads = records.file_heads(repaired).select("file_id", "separator")
    report = files
    for facts in (charsets, heads, choice.select("file_id", "dialect"), columns.select("file_id", F.col("names").alias("columns")), counts):
        report = report.join(facts, "file_id", "left")
    report = report.select("path", "charset", "separator", "dialect", F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
                           *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "records", "empty_records")])
    paths = files.select("file_id", "path")
    cells = records.attach_per_file(loader.cells(kept, columns, padded=True), paths)
    return LoadedFolder(cells.select("path", "record_no", "position", "column_name", "value"), report)

"""Ready-made loading jobs over the stored lines of every upload.

Each job reads ``upload_files`` and ``file_lines`` from the folder ``base`` and
returns per-upload facts, per-record identities or parsed fields.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import report, upload_cleaning
from ..session import ensure_checkpoint_dir
from ..sources import comparison, csv_files, datasets, loader, records, uploads
from ..streaming import ingest
from ..tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "file_lines")


def scan_text(spark: SparkSession, base: str) -> DataFrame:
    return records.csv_scan_text(_lines(spark, base))


def dialects(spark: SparkSession, base: str) -> DataFrame:
    return uploads.dialect_select(_lines(spark, base))


def line_profile(spark: SparkSession, base: str) -> DataFrame:
    return uploads.raw_line_profile(_lines(spark, base))


def reconcile(spark: SparkSession, base: str) -> DataFrame:
    return uploads.load_reconcile(_lines(spark, base))


def damage(spark: SparkSession, base: str) -> DataFrame:
    return uploads.encoding_damage(_lines(spark, base))


def repair(spark: SparkSession, base: str) -> DataFrame:
    return uploads.encoding_repair(_lines(spark, base))


def snake_headers(spark: SparkSession, base: str) -> DataFrame:
    fields = records.scan_fields(_lines(spark, base), ("dq",))
    return uploads.header_names(fields, "snake")


def strict_headers(spark: SparkSession, base: str) -> DataFrame:
    fields = records.scan_fields(_lines(spark, base), ("dq",))
    named = uploads.header_names(fields, "strict")
    return named.withColumn("changed", ~F.col("name").eqNullSafe(F.col("raw_name")))


def headers(spark: SparkSession, base: str) -> DataFrame:
    names = snake_headers(spark, base)
    return uploads.header_catalog(names, read_table(spark, base, "upload_files"))


def health(spark: SparkSession, base: str) -> DataFrame:
    return uploads.upload_health(read_table(spark, base, "upload_files"), _lines(spark, base))


def record_ids(spark: SparkSession, base: str) -> DataFrame:
    return uploads.record_keys(_lines(spark, base))


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """The loader's schema report for every upload."""
    return loader.load_uploads(_lines(spark, base), read_table(spark, base, "upload_files")).report


def typed_cells(spark: SparkSession, base: str) -> DataFrame:
    return loader.scan_typed(_lines(spark, base))


def staff_folder(spark: SparkSession, base: str) -> DataFrame:
    return loader.folder_load_staff(_lines(spark, base), read_table(spark, base, "upload_files"))


def staff_recognition(spark: SparkSession, base: str) -> DataFrame:
    """Which uploads the staff load takes in, with the header names that decided it."""
    return loader.staff_recognition(loader.load_uploads(_lines(spark, base)).headers)


def upload_findings(spark: SparkSession, base: str) -> DataFrame:
    return report.upload_quality_report(_lines(spark, base), read_table(spark, base, "upload_files"))


def reparse(spark: SparkSession, base: str) -> DataFrame:
    return loader.overflow_reparse(_lines(spark, base))


def repaired_overflow(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the uploads whose values had spilled into extra columns, after their repair."""
    return loader.overflow_repair(_lines(spark, base)).cells


def merged_datasets(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write one typed table for each layout of uploads; returns its columns with their types and counts."""
    found = datasets.merge_uploads(_lines(spark, base))
    datasets.write_datasets(found, out_dir or os.path.join(ensure_checkpoint_dir(spark), f"datasets-{uuid.uuid4().hex}"))
    return found.columns


def drift(spark: SparkSession, base: str) -> DataFrame:
    return comparison.upload_drift(_lines(spark, base), read_table(spark, base, "upload_files"))


def matching_columns(spark: SparkSession, base: str) -> DataFrame:
    return comparison.column_match(_lines(spark, base))


def cleaned_uploads(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Clean every upload, write one CSV for each with a report, and return every cleaned cell."""
    cleaned = upload_cleaning.clean_uploads(_lines(spark, base))
    out_dir = out_dir or os.path.join(ensure_checkpoint_dir(spark), f"cleaned-uploads-{uuid.uuid4().hex}")
    upload_cleaning.write_uploads(cleaned, read_table(spark, base, "upload_files"), out_dir)
    return upload_cleaning.cleaned_cells(cleaned)


ORDER_SHEET_COLUMNS = ["row_id", "order_ref", "priority", "is_open", "customer", "amount", "order_date", "ship_date",
                       "founded", "notes", "column_10", "column_11"]


def orders_csv_round_trip(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the orders table as a cleaned CSV folder and read it back with the same dialect."""
    table = read_table(spark, base, "order_sheet")
    out_dir = out_dir or os.path.join(ensure_checkpoint_dir(spark), "csv")
    path = csv_files.write_csv(table, out_dir, "order_sheet")
    return csv_files.read_csv_text(spark, path, table.columns, id_column="row_id")


def ingest_stream(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the stored lines as a stream into the deduplicated lines table and return it."""
    work_dir = work_dir or os.path.join(ensure_checkpoint_dir(spark), f"line-ingest-{uuid.uuid4().hex}")
    # a glob, so the source works whether the table is one Parquet file or a folder of parts
    source = os.path.join(base, "file_lines*.parquet")
    return ingest.ingest_once(spark, source, os.path.join(work_dir, "lines"), os.path.join(work_dir, "checkpoint"))

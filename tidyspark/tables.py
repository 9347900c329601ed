"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The two all-text tables a loader produces, each with a row_id identity column.
LOADED_TABLES = ["staff_roster", "order_sheet"]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(base, name))


def loaded_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The loaded all-text tables, by dataset name."""
    return {name: read_table(spark, base, name) for name in LOADED_TABLES}

"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.session import ensure_checkpoint_dir

BROADCAST_BYTES = 64 << 20


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder not used before, inside the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage and keeps the rows safe from lost executors; use it for a result
    that several later steps read.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, bytes_a_row: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows surely fit; larger ones are joined by a shuffle."""
    return F.broadcast(df) if df.count() * bytes_a_row <= BROADCAST_BYTES else df

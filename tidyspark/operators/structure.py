"""Structural checks and repairs of a loaded all-text table.

A loaded table carries a row identity column (``row_id`` by default) and data
columns. These operators find rows that are empty, columns that fields spilled
into past the header, and years that carry an era, and repair them without
removing a row. Per-column counts come from one aggregate over the table; only
that one summary row reaches the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..functions.text import col_of
from .steps import require

# Header names that loaders give to unnamed or surplus columns.
GENERIC_NAME_PATTERN = r"^(column_?\d+|unnamed[_:]?\d*|field_?\d+|_\d+)$"

# Era markers: BC, BCE, AD, CE and their dotted forms, final dot optional.
ERA_MARKER = r"(B\.C\.E\.?|B\.C\.?|A\.D\.?|C\.E\.?|BCE|BC|AD|CE)"
ERA_SUFFIX = r"(?i)^\s*(\d+)\s*" + ERA_MARKER + r"\s*\z"
ERA_PREFIX = r"(?i)^\s*" + ERA_MARKER + r"\s*(\d+)\s*\z"


def data_columns(df: DataFrame, id_column: str = "row_id") -> list[str]:
    return [c for c in df.columns if c != id_column]


def non_null_count(columns: list[str]) -> Column:
    """Number of non-NULL fields among ``columns`` in each row."""
    if not columns:
        return F.lit(0)
    return sum((F.when(col_of(c).isNotNull(), 1).otherwise(0) for c in columns), F.lit(0))


def all_null(columns: list[str]) -> Column:
    if not columns:
        return F.lit(True)
    cond = F.lit(True)
    for c in columns:
        cond = cond & col_of(c).isNull()
    return cond


def drop_empty_rows(df: DataFrame, id_column: str = "row_id", observation: Observation | None = None) -> DataFrame:
    """Remove rows that are NULL in every data column; '' and spaces are values.

    Pass an ``Observation`` to learn how many rows were removed once the result
    is computed; it is filled by the same job, with no extra scan.
    """
    cols = data_columns(df, id_column)
    empty = all_null(cols)
    if observation is not None:
        df = df.observe(observation, F.count_if(empty).alias("removed_rows"))
    return df.filter(~empty)


@dataclass
class FillSummary:
    """Per-column fill counts of one table, from a single aggregate."""

    rows: int
    columns: list[str]
    non_null: list[int]
    min_filled: int | None
    max_filled: int | None
    sparse: list[bool] = field(default_factory=list)

    def trailing_sparse(self) -> list[int]:
        """Indexes of the longest run of sparse columns that ends at the last column."""
        if self.rows == 0:
            return []
        run: list[int] = []
        for i in range(len(self.columns) - 1, -1, -1):
            if not self.sparse[i]:
                break
            run.append(i)
        return sorted(run)


def fill_summary(df: DataFrame, id_column: str = "row_id", sparse_share: float = 0.8) -> FillSummary:
    """Row count, non-NULL count per data column, and the range of fields filled per row."""
    cols = data_columns(df, id_column)
    filled = non_null_count(cols)
    aggs = [F.count(F.lit(1)).alias("__rows"), F.min(filled).alias("__min"), F.max(filled).alias("__max")]
    aggs += [F.count(col_of(c)).alias(f"__c{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).first()
    rows = row["__rows"]
    non_null = [row[f"__c{i}"] for i in range(len(cols))]
    return summarised(rows, cols, non_null, row["__min"], row["__max"], sparse_share)


def summarised(rows: int, columns: list[str], non_null: list[int], min_filled: int | None, max_filled: int | None,
               sparse_share: float = 0.8) -> FillSummary:
    """The summary of counts already taken, with its sparse columns marked."""
    # sparse: NULL count at least sparse_share of the rows (at least, not more than),
    # compared in exact fractions so 80% of 15 rows is 12, not 12.000000000000002
    share = Fraction(str(sparse_share))
    sparse = [rows > 0 and (rows - n) * share.denominator >= share.numerator * rows for n in non_null]
    return FillSummary(rows, columns, non_null, min_filled, max_filled, sparse)


TRAILING_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("null_share", T.DoubleType()),
])


def trailing_sparse_columns(spark: SparkSession, tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """The trailing run of mostly-NULL columns of each table, one row per column."""
    rows = []
    for name, df in tables.items():
        s = fill_summary(df, id_column)
        for i in s.trailing_sparse():
            rows.append((name, i + 1, s.columns[i], (s.rows - s.non_null[i]) / s.rows))
    return spark.createDataFrame(rows, TRAILING_SCHEMA)


def row_fill_histogram(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """Rows per number of filled data fields, per table."""
    out = None
    for name, df in tables.items():
        filled = non_null_count(data_columns(df, id_column)).cast("int").alias("filled")
        part = df.groupBy(filled).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "filled", "rows")
        out = part if out is None else out.unionByName(part)
    return out


OVERFLOW_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("sparse_tail", T.BooleanType()),
    T.StructField("uneven", T.BooleanType()),
    T.StructField("generic_names", T.BooleanType()),
    T.StructField("verdict", T.BooleanType()),
    T.StructField("overflow_columns", T.ArrayType(T.StringType())),
    T.StructField("anchor", T.StringType()),
])


@dataclass
class OverflowFinding:
    dataset: str
    sparse_tail: bool
    uneven: bool
    generic_names: bool
    verdict: bool
    overflow_columns: list[str]
    anchor: str | None

    def as_row(self):
        return (self.dataset, self.sparse_tail, self.uneven, self.generic_names, self.verdict,
                self.overflow_columns, self.anchor)


def detect_overflow(name: str, df: DataFrame, id_column: str = "row_id") -> OverflowFinding:
    """Three indicators that fields spilled into extra columns, a verdict, the columns and the anchor."""
    return overflow_of(name, fill_summary(df, id_column))


def overflow_of(name: str, s: FillSummary) -> OverflowFinding:
    """The same decision from a summary that is at hand."""
    if s.rows == 0:
        return OverflowFinding(name, False, False, False, False, [], None)
    tail = s.trailing_sparse()
    uneven = (s.max_filled - s.min_filled) >= 2
    generic = [i for i, c in enumerate(s.columns) if re.match(GENERIC_NAME_PATTERN, c, re.IGNORECASE)]
    indicators = [bool(tail), uneven, bool(generic)]
    verdict = sum(indicators) >= 2 or uneven
    overflow = tail + [i for i in generic if i not in tail]
    first = min(overflow) if overflow else None
    anchor = s.columns[first - 1] if first is not None and first > 0 else None
    return OverflowFinding(name, bool(tail), uneven, bool(generic), verdict,
                           [s.columns[i] for i in overflow], anchor)


def overflow_detect(spark: SparkSession, tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    rows = [detect_overflow(name, df, id_column).as_row() for name, df in tables.items()]
    return spark.createDataFrame(rows, OVERFLOW_SCHEMA)


def overflow_flag(df: DataFrame, id_column: str = "row_id", flag: str = "is_shifted") -> DataFrame:
    """Drop the trailing sparse columns and flag rows that held non-blank text in any of them."""
    s = fill_summary(df, id_column)
    dropped = [s.columns[i] for i in s.trailing_sparse()]
    shifted = F.lit(False)
    for c in dropped:
        shifted = shifted | F.coalesce(text.strip(c) != F.lit(""), F.lit(False))
    return df.withColumn(flag, shifted).drop(*dropped)


def era_parts(column: str | Column) -> tuple[Column, Column]:
    """(digits, era marker as written) for an era value, else (NULL, NULL)."""
    c = col_of(column)
    is_suffix = c.rlike(ERA_SUFFIX)
    is_prefix = c.rlike(ERA_PREFIX)
    digits = F.when(is_suffix, F.regexp_extract(c, ERA_SUFFIX, 1)).when(
        is_prefix, F.regexp_extract(c, ERA_PREFIX, 2))
    marker = F.when(is_suffix, F.regexp_extract(c, ERA_SUFFIX, 2)).when(
        is_prefix, F.regexp_extract(c, ERA_PREFIX, 1))
    return digits, marker


def era_kind(marker: Column) -> Column:
    """'BC' for BC/BCE markers, 'AD' for AD/CE markers, from the marker without dots."""
    m = F.upper(F.replace(marker, F.lit("."), F.lit("")))
    return F.when(m.isin("BC", "BCE"), F.lit("BC")).when(m.isin("AD", "CE"), F.lit("AD"))


def era_detect(df: DataFrame, column: str = "founded", order_by: str = "row_id", samples: int = 10) -> DataFrame:
    """Counts of era-marked years, the BC/AD split and the first samples by row order. One row."""
    require(df, column, order_by)
    c = col_of(column)
    digits, marker = era_parts(c)
    kind = era_kind(marker)
    counts = df.agg(
        F.count(c).alias("total"),
        F.count(digits).alias("era_rows"),
        F.count_if(kind == "BC").alias("bc_rows"),
        F.count_if(kind == "AD").alias("ad_rows"),
    ).withColumn("era_pct", F.when(F.col("total") > 0, F.round(
        (F.col("era_rows") * 100).cast("decimal(38,10)") / F.col("total"), 1).cast("double")).otherwise(F.lit(0.0)))
    # top-k by row order: Spark keeps only the first rows of each partition before merging
    first = df.filter(digits.isNotNull()).orderBy(col_of(order_by)).limit(samples)
    sampled = first.agg(F.sort_array(F.collect_list(F.struct(col_of(order_by).alias("o"), c.alias("v")))).alias("s"))
    sampled = sampled.select(F.transform("s", lambda x: x["v"]).alias("samples"))
    # both sides hold exactly one row
    return counts.withColumn("__one", F.lit(1)).join(sampled.withColumn("__one", F.lit(1)), "__one", "left").select(
        "total", "era_rows", "era_pct", "bc_rows", "ad_rows",
        F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def era_extract(df: DataFrame, column: str = "founded", into: str | None = None) -> DataFrame:
    """Move the era of each era value into its own column, leaving the digits; other values stay."""
    require(df, column)
    target = into or ("era" if "era" not in df.columns else f"{column}_era")
    digits, marker = era_parts(column)
    return df.withColumns({column: F.coalesce(digits, col_of(column)), target: marker})


def era_counts(df: DataFrame, era_column: str = "era") -> DataFrame:
    """Rows per era value after extraction (NULL for values without an era)."""
    return df.groupBy(era_column).agg(F.count(F.lit(1)).alias("rows"))

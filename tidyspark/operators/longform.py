"""Long form of loaded tables: one row per (dataset, column, value).

Per-column audits over many columns run as one grouped job on the long form
instead of one job per column. ``value_counts`` groups by exact value with a
map-side partial aggregate, so a value that fills a third of a column is
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of

KEY = ["dataset", "column_name"]


def long_form(tables: dict[str, DataFrame], id_column: str = "row_id", keep_id: bool = False) -> DataFrame:
    """(dataset, column_name, value[, row_id]) for every data cell of every table, value as text."""
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c != id_column]
        if not cols:
            continue
        ids = [col_of(id_column).alias(id_column)] if keep_id else []
        stacked = df.select(*ids, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value")) for c in cols
        ])).alias("__cell"))
        part = stacked.select(F.lit(name).alias("dataset"), F.col("__cell.column_name").alias("column_name"),
                              F.col("__cell.value").alias("value"), *([id_column] if keep_id else []))
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """(dataset, column_name, value, rows): rows per exact value, NULL as its own group."""
    return long_form(tables, id_column).groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_counts(counts: DataFrame) -> DataFrame:
    """(dataset, column_name, distinct_values): distinct non-NULL values per column.

    The count reads ``rows`` as well (always positive), so this branch asks the
    grouped cells for the same columns as every other consumer and Spark reuses one
    shuffle of the long form instead of computing it again.
    """
    return counts.groupBy(*KEY).agg(F.count(F.when(F.col("rows") > 0, F.col("value"))).alias("distinct_values"))


def top_per_column(counts: DataFrame, k: int, extra_keys: list[str] | None = None) -> DataFrame:
    """Rank values per column by rows descending, then value ascending (NULL last); keep ranks 1..k.

    The rank filter lets Spark keep only the top rows of each partition before the
    shuffle (a partial window group limit), so a column with millions of distinct
    values sends at most ``k`` rows per partition.
    """
    from pyspark.sql import Window

    keys = KEY + (extra_keys or [])
    w = Window.partitionBy(*keys).orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

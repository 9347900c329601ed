"""Column profiles: types, NULL shares, distinct counts, type suggestions, top values.

Counters for every column come from one wide aggregate (one scan, one row per
partition shuffled); distinct counts and top values come from the grouped long
form, where map-side combining collapses repeated values before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, text
from ..functions.text import col_of
from . import longform
from .steps import require


def _rows_of(agg_row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn the one-row result of a wide aggregate into one row per column."""
    return agg_row_df.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: type name, row count, NULL percentage and an approximate distinct count.

    One scan; HyperLogLog++ sketches merge map-side, so the cost does not grow
    with the number of distinct values.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(col_of(c)).alias(f"__n{i}"), F.approx_count_distinct(col_of(c), rsd).alias(f"__d{i}")]
    agg = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = F.col("__rows")
    structs = [F.struct(
        F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), rows.alias("rows"),
        F.when(rows > 0, (rows - F.col(f"__n{i}")) * 100.0 / rows).otherwise(F.lit(0.0)).alias("null_pct"),
        F.col(f"__d{i}").alias("approx_distinct")) for i, c in enumerate(cols)]
    return _rows_of(agg, structs)


def schema_profile_exact(df: DataFrame) -> DataFrame:
    """Per column: type name, rows, NULLs, NULL percentage and the exact distinct count."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(col_of(c)).alias(f"__n{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    rows = F.col("__rows")
    base = _rows_of(counts, [F.struct(
        F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), rows.alias("rows"),
        (rows - F.col(f"__n{i}")).alias("nulls"),
        F.when(rows > 0, (rows - F.col(f"__n{i}")) * 100.0 / rows).otherwise(F.lit(0.0)).alias("null_pct"),
    ) for i, c in enumerate(cols)])
    distinct = longform.distinct_counts(longform.value_counts({"t": df}, id_column="")).select(
        "column_name", "distinct_values")
    # one row per column on both sides
    return base.join(F.broadcast(distinct), "column_name", "left").select(
        "column_name", "data_type", "rows", "nulls", "null_pct",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def number_rows(c: str | Column) -> Column:
    """True for values that are numbers once $, % and , are removed."""
    return text.num(text.without_number_symbols(c)).isNotNull()


def type_counts(df: DataFrame, id_column: str = "row_id", name: str = "t") -> DataFrame:
    """Per data column: rows, non-NULL, number-like and date-like value counts.

    The number and date tests run once per distinct value of a column (on the
    grouped long form) and are weighted by the value's row count.
    """
    cols = [(name, c) for c in df.columns if c != id_column]
    counts = longform.value_counts({name: df}, id_column)
    return _type_counts_from(counts, cols)


def _type_counts_from(counts: DataFrame, cols: list[tuple[str, str]]) -> DataFrame:
    """Per (dataset, column) counters from grouped cells; every listed column gets a row,
    with zeros when its table is empty."""
    v = F.col("value")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("rows")).otherwise(F.lit(0))).cast("bigint")

    per_col = counts.groupBy(*longform.KEY).agg(
        F.sum("rows").cast("bigint").alias("rows"), weighted(v.isNotNull()).alias("non_null"),
        weighted(v.isNotNull() & number_rows(v)).alias("number_rows"),
        weighted(v.isNotNull() & dates.is_date_text(v)).alias("date_rows"),
        F.count("value").alias("distinct_values"))
    # one row per column of the schema
    listed = counts.sparkSession.createDataFrame(
        [(d, c, i + 1) for i, (d, c) in enumerate(cols)], "dataset string, column_name string, position int")
    zero = F.lit(0).cast("bigint")
    return F.broadcast(listed).join(per_col, longform.KEY, "left").select(
        "dataset", "column_name", "position",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "non_null", "number_rows", "date_rows", "distinct_values")])


def _suggest(share: float):
    def over(count: str) -> Column:
        return (F.col("non_null") > 0) & (F.col(count) > F.lit(share) * F.col("non_null"))
    return over


def type_suggest(df: DataFrame, id_column: str = "row_id", share: float = 0.9) -> DataFrame:
    """Suggest Number and/or Date where more than ``share`` of the non-NULL values convert."""
    over = _suggest(share)
    return type_counts(df, id_column).select(
        "column_name", "non_null", "number_rows", "date_rows",
        over("number_rows").alias("suggest_number"), over("date_rows").alias("suggest_date"),
    ).withColumn("confidence", F.when(F.col("suggest_number") | F.col("suggest_date"), F.lit("high"))
                 .otherwise(F.lit("none")))


def profile_all(tables: dict[str, DataFrame], id_column: str = "row_id", share: float = 0.9) -> DataFrame:
    """Every data column of every table: rows, NULLs, exact distinct values and the type suggestion.

    One grouped pass over the long form of all tables answers every counter.
    """
    over = _suggest(share)
    counts = longform.value_counts(tables, id_column)
    cols = [(name, c) for name, df in tables.items() for c in df.columns if c != id_column]
    typed = _type_counts_from(counts, cols)
    suggestion = F.concat_ws(",", F.when(over("number_rows"), F.lit("number")), F.when(over("date_rows"), F.lit("date")))
    return typed.select(
        "dataset", "column_name", "rows", (F.col("rows") - F.col("non_null")).alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "number_rows", "date_rows", F.when(suggestion != "", suggestion).alias("suggestion"))


def value_distribution(df: DataFrame, column: str, top: int = 20) -> DataFrame:
    """Top values of one column by rows (NULL is a group), with the exact distinct count."""
    require(df, column)
    counts = df.groupBy(col_of(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ordered = counts.orderBy(F.desc("rows"), F.asc_nulls_last("value")).limit(top)
    # at most `top` rows: a single ordered window over them is cheap
    ranked = ordered.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc_nulls_last("value"))))
    distinct = counts.agg(F.count("value").alias("distinct_values")).withColumn("__one", F.lit(1))
    return ranked.withColumn("__one", F.lit(1)).join(distinct, "__one").select(
        "rank", "value", "rows", "distinct_values")


def value_distribution_all(tables: dict[str, DataFrame], id_column: str = "row_id", top: int = 20) -> DataFrame:
    """Top values of every data column of every table, in one grouped job, with distinct counts."""
    counts = longform.value_counts(tables, id_column)
    ranked = longform.top_per_column(counts, top)
    distinct = longform.distinct_counts(counts)
    return ranked.join(F.broadcast(distinct), longform.KEY).select(
        "dataset", "column_name", F.col("rank").cast("int").alias("rank"), "value", "rows", "distinct_values")

"""Audits of loaded all-text tables: type pollution, outliers, date formats, logic, validation.

Each audit works on every column at once: counters in one wide aggregate, and
grouped questions on the long form. Results are small DataFrames of findings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates, text
from ..functions.text import col_of
from . import longform, quantiles
from .steps import require

# The four formats whose mix marks a column as inconsistently written, in tie order.
MIXED_FORMATS = ["mdy", "dmy", "ymd", "ymd_slash"]


def type_pollution(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """The most common non-numeric values of a column, marking the recoverable ones."""
    require(df, column)
    c = col_of(column)
    polluted = df.filter(c.isNotNull() & text.num(c).isNull())
    counts = polluted.groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    first = counts.orderBy(F.desc("rows"), F.asc("value")).limit(top)
    # at most `top` rows
    w = Window.orderBy(F.desc("rows"), F.asc("value"))
    return first.select(F.row_number().over(w).alias("rank"), "value", "rows",
                        text.is_recoverable("value").alias("recoverable"))


def _typed_counts(tables: dict[str, DataFrame], id_column: str) -> DataFrame:
    """Grouped long form with a numeric flag per value: (dataset, column_name, value, rows, numeric)."""
    counts = longform.value_counts(tables, id_column).filter(F.col("value").isNotNull())
    return counts.withColumn("numeric", text.num("value").isNotNull())


def type_pollution_all(tables: dict[str, DataFrame], id_column: str = "row_id",
                       top: int = 3, recoverable_top: int = 5) -> DataFrame:
    """Per column with at least one number: top pollutants, plus recoverable ones among the next ranks."""
    counts = _typed_counts(tables, id_column)
    numeric_cols = counts.filter("numeric").select(*longform.KEY).distinct()
    polluted = counts.filter(~F.col("numeric")).join(F.broadcast(numeric_cols), longform.KEY, "left_semi")
    ranked = longform.top_per_column(polluted, recoverable_top).withColumn(
        "recoverable", text.is_recoverable("value"))
    keep = (F.col("rank") <= top) | F.col("recoverable")
    return ranked.filter(keep).select("dataset", "column_name", F.col("rank").cast("int").alias("rank"),
                                      "value", "rows", "recoverable")


def pollution_totals(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """(dataset, column_name, affected_rows): non-numeric values in columns that hold numbers."""
    counts = _typed_counts(tables, id_column)
    per_col = counts.groupBy(*longform.KEY).agg(
        F.sum(F.when(F.col("numeric"), F.col("rows"))).alias("numbers"),
        F.sum(F.when(~F.col("numeric"), F.col("rows"))).alias("affected_rows"))
    return per_col.filter((F.col("numbers") > 0) & (F.col("affected_rows") > 0)).select(
        *longform.KEY, F.col("affected_rows").cast("bigint").alias("affected_rows"))


def numeric_values(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """(dataset, column_name, v) for every data cell that is a number."""
    cells = longform.long_form(tables, id_column)
    return cells.select(*longform.KEY, text.num("value").alias("v")).filter(F.col("v").isNotNull())


def _fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q1") - F.col("q0")
    return q.select(*[c for c in q.columns if c not in ("q0", "q1")],
                    (F.col("q0") - 1.5 * iqr).alias("lower_fence"), (F.col("q1") + 1.5 * iqr).alias("upper_fence"),
                    iqr.alias("iqr"))


def outlier_fences(spark: SparkSession, values: DataFrame, keys: list[str], exact: bool = True,
                   weight: str | None = None) -> DataFrame:
    """Tukey fences per group of ``v``: exact quartiles, or sketch quartiles for very large tables.

    With ``weight``, each row stands for that many equal values (exact mode only).
    """
    if exact:
        q = quantiles.exact_quantiles(spark, values, keys, "v", [0.25, 0.75], weight=weight)
    else:
        q = quantiles.approx_quantiles(values, keys, "v", [0.25, 0.75])
    return _fences(q)


def numeric_value_counts(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """(dataset, column_name, v, rows): each distinct number of each column with its row count."""
    counts = longform.value_counts(tables, id_column).filter(F.col("value").isNotNull())
    return counts.select(*longform.KEY, text.num("value").alias("v"), "rows").filter(F.col("v").isNotNull())


def _outside(v: Column) -> Column:
    return (v < F.col("lower_fence")) | (v > F.col("upper_fence"))


def outlier_counts(spark: SparkSession, tables: dict[str, DataFrame], id_column: str = "row_id",
                   exact: bool = True) -> DataFrame:
    """Per numeric column with a non-zero IQR: fences to 2 decimals and the outlier count, when positive."""
    if exact:
        # exact quartiles and counts work on distinct numbers weighted by their rows; the
        # distinct table is read three times (extent, selection, counting), so it is kept
        values = numeric_value_counts(tables, id_column).persist(StorageLevel.MEMORY_AND_DISK)
        fences = outlier_fences(spark, values, longform.KEY, True, weight="rows").filter(F.col("iqr") != 0)
        outside = F.sum(F.when(_outside(F.col("v")), F.col("rows")).otherwise(F.lit(0))).cast("bigint")
    else:
        values = numeric_values(tables, id_column)
        fences = outlier_fences(spark, values, longform.KEY, False).filter(F.col("iqr") != 0)
        outside = F.count_if(_outside(F.col("v")))
    # one row per column
    counted = values.join(F.broadcast(fences), longform.KEY).groupBy(*longform.KEY).agg(
        outside.alias("outliers"),
        F.first("lower_fence").alias("lower_fence"), F.first("upper_fence").alias("upper_fence"))
    result = counted.filter(F.col("outliers") > 0).select(
        *longform.KEY, text.round_half_up_2(F.col("lower_fence")).alias("lower_fence"),
        text.round_half_up_2(F.col("upper_fence")).alias("upper_fence"), "outliers")
    if not exact:
        return result
    # computed now, so that no cached values outlive the call and answer for changed tables later
    rows = result.collect()
    values.unpersist()
    return spark.createDataFrame(rows, result.schema)


def outlier_rows(spark: SparkSession, df: DataFrame, column: str, id_column: str = "row_id",
                 samples: int = 5) -> DataFrame:
    """Fences from exact quartiles of one column and its first outlying rows (a zero IQR is kept)."""
    require(df, column, id_column)
    values = df.select(F.lit(column).alias("column_name"), text.num(column).alias("v")).groupBy(
        "column_name", "v").agg(F.count(F.lit(1)).alias("rows"))
    fences = outlier_fences(spark, values, ["column_name"], exact=True, weight="rows")
    flagged = df.select(col_of(id_column).alias(id_column), col_of(column).alias(column),
                        text.num(column).alias("value"), F.lit(column).alias("column_name"))
    # one row
    flagged = flagged.join(F.broadcast(fences), "column_name")
    outside = flagged.filter(_outside(F.col("value")))
    total = outside.agg(F.count(F.lit(1)).alias("outliers")).withColumn("__one", F.lit(1))
    first = outside.orderBy(id_column).limit(samples).withColumn("__one", F.lit(1))
    return first.join(total, "__one").select(id_column, column, "value", "lower_fence", "upper_fence", "outliers")


def date_formats(df: DataFrame, column: str) -> DataFrame:
    """How many values match each of five date formats; mixed when more than one matches."""
    require(df, column)
    c = col_of(column)
    counts = {f: F.count_if(c.isNotNull() & dates.parse_format(c, f).isNotNull()).alias(f) for f in dates.AUDIT_FORMATS}
    ambiguous = F.count_if(dates.parse_format(c, "mdy").isNotNull() & dates.parse_format(c, "dmy").isNotNull())
    agg = df.agg(*counts.values(), ambiguous.alias("ambiguous_rows"))
    used = sum((F.when(F.col(f) > 0, 1).otherwise(0) for f in dates.AUDIT_FORMATS), F.lit(0))
    return agg.select(*dates.AUDIT_FORMATS, (used > 1).alias("mixed"), "ambiguous_rows")


def mixed_date_counts(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """Per column: values matching each of the four formats and any of them.

    The format tests run once per distinct value of a column (on the grouped long
    form) and are weighted by how many rows hold the value.
    """
    counts = longform.value_counts(tables, id_column).filter(F.col("value").isNotNull())
    parsed = {f: dates.parse_format("value", f).isNotNull() for f in MIXED_FORMATS}
    any_match = parsed[MIXED_FORMATS[0]]
    for f in MIXED_FORMATS[1:]:
        any_match = any_match | parsed[f]

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("rows")).otherwise(F.lit(0))).cast("bigint")

    out = counts.groupBy(*longform.KEY).agg(*[weighted(c).alias(f) for f, c in parsed.items()],
                                            weighted(any_match).alias("any_format"))
    used = sum((F.when(F.col(f) > 0, 1).otherwise(0) for f in MIXED_FORMATS), F.lit(0))
    return out.withColumn("formats_used", used)


def mixed_dates_all(tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """Columns whose dates are written in more than one of the four formats."""
    counts = mixed_date_counts(tables, id_column)
    return counts.filter(F.col("formats_used") > 1).select("dataset", "column_name", *MIXED_FORMATS)


def _top_format_count() -> Column:
    # ties go to the earlier format; only the count matters here
    return F.greatest(*[F.col(f) for f in MIXED_FORMATS])


AUDIT_SCHEMA = "dataset string, category string, column_name string, affected_rows bigint"


def audit_all(spark: SparkSession, tables: dict[str, DataFrame], id_column: str = "row_id") -> DataFrame:
    """Type pollution, outliers and mixed date formats as one findings table."""
    pollution = pollution_totals(tables, id_column).select(
        "dataset", F.lit("type_pollution").alias("category"), "column_name", "affected_rows")
    outliers = outlier_counts(spark, tables, id_column).select(
        "dataset", F.lit("outliers").alias("category"), "column_name", F.col("outliers").alias("affected_rows"))
    mixed = mixed_date_counts(tables, id_column).filter(F.col("formats_used") > 1).select(
        "dataset", F.lit("mixed_dates").alias("category"), "column_name",
        (F.col("any_format") - _top_format_count()).cast("bigint").alias("affected_rows"))
    return pollution.unionByName(outliers).unionByName(mixed)


_COMPARE = {
    "<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b,
    "=": lambda a, b: a == b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
    "before": lambda a, b: a < b, "after": lambda a, b: a > b, "equals": lambda a, b: a == b,
    "not_equals": lambda a, b: a != b,
}


def logic_violation(a: str, b: str, op: str) -> Column:
    """True where ``a op b`` holds comparing as numbers or as dates (a row that converts neither way never holds)."""
    if op not in _COMPARE:
        raise ValueError(f"unsupported operator {op!r}; use one of {', '.join(_COMPARE)}")
    cmp = _COMPARE[op]
    as_num = cmp(text.num(a), text.num(b))
    as_day = cmp(dates.day(a), dates.day(b))
    return F.coalesce(as_num, F.lit(False)) | F.coalesce(as_day, F.lit(False))


def column_logic(df: DataFrame, a: str, b: str, op: str, id_column: str = "row_id") -> DataFrame:
    """Rows where ``a op b`` holds: the operator names the violation, e.g. ship_date < order_date."""
    require(df, a, b, id_column)
    return df.filter(logic_violation(a, b, op))


# Spellings that validation accepts as booleans.
BOOLEAN_WORDS = ["true", "false", "t", "f", "yes", "no", "y", "n", "1", "0"]
NUMERIC_TYPES = {"double", "float", "bigint", "long", "int", "integer", "smallint", "decimal"}


@text.by_name
def validation_value(column: str, target_type: str) -> tuple[Column, Column]:
    """(converts, number) for a non-NULL value of a column, as text, under a target type."""
    c = col_of(column).cast("string")
    t = target_type.lower()
    if t in ("double", "float", "decimal"):
        n = text.num(c)
        return n.isNotNull(), n
    if t in ("bigint", "long"):
        n = text.whole_bigint(c)
        return n.isNotNull(), n.cast("double")
    if t in ("int", "integer"):
        n = text.whole_int(c)
        return n.isNotNull(), n.cast("double")
    if t == "date":
        return dates.day(c).isNotNull(), F.lit(None).cast("double")
    if t == "boolean":
        return F.lower(text.strip(c)).isin(BOOLEAN_WORDS), F.lit(None).cast("double")
    return F.lit(True), F.lit(None).cast("double")


VALIDATE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("target_type", T.StringType()), T.StructField("nulls", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField("out_of_range", T.LongType()),
    T.StructField("lowest", T.DoubleType()), T.StructField("highest", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])


def validate_table(name: str, df: DataFrame, targets: list[tuple]) -> DataFrame:
    """One row per (column, target type, min, max) target: NULLs, failed conversions, range, pass.

    Each conversion is computed once per row in a projection, then all targets of a
    table are counted in one aggregate over those simple columns. A missing column fails.
    """
    present = tuple(t[0] in df.columns for t in targets)
    if not targets:
        return df.sparkSession.createDataFrame([], VALIDATE_SCHEMA)
    projected, aggs, structs = _validation_exprs(name, tuple(tuple(t) for t in targets), present)
    proj = df.select(*projected) if projected else df.select(F.lit(1).alias("__none"))
    return proj.agg(*aggs).select(F.inline(F.array(*structs)))


@text.by_name
def _validation_exprs(name: str, targets: tuple, present: tuple) -> tuple[list, list, list]:
    """The projection, aggregates and result structs of a validation (built once per table shape)."""
    projected, aggs, structs = [], [F.count(F.lit(1)).alias("__rows")], []
    for i, ((column, target_type, low, high), here) in enumerate(zip(targets, present)):
        head = [F.lit(name).alias("dataset"), F.lit(column).alias("column_name"), F.lit(target_type).alias("target_type")]
        if not here:
            structs.append(F.struct(
                *head, *[F.lit(None).cast("bigint").alias(x) for x in ("nulls", "failures", "out_of_range")],
                *[F.lit(None).cast("double").alias(x) for x in ("lowest", "highest")], F.lit(False).alias("passed")))
            continue
        c = col_of(column)
        converts, number = validation_value(column, target_type)
        projected += [c.isNull().alias(f"__null{i}"), (c.isNotNull() & ~converts).alias(f"__fail{i}"),
                      F.when(c.isNotNull() & converts, number).alias(f"__n{i}")]
        n = F.col(f"__n{i}")
        outside = F.lit(False)
        if low is not None:
            outside = outside | (n < F.lit(float(low)))
        if high is not None:
            outside = outside | (n > F.lit(float(high)))
        aggs += [F.count_if(F.col(f"__null{i}")).alias(f"__null{i}"), F.count_if(F.col(f"__fail{i}")).alias(f"__fail{i}"),
                 F.count_if(F.coalesce(outside, F.lit(False))).alias(f"__oor{i}"),
                 F.min(n).alias(f"__lo{i}"), F.max(n).alias(f"__hi{i}")]
        numeric = target_type.lower() in NUMERIC_TYPES
        passed = (F.col(f"__null{i}") == 0) & (F.col(f"__fail{i}") == 0) & (F.col(f"__oor{i}") == 0)
        structs.append(F.struct(
            *head, F.col(f"__null{i}").alias("nulls"), F.col(f"__fail{i}").alias("failures"),
            F.col(f"__oor{i}").alias("out_of_range"),
            (F.col(f"__lo{i}") if numeric else F.lit(None).cast("double")).alias("lowest"),
            (F.col(f"__hi{i}") if numeric else F.lit(None).cast("double")).alias("highest"),
            passed.alias("passed")))
    return projected, aggs, structs


def target_rows(targets: DataFrame) -> list:
    """The distinct rows of a targets table (it describes columns, so it is small)."""
    return targets.select("dataset", "column_name", "target_type", "min_value", "max_value").distinct().collect()


def validate_tables(tables: dict[str, DataFrame], targets: DataFrame | list) -> DataFrame:
    """Validate each table against its rows of a targets table (dataset, column_name, target_type,
    min_value, max_value); ``ready`` is true when every target of the dataset passed.

    The targets table describes columns, so it is small by construction; it is read
    to the driver to build one aggregate per table.
    """
    wanted = target_rows(targets) if isinstance(targets, DataFrame) else targets
    parts = []
    for name, df in tables.items():
        rows = sorted((r["column_name"], r["target_type"], r["min_value"], r["max_value"])
                      for r in wanted if r["dataset"] == name)
        if rows:
            parts.append(validate_table(name, df, rows))
    if not parts:
        first = next(iter(tables.values()))
        return first.sparkSession.createDataFrame([], VALIDATE_SCHEMA).withColumn("ready", F.lit(None).cast("boolean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # a handful of rows per dataset
    ready = F.min(F.col("passed").cast("int")).over(Window.partitionBy("dataset")) == 1
    return out.withColumn("ready", ready)

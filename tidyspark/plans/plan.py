"""Cleaning plans: ordered steps applied to a table without losing a row.

A plan is a list of ``Step`` records (op, target, arg1, arg2), the same shape as a
stored plan table. Applying a plan folds its steps into one lazy DataFrame: each
step is a projection, so Catalyst collapses the whole plan into a single pass.
A step that cannot run (unknown op, missing column, bad argument, a strict cast
that would fail) is logged as ``error`` and skipped; a step that would change the
row count is ``blocked``; the remaining steps still run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..functions.text import col_of
from ..operators import steps, structure


@dataclass(frozen=True)
class Step:
    op: str
    target: str
    arg1: str | None = None
    arg2: str | None = None
    step_no: int = 0


def _num_arg(value: str | None, default: float | None = None) -> float | None:
    if value is None or value == "":
        return default
    return float(value)


def _update_where(df: DataFrame, s: Step) -> DataFrame:
    # old value, new value: the old one is met whatever its case and outer spaces
    cond = F.lower(text.strip(s.target)) == F.lit((s.arg1 or "").lower())
    return steps.update_where(df, s.target, s.arg2, cond)


def _bucket(df: DataFrame, s: Step) -> DataFrame:
    bounds = [float(x) for x in (s.arg1 or "").split("|") if x != ""]
    labels = (s.arg2 or "").split("|")
    return steps.bucket_values(df, s.target, bounds, labels, "unknown", f"{s.target}_size")


def _concat(df: DataFrame, s: Step) -> DataFrame:
    return steps.concat_columns(df, [s.target, s.arg1], s.arg2 if s.arg2 is not None else " ",
                                f"{s.target}_{s.arg1}")


# How each op of a stored plan maps onto a step function.
STEP_OPS: dict[str, Callable[[DataFrame, Step], DataFrame]] = {
    "update_where": _update_where,
    "rename_column": lambda df, s: steps.rename_column(df, s.target, s.arg1),
    "add_column": lambda df, s: steps.add_column(df, s.target, s.arg1 or "string", s.arg2),
    "drop_column": lambda df, s: steps.drop_column(df, s.target),
    "cast_strict": lambda df, s: steps.cast_strict(df, s.target, s.arg1 or "double"),
    "cast_safe": lambda df, s: steps.cast_safe(df, s.target, s.arg1 or "double"),
    "null_uncastable": lambda df, s: steps.null_uncastable(df, s.target, s.arg1 or "double"),
    "fill_nulls": lambda df, s: steps.fill_nulls(df, s.target, s.arg1),
    "null_placeholders": lambda df, s: steps.null_placeholders(df, s.target),
    "null_if": lambda df, s: steps.null_if(df, s.target, s.arg1 or ""),
    "trim_whitespace": lambda df, s: steps.trim_whitespace(df, s.target, (s.arg1 or "") == "collapse"),
    "replace_text": lambda df, s: steps.replace_text(df, s.target, s.arg1 or "", s.arg2 or ""),
    "regex_replace": lambda df, s: steps.regex_replace(df, s.target, s.arg1 or "", s.arg2 or ""),
    "regex_extract": lambda df, s: steps.regex_extract(df, s.target, s.arg1 or "", int(_num_arg(s.arg2, 1))),
    "change_case": lambda df, s: steps.change_case(df, s.target, s.arg1 or "lower"),
    "substring": lambda df, s: steps.substring(df, s.target, int(_num_arg(s.arg1, 1)), int(_num_arg(s.arg2, 1))),
    "title_case": lambda df, s: steps.title_case(df, s.target, int(_num_arg(s.arg1, 3))),
    "null_out_of_range": lambda df, s: steps.null_out_of_range(df, s.target, _num_arg(s.arg1), _num_arg(s.arg2)),
    "round_values": lambda df, s: steps.round_values(df, s.target, int(_num_arg(s.arg1, 2))),
    "abs_values": lambda df, s: steps.abs_values(df, s.target),
    "standardize_dates": lambda df, s: steps.standardize_dates(df, s.target),
    "format_dates": lambda df, s: steps.format_dates(df, s.target, s.arg1 or "yyyy-MM-dd", s.arg2 or "yyyy-MM-dd"),
    "flag_duplicates": lambda df, s: steps.flag_duplicates(df, [s.target]),
    "bucket_values": _bucket,
    "normalize_booleans": lambda df, s: steps.normalize_booleans(df, s.target),
    "number_words": lambda df, s: steps.number_words(df, s.target),
    "strip_number_symbols": lambda df, s: steps.strip_number_symbols(df, s.target),
    "concat_columns": _concat,
    "epoch_seconds": lambda df, s: steps.epoch_seconds(df, s.target),
    "era_extract": lambda df, s: structure.era_extract(df, s.target),
}

# Operations that would add or remove rows; a plan may never run them.
ROW_CHANGING_OPS = {"explode_rows", "delete_rows", "drop_rows", "filter_rows", "drop_duplicates", "dedupe",
                    "sample_rows", "limit_rows", "delete_where"}

LOG_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()), T.StructField("op", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])


@dataclass
class PlanResult:
    table: DataFrame
    log: list[tuple]


def apply_step(df: DataFrame, s: Step) -> tuple[DataFrame, str, str | None]:
    """(new table, status, message) for one step; the table is unchanged unless the status is ok."""
    if s.op in ROW_CHANGING_OPS:
        return df, "blocked", f"{s.op} would change the number of rows"
    builder = STEP_OPS.get(s.op)
    if builder is None:
        return df, "error", f"unknown operation {s.op!r}"
    try:
        out = builder(df, s)
        out.schema  # resolve now, so analysis errors are caught here
    except (steps.StepError, AnalysisException, ValueError, TypeError) as e:
        return df, "error", str(e).splitlines()[0]
    return out, "ok", None


def apply_plan(df: DataFrame, plan: Sequence[Step]) -> PlanResult:
    """Run the steps in order; failed steps are skipped and logged, the rest go on."""
    log = []
    for i, s in enumerate(plan, start=1):
        df, status, message = apply_step(df, s)
        log.append((s.step_no or i, s.op, s.target, status, message))
    return PlanResult(df, log)


def plans_from_table(plan_steps: DataFrame) -> dict[int, tuple[str, list[Step]]]:
    """Stored plans by plan id: (dataset, steps in step order). A plan table is small by nature."""
    rows = plan_steps.dropDuplicates(["plan_id", "step_no"]).orderBy("plan_id", "step_no").collect()
    plans: dict[int, tuple[str, list[Step]]] = {}
    for r in rows:
        dataset, ss = plans.setdefault(r["plan_id"], (r["dataset"], []))
        ss.append(Step(r["op"], r["target"], r["arg1"], r["arg2"], r["step_no"]))
    return plans


def _as_text_map(df: DataFrame, id_column: str) -> DataFrame:
    cols = [c for c in df.columns if c != id_column]
    pairs = [x for c in cols for x in (F.lit(c), col_of(c).cast("string"))]
    return df.select(col_of(id_column).alias(id_column), F.create_map(*pairs).alias("values"))


def preview(df: DataFrame, plan: Sequence[Step], id_column: str = "row_id", rows: int = 10) -> tuple[DataFrame, list]:
    """The first rows (by row id) before and after the whole plan, and the step log.

    The plan runs on the whole table (a step such as duplicate flagging depends on
    other rows); only the chosen rows are then picked, by a semi-join on ten ids.
    """
    result = apply_plan(df, plan)
    first = df.select(id_column).orderBy(id_column).limit(rows)
    before = _as_text_map(df.join(first, id_column, "left_semi"), id_column).withColumnRenamed("values", "before")
    after = _as_text_map(result.table.join(first, id_column, "left_semi"), id_column).withColumnRenamed(
        "values", "after")
    return before.join(after, id_column, "full"), result.log


def impact(df: DataFrame, plan: Sequence[Step], id_column: str = "row_id",
           with_table: bool = False) -> tuple[DataFrame, list] | tuple[DataFrame, list, DataFrame]:
    """Rows changed by each step, all counted in one aggregate over the planned table.

    Before each step the target's current value is kept aside; after it, the
    step's output value. A row counts for a step when the two differ (NULL-safe,
    compared as text); a new column is compared with NULL, a dropped one with NULL.
    """
    log = []
    counters = []
    current = df
    for i, s in enumerate(plan, start=1):
        before = f"__b{i}"
        current = current.withColumn(before, col_of(s.target).cast("string") if s.target in current.columns
                                     else F.lit(None).cast("string"))
        out, status, message = apply_step(current, s)
        log.append((s.step_no or i, s.op, s.target, status, message))
        if status == "ok":
            produced = [c for c in out.columns if c not in current.columns]
            target = s.target if s.target in out.columns else (s.arg1 if s.op == "rename_column" else None)
            if produced and s.op != "rename_column":
                target = produced[0]
            after = col_of(target).cast("string") if target and target in out.columns else F.lit(None).cast("string")
            current = out.withColumn(f"__a{i}", after)
            counters.append(F.count_if(~F.col(before).eqNullSafe(F.col(f"__a{i}"))).alias(f"s{s.step_no or i}"))
        else:
            counters.append(F.lit(0).cast("bigint").alias(f"s{s.step_no or i}"))
    counts = current.agg(*counters) if counters else current.agg(F.count(F.lit(1)).alias("__rows")).select()
    if with_table:
        helpers = [c for c in current.columns if c.startswith("__b") or c.startswith("__a")]
        return counts, log, current.drop(*helpers)
    return counts, log


PRESERVATION_SCHEMA = "input_rows long, output_rows long, lost_ids long, added_ids long, repeated_ids long, preserved boolean"


def id_fingerprint(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """One row that stands for all ids of a table, in any order: their number and two sums of 64-bit hashes."""
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), col_of(id_column)).cast("decimal(28,0)")).alias(seed)
    return df.agg(F.count(F.lit(1)).alias("rows"), total("one"), total("two"))


def rows_preserved(before: DataFrame, after: DataFrame, id_column: str = "row_id") -> DataFrame:
    """One row: input and output rows, ids lost, ids added, ids repeated, and whether the rows are intact.

    Equal fingerprints settle the usual case in one aggregate, without a shuffle of ids; an id that the
    input repeats may then stay repeated. Only tables whose fingerprints differ are compared id by id.
    """
    first, second = id_fingerprint(before, id_column).union(id_fingerprint(after, id_column)).collect()
    if first == second:
        return before.sparkSession.createDataFrame([(first["rows"], second["rows"], 0, 0, 0, True)], PRESERVATION_SCHEMA)
    return differing_rows(before, after, id_column)


def differing_rows(before: DataFrame, after: DataFrame, id_column: str = "row_id") -> DataFrame:
    """What ``rows_preserved`` returns, counted exactly: ids are counted on both sides and matched by a full join."""
    b = before.groupBy(col_of(id_column).alias("__id")).agg(F.count(F.lit(1)).alias("nb"))
    a = after.groupBy(col_of(id_column).alias("__id")).agg(F.count(F.lit(1)).alias("na"))
    m = b.join(a, "__id", "full")
    out = m.agg(
        F.coalesce(F.sum("nb"), F.lit(0)).alias("input_rows"), F.coalesce(F.sum("na"), F.lit(0)).alias("output_rows"),
        F.count_if(F.col("na").isNull()).alias("lost_ids"), F.count_if(F.col("nb").isNull()).alias("added_ids"),
        F.count_if((F.col("na") > 1) | (F.col("nb") > 1)).alias("repeated_ids"))
    ok = (F.col("lost_ids") == 0) & (F.col("added_ids") == 0) & (F.col("repeated_ids") == 0) & (
        F.col("input_rows") == F.col("output_rows"))
    return out.withColumn("preserved", ok)


class RowsNotPreserved(RuntimeError):
    pass


def require_rows_preserved(before: DataFrame, after: DataFrame, id_column: str = "row_id") -> dict:
    """Raise ``RowsNotPreserved`` unless the output holds exactly the input's row ids, once each."""
    r = rows_preserved(before, after, id_column).first().asDict()
    if not r["preserved"]:
        raise RowsNotPreserved(f"cleaned table changed its rows: {r}")
    return r


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a follow-up question in Spark SQL over named tables (referenced as ``{name}``).

    The text is wrapped as a subquery, so only a query can run (a command does not
    parse there). An unknown column raises an error that lists the available ones.
    """
    wrapped = f"SELECT * FROM ({query}) AS answer"
    try:
        out = spark.sql(wrapped, **tables)
        out.schema
    except AnalysisException as e:
        available = {name: df.columns for name, df in tables.items()}
        raise ValueError(f"{str(e).splitlines()[0]}; available columns: {available}") from e
    return out


def page(df: DataFrame, offset: int = 0, limit: int = 100, id_column: str = "row_id") -> DataFrame:
    """One page of rows in row-id order (1 to 500 rows) with the table's total row count on each row."""
    if not 1 <= limit <= 500:
        raise ValueError("a page holds 1 to 500 rows")
    rows = df.orderBy(col_of(id_column)).offset(int(offset)).limit(int(limit))
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("__one", F.lit(1))
    # the right side is a single row
    return rows.withColumn("__one", F.lit(1)).join(total, "__one").drop("__one")

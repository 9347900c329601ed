"""Standard cleaning of the two loaded tables, and rule-chosen plans for any table.

The standard cleans apply a fixed rule order (trim, placeholders, number words
and symbols, dates, casing, typed casts, duplicate flags) and produce typed
columns. ``auto_plan`` chooses steps from a table's own findings instead. Both
check that no row was lost and validate the result against intended types.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text
from ..functions.text import col_of
from ..operators import audit, longform, patterns, profile, steps, structure
from .plan import Step, apply_plan, require_rows_preserved

log = logging.getLogger(__name__)

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(c: Column) -> Column:
    """A date from text already in yyyy-MM-dd form, else NULL."""
    return F.when(c.rlike(ISO_DAY), c.try_cast("date"))


def _trim_collapse(c: Column) -> Column:
    return F.regexp_replace(text.strip(c), " {2,}", " ")


def _placeholders_to_null(c: Column) -> Column:
    return F.when(~F.lower(text.strip(c)).isin(text.CLEAN_PLACEHOLDERS), c)


def _title(c: Column, code_len: int = 3) -> Column:
    return F.when(F.length(text.strip(c)) <= code_len, F.upper(c)).otherwise(F.initcap(c))


def _number_text(c: Column) -> Column:
    """number words to digits, then $, % and thousands commas dropped where that leaves a number."""
    worded = F.coalesce(text.number_word_value(c), c)
    return steps.symbols_stripped(worded)


def _boolean(c: Column) -> Column:
    return text.boolean_text(c).cast("boolean")


STAFF_COLUMNS = ["row_id", "full_name", "department", "join_date", "salary", "active", "is_duplicate"]
ORDER_COLUMNS = ["row_id", "priority", "amount", "order_date", "ship_date", "is_open", "is_duplicate", "founded", "era"]


def staff_clean(df: DataFrame) -> DataFrame:
    """The roster with trimmed names, canonical departments, ISO join dates, numeric
    salaries, boolean activity and duplicate-id flags; every row and every other column kept.

    ``STAFF_COLUMNS`` are the ones that it cleans or adds."""
    steps.require(df, "row_id", "id", "full_name", "department", "join_date", "salary", "active")
    typed = df.withColumns({
        "full_name": _trim_collapse(F.col("full_name")),
        "department": _title(_placeholders_to_null(F.col("department"))),
        "join_date": iso_date(dates.standardize_text("join_date")),
        "salary": text.num(_number_text(F.col("salary"))),
        "active": _boolean(F.col("active")),
    })
    return steps.flag_duplicates(typed, ["id"])


def order_clean(df: DataFrame) -> DataFrame:
    """The orders with canonical priorities, numeric amounts, ISO dates, boolean open flags,
    duplicate-reference flags and eras split from founding years; every row and every other
    column kept. ``ORDER_COLUMNS`` are the ones that it cleans or adds."""
    steps.require(df, "row_id", "order_ref", "priority", "amount", "order_date", "ship_date", "is_open", "founded")
    digits, marker = structure.era_parts("founded")
    typed = df.withColumns({
        "priority": _placeholders_to_null(F.upper(_trim_collapse(F.col("priority")))),
        "amount": text.num(_number_text(F.col("amount"))),
        "order_date": iso_date(dates.standardize_text("order_date")),
        "ship_date": iso_date(dates.standardize_text("ship_date")),
        "is_open": _boolean(F.col("is_open")),
        "founded": F.coalesce(digits, F.col("founded")), "era": marker,
    })
    return steps.flag_duplicates(typed, ["order_ref"])


@dataclass
class CheckedClean:
    table: DataFrame
    preservation: dict
    validation: DataFrame


def checked(before: DataFrame, after: DataFrame, name: str, targets: DataFrame | None) -> CheckedClean:
    """Refuse a cleaned table whose row ids changed, then validate it against its targets."""
    preservation = require_rows_preserved(before, after)
    validation = audit.validate_tables({name: after}, targets) if targets is not None else None
    return CheckedClean(after, preservation, validation)


@dataclass
class AutoPlan:
    steps: list[Step]
    reasons: list[str]


def auto_plan(name: str, df: DataFrame, id_column: str = "row_id", share: float = 0.9) -> AutoPlan:
    """Choose cleaning steps from the table's findings.

    Order: trim, placeholders, number words, number symbols, dates, title case,
    safe casts, duplicate flags. A step is added only where a finding calls for it,
    and a cast only where no non-NULL value would be lost. Outliers are reported,
    never changed.
    """
    tables = {name: df}
    cols = [c for c in df.columns if c != id_column]
    spaces = {r["column_name"] for r in patterns.whitespace_issues(tables, id_column).collect()}
    counts = longform.value_counts(tables, id_column)
    holders = {r["column_name"] for r in patterns.placeholder_counts(counts).select("column_name").distinct().collect()}
    casing = {r["column_name"] for r in patterns.casing_groups(counts).select("column_name").distinct().collect()}
    polluted = {r["column_name"] for r in audit.type_pollution_all(tables, id_column, top=1, recoverable_top=1).collect()}
    is_word = text.number_word_value(F.col("value")).isNotNull()
    has_symbols = text.num(F.col("value")).isNull() & text.num(text.without_number_symbols(F.col("value"))).isNotNull()
    found = counts.filter(F.col("column_name").isin(list(polluted))).groupBy("column_name").agg(
        F.coalesce(F.bool_or(is_word), F.lit(False)).alias("words"),
        F.coalesce(F.bool_or(has_symbols), F.lit(False)).alias("symbols")).collect()
    words = {r["column_name"] for r in found if r["words"]}
    symbols = {r["column_name"] for r in found if r["symbols"]}
    mixed = {r["column_name"] for r in audit.mixed_dates_all(tables, id_column).collect()}
    plan: list[Step] = []
    reasons: list[str] = []

    def add(op, target, arg1=None, arg2=None, why=""):
        plan.append(Step(op, target, arg1, arg2, len(plan) + 1))
        reasons.append(why)

    for c in cols:
        if c in spaces:
            add("trim_whitespace", c, "collapse", None, "outer or doubled spaces")
    for c in cols:
        if c in holders:
            add("null_placeholders", c, None, None, "placeholder spellings of missing values")
    for c in cols:
        if c in words:
            add("number_words", c, None, None, "number words in a numeric column")
    for c in cols:
        if c in symbols:
            add("strip_number_symbols", c, None, None, "currency, percent or thousands symbols")
    for c in cols:
        if c in mixed:
            add("standardize_dates", c, None, None, "dates written in several formats")
    for c in cols:
        if c in casing:
            add("title_case", c, "3", None, "values that differ only by case")
    cleaned = apply_plan(df, plan).table
    suggestions = profile.type_counts(cleaned, id_column).collect()
    for r in suggestions:
        c = r["column_name"]
        if r["non_null"] and r["number_rows"] > share * r["non_null"]:
            if steps.cast_failures(cleaned, c, "double") == 0:
                add("cast_safe", c, "double", None, "every value is a number")
    first = cols[0] if cols else None
    if first is not None:
        dup = df.agg(F.count(col_of(first)).alias("n"), F.count_distinct(col_of(first)).alias("d")).first()
        if dup["n"] and dup["d"] < dup["n"] and dup["d"] > share * dup["n"]:
            add("flag_duplicates", first, None, None, "repeated identifiers")
    return AutoPlan(plan, reasons)

"""Row-preserving cleaning steps.

Every step is a projection: it rewrites, adds, renames or drops columns and keeps
every row, so a whole plan of steps collapses into one logical plan that Catalyst
fuses into a single pass. Only ``flag_duplicates`` shuffles (it needs the first row
of each key) and only ``cast_strict`` runs a job of its own (it must fail before
changing anything).

Every step checks its column names eagerly and raises ``ColumnNotFound`` naming
the available columns, because Spark's ``drop`` and ``withColumnRenamed`` would
silently ignore a missing name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, text
from ..functions.text import col_of


class StepError(ValueError):
    """A step that cannot run on this table."""


class ColumnNotFound(StepError):
    def __init__(self, name: str, available: Sequence[str]):
        super().__init__(f"column {name!r} not found; available columns: {', '.join(available)}")
        self.name = name
        self.available = list(available)


class StepFailed(StepError):
    """A strict step that found values it cannot convert."""

    def __init__(self, message: str, failures: int):
        super().__init__(message)
        self.failures = failures


def require(df: DataFrame, *names: str) -> None:
    for name in names:
        if name not in df.columns:
            raise ColumnNotFound(name, df.columns)


def replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Replace a column's values in place, keeping the column order."""
    require(df, name)
    return df.withColumns({name: expr})


def update_where(df: DataFrame, column: str, value, where: Column | str) -> DataFrame:
    """Overwrite ``column`` with ``value`` where ``where`` holds; a false or NULL condition keeps the old value."""
    require(df, column)
    cond = F.expr(where) if isinstance(where, str) else where
    return replace_column(df, column, F.when(cond, F.lit(value)).otherwise(col_of(column)))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    require(df, old)
    if new != old and new in df.columns:
        raise StepError(f"column {new!r} already exists; available columns: {', '.join(df.columns)}")
    return df.withColumnRenamed(old, new)


def add_column(df: DataFrame, name: str, data_type: str, default=None) -> DataFrame:
    if name in df.columns:
        raise StepError(f"column {name!r} already exists; available columns: {', '.join(df.columns)}")
    value = F.lit(default)
    if data_type == "boolean" and isinstance(default, str):
        value = text.boolean_value(F.lit(default))
    return df.withColumn(name, value.try_cast(data_type))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    require(df, column)
    return df.drop(column)


def converted(column: str | Column, data_type: str) -> Column:
    """The guarded conversion of text to a type: NULL where the value does not convert."""
    c = col_of(column)
    t = data_type.lower()
    if t in ("double", "float", "real"):
        return text.num(c).cast(t)
    if t in ("bigint", "long"):
        return text.whole_bigint(c)
    if t in ("int", "integer"):
        return text.whole_int(c)
    if t in ("smallint", "short"):
        d = text.num(c)
        return F.when(text.is_whole(d) & (d >= -32768) & (d <= 32767), d.cast("smallint"))
    if t == "date":
        return dates.day(c)
    if t in ("timestamp", "timestamp_ntz"):
        return F.try_to_timestamp(text.strip(c)).cast("timestamp_ntz")
    if t == "boolean":
        return text.boolean_value(c)
    if t == "string":
        return c.cast("string")
    raise StepError(f"unsupported target type {data_type!r}")


def cast_safe(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Change a column's type; values that do not convert become NULL."""
    require(df, column)
    return replace_column(df, column, converted(column, data_type))


def cast_failures(df: DataFrame, column: str, data_type: str) -> int:
    """Number of non-NULL values that would not convert (one aggregate job)."""
    require(df, column)
    c = col_of(column)
    bad = c.isNotNull() & converted(column, data_type).isNull()
    return df.agg(F.count_if(bad).alias("n")).first()["n"]


def cast_strict(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Change a column's type, refusing the whole step if any non-NULL value would not convert."""
    failures = cast_failures(df, column, data_type)
    if failures:
        raise StepFailed(f"{failures} value(s) in {column!r} cannot convert to {data_type}", failures)
    return cast_safe(df, column, data_type)


def null_uncastable(df: DataFrame, column: str, data_type: str = "double") -> DataFrame:
    """Blank values that would not convert, keeping the column's text."""
    require(df, column)
    c = col_of(column)
    return replace_column(df, column, F.when(converted(c, data_type).isNotNull(), c))


def fill_nulls(df: DataFrame, column: str, default) -> DataFrame:
    require(df, column)
    return replace_column(df, column, F.coalesce(col_of(column), F.lit(default)))


def null_placeholders(df: DataFrame, column: str, tokens: Sequence[str] = text.CLEAN_PLACEHOLDERS) -> DataFrame:
    """NULL for placeholder spellings, trimmed and case-blind; other text stays exactly."""
    require(df, column)
    c = col_of(column)
    return replace_column(df, column, F.when(~F.lower(text.strip(c)).isin(list(tokens)), c))


def null_if(df: DataFrame, column: str, value: str = "") -> DataFrame:
    require(df, column)
    c = col_of(column)
    return replace_column(df, column, F.when(c != F.lit(value), c))


def trim_whitespace(df: DataFrame, column: str, collapse: bool = False) -> DataFrame:
    """Strip outer space separators; with ``collapse``, turn runs of plain spaces into one."""
    require(df, column)
    out = text.strip(column)
    if collapse:
        out = F.regexp_replace(out, " {2,}", " ")
    return replace_column(df, column, out)


def replace_text(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace every literal occurrence of ``old``."""
    require(df, column)
    return replace_column(df, column, F.replace(col_of(column), F.lit(old), F.lit(new)))


def check_pattern(df: DataFrame, pattern: str, group: int = 0) -> None:
    """Refuse a pattern that Spark cannot compile, or a group it lacks, before any data is read."""
    try:
        # a group is only looked up where something matches, hence the empty alternative
        df.sparkSession.range(1).select(F.regexp_extract(F.lit("x"), pattern, 0), F.regexp_extract(F.lit("x"), f"{pattern}|", group)).collect()
    except Exception as e:
        raise StepError(f"invalid pattern {pattern!r} or group {group}") from e


def regex_replace(df: DataFrame, column: str, pattern: str, replacement: str = "", every: bool = True) -> DataFrame:
    """Replace every match (or only the first, with ``every=False``, using literal replacement text)."""
    require(df, column)
    check_pattern(df, pattern)
    c = col_of(column)
    if every:
        return replace_column(df, column, F.regexp_replace(c, F.lit(pattern), F.lit(replacement)))
    pos = F.regexp_instr(c, F.lit(pattern))
    match = F.regexp_extract(c, pattern, 0)
    first = F.overlay(c, F.lit(replacement), pos, F.length(match))
    return replace_column(df, column, F.when(pos > 0, first).otherwise(c))


def regex_extract(df: DataFrame, column: str, pattern: str, group: int = 1) -> DataFrame:
    """The capture group of the first match; '' when nothing matches."""
    require(df, column)
    check_pattern(df, pattern, group)
    return replace_column(df, column, F.regexp_extract(col_of(column), pattern, group))


def change_case(df: DataFrame, column: str, mode: str) -> DataFrame:
    require(df, column)
    c = col_of(column)
    if mode.lower() == "upper":
        return replace_column(df, column, F.upper(c))
    if mode.lower() == "lower":
        return replace_column(df, column, F.lower(c))
    raise StepError(f"unknown case mode {mode!r}")


def substring(df: DataFrame, column: str, start: int, length: int) -> DataFrame:
    """The 1-based substring of ``length`` code points."""
    require(df, column)
    return replace_column(df, column, F.substring(col_of(column), int(start), int(length)))


def title_case(df: DataFrame, column: str, code_len: int = 3) -> DataFrame:
    """Upper-case short codes; otherwise capitalise each space-separated word."""
    require(df, column)
    c = col_of(column)
    return replace_column(df, column, F.when(F.length(text.strip(c)) <= int(code_len), F.upper(c)).otherwise(F.initcap(c)))


def null_out_of_range(df: DataFrame, column: str, low: float | None, high: float | None) -> DataFrame:
    """NULL for numbers outside the inclusive range; non-numeric text stays."""
    require(df, column)
    c = col_of(column)
    d = text.num(c)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (d < F.lit(float(low)))
    if high is not None:
        outside = outside | (d > F.lit(float(high)))
    return replace_column(df, column, F.when(F.coalesce(outside, F.lit(False)), F.lit(None).cast("string")).otherwise(c))


def rounded(column: str | Column, scale: int) -> Column:
    """num rounded half away from zero on the decimal digits as written, as a double."""
    c = col_of(column)
    d = text.num(c)
    exact = F.round(text.strip(c).try_cast("decimal(38,18)"), int(scale)).cast("double")
    return F.when(d.isNotNull(), F.coalesce(exact, F.round(d, int(scale))))


def round_values(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    require(df, column)
    return replace_column(df, column, rounded(column, scale))


def abs_values(df: DataFrame, column: str) -> DataFrame:
    require(df, column)
    return replace_column(df, column, F.abs(text.num(column)))


def standardize_dates(df: DataFrame, column: str, formats: list[str] | None = None) -> DataFrame:
    """Rewrite recognised dates as ISO text; unrecognised text stays."""
    require(df, column)
    return replace_column(df, column, dates.standardize_text(column, formats))


# Java-style parse patterns that map onto the library's strict date formats.
_KNOWN_PATTERNS = {
    "MM/dd/yyyy": "mdy", "M/d/yyyy": "mdy", "dd/MM/yyyy": "dmy", "d/M/yyyy": "dmy",
    "yyyy-MM-dd": "ymd", "yyyy-M-d": "ymd", "yyyy/MM/dd": "ymd_slash", "yyyy/M/d": "ymd_slash",
    "MM-dd-yyyy": "mdy_dash", "dd-MM-yyyy": "dmy_dash", "dd-MMM-yyyy": "d_mon_y", "d-MMM-yyyy": "d_mon_y",
}


def check_date_format(df: DataFrame, *patterns: str) -> None:
    """Refuse date patterns that Spark cannot use, before any data is read."""
    try:
        now = F.current_timestamp()
        df.sparkSession.range(1).select(*[c for p in patterns for c in (F.date_format(now, p), F.try_to_timestamp(F.lit("x"), F.lit(p)))]).collect()
    except Exception as e:
        raise StepError(f"invalid date format among {patterns}") from e


def format_dates(df: DataFrame, column: str, parse_format: str, out_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parse with an explicit pattern and write with another; values that do not parse become NULL."""
    require(df, column)
    check_date_format(df, parse_format, out_format)
    known = _KNOWN_PATTERNS.get(parse_format)
    if known:
        parsed = dates.parse_format(column, known).cast("timestamp_ntz")
    else:
        parsed = F.try_to_timestamp(text.strip(column), F.lit(parse_format)).cast("timestamp_ntz")
    return replace_column(df, column, F.date_format(parsed, out_format))


def flag_duplicates(df: DataFrame, keys: Sequence[str], order_by: str = "row_id", into: str = "is_duplicate") -> DataFrame:
    """Flag every row after the first (lowest ``order_by``) of each key; NULL keys form one group.

    The first row per key comes from a grouped minimum, which combines map-side, so a
    key holding a large share of the rows costs no more than any other; the join back
    is an equi-join that adaptive execution can split when one key is hot.
    """
    require(df, order_by, *keys)
    first = df.groupBy(*[col_of(k) for k in keys]).agg(F.min(col_of(order_by)).alias("__first"))
    first = first.toDF(*[f"__k{i}" for i in range(len(keys))], "__first")
    cond = [col_of(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    joined = df.join(first, on=cond, how="left")
    out = joined.withColumn(into, col_of(order_by) != F.col("__first"))
    return out.drop("__first", *[f"__k{i}" for i in range(len(keys))])


def bucket_values(df: DataFrame, column: str, bounds: Sequence[float], labels: Sequence[str],
                  default: str = "unknown", into: str = "size") -> DataFrame:
    """Label numbers by band: the first bound the value is below wins; the last label takes the rest."""
    require(df, column)
    if len(labels) != len(bounds) + 1:
        raise StepError("bucket_values needs one more label than bounds")
    d = text.num(column)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = d < F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    expr = last if expr is None else expr.otherwise(last)
    return df.withColumn(into, F.when(d.isNull(), F.lit(default)).otherwise(expr))


def normalize_booleans(df: DataFrame, column: str) -> DataFrame:
    require(df, column)
    return replace_column(df, column, text.boolean_text(column))


def number_words(df: DataFrame, column: str) -> DataFrame:
    require(df, column)
    return replace_column(df, column, F.coalesce(text.number_word_value(column), col_of(column)))


def symbols_stripped(column: str | Column) -> Column:
    c = col_of(column)
    r = text.without_number_symbols(c)
    return F.when(text.num(r).isNotNull(), r).otherwise(c)


def strip_number_symbols(df: DataFrame, column: str) -> DataFrame:
    """Drop $, % and thousands commas where that leaves a number; '50%' becomes '50'."""
    require(df, column)
    return replace_column(df, column, symbols_stripped(column))


def concat_columns(df: DataFrame, columns: Sequence[str], sep: str = " ", into: str = "label") -> DataFrame:
    """Join text columns with a separator; NULL when any input is NULL."""
    require(df, *columns)
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(col_of(c))
    return df.withColumn(into, F.concat(*parts))


def epoch_seconds(df: DataFrame, column: str, into: str | None = None) -> DataFrame:
    require(df, column)
    return df.withColumn(into or f"{column}_epoch", dates.epoch_seconds(column))

"""Guarded text expressions shared by every audit and cleaning step.

All of them are built-in Spark expressions (no Python UDF), so they stay inside
whole-stage codegen, and all of them use ``try_*`` forms so that results do not
depend on the session's ANSI setting.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode space separators (category Zs); tabs and newlines are none.
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"

# A plain decimal number with an optional exponent; nothing else counts as numeric
# (no hex, no 1d/1f suffixes, no underscores, no nan/inf words).
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Placeholder spellings that stand for a missing value in audits.
AUDIT_PLACEHOLDERS = ["n/a", "na", "null", "none", "-", "--", "unknown", ""]

# Placeholder spellings that the cleaning step turns into NULL (the audit list plus four).
CLEAN_PLACEHOLDERS = AUDIT_PLACEHOLDERS + ["missing", "not available", "unavailable", "n.a."]

# English number words and the digits they stand for.
NUMBER_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
    "six": "6", "seven": "7", "eight": "8", "nine": "9", "ten": "10",
}

# Boolean spellings, compared lower-cased.
TRUE_WORDS = ["true", "1", "yes", "y", "t"]
FALSE_WORDS = ["false", "0", "no", "n", "f"]

BIGINT_LOW = -9223372036854775808.0
BIGINT_HIGH = 9223372036854775808.0  # exclusive: 2**63 is the first double past the range
INT_LOW = -2147483648.0
INT_HIGH = 2147483647.0


def by_name(fn):
    """Reuse the expression built for the same column name and arguments.

    Building a Column costs a round trip to the JVM per function call, and the
    same guarded expressions are built again and again (for every plan, every
    target); an expression is immutable, so the one built first serves them all.
    Calls with a Column argument are not cached.
    """
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if not all(isinstance(a, (str, int, float, bool, type(None), tuple)) for a in list(args) + list(kwargs.values())):
            return fn(*args, **kwargs)
        # expressions belong to one Spark context; a new context starts afresh
        key = (id(SparkContext._active_spark_context), args, tuple(sorted(kwargs.items())))
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        return cache[key]
    return wrapper


def col_of(c: str | Column) -> Column:
    """A Column for a column name (backtick-quoted, so dots and spaces are safe) or a Column."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


@by_name
def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode space separators."""
    return F.btrim(col_of(c), F.lit(SPACES))


# The same test in one pass: optional space separators around a plain number.
_PADDED_NUMBER = r"^\p{Zs}*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\p{Zs}*\z"


@by_name
def num(c: str | Column) -> Column:
    """The finite double a text value writes, or NULL when it is not a plain number.

    Equivalent to testing strip(c) against NUMBER_PATTERN, done with a single regex. Only numbers
    are cast, since a failing cast costs many times as much as the test.
    """
    d = strip(c).try_cast("double")
    return F.when(col_of(c).rlike(_PADDED_NUMBER) & (F.abs(d) < F.lit(float("inf"))), d)


def is_whole(d: Column) -> Column:
    return d == F.floor(d)


@by_name
def whole_bigint(c: str | Column) -> Column:
    """num(c) as a bigint when it is a whole number inside the bigint range, else NULL."""
    d = num(c)
    ok = is_whole(d) & (d >= F.lit(BIGINT_LOW)) & (d < F.lit(BIGINT_HIGH))
    return F.when(ok, d.try_cast("bigint"))


@by_name
def whole_int(c: str | Column) -> Column:
    """num(c) as an int when it is a whole number inside the int range, else NULL."""
    d = num(c)
    ok = is_whole(d) & (d >= F.lit(INT_LOW)) & (d <= F.lit(INT_HIGH))
    return F.when(ok, d.try_cast("int"))


@by_name
def is_audit_placeholder(c: str | Column) -> Column:
    return F.lower(strip(c)).isin(AUDIT_PLACEHOLDERS)


@by_name
def number_word_value(c: str | Column) -> Column:
    """The digit text of a number word (zero to ten), or NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in NUMBER_WORDS.items() for x in kv])
    return F.try_element_at(mapping, F.lower(strip(c)))


def is_recoverable(c: str | Column) -> Column:
    """A polluting value a cleaning step can turn into a number: a number word, or text with $ or %."""
    v = col_of(c)
    return number_word_value(v).isNotNull() | v.contains("$") | v.contains("%")


def without_number_symbols(c: str | Column) -> Column:
    """The text with every $, % and , removed."""
    return F.translate(col_of(c), "$%,", "")


def boolean_text(c: str | Column) -> Column:
    """'true' or 'false' for yes/no style text (case-blind, untrimmed), else NULL."""
    low = F.lower(col_of(c))
    return F.when(low.isin(TRUE_WORDS), F.lit("true")).when(low.isin(FALSE_WORDS), F.lit("false"))


@by_name
def boolean_value(c: str | Column) -> Column:
    """A boolean for yes/no style text after stripping, else NULL."""
    low = F.lower(strip(c))
    return F.when(low.isin(TRUE_WORDS), F.lit(True)).when(low.isin(FALSE_WORDS), F.lit(False))


@by_name
def has_whitespace_issue(c: str | Column) -> Column:
    v = col_of(c)
    return (v != strip(v)) | v.contains("  ")


def round_half_up_2(d: Column) -> Column:
    """Round a double to 2 decimals, half away from zero, judged on its decimal digits."""
    return F.round(d.try_cast("decimal(38,10)"), 2).try_cast("double")

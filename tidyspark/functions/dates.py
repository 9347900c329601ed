"""Date recognition built from regular expressions and guarded casts.

Each format is a regex over the stripped text that captures year, month and day;
a match counts only when the three parts form a valid calendar date. This keeps
the rules identical across engines (no locale, no lenient parsing).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import by_name, col_of, strip

# English month names, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
_MDY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
_D_MON_Y = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"
_MONTH_D_Y = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"
_MDY_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_DAY_TEXT = r"^([0-9]{4}([-/])[0-9]{1,2}\2[0-9]{1,2})"


def make_date(y: Column, m: Column, d: Column) -> Column:
    """A date from text parts, NULL when they do not form a valid date."""
    text = F.concat_ws("-", F.lpad(y.cast("string"), 4, "0"), m.cast("string"), d.cast("string"))
    return text.try_cast("date")


def _parts(s: Column, pattern: str, order: tuple[int, int, int]) -> tuple[Column, Column, Column]:
    y, m, d = (F.regexp_extract(s, pattern, i) for i in order)
    return y, m, d


def _by_pattern(s: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    y, m, d = _parts(s, pattern, order)
    return F.when(s.rlike(pattern), make_date(y, m, d))


def _month_number(name: Column, full: bool) -> Column:
    names = MONTH_NAMES if full else [n[:3] for n in MONTH_NAMES]
    mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i + 1))])
    return F.try_element_at(mapping, F.lower(name))


def _named(s: Column, pattern: str, month_group: int, day_group: int, year_group: int, full: bool) -> Column:
    month = _month_number(F.regexp_extract(s, pattern, month_group), full)
    y = F.regexp_extract(s, pattern, year_group)
    d = F.regexp_extract(s, pattern, day_group)
    return F.when(s.rlike(pattern) & month.isNotNull(), make_date(y, month, d))


def _two_digit_year(yy: Column) -> Column:
    n = yy.try_cast("int")
    return F.when(n <= 68, n + 2000).otherwise(n + 1900)


def _short(s: Column, month_first: bool) -> Column:
    a, b, yy = (F.regexp_extract(s, _MDY_SHORT, i) for i in (1, 2, 3))
    m, d = (a, b) if month_first else (b, a)
    return F.when(s.rlike(_MDY_SHORT), make_date(_two_digit_year(yy), m, d))


@by_name
def parse_format(c: str | Column, fmt: str) -> Column:
    """The date that the stripped text writes in one named format, else NULL.

    Formats: ``mdy`` m/d/yyyy, ``dmy`` d/m/yyyy, ``ymd`` yyyy-m-d, ``ymd_slash``
    yyyy/m/d, ``mdy_dash`` m-d-yyyy, ``dmy_dash`` d-m-yyyy, ``d_mon_y`` d-Mon-yyyy,
    ``month_d_y`` 'Month d, yyyy', ``mon_d_y`` 'Mon d, yyyy', ``mdy_short`` m/d/yy and
    ``dmy_short`` d/m/yy (yy 00-68 is 20yy, 69-99 is 19yy).
    """
    s = strip(c)
    if fmt == "mdy":
        return _by_pattern(s, _MDY, (3, 1, 2))
    if fmt == "dmy":
        return _by_pattern(s, _MDY, (3, 2, 1))
    if fmt == "ymd":
        return _by_pattern(s, _YMD, (1, 2, 3))
    if fmt == "ymd_slash":
        return _by_pattern(s, _YMD_SLASH, (1, 2, 3))
    if fmt == "mdy_dash":
        return _by_pattern(s, _MDY_DASH, (3, 1, 2))
    if fmt == "dmy_dash":
        return _by_pattern(s, _MDY_DASH, (3, 2, 1))
    if fmt == "d_mon_y":
        return _named(s, _D_MON_Y, 2, 1, 3, full=False)
    if fmt == "month_d_y":
        return _named(s, _MONTH_D_Y, 1, 2, 3, full=True)
    if fmt == "mon_d_y":
        return _named(s, _MONTH_D_Y, 1, 2, 3, full=False)
    if fmt == "mdy_short":
        return _short(s, month_first=True)
    if fmt == "dmy_short":
        return _short(s, month_first=False)
    raise ValueError(f"unknown date format {fmt!r}")


# The order in which standardisation tries formats; month-first wins ambiguous dates.
STANDARD_FORMATS = [
    "ymd", "mdy", "dmy", "mdy_dash", "ymd_slash", "dmy_dash",
    "month_d_y", "mon_d_y", "mdy_short", "dmy_short",
]

# The formats the date audit counts.
AUDIT_FORMATS = ["mdy", "dmy", "ymd", "ymd_slash", "d_mon_y"]


@by_name
def standard_date(c: str | Column, formats: list[str] | None = None) -> Column:
    """The first date that any of the formats reads, else NULL."""
    found = F.coalesce(*[parse_format(c, f) for f in (formats or STANDARD_FORMATS)])
    # every format ends with a digit after another digit, a dash or a slash; most text needs no further test
    return F.when(strip(c).rlike(r"[0-9/-][0-9]\z"), found)


@by_name
def standardize_text(c: str | Column, formats: list[str] | None = None) -> Column:
    """ISO yyyy-MM-dd text for a recognised date; other values keep their text."""
    return F.coalesce(F.date_format(standard_date(c, formats), "yyyy-MM-dd"), col_of(c))


@by_name
def day(c: str | Column, allow_time: bool = True) -> Column:
    """The date written as yyyy-m-d or yyyy/m/d (one separator kind), optionally followed by
    a space or T and a digit-led time; with ``allow_time=False`` the date must stand alone."""
    # '' for other text, which is no date
    found = F.regexp_extract(strip(c), _DAY_TEXT + (r"([ T][0-9].*)?\z" if allow_time else r"\z"), 1)
    return F.translate(found, "/", "-").try_cast("date")


@by_name
def is_date_text(c: str | Column) -> Column:
    """True for text a type suggestion counts as a date: day(c) or m/d/yyyy."""
    return day(c).isNotNull() | parse_format(c, "mdy").isNotNull()


_ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


@by_name
def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 UTC for yyyy-MM-dd or yyyy-MM-dd HH:mm:ss text, else NULL.

    Computed from the parts, so the session time zone plays no part.
    """
    s = strip(c)
    date_only = F.when(s.rlike(_ISO_DAY), make_date(*(F.regexp_extract(s, _ISO_DAY, i) for i in (1, 2, 3))))
    date_time = F.when(s.rlike(_ISO_TIME), make_date(*(F.regexp_extract(s, _ISO_TIME, i) for i in (1, 2, 3))))
    hh, mi, ss = (F.regexp_extract(s, _ISO_TIME, i).try_cast("int") for i in (4, 5, 6))
    valid_time = (hh <= 23) & (mi <= 59) & (ss <= 59)
    base = F.lit("1970-01-01").cast("date")
    days_only = F.datediff(date_only, base).cast("double") * 86400.0
    days_time = F.datediff(date_time, base).cast("double") * 86400.0 + hh * 3600 + mi * 60 + ss
    return F.coalesce(days_only, F.when(valid_time, days_time))

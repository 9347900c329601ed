"""Ready-made profiling and audit jobs over a folder of tables.

Each job reads the loaded tables (``staff_roster`` and ``order_sheet``) from the
folder ``base`` and returns a small DataFrame of findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import dates, sql_text
from ..operators import audit, patterns, profile, structure
from ..tables import loaded_tables, read_table


def salary_pollution(spark: SparkSession, base: str) -> DataFrame:
    """Top non-numeric salary values of the roster."""
    return audit.type_pollution(read_table(spark, base, "staff_roster").select("salary"), "salary", 10)


def pollution_all(spark: SparkSession, base: str) -> DataFrame:
    return audit.type_pollution_all(loaded_tables(spark, base))


def amount_outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "order_sheet").select("row_id", "amount")
    return audit.outlier_rows(spark, df, "amount")


def outliers_exact(spark: SparkSession, base: str) -> DataFrame:
    return audit.outlier_counts(spark, loaded_tables(spark, base), exact=True)


def outliers_approx(spark: SparkSession, base: str) -> DataFrame:
    return audit.outlier_counts(spark, loaded_tables(spark, base), exact=False)


def order_date_formats(spark: SparkSession, base: str) -> DataFrame:
    return audit.date_formats(read_table(spark, base, "order_sheet").select("order_date"), "order_date")


def mixed_dates(spark: SparkSession, base: str) -> DataFrame:
    return audit.mixed_dates_all(loaded_tables(spark, base))


def findings_all(spark: SparkSession, base: str) -> DataFrame:
    return audit.audit_all(spark, loaded_tables(spark, base))


def ship_before_order(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "order_sheet").select("row_id", "order_date", "ship_date")
    return audit.column_logic(df, "ship_date", "order_date", "<")


def validate_loaded(spark: SparkSession, base: str) -> DataFrame:
    return audit.validate_tables(loaded_tables(spark, base), read_table(spark, base, "type_targets"))


def orders_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.schema_profile(read_table(spark, base, "order_sheet"))


def orders_profile_exact(spark: SparkSession, base: str) -> DataFrame:
    return profile.schema_profile_exact(read_table(spark, base, "order_sheet"))


def roster_type_suggestions(spark: SparkSession, base: str) -> DataFrame:
    return profile.type_suggest(read_table(spark, base, "staff_roster"))


def profile_loaded(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_all(loaded_tables(spark, base))


def department_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_distribution(read_table(spark, base, "staff_roster").select("department"), "department", 20)


def distributions_all(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_distribution_all(loaded_tables(spark, base))


def casing(spark: SparkSession, base: str) -> DataFrame:
    return patterns.casing_variants(loaded_tables(spark, base))


def whitespace(spark: SparkSession, base: str) -> DataFrame:
    return patterns.whitespace_issues(loaded_tables(spark, base))


def placeholders(spark: SparkSession, base: str) -> DataFrame:
    return patterns.missing_placeholders(loaded_tables(spark, base))


def pattern_findings(spark: SparkSession, base: str) -> DataFrame:
    return patterns.patterns_all(loaded_tables(spark, base))


def sparse_tails(spark: SparkSession, base: str) -> DataFrame:
    return structure.trailing_sparse_columns(spark, loaded_tables(spark, base))


def fill_histogram(spark: SparkSession, base: str) -> DataFrame:
    return structure.row_fill_histogram(loaded_tables(spark, base))


def overflow(spark: SparkSession, base: str) -> DataFrame:
    return structure.overflow_detect(spark, loaded_tables(spark, base))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what each job above returns, for tests that compare both engines.
_S = sql_text

# Column order of the two loaded tables, as the reference SQL spells out each column.
_COLUMNS = {
    "staff_roster": ["id", "department", "active", "full_name", "email_address", "phone", "join_date", "salary",
                     "column_9"],
    "order_sheet": ["order_ref", "priority", "is_open", "customer", "amount", "order_date", "ship_date", "founded",
                    "notes", "column_10", "column_11"],
}


def _cells(with_id: bool = False) -> str:
    parts = []
    for table, cols in _COLUMNS.items():
        for c in cols:
            rid = "row_id, " if with_id else ""
            parts.append(f"SELECT {rid}'{table}' AS dataset, '{c}' AS column_name, {c} AS value FROM {table}")
    return "(" + " UNION ALL ".join(parts) + ")"


_CELLS = _cells()
_V = "value"

SALARY_POLLUTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank, value, rows,
  {_S.recoverable(_V)} AS recoverable
FROM (SELECT salary AS value, count(*) AS rows FROM staff_roster
      WHERE salary IS NOT NULL AND {_S.num('salary')} IS NULL GROUP BY salary)
ORDER BY rows DESC, value LIMIT 10"""

_GROUPED = f"""(SELECT dataset, column_name, value, count(*) AS rows, {_S.num(_V)} IS NOT NULL AS numeric
  FROM {_CELLS} WHERE value IS NOT NULL GROUP BY dataset, column_name, value)"""

POLLUTION_ALL_SQL = f"""
WITH g AS {_GROUPED},
numcols AS (SELECT DISTINCT dataset, column_name FROM g WHERE numeric),
ranked AS (SELECT g.*, row_number() OVER (PARTITION BY dataset, column_name ORDER BY rows DESC, value) AS rank
           FROM g JOIN numcols USING (dataset, column_name) WHERE NOT numeric)
SELECT dataset, column_name, CAST(rank AS INTEGER) AS rank, value, rows, {_S.recoverable(_V)} AS recoverable
FROM ranked WHERE rank <= 3 OR (rank <= 5 AND {_S.recoverable(_V)})"""

_NUMBERS = f"(SELECT dataset, column_name, {_S.num(_V)} AS v FROM {_CELLS} WHERE {_S.num(_V)} IS NOT NULL)"
_FENCES = f"""(SELECT dataset, column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, q3 - q1 AS iqr
  FROM (SELECT dataset, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
        FROM {_NUMBERS} GROUP BY dataset, column_name))"""

OUTLIERS_EXACT_SQL = f"""
SELECT dataset, column_name, CAST(round(CAST(lo AS DECIMAL(38,10)), 2) AS DOUBLE) AS lower_fence,
  CAST(round(CAST(hi AS DECIMAL(38,10)), 2) AS DOUBLE) AS upper_fence,
  count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM {_NUMBERS} JOIN {_FENCES} USING (dataset, column_name)
WHERE iqr <> 0
GROUP BY dataset, column_name, lo, hi
HAVING count(*) FILTER (WHERE v < lo OR v > hi) > 0"""

AMOUNT_OUTLIER_ROWS_SQL = f"""
WITH v AS (SELECT row_id, amount, {_S.num('amount')} AS value FROM order_sheet),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v WHERE value IS NOT NULL)),
o AS (SELECT v.*, f.lo, f.hi FROM v, f WHERE value < lo OR value > hi)
SELECT row_id, amount, value, lo AS lower_fence, hi AS upper_fence, (SELECT count(*) FROM o) AS outliers
FROM o ORDER BY row_id LIMIT 5"""

ORDER_DATE_FORMATS_SQL = f"""
SELECT mdy, dmy, ymd, ymd_slash, d_mon_y,
  ((mdy > 0)::INT + (dmy > 0)::INT + (ymd > 0)::INT + (ymd_slash > 0)::INT + (d_mon_y > 0)::INT) > 1 AS mixed,
  ambiguous_rows
FROM (SELECT {', '.join(f"count(*) FILTER (WHERE {_S.date_fmt('order_date', f)} IS NOT NULL) AS {f}"
                        for f in dates.AUDIT_FORMATS)},
  count(*) FILTER (WHERE {_S.date_fmt('order_date', 'mdy')} IS NOT NULL AND {_S.date_fmt('order_date', 'dmy')} IS NOT NULL)
    AS ambiguous_rows
  FROM order_sheet)"""

_MIXED = f"""(SELECT dataset, column_name,
  {', '.join(f"count(*) FILTER (WHERE {_S.date_fmt(_V, f)} IS NOT NULL) AS {f}" for f in audit.MIXED_FORMATS)},
  count(*) FILTER (WHERE {' OR '.join(f'{_S.date_fmt(_V, f)} IS NOT NULL' for f in audit.MIXED_FORMATS)}) AS any_format
  FROM {_CELLS} GROUP BY dataset, column_name)"""
_USED = " + ".join(f"({f} > 0)::INT" for f in audit.MIXED_FORMATS)

MIXED_DATES_SQL = f"""
SELECT dataset, column_name, {', '.join(audit.MIXED_FORMATS)} FROM {_MIXED} WHERE {_USED} > 1"""

FINDINGS_ALL_SQL = f"""
SELECT dataset, 'type_pollution' AS category, column_name, sum(rows) FILTER (WHERE NOT numeric) AS affected_rows
FROM {_GROUPED} GROUP BY dataset, column_name
HAVING count(*) FILTER (WHERE numeric) > 0 AND count(*) FILTER (WHERE NOT numeric) > 0
UNION ALL
SELECT dataset, 'outliers', column_name, outliers FROM ({OUTLIERS_EXACT_SQL})
UNION ALL
SELECT dataset, 'mixed_dates', column_name, any_format - greatest({', '.join(audit.MIXED_FORMATS)})
FROM {_MIXED} WHERE {_USED} > 1"""

SHIP_BEFORE_ORDER_SQL = f"""
SELECT row_id, order_date, ship_date FROM order_sheet
WHERE coalesce({_S.num('ship_date')} < {_S.num('order_date')}, false)
   OR coalesce({_S.day('ship_date')} < {_S.day('order_date')}, false)"""

_ALL_CELLS = _cells()
_CONVERTS = f"""CASE t.target_type
    WHEN 'double' THEN {_S.num('c.value')} IS NOT NULL
    WHEN 'bigint' THEN {_S.whole_bigint('c.value')} IS NOT NULL
    WHEN 'int' THEN {_S.whole_int('c.value')} IS NOT NULL
    WHEN 'date' THEN {_S.day('c.value')} IS NOT NULL
    WHEN 'boolean' THEN lower({_S.strip('c.value')}) IN {_S.in_list(audit.BOOLEAN_WORDS)}
    ELSE true END"""
_NUMBER = f"""CASE t.target_type WHEN 'double' THEN {_S.num('c.value')}
    WHEN 'bigint' THEN CAST({_S.whole_bigint('c.value')} AS DOUBLE) WHEN 'int' THEN CAST({_S.whole_int('c.value')} AS DOUBLE) END"""

VALIDATE_LOADED_SQL = f"""
WITH t AS (SELECT DISTINCT dataset, column_name, target_type, min_value, max_value FROM type_targets),
m AS (SELECT t.dataset, t.column_name, t.target_type, t.min_value, t.max_value, c.column_name IS NOT NULL AS present,
        c.value, {_CONVERTS} AS converts, {_NUMBER} AS n
      FROM t LEFT JOIN {_ALL_CELLS} c ON c.dataset = t.dataset AND c.column_name = t.column_name),
r AS (SELECT dataset, column_name, target_type, bool_or(present) AS present,
        count(*) FILTER (WHERE present AND value IS NULL) AS nulls,
        count(*) FILTER (WHERE value IS NOT NULL AND NOT converts) AS failures,
        count(*) FILTER (WHERE value IS NOT NULL AND converts AND (n < min_value OR n > max_value)) AS out_of_range,
        min(n) FILTER (WHERE value IS NOT NULL AND converts) AS lowest,
        max(n) FILTER (WHERE value IS NOT NULL AND converts) AS highest
      FROM m GROUP BY dataset, column_name, target_type)
SELECT dataset, column_name, target_type,
  CASE WHEN present THEN nulls END AS nulls, CASE WHEN present THEN failures END AS failures,
  CASE WHEN present THEN out_of_range END AS out_of_range, lowest, highest,
  present AND nulls = 0 AND failures = 0 AND out_of_range = 0 AS passed,
  bool_and(present AND nulls = 0 AND failures = 0 AND out_of_range = 0) OVER (PARTITION BY dataset) AS ready
FROM r"""

_ORDER_COLS = ["row_id"] + _COLUMNS["order_sheet"]

ORDERS_PROFILE_EXACT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{"bigint" if c == "row_id" else "string"}' AS data_type, count(*) AS rows,
  count(*) - count({c}) AS nulls, CASE WHEN count(*) > 0 THEN (count(*) - count({c})) * 100.0 / count(*) ELSE 0 END
  AS null_pct, count(DISTINCT {c}) AS distinct_values FROM order_sheet""" for c in _ORDER_COLS)

def _type_row(table: str, c: str) -> str:
    number = _S.num(f"translate({c}, '$%,', '')")
    date = f"({_S.day(c)} IS NOT NULL OR {_S.date_fmt(c, 'mdy')} IS NOT NULL)"
    return f"""SELECT '{table}' AS dataset, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {number} IS NOT NULL) AS number_rows,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {date}) AS date_rows, count(DISTINCT {c}) AS distinct_values
  FROM {table}"""


ROSTER_TYPE_SUGGESTIONS_SQL = f"""
SELECT column_name, non_null, number_rows, date_rows,
  non_null > 0 AND number_rows > 0.9 * non_null AS suggest_number, non_null > 0 AND date_rows > 0.9 * non_null AS suggest_date,
  CASE WHEN non_null > 0 AND (number_rows > 0.9 * non_null OR date_rows > 0.9 * non_null) THEN 'high' ELSE 'none' END
    AS confidence
FROM ({' UNION ALL '.join(_type_row('staff_roster', c) for c in _COLUMNS['staff_roster'])})"""

PROFILE_LOADED_SQL = f"""
SELECT dataset, column_name, rows, rows - non_null AS nulls, distinct_values, number_rows, date_rows,
  CASE WHEN non_null > 0 AND number_rows > 0.9 * non_null AND date_rows > 0.9 * non_null THEN 'number,date'
       WHEN non_null > 0 AND number_rows > 0.9 * non_null THEN 'number'
       WHEN non_null > 0 AND date_rows > 0.9 * non_null THEN 'date' END AS suggestion
FROM ({' UNION ALL '.join(_type_row(t, c) for t, cols in _COLUMNS.items() for c in cols)})"""

DEPARTMENT_DISTRIBUTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, rows,
  (SELECT count(DISTINCT department) FROM staff_roster) AS distinct_values
FROM (SELECT department AS value, count(*) AS rows FROM staff_roster GROUP BY department)
ORDER BY rows DESC, value ASC NULLS LAST LIMIT 20"""

DISTRIBUTIONS_ALL_SQL = f"""
WITH g AS (SELECT dataset, column_name, value, count(*) AS rows FROM {_CELLS} GROUP BY dataset, column_name, value),
d AS (SELECT dataset, column_name, count(value) AS distinct_values FROM g GROUP BY dataset, column_name),
r AS (SELECT g.*, row_number() OVER (PARTITION BY dataset, column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rank
      FROM g)
SELECT dataset, column_name, CAST(rank AS INTEGER) AS rank, value, rows, distinct_values
FROM r JOIN d USING (dataset, column_name) WHERE rank <= 20"""

_CASING = f"""(WITH g AS (SELECT dataset, column_name, value, count(*) AS rows FROM {_CELLS}
                   WHERE value IS NOT NULL GROUP BY dataset, column_name, value),
  k AS (SELECT dataset, column_name FROM g GROUP BY dataset, column_name HAVING count(*) BETWEEN 2 AND 100)
  SELECT dataset, column_name, lower(value) AS normalized, count(*) AS variants, sum(rows) AS rows,
    list_sort(list(value))[1:5] AS examples
  FROM g JOIN k USING (dataset, column_name)
  GROUP BY dataset, column_name, lower(value) HAVING count(*) >= 2)"""

CASING_SQL = f"SELECT dataset, column_name, normalized, variants, CAST(rows AS BIGINT) AS rows, examples FROM {_CASING}"

_WHITESPACE = f"""(SELECT dataset, column_name,
  count(*) FILTER (WHERE value <> {_S.strip(_V)} OR contains(value, '  ')) AS affected_rows
  FROM {_CELLS} GROUP BY dataset, column_name)"""

WHITESPACE_SQL = f"SELECT dataset, column_name, affected_rows FROM {_WHITESPACE} WHERE affected_rows > 0"

_HOLDERS = f"""(SELECT dataset, column_name, value, count(*) AS rows FROM {_CELLS}
  WHERE value IS NOT NULL AND {_S.audit_placeholder(_V)} GROUP BY dataset, column_name, value)"""

PLACEHOLDERS_SQL = f"""
SELECT dataset, column_name, CAST(rank AS INTEGER) AS rank, value, rows
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY rows DESC, value) AS rank FROM {_HOLDERS})
WHERE rank <= 5"""

PATTERN_FINDINGS_SQL = f"""
SELECT dataset, 'casing' AS category, column_name, CAST(sum(rows) AS BIGINT) AS affected_rows, count(*) AS groups
FROM {_CASING} GROUP BY dataset, column_name
UNION ALL
SELECT dataset, 'whitespace', column_name, affected_rows, NULL FROM {_WHITESPACE} WHERE affected_rows > 0
UNION ALL
SELECT dataset, 'placeholders', column_name, CAST(sum(rows) AS BIGINT), count(*) FROM {_HOLDERS}
GROUP BY dataset, column_name"""

FILL_HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dataset, CAST({' + '.join(f'({c} IS NOT NULL)::INT' for c in cols)} AS INTEGER) AS filled,
  count(*) AS rows FROM {t} GROUP BY filled""" for t, cols in _COLUMNS.items())

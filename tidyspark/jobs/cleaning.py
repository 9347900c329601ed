"""Ready-made cleaning jobs over a folder of tables.

Each job reads the loaded tables from ``base`` (a folder of Parquet files), runs
one cleaning step on every row, and returns the row identity with the columns the
step produced. Reading only the needed columns lets Parquet prune the rest.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, sql_text, text
from ..operators import steps, structure
from ..tables import read_table


log = logging.getLogger(__name__)


def _staff(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff_roster")


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_sheet")


def canonical_sales_department(spark: SparkSession, base: str) -> DataFrame:
    """Write 'Sales' for every spelling of the sales department; others stay."""
    df = _staff(spark, base).select("row_id", "department")
    cond = F.lower(text.strip("department")) == F.lit("sales")
    return steps.update_where(df, "department", "Sales", cond)


def rename_active(spark: SparkSession, base: str) -> DataFrame:
    return steps.rename_column(_staff(spark, base), "active", "is_active")


def add_review_flag(spark: SparkSession, base: str) -> DataFrame:
    df = _orders(spark, base).select("row_id")
    return steps.add_column(df, "reviewed", "boolean", False)


def drop_roster_overflow(spark: SparkSession, base: str) -> DataFrame:
    return steps.drop_column(_staff(spark, base), "column_9")


def employee_number_bigint(spark: SparkSession, base: str) -> DataFrame:
    """The employee number as bigint; if any value cannot convert, their count is logged and no rows return."""
    df = _staff(spark, base).select("row_id", "id")
    try:
        return steps.cast_strict(df, "id", "bigint")
    except steps.StepFailed as failure:
        log.warning("%s", failure)
        return df.select("row_id", F.col("id").cast("bigint")).limit(0)


def amount_double(spark: SparkSession, base: str) -> DataFrame:
    return steps.cast_safe(_orders(spark, base).select("row_id", "amount"), "amount", "double")


def blank_non_numeric_salary(spark: SparkSession, base: str) -> DataFrame:
    return steps.null_uncastable(_staff(spark, base).select("row_id", "salary"), "salary", "double")


def fill_missing_department(spark: SparkSession, base: str) -> DataFrame:
    return steps.fill_nulls(_staff(spark, base).select("row_id", "department"), "department", "Unassigned")


def null_department_placeholders(spark: SparkSession, base: str) -> DataFrame:
    return steps.null_placeholders(_staff(spark, base).select("row_id", "department"), "department")


def null_empty_notes(spark: SparkSession, base: str) -> DataFrame:
    return steps.null_if(_orders(spark, base).select("row_id", "notes"), "notes", "")


def trim_names(spark: SparkSession, base: str) -> DataFrame:
    return steps.trim_whitespace(_staff(spark, base).select("row_id", "full_name"), "full_name", collapse=True)


def replace_em_spaces(spark: SparkSession, base: str) -> DataFrame:
    return steps.replace_text(_orders(spark, base).select("row_id", "notes"), "notes", "\u2003", " ")


def phone_digits(spark: SparkSession, base: str) -> DataFrame:
    return steps.regex_replace(_staff(spark, base).select("row_id", "phone"), "phone", "[^0-9+]", "")


def order_number(spark: SparkSession, base: str) -> DataFrame:
    return steps.regex_extract(_orders(spark, base).select("row_id", "order_ref"), "order_ref", "ORD-([0-9]+)", 1)


def lower_emails(spark: SparkSession, base: str) -> DataFrame:
    return steps.change_case(_staff(spark, base).select("row_id", "email_address"), "email_address", "lower")


def short_customer(spark: SparkSession, base: str) -> DataFrame:
    return steps.substring(_orders(spark, base).select("row_id", "customer"), "customer", 1, 40)


def title_departments(spark: SparkSession, base: str) -> DataFrame:
    return steps.title_case(_staff(spark, base).select("row_id", "department"), "department", 3)


def salary_in_range(spark: SparkSession, base: str) -> DataFrame:
    return steps.null_out_of_range(_staff(spark, base).select("row_id", "salary"), "salary", 10000, 1000000)


def round_amounts(spark: SparkSession, base: str) -> DataFrame:
    return steps.round_values(_orders(spark, base).select("row_id", "amount"), "amount", 2)


def absolute_amounts(spark: SparkSession, base: str) -> DataFrame:
    return steps.abs_values(_orders(spark, base).select("row_id", "amount"), "amount")


def iso_order_dates(spark: SparkSession, base: str) -> DataFrame:
    return steps.standardize_dates(_orders(spark, base).select("row_id", "order_date"), "order_date")


def iso_ship_dates(spark: SparkSession, base: str) -> DataFrame:
    return steps.format_dates(_orders(spark, base).select("row_id", "ship_date"), "ship_date", "MM/dd/yyyy", "yyyy-MM-dd")


def duplicate_orders(spark: SparkSession, base: str) -> DataFrame:
    df = _orders(spark, base).select("row_id", "order_ref")
    return steps.flag_duplicates(df, ["order_ref"]).select("row_id", "is_duplicate")


def amount_bands(spark: SparkSession, base: str) -> DataFrame:
    df = _orders(spark, base).select("row_id", "amount")
    out = steps.bucket_values(df, "amount", [100, 1000, 10000], ["small", "medium", "large", "huge"], "unknown", "size")
    return out.select("row_id", "size")


def boolean_active(spark: SparkSession, base: str) -> DataFrame:
    return steps.normalize_booleans(_staff(spark, base).select("row_id", "active"), "active")


def salary_number_words(spark: SparkSession, base: str) -> DataFrame:
    return steps.number_words(_staff(spark, base).select("row_id", "salary"), "salary")


def salary_without_symbols(spark: SparkSession, base: str) -> DataFrame:
    return steps.strip_number_symbols(_staff(spark, base).select("row_id", "salary"), "salary")


def order_labels(spark: SparkSession, base: str) -> DataFrame:
    df = _orders(spark, base).select("row_id", "order_ref", "customer")
    return steps.concat_columns(df, ["order_ref", "customer"], " / ", "label").select("row_id", "label")


def order_epochs(spark: SparkSession, base: str) -> DataFrame:
    df = _orders(spark, base).select("row_id", "order_date")
    return steps.epoch_seconds(df, "order_date", "order_epoch").select("row_id", "order_epoch")


def non_empty_roster(spark: SparkSession, base: str) -> DataFrame:
    """The roster without rows that are NULL in every data field; the number removed is logged."""
    table = _staff(spark, base)
    removed = table.agg(F.count_if(structure.all_null(structure.data_columns(table))).alias("n")).first()["n"]
    log.info("staff_roster: %d empty rows removed", removed)
    return structure.drop_empty_rows(table)


def roster_overflow_flag(spark: SparkSession, base: str) -> DataFrame:
    return structure.overflow_flag(_staff(spark, base))


def founding_eras(spark: SparkSession, base: str) -> DataFrame:
    return structure.era_detect(_orders(spark, base).select("row_id", "founded"))


def founding_era_column(spark: SparkSession, base: str) -> DataFrame:
    """Founding years with their era moved to its own column; rows per era value are logged."""
    df = _orders(spark, base).select("row_id", "founded")
    out = structure.era_extract(df, "founded", "era")
    per_era = {r["era"]: r["rows"] for r in structure.era_counts(out).collect()}
    log.info("order_sheet: rows per era value %s", per_era)
    return out


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what each job above returns, for tests that compare both engines.
_S = sql_text

CANONICAL_SALES_DEPARTMENT_SQL = f"""
SELECT row_id, CASE WHEN lower({_S.strip('department')}) = 'sales' THEN 'Sales' ELSE department END AS department
FROM staff_roster"""

RENAME_ACTIVE_SQL = """
SELECT row_id, id, department, active AS is_active, full_name, email_address, phone, join_date, salary, column_9
FROM staff_roster"""

ADD_REVIEW_FLAG_SQL = "SELECT row_id, false AS reviewed FROM order_sheet"

DROP_ROSTER_OVERFLOW_SQL = """
SELECT row_id, id, department, active, full_name, email_address, phone, join_date, salary FROM staff_roster"""

EMPLOYEE_NUMBER_BIGINT_SQL = f"""
SELECT row_id, {_S.whole_bigint('id')} AS id FROM staff_roster
WHERE (SELECT count(*) FROM staff_roster WHERE id IS NOT NULL AND {_S.whole_bigint('id')} IS NULL) = 0"""

AMOUNT_DOUBLE_SQL = f"SELECT row_id, {_S.num('amount')} AS amount FROM order_sheet"

BLANK_NON_NUMERIC_SALARY_SQL = f"""
SELECT row_id, CASE WHEN {_S.num('salary')} IS NOT NULL THEN salary END AS salary FROM staff_roster"""

FILL_MISSING_DEPARTMENT_SQL = "SELECT row_id, coalesce(department, 'Unassigned') AS department FROM staff_roster"

NULL_DEPARTMENT_PLACEHOLDERS_SQL = f"""
SELECT row_id, CASE WHEN NOT {_S.clean_placeholder('department')} THEN department END AS department FROM staff_roster"""

NULL_EMPTY_NOTES_SQL = "SELECT row_id, nullif(notes, '') AS notes FROM order_sheet"

TRIM_NAMES_SQL = f"""
SELECT row_id, regexp_replace({_S.strip('full_name')}, ' {{2,}}', ' ', 'g') AS full_name FROM staff_roster"""

REPLACE_EM_SPACES_SQL = "SELECT row_id, replace(notes, chr(8195), ' ') AS notes FROM order_sheet"

PHONE_DIGITS_SQL = "SELECT row_id, regexp_replace(phone, '[^0-9+]', '', 'g') AS phone FROM staff_roster"

ORDER_NUMBER_SQL = "SELECT row_id, regexp_extract(order_ref, 'ORD-([0-9]+)', 1) AS order_ref FROM order_sheet"

LOWER_EMAILS_SQL = "SELECT row_id, lower(email_address) AS email_address FROM staff_roster"

SHORT_CUSTOMER_SQL = "SELECT row_id, substring(customer, 1, 40) AS customer FROM order_sheet"

TITLE_DEPARTMENTS_SQL = f"""
SELECT row_id, CASE WHEN length({_S.strip('department')}) <= 3 THEN upper(department)
  ELSE array_to_string(list_transform(string_split(department, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END
  AS department
FROM staff_roster"""

SALARY_IN_RANGE_SQL = f"""
SELECT row_id, CASE WHEN {_S.num('salary')} < 10000 OR {_S.num('salary')} > 1000000 THEN NULL ELSE salary END AS salary
FROM staff_roster"""

ROUND_AMOUNTS_SQL = f"""
SELECT row_id, CASE WHEN {_S.num('amount')} IS NOT NULL
  THEN CAST(round(TRY_CAST({_S.strip('amount')} AS DECIMAL(38,18)), 2) AS DOUBLE) END AS amount
FROM order_sheet"""

ABSOLUTE_AMOUNTS_SQL = f"SELECT row_id, abs({_S.num('amount')}) AS amount FROM order_sheet"

ISO_ORDER_DATES_SQL = f"""
SELECT row_id, coalesce(strftime(coalesce({', '.join(_S.date_fmt('order_date', f) for f in dates.STANDARD_FORMATS)}),
  '%Y-%m-%d'), order_date) AS order_date
FROM order_sheet"""

ISO_SHIP_DATES_SQL = f"""
SELECT row_id, strftime({_S.date_fmt('ship_date', 'mdy')}, '%Y-%m-%d') AS ship_date FROM order_sheet"""

DUPLICATE_ORDERS_SQL = """
SELECT row_id, row_id <> min(row_id) OVER (PARTITION BY order_ref) AS is_duplicate FROM order_sheet"""

AMOUNT_BANDS_SQL = f"""
SELECT row_id, CASE WHEN {_S.num('amount')} IS NULL THEN 'unknown' WHEN {_S.num('amount')} < 100 THEN 'small'
  WHEN {_S.num('amount')} < 1000 THEN 'medium' WHEN {_S.num('amount')} < 10000 THEN 'large' ELSE 'huge' END AS size
FROM order_sheet"""

BOOLEAN_ACTIVE_SQL = """
SELECT row_id, CASE WHEN lower(active) IN ('true', '1', 'yes', 'y', 't') THEN 'true'
  WHEN lower(active) IN ('false', '0', 'no', 'n', 'f') THEN 'false' END AS active
FROM staff_roster"""

SALARY_NUMBER_WORDS_SQL = f"SELECT row_id, coalesce({_S.number_word('salary')}, salary) AS salary FROM staff_roster"

SALARY_WITHOUT_SYMBOLS_SQL = f"""
SELECT row_id, CASE WHEN {_S.num("translate(salary, '$%,', '')")} IS NOT NULL THEN translate(salary, '$%,', '')
  ELSE salary END AS salary
FROM staff_roster"""

ORDER_LABELS_SQL = "SELECT row_id, order_ref || ' / ' || customer AS label FROM order_sheet"

ORDER_EPOCHS_SQL = f"""
SELECT row_id, CASE
  WHEN regexp_full_match({_S.strip('order_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN epoch(TRY_CAST({_S.strip('order_date')} AS DATE)::TIMESTAMP)
  WHEN regexp_full_match({_S.strip('order_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN epoch(TRY_CAST({_S.strip('order_date')} AS TIMESTAMP)) END AS order_epoch
FROM order_sheet"""

NON_EMPTY_ROSTER_SQL = """
SELECT * FROM staff_roster
WHERE NOT (id IS NULL AND department IS NULL AND active IS NULL AND full_name IS NULL AND email_address IS NULL
  AND phone IS NULL AND join_date IS NULL AND salary IS NULL AND column_9 IS NULL)"""

ERA_RE = r"(B\.C\.E\.?|B\.C\.?|A\.D\.?|C\.E\.?|BCE|BC|AD|CE)"
ERA_SUFFIX_RE = r"(?i)^\s*(\d+)\s*" + ERA_RE + r"\s*$"
ERA_PREFIX_RE = r"(?i)^\s*" + ERA_RE + r"\s*(\d+)\s*$"

FOUNDING_ERA_COLUMN_SQL = f"""
SELECT row_id,
  CASE WHEN regexp_matches(founded, '{ERA_SUFFIX_RE}') THEN regexp_extract(founded, '{ERA_SUFFIX_RE}', 1)
       WHEN regexp_matches(founded, '{ERA_PREFIX_RE}') THEN regexp_extract(founded, '{ERA_PREFIX_RE}', 2)
       ELSE founded END AS founded,
  CASE WHEN regexp_matches(founded, '{ERA_SUFFIX_RE}') THEN regexp_extract(founded, '{ERA_SUFFIX_RE}', 2)
       WHEN regexp_matches(founded, '{ERA_PREFIX_RE}') THEN regexp_extract(founded, '{ERA_PREFIX_RE}', 1) END AS era
FROM order_sheet"""

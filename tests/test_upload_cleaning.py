"""Every upload is cleaned by what its own columns call for, and written as a CSV of its own."""

from __future__ import annotations

import glob
import os
import re

import pytest

from tidyspark.plans import upload_cleaning
from tidyspark.plans.plan import RowsNotPreserved


def _lines(spark, files):
    rows = [(f, no, line, line.encode()) for f, text in files.items() for no, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_id long, line_no long, line string, raw binary")


# made-up uploads for the test
FILES = {
    # numbers in words and with signs, two date formats, eras, case variants, a repeated and a short record
    1: 'id,pay,day,founded,team,note\n1,"$1,000",2024-01-05,44 BC,sales, a  b \n2,2%,1/6/2024,AD1066,SALES,N/A\n'
       '3,30%,2024-01-07,1900,Hr,"x, ""y"""\n3,30,2024-01-07,1900,hr,"x, ""y"""\n5,60',
    # the same kinds of values, but none in a column that calls for a change; the name era is taken
    2: "era,code,day\n5 AD,one,2024-1-5\n5 CE,$5,2024-1-6\nx,b,2024-1-7",
    3: "only,header",
    # the era alone tells these two records apart
    4: "year,built\n7 BC,1 AD\n7 BCE,1 AD",
    # more than nine in ten values are numbers, so the number word is one as well
    5: "pay\n" + "$1\n" * 10 + "Two",
}


def test_values_names_and_duplicates(spark, scratch):
    cleaned = upload_cleaning.clean_uploads(_lines(spark, FILES))
    found = {(r.file_id, r.record_no): (r.names, r["values"], r.is_duplicate) for r in cleaned.records.collect()}
    first, second, fourth = ["id", "pay", "day", "founded", "team", "note", "era"], ["era", "code", "day", "era_era"], ["year", "built", "era", "built_era"]
    assert found == {
        (1, 1): (first, ["1", "1000", "2024-01-05", "44", "Sales", "a b", "BC"], False),
        (1, 2): (first, ["2", "2", "2024-01-06", "1066", "Sales", None, "AD"], False),
        (1, 3): (first, ["3", "30", "2024-01-07", "1900", "HR", 'x, "y"', None], False),
        (1, 4): (first, ["3", "30", "2024-01-07", "1900", "HR", 'x, "y"', None], True),
        (1, 5): (first, ["5", "60", None, None, None, None, None], False),
        (2, 1): (second, ["5", "one", "2024-1-5", "AD"], False),
        (2, 2): (second, ["5", "$5", "2024-1-6", "CE"], False),
        (2, 3): (second, ["x", "b", "2024-1-7", None], False),
        (4, 1): (fourth, ["7", "1", "BC", "AD"], False),
        (4, 2): (fourth, ["7", "1", "BCE", "AD"], False),
        **{(5, i): (["pay"], ["1"], i > 1) for i in range(1, 11)}, (5, 11): (["pay"], ["2"], False)}
    assert upload_cleaning.cleaned_cells(cleaned).count() == 5 * 7 + 3 * 4 + 2 * 4 + 11

    report = {(r.file_id, r.column_name): r for r in cleaned.report.collect()}
    pay, era, header = report[1, "pay"], report[1, "era"], report[3, "only"]
    assert (pay.records, pay.changed_values, pay.missing_values, pay.column_type, pay.treatments) == (5, 3, 0, "bigint", ["numbers"])
    assert (era.position, era.missing_values, era.column_type) == (7, 3, "string")
    assert (header.records, header.column_type, header.treatments) == (0, "string", [])

    # equal names stay apart, a suffix is not repeated, and long uploads have several parts
    names = [(1, "staff.csv"), (2, "staff.csv"), (3, "empty_cleaned.csv"), (4, "years.v2.TXT"), (5, "pay")]
    upload_cleaning.write_uploads(cleaned, spark.createDataFrame(names, "file_id long, file_name string"), os.path.join(scratch, "out"), part_records=3)
    texts = {os.path.relpath(os.path.dirname(p), os.path.join(scratch, "out", "csv")): open(p).read() for p in glob.glob(f"{scratch}/out/csv/*/*/*/*.txt")}
    assert texts == {
        "file_id=1/file_name=staff_cleaned.csv/part=0": "id,pay,day,founded,team,note,era\n1,1000,2024-01-05,44,Sales,a b,BC\n"
                                                        '2,2,2024-01-06,1066,Sales,,AD\n3,30,2024-01-07,1900,HR,"x, ""y""",\n',
        "file_id=1/file_name=staff_cleaned.csv/part=1": 'id,pay,day,founded,team,note,era\n3,30,2024-01-07,1900,HR,"x, ""y""",\n5,60,,,,,\n',
        "file_id=2/file_name=staff_cleaned.csv/part=0": "era,code,day,era_era\n5,one,2024-1-5,AD\n5,$5,2024-1-6,CE\nx,b,2024-1-7,\n",
        "file_id=3/file_name=empty_cleaned.csv/part=0": "only,header\n",
        "file_id=4/file_name=years.v2_cleaned.TXT/part=0": "year,built,era,built_era\n7,1,BC,AD\n7,1,BCE,AD\n",
        **{f"file_id=5/file_name=pay_cleaned/part={i}": "pay\n" + rows for i, rows in enumerate(["1\n1\n1\n"] * 3 + ["1\n2\n"])}}


def test_repeated_records_are_found_once(spark):
    cleaned = upload_cleaning.clean_uploads(_lines(spark, {1: "a,b\n1,x\n1,x\n2,y"}))
    plan = cleaned.records._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*record_no", plan)) == 1
    assert [r.is_duplicate for r in cleaned.records.orderBy("record_no").collect()] == [False, True, False]


def test_case_is_judged_on_treated_values(spark):
    # made-up values: columns of (file_id, position)
    days = [f"2024-{m:02}-{d:02}" for m in (1, 2, 3) for d in range(13, 28)]
    same_days = [f"{int(d[5:7])}/{d[8:]}/2024" for d in days] + [d.replace("-", "/") for d in days]
    columns = {
        1: days + same_days + ["tbd", "TBD"],           # over 100 distinct values, under 100 once dates are alike
        2: [f"n{i}" for i in range(100)] + ["N1"],      # over 100
        3: [f"n{i}" for i in range(98)] + ["N1", None, "-"],
        4: ["One", "one"] + [str(i) for i in range(30)],  # number words are no spellings
        5: ["Sales", "HR"],
        6: ["44 BC", "44 bc", "x", "X"],
        7: ["same"], 8: [None, ""]}
    cells = spark.createDataFrame([(9, p, v) for p, vs in columns.items() for v in vs], "file_id long, position int, value string")
    found = upload_cleaning.column_treatments(cells).collect()
    assert [r.asDict() for r in found] == [{"file_id": 9, "numbers": [4], "dates": [1], "eras": [6], "titles": [1, 3, 6]}]


def test_lost_records_are_refused(spark):
    before = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "file_id long, record_no long")
    upload_cleaning._require_all_records(before, before)
    for after in (before.filter("record_no = 1"), before.filter("file_id = 1"), before.withColumn("record_no", before.record_no + 1)):
        with pytest.raises(RowsNotPreserved):
            upload_cleaning._require_all_records(before, after)

"""Whole-folder loading on uploads built here: charset repair, dialects, header spellings."""

from __future__ import annotations

import datetime

import pytest

from tidyspark.sources import datasets, loader, records, uploads


def _lines(spark, files):
    t = datetime.datetime(2024, 6, 1)
    rows = []
    for fid, raw_lines in files.items():
        for no, raw in enumerate(raw_lines, start=1):
            rows.append((fid, no, raw.decode("utf-8", errors="replace"), raw, t))
    return spark.createDataFrame(rows, "file_id long, line_no long, line string, raw binary, ingested_at timestamp_ntz")


def test_folder_load_staff_maps_spellings_dialects_and_charsets(spark):
    # made-up uploads for the test: two staff exports and one orders export
    files = {
        1: ["\ufeffID,Full Name,Email Address,Phone,Join_Date,Department,Salary,Active\r".encode(),
            b'1,"Doe, Jane",jane@x.test,555,2024-01-05,sales,"$1,000.50",Yes\r'],
        2: ["EmployeeID;FullName;E-mail;Phone #;JoinDate;Dept.;Salary ($);IsActive".encode("latin-1"),
            "2;Zoë;zoe@x.test;556;01/02/2023;HR;2000;n".encode("latin-1"),
            "3;Élan;elan@x.test;557;2023-13-01;n/a;ten;maybe".encode("latin-1")],
        3: [b"order_id,customer,amount", b"9,Acme,12.5"],
    }
    out = loader.folder_load_staff(_lines(spark, files)).orderBy("file_id", "record_no").collect()
    assert [(r.file_id, r.record_no) for r in out] == [(1, 1), (2, 1), (2, 2)]
    a, b, c = out
    assert (a.id, a.full_name, a.email_address, a.join_date, a.department, a.salary, a.active) == \
        (1, "Doe, Jane", "jane@x.test", datetime.date(2024, 1, 5), "Sales", 1000.5, True)
    assert (b.id, b.full_name, b.join_date, b.department, b.salary, b.active) == \
        (2, "Zoë", datetime.date(2023, 1, 2), "HR", 2000.0, False)
    assert (c.full_name, c.join_date, c.department, c.salary, c.active) == ("Élan", None, None, 10.0, None)


def test_load_report_describes_each_upload(spark):
    # made-up uploads for the test: a quoted newline and an empty row
    files = {
        5: [b"a|b|c", b'1|"two', b'lines"|3', b"||", b"4|5|6"],
    }
    loaded = loader.load_uploads(_lines(spark, files))
    rep = loaded.report.first()
    assert (rep.dialect, rep.separator, rep.charset) == ("dq", "|", "UTF-8")
    assert rep.columns == ["a", "b", "c"]
    assert (rep.rows_loaded, rep.empty_rows_removed, rep.source_lines, rep.extra_lines, rep.warn) == (2, 1, 5, 1, True)
    values = sorted(tuple(r["values"]) for r in loaded.records.collect())
    assert values == [("1", "two\nlines", "3"), ("4", "5", "6")]


def test_staff_recognition_names_what_is_left_out(spark):
    rows = [(1, i, n) for i, n in enumerate(["id", "name", "email", "phone", "dept", "shoe_size"], 1)]
    rows += [(2, i, n) for i, n in enumerate(["emp_id", "id_2", "salary", "grade"], 1)]
    headers = spark.createDataFrame(rows, "file_id long, position int, name string")
    found = [tuple(r) for r in loader.staff_recognition(headers).orderBy("file_id").collect()]
    assert found == [
        (1, ["department", "email_address", "full_name", "id", "phone"], ["shoe_size"], True),
        (2, ["id", "salary"], ["grade", "id_2"], False),
    ]
    assert {r.file_id for r in loader.staff_layout(headers).collect()} == {1}


@pytest.mark.parametrize("load", [
    lambda lines, files: loader.chosen_records(lines.select("file_id", "line_no", "line")),
    lambda lines, files: datasets.merge_uploads(lines),
    lambda lines, files: uploads.upload_health(files, lines)], ids=["records", "datasets", "health"])
def test_lines_are_scanned_once_for_the_dialect_choice_and_the_parse(spark, monkeypatch, load):
    texts = ["a,b", '1,"x', 'y"', "'2,z'", "3,4,5"]
    lines = spark.createDataFrame([(1, i, t, t.encode()) for i, t in enumerate(texts)], "file_id long, line_no long, line string, raw binary")
    files = spark.createDataFrame([(1, "a.csv", None)], "file_id long, file_name string, uploaded_at timestamp_ntz")
    scans, scan = [], records.line_states
    monkeypatch.setattr(records, "line_states", lambda *args, **named: scans.append(args) or scan(*args, **named))
    load(lines, files)
    assert len(scans) == 1

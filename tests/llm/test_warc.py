import gzip
import hashlib

import pytest

from tidyspark.llm import warc


def test_pages_come_back(spark):
    long, same = "é" * 3_000_000, "<p>" + "x" * 200
    pages = [(1, "http://a/", same), (2, None, same), (3, "http://b/ c\n", "short"), (4, "http://d/", "short"), (5, "", None), (6, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (7, "u", long), (8, "u", long)]
    index = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_records(index).collect()}
    for page, _, html in pages:
        content, first = (html or "").encode(), {2: 1, 8: 7}.get(page)
        r = rows[page]
        assert (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if first else ("response", None))
        assert r.payload is None if first else bytes(r.payload) == content
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.archive_pages(empty)).count() == 0


def test_each_record_becomes_a_member(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 50)
    records = [warc.record_bytes(f"urn:x:{i}", "http://x/", b"payload %d " % i * i, None, "2024-01-01T00:00:00Z") for i in range(30)]
    # One stream for the first records and another one for the rest.
    (tmp_path / "whole").write_bytes(gzip.compress(b"".join(records[:20])) + gzip.compress(b"".join(records[20:])))
    index = warc.normalise_archive(str(tmp_path / "whole"), str(tmp_path / "new/records"))
    content = (tmp_path / "new/records").read_bytes()
    assert [gzip.decompress(content[at : at + length]) for _, at, length, _ in index] == records
    assert (tmp_path / "new/records.idx").read_text().split("\n")[0].endswith("urn:x:0")


def test_cut_archive_is_refused(tmp_path):
    """An archive that the test cuts off on purpose."""
    content = gzip.compress(warc.record_bytes("urn:x:1", "u", bytes(range(256)) * 50, None, "2024-01-01T00:00:00Z"))
    (tmp_path / "cut").write_bytes(content[: len(content) // 2])
    with pytest.raises(EOFError):
        warc.normalise_archive(str(tmp_path / "cut"), str(tmp_path / "new"))
    assert not (tmp_path / "new").exists()

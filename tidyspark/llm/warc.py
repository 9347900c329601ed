"""WARC archives of web pages: writing, normalising and reading back.

Some archives are one gzip stream over the whole file, so reading any record means inflating all
before it. The normaliser inflates such a file once and rewrites every record as a gzip member of its
own. A sidecar index lists where each member lies, so that a record is read by a single seek.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.storage import new_folder, stored

CHUNK = 1 << 20
GZIP = 31
LEVEL = 4
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string"
RECORD_SCHEMA = "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


class Output:
    """A file that appears under its name only when complete, so that a repeated task does no harm."""

    def __init__(self, uri: str):
        self.files, self.path = fs.FileSystem.from_uri(uri)
        self.waiting = f"{self.path}.{uuid.uuid4().hex}"
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)

    def __enter__(self) -> pa.NativeFile:
        self.stream = self.files.open_output_stream(self.waiting, compression=None)
        return self.stream

    def __exit__(self, failed, *_) -> None:
        self.stream.close()
        if failed:
            self.files.delete_file(self.waiting)
        else:
            self.files.move(self.waiting, self.path)


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names a record with the same one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {uri}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type: application/http; msgtype=response",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"] if refers_to else []), f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``uri``, ``payload`` (binary) and ``refers_to`` as archives of one gzip stream each.

    Returns the column ``archive``, a row for each file. Each task writes one file as it reads its
    rows. NULL payloads are empty; a missing address becomes the record's id.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        with Output(name) as file:
            gzip = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            for batch in batches:
                for i in range(batch.num_rows):
                    record_id, uri, payload, refers_to = (batch[c][i].as_py() for c in ("record_id", "uri", "payload", "refers_to"))
                    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or record_id)
                    file.write(gzip.compress(record_bytes(record_id, uri, payload or b"", refers_to, date)))
            file.write(gzip.flush())
        yield pa.RecordBatch.from_pydict({"archive": [name]})

    return stored(records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(write, "archive string"), "archives")


class Inflated:
    """The content of a gzip file of one or more members, read once in order and in bounded memory."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.gzip, self.ready, self.rest = file, zlib.decompressobj(GZIP), b"", b""

    def more(self) -> bool:
        """Inflate a little more; False at the end of the file."""
        packed = self.rest or self.file.read(CHUNK)
        if not packed:
            if self.gzip is not None and not self.gzip.eof:
                raise EOFError("the archive ends inside a gzip stream")
            return False
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(GZIP)
        self.ready += self.gzip.decompress(packed, CHUNK)
        self.rest = self.gzip.unconsumed_tail or self.gzip.unused_data
        return True

    def head(self) -> bytes | None:
        """The next record's header with its empty line; None after the last record."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready.strip():
                    raise EOFError("the archive ends inside a record's header")
                return None
        head, self.ready = self.ready[: end + 4], self.ready[end + 4 :]
        return head

    def body(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError("the archive ends inside a record")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def normalise_archive(source: str, target: str) -> list[tuple[str, int, int, str]]:
    """Rewrite an archive with a gzip member for each record, and an index beside it (``target``.idx).

    Returns the index: archive, offset, length, record id. Raises EOFError if the source is cut off.
    """
    files, path = fs.FileSystem.from_uri(source)
    index, offset = [], 0
    with files.open_input_stream(path, compression=None) as file, Output(target) as out:
        content = Inflated(file)
        while (head := content.head()) is not None:
            named, gzip = fields(head), zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
            out.write(gzip.compress(head))
            for part in content.body(int(named["content-length"]) + 4):
                out.write(gzip.compress(part))
            out.write(gzip.flush())
            index.append((target, offset, out.tell() - offset, named["warc-record-id"].strip("<>")))
            offset = out.tell()
    with Output(f"{target}.idx") as out:
        out.write("".join(f"{at} {length} {record}\n" for _, at, length, record in index).encode())
    return index


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file of the column ``archive`` into ``folder``; returns the index of all records."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["archive"].to_pylist():
                index = normalise_archive(source, f"{folder}/{source.rpartition('/')[2]}")
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index) if index else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["archive", "offset", "length", "record_id"])

    spread = archives.repartition(max(1, archives.count()), "archive")
    return stored(spread.mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


def parse_record(content: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one record; size and digest always describe the full payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    named = fields(head)
    http, _, payload = block[: int(named["content-length"])].partition(b"\r\n\r\n")
    revisit = named["warc-type"] == "revisit"
    return {
        "record_id": named["warc-record-id"].strip("<>"), "record_type": named["warc-type"],
        "payload_bytes": int(fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": named["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": named["warc-refers-to"].strip("<>") if revisit else None, "payload": None if revisit else payload,
    }


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that an index lists, each read from its own gzip member."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    files, path = fs.FileSystem.from_uri(archive)
                    name, file = archive, files.open_input_file(path)
                file.seek(offset)
                rows.append(parse_record(zlib.decompress(file.read(length), GZIP)))
                size += rows[-1]["payload_bytes"]
                if not with_payload:
                    rows[-1]["payload"] = None
                if size > 8 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write pages to normalised archives and return their index.

    Of pages with equal content of at least ``least_bytes`` bytes, the one with the smallest id holds
    the content; the others refer to it. ``page_id`` must be unique. NULL content is empty.
    """
    spark = pages.sparkSession
    content = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("uri"), content.alias("payload"), F.sha2(content, 256).alias("digest"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("digest", "first_id"), "repeated-pages")
    records = rows.join(F.broadcast(repeated) if repeated.count() < 200_000 else repeated, "digest", "left")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    folder = new_folder(spark, "warc")
    archives = write_archives(records.select(name("page_id").alias("record_id"), "uri", "payload", F.when(F.col("first_id") != F.col("page_id"), name("first_id")).alias("refers_to")), f"{folder}/whole")
    return normalise(archives, f"{folder}/records")

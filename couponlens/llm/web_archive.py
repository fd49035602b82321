"""Writing and splittable reading of compressed web archives (WARC).

Every record is a gzip member of its own, so reading can start at any of them.
A task that is given a range of bytes looks for the first two bytes of a member,
decodes what follows to see whether a record header really starts there, and
reads the records that start inside its range, the last one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.llm.common import in_slices, written
from couponlens.session import scratch_dir

MEMBER = b"\x1f\x8b\x08"
SPLIT_BYTES, READ_BYTES, DECODE_BYTES = 64 << 20, 1 << 20, 16 << 10
LINE_END = b"\r\n"
RECORD_ID = "urn:page:"


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it; a bare path is local."""
    parts = urlsplit(uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response, or a revisit of another page's response.

    A revisit repeats the response's HTTP header, which gives the payload's length.
    """
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = LINE_END.join(http) + 2 * LINE_END + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items()).encode()
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.0\r\n" + lines + LINE_END + block + 2 * LINE_END) + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Writes one record per row into ``folder``; returns the files as ``path``, ``bytes``, ``records``.

    Of pages with equal payloads the one with the largest id is a response and
    the others revisit it; rows that repeat that id are responses too, as are
    equal pages without any id.  A null payload counts as empty.  ``folder``
    must be one that all executors share.  Files that a lost task leaves are
    not among those returned, so read only these.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.unhex(F.sha2(payload, 256)).alias("digest"))
    repeated = (rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    marked = rows.join(repeated, "digest", "left").select("id", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(folder)
        files.create_dir(root, recursive=True)
        name, size, count, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in zip(*batch.columns):
                data = record(*(value.as_py() for value in row))
                out = out or files.open_output_stream(posixpath.join(root, name), compression=None)
                out.write(data)
                size, count = size + len(data), count + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [posixpath.join(folder, name)], "bytes": [size], "records": [count]})

    return written(marked.mapInArrow(run, "path string, bytes long, records long"), "archives")


class Members:
    """Reads an archive forward from any byte and finds the records that start there."""

    def __init__(self, file, start: int):
        self.file, self.at, self.held, self.passed = file, start, b"", 0
        file.seek(start)

    def more(self) -> bool:
        """Reads on; false at the end of the file."""
        data = self.file.read(READ_BYTES)
        self.held, self.passed = self.held[self.passed:] + data, 0
        return bool(data)

    def skip(self, count: int) -> None:
        """Passes over bytes that are held."""
        self.passed, self.at = self.passed + count, self.at + count

    def find(self, end: int) -> bool:
        """Moves to the next place before ``end`` that starts like a member."""
        while self.at < end:
            place = self.held.find(MEMBER, self.passed)
            if place >= 0:
                self.skip(place - self.passed)
                return self.at < end
            self.skip(max(0, len(self.held) - self.passed - len(MEMBER) + 1))
            if not self.more():
                return False
        return False

    def decode(self) -> bytes | None:
        """The record that starts here, or None if the bytes here only look like one."""
        unpacker, parts, used, checked = zlib.decompressobj(31), [], 0, False
        while not unpacker.eof:
            start = self.passed + used
            if start == len(self.held):
                if not self.more():
                    return None
                continue
            data = self.held[start:start + DECODE_BYTES]
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            used += len(data)
            if not checked:
                head = b"".join(parts)[:5]
                if head != b"WARC/"[:len(head)]:
                    return None
                checked = len(head) == 5
        self.skip(used - len(unpacker.unused_data))
        return b"".join(parts)


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Named fields of a header by lower-case name, and what follows it."""
    head, _, rest = block.partition(2 * LINE_END)
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def records_in(file, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, fields and block of every record that starts in [start, end)."""
    members = Members(file, start)
    while members.find(end):
        at, data = members.at, members.decode()
        if data is None:
            members.skip(1)
            continue
        fields, rest = headers(data)
        yield at, fields, rest[:int(fields.get("content-length", len(rest)))]


RECORDS = pa.schema([("path", pa.string()), ("place", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives ``path`` with ``bytes``, read in ranges of ``split_bytes``.

    Columns: ``path``, ``place`` (first byte), ``fields`` (the record's header),
    ``payload`` (the body of the HTTP message; null for a revisit) and
    ``payload_bytes``, the length that its HTTP header gives.
    """
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                    files, name = store(path)
                    with files.open_input_file(name) as file:
                        for place, fields, block in records_in(file, start, start + split_bytes):
                            http, body = headers(block)
                            full = fields.get("warc-type") != "revisit"
                            yield (path, place, list(fields.items()), int(http.get("content-length", len(body))),
                                   body if full else None)
        yield from in_slices(rows(), RECORDS, size=lambda row: 1000 + len(row[4] or b""))

    return ranges.repartition(max(1, ranges.count())).mapInArrow(
        run, "path string, place long, fields map<string,string>, payload_bytes long, payload binary")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """All archives below a folder that Spark can list, as ``path`` and ``bytes``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.warc.gz")
            .load(folder).select("path", F.col("length").alias("bytes")))


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes pages to archives and reads them back: what each record says of its page.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``url``.
    """
    files = write_archives(pages, folder or scratch_dir(pages.sparkSession, "web-archive"))

    def page(field: str):
        return F.regexp_extract(F.col("fields")[field], f"{RECORD_ID}(-?[0-9]+)", 1)

    def number(text):
        return F.when(text != "", text).cast("long")

    return read_archives(files).select(
        number(page("warc-record-id")).alias("page_id"), "payload_bytes",
        F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"), number(page("warc-refers-to")).alias("refers_to"),
        F.col("fields")["warc-target-uri"].alias("url"))

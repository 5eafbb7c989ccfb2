"""Web archives (WARC) of crawled pages: written with repeated payloads stored once, and read back.

Every record is a gzip member of its own, so a reader can start at any record. A page whose payload
is that of another one becomes a ``revisit`` record, which holds the HTTP head and names the record
with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.skew import join_spread

# A new archive is begun once one has this many bytes.
ARCHIVE_BYTES = 256 << 20
# Compressed bytes read, and plain bytes inflated, at a time.
CHUNK = 1 << 16

_ARCHIVES = "path string, records bigint, bytes bigint"
_RECORDS = (
    "id bigint, record_type string, uri string, refers_to bigint, payload_bytes bigint, payload_digest string, "
    "intact boolean"
)


def record_id(number: int) -> str:
    """The record id of a page id, from which ``page_of`` gets it back."""
    return f"<urn:uuid:{uuid.UUID(int=number % 2**64)}>"


def page_of(record: str) -> int:
    number = uuid.UUID(record.strip("<>")).int
    return number - 2**64 if number >= 2**63 else number


def _one_line(text: str | None) -> str:
    """A header value can't hold line ends or other control characters."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in text or "")


def record(page: int, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
        ]
    head.append(f"Content-Length: {len(block)}")
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n") + member.flush()


class RecordReader:
    """Reads an archive from front to back, one gzip member after the other, and never holds more
    than a chunk of it."""

    def __init__(self, archive: BinaryIO):
        self.archive, self.ahead, self.plain = archive, b"", bytearray()
        self.member = None

    def next_record(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.ahead = self.ahead or self.archive.read(CHUNK)
        self.member = zlib.decompressobj(31)
        return bool(self.ahead)

    def _inflate(self) -> bool:
        """Inflate some more of the member; False once it is through."""
        if self.member.eof:
            return False
        self.ahead = self.ahead or self.archive.read(CHUNK)
        if not self.ahead:
            raise EOFError("the archive ends inside a record")
        self.plain += self.member.decompress(self.ahead, CHUNK)
        self.ahead = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def head(self) -> dict[str, str]:
        """Header fields by lower-case name, up to the empty line."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._inflate():
                raise ValueError("a record has no end of its header")
        lines = self.plain[:end].decode().split("\r\n")
        self.length = end + 4
        del self.plain[: end + 4]
        return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}

    def body(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in chunks."""
        while length:
            if not self.plain and not self._inflate():
                raise ValueError("a record is shorter than its content length")
            part = bytes(self.plain[:length])
            del self.plain[: len(part)]
            length -= len(part)
            yield part

    def finish(self) -> None:
        """Check that the record ends where its content length says."""
        while self._inflate():
            pass
        if self.plain != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        self.plain.clear()


def read_records(archive: BinaryIO) -> Iterator[tuple]:
    """Id, type, URI, page referred to, payload length, payload digest, and whether the payload has
    the digest that the record states, of every record."""
    reader = RecordReader(archive)
    while reader.next_record():
        fields = reader.head()
        left, http = int(fields["content-length"]), reader.head()
        left -= reader.length
        stated, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
        sha1, size = hashlib.sha1(), 0
        for part in reader.body(left):
            sha1.update(part)
            size += len(part)
        reader.finish()
        if revisit:
            yield (page_of(fields["warc-record-id"]), "revisit", fields["warc-target-uri"], page_of(fields["warc-refers-to"]),
                   int(http["content-length"]), stated, None)
        else:
            digest = base64.b32encode(sha1.digest()).decode()
            yield (page_of(fields["warc-record-id"]), fields["warc-type"], fields["warc-target-uri"], None,
                   size, digest, digest == stated)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 0, date: str | None = None,
) -> DataFrame:
    """Write a record per row of ``pages`` to archives in ``folder``, which all executors share.

    The payload is the page in UTF-8, nothing for a null. Of records with equal payloads of
    ``least_bytes`` or more, that with the largest id holds the payload and the others revisit it.
    ``date`` is the time of capture, by default now. Returns the archives, each with its path and
    numbers of records and bytes, as stored in ``folder/archives``; files that tasks left behind
    when they were lost are not among them. Ids must not be null.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    holders = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(
        F.max("id").alias("holder"), F.count("*").alias("copies")
    )
    holder = F.when((F.octet_length("payload") >= least_bytes) & (F.col("holder") != F.col("id")), F.col("holder"))
    ready = join_spread(rows, holders, ["sha1"], "copies").select("id", "url", "payload", "sha1", holder.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/data", recursive=True)
        out, made = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name = f"data/{uuid.uuid4().hex}.warc.gz"
                    out, records = files.open_output_stream(f"{root}/{name}", compression=None), 0
                out.write(record(*row, date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    made.append((f"{folder}/{name}", records, out.tell()))
                    out = out.close()
        if out is not None:
            made.append((f"{folder}/{name}", records, out.tell()))
            out.close()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["path", "records", "bytes"])

    ready.mapInArrow(write, _ARCHIVES).write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema(_ARCHIVES).parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` is given, each archive read by one task.

    ``intact`` tells whether a payload has the digest that its record states; it is null for a
    revisit, which has none. An archive that breaks off, or whose lengths are wrong, is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "intact"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for paths in batches:
            for path in paths.column(0).to_pylist():
                files, plain = fs.FileSystem.from_uri(path)
                with files.open_input_stream(plain, compression=None) as archive:
                    rows = []
                    for found in read_records(archive):
                        rows.append(found)
                        if len(rows) == 10_000:
                            yield batch(rows)
                            rows = []
                    if rows:
                        yield batch(rows)

    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, _RECORDS)

"""Write web pages as WARC archives and read such archives back.

An archive is a run of gzip members, one per record. Pages with the same
payload are stored once: the page with the largest id is the ``response``, the
others become ``revisit`` records that name it and keep the HTTP header only.

Archives go through Spark's own writer, so they can lie in any store that Spark
reaches, and lost or repeated tasks leave no partial or double archives. Reading
is sequential within an archive: members are decompressed bit by bit, records
are framed by their Content-Length, and each digest is checked.

Defined results: a null page counts as an empty one; pages without an id are
archived, but never as the response that others revisit, unless no page with
that payload has an id. A damaged or cut-off record raises ``WarcError``. Archives of
other tools may hold records of any type: what isn't an HTTP message is payload as a
whole, chunked messages are put together, and only SHA-1 digests are checked.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 8_000_000
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive that doesn't hold what its headers promise."""


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_name(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def write_record(page_id: object, url: str, payload: bytes, date: str, refers_to: object = None) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    # A line break in a URL would end the header early.
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines[2:2] = [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_name(refers_to)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """Reads one gzip member piece by piece."""

    def __init__(self, archive: memoryview, at: int):
        self._archive, self._at = archive, at
        self._unpack, self._held = zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        """Unpack up to one chunk more; false at the end."""
        if self._unpack.eof:
            return False
        data = self._unpack.unconsumed_tail
        if not data:
            data = self._archive[self._at : self._at + _CHUNK]
            self._at += len(data)
        found = self._unpack.decompress(data, _CHUNK)
        self._held += found
        return len(data) + len(found) > 0

    def until(self, mark: bytes) -> bytes:
        """The bytes before ``mark``, which is passed over."""
        seen = 0
        while (end := self._held.find(mark, seen)) < 0:
            seen = max(0, len(self._held) - len(mark) + 1)
            if not self._more():
                raise WarcError("a record's header has no end")
        found = bytes(self._held[:end])
        del self._held[: end + len(mark)]
        return found

    def exactly(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self._held) < size:
            if not self._more():
                raise WarcError("a record is shorter than its Content-Length")
        found = bytes(self._held[:size])
        del self._held[:size]
        return found

    def close(self) -> int:
        """Check that the member ends here; return the place behind it in the archive."""
        while self._more():
            pass
        if self._held or not self._unpack.eof:
            raise WarcError("a member goes on behind its record or is cut off")
        return self._at - len(self._unpack.unused_data)


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _without_chunks(body: bytes) -> bytes:
    """The content of a chunked HTTP message; a body that isn't framed so is returned as it is."""
    at, parts = 0, []
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return body


def _matches(digest: str | None, *contents: bytes) -> bool:
    """Whether one of ``contents`` has the digest; one that is missing or of another kind than base32 SHA-1 always matches."""
    kind, _, value = (digest or "").partition(":")
    return kind.lower() != "sha1" or len(value) != 32 or value.upper() in map(payload_digest, contents)


def read_records(archive: bytes) -> Iterator[dict]:
    """Every record of an archive, in order, with checked digests.

    Zero bytes behind a member are padding.
    """
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        try:
            member = _Member(view, at)
            fields = _fields(member.until(b"\r\n\r\n"))
            block = member.exactly(int(fields["content-length"]))
            if member.exactly(4) != b"\r\n\r\n":
                raise WarcError("a record is longer than its Content-Length")
            at = member.close()
        except (zlib.error, KeyError) as error:
            raise WarcError(f"unreadable record at byte {at}: {error}") from error
        kind, http, body = fields.get("warc-type"), {}, block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            http = _fields(head)
        payload = _without_chunks(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
        revisit, digest = kind == "revisit", fields.get("warc-payload-digest")
        if not _matches(fields.get("warc-block-digest"), block) or not revisit and not _matches(digest, payload, body):
            raise WarcError(f"a digest doesn't match in {fields.get('warc-record-id')}")
        length = http.get("content-length", "")
        yield {
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "record_type": kind,
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest.partition(":")[2] if digest else None if revisit else payload_digest(payload),
            "payload_bytes": len(payload) if not revisit else int(length) if length.isdecimal() else None,
            "payload": None if revisit else payload,
        }


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``.

    Equal payloads of at least ``least_shared_bytes`` are stored once.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = F.length("payload") >= least_shared_bytes
    first = rows.filter(shared).groupBy("digest").agg(F.max("page_id").alias("first"))
    linked = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.when(shared & (F.col("first") != F.coalesce("page_id", F.lit(-1))), F.col("first")).alias("refers_to")
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            numbers = (
                [None if pd.isna(value) else int(value) for value in batch[name]] for name in ("page_id", "refers_to")
            )
            for page, refers_to, url, payload in zip(*numbers, batch["url"], batch["payload"], strict=True):
                name = uuid.uuid4() if page is None else page
                held.append(write_record(name, url, payload, date, refers_to))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(held)]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"archive": [b"".join(held)]})

    # The text writer passes bytes through. One archive makes one file; the line end is a zero byte, which is valid padding.
    archives = linked.mapInPandas(pack, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives below ``folder``; ``payloads=False`` leaves the payloads out."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for rows in _groups(read_records(content), 1000):
                    out = pd.DataFrame(rows)
                    yield out if payloads else out.drop(columns="payload")

    fields = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(unpack, fields + ", payload binary" * payloads)


def _groups(rows: Iterable[dict], size: int) -> Iterator[list[dict]]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held

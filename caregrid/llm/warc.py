"""Write pages to WARC archives and read archives back in splits.

Every record is a gzip member of its own.  Spark's text source does the byte
work on any storage it can reach: it writes the members unchanged, with an empty
member as the separator, and on reading it scans byte ranges for the first three
bytes of a gzip header.  A task owns the records that start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.common import written

#: What every gzip member with deflated data begins with.
MAGIC = b"\x1f\x8b\x08"
#: An empty gzip member: it decodes to nothing between two records.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 0000000000000000")
GZIP = zlib.MAX_WBITS | 16
DATE = "2026-01-01T00:00:00Z"

RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)
FRAGMENT = RECORD + ", file string, block long, seq long, fragment binary"


def record_id(page_id) -> str:
    """The URI that names a page's record."""
    return "<urn:page:>" if pd.isna(page_id) else f"<urn:page:{int(page_id)}>"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(page_id, url: str | None, html: str | None, sha1: str, response_id, size: int) -> bytes:
    """One compressed record; a page other than the response revisits it, without its payload."""
    revisit = not (pd.isna(page_id) and pd.isna(response_id)) and page_id != response_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + (html or "").encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda c: "%{:02X}".format(ord(c[0])), url))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {record_id(response_id)}")
    packer = zlib.compressobj(5, wbits=GZIP)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes one record per row of ``page_id, url, html`` as gzip members below ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` becomes a response and the others revisit it; shorter
    payloads are all responses.  A null html is an empty payload.  Pages without
    an id revisit a page that has one; rows that repeat the largest id are all
    responses.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("sha1"),
        F.octet_length(html).cast("long").alias("size"),
    )
    # One small row per payload; the pages with a frequent one stay spread, as
    # adaptive execution splits a large partition of this join.
    responses = (
        pages.where(F.col("size") >= least_bytes)
        .groupBy("sha1", "size")
        .agg(F.max("page_id").alias("response_id"))
    )
    joined = pages.join(responses, ["sha1", "size"], "left").withColumn(
        "response_id", F.when(F.col("size") >= least_bytes, F.col("response_id")).otherwise(F.col("page_id"))
    )

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "html", "sha1", "response_id", "size"]
        for batch in batches:
            rows = zip(*(batch[c].array for c in columns))
            yield pd.DataFrame({"member": [member(*row) for row in rows]})

    records = joined.mapInPandas(members, "member binary")
    lines = records.select(F.col("member").cast("string"))
    lines.write.options(lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1").text(path)


def parse(data: bytes) -> Iterator[tuple]:
    """The records inside one decoded gzip member."""
    at = 0
    while data.startswith(b"WARC/", at):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, length = head_end + 4, int(head.get("content-length", 0))
        block = data[start : start + length]
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        size, sha1 = len(payload), None
        if head.get("warc-type") == "revisit":
            found = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(found[1]) if found else None
            sha1 = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        yield (
            head.get("warc-record-id"),
            head.get("warc-type"),
            head.get("warc-target-uri"),
            head.get("warc-refers-to"),
            size,
            sha1 or digest(payload),
            payload,
        )
        at = start + length + 4


class Members:
    """Puts the pieces between magic bytes together to whole gzip members.

    The magic bytes can also occur inside compressed data, so a piece is only a
    candidate: it begins a member if it decodes to a WARC header, and goes on
    with the next pieces until the compressed stream ends.
    """

    def __init__(self):
        self.pieces: list[bytes] = []

    def add(self, piece: bytes) -> tuple[bytes | None, bytes | None]:
        """Returns a member's decoded data once it is whole, and a piece that belongs to none here."""
        if self.pieces:
            try:
                self.data.append(self.stream.decompress(piece))
                self.pieces.append(piece)
                return self.ended(), None
            except zlib.error:
                self.pieces = []
        self.stream = zlib.decompressobj(GZIP)
        try:
            self.data = [self.stream.decompress(piece)]
        except zlib.error:
            return None, piece
        if self.stream.eof and not self.data[0]:
            return None, None
        if not self.data[0].startswith(b"WARC/"[: max(1, len(self.data[0]))]):
            return None, piece
        self.pieces = [piece]
        return self.ended(), None

    def ended(self) -> bytes | None:
        if not self.stream.eof:
            return None
        self.pieces = []
        return b"".join(self.data)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives below ``path``.

    Returns ``record_id, record_type, target_uri, refers_to, payload_bytes,
    payload_digest, payload``; size and digest of a revisit are those of the full
    payload that it refers to.  ``payloads=False`` leaves the last column null.
    Bytes that belong to no record are passed over.

    Files whose names end in ``.gz`` are an error: Spark unpacks them before they can be scanned,
    so they must be stored under another name, as ``write_archives`` does.
    """
    renamed = F.raise_error(F.concat(F.lit("store this archive under a name without .gz: "), "_metadata.file_path"))
    unpacked = F.lower("_metadata.file_path").endswith(".gz")
    pieces = spark.read.options(lineSep=MAGIC.decode("latin-1"), encoding="ISO-8859-1").text(path).select(
        F.when(unpacked, renamed).otherwise(F.col("value").cast("binary")).alias("piece"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    names = [field.split()[0] for field in FRAGMENT.split(", ")]

    def record(row: tuple) -> tuple:
        return row if payloads else (*row[:-1], None)

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, members, seq, found = None, Members(), 0, False

        def rest() -> list[tuple]:
            return [(None,) * 7 + (*here, seq + i, piece) for i, piece in enumerate(members.pieces)]

        for batch in batches:
            out = []
            for piece, *place in zip(batch["piece"].array, batch["file"].array, batch["block"].array):
                if place != here:
                    out += rest()
                    new_file, here, members, seq, found = place[1] == 0, place, Members(), 0, False
                    if new_file:
                        continue  # what stands before the first header
                data, alien = members.add(MAGIC + piece)
                seq += 1
                if data:
                    out += [record(row) + (None,) * 4 for row in parse(data)]
                if alien and not found:
                    out.append((None,) * 7 + (*here, seq, alien))
                found = found or bool(data or members.pieces)
            yield pd.DataFrame(out, columns=names)
        if members.pieces:
            yield pd.DataFrame(rest(), columns=names)

    def joined(fragments: pd.DataFrame) -> pd.DataFrame:
        members, out = Members(), []
        for piece in fragments.sort_values(["block", "seq"])["fragment"]:
            data, _ = members.add(piece)
            out += map(record, parse(data or b""))
        return pd.DataFrame(out, columns=names[:7])

    # A record whose data hold the magic bytes behind the end of its range is in
    # fragments: its start with one task, its other pieces with the next ones.
    found = written(pieces.mapInPandas(records, FRAGMENT), "archive-records")
    whole = found.where(F.col("fragment").isNull()).select(names[:7])
    return whole.unionByName(found.where(F.col("fragment").isNotNull()).groupBy("file").applyInPandas(joined, RECORD))

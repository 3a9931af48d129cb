"""Web archives (WARC): writing pages as compressed records, and reading archives that are damaged.

Archives are written by Spark's own text writer, so they can go to any storage that Spark reaches,
and a rerun or a lost executor leaves no half-written file behind.  Each record is compressed by
itself.  A page whose payload equals a later page's refers to that page instead of repeating it.

The reader checks every record: its compression, its version line, its length and its digest.
Where a check fails it looks for the next place where a valid record begins, goes on from there
and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime as dt
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrow import map_columns
from tillroll.llm.store import new_folder

# Shorter payloads are not worth a reference.
SHARED_BYTES = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The last byte of a compressed member is the top byte of its content's length: zero below this size.
MEMBER = (1 << 24) - 1
CHUNK = 1 << 16
# A batch of records read, in bytes of payload.
BATCH = 4 << 20

_HEAD = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A page as a WARC record: a response, or a revisit of the page that ``refers_to`` names."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<page:{page}>", "WARC-Date": date}
    if url:
        # Blanks, line ends and the like are not allowed in an address.
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    fields["WARC-Payload-Digest"] = _digest(payload)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + _END


def compressed(data: bytes) -> bytes:
    """A record as gzip members; all but very long records need one."""
    return b"".join(zlib.compress(data[i : i + MEMBER], wbits=31) for i in range(0, len(data), MEMBER))


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> str:
    """Write one record for each row of ``pages`` and return the folder of the archives.

    Of pages with equal payloads of ``SHARED_BYTES`` or more, the one with the greatest id is a
    response (all of them, if rows repeat it) and the others refer to it.  A missing page is
    empty; a missing id is written as none and never referred to, unless no equal page has one.
    Other columns are not read.
    """
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("number"), F.col(url_col).alias("url"), html.alias("payload"))
    pages = pages.withColumn("digest", F.when(F.octet_length("payload") >= SHARED_BYTES, F.sha1("payload")))
    alike = pages.where("digest is not null").groupBy(F.col("digest").alias("same")).agg(F.max("number").alias("latest"), F.count("*").alias("copies"))
    pages = pages.join(alike.where("copies > 1").drop("copies"), F.col("digest") == F.col("same"), "left")
    earlier = F.col("latest").isNotNull() & ~F.col("number").eqNullSafe(F.col("latest"))
    rows = pages.select("page", "url", "payload", F.when(earlier, F.col("latest").cast("string")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(piece: pa.RecordBatch) -> dict:
        # The writer ends each row with a zero byte, which takes the place of the member's last one.
        return {"member": [compressed(record(r["page"] or "", r["url"], r["payload"], r["refers_to"], date))[:-1] for r in piece.to_pylist()]}

    path = new_folder(pages.sparkSession, "archives")
    map_columns(rows, run, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)
    return path


@dataclass
class Found:
    """A record, or bytes that belong to none, at its place in a file."""

    offset: int
    end: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at``, and where it ends; None if it is damaged."""
    reader, parts = zlib.decompressobj(wbits=31), []
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + CHUNK]))
            at += CHUNK
    except zlib.error:
        return None
    return (b"".join(parts), min(at, len(data)) - len(reader.unused_data)) if reader.eof else None


def _fields(head: re.Match) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head[1].split(b"\r\n") if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode(errors="replace") for name, _, value in pairs}


def _end_of(head: re.Match) -> int:
    """Where the record that begins with ``head`` ends by its own account; -1 if it doesn't say."""
    length = _fields(head).get("content-length", "")
    return head.end() + int(length) + len(_END) if length.isascii() and length.isdigit() and len(length) < 16 else -1


def _plain(data: bytes, at: int) -> Found | str:
    """The uncompressed record at ``at``, or what is wrong with it."""
    head = _HEAD.match(data, at)
    if not head:
        return "no version line"
    end = _end_of(head)
    if end < 0 or data[end - len(_END) : end] != _END:
        return "wrong length"
    found = Found(at, end, _fields(head), data[head.end() : end - len(_END)])
    stated = found.fields.get("warc-block-digest", "")
    return found if not stated.startswith("sha1:") or stated == _digest(found.block) else "wrong digest"


def _compressed(data: bytes, at: int) -> list[Found] | str:
    """The records in the gzip member at ``at``; a record may run on into the next members."""
    member = _member(data, at)
    if not member:
        return "damaged compression"
    text, end = member
    while (head := _HEAD.match(text)) and _end_of(head) > len(text):
        more = _member(data, end)
        if not more or more[0].startswith(b"WARC/"):
            return "wrong length"
        text, end = text + more[0], more[1]
    inside = list(salvage(text))
    if all(f.problem for f in inside):
        return inside[0].problem if inside else "empty member"
    return [Found(at, end, f.fields, f.block, f.problem) for f in inside]


def salvage(data: bytes) -> Iterator[Found]:
    """Everything in an archive, in order: valid records, and the gaps between them.

    After a failed check the search goes on byte by byte for the next version line or compressed
    member that holds a valid record.  Damage inside one costs no other record.
    """
    at, gap, problem = 0, -1, None
    while at < len(data):
        found = _compressed(data, at) if data.startswith(b"\x1f\x8b", at) else _plain(data, at)
        if isinstance(found, str):
            if gap < 0:
                gap, problem = at, found
            following = _BEGIN.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap >= 0:
            yield Found(gap, at, problem=problem)
            gap = -1
        found = found if isinstance(found, list) else [found]
        yield from found
        at = found[-1].end
    if gap >= 0:
        yield Found(gap, len(data), problem=problem)


_SCHEMA = (
    "file string, offset long, end long, problem string, record_type string, record_id string, url string,"
    " refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _row(file: str, found: Found, with_payload: bool) -> dict:
    row = {"file": file, "offset": found.offset, "end": found.end, "problem": found.problem}
    if found.problem:
        return row
    get = found.fields.get
    http = get("content-type", "").startswith("application/http")
    head, _, payload = found.block.partition(_END) if http else (b"", b"", found.block)
    row |= {"record_type": get("warc-type"), "record_id": get("warc-record-id"), "url": get("warc-target-uri"), "refers_to": get("warc-refers-to")}
    if row["record_type"] == "revisit":
        # The payload is elsewhere; the record keeps its size and digest.
        length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
        stated = get("warc-payload-digest", "")
        digest = base64.b32decode(stated[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", stated) else None
        return row | {"payload_digest": digest, "payload_bytes": int(length[1]) if length else None}
    return row | {"payload_digest": sha1(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload if with_payload else None}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder, compressed or not, and every gap.

    A row with a ``problem`` is a stretch of bytes from ``offset`` to ``end`` that belongs to no
    valid record; all others are records.  ``payload_digest`` is the SHA-1 of the payload in
    hexadecimal digits; for a revisit it and ``payload_bytes`` are what the record states.  A task
    holds one file at a time.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, rows, size = batch.column("path")[i].as_py(), [], 0
                for found in salvage(batch.column("content")[i].as_py()):
                    rows.append(_row(file, found, with_payload))
                    size += 500 + len(found.block) * with_payload
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def archive_digest(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, read them back and list each page's record without its payload."""
    records = read_archives(pages.sparkSession, write_archives(pages), with_payload=False).where("problem is null")
    number = lambda c: F.regexp_extract(c, "^<page:(-?[0-9]*)>$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))

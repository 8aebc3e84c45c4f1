"""Web archives (WARC): writing records, and reading those of any version 1.x with segmented
records put together and chunked transfer framing taken off."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.session import stored
from slotframe.sources import fs

# Every record begins with this line, and ends with an empty one after its block.
MARK, END = b"WARC/1.1\r\n", b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[0-9]+\r?\n")
EMPTY_LINES = (b"\r\n", b"\n")
PAGES = ("response", "revisit")
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
RECORD = "record_id string, type string, origin_id string, segment int, total_length long, refers_to string, digest string, length long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing. A record mark inside it is cut by a chunk's
    end, for readers that look for marks instead of going by stated lengths."""
    parts = payload.split(MARK)
    parts = [MARK[1:] * (i > 0) + p + MARK[:1] * (i < len(parts) - 1) for i, p in enumerate(parts)]
    cut = (p[i : i + CHUNK_BYTES] for p in parts for i in range(0, len(p), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in cut) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + size + 4


def records_of(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page: a revisit if it refers to another record's payload, else a
    response, cut into segments when it is long."""
    common = {"WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, **common}, block)
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    count = -(-len(block) // SEGMENT_BYTES)
    for i in range(count):
        headers = {"WARC-Type": "continuation" if i else "response", "WARC-Record-ID": f"{record_id}#{i}" if i else record_id}
        headers |= {"WARC-Segment-Number": i + 1} if count > 1 else {}
        headers |= {"WARC-Segment-Origin-ID": record_id} if i else common
        headers |= {"WARC-Segment-Total-Length": len(block)} if i and i == count - 1 else {}
        yield _record(headers, block[i * SEGMENT_BYTES : (i + 1) * SEGMENT_BYTES])


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    return MARK + lines.encode() + b"\r\n" + block


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``same_as``: of rows with equal payloads of at least ``least_bytes``,
    the largest id, else the row's own. Only payloads that occur more than once are looked
    up, by digest."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    keyed = pages.withColumn("payload_key", F.when(F.length(payload) >= least_bytes, F.sha2(payload, 256)))
    repeated = keyed.groupBy("payload_key").agg(F.max(id_col).alias("last"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1 AND payload_key IS NOT NULL").select("payload_key", "last"), "repeated-payloads")
    joined = keyed.join(repeated, "payload_key", "left")
    return joined.select(*pages.columns, F.coalesce("last", id_col).alias("same_as"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes ``pages`` (``record_id``, ``uri``, ``payload`` binary, ``refers_to``: the record
    that holds the same payload, or null) as WARC files in the new folder ``path``. A null
    payload is empty."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in zip(*(batch[c] for c in ("record_id", "uri", "payload", "refers_to"))):
                record_id, uri, payload, refers_to = (x.as_py() for x in row)
                held += records_of(record_id, uri or "", payload or b"", refers_to)
                size += len(payload or b"")
                if size > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    records = pages.select("record_id", "uri", "payload", "refers_to").mapInArrow(written, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).text(path)


def read_records(spark: SparkSession, path: str, segmented: bool | None = None) -> DataFrame:
    """One row for each record of the archives under ``path``, of any size, plain or
    gzipped; with ``segmented``, only the segments or only the records in one piece.

    Each archive is one task's, which reads it record by record as their stated lengths say,
    so a block may hold anything, record marks too. A block shorter than stated, and bytes
    that belong to no record, fail the job, naming the archive.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("origin_id", pa.string()), ("segment", pa.int32()),
                        ("total_length", pa.int64()), ("refers_to", pa.string()), ("digest", pa.string()), ("length", pa.int64()), ("block", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name.as_py() for batch in batches for name in batch["path"]):
            held, size = [], 0
            for headers, block in archive_records(archive):
                if segmented in (None, "warc-segment-number" in headers):
                    held.append(_row(headers, block))
                    size += len(block)
                if size > 8 << 20 or len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path")
    return archives.repartition("path").mapInArrow(read, RECORD)


def archive_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one archive."""
    with fs.open_input(path) as file:
        zipped = file.read(2) == b"\x1f\x8b"
    with fs.open_input(path) as file:
        try:
            yield from records_in(gzip.GzipFile(fileobj=file) if zipped else io.BufferedReader(file, 1 << 20))
        except (ValueError, KeyError, EOFError) as error:
            raise ValueError(f"{path}: {error}") from error


def records_in(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line in EMPTY_LINES:
            continue
        if not VERSION.fullmatch(line):
            raise ValueError(f"no record begins with {line[:40]!r}")
        headers, name = {}, ""
        while (line := stream.readline()) not in (*EMPTY_LINES, b""):
            if line[:1] in b" \t":  # goes on from the line before
                headers[name] += " " + line.decode().strip()
                continue
            name, _, value = line.decode().partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} has {len(block)} of {length} bytes")
        yield headers, block


def _row(headers: dict[str, str], block: bytes) -> dict:
    number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
    return {
        "record_id": headers["warc-record-id"], "type": headers["warc-type"],
        "origin_id": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
        "segment": number and int(number), "total_length": total and int(total),
        "refers_to": headers.get("warc-refers-to"),
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, "length": len(block), "block": block,
    }


def join_segments(segments: DataFrame) -> DataFrame:
    """Whole records with their ``blocks`` in order: segments are grouped by the record they
    continue, sorted by number, and checked against the stated total length; ``complete``
    is false where some are missing. A group is never more than one record."""
    parts = segments.groupBy("origin_id").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("type", "refers_to", "digest"))).alias("first"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        ((F.max("total_length") == F.sum("length")) & (F.max("segment") == F.count("*"))).alias("complete"),
    )
    return parts.select(
        F.col("origin_id").alias("record_id"), "first.*", F.col("parts.block").alias("blocks"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def payload_of(block: bytes) -> tuple[int, bytes]:
    """Stated or actual length, and the bytes, of the payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    named = (line.lower().partition(b":") for line in head.split(b"\r\n")[1:])
    headers = {name.strip(): value.strip() for name, _, value in named}
    if headers.get(b"transfer-encoding") == b"chunked":
        body = unchunked(body)
    return int(headers.get(b"content-length", len(body))), body


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the archives under ``path`` (not their requests and notes): ``record_id``, ``type``, ``refers_to``,
    ``payload`` (null for a revisit, which stores none), ``payload_bytes`` and
    ``payload_digest`` (of the full payload: worked out for a response, stated by a revisit),
    and ``complete``, false for records with missing segments, whose payload is null."""

    @F.arrow_udf("struct<payload: binary, payload_bytes: long, payload_digest: string>")
    def decoded(kind: pa.Array, digest: pa.Array, blocks: pa.Array, complete: pa.Array) -> pa.Array:
        found = []
        for of, stated, parts, whole in zip(kind, digest, blocks, complete):
            if not whole.as_py():
                found.append({})
                continue
            size, body = payload_of(b"".join(parts.as_py()))
            revisit = of.as_py() == "revisit"
            found.append({"payload": None if revisit else body, "payload_bytes": size,
                          "payload_digest": stated.as_py() if revisit else payload_digest(body)})
        return pa.array(found, pa.struct([("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    # Only segments are shuffled; most records are in one piece.
    single = read_records(spark, path, segmented=False).select(
        "record_id", "type", "refers_to", "digest", F.array("block").alias("blocks"), F.lit(True).alias("complete")
    )
    records = single.unionByName(join_segments(read_records(spark, path, segmented=True))).where(F.col("type").isin(*PAGES) | ~F.col("complete"))
    return records.select(
        "record_id", "type", "refers_to", "complete", decoded("type", "digest", "blocks", "complete").alias("page")
    ).select("record_id", "type", "refers_to", "page.*", "complete")

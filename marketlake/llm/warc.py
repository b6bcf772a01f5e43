"""WARC archives: writing pages, normalising whole-file gzip, and reading records back.

Tools often compress a whole archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a stream once and writes each record as a gzip member of its own, as the
format recommends, so a record can be read by its offset. Each member states its length in its
header (the `sl` field that GNU Wget writes), so the offsets are found without inflating again.

Everything is read and written by Spark's own readers and writers and works on any storage that
Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.workspace import materialize, run_dir
from marketlake.sources.tables import read_table

_END = b"\r\n\r\n"
_CHUNK = 1 << 20
#: gzip header with an extra field "sl" of 8 bytes: compressed and full length of the member.
_HEADER = struct.Struct("<4sIBBH2sHII")
_EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
_BASE32HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(content: Column) -> Column:
    """The SHA-1 of a column in upper-case base32: each 5 hex digits make 4 letters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(content), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), _BASE32HEX, _BASE32)


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 min_payload: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """One WARC record for each page, as text in the column `record`.

    Of pages with equal payloads of at least `min_payload` bytes, that with the largest id becomes a
    response; the others refer to it as revisits without a payload. Rows that repeat both id and
    payload are responses each. A null html is an empty payload, a null URL leaves the target out,
    and a null id gives an empty one and never makes a revisit."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    digests = pages.select(F.col(id_col).alias("id"), sha1_base32(payload).alias("digest"),
                           F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= min_payload)
    latest = digests.groupBy("digest").agg(F.max("id").alias("refers_to"))
    # Written first, so that Spark knows how few revisits there are before it joins the pages.
    revisits = materialize(pages.sparkSession, digests.join(latest, "digest").where("id <> refers_to").select(
        F.col("id").alias("r_id"), F.col("digest").alias("r_digest"), "refers_to").distinct(), "revisits")
    rows = pages.select(
        F.col(id_col).alias("id"), payload.alias("payload"), sha1_base32(payload).alias("digest"),
        F.regexp_replace(url_col, r"[\r\n]+", "").alias("url"),
    ).join(revisits, (F.col("id") == F.col("r_id")) & (F.col("digest") == F.col("r_digest")), "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("id")), F.lit(f"\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), "url", F.lit("\r\n")), F.lit("")),
        F.when(revisit, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            _record_id(F.col("refers_to")), F.lit("\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block).alias("record"))


def write_monolithic(records: DataFrame, path: str) -> None:
    """Write records as archives that are one gzip stream each."""
    records.select("record").write.option("compression", "gzip").option("lineSep", _END.decode()).text(path)


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip file in pieces of bounded size, over all its members."""
    stream = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(chunk, 4 * _CHUNK)
            chunk = stream.unused_data if stream.eof else stream.unconsumed_tail


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, each with its closing blank lines."""
    buffer, need = bytearray(), 0
    for piece in pieces:
        buffer += piece
        while True:
            if not need:
                head = buffer.find(_END)
                if head < 0:
                    break
                need = head + 8 + int(_field(bytes(buffer[:head]), b"content-length") or 0)
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer.strip():
        raise ValueError(f"the archive ends within a record, {len(buffer)} bytes after its start")


def _field(head: bytes, name: bytes) -> bytes | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name:
            return value.strip()
    return None


def gzip_member(record: bytes, level: int = 6) -> bytes:
    """The record as a gzip member that states its length."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = _HEADER.size + len(body) + 8
    header = _HEADER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return header + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def member_offsets(content: bytes) -> Iterator[tuple[int, int]]:
    """(offset, length) of the record members of a normalised archive, from their headers alone."""
    at = 0
    while at < len(content):
        if content.startswith(_EMPTY_MEMBER, at):
            at += len(_EMPTY_MEMBER)
            continue
        size = _HEADER.unpack_from(content, at)[7]
        yield at, size
        at += size


def normalize_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite gzip archives under `source` with one member for each record under `target`, and their
    offset index under `<target>-index`.

    An archive that breaks off within a record fails the job. One file is held in memory at a time."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                view = memoryview(content.as_buffer())
                chunks = (bytes(view[i:i + _CHUNK]) for i in range(0, len(view), _CHUNK))
                for record in split_records(inflate(chunks)):
                    # Spark's text writer ends each row with one byte of our choice. A member's last
                    # byte is 0 unless the record is 16 MB or longer; an empty member then follows.
                    member = gzip_member(record)
                    member += _EMPTY_MEMBER if member[-1] else b""
                    yield pa.record_batch([pa.array([member[:-1]], pa.binary())], ["member"])

    archives = spark.read.format("binaryFile").load(source).select("content")
    members = archives.mapInArrow(rewrite, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(target)
    read_records(spark, target, payload=False, heads_only=True).select(
        "file", "offset", "length", "record_id", "record_type", "target_uri").write.parquet(f"{target}-index")


def read_head(member: bytes) -> dict:
    """The fields for the index, from the start of the record; the rest isn't inflated."""
    stream, head, rest = zlib.decompressobj(31), b"", member
    while _END not in head and rest:
        head += stream.decompress(rest, 4096)
        rest = stream.unconsumed_tail
    text = lambda name: (v := _field(head.partition(_END)[0], name)) and v.decode()
    return {"record_id": text(b"warc-record-id"), "record_type": text(b"warc-type"), "target_uri": text(b"warc-target-uri")}


def read_record(member: bytes) -> dict:
    """The fields of one record. `payload_bytes` and `payload_digest` describe the full payload, which
    a revisit states but does not hold."""
    head, _, block = zlib.decompress(member, 31).partition(_END)
    http, _, payload = block[:-len(_END)].partition(_END)
    text = lambda name: (v := _field(head, name)) and v.decode()
    kind = text(b"warc-type")
    full = kind != "revisit"
    return {
        "record_id": text(b"warc-record-id"), "record_type": kind, "refers_to": text(b"warc-refers-to"),
        "target_uri": text(b"warc-target-uri"), "payload": payload if full else None,
        "payload_bytes": len(payload) if full else int(_field(http, b"content-length")),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if full
        else text(b"warc-payload-digest").partition(":")[2],
    }


def read_records(spark: SparkSession, path: str, payload: bool = True, heads_only: bool = False) -> DataFrame:
    """One row for each record of normalised archives: `file`, `offset`, `length`, `record_id`,
    `record_type`, `refers_to`, `target_uri`, `payload_bytes`, `payload_digest` and, if asked for,
    `payload`. With `heads_only`, what depends on the payload and `refers_to` are null."""
    fields = [("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
              ("target_uri", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    if payload:
        fields.append(("payload", pa.binary()))
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), *fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                data, rows, held = content.as_py(), [], 0
                for offset, length in member_offsets(data):
                    row = (read_head if heads_only else read_record)(data[offset:offset + length])
                    rows.append({"file": file.as_py(), "offset": offset, "length": length, **row})
                    held += len(row.get("payload") or b"") + 200
                    if held > 8 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary"}
    ddl = ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, ddl)


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, normalise the archives and read every record back."""
    folder = run_dir(spark, data_dir, "page-archive")
    write_monolithic(page_records(read_table(spark, data_dir, "pages")), f"{folder}/monolithic")
    normalize_archives(spark, f"{folder}/monolithic", f"{folder}/normalized")
    page = lambda c: F.regexp_extract(c, r"<urn:x-page:(-?\d+)>", 1).try_cast("bigint")
    return read_records(spark, f"{folder}/normalized", payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")

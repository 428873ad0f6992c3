"""Web archives (WARC 1.1, one gzip member per record) written and read by Spark.

Reading is splittable although gzip is not: Spark's text source scans each byte
range for the three bytes that begin a gzip member, and hands every piece to
the range in which it starts. The same bytes can also occur inside compressed
data, so a piece counts as a record only if its header decodes; other pieces
belong to the record before them and are joined to it again, across ranges if
need be. Any file system that Spark reads will do.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comtam.llm.staging import Staging

MAGIC = b"\x1f\x8b\x08"
SHORTEST_COPY = 100

_EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00\x00\x00\x00\x00\x00\x00\x00\x00"
_PAGE = "urn:page:"
_FIELDS = "record_id string, type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def format_record(row: dict) -> bytes:
    """One record. A response holds the payload as an HTTP message; a revisit
    only names the record that holds it."""
    payload = row["payload"] or b""
    revisit = row["type"] == "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    head = {
        "WARC-Type": row["type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["uri"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}", "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; digest and size are taken from the payload where it is there."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind = fields.get("warc-type")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    size = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
    revisit = kind == "revisit"
    return {
        "record_id": bare("warc-record-id"), "type": kind, "uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(size[1]) if revisit and size else len(payload), "payload": None if revisit else payload,
    }


def starts_record(piece: bytes) -> bool:
    """Whether a gzip member begins here whose content begins as a WARC record does."""
    try:
        return zlib.decompressobj(31).decompress(piece[:4096], 5) == b"WARC/"
    except zlib.error:
        return False


def unpack_member(member: bytes) -> tuple[bytes, bool]:
    """The content of a gzip member, and whether the member is whole."""
    unpacker = zlib.decompressobj(31)
    try:
        return unpacker.decompress(member), unpacker.eof
    except zlib.error:
        return b"", False


def write_archives(records: DataFrame, path: str) -> None:
    """Write ``records`` (record_id, type, uri, refers_to, digest, payload) as
    archives into the new folder ``path``, one file for each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                members = []
                for row in batch.slice(k, 256).to_pylist():
                    record = format_record(row)
                    # The text sink ends each row with a zero byte. A member ends with
                    # one if its content is under 16 MB; after others comes an empty member.
                    members.append((gzip_member(record) + (_EMPTY_MEMBER if len(record) >> 24 else b""))[:-1])
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    needed = records.select("record_id", "type", "uri", "refers_to", "digest", "payload")
    needed.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``: record_id, type, uri, refers_to, digest,
    payload_bytes and payload (null for revisits)."""
    pieces = (
        spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("piece"))
    )
    schema = pa.schema([
        *((name, pa.string()) for name in ("record_id", "type", "uri", "refers_to", "digest")), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ("file", pa.string()), ("start", pa.int64()), ("place", pa.int32()), ("fragment", pa.binary()),
    ])

    def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{name: r.get(name) for name in schema.names} for r in rows], schema)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records as rows; what begins or ends in another range as fragments."""
        at, member, inside = None, b"", False
        out: list[dict] = []

        def fragment() -> None:
            if member:
                out.append({"file": at[0], "start": at[1], "place": int(inside), "fragment": member})

        def settle(last: bool) -> bool:
            data, whole = unpack_member(member)
            if whole and data:
                out.append(parse_record(data))
            elif last and not whole:
                fragment()
            return whole

        for batch in batches:
            size = 0
            for file, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != (file, start):
                    settle(True) if inside else fragment()
                    at, member, inside = (file, start), b"", False
                    if start == 0 and not piece:
                        continue  # before the first magic
                size += len(piece)
                piece = MAGIC + piece
                if not inside and not starts_record(piece):
                    member += piece
                elif not inside:
                    fragment()
                    member, inside = piece, True
                elif settle(False) or starts_record(piece):
                    member = piece
                else:
                    member += piece
                if size > 4 << 20:
                    yield batch_of(out, schema)
                    out.clear()
                    size = 0
            yield batch_of(out, schema)
            out.clear()
        settle(True) if inside else fragment()
        yield batch_of(out, schema)

    def join(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["start"], r["place"]))
        members: list[bytes] = []
        for part in parts:
            if part["place"] or not members or unpack_member(members[-1])[1]:
                members.append(part["fragment"])
            else:
                members[-1] += part["fragment"]
        whole = [data for data, complete in map(unpack_member, members) if complete and data]
        yield batch_of([parse_record(x) for x in whole], pa.schema(list(schema)[:7]))

    found = pieces.mapInArrow(own, f"{_FIELDS}, file string, start long, place int, fragment binary")
    fragments = found.where("fragment is not null").select("file", "start", "place", "fragment")
    return found.where("fragment is null").select(schema.names[:7]).unionByName(fragments.groupBy("file").applyInArrow(join, _FIELDS))


def page_records(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as records for ``write_archives``.

    Of pages with equal html of at least SHORTEST_COPY bytes, the one with the
    smallest page_id is the response and the others revisit it; shorter pages
    are all responses. Null html is an empty payload. Rows that repeat the
    smallest page_id are responses too, and so are rows without page_id.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (
        pages.where(F.length("payload") >= SHORTEST_COPY).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
        .select(F.col("digest").alias("copied"), "first")
    )
    name = lambda column: F.concat(F.lit(_PAGE), F.coalesce(column.cast("string"), F.lit("")))
    revisit = F.col("first") < F.col("page_id")
    return pages.join(first, F.col("digest") == F.col("copied"), "left").select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("type"), F.col("url").alias("uri"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"), "digest", "payload",
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table in ``folder`` and list the archives' records:
    page_id, size and digest of each payload, and what revisits refer to."""
    staging = Staging(spark, "page-archive")
    path = f"{staging.root}/archives"
    write_archives(page_records(spark.read.parquet(f"{folder}/pages.parquet")), path)
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(_PAGE) + 1}) as bigint)")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))

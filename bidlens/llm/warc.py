"""WARC archives: writing them, and reading them back with segment reassembly.

Payloads are archived as HTTP responses in chunked transfer framing. A record
whose block is long is cut into segments: the first keeps the record's id and is
number 1, the others are ``continuation`` records that name it as their origin.
Reading groups segments by origin, orders them by number, checks that none is
missing and that their lengths add up to the stated total, and only then takes
the chunk framing off.

Archives are written by Spark's text writer, whose line separator here is the
blank lines that end a WARC record, so any file system that Spark knows will do.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
# An archive is read by one task as a whole, so it is closed after so many records.
RECORDS_PER_FILE = 5_000

_LINE = "\r\n"
_HTTP_HEAD = _LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
_BATCH_BYTES = 4 << 20


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: Column, size: int) -> Column:
    """Binary data cut into an array of pieces of ``size`` bytes; empty data has none."""
    count = F.ceil(F.octet_length(data) / size).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _chunked(payload: Column, size: int) -> Column:
    chunks = F.transform(
        _pieces(payload, size),
        lambda piece: F.concat(F.hex(F.octet_length(piece)), F.lit(_LINE), piece.cast("string"), F.lit(_LINE)),
    )
    return F.concat(F.lit(_HTTP_HEAD), F.array_join(chunks, ""), F.lit(f"0{_LINE}{_LINE}"))


def write_archives(
    records: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES, compression: str = "gzip"
) -> None:
    """Archive rows of ``record_id, target_uri, payload, digest, refers_to`` in a new folder.

    ``payload`` is binary; null is empty. A row with ``refers_to`` becomes a
    ``revisit`` of that record and stores no payload. Ids are URIs without
    brackets and must be unique. A null target is left out.
    """
    revisit = F.col("refers_to").isNotNull()
    payload = F.coalesce("payload", F.lit(b""))
    block = F.when(revisit, F.lit("")).otherwise(_chunked(payload, chunk_bytes)).cast("binary")
    pieces = _pieces(F.col("block"), segment_bytes)
    many = F.col("segments") > 1
    first = F.col("at") == 0
    last = F.col("at") == F.col("segments") - 1

    def line(name: str, value: Column, when: Column) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))).otherwise("")

    def uri(value: Column) -> Column:
        return F.concat(F.lit("<"), value, F.lit(">"))

    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    own_id = F.when(first, F.col("record_id")).otherwise(F.concat("record_id", F.lit("/"), (F.col("at") + 1).cast("string")))
    head = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        line("WARC-Type", kind, F.lit(True)),
        line("WARC-Record-ID", uri(own_id), F.lit(True)),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(True)),
        line("WARC-Target-URI", F.regexp_replace("target_uri", r"[\r\n]", ""), F.col("target_uri").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first & F.col("digest").isNotNull()),
        line("WARC-Refers-To", uri(F.col("refers_to")), revisit),
        line("WARC-Segment-Number", (F.col("at") + 1).cast("string"), many),
        line("WARC-Segment-Origin-ID", uri(F.col("record_id")), ~first),
        line("WARC-Segment-Total-Length", F.octet_length("block").cast("string"), many & last),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", F.octet_length("piece").cast("string"), F.lit(True)),
        F.lit(_LINE),
        F.col("piece").cast("string"),
    )
    (
        records.withColumn("block", block)
        .withColumn("pieces", F.when(F.octet_length("block") > 0, pieces).otherwise(F.array(F.lit(b""))))
        .withColumn("segments", F.size("pieces"))
        .select("*", F.posexplode("pieces").alias("at", "piece"))
        .select(head.alias("value"))
        .write.option("lineSep", _LINE + _LINE)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", compression)
        .text(path)
    )


_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "origin_id": "WARC-Segment-Origin-ID",
    "number": "WARC-Segment-Number",
    "total_length": "WARC-Segment-Total-Length",
}
_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, digest string, refers_to string, "
    "origin_id string, number int, total_length bigint, block binary"
)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, in order; field names match in any case.

    Raises ``ValueError`` where the archive is not one record after another, or ends within one.
    """
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        end = archive.find(b"\r\n\r\n", at)
        if archive[at : at + 5] != b"WARC/" or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        named = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(named["content-length"])
        if at > len(archive):
            raise ValueError(f"the archive ends within the record at byte {start}")
        row = {k: named.get(name.lower()) for k, name in _FIELDS.items()}
        for k in ("record_id", "refers_to", "origin_id"):
            row[k] = row[k] and row[k].strip("<>")
        row["number"] = row["number"] and int(row["number"])
        row["total_length"] = row["total_length"] and int(row["total_length"])
        yield row | {"block": archive[start:at]}
        while archive[at : at + 2] == b"\r\n":
            at += 2


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip([*_FIELDS, "block"], kinds)))
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for row in parse_records(content.as_py()):
                rows.append(row)
                size += len(row["block"])
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, segments apart; compressed archives are unpacked."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Segmented records put together; other records pass through.

    Adds ``intact``: whether all segments are there, numbered from 1 without gaps,
    and their lengths add up to the total that the last one states. The block of a
    record that is not intact is null. A segment archived twice counts once.
    """
    fields = [F.max_by(F.col(k), -F.col("number")).alias(k) for k in ("record_type", "target_uri", "digest", "refers_to")]
    ordered = F.array_sort(F.collect_set(F.struct("number", "block")))
    segments = (
        records.where("number is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(*fields, F.max("total_length").alias("total_length"), ordered.alias("segments"))
    )
    numbers = F.transform("segments", lambda s: s["number"])
    joined = F.array_join(F.transform("segments", lambda s: s["block"].cast("string")), "").cast("binary")
    intact = (numbers == F.sequence(F.lit(1), F.size("segments"))) & (F.octet_length("joined") == F.col("total_length"))
    columns = ["record_id", "record_type", "target_uri", "digest", "refers_to", "intact", "block"]
    whole = (
        segments.withColumn("joined", joined)
        .withColumn("intact", F.coalesce(intact, F.lit(False)))
        .withColumn("block", F.when(F.col("intact"), F.col("joined")))
        .select(columns)
    )
    return records.where("number is null").withColumn("intact", F.lit(True)).select(columns).unionByName(whole)


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, without chunk framing; None if it is malformed or cut short."""
    head, blank, body = block.partition(b"\r\n\r\n")
    if not blank:
        return None
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked\b", head):
        return body
    chunks, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?", body[at:end]) if end >= 0 else None
        if not size:
            return None
        length = int(size[1], 16)
        if not length:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length
        if len(chunks[-1]) < length or body[at : at + 2] != b"\r\n":
            return None
        at += 2


def _payloads(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else http_payload(b) for b in blocks.to_pylist()], pa.binary())


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits archived in a folder, reassembled and decoded.

    Returns ``record_id, record_type, target_uri, digest, refers_to, intact,
    payload``. ``payload`` is null for revisits and for records that are incomplete or malformed.
    """
    whole = reassemble(read_records(spark, path)).where(F.col("record_type").isin("response", "revisit"))
    payload = F.when(F.col("record_type") == "response", F.arrow_udf(_payloads, "binary")(F.col("block")))
    return whole.withColumn("payload", payload).drop("block")


def revisits(payloads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Which records repeat another's payload: ``id, digest, bytes`` in, ``id, first_id`` out.

    Of equal payloads of at least ``least_bytes``, the record with the smallest id
    is the first; all others are returned. A payload without repeats gives no row.
    """
    repeated = (
        payloads.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return payloads.where(F.col("bytes") >= least_bytes).join(repeated, "digest").where("id > first_id").select("id", "first_id")

import base64
import hashlib
from datetime import datetime, timedelta, timezone

import pytest
from bidlens.llm.jobs import archived_pages
from bidlens.llm.warc import base32_sha1, http_payload, parse_records, read_payloads, reassemble, write_archives
from pyspark.sql import functions as F

from tests.conftest import sf_dir

SEGMENT = "record_id string, record_type string, target_uri string, digest string, refers_to string, origin_id string, number int, total_length bigint, block binary"


def test_any_payload_comes_back(spark, scratch):
    payloads = [b"", b"x", None, bytes(range(256)) * 50, "é".encode() * 3_000, b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40, b"0\r\n\r\n"]
    rows = [(f"urn:x:{i}", None if i == 1 else f"http://a/{i}", p, None, None) for i, p in enumerate(payloads)]
    rows.append(("urn:x:again", "http://b", None, "sha1:AA", "urn:x:1"))
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, payload binary, digest string, refers_to string")
    for compression in ("gzip", "none"):
        write_archives(frame, f"{scratch}/{compression}", segment_bytes=1_000, chunk_bytes=333, compression=compression)
        found = {r.record_id: r for r in read_payloads(spark, f"{scratch}/{compression}").collect()}
        assert len(found) == len(rows) and all(r.intact for r in found.values())
        assert [bytes(found[f"urn:x:{i}"].payload) for i in range(len(payloads))] == [p or b"" for p in payloads]
        assert (found["urn:x:again"].refers_to, found["urn:x:again"].record_type) == ("urn:x:1", "revisit")


def test_dates_are_in_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    frame = spark.createDataFrame([("urn:x:1", None, b"x", None, None)], "record_id string, target_uri string, payload binary, digest string, refers_to string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_archives(frame, f"{scratch}/dated", compression="none")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    (line,) = (r.value for r in spark.read.text(f"{scratch}/dated").collect() if r.value.startswith("WARC-Date: "))
    written = datetime.strptime(line.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    assert abs(datetime.now(timezone.utc) - written) < timedelta(hours=1)


def test_segments_are_verified(spark):
    def segment(origin, number, block, total=None):
        return (origin if number == 1 else f"{origin}/{number}", "response" if number == 1 else "continuation", None, None, None, origin if number > 1 else None, number, total, block)

    rows = [segment("good", n, b, t) for n, b, t in [(3, b"c", 3), (1, b"a", None), (2, b"b", None), (2, b"b", None)]]
    rows += [segment("gap", 1, b"a"), segment("gap", 3, b"c", 2), segment("short", 1, b"a"), segment("short", 2, b"b", 9), segment("open", 1, b"a")]
    found = {r.record_id: r for r in reassemble(spark.createDataFrame(rows, SEGMENT)).collect()}
    assert bytes(found["good"].block) == b"abc" and found["good"].record_type == "response"
    assert {k for k, r in found.items() if r.intact} == {"good"} and found["gap"].block is None
    assert reassemble(spark.createDataFrame([], SEGMENT)).count() == 0


def test_chunk_framing():
    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"
    assert http_payload(head + b"3;name=v\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n") == b"abc0123456789"
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain") == b"5\r\nplain"
    for broken in (head + b"5\r\nabc\r\n0\r\n\r\n", head + b"3\r\nabc\r\n", head + b"zz\r\n", b"no blank line"):
        assert http_payload(broken) is None
    with pytest.raises(ValueError):
        list(parse_records(b"WARC/1.0\r\nContent-Length: 10\r\n\r\nshort"))


def test_digest_and_archived_pages(spark):
    pages = spark.read.parquet(sf_dir("sf0.01") + "/pages.parquet")
    texts = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    sums = {k: base64.b32encode(hashlib.sha1(v).digest()).decode() for k, v in texts.items()}
    assert all(r.d == sums[r.page_id] for r in pages.where("html is not null").select("page_id", base32_sha1(F.col("html")).alias("d")).collect())
    first = {}
    for k in sorted(texts):
        first.setdefault(texts[k], k)
    rows = archived_pages(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        origin = first[texts[r.page_id]]
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), sums[r.page_id])
        assert (r.record_type, r.refers_to) == (("response", None) if origin == r.page_id else ("revisit", origin))


def test_pages_that_repeat_or_lack_an_id(spark, scratch):
    long = ["".join(f"{k}{i} " for i in range(6_000)) for k in "abcd"]
    rows = [(1, long[0]), (1, long[0]), (2, long[1]), (2, long[2]), (None, long[3]), (None, "short"), (3, "short"), (4, "short"), (4, "short"), (None, None)]
    pages = spark.createDataFrame([(i, "http://a/", html) for i, html in rows], "page_id bigint, url string, html string")
    pages.repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, scratch).collect()]
    size = [len(x) for x in long]
    expected = [(1, size[0], "response", None), (1, size[0], "revisit", 1), (2, size[1], "response", None), (2, size[2], "response", None)]
    expected += [(None, size[3], "response", None), (None, 5, "revisit", 3), (3, 5, "response", None), (4, 5, "revisit", 3), (4, 5, "revisit", 3)]
    assert sorted(found, key=str) == sorted([*expected, (None, 0, "response", None)], key=str)

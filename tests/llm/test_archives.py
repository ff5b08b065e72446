"""Tests for ARC to standard WARC conversion. All archives, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from tallyboard.llm.arc import parse_arc, to_warc
from tallyboard.llm.warc import (
    convert_arc_to_warc,
    deduplicate_payloads,
    parse_warc,
    read_warc,
    with_original_columns,
    write_warc,
)
from tests.helpers import as_dict, rows, settings

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Contains non-text bytes and lines that resemble ARC and WARC headers.
ADVERSARIAL_PAYLOAD = b"\xff\x00\r\n\r\nhttp://x.example/ 192.0.2.9 20010101000000 text/html 3\nWARC/1.1\r\n"


def make_arc_record(url, block, version=1, date="19961104142103"):
    v2_fields = " 200 abc - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version):
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Example\nURL IP-address\n" % version, version
    )


def files(spark, contents):
    columns = {"path": list(contents), "content": list(contents.values())}
    schema = pa.schema({"path": pa.string(), "content": pa.binary()})
    return spark.createDataFrame(pa.table(columns, schema)).withColumn(
        "reason", F.lit("clash")
    )


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_gzip_members(folder):
    """Yield the decompressed gzip members of every archive, without using the code under test."""
    for path in Path(folder).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_parses_arc_v1_and_v2_by_declared_length(spark):
    arc_v1 = (
        make_arc_header(1)
        + make_arc_record("http://a.example/a b", HTTP_HEAD + ADVERSARIAL_PAYLOAD)
        + make_arc_record("dns:a", b"x")
    )
    arc_v2 = make_arc_header(2) + make_arc_record(
        "ftp://b.example/", b"", version=2, date="19991231"
    )
    captures = parse_arc(
        files(spark, {"joined.arc.gz": gzip.compress(arc_v1) + gzip.compress(arc_v2)})
    )
    assert rows(captures.select("offset", "version", "result_code"))[3] == (
        len(arc_v1),
        2,
        "200",
    )

    records = to_warc(captures).withColumn("date", F.unix_seconds("date")).collect()
    assert [(row.record_type, row.target_uri, row.reason) for row in records] == [
        ("warcinfo", None, None),
        ("response", "http://a.example/a%20b", None),
        ("response", "dns:a", None),
        ("warcinfo", None, None),
        ("resource", "ftp://b.example/", None),
    ]
    page, uuid_name = records[1], f"joined.arc.gz#{len(make_arc_header(1))}"
    assert page.record_id == f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>"
    assert (page.http_head, page.payload, page.payload_digest) == (
        HTTP_HEAD,
        ADVERSARIAL_PAYLOAD,
        sha1(ADVERSARIAL_PAYLOAD),
    )
    assert (page.date, records[4].date) == (847_117_263, 946_598_400)


def test_rejects_corrupt_records_and_keeps_valid_ones(spark, folder):
    valid = make_arc_record("http://good.example/", HTTP_HEAD)
    corrupt_files = {
        "header": b"not a\nheader line\n" + valid,
        "length": make_arc_record("http://short.example/", b"abc").replace(
            b" 3\n", b" 2\n"
        )
        + valid,
        "date": make_arc_record("http://never.example/", b"", date="20011345000000")
        + valid,
        "cut": valid + valid[:-5],
        "gzip": gzip.compress(valid) + gzip.compress(valid)[:12],
        "empty": b"",
        None: None,
    }
    convert_arc_to_warc(files(spark, corrupt_files), folder)
    assert (
        rows(read_warc(spark, folder).select("target_uri"))
        == [("http://good.example/",)] * 5
    )
    reasons = sorted(
        row.reason for row in spark.read.parquet(f"{folder}/_rejected").collect()
    )
    assert reasons == [
        "bad_compression",
        "bad_date",
        "bad_header",
        "bad_length",
        "truncated",
    ]


def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, folder, as_if_large
):
    pages = {
        2003: ADVERSARIAL_PAYLOAD,
        2001: ADVERSARIAL_PAYLOAD,
        2002: ADVERSARIAL_PAYLOAD,
        2004: b"",
        2005: b"",
        2006: b"alone",
    }
    captures = [
        make_arc_record(f"http://{year}/", HTTP_HEAD + body, date=f"{year}0101")
        for year, body in pages.items()
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        convert_arc_to_warc(
            files(spark, {"a.arc": make_arc_header(1) + b"".join(captures)}), folder
        )
    records = with_original_columns(read_warc(spark, folder), ["target_uri", "payload"])
    revisits = records.filter(
        "record_type = 'revisit' and reason is null and length(payload) = 0"
    )
    assert rows(
        revisits.select("target_uri", "original_target_uri", "original_payload")
    ) == [
        ("http://2002/", "http://2001/", ADVERSARIAL_PAYLOAD),
        ("http://2003/", "http://2001/", ADVERSARIAL_PAYLOAD),
        ("http://2005/", "http://2004/", b""),
    ]
    (original,) = [
        member for member in read_gzip_members(folder) if ADVERSARIAL_PAYLOAD in member
    ]
    assert original.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2001-01-01T00:00:00Z\r\n" in original
    assert (
        f"\r\nWARC-Block-Digest: {sha1(HTTP_HEAD + ADVERSARIAL_PAYLOAD)}\r\n".encode()
        in original
    )
    assert original.endswith(
        b"Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(HTTP_HEAD + ADVERSARIAL_PAYLOAD), HTTP_HEAD + ADVERSARIAL_PAYLOAD)
    )


def test_deduplication_keeps_one_response_on_tie(spark):
    tied_files = files(
        spark, dict.fromkeys("abc", make_arc_record("http://a.example/", HTTP_HEAD))
    )
    records = deduplicate_payloads(
        to_warc(parse_arc(tied_files)), priority=F.lit(None).cast("int")
    )
    assert as_dict(records.groupBy("record_type").count()) == {
        "response": 1,
        "revisit": 2,
    }


def test_round_trip_with_large_record_and_multiple_files(spark, folder):
    bodies = [b"x" * (17 << 20), b"y", b"z"]
    archive = b"".join(
        make_arc_record("http://a.example/", HTTP_HEAD + body) for body in bodies
    )
    records = to_warc(parse_arc(files(spark, {"a": gzip.compress(archive)})))
    write_warc(records, folder, file_bytes=1)
    assert len(list(Path(folder).glob("*.warc.gz"))) == 3
    actual = read_warc(spark, folder).select(
        "payload_digest", F.length("payload"), "reason"
    )
    assert rows(actual) == sorted((sha1(body), len(body), None) for body in bodies)


def test_flags_corrupt_warc_records(spark):
    template = (
        b"WARC/1.0\r\nwarc-block-digest: %b\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    )
    valid = template % sha1(b"ab").encode()
    bad_digest = template % sha1(b"other").encode()
    parsed = parse_warc(
        files(spark, {"a.warc": b"stray\ntext\n" + valid + bad_digest + valid[:-5]})
    )
    reasons = [row.reason for row in parsed.collect()]
    assert reasons == ["bad_header", None, "bad_digest", "truncated"]


def test_empty_input(spark, folder):
    convert_arc_to_warc(files(spark, {}), folder)
    assert read_warc(spark, folder).collect() == []

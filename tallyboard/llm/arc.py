"""Convert ARC files (versions 1 and 2), the predecessor of WARC, into WARC records."""

import re
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.archive_files import parse_archives, read_up_to, split_http_message

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,17}) (?P<content_type>.*?)"
HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
        r" (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
FILE_HEADER_PREFIX = "filedesc:"

CAPTURE_SCHEMA = (
    "offset bigint, version int, url string, ip_address string, archive_date string, "
    "content_type string, result_code string, checksum string, location string, "
    "http_head binary, payload binary"
)
HTTP_RESPONSE_TYPE = "application/http;msgtype=response"
# The URL namespace for name-based UUIDs (RFC 4122) and the Base32 alphabet (RFC 4648).
URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files (path, content) into one row per record, with its uncompressed ``offset``.

    Each file header sets the version of the records after it, so concatenated files are supported.
    Content is delimited only by its declared length, regardless of its bytes or size. Corrupt
    input yields a row with a ``reason`` (``bad_header``, ``truncated``, ``bad_length`` or
    ``bad_compression``), and parsing resumes at the next readable header line. Null or empty
    files yield no rows.
    """
    return parse_archives(files, _parse_captures, CAPTURE_SCHEMA)


def to_warc(captures: DataFrame) -> DataFrame:
    """Convert each ``parse_arc`` row to a WARC record, in the schema that ``warc`` writes.

    File headers map to ``warcinfo``, HTTP and DNS captures to ``response``, and everything else
    to ``resource``. Record IDs are derived from the file path and record offset, so reruns and
    duplicate rows get the same IDs. Dates are UTC, and invalid dates are flagged with an
    additional ``reason``, ``bad_date``. Digests are Base32-encoded SHA-1.
    """
    url = F.col("url")
    is_http = F.length("http_head") > 0
    is_warcinfo = url.startswith(FILE_HEADER_PREFIX)
    record_type = F.when(is_warcinfo, "warcinfo").when(
        is_http | url.startswith("dns:"), "response"
    )
    padded_date = F.rpad("archive_date", 14, "0")
    iso_date = F.regexp_replace(
        padded_date, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    timestamp = iso_date.try_cast("timestamp")
    record_key = F.concat_ws("#", "path", F.col("offset").cast("string"))
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    return captures.select(
        F.concat(F.lit("<urn:uuid:"), _uuid5(record_key), F.lit(">")).alias(
            "record_id"
        ),
        record_type.otherwise("resource").alias("record_type"),
        timestamp.alias("date"),
        F.when(~is_warcinfo, F.replace(url, F.lit(" "), F.lit("%20"))).alias(
            "target_uri"
        ),
        F.when(~F.col("ip_address").isin("-", "0.0.0.0"), F.col("ip_address")).alias(
            "ip_address"
        ),
        F.when(is_http, HTTP_RESPONSE_TYPE)
        .otherwise(declared_type)
        .alias("content_type"),
        F.when(~is_warcinfo, digest(F.col("payload"))).alias("payload_digest"),
        "http_head",
        "payload",
        F.coalesce("reason", F.when(timestamp.isNull(), "bad_date")).alias("reason"),
    )


def digest(content: Column) -> Column:
    """Return ``sha1:<Base32 digest>``, converting every 10 hex digits to 8 Base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    digits = F.array_join(base32_chunks, "")
    return F.concat(
        F.lit("sha1:"), F.translate(digits, SPARK_BASE32_DIGITS, BASE32_DIGITS)
    )


def _uuid5(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace."""
    sha1_hex = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE)), name.cast("binary")))
    variant = F.translate(F.substring(sha1_hex, 17, 1), "0123456789abcdef", "89ab" * 4)
    with_variant = F.overlay(sha1_hex, variant, 17, 1)
    return F.regexp_replace(
        with_variant, "(.{8})(.{4}).(.{3})(.{4})(.{12}).+", "$1-$2-5$3-$4-$5"
    )


def _parse_captures(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    version, position, is_resyncing = 1, 0, False
    while raw_line := stream.readline():
        offset = position
        position = position + len(raw_line)
        line = raw_line.decode(errors="replace").strip(" \r\n")
        if line.startswith(FILE_HEADER_PREFIX):
            version = 2 if HEADER_PATTERNS[2].fullmatch(line) else 1
        header = HEADER_PATTERNS[version].fullmatch(line)
        if not header:
            if line and not is_resyncing:
                is_resyncing = True
                yield {"offset": offset, "reason": "bad_header"}
            continue
        length = int(header["length"])
        block, reason = read_up_to(stream, length), None
        position += len(block)
        if len(block) < length:
            reason = "truncated"
        elif not line.startswith(FILE_HEADER_PREFIX):
            # ARC writers differ on whether a file header's length includes the separator line.
            separator = stream.readline()
            position += len(separator)
            reason = "bad_length" if separator.strip(b"\r\n") else None
        is_resyncing = reason is not None
        metadata = {"offset": offset, "version": version, "reason": reason}
        yield header.groupdict() | split_http_message(block) | metadata

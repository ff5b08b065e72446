"""Read and write WARC 1.1 archives with payload deduplication."""

import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arc import digest, parse_arc, to_warc
from tallyboard.llm.archive_files import (
    parse_archives,
    read_archive_files,
    read_up_to,
    split_http_message,
)
from tallyboard.llm.storage import store
from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.filesystem import FileSystem, scratch_folder

# Maps record columns to WARC header fields, in write order.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
DATE_COLUMNS = ("date", "refers_to_date")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.gz"
REJECTS_FOLDER = "_rejected"

# A read task loads a whole compressed file into memory. Files are written in chunks of records.
FILE_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20
GZIP_LEVEL, GZIP_FORMAT = 3, 31


def convert_arc_to_warc(
    files: DataFrame, output_dir: str, priority: Column | None = None
) -> None:
    """Convert ARC files (path, content) to WARC files in a new directory, deduplicating payloads.

    Corrupt records are skipped and written with their reason to the ``_rejected`` Parquet table
    in that directory. See ``deduplicate_payloads`` for ``priority``.
    """
    with scratch_folder(files.sparkSession) as temp_dir:
        records = store(to_warc(parse_arc(files)), f"{temp_dir}/records")
        is_valid = F.col("reason").isNull()
        write_warc(deduplicate_payloads(records.filter(is_valid), priority), output_dir)
        records.filter(~is_valid).write.parquet(f"{output_dir}/{REJECTS_FOLDER}")


def deduplicate_payloads(
    records: DataFrame, priority: Column | None = None
) -> DataFrame:
    """Keep one response per payload and convert its duplicates to revisit records referencing it.

    The response with the highest ``priority`` is kept, by default the earliest. Nulls rank lowest,
    and ties go to the highest record id. Empty payloads are deduplicated too. Revisits keep their
    HTTP headers. Only digests are shuffled, provided the duplicated ones fit in a broadcast.
    """
    is_response = F.col("record_type") == "response"
    rank = -F.unix_micros("date") if priority is None else priority
    canonical = F.max(F.struct(rank.alias("rank"), "record_id", "target_uri", "date"))
    by_digest = records.filter(is_response).groupBy("payload_digest")
    originals = by_digest.agg(
        canonical["record_id"].alias("refers_to"),
        canonical["target_uri"].alias("refers_to_uri"),
        canonical["date"].alias("refers_to_date"),
        F.lit(REVISIT_PROFILE).alias("profile"),
        F.count("payload_digest").alias("copies"),
    )
    duplicate_lookup = Lookup(originals.filter(F.col("copies") > 1).drop("copies"))
    revisit_columns = duplicate_lookup.rows.drop("payload_digest").columns
    joined_df = duplicate_lookup.join_hot_keys(
        records.drop(*revisit_columns), ["payload_digest"], "left"
    )
    is_revisit = is_response & (F.col("refers_to") != F.col("record_id"))
    return joined_df.withColumns(
        {name: F.when(is_revisit, F.col(name)) for name in revisit_columns}
        | {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = FILE_BYTES
) -> None:
    """Atomically write records to a new directory of ``*.warc.gz`` files.

    Each record is a separate gzip member so that tools can seek to it. Header fields whose column
    is null or missing are omitted, and extra columns are ignored.
    """
    chunk_bytes = min(CHUNK_BYTES, file_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        for chunk in _compressed_chunks(serialized, chunk_bytes):
            yield pa.record_batch({"chunk": pa.array([chunk], pa.binary())})

    chunks = _serialize_records(records).mapInArrow(compress, "chunk binary")
    writer = chunks.select(F.col("chunk").cast("string")).write
    fs = FileSystem(records.sparkSession, output_dir)
    with fs.staging(fs.parent(output_dir)) as staging_dir:
        capped_writer = writer.option("maxRecordsPerFile", file_bytes // chunk_bytes)
        capped_writer.text(staging_dir, compression="none", lineSep="\0")
        for name in fs.names(staging_dir, "part-"):
            fs.move(
                f"{staging_dir}/{name}",
                f"{staging_dir}/{name.removesuffix('.txt')}{SUFFIX}",
            )
        fs.move(staging_dir, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in a directory; see ``parse_warc``."""
    return parse_warc(read_archive_files(spark, input_dir, "*.{warc,warc.gz}"))


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files (path, content) into one row per record, in the ``write_warc`` schema.

    Corrupt data yields a row whose ``reason`` is ``bad_header``, ``truncated``, ``bad_compression``
    or ``bad_digest`` (block SHA-1 mismatch). Parsing then resumes at the next record.
    """
    records = parse_archives(
        files, _iter_records, "header string, http_head binary, payload binary"
    )
    fields = {
        column: header_value(F.col("header"), name)
        for column, name in HEADER_FIELDS.items()
    }
    dates = {column: fields[column].try_cast("timestamp") for column in DATE_COLUMNS}
    expected = F.col("block_digest")
    digest_mismatch = expected.rlike(r"\Asha1:[A-Z2-7]{32}\z") & (
        expected != digest(_record_block())
    )
    reason = F.coalesce("reason", F.when(digest_mismatch, "bad_digest"))
    return (
        records.withColumns(fields | dates).withColumn("reason", reason).drop("header")
    )


def with_original_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    """Join each revisit to its referenced record, adding ``columns`` as ``original_<column>``.

    The new columns are null for other records and when the original is missing. The input is
    materialized to avoid recomputation, so drop the payloads first unless they are needed.
    """
    records = materialize(records)
    referenced_ids = Lookup(
        records.select(F.col("refers_to").alias("record_id")).distinct()
    )
    referenced_records = records.join(referenced_ids.hinted(), "record_id", "left_semi")
    originals = referenced_records.dropDuplicates(["record_id"])
    aliased_columns = [F.col(name).alias(f"original_{name}") for name in columns]
    original_lookup = Lookup(
        originals.select(F.col("record_id").alias("refers_to"), *aliased_columns)
    )
    return original_lookup.join_hot_keys(records, ["refers_to"], "left")


def header_value(header: Column, name: str) -> Column:
    """Extract a WARC or HTTP header field by case-insensitive name, or null if missing or empty."""
    value = F.regexp_extract(
        header.cast("string"), rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _record_block() -> Column:
    return F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload"))
    )


def _serialize_records(records: DataFrame) -> DataFrame:
    blocks = records.select(
        *HEADER_FIELDS.keys() & records.columns, _record_block().alias("block")
    )
    blocks = blocks.withColumn("block_digest", digest(F.col("block")))
    lines = [
        F.concat(F.lit(f"{name}: "), _sanitize_header_value(column))
        for column, name in HEADER_FIELDS.items()
        if column in blocks.columns
    ]
    length_line = F.concat(
        F.lit("Content-Length: "), F.length("block"), F.lit("\r\n\r\n")
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length_line).cast("binary")
    return blocks.select(F.concat(header, "block", F.lit(b"\r\n\r\n")).alias("record"))


def _sanitize_header_value(column: str) -> Column:
    if column in DATE_COLUMNS:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        utc_timestamp = epoch + F.make_dt_interval(secs=F.unix_seconds(column))
        return F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.regexp_replace(column, r"[\r\n]", " ")


def _compressed_chunks(records: Iterator[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Yield chunks of concatenated gzip members, dropping each chunk's trailing zero byte.

    Spark's text writer passes bytes through unchanged and commits files safely on any storage,
    but appends a separator to each row. That separator restores the zero byte, which is the most
    significant byte of the last member's length. It can be nonzero for records of 16 MiB or more,
    so an empty member is appended in that case.
    """
    chunk = bytearray()
    for record in records:
        chunk += zlib.compress(record, GZIP_LEVEL, GZIP_FORMAT)
        if chunk[-1]:
            chunk += zlib.compress(b"", GZIP_LEVEL, GZIP_FORMAT)
        if len(chunk) >= chunk_bytes:
            yield bytes(chunk[:-1])
            chunk.clear()
    if chunk:
        yield bytes(chunk[:-1])


def _iter_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        lines, length = [line], b""
        while lines[0].startswith(b"WARC/") and (line := stream.readline()).strip():
            lines.append(line)
            if line[:15].lower() == b"content-length:":
                length = line[15:].strip()
        if length.isdigit() and len(length) <= 18:
            header = b"".join(lines).decode(errors="replace")
            block = read_up_to(stream, int(length))
            reason = "truncated" if len(block) < int(length) else None
            yield split_http_message(block) | {"header": header, "reason": reason}
            is_resyncing = False
        elif not is_resyncing:
            yield {"reason": "bad_header"}
            is_resyncing = True

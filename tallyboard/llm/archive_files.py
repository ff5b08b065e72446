"""Shared helpers for reading ARC and WARC files and splitting their HTTP messages."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyboard.llm.documents import BATCH_BYTES, arrow_schema

GZIP_MAGIC = b"\x1f\x8b"
END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
# Maximum number of buffered records. The buffer is also capped at roughly BATCH_BYTES.
RECORDS_PER_BATCH = 4096

Parser = Callable[[BinaryIO], Iterator[dict[str, Any]]]


def read_archive_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the ``path`` and ``content`` of files in a folder whose names match a glob pattern."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    return files.select("path", "content")


def parse_archives(files: DataFrame, parser: Parser, schema: str) -> DataFrame:
    """Parse plain or gzipped files into records, each with its source ``path`` and a ``reason``.

    Files are decompressed as a stream. If the compressed data is corrupt, the records parsed so
    far are kept and an extra row is emitted with the reason ``bad_compression``.
    """
    schema = f"path string, {schema}, reason string"
    batch_schema = arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_archive_records(content.as_py() or b"", parser):
                    buffer.append(record | {"path": path})
                    buffer_bytes += (
                        len(record.get("payload", b""))
                        + BATCH_BYTES // RECORDS_PER_BATCH
                    )
                    if buffer_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, batch_schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, batch_schema)

    return files.select("path", "content").mapInArrow(parse_partition, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_message(block: bytes) -> dict[str, bytes]:
    """Split a block into ``http_head`` (blank line included; empty if not HTTP) and ``payload``."""
    payload_start = 0
    if block.startswith(b"HTTP/"):
        separator = END_OF_HEADERS.search(block)
        payload_start = separator.end() if separator else len(block)
    return {"http_head": block[:payload_start], "payload": block[payload_start:]}


def _parse_archive_records(content: bytes, parser: Parser) -> Iterator[dict[str, Any]]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content[:2] == GZIP_MAGIC else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"reason": "bad_compression"}

"""Read directories and files into DataFrames with the same schemas as the input tables.

Spark's file readers skip empty files and names that start with ``_`` or ``.``, and open a file
before a join can filter it out. This module lists directories itself, so tasks open only the
files whose contents are needed.

A missing path logs a warning and is read as an empty DataFrame.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.file_names import BULK_SUFFIX
from tallyboard.operators.frames import empty_frame
from tallyboard.operators.lookup import Lookup
from tallyboard.session import get_parallelism
from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.tables import INCREMENT_BYTES

log = logging.getLogger(__name__)

LISTING_SCHEMA = "file_path string, modified_at timestamp, size bigint"
LINES_SCHEMA = "file_path string, position bigint, next_position bigint, line binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Line-delimited files are read in splits of this size, which can go to different tasks.
PIECE_BYTES = 32 << 20
LOOKAHEAD_BYTES = 64 << 10


class Folder:
    """A directory on any PyArrow file system: a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._storage, self._root = fs.FileSystem.from_uri(
            FileSystem(spark, path).uri(path)
        )

    def listing(self, name: str = "", recursive: bool = False) -> DataFrame:
        """List file_path, modified_at and size for all current files, or only for ``name``."""
        target = self._storage.get_file_info(posixpath.join(self._root, name))
        if target.type == fs.FileType.NotFound:
            log.warning("There is nothing at %s, which is read as empty.", target.path)
        entries = [target]
        if target.type == fs.FileType.Directory:
            entries = self._storage.get_file_info(
                fs.FileSelector(target.path, recursive=recursive)
            )
        if not (files := [entry for entry in entries if entry.is_file]):
            return empty_frame(self.spark, LISTING_SCHEMA)
        mtimes_us = [entry.mtime_ns // 1000 for entry in files]
        columns = {
            "file_path": [
                entry.path.removeprefix(self._root).lstrip("/") for entry in files
            ],
            "modified_at": pa.array(mtimes_us, pa.timestamp("us", "UTC")),
            "size": [entry.size for entry in files],
        }
        return self.spark.createDataFrame(pa.table(columns))

    def texts(self, listing: DataFrame) -> DataFrame:
        """Read each listed file into ``file_text``, which is null if the file no longer exists."""
        storage, root = self._storage, self._root

        def read_file(file_path: str) -> bytes | None:
            try:
                with storage.open_input_file(f"{root}/{file_path}") as file:
                    return file.read()
            except FileNotFoundError:
                return None

        def read_files(file_paths: pa.Array) -> pa.Array:
            return pa.array(map(read_file, file_paths.to_pylist()), pa.binary())

        text = F.arrow_udf(read_files, "binary")("file_path").cast("string")
        return listing.select("file_path", "modified_at", text.alias("file_text"))

    def lines(self, listing: DataFrame, finished_only: bool = True) -> DataFrame:
        """Read the lines of the listed files, starting at ``position`` if that column exists.

        Each row has the line's ``file_text``, its byte offset ``position`` and the offset of the
        next line. A line is complete only if it ends with a line feed.
        """
        storage = self._storage
        root = self._root
        split_bytes = PIECE_BYTES

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_path, start, size in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                with storage.open_input_file(f"{root}/{file_path}") as file:
                    columns = _read_split(
                        file, start, min(start + split_bytes, size), size, finished_only
                    )
                yield pa.record_batch(
                    {"file_path": pa.repeat(file_path, len(columns["line"]))} | columns
                )

        offset = F.zeroifnull("position") if "position" in listing.columns else F.lit(0)
        split_starts = F.explode(
            F.sequence(offset, F.col("size") - 1, F.lit(split_bytes))
        ).alias("start")
        splits = listing.filter(offset < F.col("size")).select(
            "file_path", split_starts, "size"
        )
        repartitioned = splits.repartition(
            get_parallelism(self.spark), "file_path", "start"
        )
        lines = repartitioned.mapInArrow(read_splits, LINES_SCHEMA)
        return lines.withColumn("file_text", F.col("line").cast("string")).drop("line")

    def add(self, files: DataFrame) -> None:
        """Atomically write each (file_name, file_text) row as a file, skipping existing files."""
        storage, root = self._storage, self._root

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, text in (row.values() for row in batch.to_pylist()):
                    if "/" in name:
                        raise ValueError(f"{name!r} is not the name of a file.")
                    if (
                        storage.get_file_info(f"{root}/{name}").type
                        == fs.FileType.NotFound
                    ):
                        staging_path = f"{root}/_staging-{uuid.uuid4().hex}"
                        with storage.open_output_stream(staging_path) as file:
                            file.write(text)
                        storage.move(staging_path, f"{root}/{name}")
                yield batch.select(["file_name"])

        storage.create_dir(root)
        binary_files = files.select("file_name", F.col("file_text").cast("binary"))
        binary_files.mapInArrow(write_files, "file_name string").write.save(
            format="noop", mode="append"
        )


class Queue(NamedTuple):
    """Queue files, backed by a table or by a listing of ``folder``.

    ``bulk`` lists the directory's JSON Lines files (one event per line), if that format is enabled.
    """

    files: DataFrame
    folder: Folder | None = None
    bulk: DataFrame | None = None

    def named(self, paths: Lookup, inverted_by: str | None = None) -> DataFrame:
        """Select files by path. Other files are not opened, nor shuffled if ``paths`` is small.

        ``inverted_by`` names a non-null boolean column in both the files and ``paths``. For files
        where it is true, ``paths`` acts as an exclusion list instead.
        """
        if inverted_by is None:
            selected_files = self.files.join(paths.hinted(), "file_path", "left_semi")
        else:
            join_keys = "file_path", inverted_by
            is_match = F.struct(*join_keys).isin(paths.hinted().select(*join_keys))
            selected_files = self.files.filter(is_match != F.col(inverted_by))
        return self.folder.texts(selected_files) if self.folder else selected_files


def read_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Return one row per file with its relative path, modification time and contents."""
    folder = Folder(spark, path)
    return folder.texts(folder.listing(recursive=recursive))


def read_queue(spark: SparkSession, path: str, bulk: bool = False) -> Queue:
    """List the top level of a queue directory once. With ``bulk``, include ``*.jsonl`` events."""
    folder = Folder(spark, path)
    listing = folder.listing()
    bulk_files = listing.filter(F.col("file_path").endswith(BULK_SUFFIX))
    return Queue(folder.texts(listing), folder, bulk_files if bulk else None)


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the top-level files in a directory of JSON batch outputs."""
    top_level_files = read_folder(spark, path, recursive=False)
    return top_level_files.select(F.col("file_path").alias("file_name"), "file_text")


def read_state_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON sketch state file as a DataFrame with at most one ``file_text`` row."""
    folder = Folder(spark, posixpath.dirname(path) or ".")
    return folder.texts(folder.listing(posixpath.basename(path))).select("file_text")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file that lists consumed files."""
    folder = Folder(spark, posixpath.dirname(path) or ".")
    lines = folder.lines(folder.listing(posixpath.basename(path)), finished_only=False)
    return lines.select(F.substring_index("file_text", "\n", 1).alias("line_text"))


def list_unstreamable_files(
    spark: SparkSession, path: str, bulk: bool = False
) -> DataFrame:
    """List the event files in a queue directory that ``stream_queue`` skips."""
    file_path = F.col("file_path")
    is_hidden = file_path.startswith(".") | (
        file_path.startswith("_") & ~file_path.contains("=")
    )
    is_unstreamable = file_path.endswith(".json") & (is_hidden | (F.col("size") == 0))
    if bulk:
        is_unstreamable |= file_path.endswith(BULK_SUFFIX) & is_hidden
    return Folder(spark, path).listing().filter(is_unstreamable)


def stream_queue(
    spark: SparkSession,
    path: str,
    bulk: bool = False,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Stream messages from an existing queue directory, reading each file only once.

    With ``bulk``, each line of ``x.jsonl`` becomes a message named ``x.json``. Files must be
    written atomically. Spark's file source skips empty files and names that start with ``_`` or
    ``.``. A warning reports how many currently exist; use ``read_queue`` if the queue has any.
    """
    skipped_files = list_unstreamable_files(spark, path, bulk)
    count, example = skipped_files.agg(F.count("*"), F.min("file_path")).first()
    if count:
        log.warning(
            "A stream cannot see %d of the files in %s, such as %s.",
            count,
            path,
            example,
        )

    def load_stream(file_format: str, schema: str, pattern: str) -> DataFrame:
        options = {"maxBytesPerTrigger": increment_bytes, "pathGlobFilter": pattern}
        return spark.readStream.load(
            path, file_format, schema, recursiveFileLookup=True, **options
        )

    root = FileSystem(spark, path).absolute(path)
    encoded_path = F.regexp_replace(
        "_metadata.file_path", r"\A[^:]+:(//[^/]*)?|(?<=\.json)l\z", ""
    )
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    metadata_cols = [
        F.substr(absolute_path, F.lit(len(root.rstrip("/")) + 2)).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]
    text = F.col("content").cast("string").alias("file_text")
    # Without coalescing, Spark would create one task per 32 tiny files.
    json_files = load_stream("binaryFile", BINARY_FILE_SCHEMA, "*.json").select(
        *metadata_cols, text
    )
    messages = json_files.coalesce(get_parallelism(spark))
    if bulk:
        lines = load_stream("text", "value string", f"*{BULK_SUFFIX}")
        return messages.union(lines.select(*metadata_cols, "value"))
    return messages


def _read_split(
    file: pa.NativeFile, start: int, end: int, size: int, finished_only: bool
) -> dict:
    """Read the lines that start in byte range ``[start, end)``, without reading past ``size``."""
    base_offset = start - 1
    data = bytearray(
        file.read_at(end - base_offset, base_offset)
        if start
        else b"\n" + file.read_at(end, 0)
    )
    while data[-1:] != b"\n" and (remaining_bytes := size - base_offset - len(data)):
        lookahead = file.read_at(
            min(remaining_bytes, LOOKAHEAD_BYTES), base_offset + len(data)
        )
        if not lookahead:
            raise OSError("A file of lines has shrunk since it was listed.")
        data += b"".join(lookahead.partition(b"\n")[:2])
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    if not len(offsets) or (offsets[-1] < len(data) and not finished_only):
        offsets = np.append(offsets, len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    lines = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
    return {
        "position": base_offset + offsets[:-1],
        "next_position": base_offset + offsets[1:],
        "line": lines,
    }

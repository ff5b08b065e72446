"""Idempotent ingestion of folders of small JSON files into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import utc_date
from tallyboard.operators.counting import COUNT_SCHEMA, sum_counts
from tallyboard.operators.sketch import CELL_SCHEMA
from tallyboard.sources.batch_files import parse_entries
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import (
    EVENT_TABLE_SCHEMA,
    event_files,
    retained_files,
    parse_events,
)
from tallyboard.sources.screening import ValidatedTable
from tallyboard.sources.sketch_files import matrix_cells, parse_matrices

RUN_COUNTS_SCHEMA = f"file_name string, run_ts bigint, {COUNT_SCHEMA}"
FILE_CELLS_SCHEMA = f"file_path string, depth int, width int, {CELL_SCHEMA}"
QUARANTINE_SCHEMA = "file_path string, reason string, file_text string"


def load_batch_counts(batch_files: DataFrame, path: str) -> DataFrame:
    """Upsert batch files into a table of counts per file and event ID, and return the table.

    Reloading a file replaces its rows. Skipped files and entries are reported.
    """
    table = ValidatedTable(batch_files.sparkSession, path, RUN_COUNTS_SCHEMA)
    counts = sum_counts(
        parse_entries(batch_files), per=["file_name", "run_ts", "reason"]
    )
    return table.upsert(counts, "file_name", "batch files and entries")


def load_sketch_cells(sketch_files: DataFrame, path: str) -> DataFrame:
    """Upsert sketch state files of any size into a table, and return its non-zero cells.

    Reloading a file replaces its rows. Files without a valid matrix are reported.
    """
    table = ValidatedTable(sketch_files.sparkSession, path, FILE_CELLS_SCHEMA)
    matrices = parse_matrices(sketch_files.select("file_path", "file_text"))
    validated = matrices.withColumn(
        "reason", F.when(F.col("depth").isNull(), "malformed")
    )
    # Keep at least one row per file so that an all-zero sketch still overwrites an earlier load.
    cell_filter = "cnt != 0 or (depth_row = 0 and bucket = 0) or reason is not null"
    cells = table.upsert(
        matrix_cells(validated).filter(cell_filter), "file_path", "sketch files"
    )
    return cells.filter("cnt != 0")


def load_events(queue: DataFrame, path: str) -> DataFrame:
    """Load the queue and its archive into a table partitioned by ``arrival_day``, and return it.

    Reloading a day overwrites only that partition. Invalid files are reported.
    """
    schema = f"{EVENT_TABLE_SCHEMA}, arrival_day date"
    table = ValidatedTable(queue.sparkSession, path, schema, split_by=["arrival_day"])
    arrival_day = F.when(F.col("event_id").isNotNull(), utc_date("modified_at"))
    events = parse_events(retained_files(queue)).withColumn("arrival_day", arrival_day)
    return table.upsert(events, "arrival_day", "queue files")


def quarantine(queue: DataFrame, path: str) -> DataFrame:
    """Append new invalid event files to the quarantine table, and return the table."""
    table = PartTable(queue.sparkSession, path, QUARANTINE_SCHEMA)
    invalid_files = parse_events(event_files(queue)).filter(F.col("event_id").isNull())
    quarantined_paths = table.read_all().select("file_path").distinct()
    table.append(invalid_files.join(quarantined_paths, "file_path", "left_anti"))
    return table.read_all()

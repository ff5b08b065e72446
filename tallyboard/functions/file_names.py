"""Column expressions for queue and batch file names. All matching is case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Queue subdirectory for archived events.
ARCHIVE_PREFIX = "processed/"
# Extension of bulk files, which contain one event per line.
BULK_SUFFIX = ".jsonl"


def is_event_file(path: Column) -> Column:
    """Check whether a path is a JSON file at the top level of the queue."""
    return path.endswith(".json") & ~path.contains("/")


def archive_path(file_name: Column) -> Column:
    """Return the archive path for a queue file."""
    return F.concat(F.lit(ARCHIVE_PREFIX), file_name)


def archive_relative_path(path: Column) -> Column:
    """Return the path relative to the archive directory, or null if it is outside the archive."""
    return F.when(
        path.startswith(ARCHIVE_PREFIX), F.substr(path, F.lit(len(ARCHIVE_PREFIX) + 1))
    )


def is_batch_file(file_name: Column) -> Column:
    """Check whether a file name matches ``batch_*.json``."""
    return file_name.startswith("batch_") & file_name.endswith(".json")


def parse_run_timestamp(file_name: Column) -> Column:
    """Extract the epoch seconds from ``batch_<seconds>.json``; return null for any other name."""
    return F.regexp_extract(file_name, r"\Abatch_([0-9]{1,12})\.json\z", 1).try_cast(
        "bigint"
    )

"""Archive the queue files that every counter has consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.file_names import (
    ARCHIVE_PREFIX,
    archive_path,
    archive_relative_path,
)
from tallyboard.jobs.upserts import EventIdRegistry
from tallyboard.operators.frames import union_all
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import parse_events
from tallyboard.sources.tables import FILES_SCHEMA

FILE_COLUMNS = ("file_path", "modified_at", "file_text")
FILE_LOCATION_SCHEMA = (
    f"{FILES_SCHEMA}, event_id string, already_archived boolean, place string"
)
# File locations after a run. A duplicate is a consumed file whose archive path already exists.
QUEUE = "queue"
ARCHIVE = "archive"
DUPLICATE = "duplicate"


class QueueArchive:
    """Stores the archive and the remaining queue in a single table, with one part per run.

    Each part contains the files archived by that run and a snapshot of the remaining queue, so
    both commit in one atomic rename and an interruption loses no data. The input is never modified.
    Archived files are never overwritten: a consumed file with the same name is stored as a duplicate.
    """

    def __init__(
        self, spark: SparkSession, path: str, candidates: EventIdRegistry
    ) -> None:
        self.parts = PartTable(spark, path, FILE_LOCATION_SCHEMA, split_by=["place"])
        self.candidates = candidates

    def move(self, queue_df: DataFrame, consumed_df: DataFrame) -> DataFrame:
        """Archive the files listed in ``consumed_df`` and register their ids as candidates.

        Returns one row per consumed file: file_path, archive_path, already_archived, event_id.
        """
        if previous_run := self.parts.last_number():
            # The previous run may have been interrupted before registering its ids.
            self.candidates.discover(self._moves(previous_run))
        moved_df = self._moves(
            self.parts.append(self._place(queue_df.select(*FILE_COLUMNS), consumed_df))
        )
        self.candidates.discover(moved_df)
        return moved_df.select(
            archive_relative_path(F.col("file_path")).alias("file_path"),
            F.col("file_path").alias("archive_path"),
            "already_archived",
            "event_id",
        )

    def archived(self) -> DataFrame:
        """Return the archived files with their ``processed/`` paths."""
        return (
            self.parts.read_all()
            .filter(F.col("place") == ARCHIVE)
            .select(*FILE_COLUMNS)
        )

    def remaining(self) -> DataFrame:
        """Return the files still in the queue after the latest run."""
        return (
            self.parts.read_latest()
            .filter(F.col("place") == QUEUE)
            .select(*FILE_COLUMNS)
        )

    def _moves(self, run_number: int) -> DataFrame:
        dequeued_df = self.parts.read(run_number).filter(F.col("place") != QUEUE)
        return dequeued_df.filter(F.col("already_archived").isNotNull())

    def _place(self, queue_df: DataFrame, consumed_df: DataFrame) -> DataFrame:
        """Assign each file's ``place``. Files already under ``processed/`` are imported once."""
        path = F.col("file_path")
        archive_path_exists = F.col("is_taken").isNotNull()
        in_archive = path.startswith(ARCHIVE_PREFIX)
        imported_df = queue_df.filter(in_archive).join(
            self.archived(), "file_path", "left_anti"
        )
        archived_paths_df = union_all(
            queue_df.filter(in_archive), self.archived()
        ).select(
            archive_relative_path(path).alias("file_path"),
            F.lit(True).alias("is_taken"),
        )
        status_df = consumed_df.join(
            archived_paths_df.distinct(), "file_path", "left"
        ).select("file_path", archive_path_exists.alias("already_archived"))
        is_pending = F.col("already_archived").isNull()
        is_duplicate = F.col("already_archived")
        location_columns = {
            "place": F.when(is_pending, QUEUE)
            .when(is_duplicate, DUPLICATE)
            .otherwise(ARCHIVE),
            "file_path": F.when(is_pending, path).otherwise(archive_path(path)),
        }
        events_df = parse_events(
            queue_df.filter(~in_archive).join(status_df, "file_path", "left")
        )
        return union_all(
            events_df.withColumns(location_columns),
            imported_df.withColumn("place", F.lit(ARCHIVE)),
        )

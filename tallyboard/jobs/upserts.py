"""Tables keyed by event ID and updated incrementally by writing only the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.periods import epoch_seconds
from tallyboard.operators.counting import sum_counts
from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.parts import PART, PartTable

TOTALS_SCHEMA = "event_id string, old_cnt bigint, added bigint, cnt bigint"
REGISTRY_SCHEMA = "event_id string, known_since bigint, inserted boolean"


class RunningTotals:
    """Running total per ID. Part 0 is the initial load; part N holds the IDs updated by run N."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.parts = PartTable(spark, path, TOTALS_SCHEMA)

    def load(self, counts: DataFrame) -> None:
        """Initialize a new table from stored counts. Repeating the load is a no-op."""
        initial_cols = {"old_cnt": F.col("cnt"), "added": F.lit(0)}
        self._commit(0, sum_counts(counts).withColumns(initial_cols))

    def catch_up(self, outputs: PartTable) -> None:
        """Upsert, in order, the batch counter outputs newer than the last applied run."""
        last_applied_run = self.parts.last_number()
        for run_id in outputs.numbers():
            if run_id > last_applied_run:
                self.upsert(run_id, outputs.read(run_id))

    def upsert(self, run_id: int, counts: DataFrame) -> None:
        """Add a run's counts to the totals. Run IDs start at 1, and replaying a run is a no-op."""
        if run_id < 1:
            raise ValueError(f"Runs are numbered from 1, not {run_id}.")
        increments = Lookup(counts.select("event_id", F.col("cnt").alias("new_cnt")))
        updates = (
            union_all(
                increments.narrow(self.parts.read_numbered(), "event_id"),
                increments.rows,
            )
            .groupBy("event_id")
            .agg(
                F.max_by("cnt", PART).alias("old_cnt"), F.sum("new_cnt").alias("added")
            )
            .filter(F.col("added").isNotNull())
        )
        self._commit(
            run_id, updates.withColumn("cnt", F.zeroifnull("old_cnt") + F.col("added"))
        )

    def read(self) -> DataFrame:
        """Return each ID's ``cnt``, what the last run ``added``, and ``old_cnt`` (null if new)."""
        is_latest_part = F.col(PART) == self.parts.last_number()
        value_exprs = {
            "old_cnt": F.when(is_latest_part, F.col("old_cnt")).otherwise(F.col("cnt")),
            "added": F.when(is_latest_part, F.col("added")).otherwise(0),
            "cnt": F.col("cnt"),
        }
        latest_values = [
            F.max_by(expr, PART).alias(name) for name, expr in value_exprs.items()
        ]
        return self.parts.read_numbered().groupBy("event_id").agg(*latest_values)

    def _commit(self, part_number: int, df: DataFrame) -> None:
        if part_number < self.parts.last_number() and not self.parts.has(part_number):
            raise ValueError(
                f"Part {part_number} comes after a later one and would be lost."
            )
        self.parts.commit(part_number, df)


class EventIdRegistry:
    """Distinct candidate IDs for the approximate leaderboard, with their first-seen timestamps.

    A sketch does not store IDs, so without a registry an ID is lost once its last file leaves the
    queue.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.parts = PartTable(spark, path, REGISTRY_SCHEMA)

    def register(self, registrations: DataFrame) -> None:
        """Insert new IDs from an explicit list, timestamped by their earliest ``registered_at``."""
        self._add_missing(registrations, "registered_at", inserted=False)

    def discover(self, events: DataFrame) -> None:
        """Insert new IDs from queue files, timestamped by their earliest ``modified_at``."""
        self._add_missing(events, "modified_at", inserted=True)

    def read(self) -> DataFrame:
        """Return each ID with ``known_since`` and whether it was ``inserted`` from a queue file."""
        return self.parts.read_all()

    def _add_missing(self, df: DataFrame, timestamp_col: str, inserted: bool) -> None:
        known_since = F.min(epoch_seconds(timestamp_col)).alias("known_since")
        ids = (
            df.filter(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(known_since)
        )
        if self.parts.numbers():
            ids = Lookup(ids).missing_from(self.read(), "event_id")
        self.parts.append(ids.withColumn("inserted", F.lit(inserted)))

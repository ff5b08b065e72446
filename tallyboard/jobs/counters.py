"""Incremental queue counters: one exact and one sketch-based.

Each counter has its own ledger, so either may lag behind the other. A run has three steps, each
committed with a single atomic rename:

1. claim: parse the files missing from the ledger and store their ids under the run number;
2. save: write the run's output under that number;
3. log: move the claimed files into the ledger. Rejected files remain as the run's error report.

A run first completes any claim left pending by an interrupted run. The claim pins the files for
a run number, and output is written only once per number, so every file is counted exactly once.

For bulk files, the ledger records the consumed offset in ``position``. The next run resumes from
that offset, so an incomplete last line is deferred and an invalid line is reported only once.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.jobs.candidates import CandidateCache
from tallyboard.jobs.monitoring import find_missing_updates
from tallyboard.operators.counting import COUNT_SCHEMA, sum_counts, count_items
from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.sketch import DEFAULT_SHAPE, Sketch, SketchShape
from tallyboard.sources.batch_files import stored_totals
from tallyboard.sources.folders import Queue
from tallyboard.sources.ledgers import parse_ledger_paths
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import event_files, retained_files, parse_events
from tallyboard.sources.screening import (
    ValidationResult,
    ValidatedTable,
    accepted,
    quarantine_invalid_rows,
)
from tallyboard.sources.sketch_files import load_state
from tallyboard.sources.sketch_store import SketchStore

CLAIM_SCHEMA = (
    f"file_path string, modified_at timestamp, position bigint, {COUNT_SCHEMA}"
)


class QueueCounter(ABC):
    """A consumer that counts each valid queue file exactly once and persists state in ``folder``.

    ``earlier_ledger`` contains the lines of a legacy text ledger to resume from. It is read on
    every run and never modified.
    """

    def __init__(
        self, spark: SparkSession, folder: str, earlier_ledger: DataFrame | None = None
    ) -> None:
        self.claims = ValidatedTable(spark, f"{folder}/claims", CLAIM_SCHEMA)
        self.ledger = PartTable(spark, f"{folder}/ledger", CLAIM_SCHEMA)
        self._earlier_ledger = earlier_ledger

    def run(self, queue: Queue | DataFrame) -> ValidationResult:
        """Consume new events. Without new valid files, the output and ledger are unchanged."""
        result = self.claim(queue)
        self.finish()
        return result

    def claim(self, queue: Queue | DataFrame) -> ValidationResult:
        """Start a run for the files and lines not yet in the ledger, and report invalid ones."""
        self.finish()
        queue = queue if isinstance(queue, Queue) else Queue(queue)
        new_events_df = self._new_files(queue)
        if queue.bulk is not None:
            new_events_df = union_all(new_events_df, self._new_lines(queue))
        return self.claims.take_in(
            new_events_df, "queue files", self._next_number(), weight=F.col("cnt")
        )

    def save(self, number: int) -> None:
        """Write the output of a pending run, unless it already exists."""
        self._store(
            number, sum_counts(accepted(self.claims.read(number)).filter("cnt > 0"))
        )

    def finish(self) -> None:
        """Save the pending run, if any, then commit it to the ledger."""
        number = self.claims.last_number()
        if self.claims.has_accepted(number):
            self.save(number)
            self.claims.hand_over(number, self.ledger)

    def consumed_names(self) -> DataFrame:
        """Return the distinct ``file_path`` values in the current and legacy ledgers."""
        paths_df = self.ledger.read_all().select("file_path")
        if self._earlier_ledger is not None:
            paths_df = paths_df.unionByName(parse_ledger_paths(self._earlier_ledger))
        return paths_df.distinct()

    def _next_number(self) -> int:
        return self.claims.last_number() + 1

    def _new_files(self, queue: Queue) -> DataFrame:
        """Parse new files, joining only paths so that consumed files are not read or shuffled.

        New files are usually the recent ones, which a filter selects regardless of volume. Only the
        exceptions are looked up by path: older files missing from the ledger (e.g. invalid or
        late-arriving) and recent files already in it. The ledger remains the sole source of truth.
        """
        files_df = event_files(queue.files).withColumn("is_recent", self._is_recent())
        consumed_df = self.consumed_names().withColumn("logged", F.lit(True))
        paths_df = files_df.select("file_path", "is_recent").join(
            consumed_df, "file_path", "left"
        )
        overrides = Lookup(
            paths_df.filter("is_recent = isnotnull(logged)").drop("logged")
        )
        events_df = parse_events(
            Queue(files_df, queue.folder).named(overrides, inverted_by="is_recent")
        )
        return events_df.withColumns(
            {"position": F.lit(None).cast("bigint"), "cnt": F.lit(1)}
        )

    def _is_recent(self) -> Column:
        """Check whether a file is newer than the ledger's high-water mark (text ledgers have none)."""
        high_water_mark = (
            self.ledger.read_all().agg(F.max(F.unix_micros("modified_at"))).first()[0]
        )
        if high_water_mark is None:
            return F.lit(self._earlier_ledger is None)
        return F.coalesce(
            F.col("modified_at") > F.timestamp_micros(F.lit(high_water_mark)),
            F.lit(False),
        )

    def _new_lines(self, queue: Queue) -> DataFrame:
        """Count new lines per file and id. Invalid lines are rejected but advance the offset."""
        bulk_ledger_df = self.ledger.read_all().filter(F.col("position").isNotNull())
        offsets_df = bulk_ledger_df.groupBy("file_path").agg(
            F.max("position").alias("position")
        )
        lines_df = parse_events(
            queue.folder.lines(queue.bulk.join(offsets_df, "file_path", "left"))
        )
        reasons = F.explode(F.array_distinct(F.array(F.lit(None), "reason")))
        reject_offset = F.when(F.col("reason").isNotNull(), F.col("position")).alias(
            "bad_at"
        )
        exploded_df = lines_df.withColumn("reason", reasons)
        grouped = exploded_df.groupBy("file_path", "event_id", "reason", reject_offset)
        counts_df = grouped.agg(
            F.count("event_id").alias("cnt"), F.max("next_position").alias("end")
        )
        return counts_df.withColumn("position", F.coalesce("bad_at", "end"))

    @abstractmethod
    def _store(self, number: int, counts_df: DataFrame) -> None:
        """Persist the counts of one run. Must be idempotent for a given run number."""


class BatchCounter(QueueCounter):
    """Exact counter. Each run appends a separate batch output to the ``outputs`` table.

    ``earlier_outputs`` contains legacy JSON batch files that are also included in the totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        earlier_ledger: DataFrame | None = None,
        earlier_outputs: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, earlier_ledger)
        self.outputs = PartTable(spark, f"{folder}/outputs", COUNT_SCHEMA)
        self.earlier_outputs = earlier_outputs

    def totals(self) -> DataFrame:
        """Return each id's total ``cnt`` across all saved outputs."""
        counts_df = self.outputs.read_all()
        if self.earlier_outputs is not None:
            counts_df = counts_df.unionByName(stored_totals(self.earlier_outputs))
        return sum_counts(counts_df)

    def _store(self, number: int, counts_df: DataFrame) -> None:
        self.outputs.commit(number, counts_df)


class SketchCounter(QueueCounter):
    """Approximate counter. Each run saves a new version of the sketch in ``store``.

    ``earlier_state`` contains at most one JSON state file to seed the first run. If it is not a
    matrix matching ``shape``, loading it raises ``InvalidSketchState`` and the ledger is unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        earlier_ledger: DataFrame | None = None,
        earlier_state: DataFrame | None = None,
        shape: SketchShape = DEFAULT_SHAPE,
    ) -> None:
        super().__init__(spark, folder, earlier_ledger)
        self.store = SketchStore(spark, f"{folder}/sketch", shape)
        self.candidates = CandidateCache(spark, f"{folder}/candidates", shape)
        self.repairs = PartTable(spark, f"{folder}/repairs", COUNT_SCHEMA)
        self._earlier_state = earlier_state

    def sketch(self) -> Sketch | None:
        """Return the latest saved sketch, falling back to the legacy state, or None if neither exists."""
        return self.store.read_latest() or self._earlier

    def repair(self, queue: DataFrame) -> DataFrame:
        """Raise each id's estimate to its number of consumed files in the queue and archive.

        Unlike a rebuild, this preserves the counts of deleted events. Returns the ``cnt`` added for
        each id, which is also recorded in ``repairs``. Corrupted files are reported.
        """
        self.finish()
        parsed_df = parse_events(retained_files(queue)).select(
            "file_path", "event_id", "reason"
        )
        events_df = quarantine_invalid_rows(
            parsed_df.join(self.consumed_names(), "file_path"), "logged files"
        )
        sketch = self.sketch() or Sketch.empty(queue.sparkSession, self.store.shape)
        undercounted_df = find_missing_updates(count_items(events_df), sketch).filter(
            "missing > 0"
        )
        corrections = Lookup(
            undercounted_df.select("event_id", F.col("missing").alias("cnt"))
        )
        if corrections.count:
            self.repairs.commit(self._next_number(), corrections.rows)
            self.finish()
        return corrections.rows

    def finish(self) -> None:
        """Finish any pending run, then apply any repair that was recorded but not yet saved."""
        super().finish()
        if (number := self.repairs.last_number()) > self.store.versions.last_number():
            self._store(number, self.repairs.read(number))

    def _next_number(self) -> int:
        return max(super()._next_number(), self.repairs.last_number() + 1)

    @cached_property
    def _earlier(self) -> Sketch | None:
        if self._earlier_state is None:
            return None
        return load_state(self._earlier_state, self.store.shape)

    def _store(self, number: int, counts_df: DataFrame) -> None:
        current_sketch = self.sketch() or Sketch.empty(
            counts_df.sparkSession, self.store.shape
        )
        self.store.commit(number, current_sketch.add(counts_df))


def rebuild_counters(
    queue: DataFrame,
    batch_folder: str,
    sketch_folder: str,
    shape: SketchShape = DEFAULT_SHAPE,
) -> tuple[BatchCounter, SketchCounter]:
    """Rebuild both counters from the queue and its archive. The target folders must be unused.

    The files are parsed once for both counters and recorded in both ledgers, so subsequent runs
    process only new files.
    """
    batch_counter = BatchCounter(queue.sparkSession, batch_folder)
    sketch_counter = SketchCounter(queue.sparkSession, sketch_folder, shape=shape)
    if batch_counter.claims.numbers() or sketch_counter.claims.numbers():
        raise FileExistsError(
            f"A counter has already run in {batch_folder} or {sketch_folder}."
        )
    batch_counter.run(retained_files(queue))
    events_df = batch_counter.ledger.read_all().withColumn(
        "reason", F.lit(None).cast("string")
    )
    sketch_counter.claims.take_in(events_df, "queue files")
    sketch_counter.finish()
    return batch_counter, sketch_counter

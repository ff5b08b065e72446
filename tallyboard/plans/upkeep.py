"""Data maintenance jobs: loading, compaction, upserts, archiving and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.jobs.archiving import QueueArchive
from tallyboard.jobs.compaction import DailyOutputs
from tallyboard.jobs.counters import rebuild_counters
from tallyboard.jobs.diagnosis import validate_batch_files
from tallyboard.jobs.exporting import JsonMirror, export_runs
from tallyboard.jobs.loading import load_batch_counts, load_events
from tallyboard.jobs.monitoring import find_missing_counts, find_missing_updates
from tallyboard.jobs.upserts import EventIdRegistry, RunningTotals
from tallyboard.operators.counting import COUNT_SCHEMA, count_items, pivot_counts
from tallyboard.operators.sketch import Sketch
from tallyboard.plans.exact import exact_counts
from tallyboard.plans.inputs import (
    CONSUMERS,
    batch_counter,
    events_consumed_by,
    read_ledgers,
    sketch_counter,
)
from tallyboard.session import unique_work_dir
from tallyboard.sources.batch_files import stored_totals
from tallyboard.sources.folders import read_batch_files, read_state_file
from tallyboard.sources.ledgers import fully_consumed_paths
from tallyboard.sources.parts import PartTable
from tallyboard.sources.queue import valid_events
from tallyboard.sources.sketch_files import load_state
from tallyboard.sources.tables import read_table


def import_batch_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the JSON batch outputs into a table of counts per run and event ID."""
    batch_files = read_table(spark, folder, "batch_files")
    return load_batch_counts(
        batch_files, output or unique_work_dir(spark, "run-counts")
    )


def export_batch_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the topic's count deltas as JSON batch files and return the directory's totals."""
    output_dir = output or unique_work_dir(spark, "batch-files")
    runs = PartTable(spark, f"{output_dir}/_runs", COUNT_SCHEMA)
    counts = pivot_counts(now=exact_counts(spark, folder), before=runs.read_all())
    runs.append(
        counts.withColumn("cnt", F.col("now") - F.col("before")).filter("cnt != 0")
    )
    export_runs(runs, output_dir)
    return stored_totals(read_batch_files(spark, output_dir))


def counters_to_json_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run both counters, export their state as JSON and text, and read back totals and estimates."""
    output_dir = output or unique_work_dir(spark, "counters")
    queue = read_table(spark, folder, "queue_files")
    counters = batch_counter(spark, folder, output_dir), sketch_counter(
        spark, folder, output_dir
    )
    for counter in counters:
        counter.run(queue)
    mirror = JsonMirror(spark, f"{output_dir}/json")
    mirror.update(*counters)
    exported_totals = stored_totals(read_batch_files(spark, mirror.batch_files))
    totals = pivot_counts(
        cnt=exported_totals, queued=count_items(valid_events(queue))
    ).drop("queued")
    sketch = load_state(read_state_file(spark, mirror.sketch_state)) or Sketch.empty(
        spark
    )
    return sketch.estimate(totals)


def batch_file_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the stored batch outputs and quarantine malformed files and entries."""
    batch_files = read_table(spark, folder, "batch_files")
    return validate_batch_files(
        batch_files, output or unique_work_dir(spark, "quarantine")
    )


def compact_batch_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compact small batch outputs into one per day, preserving all totals."""
    daily_outputs = DailyOutputs(
        spark, output or unique_work_dir(spark, "daily-outputs")
    )
    daily_outputs.compact(read_table(spark, folder, "batch_files"))
    return daily_outputs.daily_counts()


def compact_queue_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the queue and its archive into an event table and aggregate it by arrival day."""
    queue = read_table(spark, folder, "queue_files")
    events = load_events(queue, output or unique_work_dir(spark, "events"))
    return events.groupBy("arrival_day").agg(
        F.count("*").alias("events"), F.count_distinct("event_id").alias("distinct_ids")
    )


def totals_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load running totals from the batch files, run the exact counter and upsert its output."""
    output_dir = output or unique_work_dir(spark, "totals")
    totals = RunningTotals(spark, f"{output_dir}/totals")
    counter = batch_counter(spark, folder, output_dir)
    totals.load(stored_totals(read_table(spark, folder, "batch_files")))
    counter.run(read_table(spark, folder, "queue_files"))
    totals.catch_up(counter.outputs)
    return totals.read()


def registry_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the event IDs from consumed queue files into the candidate registry."""
    registry = EventIdRegistry(spark, output or unique_work_dir(spark, "registry"))
    registry.register(read_table(spark, folder, "item_registry"))
    registry.discover(events_consumed_by(spark, folder, *CONSUMERS))
    return registry.read()


def archive_consumed_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive files consumed by both counters and register their event IDs as candidates."""
    output_dir = output or unique_work_dir(spark, "archive")
    archive = QueueArchive(
        spark, f"{output_dir}/files", EventIdRegistry(spark, f"{output_dir}/candidates")
    )
    consumed_paths = fully_consumed_paths(read_ledgers(spark, folder))
    return archive.move(read_table(spark, folder, "queue_files"), consumed_paths)


def rebuild_from_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild both counters from all retained files and return each ID's count and estimate.

    Unlike other queries, this never resumes from existing state: ``output`` must be unused.
    """
    output_dir = output or unique_work_dir(spark, "counters")
    queue = read_table(spark, folder, "queue_files")
    exact_counter, approx_counter = rebuild_counters(
        queue, f"{output_dir}/batch", f"{output_dir}/sketch"
    )
    return (approx_counter.sketch() or Sketch.empty(spark)).estimate(
        exact_counter.totals()
    )


def repair_sketch_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill a restored sketch's lost updates and return its cells with the added counts."""
    counter = sketch_counter(spark, folder, output, state="restored_sketch_state")
    added_counts = counter.repair(read_table(spark, folder, "queue_files"))
    cell_deltas = Sketch.of_counts(added_counts).cells.withColumnRenamed("cnt", "added")
    cells = (counter.sketch() or Sketch.empty(spark)).cells
    return cells.join(cell_deltas, ["depth_row", "bucket"], "left").fillna({"added": 0})


def stored_counts_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return items whose stored batch total is below the count implied by the ledger."""
    logged_events = events_consumed_by(spark, folder, "batch").withColumn(
        "cnt", F.lit(1)
    )
    return find_missing_counts(
        logged_events, stored_totals(read_table(spark, folder, "batch_files"))
    )


def stored_sketch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the saved sketch for an undercount of each item in the sketch counter's ledger."""
    sketch = load_state(read_table(spark, folder, "sketch_state")) or Sketch.empty(
        spark
    )
    return find_missing_updates(
        count_items(events_consumed_by(spark, folder, "sketch")), sketch
    )

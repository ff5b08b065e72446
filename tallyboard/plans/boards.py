"""Batch and sketch counter runs, and leaderboard queries over their persisted output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.periods import DAY
from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.diagnosis import diagnose_approximate, diagnose_exact
from tallyboard.jobs.service import (
    MODES,
    BoardService,
    rank_candidates,
    rank_with_recent,
    refresh_and_rank,
)
from tallyboard.operators.counting import count_items
from tallyboard.operators.frames import union_all
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.sketch import Sketch
from tallyboard.operators.timeline import running_top_k
from tallyboard.plans.inputs import batch_counter, read_ledgers, sketch_counter
from tallyboard.plans.queue import candidate_ids, publish_events
from tallyboard.session import unique_work_dir
from tallyboard.sources.batch_files import stored_totals, filter_timestamped_files
from tallyboard.sources.folders import Queue, read_queue
from tallyboard.sources.ledgers import distinct_logged_paths, unconsumed_events
from tallyboard.sources.sketch_files import load_state
from tallyboard.sources.tables import read_table


def batch_count_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count events in unconsumed queue files and return the output persisted by this run."""
    counter = batch_counter(spark, folder, output)
    run = counter.run(read_table(spark, folder, "queue_files"))
    return counter.outputs.read(run.number)


def sketch_update_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the saved sketch with unconsumed queue files and return its cells."""
    counter = sketch_counter(spark, folder, output)
    counter.run(read_table(spark, folder, "queue_files"))
    return (counter.sketch() or Sketch.empty(spark)).cells


def exact_board(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top K from stored batch outputs. No run is triggered to count newer events."""
    return top_k(stored_totals(read_table(spark, folder, "batch_files")), k)


def queue_to_exact_board(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Run the batch counter and return the top K across existing and new batch outputs."""
    counter = batch_counter(spark, folder, output)
    counter.run(read_table(spark, folder, "queue_files"))
    return top_k(counter.totals(), k)


def approximate_board(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Run the sketch counter and return the top K queued IDs by estimated count."""
    queue = Queue(read_table(spark, folder, "queue_files"))
    return refresh_and_rank(sketch_counter(spark, folder, output), queue, k)


def stored_sketch_board(
    spark: SparkSession, folder: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the approximate top K from the saved sketch without consuming new files."""
    sketch = load_state(read_table(spark, folder, "sketch_state"))
    return rank_candidates(sketch, candidate_ids(spark, folder), k)


def combined_board(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top K by stored totals plus estimates for files awaiting the next batch run."""
    totals_df = stored_totals(read_table(spark, folder, "batch_files"))
    logged_paths_df = distinct_logged_paths(read_table(spark, folder, "batch_ledger"))
    pending_df = unconsumed_events(
        read_table(spark, folder, "queue_files"), logged_paths_df
    )
    return rank_with_recent(totals_df, count_items(pending_df), k)


def board_history(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the cumulative exact leaderboard as of the end of each day with a batch run."""
    files_df = filter_timestamped_files(read_table(spark, folder, "batch_files"))
    day_start = DAY.start_of(F.col("run_ts")).alias(DAY.column)
    return running_top_k(stored_totals(files_df, per=[day_start]), DAY, k)


def board_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each mode's stored inputs yield a complete leaderboard, and if not, why."""
    queue, state = (
        read_table(spark, folder, name) for name in ("queue_files", "sketch_state")
    )
    logged_paths_df = distinct_logged_paths(*read_ledgers(spark, folder).values())
    exact_status_df = diagnose_exact(read_table(spark, folder, "batch_files"))
    return union_all(
        exact_status_df, diagnose_approximate(queue, logged_paths_df, state)
    )


def serve_board_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a leaderboard for each request, using the requested mode and K."""
    service = BoardService(
        lambda: Queue(read_table(spark, folder, "queue_files")),
        batch_counter(spark, folder, output),
        sketch_counter(spark, folder, output),
    )
    return service.serve(read_table(spark, folder, "board_requests"))


def publish_to_both_boards(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Publish requests, run both counters from a cold start and return both leaderboards."""
    base_dir = output or unique_work_dir(spark, "service")
    service = BoardService(
        lambda: read_queue(spark, f"{base_dir}/queue", bulk=True),
        BatchCounter(spark, f"{base_dir}/batch"),
        SketchCounter(spark, f"{base_dir}/sketch"),
    )
    publish_events(spark, folder, f"{base_dir}/queue")
    service.batch_counter.run(service.read_queue())
    return union_all(*[service.top(mode, k) for mode in MODES])

"""Incremental streaming jobs. Each call resumes from the last run with the same ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.frames import union_all
from tallyboard.operators.ranking import DEFAULT_K
from tallyboard.plans.inputs import read_ledgers
from tallyboard.session import unique_work_dir
from tallyboard.sources.tables import read_table, stream_table
from tallyboard.streaming.boards import BoardChangeFeed, HourlyBoards, LiveExactBoard
from tallyboard.streaming.counts import MessageCounter, StreamCounter
from tallyboard.streaming.ingest import QueueIngest
from tallyboard.streaming.service import LiveService
from tallyboard.streaming.sketches import (
    LiveApproximateBoard,
    StreamEstimator,
    StreamMerger,
    StreamSketcher,
)


def stream_queue_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route incoming queue files to the event table or quarantine and return the union of both."""
    ingest = QueueIngest(spark, output or unique_work_dir(spark, "ingest"))
    ingest.catch_up(stream_table(spark, folder, "queue_files"))
    files_df = union_all(ingest.events(), ingest.quarantine())
    return files_df.select(
        "file_path", F.col("reason").isNull().alias("accepted"), "event_id"
    )


def stream_queue_to_boards(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Resume from stored counts, sketch and ledgers and update both leaderboards from the queue."""
    service = LiveService(spark, output or unique_work_dir(spark, "live-service"), k)
    state_dfs = [
        read_table(spark, folder, name) for name in ("batch_files", "sketch_state")
    ]
    service.take_over(*state_dfs, read_ledgers(spark, folder))
    service.catch_up(stream_table(spark, folder, "queue_files"))
    return service.read()


def stream_exact_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count events per item by summing the persisted outputs of all micro-batches."""
    counter = StreamCounter(spark, output or unique_work_dir(spark, "stream-counts"))
    counter.catch_up(stream_table(spark, folder, "topic_events"))
    return counter.totals()


def stream_deduplicated_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count events per item, deduplicating redelivered messages."""
    counter = MessageCounter(spark, output or unique_work_dir(spark, "message-counts"))
    counter.catch_up(stream_table(spark, folder, "topic_events"))
    return counter.totals()


def stream_exact_top_k(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Return the exact top K over all events received so far."""
    leaderboard = LiveExactBoard(
        spark, output or unique_work_dir(spark, "exact-board"), k
    )
    leaderboard.catch_up(stream_table(spark, folder, "topic_events"))
    return leaderboard.read()


def stream_hourly_top_k(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Return the top K per event-time hour, quarantining events past a one-hour grace period."""
    hourly_boards = HourlyBoards(
        spark, output or unique_work_dir(spark, "hourly-boards"), k
    )
    hourly_boards.catch_up(stream_table(spark, folder, "topic_events"))
    return hourly_boards.read()


def stream_board_changes(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Return the all-time leaderboard's change feed, evaluated after each ingestion-time hour."""
    feed = BoardChangeFeed(spark, output or unique_work_dir(spark, "board-changes"), k)
    feed.catch_up(stream_table(spark, folder, "topic_events"))
    return feed.changes()


def stream_sketch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume from the saved sketch, update it with topic events and return its cells."""
    state = read_table(spark, folder, "sketch_state")
    sketcher = StreamSketcher(
        spark, output or unique_work_dir(spark, "sketch"), earlier_state=state
    )
    sketcher.catch_up(stream_table(spark, folder, "topic_events"))
    return sketcher.sketch().cells


def stream_approx_top_k(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, output: str | None = None
) -> DataFrame:
    """Return the approximate top K of the IDs seen so far, ranked by sketch estimate."""
    leaderboard = LiveApproximateBoard(
        spark, output or unique_work_dir(spark, "approximate-board"), k
    )
    leaderboard.catch_up(stream_table(spark, folder, "topic_events"))
    return leaderboard.board()


def stream_weighted_estimates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate each item's total from a stream of weighted increments and corrections."""
    estimator = StreamEstimator(spark, output or unique_work_dir(spark, "estimates"))
    estimator.catch_up(stream_table(spark, folder, "count_updates"))
    return estimator.estimates()


def stream_sketch_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge incoming shard files into a single sketch and return its cells."""
    merger = StreamMerger(spark, output or unique_work_dir(spark, "merged-sketch"))
    merger.catch_up(stream_table(spark, folder, "shard_sketches"))
    return merger.sketch().cells


def stream_two_consumers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each item's count and estimate from two topic consumers with separate checkpoints.

    The exact consumer runs first, while the sketch consumer is stopped; the latter then catches up.
    """
    base_dir = output or unique_work_dir(spark, "consumers")
    counter = StreamCounter(spark, f"{base_dir}/exact")
    sketcher = StreamSketcher(spark, f"{base_dir}/sketch")
    for consumer in (counter, sketcher):
        consumer.catch_up(stream_table(spark, folder, "topic_events"))
    return sketcher.sketch().estimate(counter.totals())

"""Input table helpers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.session import unique_work_dir
from tallyboard.sources.ledgers import consumed_events, distinct_logged_paths
from tallyboard.sources.tables import read_table

CONSUMERS = ("batch", "sketch")


def read_ledgers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the ledger DataFrames, keyed by consumer name."""
    return {
        consumer: read_table(spark, folder, f"{consumer}_ledger")
        for consumer in CONSUMERS
    }


def events_consumed_by(spark: SparkSession, folder: str, *consumers: str) -> DataFrame:
    """Return the valid queue events recorded in any of the given consumers' ledgers."""
    ledgers = [
        read_table(spark, folder, f"{consumer}_ledger") for consumer in consumers
    ]
    return consumed_events(
        read_table(spark, folder, "queue_files"), distinct_logged_paths(*ledgers)
    )


def batch_counter(
    spark: SparkSession, folder: str, output: str | None = None
) -> BatchCounter:
    """Create a batch counter that resumes from the ledger and batch files in ``folder``."""
    return BatchCounter(
        spark,
        f"{output or unique_work_dir(spark, 'counters')}/batch",
        earlier_ledger=read_table(spark, folder, "batch_ledger"),
        earlier_outputs=read_table(spark, folder, "batch_files"),
    )


def sketch_counter(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    state: str = "sketch_state",
) -> SketchCounter:
    """Create a sketch counter that resumes from the ledger and ``state`` table in ``folder``."""
    return SketchCounter(
        spark,
        f"{output or unique_work_dir(spark, 'counters')}/sketch",
        earlier_ledger=read_table(spark, folder, "sketch_ledger"),
        earlier_state=read_table(spark, folder, state),
    )

"""Exact counts and leaderboards for topic events and weighted increments."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.periods import DAY, HOUR
from tallyboard.operators.counting import (
    count_items,
    count_messages,
    count_per_period,
    sum_weights,
    with_default_type,
)
from tallyboard.operators.ranking import DEFAULT_K, rank_all, top_k
from tallyboard.operators.summaries import two_pass_top_k
from tallyboard.operators.timeline import trailing_top_k, with_previous_rank
from tallyboard.sources.tables import read_table


def exact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per item, including redeliveries."""
    return count_items(read_table(spark, folder, "topic_events"))


def deduplicated_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and deduplicated counts per item to show overcounting from redeliveries."""
    return count_messages(read_table(spark, folder, "topic_events"))


def exact_top_k(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the K most frequent items."""
    return top_k(exact_counts(spark, folder), k)


def shortlisted_top_k(
    spark: SparkSession, folder: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compute ``exact_top_k`` in two passes to avoid shuffling a long tail of rare IDs."""
    return two_pass_top_k(read_table(spark, folder, "topic_events"), k)


def full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all items by exact count, with no top-K limit."""
    return rank_all(exact_counts(spark, folder))


def weighted_top_k(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top K items by total weight, including corrections."""
    totals_df = sum_weights(read_table(spark, folder, "count_updates"))
    return top_k(totals_df, k).withColumnRenamed("cnt", "total")


def top_k_per_event_type(
    spark: SparkSession, folder: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top K items per event type, such as views or clicks."""
    events_df = with_default_type(read_table(spark, folder, "topic_events"))
    return top_k(count_items(events_df, per=["event_type"]), k, per=["event_type"])


def top_k_per_hour(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the top K per event-time hour. Late events count toward the hour they occurred."""
    counts_df = count_per_period(read_table(spark, folder, "topic_events"), HOUR)
    return top_k(counts_df, k, per=[HOUR.column])


def top_k_trailing_week(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, days: int = 7
) -> DataFrame:
    """Return the top K over the trailing ``days`` calendar days for each day with events."""
    counts_df = count_per_period(read_table(spark, folder, "topic_events"), DAY)
    return trailing_top_k(counts_df, DAY, days, k)


def rank_movers(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Return the daily top K with each item's day-over-day rank change."""
    counts_df = count_per_period(read_table(spark, folder, "topic_events"), DAY)
    return with_previous_rank(counts_df, DAY, k)

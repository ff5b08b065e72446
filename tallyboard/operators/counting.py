"""Exact counts per item.

``event_id`` identifies the counted item, not the event. Ids are matched exactly, and rows with a
null id are skipped. These are all plain aggregations, so hot keys are partially aggregated before
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.periods import Period
from tallyboard.operators.frames import union_all

COUNT_SCHEMA = "event_id string, cnt bigint"

# Defaults applied when a producer omits the event type or weight.
DEFAULT_EVENT_TYPE = "view"
DEFAULT_WEIGHT = 1


def with_default_type(events: DataFrame) -> DataFrame:
    """Fill null event types with the default."""
    return events.fillna({"event_type": DEFAULT_EVENT_TYPE})


def with_period(events: DataFrame, period: Period) -> DataFrame:
    """Add the period start for ``event_ts`` and drop events without a timestamp."""
    period_df = events.withColumn(period.column, period.start_of(F.col("event_ts")))
    return period_df.filter(
        F.col("event_ts").isNotNull() & F.col(period.column).isNotNull()
    )


def count_items(
    events: DataFrame, per: Sequence[str] = (), item: str = "event_id"
) -> DataFrame:
    """Count rows per value of ``item``, which is returned as a string in ``event_id``."""
    groups = events.filter(F.col(item).isNotNull()).groupBy(
        *per, F.col(item).alias("event_id")
    )
    counts = groups.agg(F.count("*").alias("cnt"))
    return counts.withColumn("event_id", F.col("event_id").cast("string"))


def count_per_period(events: DataFrame, period: Period) -> DataFrame:
    """Count each id per hour or day of event time."""
    return count_items(with_period(events, period), per=[period.column])


def sum_counts(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts into one ``cnt`` per id."""
    return counts.groupBy(*per, "event_id").agg(F.sum("cnt").alias("cnt"))


def get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return each id's latest ``cnt``, assuming totals are monotonically non-decreasing."""
    return totals.groupBy("event_id").agg(F.max("cnt").alias("cnt"))


def pivot_counts(**counts: DataFrame) -> DataFrame:
    """Return one row per id, with a column per named input holding its total, or 0 if absent.

    The inputs are unioned and aggregated once, which saves a shuffle over summing and joining.
    """
    aliased_dfs = [
        df.select("event_id", F.col("cnt").alias(name)) for name, df in counts.items()
    ]
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    return union_all(*aliased_dfs).groupBy("event_id").agg(*totals)


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``event_id`` values."""
    return df.filter(F.col("event_id").isNotNull()).select("event_id").distinct()


def sum_weights(updates: DataFrame) -> DataFrame:
    """Sum each id's weighted increments as ``cnt``, including zero and negative weights."""
    weight = F.coalesce("weight", F.lit(DEFAULT_WEIGHT)).cast("bigint")
    return sum_counts(
        updates.filter(F.col("event_id").isNotNull()).withColumn("cnt", weight)
    )


def count_messages(events: DataFrame) -> DataFrame:
    """Count each id's total ``deliveries`` and its deduplicated messages (``cnt``).

    Rows are deduplicated on ``message_id`` and ``event_id``. Rows with a null ``message_id``
    cannot be deduplicated, so each counts as a separate message.
    """
    message_count = F.when(F.col("message_id").isNull(), F.col("cnt")).otherwise(1)
    return (
        count_items(events, per=["message_id"])
        .groupBy("event_id")
        .agg(F.sum("cnt").alias("deliveries"), F.sum(message_count).alias("cnt"))
    )

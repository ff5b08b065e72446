"""Sketches of the topic's events, and the leaderboards and estimates derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.periods import DAY
from tallyboard.operators.counting import (
    count_items,
    count_per_period,
    distinct_ids,
    sum_weights,
    with_default_type,
)
from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, top_k
from tallyboard.operators.sketch import (
    DEFAULT_SHAPE,
    Sketch,
    SketchShape,
    explode_buckets,
    estimate_counts,
    with_bucket_array,
)
from tallyboard.operators.summaries import distinct_ids_over_time, frequent_items
from tallyboard.operators.timeline import trailing_sketch_top_k
from tallyboard.plans.exact import exact_counts
from tallyboard.session import unique_work_dir
from tallyboard.sources.sketch_store import save_sketch
from tallyboard.sources.tables import read_table


def sketch_buckets(
    spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Return the bucket of every registered id in each sketch row."""
    return explode_buckets(
        distinct_ids(read_table(spark, folder, "item_registry")), shape
    )


def sketch_build(
    spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Build a sketch of the whole topic and return its non-zero cells."""
    return Sketch.of_counts(exact_counts(spark, folder), shape).cells


def sketch_build_weighted(
    spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Build a sketch of weighted updates, including corrections, and return its non-zero cells."""
    return Sketch.of_counts(
        sum_weights(read_table(spark, folder, "count_updates")), shape
    ).cells


def approx_top_k(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_K,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Return the topic's top K items by estimated count."""
    return top_k(
        estimate_counts(exact_counts(spark, folder), shape).drop("cnt"),
        k,
        by="estimate",
    )


def approx_top_k_any_key(
    spark: SparkSession,
    folder: str,
    table: str = "lineitem",
    column: str = "l_partkey",
    k: int = DEFAULT_K,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Return the top K values of any column by estimated count, with their exact counts."""
    counts = count_items(read_table(spark, folder, table), item=column)
    leaderboard = top_k(estimate_counts(counts, shape), k, by="estimate")
    return leaderboard.select("rank", "event_id", "estimate", "cnt")


def approx_top_k_per_event_type(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_K,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Estimate the top K per event type, using a separate sketch for each type."""
    per = ["event_type"]
    counts = count_items(
        with_default_type(read_table(spark, folder, "topic_events")), per
    )
    return top_k(
        estimate_counts(counts, shape, per).drop("cnt"), k, by="estimate", per=per
    )


def approx_top_k_trailing_week(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_K,
    days: int = 7,
    shape: SketchShape = DEFAULT_SHAPE,
    output: str | None = None,
) -> DataFrame:
    """Save daily sketches and merge them to estimate the top K for each day's trailing week."""
    counts = materialize(
        count_per_period(read_table(spark, folder, "topic_events"), DAY)
    )
    buckets = Lookup(with_bucket_array(distinct_ids(counts), shape))
    hashed_counts = counts.join(buckets.hinted(), "event_id")
    if not buckets.is_small:
        # The sketches and leaderboards both read this join; materialize it to shuffle only once.
        hashed_counts = materialize(hashed_counts)
    daily_sketches = Sketch.of_counts(hashed_counts, shape, per=[DAY.column])
    saved_sketches = save_sketch(
        daily_sketches, output or unique_work_dir(spark, "daily-sketches")
    )
    return trailing_sketch_top_k(
        saved_sketches, hashed_counts.drop("cnt"), DAY, days, k, counts
    )


def sized_sketch_estimates(
    spark: SparkSession,
    folder: str,
    error: float = 0.0001,
    confidence: float = 0.99,
    output: str | None = None,
) -> DataFrame:
    """Save a sketch sized for the target error and confidence, and estimate each item's count."""
    shape = SketchShape.for_error(error, confidence)
    counts = materialize(exact_counts(spark, folder))
    sketch = save_sketch(
        Sketch.of_counts(counts, shape), output or unique_work_dir(spark, "sketch")
    )
    return sketch.estimate(counts.drop("cnt"))


def one_pass_top_k(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, error: float = 0.001
) -> DataFrame:
    """Estimate the top K from fixed-size summaries, for when there are too many ids to list."""
    return frequent_items(read_table(spark, folder, "topic_events"), k, error)


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct item counts."""
    daily_counts = distinct_ids_over_time(
        read_table(spark, folder, "topic_events"), DAY
    )
    return daily_counts.withColumnRenamed("ids", "day_ids")

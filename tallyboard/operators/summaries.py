"""Compact summaries of high-cardinality ids: frequent items, distinct counts and skew."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.functions.periods import Period
from tallyboard.operators.counting import (
    COUNT_SCHEMA,
    sum_counts,
    count_items,
    with_period,
)
from tallyboard.operators.frames import materialize, repartition_by_hash
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import DEFAULT_K, range_partition_and_sort, top_k

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
RANKS_PER_CHUNK = 10_000


def frequent_items(
    events: DataFrame, k: int = DEFAULT_K, error: float = 0.001
) -> DataFrame:
    """Estimate the top ``k`` in one pass, undercounting by at most ``error`` * total events."""
    lower_bounds = _frequency_summary(events, k, error).filter(
        F.col("event_id").isNotNull()
    )
    return top_k(lower_bounds, k).withColumnRenamed("cnt", "estimate")


def two_pass_top_k(
    events: DataFrame, k: int = DEFAULT_K, error: float = 0.001
) -> DataFrame:
    """Compute the exact top ``k`` in two passes, without shuffling the long tail of rare ids.

    The first pass finds lower and upper bounds on each id's count, and the second counts only the
    top ``k`` candidates. If the distribution is too uniform to prune, all ids are counted.
    """
    summary = materialize(_frequency_summary(events, k, error))
    is_error_bound = F.col("event_id").isNull()
    max_error = summary.filter(is_error_bound).agg(F.sum("cnt")).first()[0] or 0
    kth_row = (
        top_k(summary.filter(~is_error_bound), k).filter(F.col("rank") == k).first()
    )
    if kth_row is not None and kth_row["cnt"] > max_error:
        candidates = summary.filter(
            ~is_error_bound & (F.col("cnt") + max_error >= kth_row["cnt"])
        )
        events = Lookup(candidates.select("event_id")).narrow(events, "event_id")
    return top_k(count_items(events), k)


def distinct_ids_over_time(events: DataFrame, period: Period) -> DataFrame:
    """Count ``events`` and estimate distinct ``ids`` and cumulative ``ids_so_far`` per period.

    Only per-period HyperLogLog sketches are shuffled, never ids. The running union is computed
    within each range partition, then merged with the union of all earlier partitions.
    """
    period_events = with_period(events.filter(F.col("event_id").isNotNull()), period)
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketch = F.hll_sketch_agg(F.xxhash64("event_id"), HLL_PRECISION)
    periods = period_events.groupBy(period.column).agg(
        F.count("*").alias("events"), sketch.alias("own")
    )
    partitioned = range_partition_and_sort(periods, period.column)

    partition_order = Window.orderBy("_slice")
    preceding_unions = (
        partitioned.groupBy("_slice")
        .agg(F.hll_union_agg("own").alias("own"))
        .withColumn("running", F.hll_union_agg("own").over(partition_order))
        .select("_slice", F.lag("running").over(partition_order).alias("earlier"))
    )
    local_union = F.hll_union_agg("own").over(
        Window.partitionBy("_slice").orderBy(period.column)
    )
    cumulative_union = F.coalesce(F.hll_union("running", "earlier"), "running")
    return (
        partitioned.withColumn("running", local_union)
        .join(Lookup(preceding_unions).hinted(), "_slice")
        .select(
            period.column,
            "events",
            F.hll_sketch_estimate("own").alias("ids"),
            F.hll_sketch_estimate(cumulative_union).alias("ids_so_far"),
        )
    )


def fit_power_law(counts: DataFrame) -> DataFrame:
    """Fit ln(count) = intercept - exponent * ln(rank) by least squares, one point per id.

    The fit is null with fewer than two ids. ``r_squared`` is also null if all counts are equal.
    """
    x, y = F.log("rank"), F.log("cnt")
    moments = _ranked_counts(counts).agg(
        F.count("*").alias("distinct_ids"),
        (F.min("cnt") == F.max("cnt")).alias("is_flat"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("covariance"),
    )
    can_fit = F.col("distinct_ids") > 1
    is_flat = F.col("is_flat")
    covariance = F.col("covariance")
    exponent = F.when(
        can_fit, F.when(is_flat, 0.0).otherwise(F.try_divide(-covariance, "var_x"))
    )
    r_squared = F.try_divide(covariance * covariance, F.col("var_x") * F.col("var_y"))
    return moments.select(
        "distinct_ids",
        exponent.alias("exponent"),
        (F.col("mean_y") + exponent * F.col("mean_x")).alias("intercept"),
        F.when(~is_flat, r_squared).alias("r_squared"),
    )


def _frequency_summary(events: DataFrame, k: int, error: float) -> DataFrame:
    """Return lower bounds on frequent ids' counts, plus a null-id row with the maximum error.

    Each partition builds a fixed-size Misra-Gries summary, and only those counters are shuffled
    and summed (Agarwal et al., "Mergeable Summaries", 2012). Counters that reach zero are retained,
    so ``k`` ids are returned even for uniform counts, where ``approx_top_k`` finds none.
    """
    if not 0 < error < 1:
        raise ValueError("The error must lie strictly between 0 and 1.")
    capacity = max(k, math.ceil(1 / error))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("event_id", pa.string()), ("cnt", pa.int64())])
        summary, max_error = schema.empty_table(), 0
        for batch in batches:
            counts = pa.table(batch.column(0).value_counts().flatten(), schema=schema)
            groups = pa.concat_tables([summary, counts]).group_by(
                "event_id", use_threads=False
            )
            sums = groups.aggregate([("cnt", "sum")]).sort_by(
                [("cnt_sum", "descending")]
            )
            decrement = sums["cnt_sum"][capacity].as_py() if len(sums) > capacity else 0
            counters = sums[:capacity]
            max_error = max_error + decrement
            summary = pa.table(
                [counters["event_id"], pc.subtract(counters["cnt_sum"], decrement)],
                schema=schema,
            )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [max_error]], schema=schema)

    ids = events.filter(F.col("event_id").isNotNull()).select("event_id")
    return sum_counts(ids.mapInArrow(summarize_partition, COUNT_SCHEMA))


def _ranked_counts(counts: DataFrame) -> DataFrame:
    """Return the count at each rank without sorting the ids.

    N events have fewer than sqrt(2 * N) distinct counts, so their histogram is small enough for an
    unpartitioned window. Runs of equal counts are then split into chunks and exploded in parallel.
    """
    histogram = counts.groupBy("cnt").agg(F.count("*").alias("ids"))
    runs = histogram.withColumn(
        "last", F.sum("ids").over(Window.orderBy(F.desc("cnt")))
    )
    chunk_starts = F.sequence(
        F.col("last") - F.col("ids") + 1, "last", F.lit(RANKS_PER_CHUNK)
    )
    chunks = repartition_by_hash(runs.withColumn("first", F.explode(chunk_starts)))
    ranks = F.sequence("first", F.least(F.col("first") + RANKS_PER_CHUNK - 1, "last"))
    return chunks.select("cnt", F.explode(ranks).alias("rank"))

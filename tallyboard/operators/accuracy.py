"""Measure a sketch's accuracy against exact counts and find the size needed to rank them well."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.hashing import MAX_WIDTH
from tallyboard.operators.frames import materialize, union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.ranking import top_k
from tallyboard.operators.sketch import (
    DEFAULT_SHAPE,
    Sketch,
    SketchShape,
    estimate_counts,
    with_bucket_array,
)

DEFAULT_COMPARISON_K = 100
WIDTHS_PER_PASS = 4


def accuracy_report(counts: DataFrame, shape: SketchShape = DEFAULT_SHAPE) -> DataFrame:
    """Return each id's estimate and ``over_count``, and whether that is within e * N / width."""
    estimates, total_events = _estimates_and_total(counts, shape)
    over_count = F.col("estimate") - F.col("cnt")
    within_bound = over_count <= math.e * total_events / shape.width
    return estimates.withColumns(
        {"over_count": over_count, "within_bound": within_bound}
    )


def heavy_hitters(
    counts: DataFrame,
    support_denominator: int = 500,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Return the ids whose estimated share of events is at least ``1 / support_denominator``.

    ``confirmed`` marks ids whose exact count also meets the threshold. The sketch never
    underestimates, so there are no false negatives.
    """
    estimates, total_events = _estimates_and_total(counts, shape)
    is_confirmed = F.col("cnt") * support_denominator >= total_events
    candidates = estimates.filter(
        F.col("estimate") * support_denominator >= total_events
    )
    return candidates.select(
        "event_id", "estimate", "cnt", is_confirmed.alias("confirmed")
    )


def compare_leaderboards(
    counts: DataFrame, k: int = DEFAULT_COMPARISON_K, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Return the ids in the exact or approximate top ``k``, with their rank in each or null."""
    estimates = estimate_counts(counts, shape)
    exact_top_k = top_k(estimates, k).withColumnRenamed("rank", "exact_rank")
    approx_top_k = top_k(estimates, k, by="estimate").withColumnRenamed(
        "rank", "approx_rank"
    )
    return exact_top_k.join(approx_top_k, ["event_id", "cnt", "estimate"], "full")


def sweep_sizes(
    counts: DataFrame,
    widths: Sequence[int],
    depths: Sequence[int],
    k: int = DEFAULT_COMPARISON_K,
) -> DataFrame:
    """Return error metrics and overlap with the exact top ``k`` for every width and depth.

    The ids are hashed once for all widths whose least common multiple is itself a valid width.
    """
    widths = sorted(set(widths))
    if len(widths) > 1 and math.lcm(*widths) > MAX_WIDTH:
        halves = widths[: len(widths) // 2], widths[len(widths) // 2 :]
        return union_all(*[sweep_sizes(counts, half, depths, k) for half in halves])
    base_shape = SketchShape(math.lcm(*widths), max(depths))
    hashed_counts = materialize(with_bucket_array(counts, base_shape))
    estimates = _estimates_per_size(hashed_counts, base_shape, widths, depths)
    error = F.col("estimate") - F.col("cnt")
    error_metrics = estimates.groupBy("width", "depth").agg(
        F.count_if(error == 0).alias("exact_ids"),
        F.max(error).alias("max_error"),
        F.avg(error).alias("mean_error"),
    )
    overlap = _top_k_overlap(estimates, _exact_top_k_lookup(hashed_counts, k), k)
    return error_metrics.join(overlap.drop("missed"), ["width", "depth"])


def search_width(
    counts: DataFrame,
    initial_shape: SketchShape = DEFAULT_SHAPE,
    max_doublings: int = 10,
    k: int = DEFAULT_COMPARISON_K,
) -> DataFrame:
    """Double the width until the estimated top ``k`` contains the exact top ``k``.

    Returns one row per width up to the first that ``converged``, with the number of exact top ids
    it ``missed``. The ids are hashed once, and each pass evaluates a batch of widths.
    """
    widths = [
        initial_shape.width << doublings for doublings in range(max_doublings + 1)
    ]
    widest_shape = SketchShape(widths[-1], initial_shape.depth, initial_shape.hashing)
    hashed_counts = materialize(with_bucket_array(counts, widest_shape))
    exact_top_k = _exact_top_k_lookup(hashed_counts, k)
    pass_results, last_width = [], widest_shape.width
    for offset in range(0, len(widths), WIDTHS_PER_PASS):
        pass_widths = widths[offset : offset + WIDTHS_PER_PASS]
        estimates = _estimates_per_size(
            hashed_counts, widest_shape, pass_widths, [initial_shape.depth]
        )
        # Empty input produces no overlap rows, so left join to report zero misses for each width.
        widths_df = counts.sparkSession.tvf.explode(F.lit(pass_widths)).toDF("width")
        overlap = widths_df.join(
            _top_k_overlap(estimates, exact_top_k, k), "width", "left"
        )
        pass_results.append(materialize(overlap.fillna({"missed": 0})))
        converged_row = (
            pass_results[-1].filter(F.col("missed") == 0).orderBy("width").first()
        )
        if converged_row is not None:
            last_width = converged_row["width"]
            break
    trials = union_all(*pass_results).filter(F.col("width") <= last_width)
    return trials.select("width", "missed", (F.col("missed") == 0).alias("converged"))


def _estimates_and_total(
    counts: DataFrame, shape: SketchShape
) -> tuple[DataFrame, Column]:
    hashed_counts = materialize(with_bucket_array(counts, shape))
    estimates = Sketch.of_counts(hashed_counts, shape).estimate(hashed_counts)
    return estimates, hashed_counts.agg(F.sum("cnt")).scalar()


def _estimates_per_size(
    hashed_counts: DataFrame,
    base_shape: SketchShape,
    widths: Sequence[int],
    depths: Sequence[int],
) -> DataFrame:
    """Estimate each id's count at every sketch size, reusing its buckets from ``base_shape``.

    For a width that divides the base width, the bucket is the base bucket modulo that width.
    A shallower sketch consists of the first rows of a deeper one.
    """
    if min(*widths, *depths) < 1:
        raise ValueError("Widths and depths must be at least 1.")
    base_buckets = F.col(base_shape.buckets_column)
    buckets = F.array(
        *[base_buckets[row] % F.col("width") for row in range(base_shape.depth)]
    )
    per_width_df = hashed_counts.withColumn(
        "width", F.explode(F.lit(sorted(set(widths))))
    )
    rebucketed_df = per_width_df.withColumn(base_shape.buckets_column, buckets)
    probed_df = Sketch.of_counts(rebucketed_df, base_shape, per=["width"]).probe(
        rebucketed_df
    )
    per_size_df = probed_df.withColumn("depth", F.explode(F.lit(sorted(set(depths)))))
    return per_size_df.withColumn(
        "estimate", F.array_min(F.slice("cells", 1, "depth"))
    ).drop("cells")


def _exact_top_k_lookup(counts: DataFrame, k: int) -> Lookup:
    return Lookup(top_k(counts.select("event_id", "cnt"), k))


def _top_k_overlap(estimates: DataFrame, exact_top_k: Lookup, k: int) -> DataFrame:
    """Count the exact top ``k`` ids found (``top_hits``) and ``missed`` at each sketch size.

    Both rankings have the same length, so each false positive corresponds to one missed id.
    The sketch never underestimates, so ids estimated below the smallest exact top ``k`` count
    are filtered out before sorting.
    """
    candidates = estimates.filter(
        F.col("estimate") >= exact_top_k.rows.agg(F.min("cnt")).scalar()
    )
    approx_top_k = top_k(candidates, k, by="estimate", per=["width", "depth"]).drop(
        "rank"
    )
    return (
        approx_top_k.join(exact_top_k.hinted(), "event_id", "left")
        .groupBy("width", "depth")
        .agg(
            F.count("rank").cast("int").alias("top_hits"),
            F.count_if(F.col("rank").isNull()).cast("int").alias("missed"),
        )
    )

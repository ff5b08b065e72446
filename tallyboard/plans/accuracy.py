"""Accuracy and sizing reports for sketches of the topic's events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.accuracy import (
    DEFAULT_COMPARISON_K,
    accuracy_report,
    compare_leaderboards,
    heavy_hitters,
    search_width,
    sweep_sizes,
)
from tallyboard.operators.sketch import DEFAULT_SHAPE, SketchShape
from tallyboard.operators.summaries import fit_power_law
from tallyboard.plans.exact import exact_counts


def sketch_accuracy_report(
    spark: SparkSession, folder: str, shape: SketchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Compare each item's estimate with its exact count and check the error bound."""
    return accuracy_report(exact_counts(spark, folder), shape)


def sketch_heavy_hitters(
    spark: SparkSession,
    folder: str,
    one_in: int = 500,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Find items estimated at 1/``one_in`` or more of all events and check their exact counts."""
    return heavy_hitters(exact_counts(spark, folder), one_in, shape)


def board_agreement(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_COMPARISON_K,
    shape: SketchShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Compare the exact and approximate leaderboards to show which items the sketch misranks."""
    return compare_leaderboards(exact_counts(spark, folder), k, shape)


def sketch_size_sweep(
    spark: SparkSession,
    folder: str,
    widths: Sequence[int] = (250, 1000, 4000, 16000),
    depths: Sequence[int] = (1, 3, 5, 7),
) -> DataFrame:
    """Measure estimation error over a grid of widths and depths to help size a sketch."""
    return sweep_sizes(exact_counts(spark, folder), widths, depths)


def sketch_width_search(
    spark: SparkSession, folder: str, k: int = DEFAULT_COMPARISON_K
) -> DataFrame:
    """Double the width until the estimated top K has the correct items, reporting each trial."""
    return search_width(exact_counts(spark, folder), k=k)


def popularity_skew_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law to the counts. The higher the skew, the smaller the sketch can be."""
    return fit_power_law(exact_counts(spark, folder))

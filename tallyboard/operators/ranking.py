"""Leaderboards: ids ranked by descending score, with ties broken by id in code point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup

DEFAULT_K = 5
# Up to this K, Spark limits each partition to its local top K before the shuffle.
MAX_PRESELECTED_K = 1000


def top_k(
    scores: DataFrame,
    k: int | None = DEFAULT_K,
    by: str = "cnt",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` ids, overall or per group, with a 1-based ``rank``.

    Tied ids get distinct ranks. A ``k`` below 1 returns no rows, and None returns the full
    ranking. No single task receives a whole group, regardless of group size or ``k``.
    """
    if k is None:
        return rank_all(scores, by, per)
    if k > MAX_PRESELECTED_K:
        ranked = rank_all(scores, by, per).filter(F.col("rank") <= k)
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    order = leaderboard_order(by)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    if per:
        ranked = scores.withColumn("rank", rank).filter(F.col("rank") <= k)
    else:
        ranked = scores.orderBy(*order).limit(max(k, 0)).withColumn("rank", rank)
    return _select_leaderboard_columns(ranked, scores.columns, per)


def rank_all(scores: DataFrame, by: str = "cnt", per: Sequence[str] = ()) -> DataFrame:
    """Assign a ``rank`` to every id, overall or per group.

    The ids are range-partitioned and sorted in parallel. A rank is the position within a partition
    plus the row count of earlier partitions, so the window runs only over partition sizes.
    """
    partitioned = range_partition_and_sort(scores, *per, *leaderboard_order(by))
    sizes = partitioned.groupBy(*per, "_slice").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*per).orderBy("_slice"))
    offsets = sizes.select(
        *per, "_slice", (last_rank - F.col("last_serial")).alias("_shift")
    )
    with_offsets = Lookup(offsets).join_hot_keys(partitioned, [*per, "_slice"])
    ranked = with_offsets.withColumn("rank", F.col("_serial") + F.col("_shift"))
    return _select_leaderboard_columns(ranked, scores.columns, per)


def leaderboard_order(by: str) -> list[Column]:
    """Return the leaderboard sort order: score descending, then id as the tiebreaker."""
    return [F.desc(by), F.asc("event_id")]


def range_partition_and_sort(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows, adding a partition id ``_slice`` and a ``_serial`` that is consecutive within it.

    Spark derives range boundaries by sampling, so the result is checkpointed to keep them stable.
    """
    positions = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(positions))


def _select_leaderboard_columns(
    ranked: DataFrame, columns: Sequence[str], per: Sequence[str]
) -> DataFrame:
    return ranked.select(*per, "rank", *[name for name in columns if name not in per])

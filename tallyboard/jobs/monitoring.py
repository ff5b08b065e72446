"""Read-only reports on the counters: backlog, next-run metrics and missing counts.

``ledgers`` maps each consumer name to a DataFrame of its ledger lines.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.file_names import is_event_file, archive_relative_path
from tallyboard.operators.counting import pivot_counts
from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.operators.sketch import Sketch
from tallyboard.sources.folders import Queue
from tallyboard.sources.ledgers import (
    parse_ledger_paths,
    build_consumer_flags,
    build_membership_flags,
)
from tallyboard.sources.queue import event_files, parse_events


def get_backlog(queue: DataFrame, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``consumer`` and unconsumed event file, without reading file contents."""
    flagged = (
        event_files(queue)
        .select("file_path")
        .join(build_consumer_flags(ledgers), "file_path", "left")
    )
    pending_consumers = F.array(
        *[F.when(_is_pending(consumer), consumer) for consumer in ledgers]
    )
    backlog = flagged.select(
        F.explode(pending_consumers).alias("consumer"), "file_path"
    )
    return backlog.filter(F.col("consumer").isNotNull())


def trace_logged_files(queue: DataFrame, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each logged ``file_name`` with ``in_<consumer>`` flags and ``found_in`` location."""
    paths = queue.select("file_path")
    archived = paths.select(
        archive_relative_path(F.col("file_path")).alias("file_path")
    ).dropna()
    logged = {
        consumer: parse_ledger_paths(ledger) for consumer, ledger in ledgers.items()
    }
    membership = build_membership_flags({**logged, "queue": paths, "archive": archived})
    flag_cols = [f"in_{consumer}" for consumer in ledgers]
    found_in = (
        F.when(F.col("in_queue"), "queue")
        .when(F.col("in_archive"), "archive")
        .otherwise("gone")
    )
    return membership.filter(F.array_contains(F.array(*flag_cols), True)).select(
        F.col("file_path").alias("file_name"), *flag_cols, found_in.alias("found_in")
    )


def compute_next_run_metrics(
    queue: DataFrame, ledgers: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize, per ``consumer``, what the next run would ignore, skip, count and reject.

    Only file paths are joined to the ledgers. A file is parsed at most once, and only if it is
    pending for at least one consumer.
    """
    is_event = is_event_file(F.col("file_path"))
    pending_flags = {consumer: is_event & _is_pending(consumer) for consumer in ledgers}
    flagged = materialize(
        queue.select("file_path").join(
            build_consumer_flags(ledgers), "file_path", "left"
        )
    )
    pending_files = Lookup(
        flagged.filter(F.array_contains(F.array(*pending_flags.values()), True))
    )
    event_ids = parse_events(Queue(queue).named(pending_files)).select(
        "file_path", "event_id"
    )
    counts_by_id = (
        flagged.join(event_ids, "file_path", "left")
        .groupBy("event_id")
        .agg(
            F.count_if(~is_event).alias("ignored"),
            F.count_if(is_event).alias("files"),
            *[
                F.count_if(flag).alias(f"unlogged_{name}")
                for name, flag in pending_flags.items()
            ],
        )
    )
    metrics = F.array(*[_consumer_metrics(consumer) for consumer in ledgers])
    summary = counts_by_id.agg(metrics.alias("metrics")).select(F.inline("metrics"))
    return summary.withColumn("has_work", F.col("new_events") > 0)


def find_missing_counts(
    logged_counts: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return IDs whose stored count is below their logged count, with the ``missing`` amount.

    A surplus is not reported, because counts are retained after consumed files are deleted.
    """
    pivoted = pivot_counts(logged_cnt=logged_counts, stored_cnt=stored_counts)
    compared = pivoted.withColumn("missing", F.col("logged_cnt") - F.col("stored_cnt"))
    return compared.filter("logged_cnt > 0 and missing > 0")


def find_missing_updates(logged_counts: DataFrame, sketch: Sketch) -> DataFrame:
    """Return each ID's logged count, sketch estimate and ``missing`` amount.

    A count-min sketch never underestimates, so any shortfall proves that updates were lost.
    """
    estimates = sketch.estimate(logged_counts.withColumnRenamed("cnt", "logged_cnt"))
    shortfall = F.col("logged_cnt") - F.col("estimate")
    return estimates.withColumn("missing", F.greatest(shortfall, F.lit(0)))


def _is_pending(consumer: str) -> Column:
    return ~F.col(f"in_{consumer}").eqNullSafe(True)


def _consumer_metrics(consumer: str) -> Column:
    def sum_or_zero(file_count: Column) -> Column:
        return F.coalesce(F.sum(file_count), F.lit(0))

    unlogged = F.col(f"unlogged_{consumer}")
    has_id = F.col("event_id").isNotNull()
    return F.struct(
        F.lit(consumer).alias("consumer"),
        sum_or_zero(F.col("ignored")).alias("ignored_files"),
        sum_or_zero(F.col("files") - unlogged).alias("logged_files"),
        sum_or_zero(F.when(has_id, unlogged)).alias("new_events"),
        sum_or_zero(F.when(~has_id, unlogged)).alias("rejected_files"),
        F.count_if(has_id & (unlogged > 0)).alias("distinct_ids"),
    )

"""Parse ledgers of consumed queue files, given as one ``line_text`` row per line."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.folders import Queue
from tallyboard.sources.queue import event_files, valid_events

# Whitespace trimmed from both ends of each ledger line.
TRIM_CHARACTERS = " \t\r\n"


def parse_ledger_paths(ledger: DataFrame) -> DataFrame:
    """Return the ``file_path`` on each non-blank line, keeping duplicates."""
    paths = ledger.select(
        F.btrim("line_text", F.lit(TRIM_CHARACTERS)).alias("file_path")
    )
    return paths.filter(F.col("file_path") != "")


def distinct_logged_paths(*ledgers: DataFrame) -> DataFrame:
    """Return the distinct ``file_path`` values found in any of the ledgers."""
    return parse_ledger_paths(union_all(*ledgers)).distinct()


def build_membership_flags(path_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``file_path`` in any set, with an ``in_<set>`` flag for each set.

    Uses a single aggregation regardless of the number of sets.
    """
    tagged_paths = [
        paths.withColumn("origin", F.lit(i))
        for i, paths in enumerate(path_sets.values())
    ]
    flags = [
        F.bool_or(F.col("origin") == i).alias(f"in_{key}")
        for i, key in enumerate(path_sets)
    ]
    return union_all(*tagged_paths).groupBy("file_path").agg(*flags)


def build_consumer_flags(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per logged ``file_path``, with an ``in_<consumer>`` flag for each ledger."""
    return build_membership_flags(
        {consumer: parse_ledger_paths(ledger) for consumer, ledger in ledgers.items()}
    )


def fully_consumed_paths(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the paths of the event files that every consumer has logged."""
    is_pending = F.array_contains(
        F.array(*[f"in_{consumer}" for consumer in ledgers]), False
    )
    return (
        event_files(build_consumer_flags(ledgers))
        .filter(~is_pending)
        .select("file_path")
    )


def consumed_events(queue: DataFrame, consumed_paths: DataFrame) -> DataFrame:
    """Return valid events from the queue files in ``consumed_paths``, which must be distinct.

    Most of the queue matches, so it is parsed before the join to avoid shuffling file contents.
    """
    return valid_events(queue).join(consumed_paths, "file_path")


def unconsumed_events(queue: DataFrame, consumed_paths: DataFrame) -> DataFrame:
    """Return valid events from unconsumed files, filtering by path before reading any contents."""
    pending_paths = (
        event_files(queue)
        .select("file_path")
        .join(consumed_paths, "file_path", "left_anti")
    )
    return valid_events(Queue(queue).named(Lookup(pending_paths)))

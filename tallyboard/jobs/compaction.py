"""Compact small batch files into one output per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.functions.periods import DAY
from tallyboard.operators.counting import COUNT_SCHEMA, sum_counts
from tallyboard.operators.frames import union_all
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.batch_files import (
    parse_entries,
    stored_totals,
    filter_timestamped_files,
)
from tallyboard.sources.parts import PartTable, get_latest_rows
from tallyboard.sources.screening import quarantine_invalid_rows


class DailyOutputs:
    """Stores daily counts in ``outputs`` and a manifest of their source files in ``replaced``.

    An output is written first and becomes visible only once its manifest is committed. An
    interruption in between leaves an orphaned output, and the next run compacts the same files again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        day_field = f"{DAY.column} bigint"
        self.outputs = PartTable(
            spark, f"{folder}/outputs", f"{day_field}, {COUNT_SCHEMA}", [DAY.column]
        )
        self.replaced = PartTable(
            spark, f"{folder}/replaced", f"{day_field}, file_name string"
        )

    def compact(self, batch_files_df: DataFrame) -> None:
        """Compact the files that have a run timestamp in their name and are not yet replaced.

        Only the affected day partitions are rewritten. Files with no valid entries are reported
        and left uncompacted.
        """
        entries_df = parse_entries(
            self._remaining(filter_timestamped_files(batch_files_df))
        )
        aggregated_df = quarantine_invalid_rows(
            _aggregate_by_id_and_file(entries_df), "batch files and entries"
        )
        if aggregated_df.isEmpty():
            return
        files_df = aggregated_df.filter(F.col("file_name").isNotNull())
        counts_df = aggregated_df.filter(F.col("event_id").isNotNull())
        if self.replaced.numbers():
            affected_days = Lookup(files_df.select(DAY.column).distinct())
            existing_counts_df = affected_days.join_hot_keys(
                self.daily_counts(), [DAY.column]
            )
            counts_df = sum_counts(
                union_all(counts_df, existing_counts_df), per=[DAY.column]
            )
        part_number = self.outputs.append(counts_df.hint("rebalance", DAY.column))
        self.replaced.commit(part_number, files_df)

    def daily_counts(self) -> DataFrame:
        """Return the compacted counts, with one ``cnt`` per day and id."""
        if len(self.replaced.numbers()) < 2:
            return self.outputs.read(self.replaced.last_number())
        return get_latest_rows(
            self.outputs.read_numbered(), self.replaced.read_numbered(), DAY.column
        )

    def totals(self, batch_files_df: DataFrame) -> DataFrame:
        """Return each id's total across the compacted outputs and uncompacted batch files."""
        uncompacted_df = stored_totals(self._remaining(batch_files_df))
        return sum_counts(union_all(self.daily_counts(), uncompacted_df))

    def _remaining(self, batch_files_df: DataFrame) -> DataFrame:
        return batch_files_df.join(self.replaced.read_all(), "file_name", "left_anti")


def _aggregate_by_id_and_file(entries_df: DataFrame) -> DataFrame:
    """Aggregate daily counts per id, and per file and ``reason``, parsing the input only once."""
    keys = [DAY.column, "reason"]
    grouping_sets = [[*keys, "event_id"], [*keys, "file_name"]]
    return (
        entries_df.withColumn(DAY.column, DAY.start_of(F.col("run_ts")))
        .groupingSets(grouping_sets, *keys, "event_id", "file_name")
        .agg(F.sum("cnt").alias("cnt"))
        .filter(F.col("reason").isNull() | F.col("file_name").isNotNull())
    )

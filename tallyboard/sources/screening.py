"""Split valid and rejected rows, and report the rejected rows, in a single pass.

Every parser in this package returns all input rows with a ``reason`` column: null for a
valid row, otherwise the rejection reason.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.session import unique_work_dir
from tallyboard.sources.parts import PartTable

log = logging.getLogger(__name__)

ACCEPTED, REJECTED = "accepted", "rejected"


@dataclass(frozen=True)
class ValidationResult:
    """The part number and the accepted and rejected row counts of a validated part."""

    number: int
    accepted: int
    rejected: int


class ValidatedTable(PartTable):
    """A table whose parts are partitioned by outcome, with rejects in ``outcome=rejected``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: Sequence[str] = (),
    ) -> None:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        status_fields = [
            StructField("reason", StringType()),
            StructField("outcome", StringType()),
        ]
        super().__init__(
            spark, path, StructType([*fields, *status_fields]), ["outcome", *split_by]
        )

    def take_in(
        self,
        parsed_df: DataFrame,
        label: str,
        part_number: int | None = None,
        weight: Column | int = 1,
    ) -> ValidationResult:
        """Write ``parsed_df`` as a new part and log a warning under ``label`` for any rejects.

        ``part_number`` defaults to the next number. No part is written for empty input. Each
        accepted row adds ``weight`` to the accepted count.
        """
        part_number = self.last_number() + 1 if part_number is None else part_number
        is_accepted = F.col("reason").isNull()
        observation = Observation()
        df = parsed_df.withColumn(
            "outcome", F.when(is_accepted, ACCEPTED).otherwise(REJECTED)
        )
        accepted_count = F.coalesce(F.sum(F.when(is_accepted, weight)), F.lit(0))
        observed_df = df.observe(
            observation,
            accepted_count.alias(ACCEPTED),
            F.count("reason").alias(REJECTED),
        )
        self._write(
            part_number, observed_df, is_wanted=lambda: any(observation.get.values())
        )
        result = ValidationResult(part_number, **observation.get)
        if result.rejected:
            _log_rejects(
                label, result.rejected, self._outcome_path(part_number, REJECTED)
            )
        return result

    def upsert(self, parsed_df: DataFrame, key: str, label: str) -> DataFrame:
        """Upsert the rows of each ``key`` whose data changed, and return the current accepted rows.

        This is idempotent: reloading the same rows writes nothing.
        """
        if self.numbers():
            parsed_df = materialize(
                parsed_df.to(self.read_all().drop("outcome").schema)
            )
            checksum = F.sum(
                F.xxhash64(F.to_json(F.struct(*parsed_df.columns))).cast("decimal(38)")
            )
            stored_df = self.read_current(key)
            new_checksums_df, old_checksums_df = (
                df.groupBy(key).agg(checksum) for df in (parsed_df, stored_df)
            )
            parsed_df = Lookup(
                new_checksums_df.subtract(old_checksums_df).select(key)
            ).join_hot_keys(parsed_df, [key])
        if key in self._split_by:
            # Rebalancing coalesces a small key into one file and splits a skewed key across tasks.
            parsed_df = parsed_df.hint("rebalance", key)
        self.take_in(parsed_df, label)
        return accepted(self.read_current(key))

    def has_accepted(self, part_number: int) -> bool:
        """Return whether a part contains any accepted rows."""
        return self._files.exists(self._outcome_path(part_number, ACCEPTED))

    def hand_over(self, part_number: int, target: PartTable) -> None:
        """Move a part's accepted rows to the same part of ``target`` with a single rename."""
        self._files.move(
            self._outcome_path(part_number, ACCEPTED), target.part_path(part_number)
        )

    def _outcome_path(self, part_number: int, outcome: str) -> str:
        return f"{self.part_path(part_number)}/outcome={outcome}"


def accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows of a validated table; the rejected partition is pruned."""
    return df.filter(F.col("outcome") == ACCEPTED).drop("outcome", "reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows of a validated table, each with its ``reason``."""
    return df.filter(F.col("outcome") == REJECTED).drop("outcome")


def quarantine_invalid_rows(parsed_df: DataFrame, label: str) -> DataFrame:
    """Quarantine invalid rows and return the valid ones, for data with no table of its own."""
    return (
        materialize_and_report_rejects(parsed_df, label)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def materialize_and_report_rejects(parsed_df: DataFrame, label: str) -> DataFrame:
    """Materialize the rows and report rejects in the shared directory. Only the report persists."""
    observation = Observation()
    df = materialize(parsed_df.observe(observation, F.count("reason").alias(REJECTED)))
    if count := observation.get[REJECTED]:
        report_path = unique_work_dir(parsed_df.sparkSession, "rejects")
        df.filter(F.col("reason").isNotNull()).write.parquet(report_path)
        _log_rejects(label, count, report_path)
    return df


def _log_rejects(label: str, count: int, report_path: str) -> None:
    log.warning("Rejected %s: %d, listed in %s", label, count, report_path)

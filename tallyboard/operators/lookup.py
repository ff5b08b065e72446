"""Size-aware joins against lookup tables that are usually small but grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyboard.operators.frames import null_safe_join, materialize
from tallyboard.session import get_parallelism

BROADCAST_LIMIT_SETTING = "spark.tallyboard.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20


class Lookup:
    """A materialized DataFrame whose measured size determines the join strategy."""

    def __init__(self, df: DataFrame) -> None:
        observation = Observation()
        total_bytes = F.sum(_row_bytes(df)).alias("bytes")
        self.rows = materialize(
            df.observe(observation, total_bytes, F.count("*").alias("rows"))
        )
        self.count = observation.get["rows"]
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.is_small = (observation.get["bytes"] or 0) <= int(limit)

    def hinted(self) -> DataFrame:
        """Return the rows hinted for broadcast if small, else sort-merge. Assumes no key skew."""
        if not self.is_small:
            return self.rows.hint("merge")
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.coalesce(num_cores).hint("broadcast")

    def join_hot_keys(
        self, left_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Inner, left or anti join distinct rows to this lookup on potentially skewed keys.

        If the lookup is too large to broadcast, each hot key is salted in proportion to its row
        count in ``left_df``. Only the lookup rows for hot keys are replicated.
        """
        if self.is_small:
            return null_safe_join(left_df, self.hinted(), keys, how)
        hot_keys = Lookup(_find_skewed_keys(left_df, keys)).hinted()
        num_salts = F.coalesce("_pieces", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                null_safe_join(df, hot_keys, keys, "left")
                .withColumn("_salt", salt)
                .drop("_pieces")
            )

        salted = add_salt(left_df, F.pmod(F.hash(*left_df.columns), num_salts))
        replicated = add_salt(self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return null_safe_join(
            salted, replicated.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt")

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter ``df`` with a broadcast semi join. No-op if the lookup is too large."""
        return df.join(self.hinted(), key, "left_semi") if self.is_small else df

    def missing_from(self, df: DataFrame, key: str) -> DataFrame:
        """Return lookup rows whose key is not in ``df``. Small lookups avoid a full shuffle."""
        return self.rows.join(self.narrow(df.select(key), key), key, "left_anti")


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys exceeding the average row count per task. There are fewer such keys than tasks."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    rows_per_task = counts.agg(F.sum("_rows")).scalar() / get_parallelism(
        df.sparkSession
    )
    return counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_task).alias("_pieces")
    ).filter("_pieces > 1")


def _row_bytes(df: DataFrame) -> Column:
    """Estimate row size: 8 bytes for the null bitmap and per field, plus variable-length data."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size += F.zeroifnull(F.octet_length(name))
        elif dtype == "array<bigint>":
            size += 8 * F.zeroifnull(F.array_size(name))
        elif "<" in dtype:
            raise TypeError(f"Cannot measure the column {name} of type {dtype}.")
    return size

"""Persist intermediate tables to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.frames import materialize
from tallyboard.session import get_parallelism

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for multi-megabyte rows that are already compressed.
LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Like ``store``, but bucket large rows by ``key`` so they can be grouped without a shuffle.

    Spark keeps bucketing metadata in its catalog. The entry is only needed to load the table.
    """
    spark = df.sparkSession
    table_name = f"tallyboard_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(get_parallelism(spark), key).options(**LARGE_ROW_OPTIONS)
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(table_name, "parquet", path=path)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def finish(df: DataFrame) -> DataFrame:
    """Materialize a result so that its upstream tables and shuffle files can be deleted."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, rather than on garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)

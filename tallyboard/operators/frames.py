"""General helpers for creating, combining and checkpointing DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyboard.session import ensure_checkpoint_dir, get_parallelism

MIN_BYTES_PER_CORE = 32 << 20


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row = F.lit(None).cast(struct_type.simpleString()).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For tuning only; not a bound."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_by_hash(df: DataFrame) -> DataFrame:
    """Hash-partition distinct rows across all cores, keeping task retries deterministic."""
    return df.repartition(get_parallelism(df.sparkSession), F.xxhash64(*df.columns))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input so that a CPU-intensive step can use all cores.

    Spark sizes partitions by bytes, so it would otherwise run the step as a single task. Large
    inputs are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_by_hash(df)
        if estimated_bytes(df) < num_cores * MIN_BYTES_PER_CORE
        else df
    )

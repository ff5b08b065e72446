"""Shared helpers for batching, sampling and filtering document DataFrames."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyboard.llm.arrays import split_by_weight
from tallyboard.operators.lookup import Lookup

# Approximate text size per batch. A longer text gets its own batch and is never split.
BATCH_BYTES = 4 << 20
# Text size per block and per shard. A task needs about 30 times this much memory. Larger blocks
# mean fewer duplicate keys and larger shuffle payloads, so set it as high as memory allows.
BLOCK_BYTES_SETTING = "spark.tallyboard.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 8 << 20
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, ArrayLike]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by "" and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in ``schema``, cast to its types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def get_block_bytes(spark: SparkSession) -> int:
    """Return the session's block size in bytes."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def release_memory() -> None:
    """Release freed memory to the OS, so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF and return a struct column."""
    output_schema = arrow_schema(schema)
    _limit_arrow_batch_bytes(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in split_by_weight(pc.binary_length(texts), batch_bytes):
                yield to_record_batch(
                    func(texts[chunk]), output_schema
                ).to_struct_array()
            release_memory()

    # Mark the UDF nondeterministic so the optimizer does not rerun it in each filter on its result.
    return F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()(sanitized_text())


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of rows to zero or more output rows. ``text`` must not be null."""
    output_schema = arrow_schema(schema)
    _limit_arrow_batch_bytes(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_weight(pc.binary_length(batch["text"]), batch_bytes):
                for columns in func(batch[chunk]):
                    yield to_record_batch(columns, output_schema)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def broadcast_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain, bounded-size ``args``; return a getter caching ``factory(*args)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_or_create


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_per_label(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample about ``limit`` rows per label by ``doc_id`` hash, keeping all rows of rarer labels."""
    rates = df.groupBy(label_col).agg((limit / F.count("*")).alias("_rate"))
    with_rates = Lookup(rates).join_hot_keys(df, [label_col])
    return with_rates.where(deterministic_uniform("doc_id") < F.col("_rate")).drop(
        "_rate"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded``, using a null-safe anti join."""
    excluded_ids = Lookup(excluded.select(doc_id())).hinted()
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one block, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch. The limit leaves headroom for
    the last row, which can overshoot it.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        block_bytes = max(get_block_bytes(spark), DEFAULT_BLOCK_BYTES)
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, block_bytes * 7 // 8)

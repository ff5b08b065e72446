"""Range-partition records into shards of nearly equal size, using only built-in Spark functions.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
many small ranges. Oversized ranges are resampled to add more boundaries, which may also fall
between records with the same key. Each shard is a sequence of consecutive ranges.
No task sorts more than a few ranges, regardless of shard size or key skew.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm.documents import doc_id, deterministic_uniform
from tallyboard.operators.frames import materialize
from tallyboard.operators.lookup import Lookup
from tallyboard.session import get_parallelism

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds both this multiple of the target size and the largest record.
MAX_RANGE_SIZE_FACTOR = 2

Position = tuple[int, int]


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + 1


def text_key() -> Column:
    """Return a hash key that distributes documents evenly and keeps identical texts adjacent."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def assign_shards(
    records: DataFrame,
    shards: int,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Assign each record a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Records are ordered by the integer ``key``, with null treated as 0 and ties broken by a hash of
    ``doc_id``. ``key`` and ``size`` default to ``text_key()`` and ``text_size()``. The result is
    independent of input partitioning. Shard sizes deviate from the mean by at most 1/64 of it or
    the largest record, whichever is greater. Equal keys share a shard unless they exceed that size.

    Rows with the same key and doc_id stay together, in separate slots. Existing shard and slot
    columns are replaced. With fewer records than shards, some shards are empty. The input is read
    twice, the first time only for its keys, so it must be deterministic.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}.")
    position = F.struct(
        F.zeroifnull((text_key() if key is None else key).cast("bigint")).alias("key"),
        F.xxhash64(doc_id()).alias("tie"),
    )
    weight = F.greatest(
        (text_size() if size is None else size).cast("bigint"), F.lit(1)
    )
    record = F.struct(*records.drop("shard", "slot"))
    keyed_df = records.select(record, position, weight).toDF(
        "record", "position", "size"
    )
    keys = materialize(keyed_df.drop("record"))
    total_size, max_record_size = keys.agg(
        F.coalesce(F.sum("size"), F.lit(1)), F.max("size")
    ).first()
    range_size = total_size / max(
        shards * RANGES_PER_SHARD, get_parallelism(records.sparkSession)
    )
    range_id, sizes = _split_into_ranges(keys, range_size, max_record_size)

    row_number = F.row_number().over(Window.partitionBy("range").orderBy("position"))
    numbered = keyed_df.withColumn("range", range_id).withColumn("number", row_number)
    assigned = numbered.join(
        Lookup(_assign_ranges_to_shards(sizes, shards, total_size)).hinted(), "range"
    )
    slot = F.col("first_slot") + F.col("number") - 1
    return assigned.select("record.*", "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write assigned records to a new directory as ``shard=<n>/chunk=<m>``, ordered by slot."""
    chunked = assigned.withColumn("chunk", F.floor(F.col("slot") / rows_per_file))
    partitioned = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    partitioned.write.partitionBy("shard", "chunk").parquet(path)


def _split_into_ranges(
    keys: DataFrame, range_size: float, max_record_size: int
) -> tuple[Column, DataFrame]:
    """Split oversized ranges iteratively; return the range id expression and per-range totals."""
    bounds: list[Position] = []
    range_id, keys_to_split = F.lit(0), keys
    sizes = _compute_range_sizes(keys.withColumn("range", range_id))
    while new_bounds := set(
        _sample_range_bounds(keys_to_split, range_size, len(bounds))
    ) - set(bounds):
        bounds = sorted({*bounds, *new_bounds})
        range_id = _range_index(bounds)
        keys_with_range = keys.withColumn("range", range_id)
        sizes = materialize(_compute_range_sizes(keys_with_range))
        oversized = Lookup(
            sizes.filter(
                F.col("size") > max(MAX_RANGE_SIZE_FACTOR * range_size, max_record_size)
            )
        )
        if not oversized.count:
            break
        keys_to_split = keys_with_range.join(oversized.hinted(), "range", "left_semi")
    return range_id, sizes


def _sample_range_bounds(
    keys: DataFrame, range_size: float, n_existing_bounds: int
) -> list[Position]:
    """Sample boundaries about ``range_size`` apart. The first pass only splits between keys.

    The sample has about ``SAMPLES_PER_RANGE`` positions per range, regardless of the data size.
    """
    position = F.col("position")
    if not n_existing_bounds:
        position = position.withField("tie", F.lit(-(2**63)))
    step = range_size / SAMPLES_PER_RANGE
    sample = keys.filter(
        deterministic_uniform("position", F.lit(n_existing_bounds)) * step
        < F.col("size")
    )
    weight = F.sum(F.greatest("size", F.lit(math.ceil(step))))
    bounds, current_size = [], 0
    for candidate, size in sorted(sample.groupBy(position).agg(weight).collect()):
        if current_size + size > range_size:
            bounds.append(tuple(candidate))
            current_size = 0
        current_size += size
    return bounds


def _range_index(bounds: list[Position]) -> Column:
    """Count the boundaries at or before each row's position, using binary search."""
    bounds_json = json.dumps([{"key": key, "tie": tie} for key, tie in bounds])
    bounds_array = F.from_json(
        F.lit(bounds_json), "array<struct<key: bigint, tie: bigint>>"
    )
    strides = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(bounds_array, index + stride) <= F.col(
            "position"
        )
        return F.when(can_advance, index + stride).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _compute_range_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy("range").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )


def _assign_ranges_to_shards(
    sizes: DataFrame, shards: int, total_size: int
) -> DataFrame:
    """Return one row per range with its shard, chosen by the range midpoint, and its first slot."""
    midpoint = F.sum("size").over(Window.orderBy("range")) - F.col("size") / 2
    shard = F.least(F.floor(midpoint * shards / total_size), F.lit(shards - 1)).cast(
        "int"
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("rows")
    return sizes.withColumn("shard", shard).select(
        "range", "shard", first_slot.alias("first_slot")
    )

"""Store a corpus as blocks of hashed tokens, which ``sharded`` joins with large tables."""

from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.documents import Columns, get_block_bytes, map_batches
from tallyboard.llm.packed import Record, to_columns
from tallyboard.llm.storage import store_bucketed
from tallyboard.llm.words import LOWER_CASE, TokenizedTexts
from tallyboard.session import get_parallelism

# Returns tokens encoded as ``codes[ids]``, with ``offsets`` marking text boundaries in ``ids``.
Tokenizer = Callable[[pa.Array], Record]


def lower_case_words(texts: pa.Array) -> Record:
    """Tokenize on ASCII whitespace, lowercasing A-Z only."""
    tokens = TokenizedTexts(texts, LOWER_CASE)
    return {"codes": tokens.hashes(), "ids": tokens.ids, "offsets": tokens.offsets}


def estimate_shard_count(docs: DataFrame) -> int:
    """Estimate a shard count that gives each shard about one block's worth of keys."""
    return shard_count_for_bytes(docs.sparkSession, _total_text_bytes(docs))


def shard_count_for_bytes(spark: SparkSession, text_bytes: int) -> int:
    """Like ``estimate_shard_count``, but for a known text size in bytes."""
    return max(get_parallelism(spark), text_bytes // get_block_bytes(spark))


def split_count_for_bytes(spark: SparkSession, text_bytes: int, max_splits: int) -> int:
    """Return a split count, up to ``max_splits``, that leaves about a block per core per split."""
    return min(
        1
        + text_bytes
        // (get_block_bytes(spark) * spark.sparkContext.defaultParallelism),
        max_splits,
    )


def split_documents(docs: DataFrame, max_splits: int) -> list[DataFrame]:
    """Hash-partition by ``doc_id`` into up to ``max_splits`` DataFrames to process sequentially."""
    num_splits = split_count_for_bytes(
        docs.sparkSession, _total_text_bytes(docs), max_splits
    )
    return [
        docs.filter(F.pmod(F.hash("doc_id"), F.lit(num_splits)) == i)
        for i in range(num_splits)
    ]


def store_blocks(
    docs: DataFrame, tokenizer: Tokenizer, path: str, extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Tokenize ``text`` once and store it as blocks, nesting the other columns under ``docs``.

    ``extra_fields`` names additional tokenizer output arrays to store.
    """
    block_indices = iter(range(1 << 32))

    def to_block(batch: pa.RecordBatch) -> list[Columns]:
        block_id = TaskContext.get().partitionId() << 32 | next(block_indices)
        metadata = batch.drop_columns("text").to_struct_array()
        tokens = to_columns([tokenizer(batch["text"]) | {"block": block_id}])
        return [
            tokens | {"docs": pa.ListArray.from_arrays([0, len(metadata)], metadata)}
        ]

    metadata_type = docs.drop("text").schema.simpleString()
    schema = f"block bigint, docs array<{metadata_type}>, codes binary, ids binary, offsets binary"
    schema += "".join(f", {name} binary" for name in extra_fields)
    blocks = map_batches(docs, to_block, schema, get_block_bytes(docs.sparkSession))
    return store_bucketed(blocks, path, "block")


def get_metadata_columns(block: Record) -> dict[str, pa.Array]:
    """Return a block's document columns other than ``text``."""
    return dict(zip(block["docs"].type.names, block["docs"].flatten()))


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

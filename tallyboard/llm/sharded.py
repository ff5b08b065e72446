"""Aggregations and joins on 64-bit hash keys, for tables that are far too large to broadcast.

A *block* is a stored row representing a few megabytes of input, and a *shard* is a hash range.
Each block deduplicates its keys and sends them in one *message* per shard. A shard therefore
receives each key at most once per block, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    distinct,
    factorize_hashes,
    lengths_to_offsets,
    run_start_mask,
    sort_hashes,
)
from tallyboard.llm.documents import Columns
from tallyboard.llm.packed import (
    Record,
    map_record_groups,
    cogroup_records,
    map_records,
    to_columns,
)
from tallyboard.llm.storage import store_bucketed
from tallyboard.operators.frames import union_all

# The high bits of a key encode its kind and do not affect its hash range. Within a table, each
# kind has its own shards.
KIND_BITS = 3
# Aggregations record a histogram of key counts, with one bin for each count below this value.
MAX_HISTOGRAM_COUNT = 8

TABLE_SCHEMA = "shard int, keys binary, values binary"
REQUEST_SCHEMA = "block bigint, shard int, keys binary"
MESSAGE_SCHEMA = f"{REQUEST_SCHEMA}, values binary"
REPLY_SCHEMA = "block bigint, shard int, values binary"
SUMS_SCHEMA = (
    f"{TABLE_SCHEMA}, total bigint, tally array<bigint>, block bigint, reply binary"
)

KeyExtractor = Callable[[Record], np.ndarray]
# Takes a block, one value per distinct key, and each requested key's index into those values.
ValuesHandler = Callable[[Record, np.ndarray, np.ndarray], Columns]
# Variants of the two types above, with one array per key kind.
KeyExtractorByKind = Callable[[Record], Iterable[np.ndarray]]
ValuesHandlerByKind = Callable[[Record, list[np.ndarray], list[np.ndarray]], Columns]
# Maps each key's row of sums to a non-negative integer.
ReplyFunction = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ShardedTable:
    """A persisted table with ``widths[kind]`` values per key and ``shards`` shards per kind."""

    rows: DataFrame
    shards: int
    widths: tuple[int, ...]

    def join(
        self,
        blocks: DataFrame,
        extract_keys: KeyExtractorByKind,
        handler: ValuesHandlerByKind,
        schema: str,
    ) -> DataFrame:
        """Look up each block's keys and pass the values to ``handler``. Missing keys get zeros.

        Only keys and values are shuffled, not the table or the blocks.
        """
        shards, widths = self.shards, self.widths

        def build_requests(block: Record) -> Columns:
            keys_by_kind = map(distinct, extract_keys(block))
            return to_columns(
                msg
                for keys in keys_by_kind
                for msg in build_shard_messages(block, keys, shards)
            )

        def handle_requests(shard: Record | None, requests: list[Record]) -> Columns:
            values = (
                lookup_values(shard, req["keys"], widths[req["shard"] // shards])
                for req in requests
            )
            return _build_replies(requests, values)

        def handle_replies(block: Record, received: list[Record]) -> Columns:
            values = [
                _gather_values_for_kind(received, kind, shards)
                for kind in range(len(widths))
            ]
            received.clear()
            return handler(
                block,
                values,
                [factorize_hashes(keys)[1] for keys in extract_keys(block)],
            )

        requests = map_records(blocks, build_requests, REQUEST_SCHEMA)
        replies = cogroup_records(
            self.rows, requests, "shard", handle_requests, REPLY_SCHEMA
        )
        return cogroup_records(blocks, replies, "block", handle_replies, schema)


@dataclass(frozen=True)
class ShardedSums:
    """The output of ``store_sums``: one row per shard, plus one per shard-to-block reply."""

    rows: DataFrame

    def replies(self) -> DataFrame:
        """Return the reply rows consumed by ``read_counts``."""
        reply_rows = self.rows.filter(F.col("block").isNotNull())
        return reply_rows.select("block", "shard", F.col("reply").alias("values"))

    def total(self) -> int:
        """Return the sum of all counts."""
        return self.rows.agg(F.sum("total")).first()[0] or 0

    def tally(self) -> np.ndarray:
        """Return the number of keys with each count from 1. The last bin includes higher counts."""
        histogram = np.zeros(MAX_HISTOGRAM_COUNT + 1)
        bins = (
            self.rows.select(F.posexplode("tally"))
            .filter("pos > 0")
            .groupBy("pos")
            .sum("col")
        )
        for count, n_keys in bins.collect():
            histogram[count] = n_keys
        return histogram


def build_shard_messages(
    block: Record, keys: np.ndarray, shards: int, **columns: np.ndarray
) -> Iterator[Record]:
    """Yield a block's per-shard messages. Keys must be distinct, ascending and of a single kind."""
    shard_offset = int(keys[0] >> 64 - KIND_BITS) * shards
    for message in scatter(keys, shards, keys=keys, **columns):
        yield message | {
            "block": block["block"],
            "shard": shard_offset + message["shard"],
        }


def store_sums(
    messages: DataFrame,
    path: str,
    keep_table: bool = True,
    answer: ReplyFunction | None = None,
) -> ShardedSums:
    """Sum the values by key and persist the result. The first value column is a count.

    The lowest-numbered block that sent a key *owns* it and receives its count, so anything derived
    from the key is computed only once. If ``keep_table`` is false, every sender receives the count.
    If ``answer`` is given, every sender receives its result instead of the count.
    """
    reply_to_all = answer is not None or not keep_table

    def aggregate_shard(received: list[Record]) -> Columns:
        received.sort(key=itemgetter("block"))
        keys, sort_order = sort_hashes(gather(received, "keys"))
        is_first = run_start_mask(keys)
        group_ids = np.cumsum(is_first) - 1
        values = gather(received, "values")
        totals = np.column_stack(
            [np.bincount(group_ids, column.take(sort_order)) for column in values.T]
        )
        counts = totals[:, 0].astype(np.int64)
        total = counts.sum()
        histogram = np.bincount(counts.clip(max=MAX_HISTOGRAM_COUNT)).tolist()

        if answer:
            counts = answer(totals).astype(np.int64)
        packed_counts = np.empty(len(keys), np.int64)
        packed_counts[sort_order] = (
            2 * counts.take(group_ids) * (1 if reply_to_all else is_first) + is_first
        )
        offsets = lengths_to_offsets([len(message["keys"]) for message in received])
        replies = zip(received, np.split(downcast_counts(packed_counts), offsets[1:-1]))

        base_row = dict.fromkeys(["keys", "values", "total", "tally", "block", "reply"])
        base_row["shard"] = received[0]["shard"]
        shard_row = base_row | {"total": total, "tally": histogram}
        if keep_table:
            table_values = (
                totals if values.dtype == np.float64 else downcast_counts(totals)
            )
            shard_row |= {"keys": keys[is_first], "values": table_values}
        reply_rows = (
            base_row | {"block": message["block"], "reply": reply}
            for message, reply in replies
        )
        return to_columns([shard_row, *reply_rows])

    return ShardedSums(
        store_bucketed(
            map_record_groups(messages, "shard", aggregate_shard, SUMS_SCHEMA),
            path,
            "shard",
        )
    )


def store_table(sums: list[ShardedSums], path: str) -> DataFrame:
    """Union and persist the shard rows of ``sums``, excluding replies, for a ``ShardedTable``."""
    shards = union_all(*(result.rows for result in sums)).filter(
        F.col("block").isNull()
    )
    return store_bucketed(shards.select("shard", "keys", "values"), path, "shard")


def read_counts(
    received: list[Record], kind: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block's replies for one key kind into counts and an ownership mask."""
    packed_counts = _gather_values_for_kind(received, kind, shards).astype(np.int64)
    return packed_counts >> 1, (packed_counts & 1).astype(bool)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max())))


def join_frequencies(
    blocks: DataFrame,
    shards: int,
    extract_keys: KeyExtractor,
    handler: ValuesHandler,
    schema: str,
) -> DataFrame:
    """Join each block with its keys' global frequencies. Counts and requests share one shuffle."""

    def count_keys(block: Record) -> Columns:
        keys, counts = np.unique(extract_keys(block), return_counts=True)
        return _tag_with_block(block, scatter(keys, shards, keys=keys, values=counts))

    def handle_requests(requests: list[Record]) -> Columns:
        _, group_ids = factorize_hashes(gather(requests, "keys"))
        totals = np.bincount(group_ids, gather(requests, "values")).astype(np.int64)[
            group_ids
        ]
        offsets = lengths_to_offsets([len(request["keys"]) for request in requests])
        return _build_replies(requests, iter(np.split(totals, offsets[1:-1])))

    requests = map_records(blocks, count_keys, MESSAGE_SCHEMA)
    replies = map_record_groups(requests, "shard", handle_requests, REPLY_SCHEMA)
    return _join_replies(blocks, replies, shards, extract_keys, handler, schema)


def scatter(
    keys: np.ndarray, shards: int, /, **columns: np.ndarray
) -> Iterator[Record]:
    """Partition columns, which have one row per key, into one record per shard."""
    shard_ids = _shard_ids(keys, shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    for indices in np.split(
        sort_order, np.flatnonzero(run_start_mask(shard_ids[sort_order]))
    )[1:]:
        message = {
            name: column.take(indices, axis=0) for name, column in columns.items()
        }
        yield message | {"shard": int(shard_ids[indices[0]])}


def gather(messages: list[Record], name: str) -> np.ndarray:
    """Concatenate the named column across messages."""
    return np.concatenate([message[name] for message in messages])


def lookup_values(shard: Record | None, keys: np.ndarray, width: int) -> np.ndarray:
    """Look up keys in one shard of a table, returning zeros for missing keys."""
    if shard is None:
        return np.zeros((len(keys), width), np.uint8)
    indices = np.searchsorted(shard["keys"], keys).clip(max=len(shard["keys"]) - 1)
    values = shard["values"].take(indices, axis=0)
    values[np.flatnonzero(shard["keys"].take(indices) != keys)] = 0
    return values


def _shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys << KIND_BITS >> 32) * shards >> 32).astype(np.int32)


def _gather_values_for_kind(
    received: list[Record], kind: int, shards: int
) -> np.ndarray:
    replies = (reply for reply in received if reply["shard"] // shards == kind)
    return gather(sorted(replies, key=itemgetter("shard")), "values")


def _tag_with_block(block: Record, messages: Iterator[Record]) -> Columns:
    return to_columns(message | {"block": block["block"]} for message in messages)


def _build_replies(requests: list[Record], results: Iterator[np.ndarray]) -> Columns:
    """Build one reply per request. Values follow the request's key order, so keys are omitted."""
    return to_columns(
        {"block": request["block"], "shard": request["shard"], "values": values}
        for request, values in zip(requests, results)
    )


def _join_replies(
    blocks: DataFrame,
    replies: DataFrame,
    shards: int,
    extract_keys: KeyExtractor,
    handler: ValuesHandler,
    schema: str,
) -> DataFrame:
    def handle_replies(block: Record, received: list[Record]) -> Columns:
        keys, key_indices = factorize_hashes(extract_keys(block))
        value_indices = np.empty(len(keys), np.int32)
        value_indices[np.argsort(_shard_ids(keys, shards), kind="stable")] = np.arange(
            len(keys)
        )
        sorted_replies = sorted(received, key=itemgetter("shard"))
        return handler(
            block,
            gather(sorted_replies, "values") if received else np.zeros(0),
            value_indices[key_indices],
        )

    return cogroup_records(blocks, replies, "block", handle_replies, schema)

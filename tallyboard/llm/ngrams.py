"""N-gram counting and model value lookup, shared by the language models.

Each text is padded with a start and an end marker. The start marker is only used as context, and
no n-gram extends past it. N-grams are keyed by a 61-bit hash and their order.

Only the keys are shuffled, never the tokens, and only for one order at a time. Each count is sent
back to the block that owns the n-gram, which recovers its context and suffix from the text.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    extend_hash,
    factorize_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    sort_hashes,
)
from tallyboard.llm.blocks import (
    Tokenizer,
    get_metadata_columns,
    split_count_for_bytes,
    shard_count_for_bytes,
    store_blocks,
)
from tallyboard.llm.documents import Columns, sanitized_text
from tallyboard.llm.packed import Record, cogroup_records, map_records, to_columns
from tallyboard.llm.sharded import (
    KIND_BITS,
    MESSAGE_SCHEMA,
    ReplyFunction,
    ShardedTable,
    ShardedSums,
    downcast_counts,
    build_shard_messages,
    read_counts,
    store_sums,
)
from tallyboard.llm.storage import finish
from tallyboard.operators.frames import union_all
from tallyboard.sources.filesystem import scratch_folder

MAX_ORDER = 2**KIND_BITS - 1
# Special token codes used alongside word hashes. UNKNOWN never appears in counted text.
START, END, UNKNOWN = np.arange(3, dtype=np.uint64)
# Multi-word contexts produce the largest shuffles. For a large corpus, their shards are written in
# this many passes, each of which frees its disk space before the next begins.
CONTEXT_TURNS = 2


@dataclass(frozen=True)
class NgramExtensions:
    """The n-grams owned by a block, indexed against its ``size`` distinct (n-1)-grams.

    ``contexts`` and ``suffixes`` hold the row of each n-gram without its last and its first token,
    respectively. ``openings`` holds the row that begins with the start marker, once per text.
    ``read_shorter`` returns the counts and ownership mask of all rows, if the replies include them.
    """

    size: int
    counts: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    openings: np.ndarray
    read_shorter: Callable[[], tuple[np.ndarray, np.ndarray]]

    def per_context(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram ``values`` by context row."""
        return np.bincount(self.contexts, values, self.size)


@dataclass(frozen=True)
class Corpus:
    """Training texts stored as blocks, used to build a model one n-gram order at a time."""

    stored: DataFrame
    shards: int
    turns: int

    @property
    def blocks(self) -> DataFrame:
        """The blocks without the ``docs`` column, which only ``score`` needs."""
        return self.stored.drop("docs")

    def count(
        self,
        n: int,
        path: str,
        keep_table: bool = True,
        answer: ReplyFunction | None = None,
    ) -> ShardedSums:
        """Count the n-grams of order ``n`` and store the result."""
        num_shards = self.shards

        def count_block(block: Record) -> Columns:
            [ngram_keys] = _iter_ngram_keys(range(n, n + 1), block)
            if n == 1:
                keys, rows = factorize_hashes(ngram_keys)
                counts = np.bincount(
                    _ngram_rows_by_position(block, n, rows), minlength=len(keys)
                )
            else:
                keys, counts = np.unique(ngram_keys, return_counts=True)
            counts[0] = 0
            return to_columns(
                build_shard_messages(
                    block, keys, num_shards, values=downcast_counts(counts)[:, None]
                )
            )

        return store_sums(
            map_records(self.blocks, count_block, MESSAGE_SCHEMA),
            path,
            keep_table,
            answer,
        )

    def sum_followers(
        self,
        n: int,
        ngram_counts: list[ShardedSums],
        compute_terms: Callable[[NgramExtensions], list[np.ndarray]],
        path: str,
        answer: ReplyFunction | None = None,
    ) -> ShardedSums:
        """Sum the output of ``compute_terms`` by n-gram and store the result.

        ``ngram_counts`` must include the counts of order ``n + 1``.
        """
        num_shards = self.shards
        num_passes = self.turns if n > 1 else 1
        replies_df = union_all(*(counts.replies() for counts in ngram_counts))

        def build_messages(
            pass_index: int, block: Record, replies: list[Record]
        ) -> Columns:
            keys, extensions = _build_ngram_extensions(n, num_shards, block, replies)
            values = np.stack(compute_terms(extensions), axis=1, dtype=np.float64)
            messages = build_shard_messages(block, keys, num_shards, values=values)
            return to_columns(
                message
                for message in messages
                if message["shard"] % num_passes == pass_index
            )

        def run_pass(pass_index: int) -> DataFrame:
            messages_df = cogroup_records(
                self.blocks,
                replies_df,
                "block",
                partial(build_messages, pass_index),
                MESSAGE_SCHEMA,
            )
            return store_sums(
                messages_df, f"{path}/turn-{pass_index}", answer=answer
            ).rows

        return ShardedSums(union_all(*map(run_pass, range(num_passes))))

    def score(
        self,
        sums_by_order: list[list[ShardedSums]],
        evaluate: Callable[["TokenValues"], Columns],
        schema: str,
    ) -> DataFrame:
        """Score the training texts like ``score_texts``, without shuffling their keys again.

        The replies of each entry in ``sums_by_order[n]`` supply one value column for order ``n``.
        Those sums must have replies for all blocks, not only for owners.
        """
        num_shards = self.shards
        widths = [len(order_sums) for order_sums in sums_by_order]

        def read_values(n: int, replies: list[Record]) -> np.ndarray:
            columns = (
                [reply for reply in replies if reply["column"] == i]
                for i in range(widths[n])
            )
            return np.column_stack(
                [
                    downcast_counts(read_counts(column, n, num_shards)[0])
                    for column in columns
                ]
            )

        def score_from_replies(block: Record, replies: list[Record]) -> Columns:
            orders = range(len(widths))
            values = [read_values(n, replies) for n in orders]
            rows = [
                factorize_hashes(keys)[1] for keys in _iter_ngram_keys(orders, block)
            ]
            return _score_block(evaluate, block, values, rows)

        reply_dfs = (
            sums.replies().withColumn("column", F.lit(column))
            for order_sums in sums_by_order
            for column, sums in enumerate(order_sums)
        )
        return finish(
            cogroup_records(
                self.stored, union_all(*reply_dfs), "block", score_from_replies, schema
            )
        )


class TokenValues:
    """Model values for the n-grams and contexts of every token in a block, including end markers.

    ``values[n]`` has one row per distinct n-gram. ``grams[n]`` holds the row of the n-gram ending
    at each token, and ``before[n]`` the row of the n-gram ending at the previous position.
    """

    def __init__(
        self, block: Record, values: list[np.ndarray], rows: list[np.ndarray]
    ) -> None:
        self.block = block
        self.values = values
        self._rows = rows
        self.offsets = block["offsets"] + np.arange(len(block["offsets"]))
        bounds = _padded_offsets(block)
        self.grams = [np.delete(order_rows, bounds[:-1]) for order_rows in rows]
        self.before = [
            np.delete(order_rows, bounds[1:] - 1) for order_rows in rows[:-1]
        ]

    def apart(self, text_mask: np.ndarray) -> Self:
        """Select the texts in ``text_mask``, giving each its own copy of the values it uses."""
        lengths = np.diff(self.block["offsets"])
        ids = self.block["ids"][text_mask.repeat(lengths)]
        offsets = lengths_to_offsets(lengths[text_mask])
        block = self.block | {"ids": ids, "offsets": offsets}
        text_ids = segment_ids(_padded_offsets(block)).astype(np.uint64)
        position_mask = text_mask.repeat(lengths + 2)
        values = []
        rows = []
        for shared_values, shared_rows in zip(self.values, self._rows):
            selected_rows = shared_rows[position_mask]
            pair_keys, new_rows = factorize_hashes(
                extend_hash(text_ids, selected_rows.astype(np.uint64))
            )
            source_rows = np.empty(len(pair_keys), selected_rows.dtype)
            source_rows[new_rows] = selected_rows
            values.append(
                shared_values.take(source_rows, axis=0).astype(np.float64, copy=False)
            )
            rows.append(new_rows)
        return type(self)(block, values, rows)

    def of_code(self, values: np.ndarray, of_end: float) -> np.ndarray:
        """Map per-code ``values`` to the block's tokens, using ``of_end`` for end markers."""
        return np.insert(
            values.take(self.block["ids"]), self.block["offsets"][1:], of_end
        )

    def of_gram(self, n: int, column: int) -> np.ndarray:
        """Return one value column for the n-gram ending at each token."""
        return self.values[n][:, column].astype(np.float64).take(self.grams[n])

    def of_context(self, n: int, column: int) -> np.ndarray:
        """Return one value column for the context of ``n - 1`` tokens before each token."""
        return self.values[n - 1][:, column].astype(np.float64).take(self.before[n - 1])


@contextmanager
def stored_corpus(
    docs: DataFrame, tokenize: Tokenizer, *keep: Column
) -> Iterator[Corpus]:
    """Read and tokenize every ``text`` once, and keep the blocks until the context manager exits.

    The columns in ``keep`` are stored with the texts and returned by ``Corpus.score``.
    """
    spark = docs.sparkSession
    texts_df = docs.select(*keep, sanitized_text()).withColumn(
        "size", F.octet_length("text")
    )
    with scratch_folder(spark) as folder:
        blocks_df = store_blocks(texts_df, tokenize, f"{folder}/blocks")
        total_bytes = (
            blocks_df.select(F.inline("docs")).agg(F.sum("size")).first()[0] or 0
        )
        num_passes = split_count_for_bytes(spark, total_bytes, CONTEXT_TURNS)
        yield Corpus(blocks_df, shard_count_for_bytes(spark, total_bytes), num_passes)


def validate_order(order: int) -> None:
    """Raise ``ValueError`` if ``order`` is below 1 or too large to encode in a key."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 1 and {MAX_ORDER}, not {order}.")


def score_texts(
    docs: DataFrame,
    tokenize: Tokenizer,
    table: ShardedTable,
    evaluate: Callable[[TokenValues], Columns],
    schema: str,
    extras: tuple[str, ...] = (),
) -> DataFrame:
    """Replace ``text`` with the columns that ``evaluate`` computes from the table's values."""
    score_fn = partial(_score_block, evaluate)
    metadata_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in docs.drop("text").dtypes
    )
    keys_fn = partial(_iter_ngram_keys, range(len(table.widths)))
    with scratch_folder(docs.sparkSession) as folder:
        blocks_df = store_blocks(docs, tokenize, f"{folder}/blocks", extras)
        return finish(
            table.join(blocks_df, keys_fn, score_fn, f"{metadata_schema}, {schema}")
        )


def _score_block(
    evaluate: Callable[[TokenValues], Columns],
    block: Record,
    values: list[np.ndarray],
    rows: list[np.ndarray],
) -> Columns:
    rows = [
        _ngram_rows_by_position(block, n, order_rows)
        for n, order_rows in enumerate(rows)
    ]
    return get_metadata_columns(block) | evaluate(TokenValues(block, values, rows))


def _padded_ids(block: Record) -> np.ndarray:
    """Pad each text's token ids with start and end markers, numbered after the block's codes."""
    num_codes = len(block["codes"])
    offsets = block["offsets"]
    bounds = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    return np.insert(
        block["ids"], bounds, np.tile([num_codes, num_codes + 1], len(offsets) - 1)
    )


def _padded_offsets(block: Record) -> np.ndarray:
    return block["offsets"] + 2 * np.arange(len(block["offsets"]))


def _iter_ngram_keys(orders: range, block: Record) -> Iterator[np.ndarray]:
    """Yield the block's n-gram keys for each order in ``orders``.

    Order 0 has one key for the empty context, order 1 has one per code, and higher orders have one
    for the n-gram ending at each padded position.

    The start marker alone, and any n-gram that would extend past it, gets the lowest key of its
    order. It is therefore row 0 in every block, and that row is never counted.
    """
    codes = np.append(block["codes"], [START, END])
    ids = _padded_ids(block)
    bounds = _padded_offsets(block)
    hashes = np.ones(1, np.uint64)
    excluded_indices = 0
    for n in range(orders.stop):
        if n == 1:
            hashes = extend_hash(hashes, codes)
            excluded_indices = len(block["codes"])
        elif n > 1:
            hashes = np.roll(hashes.take(ids) if n == 2 else hashes, 1)
            hashes = extend_hash(hashes, codes.take(ids))
            excluded_indices = concat_ranges(
                bounds[:-1], np.diff(bounds).clip(max=n - 1)
            )
        if n in orders:
            keys = hashes >> KIND_BITS
            keys[excluded_indices] = 0
            keys |= n << 64 - KIND_BITS
            yield keys


def _ngram_rows_by_position(block: Record, n: int, rows: np.ndarray) -> np.ndarray:
    """Return the row of the n-gram ending at each padded position.

    ``rows`` holds the row of each key from ``_iter_ngram_keys``.
    """
    if n == 0:
        return rows.repeat(_padded_offsets(block)[-1])
    return rows.take(_padded_ids(block)) if n == 1 else rows


def _build_ngram_extensions(
    n: int, num_shards: int, block: Record, replies: list[Record]
) -> tuple[np.ndarray, NgramExtensions]:
    """Return the block's distinct n-gram keys and the (n+1)-grams that it owns."""
    ngram_keys, extension_keys = _iter_ngram_keys(range(n, n + 2), block)
    keys, rows = factorize_hashes(ngram_keys)
    rows = _ngram_rows_by_position(block, n, rows)
    counts, is_owned = read_counts(replies, n + 1, num_shards)
    is_owned &= counts > 0
    extension_keys, positions = sort_hashes(extension_keys)
    end_positions = positions[run_start_mask(extension_keys)][is_owned]
    # Unigrams have no position, but they all share the single row of the empty context.
    contexts, suffixes = rows.take([end_positions - 1, end_positions], mode="clip")
    bounds = _padded_offsets(block)
    start_rows = rows[bounds[:-1][(np.diff(bounds) >= n) & (n > 1)] + n - 1]
    read_lower_order = partial(read_counts, replies, n, num_shards)
    return keys, NgramExtensions(
        len(keys), counts[is_owned], contexts, suffixes, start_rows, read_lower_order
    )

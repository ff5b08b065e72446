"""Detect exact word-level benchmark matches in training text and drop contaminated documents.

Each task builds suffix arrays over its corpus shards and binary-searches them for every benchmark
suffix. The corpus is never shuffled, and matching does not rely on hashes.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    group_by_segment,
    segment_ids,
    concat_ranges,
    split_by_weight,
)
from tallyboard.llm.documents import (
    Columns,
    doc_id,
    broadcast_per_worker,
    apply_text_udf,
    sanitized_text,
    exclude_documents,
)
from tallyboard.llm.suffix_array import SuffixArray
from tallyboard.llm.words import ALPHANUMERIC, TokenizedTexts
from tallyboard.operators.frames import union_all

# Approximate size of each broadcast benchmark part. Each part takes one pass over the corpus.
BENCHMARK_PART_BYTES = 16 << 20
# Batch sizes for searching suffixes and for materializing their occurrences.
SEARCH_BATCH_SIZE = 1 << 16
OCCURRENCE_BATCH_SIZE = 1 << 20

# A match's word offsets in the document and the item, and its character span in the document.
MATCH_TYPE = (
    "struct<doc_word: bigint, n_words: bigint, item_id: string, item_word: bigint, "
    "start: bigint, end: bigint>"
)
SEARCH_RESULT_SCHEMA = f"n_words bigint, matches array<{MATCH_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, matches, n_hit, item_ids, longest_match and contaminated per document.

    A match is a maximal span shared with an item of ``benchmark`` (item_id, text) that has at
    least ``min_words`` words or covers an entire shorter item. ``n_hit`` counts the words covered
    by any match, and ``item_ids`` lists the matched ids as sorted strings.

    Texts are never truncated. A document or item whose text is null or has no words never matches.
    An item with a null id counts as contamination but is omitted from ``item_ids``. Duplicate
    items have no effect, and documents with the same id and text are deduplicated.
    """
    if min_words < 1:
        raise ValueError(f"A match needs at least one word, not {min_words}.")
    key_columns = [doc_id(), F.xxhash64(sanitized_text()).alias("version")]
    part_results = [
        docs.select(
            *key_columns, _build_search_column(get_benchmark, min_words).alias("found")
        )
        for get_benchmark in _broadcast_benchmark_parts(benchmark, part_bytes)
    ]
    matches = F.array_sort(F.array_distinct(F.flatten(F.collect_set("found.matches"))))
    merged = (
        union_all(*part_results)
        .groupBy("doc_id", "version", "found.n_words")
        .agg(matches)
    )
    summary = {
        "n_hit": _count_covered_words(F.col("matches")),
        "item_ids": F.array_sort(F.array_distinct(F.array_compact("matches.item_id"))),
        "longest_match": F.zeroifnull(F.array_max("matches.n_words")),
        "contaminated": F.size("matches") > 0,
    }
    return (
        merged.drop("version").toDF("doc_id", "n_words", "matches").withColumns(summary)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop contaminated documents. A match in one row drops all rows with the same doc_id."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, min_words).filter("contaminated")
    )


class BenchmarkIndex:
    """Worker-local item ids and tokenized texts for one benchmark part."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table["item_id"].combine_chunks()
        self.words = TokenizedTexts(table["text"].combine_chunks(), ALPHANUMERIC)


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Callable[[], BenchmarkIndex]]:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text()
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_parts = total_bytes // part_bytes + 1
    for part in range(num_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        )
        yield broadcast_per_worker(
            benchmark.sparkSession, BenchmarkIndex, part_items.toArrow()
        )


def _build_search_column(
    get_benchmark: Callable[[], BenchmarkIndex], min_words: int
) -> Column:
    return apply_text_udf(
        lambda texts: _search_shard(texts, get_benchmark(), min_words),
        SEARCH_RESULT_SCHEMA,
    )


def _search_shard(texts: pa.Array, items: BenchmarkIndex, min_words: int) -> Columns:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    # Terminate each text with a unique sentinel so that matches cannot cross document boundaries.
    sentinels = len(words.vocabulary) + np.arange(len(texts))
    index = SuffixArray(np.insert(words.ids, words.offsets[1:], sentinels))
    shard_word_ids = (
        pc.index_in(items.words.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    spans = _find_maximal_matches(
        index, shard_word_ids[items.words.ids], items.words.offsets, min_words
    )
    shard_pos, item_pos, length = spans[:, np.argsort(spans[0], kind="stable")]

    text_idx = np.searchsorted(words.offsets[1:] + np.arange(len(texts)), shard_pos)
    first_word = shard_pos - text_idx
    item_idx = items.words.text_of(item_pos)
    start, end = words.characters(first_word, first_word + length - 1)
    matches = group_by_segment(
        text_idx,
        len(texts),
        doc_word=first_word - words.offsets[text_idx],
        n_words=length,
        item_id=items.ids.take(item_idx),
        item_word=item_pos - items.words.offsets[item_idx],
        start=start,
        end=end,
    )
    return {"n_words": words.counts(), "matches": matches}


def _find_maximal_matches(
    index: SuffixArray, symbols: np.ndarray, offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return a 3-row array with each match's shard position, item position and length.

    An occurrence of an item suffix starts a match if the preceding words differ, and ends one if
    the words after its minimum match length differ. Starts and ends alternate within an alignment.
    """
    prev_symbols = np.roll(symbols, 1)
    next_symbols = np.roll(symbols, -1)
    is_nonempty = np.diff(offsets) > 0
    prev_symbols[offsets[:-1][is_nonempty]] = next_symbols[
        offsets[1:][is_nonempty] - 1
    ] = -1
    start_batches = [np.zeros((2, 0), np.int64)]
    end_batches = [np.zeros((2, 0), np.int64)]
    for shard_pos, item_pos, length in _find_occurrences(
        index, symbols, offsets, min_words
    ):
        positions = np.stack([shard_pos, item_pos])
        start_batches.append(
            positions[:, index.symbols[shard_pos - 1] != prev_symbols[item_pos]]
        )
        is_match_end = (
            index.symbols[shard_pos + length] != next_symbols[item_pos + length - 1]
        )
        end_batches.append((positions + length)[:, is_match_end])
    starts = _sort_by_alignment(np.hstack(start_batches))
    ends = _sort_by_alignment(np.hstack(end_batches))
    return np.vstack([starts, ends[0] - starts[0]])


def _find_occurrences(
    index: SuffixArray, symbols: np.ndarray, offsets: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of positions where an item suffix matches for at least the minimum length."""
    item_idx = segment_ids(offsets)
    min_lengths = np.diff(offsets).clip(max=min_words)[item_idx]
    eligible_suffixes = np.flatnonzero(
        np.arange(len(symbols)) + min_lengths <= offsets[1:][item_idx]
    )
    for start in range(0, len(eligible_suffixes), SEARCH_BATCH_SIZE):
        suffixes = eligible_suffixes[start : start + SEARCH_BATCH_SIZE]
        patterns = symbols.take(suffixes[:, None] + np.arange(min_words), mode="clip")
        first_ranks, counts = index.search(patterns, min_lengths[suffixes])
        for chunk in split_by_weight(counts, OCCURRENCE_BATCH_SIZE):
            item_pos = np.repeat(suffixes[chunk], counts[chunk])
            yield index.order[
                concat_ranges(first_ranks[chunk], counts[chunk])
            ], item_pos, min_lengths[item_pos]


def _sort_by_alignment(positions: np.ndarray) -> np.ndarray:
    return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc[1], match["doc_word"] + match["n_words"])
        return F.array(
            acc[0] + max_end - F.greatest(acc[1], match["doc_word"]), max_end
        )

    return F.aggregate(matches, F.lit([0, 0]).cast("array<bigint>"), add_match)[0]

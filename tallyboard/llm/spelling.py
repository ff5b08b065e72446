"""A byte-bigram spelling model that assigns a probability to any word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyboard.llm.arrays import lengths_to_offsets, segment_sums
from tallyboard.llm.documents import Columns, map_batches, sanitized_text
from tallyboard.llm.storage import finish
from tallyboard.llm.words import PRESERVE_CASE, TokenizedTexts, as_bytes

# The log-probability of guessing a word's 64-bit hash. Used as a floor so that a single URL or
# key does not dominate a text's score.
RANDOM_GUESS_LOG_PROB = float(-64 * np.log(2))


@dataclass(frozen=True)
class SpellingModel:
    """A byte-bigram model where ``weights[256 * first + second]`` is log P(second | first)."""

    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Train on all words in the ``text`` column."""
        partial_counts = map_batches(
            docs.select(sanitized_text()), _count_byte_pairs, "pair int, n double"
        )
        pair_counts = finish(partial_counts.groupBy("pair").sum("n")).toArrow()
        pairs, totals = (column.to_numpy() for column in pair_counts.columns)
        counts = np.bincount(pairs, totals, 256 * 256).reshape(256, 256)
        unigram_counts = counts.sum(axis=0) + 1
        smoothed = counts + unigram_counts / unigram_counts.sum()
        return cls(
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype("f4").ravel()
        )

    def log_probabilities(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's log-probability, from its first byte through the trailing space."""
        pairs, offsets = _byte_pairs(vocabulary)
        return segment_sums(self.weights[pairs], offsets).clip(
            min=RANDOM_GUESS_LOG_PROB
        )


def _count_byte_pairs(batch: pa.RecordBatch) -> list[Columns]:
    words = TokenizedTexts(batch["text"], PRESERVE_CASE)
    pairs, offsets = _byte_pairs(words.vocabulary)
    counts = np.bincount(pairs, np.repeat(np.bincount(words.ids), np.diff(offsets)))
    observed_pairs = np.flatnonzero(counts)
    return [{"pair": observed_pairs, "n": counts[observed_pairs]}]


def _byte_pairs(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each word, space-padded on both sides, and the word offsets."""
    joined = np.frombuffer(b" ".join([b"", *as_bytes(vocabulary), b""]), np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy() + 1)
    return joined[:-1].astype(np.uint16) << 8 | joined[1:], offsets

"""Language identification at document level, and at span level for mixed-language text.

A word's script determines its candidate languages, and its character n-grams give a probability
for each candidate. Viterbi decoding then labels all words of a text jointly, with a penalty for
each language switch so that a single foreign word does not start a new span.

Text in an unseen language would still be assigned the closest trained one. To detect this case,
``und`` can be a candidate for every script, scored by a character unigram background model.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    extend_hash,
    group_by_segment,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    split_by_weight,
    segment_sums,
)
from tallyboard.llm.documents import (
    Columns,
    doc_id,
    map_batches,
    broadcast_per_worker,
    apply_text_udf,
    sanitized_text,
)
from tallyboard.llm.scripts import NO_SCRIPT, SCRIPT_COUNT, script_of
from tallyboard.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    to_code_points,
    map_code_points,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# N-grams are hashed into buckets. With many languages, fewer are used to cap the broadcast size.
MAX_BUCKETS = 1 << 18
MAX_WEIGHTS = 1 << 24
# A language is a candidate for the scripts that make up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.05
# Weight of the cross-language mean when smoothing each language's n-gram frequencies.
SMOOTHING = 0.01
# Minimum background n-gram frequency, relative to a uniform distribution over the buckets. In log
# space it is halfway between the uniform frequency and the smoothed frequency of an unseen n-gram.
BACKGROUND_FLOOR = SMOOTHING**0.5
# Word log-probability floor for candidate languages, and the fixed value for non-candidates.
UNLIKELY, EXCLUDED = -5.0, -1000.0
# Memory limits: languages times text bytes per batch, and times word characters per slice.
CELLS_PER_BATCH = 1 << 26
CELLS_PER_SLICE = 1 << 21

RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character n-gram language classifier.

    ``weights[bucket, language]`` holds log-frequencies, and ``uses[script, language]`` flags the
    scripts each language is written in.
    """

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray
    switch_penalty: float = 8.0
    with_background: bool = False

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Train on all rows with a non-null ``lang``. Feature hashing bounds the model size."""
        labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        languages = sorted(
            row.lang for row in labelled_df.select("lang").distinct().collect()
        )
        num_buckets = min(MAX_BUCKETS, MAX_WEIGHTS // max(len(languages), 1))
        partial_counts_df = map_batches(
            labelled_df.select("lang", sanitized_text()),
            lambda batch: _count_features(batch, languages, num_buckets),
            "feature bigint, language int, n double",
        )
        count_table = (
            partial_counts_df.groupBy("feature", "language").sum("n").toArrow()
        )
        features, language_ids, totals = (
            column.to_numpy() for column in count_table.columns
        )
        counts = np.zeros((num_buckets + SCRIPT_COUNT, len(languages)))
        counts[features, language_ids] = totals
        parts = np.split(counts, [num_buckets])
        ngram_freqs, script_freqs = (
            part / part.sum(axis=0).clip(min=1) for part in parts
        )
        prior = (
            ngram_freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
            + 1 / num_buckets
        )
        weights = np.log(ngram_freqs + SMOOTHING * prior).astype(np.float32)
        return cls(languages, weights, script_freqs >= MIN_SCRIPT_SHARE)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score and spans for each row, based only on its full text.

        ``spans`` cover all words and use zero-based code point offsets. Spans in a script that no
        trained language uses are labelled ``und``. ``lang_pred`` is the trained language with the
        most letters, with ties broken alphabetically. ``score`` is the fraction of letters in that
        language's spans, each weighted by its word's probability. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        result = self._result(docs.sparkSession).alias("result")
        return docs.select(doc_id(), result).select("doc_id", "result.*")

    def filter(
        self, docs: DataFrame, wanted: list[str] | None = None, min_score: float = 0.2
    ) -> DataFrame:
        """Keep documents in a ``wanted`` language that score at least ``min_score``.

        ``wanted`` defaults to all trained languages. The background model is enabled, so spans that
        match no trained language do not contribute to the score. If the model has no languages and
        ``wanted`` is None, all documents are kept.
        """
        if wanted is None and not self.languages:
            return docs
        languages = self.languages if wanted is None else wanted

        def passes_filter(result: Column) -> Column:
            return result["lang_pred"].isin(languages) & (result["score"] >= min_score)

        result = replace(self, with_background=True)._result(docs.sparkSession)
        return docs.filter(F.exists(F.array(result), passes_filter))

    def _result(self, spark: SparkSession) -> Column:
        get_model = broadcast_per_worker(spark, type(self), *vars(self).values())
        batch_bytes = CELLS_PER_BATCH // max(len(self.languages), 8)
        return apply_text_udf(
            lambda texts: get_model().label(texts), RESULT_SCHEMA, batch_bytes
        )

    def label(self, texts: pa.Array) -> Columns:
        """Compute the result columns of ``identify`` for one batch of texts."""
        words = TokenizedTexts(texts, LOWER_CASE)
        labels = np.array([*self.languages, UNDETERMINED])
        scores, letter_counts = self._word_scores(words.vocabulary)
        states = viterbi_decode(scores, words.ids, words.offsets, self.switch_penalty)
        text_ids = segment_ids(words.offsets)
        letter_counts = letter_counts[words.ids]
        flat_counts = np.bincount(
            text_ids * len(labels) + states, letter_counts, len(texts) * len(labels)
        )
        letters_per_state = flat_counts.reshape(len(texts), -1)
        totals = letters_per_state.sum(axis=1)
        letters_per_state[:, -1] = np.where(totals > 0, -1, 1)
        best_states = letters_per_state.argmax(axis=1)
        is_match = (states == best_states[text_ids]) & (states < len(self.languages))
        support = segment_sums(
            is_match * letter_counts * np.exp(scores[words.ids, states]), words.offsets
        )

        span_starts = np.flatnonzero(run_start_mask(states) | run_start_mask(text_ids))
        start, end = words.characters(
            span_starts, np.append(span_starts, len(states))[1:] - 1
        )
        lang = labels[states[span_starts]]
        spans = group_by_segment(
            text_ids[span_starts], len(texts), start=start, end=end, lang=lang
        )
        return {
            "lang_pred": labels[best_states],
            "score": support / totals.clip(min=1),
            "spans": spans,
        }

    def _word_scores(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-probabilities (per language and ``und``) and letter count."""
        scores = np.zeros((len(vocabulary), len(self.languages) + 1), np.float32)
        letter_counts, scripts = np.zeros((2, len(vocabulary)), np.int32)
        for chunk in split_by_weight(
            pc.binary_length(vocabulary), CELLS_PER_SLICE // scores.shape[1]
        ):
            spelling = Spelling(vocabulary[chunk])
            char_scores = sum(
                self.weights[bucket_ids]
                for bucket_ids in spelling.ngrams(len(self.weights))
            )
            scores[chunk, :-1] = (
                segment_sums(char_scores, spelling.offsets) / MAX_NGRAM_LENGTH
            )
            if self.with_background and self.languages:
                scores[chunk, -1] = self._background_scores(spelling)
            letter_counts[chunk] = segment_sums(
                spelling.scripts != NO_SCRIPT, spelling.offsets
            )
            scripts[chunk] = np.maximum.reduceat(
                spelling.scripts, spelling.offsets[:-1]
            )
        allows_undetermined = ~self.uses.any(axis=1) | self.with_background
        is_candidate = np.column_stack([self.uses, allows_undetermined])[scripts]
        scores[~is_candidate] = -np.inf
        scores -= np.logaddexp.reduce(scores, axis=1, keepdims=True)
        scores = np.where(is_candidate, scores.clip(UNLIKELY, 0), EXCLUDED)
        return scores * (letter_counts > 0)[:, None], letter_counts

    def _background_scores(self, spelling: "Spelling") -> np.ndarray:
        """Return each word's best score across languages, treating characters as independent."""
        num_buckets = len(self.weights)
        log_num_orders = np.float32(np.log(MAX_NGRAM_LENGTH))
        unigram_scores = (
            self.weights[next(spelling.ngrams(num_buckets))] + log_num_orders
        )
        ngram_scores, totals = np.zeros((2, *unigram_scores.shape), np.float32)
        for _ in range(MAX_NGRAM_LENGTH):
            ngram_scores += unigram_scores
            totals += (ngram_scores - log_num_orders).clip(
                min=float(np.log(BACKGROUND_FLOOR / num_buckets))
            )
            ngram_scores = np.roll(ngram_scores, 1, axis=0)
            ngram_scores[spelling.offsets[:-1]] = 0
        language_scores = segment_sums(totals, spelling.offsets) / MAX_NGRAM_LENGTH
        return language_scores.max(axis=1)


class Spelling:
    """The lowercased characters of a vocabulary, with a space after each word."""

    def __init__(self, vocabulary: pa.Array) -> None:
        code_points, self.offsets = to_code_points(vocabulary)
        self.scripts = map_code_points(code_points, script_of)
        self._symbols = map_code_points(code_points, _normalize_character).astype(
            np.uint64
        )

    def ngrams(self, num_buckets: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram ending at each character."""
        hashes = np.zeros_like(self._symbols)
        for _ in range(MAX_NGRAM_LENGTH):
            hashes = extend_hash(hashes, self._symbols)
            yield ((hashes >> 32) * num_buckets >> 32).view(np.int64)
            hashes = np.roll(hashes, 1)
            hashes[self.offsets[:-1]] = 1


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's state on the path that maximizes its text's score minus switch penalties.

    The emission score of word ``i`` is ``scores[word_ids[i], state]``. All texts are decoded
    together, longest first, so each step is a few vectorized operations over the unfinished texts.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    text_starts = offsets[np.argsort(-lengths, kind="stable")]
    positions = text_starts[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + segment_ids(step_offsets)
    step_slices = list(starmap(slice, pairwise(step_offsets.tolist())))

    # Score of the best path into each state, relative to the best path overall.
    path_scores = scores[word_ids[positions]]
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step in step_slices:
        current = path_scores[step]
        current += np.maximum(previous[: len(current)], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current

    best_states = path_scores.argmax(axis=1)
    keeps_state = path_scores >= -penalty
    rows = np.arange(len(best_states))
    next_states = best_states[:0]
    for step in reversed(step_slices):
        continuing = slice(step.start, step.start + len(next_states))
        np.copyto(
            best_states[continuing],
            next_states,
            where=keeps_state[rows[continuing], next_states],
        )
        next_states = best_states[step]
    states = np.empty_like(best_states)
    states[positions] = best_states
    return states


def _normalize_character(character: str) -> int:
    """Return the lowercase code point, mapping ASCII non-letters to a space (a word boundary)."""
    return ord(
        character.lower()[0] if character.isalpha() or not character.isascii() else " "
    )


def _count_features(
    batch: pa.RecordBatch, languages: list[str], num_buckets: int
) -> Iterator[Columns]:
    """Count features per language. Feature ids cover the n-gram buckets first, then the scripts."""
    for language in pc.unique(batch["lang"]):
        words = TokenizedTexts(
            batch["text"].filter(pc.equal(batch["lang"], language)), LOWER_CASE
        )
        spelling = Spelling(words.vocabulary)
        char_weights = np.repeat(np.bincount(words.ids), np.diff(spelling.offsets))
        ngram_counts = sum(
            np.bincount(bucket_ids, char_weights, num_buckets)
            for bucket_ids in spelling.ngrams(num_buckets)
        )
        script_counts = np.bincount(spelling.scripts, char_weights, SCRIPT_COUNT)
        script_counts[NO_SCRIPT] = 0
        counts = np.concatenate([ngram_counts, script_counts])
        feature_ids = np.flatnonzero(counts)
        language_ids = np.full(len(feature_ids), languages.index(language.as_py()))
        yield {
            "feature": feature_ids,
            "language": language_ids,
            "n": counts[feature_ids],
        }

"""Toxicity scoring with a weighted lexicon.

Texts and the lexicon are normalized the same way, and one Aho-Corasick automaton finds all terms
and exception phrases in a single pass. Scoring requires no shuffle. See ``lexicon_learning`` to
fit a lexicon to labeled data.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import lengths_to_offsets, segment_sums
from tallyboard.llm.documents import (
    Columns,
    doc_id,
    broadcast_per_worker,
    apply_text_udf,
)
from tallyboard.llm.folding import (
    AMBIGUOUS_DIGIT,
    AMBIGUOUS_LETTERS,
    normalize_phrase,
    normalize_words,
)
from tallyboard.llm.words import LOWER_CASE, TokenizedTexts, as_strings

# A trailing wildcard makes a term a prefix match.
WILDCARD = "*"
# Harmless English phrases that contain a word which is also used as an insult.
COMMON_EXCEPTIONS = (
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)
# Added to the word count so that one low-weight term does not flag a very short text as toxic.
SMOOTHING_WORDS = 50

MATCHES_SCHEMA = "n_words bigint, weight double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted terms, allowlisted exception phrases, and the density that scores 0.5.

    Terms and phrases match one or more whole words; a trailing ``*`` prefix-matches the last word.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = COMMON_EXCEPTIONS
    toxic_density: float = 0.002

    def score(self, docs: DataFrame) -> DataFrame:
        """Return a toxicity ``score`` between 0 and 1 per input row, based only on its full text.

        Also returns doc_id, n_words, the distinct matched ``terms``, the total match ``weight``
        and its ``density`` per word. If several terms start at the same word, only the one with
        the highest weight counts, and ties go to the longest. A null or empty text scores 0.
        """
        get_matcher = self.matcher(docs.sparkSession)
        hits = apply_text_udf(
            lambda texts: _summarize_matches(texts, get_matcher()), MATCHES_SCHEMA
        )
        matches_df = docs.select(doc_id(), hits.alias("hits")).select(
            "doc_id", "hits.*"
        )
        density = F.col("weight") / (F.col("n_words") + SMOOTHING_WORDS)
        score = density / (density + self.toxic_density)
        return matches_df.withColumns({"density": density, "score": score})

    def matcher(self, spark: SparkSession) -> Callable[[], "Matcher"]:
        """Broadcast the lexicon and return a function that tasks call to get its ``Matcher``."""
        return broadcast_per_worker(
            spark, Matcher, dict(self.weights), list(self.exceptions)
        )


class TermMatch(NamedTuple):
    """A term match in normalized text, spanning whole words. Exception phrases have weight 0."""

    start: int
    weight: float
    end: int
    term: str


class Matcher:
    """Finds lexicon terms in normalized text."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]) -> None:
        entries = defaultdict(list)
        for term, weight in (dict(weights) | dict.fromkeys(exceptions, 0.0)).items():
            if phrase := normalize_phrase(term):
                pattern = f" {phrase}" if term.endswith(WILDCARD) else f" {phrase} "
                entries[_normalize_ambiguous_chars(pattern)].append(
                    (pattern, weight, term)
                )
        self._automaton = ahocorasick.Automaton()
        for key, candidates in entries.items():
            self._automaton.add_word(key, candidates)
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> list[TermMatch]:
        """Return the highest-weight match at each word, skipping those inside exception phrases."""
        best_by_start, exception_end = {}, 0
        for hit in sorted(self.matches(normalized_text)):
            if not hit.weight:
                exception_end = max(exception_end, hit.end)
            elif hit.end > exception_end:
                best_by_start[hit.start] = hit
        return list(best_by_start.values())

    def matches(self, normalized_text: str) -> Iterator[TermMatch]:
        """Yield every occurrence of a term or an exception phrase."""
        padded = f" {normalized_text} "
        for last_index, candidates in (
            self._automaton.iter(_normalize_ambiguous_chars(padded))
            if len(self._automaton)
            else ()
        ):
            for pattern, weight, term in candidates:
                start = last_index + 1 - len(pattern)
                char_pairs = zip(padded[start : last_index + 1], pattern)
                if all(
                    actual in (expected, AMBIGUOUS_DIGIT)
                    for actual, expected in char_pairs
                ):
                    yield TermMatch(
                        start, weight, padded.index(" ", last_index) - 1, term
                    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize the words of each text and join them with single spaces."""
    words = TokenizedTexts(texts, LOWER_CASE)
    normalized = pa.array(
        normalize_words(list(as_strings(words.vocabulary))), pa.string()
    )
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[words.ids]
    offsets = lengths_to_offsets(segment_sums(is_nonempty, words.offsets)).astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, normalized.take(words.ids[is_nonempty])), " "
    )


def _normalize_ambiguous_chars(text: str) -> str:
    """Replace each letter that the digit 1 can represent with that digit."""
    for letter in AMBIGUOUS_LETTERS:
        text = text.replace(letter, AMBIGUOUS_DIGIT)
    return text


def _summarize_matches(texts: pa.Array, matcher: Matcher) -> Columns:
    normalized = as_strings(normalize_texts(texts))
    hits_per_text = [matcher.hits(text) for text in normalized]
    return {
        "n_words": [text.count(" ") + bool(text) for text in normalized],
        "weight": [sum(hit.weight for hit in hits) for hits in hits_per_text],
        "terms": [sorted({hit.term for hit in hits}) for hits in hits_per_text],
    }

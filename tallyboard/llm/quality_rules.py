"""Rule-based quality filtering: remove lines that violate a rule, then evaluate the document.

Each rule is a Spark expression over a single line, so callers can replace or extend the rules.
Documents are processed independently, with no shuffle.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import (
    extend_hash,
    segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from tallyboard.llm.documents import Columns, doc_id, apply_text_udf, sanitized_text
from tallyboard.llm.words import PRESERVE_CASE, TokenizedTexts, as_bytes

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

# Terminal punctuation. It must precede whitespace or the line end, except in unspaced scripts.
SENTENCE_END = r"""[.!?…؟।։።]["')\]»“”’]*+(?!\S)|[。！？]"""
NOISE_MARKS = "[#*$%&|<>!?=~^]"
MENU_SEPARATOR = " [|>/»›·•] "
# Lowercase navigation labels, matched against the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Lowercase phrases from legal notices and website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
MAX_MENU_ENTRY_LENGTH = 30
MAX_NOTICE_LENGTH = 300

STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

LineRule = Callable[[Column], Column]


def is_navigation(line: Column) -> Column:
    """Match a menu label, or three or more short entries delimited by menu separators."""
    n_entries = F.regexp_count(line, F.lit(MENU_SEPARATOR)) + 1
    is_label = F.btrim(F.lower(line), F.lit(" \t\r.!:»>")).isin(*MENU_LABELS)
    return (F.length(line) <= MAX_MENU_ENTRY_LENGTH * n_entries) & (
        (n_entries >= 3) | is_label
    )


def is_boilerplate(line: Column) -> Column:
    """Match a short line with a boilerplate phrase. Long lines are more likely real content."""

    def has_phrase(lowercase_line: Column) -> Column:
        return reduce(or_, map(lowercase_line.contains, BOILERPLATE_PHRASES))

    return (F.length(line) <= MAX_NOTICE_LENGTH) & F.exists(
        F.array(F.lower(line)), has_phrase
    )


def is_badly_punctuated(line: Column) -> Column:
    """Match a line with no terminal punctuation, or with over 10% (and over 3) noise characters."""
    allowed_marks = F.greatest(F.length(line) / 10, F.lit(3))
    return ~line.rlike(SENTENCE_END) | (
        F.regexp_count(line, F.lit(NOISE_MARKS)) > allowed_marks
    )


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.5,
) -> DataFrame:
    """Return the statistics, ``clean_text`` and ``kept`` flag for each input row.

    Statistics are computed on the full text before cleaning. ``base_failed`` flags texts with fewer
    than 20 words, or with over 30% of their words in repeated 8-grams. ``removed_by`` lists the
    first rule each removed line violates; blank lines are preserved. A document is kept if it
    passes the base checks and ``lost_share``, the fraction of characters removed, is at most
    ``max_lost_share``. Null or empty texts have all-zero statistics and fail the base checks.
    """
    texts = docs.select(
        doc_id(),
        sanitized_text(),
        apply_text_udf(_compute_statistics, STATISTICS_SCHEMA),
    )
    lines = F.transform(
        F.split("text", "\n"), lambda line: _apply_line_rules(line, rules)
    )
    annotated = texts.toDF("doc_id", "text", "base").select(
        "doc_id", "base.*", lines.alias("lines")
    )

    valid_lines = F.filter("lines", lambda line: line["rule"].isNull())
    removed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    lost_share = F.zeroifnull(
        F.try_divide(_total_length(removed_lines), _total_length(F.col("lines")))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= max_lost_share),
        "lost_share": lost_share,
        "removed_by": removed_lines["rule"],
        "clean_text": F.array_join(valid_lines["text"], "\n"),
    }
    return annotated.withColumns(result_columns).drop("lines")


def _apply_line_rules(line: Column, rules: Mapping[str, LineRule]) -> Column:
    violated_rule = F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
    for name, rule in rules.items():
        violated_rule = violated_rule.when(rule(line), name)
    return F.struct(
        line.alias("text"), F.length(line).alias("length"), violated_rule.alias("rule")
    )


def _total_length(lines: Column) -> Column:
    return F.aggregate(lines["length"], F.lit(0), lambda total, length: total + length)


def _compute_statistics(texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts, PRESERVE_CASE)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()
    return {
        "n_words": words.counts(),
        "word_chars": segment_sums(lengths[words.ids], words.offsets),
        "n_symbols": segment_sums(symbol_counts[words.ids], words.offsets),
        "n_dup_lines": [_count_duplicate_lines(text) for text in as_bytes(texts)],
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    word_hashes = extend_hash(
        segment_ids(words.offsets).astype(np.uint64), words.ids.astype(np.uint64)
    )
    starts = concat_ranges(
        words.offsets[:-1], (words.counts() - REPEAT_WINDOW + 1).clip(min=0)
    )
    windows = pa.array(window_hashes(word_hashes, REPEAT_WINDOW)[starts])
    window_ids = windows.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeated_starts + shift] = True
    return covered

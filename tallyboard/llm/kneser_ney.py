"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1999).

Lower orders use continuation counts: the number of distinct tokens that precede an n-gram. Each
order has three discounts, for counts of 1, 2 and 3+. A context's discounted mass is the
interpolation weight of the next lower order. Unigrams are interpolated with a uniform distribution
over the vocabulary plus one unknown token, or with priors supplied by the tokenizer.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyboard.llm.arrays import concat_ranges, segment_sums
from tallyboard.llm.blocks import Tokenizer, lower_case_words
from tallyboard.llm.documents import Columns, doc_id, sanitized_text
from tallyboard.llm.ngrams import (
    UNKNOWN,
    NgramExtensions,
    TokenValues,
    validate_order,
    score_texts,
    stored_corpus,
)
from tallyboard.llm.sharded import ShardedTable, store_table
from tallyboard.session import unique_work_dir
from tallyboard.sources.filesystem import scratch_folder

# Used when an order's counts are too sparse or too skewed to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Value indices for an n-gram: its count and, as a context, the total count of its continuations
# and the sum of their discounts. Highest-order n-grams are never contexts, so they only have COUNT.
COUNT, TOTAL, FREED = range(3)

PERPLEXITY_SCHEMA = "n_tokens bigint, perplexity double"


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model. ``discounts[n, r]`` is subtracted from an n-gram count of r."""

    table: ShardedTable
    order: int
    discounts: np.ndarray
    distinct_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, tokenize: Tokenizer = lower_case_words
    ) -> Self:
        """Fit the model on the ``text`` column and store it in the shared work directory."""
        validate_order(order)
        spark = docs.sparkSession
        discounts = np.zeros((order + 1, 4))
        with scratch_folder(spark) as scratch_dir:
            with stored_corpus(docs, tokenize) as corpus:
                ngram_counts = [corpus.count(order, f"{scratch_dir}/order-{order}")]
                for n in range(order, 0, -1):
                    histogram = ngram_counts[-1].tally()
                    discounts[n] = modified_discounts(histogram)
                    terms_fn, path = (
                        partial(_compute_lower_order_terms, discounts[n]),
                        f"{scratch_dir}/order-{n - 1}",
                    )
                    ngram_counts.append(
                        corpus.sum_followers(n - 1, ngram_counts[-1:], terms_fn, path)
                    )
            rows = store_table(ngram_counts, unique_work_dir(spark, "kneser-ney"))
        table = ShardedTable(rows, corpus.shards, widths=(3,) * order + (1,))
        return cls(table, order, discounts, int(histogram.sum()))

    def score(
        self,
        docs: DataFrame,
        tokenize: Tokenizer = lower_case_words,
        keep_cols: tuple[str, ...] = (),
        with_priors: bool = False,
        with_left_out: bool = False,
    ) -> DataFrame:
        """Return doc_id, the columns in ``keep_cols``, n_tokens and perplexity per input row.

        Every text has an end token, so a null or empty text has one token. A model fitted on an
        empty corpus gives every text a perplexity of 1. Set ``with_priors`` if the tokenizer
        supplies ``priors``, a log-probability per token code, to replace the uniform distribution.

        ``with_left_out`` adds ``left_out``: a training text's leave-one-out perplexity, using the
        same discounts and priors. It is only meaningful for training texts, and is null if the
        text has an unseen word or there are no other training texts.
        """
        texts = docs.select(doc_id(), *keep_cols, sanitized_text())
        evaluate = partial(
            _evaluate, self.discounts, self.distinct_tokens, with_priors, with_left_out
        )
        extra_fields = ("priors",) if with_priors else ()
        schema = PERPLEXITY_SCHEMA + (", left_out double" if with_left_out else "")
        return score_texts(texts, tokenize, self.table, evaluate, schema, extra_fields)


def modified_discounts(tally: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from a count-of-counts histogram."""
    counts = np.arange(1, 4)
    if tally[1:5].all():
        base_discount = tally[1] / (tally[1] + 2 * tally[2])
        estimates = (
            counts - (counts + 1) * base_discount * tally[counts + 1] / tally[counts]
        )
        if np.all(estimates > 0):
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts.astype(np.int64), mode="clip")


def _compute_lower_order_terms(
    discounts: np.ndarray, followers: NgramExtensions
) -> list[np.ndarray]:
    """Compute one block's lower-order partial sums. N-grams that start a text keep raw counts."""
    occurrences = np.concatenate([followers.suffixes, followers.openings])
    total = followers.per_context(followers.counts)
    discount_mass = followers.per_context(
        _lookup_discounts(followers.counts, discounts)
    )
    return [np.bincount(occurrences, minlength=followers.size), total, discount_mass]


def _evaluate(
    discounts: np.ndarray,
    distinct_tokens: int,
    with_priors: bool,
    with_left_out: bool,
    tokens: TokenValues,
) -> Columns:
    perplexity_fn = partial(
        _compute_perplexities, discounts, distinct_tokens, with_priors
    )
    columns = {"n_tokens": np.diff(tokens.offsets), "perplexity": perplexity_fn(tokens)}
    if with_left_out:
        is_word = tokens.of_code(tokens.block["codes"] != UNKNOWN, of_end=True)
        all_known = (
            segment_sums(is_word & (tokens.of_gram(1, COUNT) == 0), tokens.offsets) == 0
        )
        held_out_tokens = tokens.apart(all_known)
        left_out = np.full(len(all_known), np.nan)
        _apply_leave_one_out(discounts, held_out_tokens)
        has_other_texts = (
            held_out_tokens.of_gram(1, COUNT)[held_out_tokens.offsets[1:] - 1] > 0
        )
        with np.errstate(divide="ignore"):
            left_out[all_known] = np.where(
                has_other_texts, perplexity_fn(held_out_tokens), np.nan
            )
        columns["left_out"] = pa.array(left_out, mask=np.isnan(left_out))
    return columns


def _apply_leave_one_out(discounts: np.ndarray, tokens: TokenValues) -> None:
    """Subtract each text's counts in place from its own copy of the values, highest order first.

    An n-gram unique to the text drops to zero, which decrements its suffix's continuation count.
    """
    lengths = np.diff(tokens.offsets)
    positions = concat_ranges(np.ones_like(lengths), lengths)
    is_counted = np.ones(tokens.offsets[-1], bool)
    for n in range(len(discounts) - 1, 0, -1):
        ngrams = tokens.grams[n]
        values = tokens.values[n]
        context_values = tokens.values[n - 1]
        ends = np.full(len(values), -1)
        ends[ngrams] = np.arange(len(ngrams))
        rows = np.flatnonzero(ends >= 0)
        ends, counts = ends[rows], values[rows, COUNT]
        remaining = (counts - np.bincount(ngrams, is_counted)[rows]).clip(min=0)
        values[rows, COUNT] = remaining

        contexts = tokens.before[n - 1][ends]
        discount_delta = _lookup_discounts(counts, discounts[n]) - _lookup_discounts(
            remaining, discounts[n]
        )
        context_values[:, TOTAL] -= np.bincount(
            contexts, counts - remaining, len(context_values)
        )
        context_values[:, FREED] -= np.bincount(
            contexts, discount_delta, len(context_values)
        )

        # At the next lower order, the n-gram that begins with the start token uses its raw count.
        is_counted = positions == n - 2
        is_counted[ends[(counts > 0) & (remaining == 0)]] = True


def _compute_perplexities(
    discounts: np.ndarray, distinct_tokens: int, with_priors: bool, tokens: TokenValues
) -> np.ndarray:
    probability = np.full(tokens.offsets[-1], 1 / (distinct_tokens + 1))
    if with_priors and distinct_tokens:
        log_priors = tokens.of_code(tokens.block["priors"], of_end=-np.inf)
        probability = np.exp(log_priors, dtype=np.float64)
    for n in range(1, len(discounts)):
        counts = tokens.of_gram(n, COUNT)
        total = tokens.of_context(n, TOTAL)
        numerator = counts - _lookup_discounts(counts, discounts[n])
        numerator += tokens.of_context(n, FREED) * probability
        np.divide(numerator, total, out=probability, where=total > 0)
    return np.exp(
        -segment_sums(np.log(probability), tokens.offsets) / np.diff(tokens.offsets)
    )

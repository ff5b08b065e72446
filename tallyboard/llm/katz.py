"""A back-off language model with Good-Turing discounts (Katz, 1987).

An observed n-gram's probability is its discounted count over its context's total. The discounted
mass is redistributed to all other words in proportion to their lower-order probability, and the
back-off weight normalizes the sum to exactly 1. The mass discounted from unigrams is the
out-of-vocabulary probability. There is no pruning and the vocabulary is open, so the model grows
with the corpus. It is stored in a sharded table; the driver holds only the discounts and two totals.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import segment_sums
from tallyboard.llm.blocks import split_documents, lower_case_words
from tallyboard.llm.documents import Columns, doc_id, sanitized_text
from tallyboard.llm.ngrams import (
    Corpus,
    NgramExtensions,
    TokenValues,
    validate_order,
    score_texts,
    stored_corpus,
)
from tallyboard.llm.sharded import (
    TABLE_SCHEMA,
    MAX_HISTOGRAM_COUNT,
    ShardedTable,
    ShardedSums,
    store_table,
)
from tallyboard.llm.storage import LARGE_ROW_OPTIONS
from tallyboard.operators.frames import union_all
from tallyboard.session import unique_work_dir
from tallyboard.sources.filesystem import scratch_folder

# Counts above this are considered reliable and are not discounted.
LARGEST_DISCOUNTED = 5
# Value indices for an n-gram: its count and, as a context, the total count of its continuations,
# the mass discounted from them, and the discounted counts of the same words at the next lower
# order. Highest-order n-grams are never contexts, so they only have COUNT.
COUNT, TOTAL, FREED, COVERED = range(4)
# Scoring training text uses only an n-gram's count and, as the last value, its denominator excess.
SURPLUS = -1
# N-grams take more space than their text, so a large corpus is scored in up to this many parts.
# Each part reads the model once and frees its disk space before the next starts.
SCORING_PARTS = 4

SUMMARY_SCHEMA = (
    "shards int, discounts array<array<double>>, tokens bigint, distinct_tokens bigint"
)
SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``discounts[n, r]`` is the discount factor for n-grams with count r."""

    table: ShardedTable
    discounts: np.ndarray
    tokens: int
    distinct_tokens: int
    training_scores: DataFrame | None = None

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, with_scores: bool = False) -> Self:
        """Fit the model on the ``text`` column and store it in the shared work directory.

        Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. A null
        or empty text has only that token. Duplicate rows are counted each time.

        ``with_scores`` sets ``training_scores`` to the output of ``score`` on the training rows.
        This is much cheaper, because fitting has already joined the counts back to these texts.
        """
        validate_order(order)
        spark = docs.sparkSession
        ngram_counts = []
        context_sums = []
        histograms = np.zeros((order + 1, MAX_HISTOGRAM_COUNT + 1))
        id_columns = [doc_id()] if with_scores else []
        count_fn, excess_fn = (
            (_get_counts, _denominator_excess) if with_scores else (None, None)
        )
        with scratch_folder(spark) as scratch_dir:
            with stored_corpus(docs, lower_case_words, *id_columns) as corpus:
                for n in range(1, order + 1):
                    path = f"{scratch_dir}/counts-{n}"
                    ngram_counts.append(
                        corpus.count(n, path, keep_table=n == order, answer=count_fn)
                    )
                    histograms[n] = ngram_counts[-1].tally()
                    discounts = np.stack(
                        [good_turing_discounts(histogram) for histogram in histograms]
                    )
                    terms_fn, path = (
                        partial(_compute_context_terms, discounts, n),
                        f"{scratch_dir}/contexts-{n}",
                    )
                    context_sums.append(
                        corpus.sum_followers(
                            n - 1, ngram_counts[-2:], terms_fn, path, excess_fn
                        )
                    )
                totals, scores = (
                    ngram_counts[0].total(),
                    int(histograms[1].sum()),
                ), None
                if with_scores:
                    scores = _compute_training_scores(
                        corpus, ngram_counts, context_sums, discounts, *totals
                    )
            rows = store_table(
                [*context_sums, ngram_counts[-1]], unique_work_dir(spark, "katz")
            )
        return cls(_build_table(rows, corpus.shards, order), discounts, *totals, scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        num_shards, discounts, *totals = spark.read.parquet(f"{path}/summary").first()
        rows = spark.read.schema(TABLE_SCHEMA).parquet(f"{path}/orders")
        return cls(
            _build_table(rows, num_shards, len(discounts) - 1),
            np.array(discounts),
            *totals,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.table.rows.write.options(**LARGE_ROW_OPTIONS).parquet(f"{path}/orders")
        summary = [
            (
                self.table.shards,
                self.discounts.tolist(),
                self.tokens,
                self.distinct_tokens,
            )
        ]
        spark = self.table.rows.sparkSession
        spark.createDataFrame(summary, SUMMARY_SCHEMA).write.parquet(f"{path}/summary")

    def score(self, docs: DataFrame, max_parts: int = SCORING_PARTS) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score, score and train_tokens per input row.

        ``score`` is the log10 probability of the full text and is finite for any length.
        ``base_score`` is the same under an add-one unigram baseline. ``n_known`` counts the tokens
        seen in training. A model fitted on an empty corpus has no vocabulary and scores all texts 0.

        Each part reads the whole model, so lower ``max_parts`` for inputs much smaller than the
        training corpus.
        """
        probability = partial(_backoff_probability, discounts=self.discounts)
        evaluate = partial(
            _evaluate, probability, self.tokens + self.distinct_tokens + 1
        )
        scores = (
            score_texts(part, lower_case_words, self.table, evaluate, SCORE_SCHEMA)
            for part in split_documents(
                docs.select(doc_id(), sanitized_text()), max_parts
            )
        )
        return union_all(*scores).withColumn(
            "train_tokens", F.lit(self.tokens).cast("bigint")
        )


def good_turing_discounts(tally: np.ndarray) -> np.ndarray:
    """Estimate discount factors, indexed by count, from a count-of-counts histogram.

    The last factor applies to all higher counts. Sparse or heavily duplicated text can put a factor
    outside (0, 1). The discount cutoff is then lowered, and as a last resort singletons are halved.
    """
    factors = np.ones(LARGEST_DISCOUNTED + 2)
    for cutoff in range(LARGEST_DISCOUNTED, 1, -1):
        counts = np.arange(1, cutoff + 1)
        correction = (cutoff + 1) * tally[cutoff + 1]
        if tally[counts].all() and correction < tally[1]:
            ratios = (counts + 1) * tally[counts + 1] / (counts * tally[counts])
            estimates = (ratios * tally[1] - correction) / (tally[1] - correction)
            if np.all((estimates > 0) & (estimates < 1)):
                factors[counts] = estimates
                return factors
    factors[1] = 0.5
    return factors


def _apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors.take(counts.astype(np.int64), mode="clip")


def _build_table(rows: DataFrame, num_shards: int, order: int) -> ShardedTable:
    return ShardedTable(rows, num_shards, widths=(4,) * order + (1,))


def _compute_context_terms(
    discounts: np.ndarray, n: int, followers: NgramExtensions
) -> list[np.ndarray]:
    """Compute one block's partial sums for the contexts of its n-grams."""
    counts = followers.counts
    lower_counts, is_owned = followers.read_shorter() if n > 1 else (np.zeros(1), False)
    discount_mass = counts - _apply_discounts(counts, discounts[n])
    covered_mass = _apply_discounts(
        lower_counts.take(followers.suffixes), discounts[n - 1]
    )
    return [
        lower_counts * is_owned,
        *map(followers.per_context, [counts, discount_mass, covered_mass]),
    ]


def _get_counts(values: np.ndarray) -> np.ndarray:
    return values[:, COUNT]


def _denominator_excess(values: np.ndarray) -> np.ndarray:
    """Return how much each context's denominator exceeds its count, which is almost always 0.

    The exceptions are contexts with a pseudocount, and the empty context and start token, which
    have no count. An n-gram that ends with the end token is never a context.
    """
    denominator = values[:, TOTAL] + (values[:, FREED] == 0)
    return (denominator - values[:, COUNT]).clip(min=0)


def _compute_training_scores(
    corpus: Corpus,
    counted: list[ShardedSums],
    context_sums: list[ShardedSums],
    discounts: np.ndarray,
    tokens: int,
    distinct_tokens: int,
) -> DataFrame:
    sums_by_order = [
        context_sums[:1],
        *map(list, zip(counted, context_sums[1:])),
        counted[-1:],
    ]
    probability = partial(_seen_probability, discounts=discounts)
    evaluate = partial(_evaluate, probability, tokens + distinct_tokens + 1)
    scores = corpus.score(sums_by_order, evaluate, f"doc_id bigint, {SCORE_SCHEMA}")
    return scores.withColumn("train_tokens", F.lit(tokens).cast("bigint"))


def _evaluate(
    probability: Callable[[TokenValues], np.ndarray],
    base_divisor: int,
    tokens: TokenValues,
) -> Columns:
    unigram_counts = tokens.of_gram(1, COUNT)
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": segment_sums(unigram_counts > 0, tokens.offsets),
        "base_score": segment_sums(
            np.log10((unigram_counts + 1) / base_divisor), tokens.offsets
        ),
        "score": segment_sums(np.log10(probability(tokens)), tokens.offsets),
    }


def _backoff_probability(tokens: TokenValues, discounts: np.ndarray) -> np.ndarray:
    """Of each token after those before it. Only an unknown word backs off below the unigrams.

    A context that frees nothing, since all its counts are reliable or it was never seen, is
    credited one unseen word instead.
    """
    probability = np.ones(tokens.offsets[-1])
    denominator = 1.0
    for n in range(1, len(discounts)):
        probability /= 1 - tokens.of_context(n, COVERED) / denominator
        discount_mass = tokens.of_context(n, FREED)
        pseudocount = discount_mass == 0
        probability *= discount_mass + pseudocount
        counts = tokens.of_gram(n, COUNT)
        denominator = tokens.of_context(n, TOTAL) + pseudocount
        probability = (
            np.where(counts > 0, _apply_discounts(counts, discounts[n]), probability)
            / denominator
        )
    return probability


def _seen_probability(tokens: TokenValues, discounts: np.ndarray) -> np.ndarray:
    """Return token probabilities for training text, where all n-grams are seen and none back off."""
    probability = np.ones(tokens.offsets[-1])
    for n in range(1, len(discounts)):
        counts = tokens.of_gram(n, COUNT)
        denominator = tokens.of_context(n, SURPLUS) + (
            tokens.of_context(n, COUNT) if n > 1 else 0
        )
        np.divide(
            _apply_discounts(counts, discounts[n]),
            denominator,
            out=probability,
            where=counts > 0,
        )
    return probability

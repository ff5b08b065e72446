"""Fit a toxicity lexicon to labelled documents.

Words and word stems that are far more frequent in toxic text become terms. Terms are counted by
distinct context, so that duplicates of one toxic document do not turn all of its rare words into
terms. A bigram that is common in clean text and never occurs in toxic text becomes an exception.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyboard.llm.documents import (
    Columns,
    doc_id,
    map_batches,
    sample_per_label,
    sanitized_text,
)
from tallyboard.llm.storage import store
from tallyboard.llm.toxicity import (
    COMMON_EXCEPTIONS,
    WILDCARD,
    Lexicon,
    Matcher,
    normalize_texts,
)
from tallyboard.llm.words import PRESERVE_CASE, TokenizedTexts, as_strings
from tallyboard.operators.lookup import Lookup
from tallyboard.sources.filesystem import scratch_folder

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
MAX_TERM_LENGTH = 64
# Minimum lift (toxic-to-clean frequency ratio) for candidates and for final terms.
CANDIDATE_LIFT, TERM_LIFT = 3, 8
# Minimum log-likelihood ratio for candidates and for final terms.
CANDIDATE_EVIDENCE, TERM_EVIDENCE = 5, 10
# Minimum number of clean contexts for a bigram to become an exception.
EXCEPTION_CONTEXTS = 3
DENSITY_BINS_PER_DOUBLING = 4

CONTEXT_COLUMNS = ("term", "before", "word", "after", "toxic")
CONTEXT_SCHEMA = "term string, before string, word string, after string, toxic boolean"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 12_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Fit a lexicon on about ``docs_per_label`` documents per value of ``labels.toxic``.

    Null labels and labels without a matching document are ignored. If a document has several
    labels, the maximum is used. Without both toxic and clean text, the lexicon is empty and scores
    all texts 0. Terms and exceptions are each capped at ``max_terms`` to bound the broadcast size.
    """
    doc_labels_df = labels.groupBy(doc_id()).agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    sampled_labels = Lookup(
        sample_per_label(doc_labels_df.dropna(), "toxic", docs_per_label)
    )
    with scratch_folder(docs.sparkSession) as folder:
        texts_df = docs.select(doc_id(), "text").join(sampled_labels.hinted(), "doc_id")
        sample_df = store(
            texts_df.select("doc_id", "toxic", sanitized_text()), f"{folder}/sample"
        )
        word_counts_df = store(_count_words(sample_df), f"{folder}/words")
        totals = word_counts_df.agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ).first()
        if not all(totals):
            return Lexicon({})
        candidates_df = _select_discriminative_terms(
            _with_stems(word_counts_df), totals, CANDIDATE_LIFT, CANDIDATE_EVIDENCE
        )
        candidate_lexicon = Lexicon(dict(candidates_df.take(max_terms)), exceptions=())
        contexts_df = store(
            _collect_contexts(sample_df, candidate_lexicon), f"{folder}/contexts"
        )
        exceptions = Lookup(_learn_exceptions(contexts_df).limit(max_terms))
        terms_df = _select_discriminative_terms(
            _count_excluding_exceptions(contexts_df, exceptions),
            totals,
            TERM_LIFT,
            TERM_EVIDENCE,
        )
        phrases = sorted(
            {*COMMON_EXCEPTIONS, *(row.phrase for row in exceptions.rows.collect())}
        )
        return _calibrate_lexicon(
            Lexicon(dict(terms_df.take(max_terms)), phrases), sample_df, sampled_labels
        )


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list[Columns]:
        words = TokenizedTexts(normalize_texts(batch["text"]), PRESERVE_CASE)
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), words.counts()
        )
        toxic_counts = np.bincount(words.ids[is_toxic], minlength=len(words.vocabulary))
        return [
            {
                "term": words.vocabulary,
                "toxic": toxic_counts,
                "clean": np.bincount(words.ids) - toxic_counts,
            }
        ]

    return _sum_by_term(
        map_batches(sample_df, count_batch, "term string, toxic bigint, clean bigint")
    )


def _with_stems(word_counts_df: DataFrame) -> DataFrame:
    stems = [
        F.when(
            F.length("term") >= length,
            F.concat(F.left("term", F.lit(length)), F.lit(WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    full_word = F.when(F.length("term") <= MAX_TERM_LENGTH, F.col("term"))
    return _sum_by_term(
        word_counts_df.withColumn(
            "term", F.explode(F.array(full_word, *stems))
        ).dropna()
    )


def _sum_by_term(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_discriminative_terms(
    counts_df: DataFrame, totals: Row, min_lift: float, min_llr: float
) -> DataFrame:
    """Return terms significantly more frequent in toxic text, with their log lift.

    Terms are sorted by descending log-likelihood ratio (LLR).
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    lift = (toxic / totals.toxic) / ((clean + 0.5) / totals.clean)

    def llr_component(count: Column, total: int) -> Column:
        return count * F.log(
            F.greatest(count, F.lit(1)) / (toxic + clean) * (sum(totals) / total)
        )

    llr = llr_component(toxic, totals.toxic) + llr_component(clean, totals.clean)
    significant_df = counts_df.filter((lift >= min_lift) & (llr >= min_llr))
    return significant_df.orderBy(llr.desc(), "term").select("term", F.log(lift))


def _collect_contexts(sample_df: DataFrame, candidate_lexicon: Lexicon) -> DataFrame:
    """Return the distinct contexts of each candidate term, with one word on either side."""
    get_matcher = candidate_lexicon.matcher(sample_df.sparkSession)

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = zip(
            as_strings(normalize_texts(batch["text"])), batch["toxic"].to_pylist()
        )
        rows = {
            (*context, toxic)
            for text, toxic in texts
            for context in _iter_match_contexts(text, get_matcher())
        }
        if rows:
            yield dict(zip(CONTEXT_COLUMNS, zip(*rows)))

    return map_batches(sample_df, extract_contexts, CONTEXT_SCHEMA).distinct()


def _iter_match_contexts(
    normalized_text: str, matcher: Matcher
) -> Iterator[tuple[str, str, str, str]]:
    padded = f" {normalized_text}  "
    for start, _, end, term in matcher.matches(normalized_text):
        before = padded[padded.rfind(" ", 0, start) + 1 : start]
        yield term, before, normalized_text[start:end], padded[
            end + 2 : padded.index(" ", end + 2)
        ]


def _context_bigrams() -> list[Column]:
    """Return the matched word's left and right bigrams, which are null at a text boundary."""
    before, after = (F.nullif(side, F.lit("")) for side in ("before", "after"))
    return [F.concat(before, F.lit(" "), "word"), F.concat("word", F.lit(" "), after)]


def _learn_exceptions(contexts_df: DataFrame) -> DataFrame:
    phrase = F.explode(F.array(*_context_bigrams())).alias("phrase")
    phrases_df = contexts_df.drop("term").distinct().select(phrase, "toxic")
    eligible_df = phrases_df.filter(
        (F.length("phrase") <= 2 * MAX_TERM_LENGTH) & ~F.col("phrase").contains("#")
    )
    counts_df = eligible_df.groupBy("phrase").agg(
        F.count("*").alias("uses"), F.max("toxic").alias("toxic")
    )
    clean_only_df = counts_df.filter(
        ~F.col("toxic") & (F.col("uses") >= EXCEPTION_CONTEXTS)
    )
    return clean_only_df.orderBy(F.desc("uses"), "phrase").select("phrase")


def _count_excluding_exceptions(
    contexts_df: DataFrame, exceptions: Lookup
) -> DataFrame:
    for bigram in _context_bigrams():
        contexts_df = exceptions.join_hot_keys(
            contexts_df.withColumn("phrase", bigram), ["phrase"], "anti"
        )
    toxic = F.count_if("toxic").alias("toxic")
    clean = F.count_if(~F.col("toxic")).alias("clean")
    return contexts_df.groupBy("term").agg(toxic, clean)


def _calibrate_lexicon(
    lexicon: Lexicon, sample_df: DataFrame, labels: Lookup
) -> Lexicon:
    """Map a score of 0.5 to the midpoint of the density gap that best separates the two classes."""
    scores_df = (
        lexicon.score(sample_df)
        .filter(F.col("density") > 0)
        .join(labels.hinted(), "doc_id")
    )
    density_bin = (
        F.floor(F.log2("density") * DENSITY_BINS_PER_DOUBLING)
        / DENSITY_BINS_PER_DOUBLING
    )
    gain = F.sum(F.when(F.col("toxic"), 1).otherwise(-1))
    bins = sorted(scores_df.groupBy(density_bin).agg(gain).collect(), reverse=True)
    if not bins:
        return lexicon
    bin_edges, gains = zip(*bins, (bins[-1][0] - 1, -math.inf))
    cutoff_index = int(np.argmax(list(accumulate(gains))))
    gap = (
        bin_edges[cutoff_index],
        bin_edges[cutoff_index + 1] + 1 / DENSITY_BINS_PER_DOUBLING,
    )
    return replace(lexicon, toxic_density=2 ** (sum(gap) / 2))

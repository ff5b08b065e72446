"""Perplexity-based quality filtering with a Kneser-Ney model trained on trusted text.

The vocabulary contains every training word, with case preserved. Unigrams back off to a spelling
model, which penalizes an out-of-vocabulary word more the less it resembles the trusted words.

All trusted texts are used both to train the model and to calibrate the thresholds. Calibration
uses leave-one-out scores, so each text represents high-quality text that the model has not seen.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.llm.arrays import run_start_mask
from tallyboard.llm.blocks import split_documents
from tallyboard.llm.documents import doc_id, sanitized_text, exclude_documents
from tallyboard.llm.kneser_ney import KneserNeyModel
from tallyboard.llm.near_copies import fingerprint, select_representatives
from tallyboard.llm.ngrams import UNKNOWN
from tallyboard.llm.packed import Record
from tallyboard.llm.spelling import RANDOM_GUESS_LOG_PROB, SpellingModel
from tallyboard.llm.words import PRESERVE_CASE, TokenizedTexts
from tallyboard.operators.lookup import Lookup

# The threshold is twice as far above the median as this quantile, measured on the leave-one-out
# log-perplexities of trusted texts. Below this sample size, one text can skew the threshold.
HIGH_QUANTILE, LEAST_TRUSTED = 0.95, 100
OUTLIER_FENCE_MULTIPLIER = 2.0
# Without enough trusted texts, the margin is this fraction of the median, because log-perplexities
# vary more for languages that the model covers poorly.
UNTRUSTED_MARGIN = 0.25
# The threshold is at least four times the median perplexity.
MIN_MARGIN = float(np.log(4))
# Token count at which sampling noise equals the stylistic variation between long texts.
NOISY_TOKENS = 40
# N-grams take more space than the source text, so a large corpus is scored in up to this many
# batches. Each batch frees its disk space before the next one starts.
SCORING_PARTS = 8


@dataclass(frozen=True)
class QualityClassifier:
    """A language model of trusted text, with the fingerprints of its training texts."""

    model: KneserNeyModel
    spelling: SpellingModel
    trained_on: Lookup

    @classmethod
    def fit(cls, trusted_docs: DataFrame, order: int = 3) -> Self:
        """Train on all trusted documents, after removing exact and near duplicates."""
        trained_on = Lookup(select_representatives(trusted_docs).select("fingerprint"))
        texts = _join_on_fingerprint(
            trusted_docs.select(fingerprint(), sanitized_text()), trained_on
        ).distinct()
        model = KneserNeyModel.fit(texts, order, _tokenize)
        return cls(model, SpellingModel.fit(texts), trained_on)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang, n_tokens, perplexity, threshold and kept for each input row.

        The threshold for each ``lang``, including null, comes from the median and a high quantile
        of the leave-one-out scores of its trusted texts. If there are too few, it falls back to the
        median of all its documents, so at most half of them can be rejected as outliers. In both
        cases, exact and near duplicates count once. Short texts get a wider margin.
        Documents exactly at the threshold, or in a language with no threshold, are kept. Texts with
        no words are always rejected.
        """
        scores = self._scores(docs)
        scores_with_limits = self._limits(docs, scores).join_hot_keys(
            scores, ["lang"], "left"
        )
        within_threshold = F.coalesce(
            F.col("perplexity") <= F.col("threshold"), F.lit(True)
        )
        return scores_with_limits.select(
            "doc_id", "lang", "n_tokens", "perplexity", _threshold().alias("threshold")
        ).withColumn("kept", within_threshold & (F.col("n_tokens") > 1))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the accepted documents. If a row is rejected, drop all rows with its doc_id."""
        return exclude_documents(docs, self.classify(docs).filter(~F.col("kept")))

    def _scores(self, docs: DataFrame) -> DataFrame:
        """Compute each row's perplexity, in batches large enough for about one block per core."""
        batches = split_documents(
            docs.select(doc_id(), "lang", fingerprint(), sanitized_text()),
            SCORING_PARTS,
        )
        tokenize = partial(_tokenize_masking_repeats, self.spelling)
        passthrough_cols = ("lang", "fingerprint")
        score = partial(self.model.score, with_priors=True, with_left_out=True)
        return reduce(
            DataFrame.union,
            (score(batch, tokenize, passthrough_cols) for batch in batches),
        )

    def _limits(self, docs: DataFrame, scores: DataFrame) -> Lookup:
        """Compute per-language log-perplexity quantiles: ``median`` and ``high`` (trusted only)."""
        deduplicated = scores.dropDuplicates(["lang", "fingerprint"])
        quantiles = F.percentile_approx(F.log("perplexity"), [0.5, HIGH_QUANTILE])
        median = quantiles[0].alias("median")
        high = quantiles[1].alias("high")
        leave_one_out = _join_on_fingerprint(deduplicated, self.trained_on).withColumn(
            "perplexity", F.col("left_out")
        )
        lang_stats = leave_one_out.groupBy("lang").agg(
            median, high, F.count("*").alias("texts")
        )
        trusted_stats = Lookup(
            lang_stats.filter(F.col("texts") >= LEAST_TRUSTED).drop("texts")
        )

        fallback_docs = trusted_stats.join_hot_keys(
            docs.select("lang", "text"), ["lang"], "left_anti"
        )
        representatives = Lookup(
            select_representatives(fallback_docs).select("fingerprint")
        )
        out_of_sample = leave_one_out.unionByName(
            _join_on_fingerprint(deduplicated, self.trained_on, "left_anti")
        )
        fallback_stats = (
            _join_on_fingerprint(out_of_sample, representatives)
            .groupBy("lang")
            .agg(median)
        )
        return Lookup(
            trusted_stats.rows.unionByName(fallback_stats, allowMissingColumns=True)
        )


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with quality 1 in ``labels`` (doc_id, quality)."""
    trusted_ids = Lookup(labels.filter(F.col("quality") == 1).select(doc_id()))
    return docs.join(trusted_ids.hinted(), "doc_id", "left_semi")


def _join_on_fingerprint(
    df: DataFrame, fingerprints: Lookup, how: str = "left_semi"
) -> DataFrame:
    return df.join(fingerprints.hinted(), "fingerprint", how)


def _threshold() -> Column:
    fence = OUTLIER_FENCE_MULTIPLIER * (F.col("high") - F.col("median"))
    margin = F.greatest(
        F.coalesce(fence, UNTRUSTED_MARGIN * F.col("median")), F.lit(MIN_MARGIN)
    )
    return F.exp(
        F.col("median") + margin * F.sqrt(1 + NOISY_TOKENS / F.col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> Record:
    return _to_token_record(TokenizedTexts(texts, PRESERVE_CASE))


def _tokenize_masking_repeats(spelling: SpellingModel, texts: pa.Array) -> Record:
    """Tokenize, masking words equal to the previous two so repetition does not score as fluent."""
    words = TokenizedTexts(texts, PRESERVE_CASE)
    is_repeat = ~run_start_mask(words.ids)
    is_repeat[words.offsets[:-1][words.counts() > 0]] = False
    block = _to_token_record(words)
    block["ids"][is_repeat & np.roll(is_repeat, 1)] = len(block["codes"])
    priors = np.append(
        spelling.log_probabilities(words.vocabulary), RANDOM_GUESS_LOG_PROB
    ).astype(np.float32)
    return block | {"codes": np.append(block["codes"], UNKNOWN), "priors": priors}


def _to_token_record(words: TokenizedTexts) -> Record:
    return {"codes": words.hashes(), "ids": words.ids.copy(), "offsets": words.offsets}

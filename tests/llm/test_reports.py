"""Test the built-in reports on the sample tables, exactly where possible or on held-out rows."""

import os
import zlib
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from tallyboard.llm import katz, queries
from tallyboard.llm.tokenizer import DEFAULT_MODEL
from tests.llm import brute_force


@pytest.fixture
def report(spark, sample_tables):
    """Return a query runner that joins its pandas result to the documents and labels on doc_id."""
    docs, labels = (
        pd.read_parquet(f"{sample_tables}/{name}.parquet").set_index("doc_id")
        for name in ("documents", "labels")
    )

    def run_report(query):
        result = query(spark, sample_tables).toPandas().set_index("doc_id")
        assert sorted(result.index) == sorted(docs.index)
        return result.join(docs, lsuffix="_reported").join(labels)

    return run_report


def index_by_id(result, *columns):
    return {
        doc_id: tuple(values) for doc_id, *values in result[list(columns)].itertuples()
    }


def assert_fold(result, fold_index, num_folds):
    expected = [
        zlib.crc32(b"%d" % doc_id) % num_folds == fold_index for doc_id in result.index
    ]
    assert list(result.held_out) == expected


def test_token_digests(report):
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    for row in report(queries.token_digests).itertuples():
        ids = processor.encode(row.text, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == brute_force.sha256(" ".join(map(str, ids)))
        assert row.decoded_sha256 == brute_force.sha256(processor.decode(ids))


def test_line_quality(report):
    result = report(queries.line_quality)
    assert index_by_id(result, *result.columns[:5]) == dict(
        result.text.map(brute_force.text_statistics)
    )
    labelled = result[~result.base_failed].dropna(subset="quality")
    assert (labelled.kept == labelled.quality).mean() > 0.98


@pytest.mark.parametrize(
    ("query", "order"),
    [(queries.katz_scores, 3), (partial(queries.katz_scores, order=2), 2)],
)
def test_katz_scores(report, query, order):
    result = report(query)
    assert_fold(result, 2, 7)
    model = brute_force.Katz(result.text[~result.held_out], order=order)
    assert list(result.score) == pytest.approx(
        list(map(model.log10, result.text)), rel=1e-9
    )
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


def test_ngram_lookup_runs_only_for_held_out_documents(report, monkeypatch):
    scored_doc_ids, score_texts = [], katz.score_texts

    def spy_score_texts(docs_df, *args):
        scored_doc_ids.extend(row.doc_id for row in docs_df.select("doc_id").collect())
        return score_texts(docs_df, *args)

    monkeypatch.setattr(katz, "score_texts", spy_score_texts)
    result = report(queries.katz_scores)
    assert sorted(scored_doc_ids) == sorted(result.index[result.held_out])


def test_toxicity_scores(report):
    result = report(queries.toxicity_scores)
    assert_fold(result, 0, 5)
    held_out = result[result.held_out].dropna(subset="toxic")
    false_positive_rate, true_positive_rate = held_out.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.03 and true_positive_rate > 0.8


def test_language_predictions(report):
    result = report(queries.language_predictions)
    assert_fold(result, 1, 3)
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_perplexity_quality(report):
    result = report(queries.perplexity_quality)
    assert result.kept[result.quality == 0].mean() < 0.05
    unlabelled = result.kept[result.quality.isna()]
    assert unlabelled.mean() == pytest.approx(result.quality.mean(), abs=0.05)


def test_similar_document_groups(report):
    result = report(queries.similar_document_groups)
    expected = brute_force.jaccard_groups(dict(result.text), 3, 0.9)
    assert index_by_id(result, "n_shingles", "component_id") == expected


def test_balanced_shards(report):
    result = report(queries.balanced_shards)
    expected = result.text.map(
        lambda text: (len(text.encode()) + 1, zlib.crc32(text.encode()))
    )
    assert index_by_id(result, "size", "text_crc32") == dict(expected)
    shard_sizes = result.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result["size"].max()


def test_benchmark_overlap(report, sample_tables):
    result = report(queries.benchmark_overlap)
    items = pd.read_parquet(f"{sample_tables}/benchmark.parquet").itertuples(
        index=False
    )
    hits = brute_force.benchmark_hits(dict(result.text), items, 10)
    assert index_by_id(
        result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in hits.items()
    }

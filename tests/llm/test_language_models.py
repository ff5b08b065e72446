"""Tests that the sharded Katz and Kneser-Ney models match normalized reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tallyboard.llm import kneser_ney
from tallyboard.llm.katz import KatzModel, good_turing_discounts
from tallyboard.llm.kneser_ney import KneserNeyModel
from tallyboard.llm.packed import pack_array, unpack_array
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
)

# "always" is only ever followed by "this", and that bigram is too frequent to be discounted.
TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((n, f"{make_prose(n)} always this", None) for n in range(40)),
]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (100, "always other Ka zzz", None),
    (101, make_prose(101), None),
]
TRAINING_TEXTS = [text for _, text, _ in TRAINING_ROWS]


@pytest.mark.parametrize("order", [2, 3])
def test_katz_scores_match_reference(spark, small_blocks, folder, order):
    KatzModel.fit(make_documents_df(spark, TRAINING_ROWS), order).save(folder)
    actual = collect_by_doc_id(
        KatzModel.load(spark, folder).score(make_documents_df(spark, SCORING_ROWS)),
        SCORING_ROWS,
    )
    reference = brute_force.Katz(TRAINING_TEXTS, order)
    for doc_id, text, _ in SCORING_ROWS:
        tokens, unigrams = [
            token for _, token in reference.events(text)
        ], reference.after[()]
        row = actual[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), unigrams.total())
        assert row.n_known == sum(token in unigrams for token in tokens)
        assert row.base_score == pytest.approx(reference.add_one_log10(text), rel=1e-9)
        assert row.score == pytest.approx(reference.log10(text), rel=1e-9)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_training_scores_match_fitted_model_scores(spark, small_blocks, order):
    training_docs = make_documents_df(spark, TRAINING_ROWS)
    model = KatzModel.fit(training_docs, order, with_scores=True)
    expected = model.score(training_docs, max_parts=1)
    assert model.training_scores.dtypes == expected.dtypes
    assert rows(model.training_scores) == rows(expected)


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["seen too often to be discounted"] * 9]
)
def test_training_scores_for_empty_blank_and_duplicate_input(spark, texts):
    training_docs = make_documents_df(spark, [(1, text, None) for text in texts])
    model = KatzModel.fit(training_docs, order=3, with_scores=True)
    assert rows(model.training_scores) == rows(model.score(training_docs))


def test_kneser_ney_perplexities_match_reference(spark, small_blocks):
    model = KneserNeyModel.fit(make_documents_df(spark, TRAINING_ROWS), order=3)
    actual = collect_by_doc_id(
        model.score(make_documents_df(spark, SCORING_ROWS)), SCORING_ROWS
    )
    reference = brute_force.KneserNey(TRAINING_TEXTS, 3)
    for doc_id, text, _ in SCORING_ROWS:
        perplexity = 10 ** -(reference.log10(text) / actual[doc_id].n_tokens)
        assert actual[doc_id].perplexity == pytest.approx(perplexity, rel=1e-9)


def test_leave_one_out_perplexity_matches_model_fitted_without_document(
    spark, monkeypatch
):
    # Leave-one-out scoring does not re-estimate the discounts, so pin them for both models.
    monkeypatch.setattr(
        kneser_ney, "modified_discounts", lambda _: np.array([0, 0.7, 1.1, 1.4])
    )
    text = f"{make_prose(3, length=30)} new words, new words, {make_prose(500)} always that {make_prose(500)}"
    held_out = make_documents_df(spark, [(500, text, None)])
    model = KneserNeyModel.fit(make_documents_df(spark, TRAINING_ROWS).union(held_out))
    baseline_model = replace(
        model, table=KneserNeyModel.fit(make_documents_df(spark, TRAINING_ROWS)).table
    )
    doc_rows = [*SCORING_ROWS, (500, text, None), (501, text, None)]
    actual = collect_by_doc_id(
        model.score(make_documents_df(spark, doc_rows), with_left_out=True), doc_rows
    )
    expected = baseline_model.score(held_out).first().perplexity
    assert (
        actual[500].left_out
        == actual[501].left_out
        == pytest.approx(expected, rel=1e-9)
    )
    assert actual[100].left_out is None


@pytest.mark.parametrize("definition", [brute_force.Katz, brute_force.KneserNey])
def test_reference_probabilities_sum_to_one_for_any_context(definition):
    model = definition(TRAINING_TEXTS, 3)
    for context in [
        (),
        (brute_force.START,),
        ("ka", "ki"),
        ("zzz", "always"),
        ("zzz", "zzz"),
    ]:
        tokens = [*model.after[()], "an unknown word"]
        assert sum(
            model.probability(context, token) for token in tokens
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_unigram_and_four_gram_models_match_reference(spark, order):
    training_docs = make_documents_df(spark, TRAINING_ROWS)
    scoring_docs = make_documents_df(spark, SCORING_ROWS)
    katz_scores = collect_by_doc_id(
        KatzModel.fit(training_docs, order).score(scoring_docs), SCORING_ROWS
    )
    kn_scores = collect_by_doc_id(
        KneserNeyModel.fit(training_docs, order).score(scoring_docs), SCORING_ROWS
    )
    katz_reference = brute_force.Katz(TRAINING_TEXTS, order)
    kn_reference = brute_force.KneserNey(TRAINING_TEXTS, order)
    for doc_id, text, _ in SCORING_ROWS:
        assert katz_scores[doc_id].score == pytest.approx(
            katz_reference.log10(text), rel=1e-9
        )
        perplexity = 10 ** -(kn_reference.log10(text) / kn_scores[doc_id].n_tokens)
        assert kn_scores[doc_id].perplexity == pytest.approx(perplexity, rel=1e-9)


def test_each_trigram_fit_shuffle_is_under_two_hashes_per_token(spark, monkeypatch):
    shuffle_bytes = []
    original_apply = GroupedData.applyInArrow

    def measure_and_apply(grouped, *args):
        df = grouped._df
        row_bytes = sum(
            F.octet_length(name) for name, dtype in df.dtypes if dtype == "binary"
        )
        shuffle_bytes.append(df.agg(F.sum(row_bytes)).first()[0])
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", measure_and_apply)
    tokens = np.random.default_rng(0).integers(0, 20_000, (300, 1000)).astype(str)
    docs = make_documents_df(
        spark, [(n, " ".join(words), None) for n, words in enumerate(tokens)]
    )
    model = KatzModel.fit(docs, order=3)
    assert max(shuffle_bytes) < 16 * model.tokens


def test_untrained_model_treats_all_tokens_as_unknown(spark):
    model = KatzModel.fit(make_documents_df(spark, []))
    assert rows(model.score(make_documents_df(spark, [(1, "a b", None)]))) == [
        (1, 3, 0, 0.0, 0.0, 0)
    ]
    assert rows(model.score(make_documents_df(spark, []))) == []


def test_good_turing_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 120, 60, 35, 22, 15, 400])
    discounted_mass = (
        (1 - good_turing_discounts(count_of_counts))
        * np.arange(7)
        * count_of_counts[:7]
    )
    assert discounted_mass.sum() == pytest.approx(1000)
    assert np.count_nonzero(discounted_mass) == 5


@pytest.mark.parametrize("kind", [np.uint64, np.int32, np.float64])
@pytest.mark.parametrize(
    "values", [[], [1, 2, 2, 900], [900, 1], [[1, 2, 3], [6, 5, 4]]]
)
def test_pack_array_round_trip(kind, values):
    array = np.array(values, kind)
    np.testing.assert_array_equal(unpack_array(pack_array(array)), array, strict=True)

"""Tests for language identification: held-out texts, mixed-language spans and Viterbi decoding."""

import random
from itertools import pairwise, product
from string import ascii_lowercase

import numpy as np
import pytest

from tallyboard.llm.language_id import LanguageIdentifier, viterbi_decode
from tests.helpers import rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
)


@pytest.fixture(scope="module")
def identifier(spark):
    labeled_rows = [
        (n, make_prose(n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    return LanguageIdentifier.fit(
        make_documents_df(spark, [*labeled_rows, *EDGE_CASE_ROWS])
    )


def test_identifies_held_out_and_edge_case_texts(spark, identifier):
    held_out = [
        (n, make_prose(-n, lang, length=n), lang)
        for n, lang in enumerate([*SYLLABLES] * 9, 3)
    ]
    doc_rows = [*held_out, *EDGE_CASE_ROWS]
    actual = collect_by_doc_id(
        identifier.identify(make_documents_df(spark, doc_rows)), doc_rows
    )
    for doc_id, _, lang in [*held_out, *EDGE_CASE_ROWS[6:]]:
        assert actual[doc_id].lang_pred == lang
        assert 0.9 < actual[doc_id].score <= 1
    assert {actual[doc_id][1:3] for doc_id in (9001, 9002, 9003, 9005)} == {("und", 0)}


def test_spans_split_by_language_and_ignore_single_foreign_word(spark, identifier):
    segments = [
        (make_prose(1, "cc", 10), "cc"),
        (f"{make_prose(2, 'aa', 40)} Schler {make_prose(3, 'aa', 40)}", "aa"),
        (make_prose(4, "bb", 10), "bb"),
        ("γειά σου", "und"),
    ]
    text = " \n".join(segment for segment, _ in segments)
    doc_rows = [(1, text, None), (2, "γειά σου", None)]
    actual = collect_by_doc_id(
        identifier.identify(make_documents_df(spark, doc_rows)), doc_rows
    )
    assert [
        (text[span.start : span.end], span.lang) for span in actual[1].spans
    ] == segments
    assert actual[1].lang_pred == "aa"
    assert actual[2][1:3] == ("aa", 0)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, identifier):
    doc_rows = [
        (1, make_prose(1), "bb"),
        (2, make_prose(2, "bb"), None),
        (3, "γειά", "aa"),
        (4, None, "aa"),
    ]
    docs = make_documents_df(spark, doc_rows)
    assert rows(identifier.filter(docs)) == rows(docs)[:2]
    assert rows(identifier.filter(docs, wanted=["bb"])) == rows(docs)[1:2]


def test_filter_drops_unseen_languages_in_known_script(spark, identifier):
    # Synthetic samples: Finnish, Swahili, Polish and random letters.
    unseen = [
        "Huomenna menemme yhdessä järvelle kalastamaan, jos sää pysyy kauniina koko päivän.",
        "Watoto wanacheza mpira uwanjani kila jioni baada ya kumaliza masomo yao.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi na długi spacer wzdłuż rzeki.",
        "".join(random.Random(0).choices(f"{ascii_lowercase}     ", k=600)),
    ]
    clean = [make_prose(99, lang) for lang in SYLLABLES]
    expected = [
        *clean,
        " ".join(clean),
        f"{clean[0]} {unseen[0]}",
        make_prose(98, length=3),
    ]
    docs = make_documents_df(
        spark, [(n, text, None) for n, text in enumerate([*expected, *unseen])]
    )
    assert {row.text for row in identifier.filter(docs).collect()} == set(expected)


def test_fit_uses_all_texts_of_high_resource_language(spark):
    texts = [make_prose(n, length=3) for n in range(9000)]
    split_model = LanguageIdentifier.fit(
        make_documents_df(spark, [(*row, "aa") for row in enumerate(texts)])
    )
    concatenated_model = LanguageIdentifier.fit(
        make_documents_df(spark, [(0, " ".join(texts), "aa")])
    )
    np.testing.assert_array_equal(split_model.weights, concatenated_model.weights)


def test_untrained_model_predicts_undetermined(spark):
    untrained = LanguageIdentifier.fit(make_documents_df(spark, []))
    assert untrained.identify(make_documents_df(spark, [(1, "ka", "aa")])).first()[
        1:3
    ] == ("und", 0)
    assert untrained.filter(make_documents_df(spark, [(1, "ka", "aa")])).count() == 1
    assert untrained.identify(make_documents_df(spark, [])).collect() == []


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(5)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = -rng.integers(0, 6, (20, 3)).astype(float)
    ids = rng.integers(0, 20, offsets[-1])
    states = viterbi_decode(scores, ids, offsets, penalty=2)

    def score_path(word_ids, path):
        return scores[word_ids, list(path)].sum() - 2 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        best_score = max(score_path(ids[start:end], path) for path in paths)
        assert score_path(ids[start:end], states[start:end]) == best_score

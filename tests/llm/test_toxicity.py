"""Test obfuscated term matching, exception phrases and learned lexicons on held-out text."""

import random

import pytest

from tallyboard.llm.folding import normalize_phrase
from tallyboard.llm.lexicon_learning import learn_lexicon
from tallyboard.llm.toxicity import Lexicon, Matcher
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The insults and their obfuscated variants are synthetic test data.
WEIGHTS = {
    "idiot": 3.0,
    "loser": 2.0,
    "trash": 1.0,
    "stup*": 1.0,
    "stupid": 2.0,
    "shut up": 1.0,
}
EXPECTED_MATCHES = {
    "You IDIOT!!": ["idiot"],
    "1d10t, 1053r": ["idiot", "loser"],
    "іdіоt": ["idiot"],
    "ｉｄｉｏｔ id​iot id!ot": ["idiot"] * 3,
    "$tupid$$$ tr@sh": ["stupid", "trash"],
    "stupendous": ["stup*"],
    "shut,\n UP": ["shut up"],
    "@loser": ["loser"],
    "closer idiotic ioser 74454": [],
    "the trash can is full of trash": ["trash"],
    "tr4sh c4n, trash bags": [],
    "": [],
}


@pytest.mark.parametrize("text", EXPECTED_MATCHES)
def test_matches_obfuscated_terms_and_skips_exception_phrases(text):
    matcher = Matcher(WEIGHTS, ["trash can", "trash bag*"])
    assert [
        hit.term for hit in matcher.hits(normalize_phrase(text))
    ] == EXPECTED_MATCHES[text]


def test_scores_decrease_with_length_and_edge_case_rows_score_zero(spark):
    texts = ["idiot", f"{make_prose(1)} idiot", f"{make_prose(2, length=20_000)} idiot"]
    records = [
        *EDGE_CASE_ROWS,
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
    ]
    scored = collect_by_doc_id(
        Lexicon(WEIGHTS).score(make_documents_df(spark, records)), records
    )
    assert 1 > scored[0].score > scored[1].score > 0.5 > scored[2].score > 0
    assert (scored[2].n_words, scored[2].terms) == (20_001, ["idiot"])
    assert {scored[doc_id].score for doc_id, _, _ in EDGE_CASE_ROWS} == {0}


def test_learned_lexicon_classifies_held_out_documents(spark, as_if_large):
    def make_text(doc_id):
        rng = random.Random(doc_id)
        words = make_prose(doc_id).split()
        insults = ["snarg", "blorg" + rng.choice("abcdefgh"), "grub"]
        for term in insults if doc_id % 5 == 0 else ["grub farm"] * (doc_id % 25 == 1):
            words.insert(rng.randrange(len(words)), term)
        return " ".join(words)

    duplicates = [(1000 + n, f"{make_text(0)} quaint phrase", None) for n in range(20)]
    records = [*((n, make_text(n), None) for n in range(400)), *duplicates]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        *((row[0], 1) for row in duplicates),
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [*labels, (0, 0), (9001, 0), (9002, None), (None, 1)]
    )
    lexicon = learn_lexicon(
        make_documents_df(spark, [*records, *EDGE_CASE_ROWS]), labels_df
    )
    assert "grub farm" in lexicon.exceptions
    assert not any(term.startswith("qua") for term in lexicon.weights)

    held_out = [
        *records[300:400],
        (500, "blorgz sn4rg " + make_prose(500, length=30), None),
    ]
    scored = collect_by_doc_id(
        lexicon.score(make_documents_df(spark, held_out)), held_out
    )
    assert all(
        (row.score >= 0.5) == (doc_id % 5 == 0) for doc_id, row in scored.items()
    )


def test_lexicon_learned_without_labels_scores_zero(spark):
    lexicon = learn_lexicon(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert (
        lexicon.score(make_documents_df(spark, [(1, "idiot", None)])).first().score == 0
    )
    assert lexicon.score(make_documents_df(spark, [])).collect() == []

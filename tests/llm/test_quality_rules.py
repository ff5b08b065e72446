"""Tests that line rules remove the expected lines and text statistics match the reference."""

from tallyboard.llm.quality_rules import clean_lines
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    make_low_quality_texts,
    make_prose,
)

BODY = make_prose(1, length=200)


def run_cleaning(spark, texts, **options):
    doc_rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows_by_id = collect_by_doc_id(
        clean_lines(make_documents_df(spark, doc_rows), **options), doc_rows
    )
    return [rows_by_id[doc_id] for doc_id in range(len(doc_rows))]


def test_statistics_match_reference_for_edge_case_and_low_quality_texts(spark):
    repetitive_texts = [
        "a b\n\n \n\na b\na b\r",
        "a b c d e f g h x " * 2,
        "e f g h x a b c",
    ]
    texts = [*make_low_quality_texts(1).values(), *repetitive_texts]
    doc_rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text, None) for doc_id, text in enumerate(texts)),
    ]
    actual = collect_by_doc_id(
        clean_lines(make_documents_df(spark, doc_rows)), doc_rows
    )
    for doc_id, text, _ in doc_rows:
        n_words, *_, n_repeated = expected = brute_force.text_statistics(text)
        assert actual[doc_id][1:7] == (
            *expected,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == {
        9007,
        -9008,
        2**62,
        9010,
        None,
    }


def test_lines_are_removed_by_first_matching_rule(spark):
    rules_by_line = {
        "Home | News | Sport": ["navigation"],
        " Read more »\r": ["navigation"],
        "© 2020. All Rights Reserved.": ["boilerplate"],
        "a heading without an end": ["punctuation"],
        "WOW!!! $$$ BUY!!!": ["punctuation"],
        'She said "stop!"': [],
        "这是一个句子。": [],
        "Either a | b holds, or it does not.": [],
        " ": [],
    }
    for (line, rules), row in zip(
        rules_by_line.items(),
        run_cleaning(spark, [f"{x}\n{BODY}" for x in rules_by_line]),
    ):
        assert row.removed_by == rules
        assert row.clean_text == (BODY if rules else f"{line}\n{BODY}")
        assert row.kept


def test_rejects_document_when_more_than_half_is_removed(spark):
    line = BODY.replace("\n", " ")
    at_limit, over_limit = run_cleaning(
        spark, [f"{line}\n{'x' * (len(line) + extra)}" for extra in (0, 1)]
    )
    assert (at_limit.lost_share, at_limit.kept) == (0.5, True)
    assert (over_limit.base_failed, over_limit.kept) == (False, False)


def test_custom_rules_replace_defaults(spark):
    rules = {"quoted": lambda line: line.startswith(">")}
    (row,) = run_cleaning(spark, ["> old\nnew"], rules=rules)
    assert (row.removed_by, row.clean_text) == (["quoted"], "new")


def test_empty_input(spark):
    assert run_cleaning(spark, []) == []

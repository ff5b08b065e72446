"""Tests that suffix array decontamination matches a brute-force sliding window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyboard.llm.decontamination import decontaminate, find_contamination
from tallyboard.llm.suffix_array import SuffixArray
from tests.helpers import make_df, rows
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_hits_match_brute_force(spark, part_bytes):
    rng = random.Random(2)

    def make_repetitive_text(length):
        return " ".join(rng.choices(["a", "A,", "b", "c-a"], k=length))

    doc_rows = [
        *EDGE_CASE_ROWS,
        *((n, make_repetitive_text(n % 30), None) for n in range(200)),
    ]
    items = [(n, make_repetitive_text(n)) for n in range(3, 14)]
    items += [
        items[0],
        (None, "b b"),
        (20, None),
        (21, "?!"),
        (22, "KA"),
        (22, "a " * 40),
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [*items, (23, "x" * 200)])
    actual = find_contamination(
        make_documents_df(spark, doc_rows), benchmark, 6, part_bytes
    ).collect()
    expected = brute_force.benchmark_hits(
        {row[0]: row[1] for row in doc_rows}, items, 6
    )
    assert len(actual) == len(expected)
    assert {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in actual
    } == expected
    assert all(row.contaminated == (row.n_hit > 0) for row in actual)


def test_locates_longest_match_and_drops_contaminated_document(spark):
    passage = "Two, thrée four\nfive six seven eight nine ten eleven TWELVE"
    text = f"Ünrelated 😀 start: {passage}; and more"
    docs = make_documents_df(
        spark, [(1, text, None), (2, passage[:-14], None), (3, None, None)]
    )
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(7, f"one {passage.lower()} thirteen")]
    )
    (match,) = (
        find_contamination(docs, benchmark).filter("contaminated").first().matches
    )
    assert match[:4] == (3, 11, "7", 1)
    assert text[match.start : match.end] == passage
    assert rows(decontaminate(docs, benchmark)) == rows(docs)[1:]


def test_empty_benchmark_and_empty_corpus(spark):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [])
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_ROWS), benchmark
    ).count() == len(EDGE_CASE_ROWS)
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []

"""Test that the backtracking encoder and the decoder match the sentencepiece library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyboard.llm.piece_model import PieceModel
from tallyboard.llm.tokenizer import (
    DEFAULT_MODEL,
    BacktrackingSplitter,
    PieceCodec,
    Tokenizer,
)
from tests.helpers import as_dict
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_doc_id, make_documents_df

many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "the",
    "in",
    "a",
    "=",
    "==",
    "-",
    "0",
    "é",
    "漢",
    "</s>",
]
any_text = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(PieceModel.parse(model_path.read_bytes()))


def test_edge_case_round_trip_matches_sentencepiece(spark, library):
    tokenizer = Tokenizer(spark)
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    round_trip_rows = collect_by_doc_id(tokenizer.round_trip(docs_df), EDGE_CASE_ROWS)
    decoded_rows = collect_by_doc_id(
        tokenizer.decode(tokenizer.encode(docs_df)), EDGE_CASE_ROWS
    )
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids = library.encode(text or "", add_eos=True)
        assert round_trip_rows[doc_id].ids == ids
        assert (
            round_trip_rows[doc_id].decoded
            == decoded_rows[doc_id].text
            == library.decode(ids)
        )


def test_handles_empty_input_and_missing_token_ids(spark):
    tokenizer = Tokenizer(spark)
    assert tokenizer.round_trip(make_documents_df(spark, [])).collect() == []
    ids_df = spark.sql(
        "VALUES (1, null), (2, array()), (3, array(null, 264)) AS t(doc_id, ids)"
    )
    assert as_dict(tokenizer.decode(ids_df)) == {1: "", 2: "", 3: "a"}


@many_examples
@given(st.lists(any_text, min_size=1))
def test_encode_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    expected = [library.encode(text, add_eos=True) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encode_matches_sentencepiece_on_tied_merges(codec, library):
    texts = [
        char * length + end
        for char in " =a"
        for length in range(70)
        for end in ("", "x")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


@many_examples
@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(codec, library, id_lists):
    expected = [library.decode(ids) for ids in id_lists]
    assert (
        codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_backtracks_when_longest_piece_has_no_valid_continuation():
    splitter = BacktrackingSplitter({"cd": 3, "ab": 2, "abc": 1})
    assert splitter.split("abc") == ["abc"]
    assert splitter.split("abcd") == ["ab", "cd"]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(b"")

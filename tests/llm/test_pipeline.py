"""Tests that each pipeline stage drops exactly the documents it is expected to reject."""

from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tests.helpers import arrow_table
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_low_quality_texts,
    make_prose,
)

CLEAN_ROWS = [
    (n, make_prose(n, lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)
]
BENCHMARK_ITEM = make_prose("item", length=30)
REJECTS_BY_STAGE = {
    "quality_classifier": [
        (200, make_low_quality_texts(1)["symbols"], "aa"),
        *EDGE_CASE_ROWS[:3],
    ],
    "language_id": [(201, make_prose(201, "cc"), None)],
    "near_duplicates": [
        (202, CLEAN_ROWS[0][1], "aa"),
        (203, f"{CLEAN_ROWS[1][1]} Und.", "bb"),
        EDGE_CASE_ROWS[9],
    ],
    "decontamination": [(204, f"{make_prose(204)}\n{BENCHMARK_ITEM}", "aa")],
}
EXPECTED_RETAINED_ROWS = [*CLEAN_ROWS, EDGE_CASE_ROWS[6], *EDGE_CASE_ROWS[10:]]


def write_inputs(spark, folder, doc_rows):
    make_documents_df(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    labels = arrow_table(
        "doc_id bigint, quality int", [(row[0], 1) for row in doc_rows[:60]]
    )
    pq.write_table(labels, Path(folder, "labels.parquet"))
    benchmark = arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    pq.write_table(benchmark, Path(folder, "benchmark.parquet"))


def test_each_stage_drops_expected_documents(spark, folder):
    remaining_rows = [
        *EXPECTED_RETAINED_ROWS,
        *(row for rejects in REJECTS_BY_STAGE.values() for row in rejects),
    ]
    write_inputs(spark, folder, remaining_rows)
    tokenized_rows = corpus_pipeline.run(
        spark, folder, output=f"{folder}/stages"
    ).collect()
    for stage, rejects in REJECTS_BY_STAGE.items():
        for row in rejects:
            remaining_rows.remove(row)
        stage_output = spark.read.parquet(f"{folder}/stages/{stage}")
        assert stage_output.columns == make_documents_df(spark, []).columns
        assert sorted((row[:3] for row in stage_output.collect()), key=str) == sorted(
            remaining_rows, key=str
        )
    expected = {
        doc_id: brute_force.sha256(text) for doc_id, text, _ in EXPECTED_RETAINED_ROWS
    }
    assert {row.doc_id: row.decoded_sha256 for row in tokenized_rows} == expected
    assert all(row.n_tokens == len(row.ids) > 1 for row in tokenized_rows)


def test_empty_input(spark, folder):
    write_inputs(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).collect() == []

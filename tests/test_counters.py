"""Test that both queue counters count each valid file exactly once, even after interrupted runs."""

import json

import pytest

from tallyboard.jobs.counters import BatchCounter, SketchCounter, rebuild_counters
from tallyboard.operators.lookup import BROADCAST_LIMIT_SETTING
from tallyboard.sources.screening import rejected
from tallyboard.sources.sketch_files import InvalidSketchState
from tallyboard.sources.tables import FILES_SCHEMA
from tests import brute_force
from tests.helpers import (
    as_dict,
    batch_json,
    event_json,
    make_df,
    make_ledger_df,
    utc_datetime,
    make_batch_files_df,
    make_queue_df,
    rows,
    settings,
    snapshot_mtimes,
    stopped_at,
)

# The truncated file is synthetic test data.
FIRST_RUN_FILES = {
    "1.json": event_json("a"),
    "2.json": event_json(""),
    "bad.json": '{"event_id',
}
SECOND_RUN_FILES = {
    **FIRST_RUN_FILES,
    "3.json": event_json("a"),
    "3.json.tmp": event_json("a"),
}
THIRD_RUN_FILES = {
    **SECOND_RUN_FILES,
    "4.json": event_json("b"),
    "processed/0.json": event_json("old"),
}

parametrize_counters = pytest.mark.parametrize("kind", [BatchCounter, SketchCounter])


def assert_counter_state(counter, expected_counts, files):
    if isinstance(counter, BatchCounter):
        assert as_dict(counter.totals()) == expected_counts
    else:
        assert as_dict(counter.sketch().cells) == brute_force.cells(expected_counts)
    assert rows(counter.ledger.read_all().select("file_path")) == [
        (f"{n}.json",) for n in files
    ]


@parametrize_counters
@pytest.mark.parametrize("before", ["saving", "logging"])
def test_recovers_interrupted_run_after_new_files_arrive(spark, folder, kind, before):
    kind(spark, folder).run(make_queue_df(spark, FIRST_RUN_FILES))
    counter = kind(spark, folder)
    failure_point = (
        (counter, "save") if before == "saving" else (counter.claims, "hand_over")
    )
    with stopped_at(*failure_point):
        counter.run(make_queue_df(spark, SECOND_RUN_FILES))
    assert counter.consumed_names().count() == 2

    restarted = kind(spark, folder)
    restarted.run(make_queue_df(spark, THIRD_RUN_FILES))
    assert_counter_state(restarted, {"a": 2, "": 1, "b": 1}, files="1234")


@parametrize_counters
def test_run_without_new_files_is_noop(spark, folder, kind):
    queue_df = make_queue_df(spark, {"1.json": event_json("a")})
    kind(spark, folder).run(queue_df)
    mtimes_before = snapshot_mtimes(folder)
    assert kind(spark, folder).run(queue_df).accepted == 0
    assert snapshot_mtimes(folder) == mtimes_before


@parametrize_counters
def test_invalid_file_is_reported_then_counted_after_repair(spark, folder, kind):
    counter = kind(spark, folder)
    counter.run(make_queue_df(spark, FIRST_RUN_FILES))
    mtimes_before = [
        snapshot_mtimes(f"{folder}/{name}") for name in ("ledger", "outputs", "sketch")
    ]
    run = counter.run(make_queue_df(spark, FIRST_RUN_FILES))
    assert (run.accepted, run.rejected) == (0, 1)
    rejected_df = rejected(counter.claims.read(run.number)).select(
        "file_path", "event_id", "reason"
    )
    assert rows(rejected_df) == [("bad.json", None, "bad_json")]
    assert [
        snapshot_mtimes(f"{folder}/{name}") for name in ("ledger", "outputs", "sketch")
    ] == mtimes_before

    counter.run(make_queue_df(spark, FIRST_RUN_FILES | {"bad.json": event_json("a")}))
    assert_counter_state(counter, {"a": 2, "": 1}, files=[1, 2, "bad"])


@pytest.mark.parametrize("broadcast_limit", ["1000", "-1"])
def test_detects_new_files_by_ledger_regardless_of_timestamps(
    spark, folder, broadcast_limit
):
    def run_counter(*files):
        file_rows = [
            (key and f"{key}.json", ts and utc_datetime(ts), event_json(key))
            for key, ts in files
        ]
        with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
            result = BatchCounter(spark, folder).run(
                make_df(spark, FILES_SCHEMA, file_rows)
            )
        return result.accepted, result.rejected

    assert run_counter(("kept", 20), ("rewritten", 10), ("stripped", 10)) == (3, 0)
    logged = [("kept", 20), ("rewritten", 10), ("rewritten", 99), ("stripped", None)]
    new = [
        ("late", 5),
        ("tied", 20),
        ("undated", None),
        ("fresh", 30),
        ("twice", 5),
        ("twice", 30),
    ]
    assert run_counter(*logged, *new, (None, 30)) == (6, 0)
    assert run_counter(*logged, *new) == (0, 0)
    expected = {name: 1 for name, _ in logged + new} | {"twice": 2}
    assert as_dict(BatchCounter(spark, folder).totals()) == expected


def test_batch_runs_write_separate_outputs_and_totals_include_legacy_files(
    spark, folder
):
    legacy_files_df = make_batch_files_df(spark, {"batch_1.json": batch_json(a=10)})
    counter = BatchCounter(
        spark, folder, make_ledger_df(spark, " 1.json\r"), legacy_files_df
    )
    for texts in (FIRST_RUN_FILES, THIRD_RUN_FILES):
        counter.run(make_queue_df(spark, texts))
    assert rows(counter.outputs.read_numbered()) == [
        ("", 1, 1),
        ("a", 1, 2),
        ("b", 1, 2),
    ]
    assert_counter_state(counter, {"a": 11, "": 1, "b": 1}, files="234")


def test_legacy_sketch_state_is_imported_once(spark, folder):
    state_df = make_batch_files_df(
        spark, {"state.json": json.dumps(brute_force.sketch_matrix({"a": 10}))}
    )
    for texts in (FIRST_RUN_FILES, THIRD_RUN_FILES):
        counter = SketchCounter(
            spark, folder, make_ledger_df(spark, "1.json"), state_df
        )
        counter.run(make_queue_df(spark, texts))
    assert_counter_state(counter, {"a": 11, "": 1, "b": 1}, files="234")


def test_sketch_size_mismatch_fails_before_ledger_update(spark, folder):
    counter = SketchCounter(
        spark, folder, earlier_state=make_batch_files_df(spark, {"s.json": "[[1]]"})
    )
    with pytest.raises(InvalidSketchState):
        counter.run(make_queue_df(spark, FIRST_RUN_FILES))
    assert counter.consumed_names().isEmpty()


def test_counts_only_new_files_after_rebuild(spark, folder):
    state_dirs = f"{folder}/batch", f"{folder}/sketch"
    for counter in rebuild_counters(make_queue_df(spark, THIRD_RUN_FILES), *state_dirs):
        counter.run(make_queue_df(spark, THIRD_RUN_FILES | {"5.json": event_json("b")}))
        assert_counter_state(counter, {"a": 2, "": 1, "b": 2, "old": 1}, files="012345")
    with pytest.raises(FileExistsError):
        rebuild_counters(make_queue_df(spark, THIRD_RUN_FILES), *state_dirs)

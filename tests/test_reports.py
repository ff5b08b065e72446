"""Tests for reports and audits against hand-computed or brute-force results."""

import json
import math
from collections import Counter

import pytest

from tallyboard.functions.periods import DAY
from tallyboard.jobs.counters import SketchCounter
from tallyboard.jobs.diagnosis import validate_batch_files
from tallyboard.operators import summaries
from tallyboard.operators.accuracy import (
    accuracy_report,
    compare_leaderboards,
    heavy_hitters,
    sweep_sizes,
)
from tallyboard.operators.sketch import Sketch, SketchShape
from tallyboard.operators.timeline import trailing_sketch_top_k
from tallyboard.plans import boards, exact, queue, streams, upkeep
from tallyboard.plans.approximate import approx_top_k_trailing_week
from tests import brute_force
from tests.helpers import (
    as_dict,
    batch_json,
    make_counts_df,
    event_json,
    make_df,
    make_ids_df,
    sort_rows,
    make_ledger_df,
    utc_datetime,
    make_batch_files_df,
    make_queue_df,
    rows,
    stopped_at,
    write_tables,
)

COUNTS = {f"id-{i}": 400 // i for i in range(1, 80)}
NARROW_SHAPE = SketchShape(width=16, depth=2)
ESTIMATES = brute_force.estimates(COUNTS, 16, 2)

# The corrupted files are synthetic test cases.
EVENT_FILES = {f"{i}.json": event_json(key) for i, key in enumerate("aaab", start=1)}
EVENT_FILES |= {"bad.json": "{", "note.txt": "", "processed/0.json": event_json("a")}
BATCH_FILES = {"batch_1.json": batch_json(a=1, c=2), "batch_2.json": "[{"}
SKETCH_STATE_FILES = {
    "state.json": json.dumps(brute_force.sketch_matrix({"a": 2, "deleted": 5}))
}
EXPECTED_ROWS = {
    queue.pending_files: [
        *[("batch", name) for name in ("3.json", "4.json", "bad.json")],
        ("sketch", "4.json"),
    ],
    queue.ledger_union: [
        ("0.json", True, False, "archive"),
        ("1.json", True, True, "queue"),
        ("2.json", True, True, "queue"),
        ("3.json", False, True, "queue"),
        ("bad.json", False, True, "queue"),
        ("x.json", True, False, "gone"),
    ],
    queue.ingest_metrics: [
        ("batch", 2, 2, 2, 1, 2, True),
        ("sketch", 2, 4, 1, 0, 1, True),
    ],
    boards.combined_board: [(1, "a", 1, 1, 2), (2, "c", 2, 0, 2), (3, "b", 0, 1, 1)],
    boards.board_history: [(0, 1, "c", 2), (0, 2, "a", 1)],
    boards.board_diagnosis: [
        ("approximate", "damaged_files", 4, 1, 1),
        ("exact", "damaged_files", 2, 1, 2),
    ],
    upkeep.totals_upsert: [("a", 1, 1, 2), ("b", None, 1, 1), ("c", 2, 0, 2)],
    upkeep.stored_counts_audit: [("a", 2, 1, 1)],
    upkeep.stored_sketch_audit: [("a", 3, 2, 1)],
}
JOBS_READING_ENTRIES = {
    "combined_board",
    "board_history",
    "totals_upsert",
    "stored_counts_audit",
}


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_reports_on_small_dataset_with_missing_counts(spark, tmp_path, caplog, query):
    tables_dir = write_tables(
        tmp_path,
        queue_files=[
            (path, utc_datetime(0), text) for path, text in EVENT_FILES.items()
        ],
        batch_ledger=[(f"{name}.json",) for name in "0122x"],
        sketch_ledger=[(f"{name}.json",) for name in [1, 2, 3, "bad"]],
        batch_files=BATCH_FILES.items(),
        sketch_state=SKETCH_STATE_FILES.items(),
    )
    assert rows(query(spark, tables_dir)) == EXPECTED_ROWS[query]
    rejection_logged = "Rejected batch files and entries: 1" in caplog.text
    assert rejection_logged == (query.__name__ in JOBS_READING_ENTRIES)


def test_next_run_resumes_from_interrupted_repair(spark, folder):
    ledger_df = make_ledger_df(spark, "0.json", "1.json", "2.json", "3.json")
    counter = SketchCounter(
        spark, folder, ledger_df, make_batch_files_df(spark, SKETCH_STATE_FILES)
    )
    with stopped_at(counter.store, "commit"):
        counter.repair(make_queue_df(spark, EVENT_FILES))
    counter.run(make_queue_df(spark, EVENT_FILES))
    assert rows(counter.repair(make_queue_df(spark, EVENT_FILES))) == []
    assert rows(counter.repairs.read_all()) == [("a", 2)]
    assert as_dict(counter.sketch().cells) == brute_force.cells(
        {"a": 4, "b": 1, "deleted": 5}
    )


def test_corrupted_batch_files_and_entries_are_quarantined(spark, folder):
    extra_files = {
        "batch_3.json": '[{"event_id": 1, "count": -4}, null]',
        "other.json": "[]",
    }
    assert rows(
        validate_batch_files(
            make_batch_files_df(spark, BATCH_FILES | extra_files), folder
        )
    ) == [
        ("batch_1.json", "ok", 2, 0, 3),
        ("batch_2.json", "bad_json", None, None, None),
        ("batch_3.json", "bad_entries", 1, 1, -4),
        ("other.json", "ignored", None, None, None),
    ]
    quarantined_files = as_dict(spark.read.parquet(f"{folder}/files").drop("part"))
    assert quarantined_files == {
        "batch_2.json": "bad_json",
        "batch_3.json": "bad_entries",
    }
    assert rows(spark.read.parquet(f"{folder}/entries")) == [
        ("batch_3.json", "bad_event_id", 1, 1)
    ]


def test_messages_are_deduplicated_unless_message_id_is_null(spark, tmp_path):
    deliveries = [
        ("m", "a"),
        ("m", "a"),
        ("m", "b"),
        (None, "a"),
        (None, "a"),
        ("n", None),
    ]
    tables_dir = write_tables(
        tmp_path, topic_events=[(*row, None, 0, utc_datetime(0)) for row in deliveries]
    )
    assert rows(exact.deduplicated_counts(spark, tables_dir)) == [
        ("a", 4, 3),
        ("b", 1, 1),
    ]
    assert rows(streams.stream_deduplicated_counts(spark, tables_dir)) == [
        ("a", 3),
        ("b", 1),
    ]


def test_accuracy_and_heavy_hitters(spark):
    counts_df = make_counts_df(spark, COUNTS)
    total_events = sum(COUNTS.values())
    counts_with_estimates = [
        (key, count, ESTIMATES[key]) for key, count in sorted(COUNTS.items())
    ]
    assert rows(accuracy_report(counts_df, NARROW_SHAPE)) == [
        (
            key,
            count,
            estimate,
            estimate - count,
            estimate - count <= math.e * total_events / 16,
        )
        for key, count, estimate in counts_with_estimates
    ]
    assert rows(heavy_hitters(counts_df, 12, NARROW_SHAPE)) == [
        (key, estimate, count, count * 12 >= total_events)
        for key, count, estimate in counts_with_estimates
        if estimate * 12 >= total_events
    ]


def get_expected_ranks(counts):
    return {key: rank for rank, key, _ in brute_force.board(counts, 9)}


def test_compares_exact_and_approximate_leaderboards(spark):
    exact_ranks = get_expected_ranks(COUNTS)
    approx_ranks = get_expected_ranks(ESTIMATES)
    assert rows(
        compare_leaderboards(make_counts_df(spark, COUNTS), 9, NARROW_SHAPE)
    ) == sort_rows(
        (key, COUNTS[key], ESTIMATES[key], exact_ranks.get(key), approx_ranks.get(key))
        for key in exact_ranks | approx_ranks
    )


def test_size_sweep_handles_widths_with_large_lcm(spark):
    def compute_expected_row(width, depth):
        estimates = brute_force.estimates(COUNTS, width, depth)
        errors = [estimates[key] - count for key, count in COUNTS.items()]
        hits = get_expected_ranks(COUNTS).keys() & get_expected_ranks(estimates).keys()
        mean_error = pytest.approx(sum(errors) / len(errors))
        return width, depth, errors.count(0), max(errors), mean_error, len(hits)

    widths = (16, 1009, 2003, 4001)
    sweep_df = sweep_sizes(make_counts_df(spark, COUNTS), widths, (1, 3), k=9)
    assert rows(sweep_df) == [
        compute_expected_row(width, depth) for width in widths for depth in (1, 3)
    ]


def test_trailing_sketch_top_k_when_broadcast_is_disabled(spark, as_if_large):
    days = [0, 1, 2, 5, 6]
    entries = [(days[i % 5], f"id-{i % 23}", i % 7 + 1) for i in range(60)]
    timestamped_entries = [(day * DAY.seconds, *rest) for day, *rest in entries]
    counts_df = make_df(
        spark, "day_start bigint, event_id string, cnt bigint", timestamped_entries
    )
    daily_sketches = Sketch.of_counts(counts_df, NARROW_SHAPE, per=[DAY.column])
    assert rows(
        trailing_sketch_top_k(daily_sketches, counts_df.drop("cnt"), DAY, 3)
    ) == [
        (day * DAY.seconds, *ranked_row)
        for day in days
        for window_totals in [brute_force.totals(entries, day - 2, day)]
        for ranked_row in brute_force.board(brute_force.estimates(window_totals, 16, 2))
    ]


def compute_actual_and_expected_weekly_boards(
    spark, folder, entries, k, shape, invalid_events=()
):
    """Return the actual and brute-force weekly leaderboards for (day, event_id, count) entries."""
    valid_events = [
        (key, day * DAY.seconds) for day, key, count in entries for _ in range(count)
    ]
    events = [
        ("m", key, "view", event_ts, utc_datetime(0))
        for key, event_ts in [*valid_events, *invalid_events]
    ]
    tables_dir = write_tables(folder, topic_events=events)
    return rows(approx_top_k_trailing_week(spark, tables_dir, k, shape=shape)), [
        (day * DAY.seconds, *ranked_row)
        for day in sorted({day for day, _, _ in entries})
        for window_totals in [brute_force.totals(entries, day - 6, day)]
        for ranked_row in brute_force.board(
            brute_force.estimates(window_totals, shape.width, shape.depth), k
        )
    ]


def test_long_tail_ids_are_pruned_before_trailing_sketch_lookup(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_estimate = Sketch.estimate_in_groups
    monkeypatch.setattr(
        Sketch,
        "estimate_in_groups",
        lambda *args: calls.append(args) or original_estimate(*args),
    )
    entries = [
        (day, key, count) for day in range(3) for key, count in [("a", 30), ("b", 20)]
    ]
    entries += [(i % 3, f"rare-{i}", 1) for i in range(600)]
    actual, expected = compute_actual_and_expected_weekly_boards(
        spark, tmp_path, entries, 2, SketchShape()
    )
    assert actual == expected
    assert calls[0][1].select("event_id").distinct().count() < 10


@pytest.mark.parametrize("k", [0, 3, None])
def test_candidate_pruning_handles_collisions_ties_and_sparse_days(spark, tmp_path, k):
    frequent = [(-1, "hot", 50), (-1, "", 20), (0, "warm", 20)]
    long_tail = [(i % 2, f"rare-{i}", 1) for i in range(900)]
    sparse = [(day, f"lone-{day}", 1) for day in (3, 4, 5, 6, 7, 8, 40)]
    tied = [(60, f"tied-{i}", 2) for i in range(5)]
    invalid_events = [("hot", None), (None, 0)]
    entries = frequent + long_tail + sparse + tied
    actual, expected = compute_actual_and_expected_weekly_boards(
        spark, tmp_path, entries, k, NARROW_SHAPE, invalid_events
    )
    assert actual == expected


def test_two_pass_top_k_excludes_long_tail_from_recount(spark, monkeypatch):
    events = [*Counter(a=300, b=200).elements(), *(f"rare-{i}" for i in range(500))]
    recounted_dfs = []
    original_count_items = summaries.count_items
    monkeypatch.setattr(
        summaries,
        "count_items",
        lambda df: recounted_dfs.append(df) or original_count_items(df),
    )
    leaderboard_df = summaries.two_pass_top_k(
        make_ids_df(spark, events), k=2, error=0.02
    )
    assert rows(leaderboard_df) == [(1, "a", 300), (2, "b", 200)]
    assert rows(recounted_dfs[-1].distinct()) == [("a",), ("b",)]

"""Tests for global, per-group and time-based rankings against a Python reference."""

import random

import pytest

from tallyboard.functions.periods import DAY
from tallyboard.operators.ranking import MAX_PRESELECTED_K, top_k
from tallyboard.operators.timeline import (
    running_top_k,
    trailing_top_k,
    with_previous_rank,
)
from tests import brute_force
from tests.helpers import make_counts_df, make_df, rows
from tests.odd_rows import EDGE_CASE_IDS

DAY_COUNTS_SCHEMA = "day_start bigint, event_id string, cnt bigint"


def make_daily_counts(seed, min_count=1):
    """Generate random daily counts with date gaps, including pre-1970 and far-future days."""
    rng = random.Random(seed)
    days = [*rng.sample(range(-12, 25), 22), 20_000_000]
    return [
        (day * DAY.seconds, event_id, rng.randint(min_count, 6))
        for day in days
        for event_id in rng.sample(EDGE_CASE_IDS, rng.randint(1, 12))
    ]


def distinct_days(entries):
    return sorted({day for day, _, _ in entries})


@pytest.mark.parametrize("k", [1, 5, 100, MAX_PRESELECTED_K + 1, 2**31 - 1, None])
def test_ties_are_broken_in_code_point_order(spark, k):
    counts = {event_id: i // 6 - 1 for i, event_id in enumerate(EDGE_CASE_IDS)}
    assert rows(top_k(make_counts_df(spark, counts), k)) == brute_force.board(counts, k)


@pytest.mark.parametrize("k", [0, -1])
def test_non_positive_k_returns_empty_leaderboard(spark, k):
    leaderboard_df = top_k(make_counts_df(spark, {"a": 1}), k)
    assert leaderboard_df.dtypes == [
        ("rank", "int"),
        ("event_id", "string"),
        ("cnt", "bigint"),
    ]
    assert rows(leaderboard_df) == []


@pytest.mark.parametrize("k", [3, MAX_PRESELECTED_K + 1, None])
def test_group_ranks_are_consecutive_across_partitions(spark, as_if_large, k):
    rng = random.Random(2)
    entries = [
        (min(i % 7, 2), f"id-{i}", rng.choice([1, 1, 1, 2, i])) for i in range(2500)
    ]
    expected = [
        (day, *ranked_row)
        for day in distinct_days(entries)
        for ranked_row in brute_force.board(brute_force.totals(entries, day, day), k)
    ]
    assert (
        rows(top_k(make_df(spark, DAY_COUNTS_SCHEMA, entries), k, per=[DAY.column]))
        == expected
    )


@pytest.mark.parametrize("k", [5, None])
def test_null_group_key_forms_its_own_group(spark, k):
    counts_df = make_df(
        spark, DAY_COUNTS_SCHEMA, [(None, "a", 1), (None, "b", 2), (0, "a", 3)]
    )
    expected = [(0, 1, "a", 3), (None, 1, "b", 2), (None, 2, "a", 1)]
    assert rows(top_k(counts_df, k, per=[DAY.column])) == expected


@pytest.mark.parametrize(
    ("seed", "lowest", "k"), [(1, 1, 5), (2, -6, 3), (3, -9, 1), (4, -1, 30)]
)
def test_running_top_k_handles_negative_counts(spark, seed, lowest, k):
    entries = make_daily_counts(seed, lowest)
    expected = [
        (day, *ranked_row)
        for day in distinct_days(entries)
        for ranked_row in brute_force.board(brute_force.totals(entries, last=day), k)
    ]
    assert (
        rows(running_top_k(make_df(spark, DAY_COUNTS_SCHEMA, entries), DAY, k))
        == expected
    )


@pytest.mark.parametrize("length", [1, 7])
def test_trailing_windows_use_calendar_days(spark, length):
    entries = make_daily_counts(5)
    lookback_seconds = (length - 1) * DAY.seconds
    expected = [
        (day, *ranked_row)
        for day in distinct_days(entries)
        for ranked_row in brute_force.board(
            brute_force.totals(entries, day - lookback_seconds, day)
        )
    ]
    assert (
        rows(trailing_top_k(make_df(spark, DAY_COUNTS_SCHEMA, entries), DAY, length))
        == expected
    )


def test_weekly_top_k_includes_id_absent_from_every_daily_top_k(spark):
    days = [day * DAY.seconds for day in range(7)]
    entries = [
        (day, key, n) for day in days for key, n in [("steady", 1), (f"burst-{day}", 6)]
    ]
    leaderboards_df = trailing_top_k(
        make_df(spark, DAY_COUNTS_SCHEMA, entries), DAY, 7, k=1
    )
    assert rows(leaderboards_df)[-2:] == [
        (days[5], 1, "burst-0", 6),
        (days[6], 1, "steady", 7),
    ]


def test_previous_rank_includes_ranks_outside_top_k(spark):
    entries, expected = make_daily_counts(6), []
    for day in distinct_days(entries):
        prev_totals = brute_force.totals(entries, day - DAY.seconds, day - DAY.seconds)
        prev_ranks = {
            event_id: rank for rank, event_id, _ in brute_force.board(prev_totals, None)
        }
        for rank, event_id, count in brute_force.board(
            brute_force.totals(entries, day, day), 2
        ):
            prev_rank = prev_ranks.get(event_id)
            expected.append(
                (day, rank, event_id, count, prev_rank, prev_rank and prev_rank - rank)
            )
    assert any(row[4] and row[4] > 2 for row in expected)
    assert (
        rows(with_previous_rank(make_df(spark, DAY_COUNTS_SCHEMA, entries), DAY, 2))
        == expected
    )

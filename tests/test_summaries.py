"""Test approximate results against exact counts and their guaranteed error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyboard.operators.accuracy import search_width
from tallyboard.operators.sketch import SketchShape
from tallyboard.operators.summaries import fit_power_law, frequent_items, two_pass_top_k
from tallyboard.plans.approximate import (
    approx_distinct_ids,
    one_pass_top_k,
    sized_sketch_estimates,
)
from tests import brute_force
from tests.helpers import as_dict, make_counts_df, make_ids_df, rows, run_sql, settings
from tests.odd_rows import EDGE_CASE_IDS

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_topic_events(tables_dir):
    return run_sql(
        tables_dir, "SELECT event_id, event_ts FROM topic_events WHERE event_id NOTNULL"
    )[1]


def make_skewed_events(min_head_count):
    """Return edge-case IDs, each ``min_head_count`` or more times, mixed with a long tail of unique IDs."""
    events = [
        key
        for i, key in enumerate(EDGE_CASE_IDS)
        for _ in range(min_head_count + i // 2)
    ]
    events += [f"rare-{i}" for i in range(3000)]
    random.Random(3).shuffle(events)
    return events


def assert_board_within_error_bound(board, exact_counts, max_error):
    estimates = {event_id: estimate for _, event_id, estimate in board}
    assert board == brute_force.board(estimates)
    assert len(board) == min(5, len(exact_counts))
    max_excluded_count = max(
        (exact_counts[key] for key in exact_counts.keys() - estimates.keys()), default=0
    )
    for event_id, estimate in estimates.items():
        assert event_id in exact_counts
        assert 0 <= exact_counts[event_id] - estimate <= max_error
        assert max_excluded_count - exact_counts[event_id] <= max_error


def test_one_pass_top_k_is_within_error_bound(spark, tables):
    exact_counts = Counter(event_id for event_id, _ in read_topic_events(tables))
    assert_board_within_error_bound(
        rows(one_pass_top_k(spark, tables)), exact_counts, exact_counts.total() / 1000
    )


@pytest.mark.parametrize("head", [0, 300])
def test_frequent_items_are_within_error_bound_across_batches_and_partitions(
    spark, head
):
    events = make_skewed_events(head)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        board = rows(frequent_items(make_ids_df(spark, [*events, None]), error=0.02))
    assert_board_within_error_bound(board, Counter(events), 0.02 * len(events))


@pytest.mark.parametrize("head", [0, 40, 300])
def test_two_pass_top_k_is_exact_regardless_of_skew(spark, head):
    events = make_skewed_events(head)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        board_df = two_pass_top_k(make_ids_df(spark, [*events, None]), error=0.02)
    assert rows(board_df) == brute_force.board(Counter(events))


def test_sized_sketch_is_within_error_bound_and_saved_with_its_shape(
    spark, tables, folder
):
    exact_counts = Counter(event_id for event_id, _ in read_topic_events(tables))
    estimates = as_dict(sized_sketch_estimates(spark, tables, output=folder))
    assert estimates.keys() == exact_counts.keys()
    assert all(
        exact_counts[key] <= estimates[key] <= exact_counts.total()
        for key in exact_counts
    )
    ids_within_bound = [
        key
        for key in exact_counts
        if estimates[key] - exact_counts[key] <= exact_counts.total() / 10_000
    ]
    assert len(ids_within_bound) >= 0.99 * len(exact_counts)
    shapes = rows(spark.read.parquet(folder).select("width", "depth").distinct())
    assert shapes == ([(27183, 5)] if exact_counts else [])


def test_approx_distinct_ids_estimates_daily_and_cumulative_counts(
    spark, tables, as_if_large
):
    ids_by_day, seen_ids = defaultdict(list), set()
    for event_id, event_ts in read_topic_events(tables):
        if event_ts is not None:
            ids_by_day[event_ts - event_ts % 86400].append(event_id)
    actual = rows(approx_distinct_ids(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    for day, _, daily_estimate, cumulative_estimate in actual:
        seen_ids.update(ids_by_day[day])
        assert daily_estimate == pytest.approx(len(set(ids_by_day[day])), rel=0.05)
        assert cumulative_estimate == pytest.approx(len(seen_ids), rel=0.05)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([], (0, None, None, None)),
        ([9], (1, None, None, None)),
        ([3, 3, 3], (3, 0.0, math.log(3), None)),
        ([3600 // rank**2 for rank in range(1, 7)], (6, 2.0, math.log(3600), 1.0)),
    ],
)
def test_power_law_fit(spark, counts, expected):
    counts_by_id = {f"id-{i}": count for i, count in enumerate(counts)}
    assert rows(fit_power_law(make_counts_df(spark, counts_by_id))) == [
        pytest.approx(expected)
    ]


@pytest.mark.parametrize("max_doublings", [2, 12])
def test_width_search_stops_at_full_recall_or_max_doublings(spark, max_doublings):
    counts = {f"id-{i}": 1 + 60 // (i + 1) for i in range(300)}
    expected = []
    exact_top_ids = {key for _, key, _ in brute_force.board(counts, 10)}
    for width in (4 << doublings for doublings in range(max_doublings + 1)):
        board = brute_force.board(brute_force.estimates(counts, width, 3), 10)
        missed_count = len(exact_top_ids - {key for _, key, _ in board})
        expected.append((width, missed_count, missed_count == 0))
        if not missed_count:
            break
    trials_df = search_width(
        make_counts_df(spark, counts), SketchShape(4, 3), max_doublings, k=10
    )
    assert rows(trials_df) == expected

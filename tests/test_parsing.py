"""Test strict parsing of event files, batch files and ledger lines."""

from collections import Counter

from tallyboard.sources.batch_files import parse_entries, stored_totals
from tallyboard.sources.ledgers import fully_consumed_paths, distinct_logged_paths
from tallyboard.sources.queue import retained_files, parse_events, valid_events
from tests.helpers import (
    as_dict,
    event_json,
    make_ledger_df,
    make_batch_files_df,
    make_queue_df,
    rows,
)
from tests.odd_rows import INVALID_EVENT_TEXTS, VALID_EVENT_TEXTS


def parse_event_texts(spark, texts):
    return parse_events(
        make_queue_df(spark, {f"{i}.json": text for i, text in enumerate(texts)})
    )


def test_valid_events_preserve_event_id(spark):
    events_df = parse_event_texts(spark, VALID_EVENT_TEXTS)
    assert as_dict(events_df.select("file_text", "event_id")) == VALID_EVENT_TEXTS
    assert rows(events_df.select("reason").distinct()) == [(None,)]


def test_invalid_events_report_first_applicable_reason(spark):
    events_df = parse_event_texts(spark, INVALID_EVENT_TEXTS)
    assert as_dict(events_df.select("file_text", "reason")) == INVALID_EVENT_TEXTS
    assert rows(events_df.select("event_id").distinct()) == [(None,)]


def test_type_mismatch_nulls_only_affected_column(spark):
    texts = [
        '{"message_id": "m", "event_id": 1, "event_type": "view", "timestamp": 7}',
        '{"message_id": 5, "event_id": 2, "event_type": {}, "timestamp": "7"}',
    ]
    events_df = parse_event_texts(spark, texts).select(
        "event_id", "message_id", "event_type", "event_ts"
    )
    assert rows(events_df) == [("1", "m", "view", 7), ("2", None, None, None)]


def test_only_top_level_json_files_are_events(spark):
    paths = ["a.json", "a.JSON", "a.json.tmp", "json", "processed/b.json"]
    queue_df = make_queue_df(spark, {path: event_json(path) for path in paths})
    assert rows(valid_events(queue_df).select("event_id")) == [("a.json",)]


def test_queued_file_takes_precedence_over_archived_copy(spark):
    texts = {
        "a.json": "new",
        "processed/a.json": "old",
        "processed/b.json": "b",
        "x/c.json": "c",
    }
    retained_df = retained_files(make_queue_df(spark, texts))
    assert as_dict(retained_df.select("file_path", "file_text")) == {
        "a.json": "new",
        "b.json": "b",
    }


def test_ledger_lines_are_trimmed_and_compared_exactly(spark):
    batch_df = make_ledger_df(
        spark, " a.json\r", "\ta.json", "", " ", "B.json", "c.txt"
    )
    sketch_df = make_ledger_df(spark, "a.json", "b.json", "c.txt")
    assert rows(distinct_logged_paths(batch_df)) == [
        ("B.json",),
        ("a.json",),
        ("c.txt",),
    ]
    assert rows(fully_consumed_paths({"batch": batch_df, "sketch": sketch_df})) == [
        ("a.json",)
    ]


def test_skipped_batch_files_and_entries_are_reported(spark, caplog):
    # The malformed files are synthetic test data.
    texts = {
        "batch_1.json": '[{"event_id": 5, "count": 2}, null, {"event_id": "5", "count": "9"}]',
        "batch_2.json": '[{"event_id": "5", "count": 1}]',
        "batch_3.json": '[{"event_id": "5", "count": 1}',
        "batch_4.json": '{"event_id": "5", "count": 1}',
        "batch_5.json": "[]",
        "Batch_6.json": '[{"event_id": "5", "count": 1}]',
    }
    files_df = make_batch_files_df(spark, texts)
    reason_counts = Counter(row.reason for row in parse_entries(files_df).collect())
    assert reason_counts == Counter(
        [None, None, "bad_event_id", "bad_count", "bad_json", "not_array", "no_entries"]
    )
    assert as_dict(stored_totals(files_df)) == {"5": 3}
    (warning,) = caplog.records
    assert spark.read.parquet(warning.args[-1]).count() == 5

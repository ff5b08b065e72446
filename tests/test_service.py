"""Tests for event publishing, filesystem sources and the leaderboard service."""

import json
import time
import uuid
from dataclasses import replace

import pytest

from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.publishing import publish
from tallyboard.jobs.service import MODES, BoardService
from tallyboard.jobs.upserts import EventIdRegistry
from tallyboard.plans.boards import (
    approximate_board,
    exact_board,
    queue_to_exact_board,
    stored_sketch_board,
)
from tallyboard.plans.queue import publish_events
from tallyboard.sources.folders import read_folder, read_queue, read_state_file
from tallyboard.sources.queue import parse_events, valid_events
from tallyboard.sources.sketch_files import InvalidSketchState, load_state
from tallyboard.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    as_dict,
    batch_json,
    event_json,
    make_df,
    utc_datetime,
    make_queue_df,
    rows,
    run_sql,
    snapshot_mtimes,
    write_files,
    write_tables,
)
from tests.odd_rows import EDGE_CASE_TABLES


@pytest.fixture
def service(spark, folder):
    return BoardService(
        lambda: read_queue(spark, f"{folder}/queue", bulk=True),
        BatchCounter(spark, f"{folder}/batch"),
        SketchCounter(spark, f"{folder}/sketch"),
    )


def publish_ids(spark, folder, ids):
    requests_df = make_df(
        spark, "event_id string, event_type string", [(key, None) for key in ids]
    )
    publish(requests_df, f"{folder}/queue")


@pytest.mark.parametrize("source", ["sample_tables", "odd_tables", "empty_tables"])
def test_published_events_round_trip_with_same_message_ids_and_timestamps(
    spark, request, folder, source
):
    tables_dir = request.getfixturevalue(source)
    start_ts = int(time.time())
    events_df = publish_events(spark, tables_dir, folder)
    expected_sql = "SELECT * REPLACE (coalesce(event_type, 'view') AS event_type) FROM publish_requests"
    _, expected = run_sql(
        tables_dir, f"{expected_sql} WHERE event_id NOTNULL ORDER BY request_id"
    )
    assert rows(events_df.select("request_id", "event_id", "event_type")) == expected

    ts_by_message_id = as_dict(events_df.select("message_id", "event_ts"))
    assert all(
        str(uuid.UUID(message_id, version=4)) == message_id
        for message_id in ts_by_message_id
    )
    assert all(
        start_ts <= event_ts <= time.time() for event_ts in ts_by_message_id.values()
    )
    returned_df = events_df.drop("request_id")
    queue = read_queue(spark, folder, bulk=True)
    written_df = parse_events(queue.folder.lines(queue.bulk))
    assert rows(written_df.select(returned_df.columns)) == rows(returned_df)


def test_publish_preserves_existing_events_and_logs_rejected_requests(
    spark, folder, caplog
):
    publish_ids(spark, folder, ["a"])
    mtimes_before = snapshot_mtimes(folder)
    publish_ids(spark, folder, ["b", None])
    event_mtimes = {
        path: mtime
        for path, mtime in snapshot_mtimes(folder).items()
        if path.suffix == ".jsonl"
    }
    assert {
        mtimes_before[path] == mtime
        for path, mtime in event_mtimes.items()
        if path in mtimes_before
    } == {True}
    messages = [
        json.loads(line)
        for path in event_mtimes
        for line in path.read_text().splitlines()
    ]
    expected_keys = ["message_id", "event_id", "event_type", "timestamp"]
    assert [list(message) for message in messages] == [expected_keys, expected_keys]
    assert "Rejected publish requests: 1" in caplog.text


def test_leaderboards_are_empty_before_first_publish(service):
    for mode in MODES:
        assert service.top(mode).columns == ["board_mode", "rank", "event_id", "cnt"]
        assert rows(service.top(mode)) == []


def test_only_approximate_mode_refreshes_counts_on_read(spark, service, folder):
    publish_ids(spark, folder, "aab")
    assert rows(service.top("exact")) == []
    assert rows(service.top()) == [
        ("approximate", 1, "a", 2),
        ("approximate", 2, "b", 1),
    ]
    service.batch_counter.run(service.read_queue())
    publish_ids(spark, folder, "bb")
    assert rows(service.top("exact", k=1)) == [("exact", 1, "a", 2)]
    assert rows(service.top(k=None)) == [
        ("approximate", 1, "b", 3),
        ("approximate", 2, "a", 2),
    ]


def test_registered_ids_stay_ranked_after_source_files_are_deleted(
    spark, service, folder
):
    deleted_files_df = make_queue_df(spark, {"1.json": event_json("a")})
    service.sketch_counter.run(deleted_files_df)
    registry = EventIdRegistry(spark, f"{folder}/registry")
    registry.discover(valid_events(deleted_files_df))
    assert rows(service.top()) == []
    assert rows(replace(service, registry=registry).top()) == [
        ("approximate", 1, "a", 1)
    ]


def test_unknown_modes_are_rejected(spark, service, caplog):
    with pytest.raises(ValueError, match="mode"):
        service.top("Exact")
    requests_df = make_df(
        spark, SCHEMAS["board_requests"], [(1, "fast", 5), (2, "", None)]
    )
    assert rows(service.serve(requests_df)) == []
    assert "Rejected board requests: 2" in caplog.text


@pytest.mark.parametrize("query", [approximate_board, queue_to_exact_board])
def test_leaderboard_query_is_idempotent_and_needs_no_prior_state(
    spark, tmp_path, query
):
    tables_dir = write_tables(tmp_path, queue_files=EDGE_CASE_TABLES["queue_files"])
    first, second = [
        rows(query(spark, tables_dir, output=f"{tables_dir}/saved")) for _ in range(2)
    ]
    assert first == second
    assert first[0] == (1, "a", 8)


def test_leaderboards_reflect_divergent_counter_histories(spark, tmp_path):
    queued = {"1.json": "song_B", "2.json": "song_A", "3.json": "song_C"}
    archived = {
        f"processed/{i}.json": f"song_{song}" for i, song in enumerate("AAB", start=4)
    }
    files = [
        (path, utc_datetime(0), event_json(song))
        for path, song in (queued | archived).items()
    ]
    tables_dir = write_tables(
        tmp_path,
        queue_files=files,
        batch_ledger=[(path,) for path in queued],
        batch_files=[("batch_first.json", batch_json(song_B=1, song_A=1, song_C=1))],
        sketch_state=[
            (
                "state.json",
                json.dumps(brute_force.sketch_matrix({"song_A": 2, "song_B": 1})),
            )
        ],
    )
    expected_counts = {
        exact_board: (1, 1, 1),
        stored_sketch_board: (2, 1, 0),
        approximate_board: (3, 2, 1),
    }
    for query, (a, b, c) in expected_counts.items():
        assert rows(query(spark, tables_dir)) == [
            (1, "song_A", a),
            (2, "song_B", b),
            (3, "song_C", c),
        ]


def test_read_folder_handles_special_characters_in_paths(spark, tmp_path):
    file_contents = {
        name: f"{name}\nmore"
        for name in ["a b+c%20.json", "batch_{x}.json", "k=1/a.json"]
    }
    write_files(tmp_path / "my queue", file_contents)
    files_df = read_folder(spark, str(tmp_path / "my queue"))
    assert as_dict(files_df.select("file_path", "file_text")) == file_contents


def test_invalid_utf8_file_is_rejected_as_bad_json(spark, tmp_path):
    # The invalid byte is a synthetic test case.
    (tmp_path / "1.json").write_bytes(b'{"event_id": "\xff"}')
    events_df = parse_events(read_queue(spark, str(tmp_path)).files)
    assert rows(events_df.select("event_id", "reason")) == [(None, "bad_json")]


def test_empty_state_file_is_treated_as_corrupted_not_missing(spark, tmp_path):
    path = tmp_path / "state.json"
    assert load_state(read_state_file(spark, str(path))) is None
    path.touch()
    with pytest.raises(InvalidSketchState):
        load_state(read_state_file(spark, str(path)))

"""Test that streaming results are independent of batching, ordering, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyboard.jobs.publishing import publish
from tallyboard.operators.sketch import SketchShape
from tallyboard.plans import streams, streams_sql
from tallyboard.sources.folders import stream_queue, list_unstreamable_files
from tallyboard.sources.parts import PartTable
from tallyboard.sources.sketch_files import InvalidSketchState
from tallyboard.sources.tables import SCHEMAS, stream_table
from tallyboard.streaming.boards import BoardChangeFeed, HourlyBoards
from tallyboard.streaming.consumer import STATE_SETTINGS
from tallyboard.streaming.counts import StreamCounter
from tallyboard.streaming.ingest import QueueIngest
from tallyboard.streaming.sketches import StreamMerger, StreamSketcher
from tests import brute_force
from tests.helpers import (
    Stop,
    arrow_table,
    as_dict,
    assert_matches_sql,
    event_json,
    make_df,
    utc_datetime,
    rows,
    settings,
    snapshot_mtimes,
    write_tables,
)
from tests.odd_rows import HOUR, EDGE_CASE_TABLES

# Streaming query name -> (source table, output after whose commit a failure is injected).
STREAMS = {
    "stream_queue_ingest": ("queue_files", "tallies"),
    "stream_queue_to_boards": ("queue_files", "candidates"),
    "stream_exact_counts": ("topic_events", "outputs"),
    "stream_deduplicated_counts": ("topic_events", "outputs"),
    "stream_exact_top_k": ("topic_events", "top-5"),
    "stream_hourly_top_k": ("topic_events", "late"),
    "stream_board_changes": ("topic_events", "counts"),
    "stream_sketch": ("topic_events", "sketch"),
    "stream_approx_top_k": ("topic_events", "candidates"),
    "stream_weighted_estimates": ("count_updates", "sketch"),
    "stream_sketch_merge": ("shard_sketches", "sketch"),
    "stream_two_consumers": ("topic_events", "sketch"),
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def append_rows(tables_dir, table_name, records):
    """Append records to a table as a new Parquet file."""
    path = Path(tables_dir, f"{table_name}.parquet")
    path.mkdir(exist_ok=True)
    file = path / f"{len(list(path.iterdir()))}.parquet"
    pq.write_table(arrow_table(SCHEMAS[table_name], records), file)


def event(event_id, sent=0, received=0):
    return (None, event_id, None, sent, utc_datetime(received))


def outputs(folder):
    return {
        path: mtime
        for path, mtime in snapshot_mtimes(folder).items()
        if "checkpoint" not in path.parts
    }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_failure(
    spark, odd_tables, tmp_path, name
):
    source_table, failing_output = STREAMS[name]
    tables_dir = write_tables(
        tmp_path,
        **{
            key: EDGE_CASE_TABLES[key]
            for key in EDGE_CASE_TABLES.keys() - {source_table}
        },
    )
    original_commit = PartTable.commit

    def run_stream():
        return getattr(streams, name)(spark, tables_dir, output=f"{tables_dir}/saved")

    def commit_then_fail(self, *args):
        original_commit(self, *args)
        if self.path.endswith(failing_output):
            raise Stop

    append_rows(tables_dir, source_table, EDGE_CASE_TABLES[source_table][0::3])
    run_stream()
    append_rows(tables_dir, source_table, EDGE_CASE_TABLES[source_table][1::3])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="Stop"):
            run_stream()
    append_rows(tables_dir, source_table, EDGE_CASE_TABLES[source_table][2::3])
    run_stream()

    mtimes_before = outputs(tables_dir)
    assert_matches_sql(run_stream(), odd_tables, getattr(streams_sql, name.upper()))
    assert outputs(tables_dir) == mtimes_before


def test_board_changes_match_sql_when_ordered_batches_split_hours(
    spark, sample_tables, tmp_path
):
    topic_events = pq.read_table(f"{sample_tables}/topic_events.parquet").sort_by(
        "received_at"
    )
    events = [tuple(row.values()) for row in topic_events.to_pylist()]
    batch_boundaries = [0, 7, 7, 60, 400, len(events) // 2, len(events)]
    for start, end in zip(batch_boundaries, batch_boundaries[1:]):
        append_rows(tmp_path, "topic_events", events[start:end])
        changes_df = streams.stream_board_changes(
            spark, str(tmp_path), output=f"{tmp_path}/saved"
        )
    assert_matches_sql(changes_df, sample_tables, streams_sql.STREAM_BOARD_CHANGES)


def test_change_feed_stores_each_change_once_and_flags_revisions(
    spark, tmp_path, folder
):
    feed = BoardChangeFeed(spark, folder, k=1)
    for ids_by_hour in ({0: "a"}, {0: "bb", 1: "aa"}, {2: "bb"}, {0: "aa"}):
        events = [
            event(key, received=hour * HOUR)
            for hour, ids in ids_by_hour.items()
            for key in ids
        ]
        append_rows(tmp_path, "topic_events", events)
        feed.catch_up(stream_table(spark, str(tmp_path), "topic_events"))
    stored_df = spark.read.parquet(feed.feed.path)
    assert rows(
        stored_df.select("part", "hour_start", "event_id", "cnt", "revision")
    ) == [
        (1, 0, "b", 2, False),
        (2, HOUR, "a", 3, False),
        (3, 0, "a", 3, True),
        (3, HOUR, None, None, True),
    ]
    assert rows(feed.changes()) == [(0, 1, "a", 3, None)]


def test_unchanged_hours_are_not_read_or_rewritten(spark, tmp_path, folder):
    hourly = HourlyBoards(spark, folder)
    for event_id, hour in [("a", 0), ("b", 1), ("b", 1)]:
        append_rows(
            tmp_path, "topic_events", [event(event_id, hour * HOUR, hour * HOUR)]
        )
        hourly.catch_up(stream_table(spark, str(tmp_path), "topic_events"))
        for path in Path(hourly.counts.part_path(0)).glob("*.parquet"):
            path.write_text(
                "damage that is made up for the test, so that a read would fail"
            )
    assert rows(hourly.boards.read(2)) == [(HOUR, 1, "b", 2)]
    assert rows(hourly.read()) == [(0, 1, "a", 1), (HOUR, 1, "b", 2)]


def test_consumers_progress_independently(spark, tmp_path, folder):
    counter = StreamCounter(spark, f"{folder}/exact")
    sketcher = StreamSketcher(spark, f"{folder}/sketch")
    for ids, active_consumers in [
        ("ab", [counter, sketcher]),
        ("a", [counter]),
        ("ac", [counter]),
    ]:
        append_rows(tmp_path, "topic_events", map(event, ids))
        for consumer in active_consumers:
            consumer.catch_up(stream_table(spark, str(tmp_path), "topic_events"))
    assert as_dict(counter.totals()) == {"a": 3, "b": 1, "c": 1}
    assert as_dict(sketcher.sketch().cells) == brute_force.cells({"a": 1, "b": 1})

    sketcher.catch_up(stream_table(spark, str(tmp_path), "topic_events"))
    assert as_dict(sketcher.sketch().cells) == brute_force.cells(
        {"a": 3, "b": 1, "c": 1}
    )


def test_rejected_sketch_files_are_reported(spark, tmp_path, folder):
    files = [
        ("good", utc_datetime(0), "[[1]]"),
        ("wide", utc_datetime(0), "[[1, 2]]"),
        ("bad", utc_datetime(0), "["),
    ]
    append_rows(tmp_path, "shard_sketches", files)
    merger = StreamMerger(spark, folder, SketchShape(1, 1))
    merger.catch_up(stream_table(spark, str(tmp_path), "shard_sketches"))
    assert rows(merger.sketch().cells) == [(0, 0, 1)]
    assert as_dict(merger.refused()) == {"wide": "wrong_size", "bad": "malformed"}


def test_id_reenters_top_k_with_cumulative_count(spark, tmp_path, folder):
    boards = []
    for ids in ("aaabb", "c", "bb"):
        append_rows(tmp_path, "topic_events", map(event, ids))
        boards += rows(
            streams.stream_exact_top_k(spark, str(tmp_path), k=1, output=folder)
        )
    assert boards == [(1, "a", 3), (1, "a", 3), (1, "b", 4)]

    append_rows(tmp_path, "topic_events", [event("c")])
    with pytest.raises(StreamingQueryException, match="another K"):
        streams.stream_exact_top_k(spark, str(tmp_path), k=2, output=folder)


def test_late_events_are_stored_separately_and_future_events_are_counted(
    spark, tmp_path, folder
):
    events = [
        event("timely", 5, 2 * HOUR - 0.1),
        event("late", 5, 2 * HOUR),
        event("ahead", 10**9),
    ]
    append_rows(tmp_path, "topic_events", [*events, event("undated", None, 9 * HOUR)])
    hourly = HourlyBoards(spark, folder)
    hourly.catch_up(stream_table(spark, str(tmp_path), "topic_events"))
    assert rows(hourly.read()) == [(0, 1, "timely", 1), (999_997_200, 1, "ahead", 1)]
    assert rows(hourly.late_events.read_all().select("event_id", "event_ts")) == [
        ("late", 5)
    ]


def test_backlog_is_split_into_micro_batches_with_one_output_each(
    spark, tmp_path, folder
):
    for ids in ("a", "ab", "b"):
        append_rows(tmp_path, "topic_events", map(event, ids))
    counter = StreamCounter(spark, folder)
    query = counter.start(
        stream_table(spark, str(tmp_path), "topic_events", increment_bytes=1)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert counter.outputs.numbers() == [0, 1, 2]
    assert as_dict(counter.totals()) == {"a": 2, "b": 2}
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_queue_directory_is_ingested_incrementally(spark, tmp_path, folder):
    queue_dir = tmp_path / "queue"
    (queue_dir / "processed").mkdir(parents=True)
    (queue_dir / "processed" / "0.json").write_text(event_json("archived"))
    (queue_dir / "1.json").write_text('{\n"event_id": "a"\n}')
    (queue_dir / "2.json").write_text("[]")
    ingest = QueueIngest(spark, folder)
    ingest.catch_up(stream_queue(spark, str(queue_dir), bulk=True))
    publish(
        make_df(spark, "event_id string, event_type string", [("b", None)] * 2),
        str(queue_dir),
    )
    ingest.catch_up(stream_queue(spark, str(queue_dir), bulk=True))
    assert rows(ingest.events().select("event_id")) == [("a",), ("b",), ("b",)]
    assert rows(ingest.quarantine()) == [("2.json", "not_object", "[]")]
    assert rows(ingest.progress()) == [(1, 1, 0), (2, 0, 1)]


def test_existing_output_without_checkpoint_raises(spark, odd_tables, folder):
    Path(folder, "outputs", "part=0").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="checkpoint"):
        streams.stream_exact_counts(spark, odd_tables, output=folder)


def test_sketch_state_with_mismatched_shape_raises(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, sketch_state=[("state.json", "[[1]]")], topic_events=[]
    )
    with pytest.raises(InvalidSketchState):
        streams.stream_sketch(spark, tables_dir)


def test_each_queue_file_is_either_streamed_or_reported(spark, tmp_path, caplog):
    queue_dir = tmp_path / "queue"
    queue_dir.mkdir()
    for name in (
        "a.json",
        "_b.json",
        ".c.json",
        "_d=1.json",
        "e.jsonl",
        "_f.jsonl",
        "_SUCCESS",
    ):
        (queue_dir / name).write_text('{"event_id": "x"}\n')
    (queue_dir / "empty.json").touch()

    with caplog.at_level("WARNING", "tallyboard"):
        messages_df = stream_queue(spark, str(queue_dir), bulk=True)
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "checkpoint")
    writer = messages_df.writeStream.trigger(availableNow=True)
    writer.start(
        output_dir, "parquet", checkpointLocation=checkpoint_dir
    ).awaitTermination()

    def collect_file_paths(df):
        return sorted(row.file_path for row in df.collect())

    unstreamable_json_files = [".c.json", "_b.json", "empty.json"]
    assert collect_file_paths(spark.read.parquet(output_dir)) == [
        "_d=1.json",
        "a.json",
        "e.json",
    ]
    assert (
        collect_file_paths(list_unstreamable_files(spark, str(queue_dir)))
        == unstreamable_json_files
    )
    assert collect_file_paths(
        list_unstreamable_files(spark, str(queue_dir), bulk=True)
    ) == sorted([*unstreamable_json_files, "_f.jsonl"])
    assert "cannot see 4 of the files" in caplog.text

"""Test that maintenance jobs can be interrupted and rerun without data loss or duplication."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tallyboard.jobs.archiving import QueueArchive
from tallyboard.jobs.compaction import DailyOutputs
from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.exporting import JsonMirror, export_runs
from tallyboard.jobs.loading import (
    load_batch_counts,
    load_events,
    load_sketch_cells,
    quarantine,
)
from tallyboard.jobs.upserts import EventIdRegistry, RunningTotals
from tallyboard.operators.counting import COUNT_SCHEMA
from tallyboard.plans.saved_sketches import sketch_state_import
from tallyboard.plans.upkeep import (
    batch_file_validation,
    compact_queue_files,
    import_batch_counts,
    totals_upsert,
)
from tallyboard.sources.batch_files import stored_totals, filter_timestamped_files
from tallyboard.sources.folders import Folder, read_batch_files
from tallyboard.sources.parts import PartTable
from tallyboard.sources.tables import SCHEMAS
from tests import brute_force
from tests.helpers import (
    Stop,
    as_dict,
    batch_json,
    make_counts_df,
    event_json,
    make_df,
    utc_datetime,
    make_batch_files_df,
    make_queue_df,
    rows,
    snapshot_mtimes,
    stopped_at,
    write_tables,
)
from tests.odd_rows import DAY, EDGE_CASE_IDS

# Synthetic malformed JSON that simulates a corrupt file.
TRUNCATED_JSON = '[{"event_id": "a", "cou'


def test_reloading_batch_file_overwrites_its_rows(spark, folder):
    initial_files = {f"batch_{i}.json": batch_json(a=1, b=2) for i in (1, 2, 3)}
    load_batch_counts(make_batch_files_df(spark, initial_files), folder)
    updated_files = {"batch_1.json": batch_json(c=3), "batch_2.json": TRUNCATED_JSON}
    assert rows(
        load_batch_counts(make_batch_files_df(spark, updated_files), folder)
    ) == [
        ("batch_1.json", 1, "c", 3),
        ("batch_3.json", 3, "a", 1),
        ("batch_3.json", 3, "b", 2),
    ]


def test_reloading_sketch_file_overwrites_its_cells(spark, folder):
    load_sketch_cells(make_queue_df(spark, dict.fromkeys("abcd", "[[0, 4]]")), folder)
    updated_df = make_queue_df(
        spark, {"a": "[[0], [-1]]", "b": "[[0, 0]]", "c": TRUNCATED_JSON}
    )
    assert rows(load_sketch_cells(updated_df, folder)) == [
        ("a", 2, 1, 1, 0, -1),
        ("d", 1, 2, 0, 1, 4),
    ]


def test_reloading_events_overwrites_day_partition(spark, folder, as_if_large):
    monday_df = make_queue_df(
        spark, {"1.json": event_json("a"), "bad.json": TRUNCATED_JSON}, at=4 * DAY
    )
    tuesday_files = {"2.json": event_json("b")}
    load_events(
        monday_df.union(make_queue_df(spark, tuesday_files, at=5 * DAY)), folder
    )
    updated_tuesday_df = make_queue_df(
        spark, tuesday_files | {"processed/3.json": event_json("b")}, at=5 * DAY
    )
    assert rows(load_events(updated_tuesday_df, folder)) == [
        ("1.json", "m", "a", "view", None, date(1970, 1, 5)),
        ("2.json", "m", "b", "view", None, date(1970, 1, 6)),
        ("3.json", "m", "b", "view", None, date(1970, 1, 6)),
    ]
    assert any(Path(folder).rglob("arrival_day=1970-01-05"))


def test_no_file_is_quarantined_twice(spark, folder):
    file_contents = {"1.json": TRUNCATED_JSON, "2.json": event_json("a")}
    quarantine(make_queue_df(spark, file_contents), folder)
    quarantined_df = quarantine(
        make_queue_df(spark, file_contents | {"3.json": "{}"}), folder
    )
    assert rows(quarantined_df) == [
        ("1.json", "bad_json", TRUNCATED_JSON),
        ("3.json", "no_event_id", "{}"),
    ]


def test_compaction_recovers_from_failure_and_preserves_totals(spark, folder):
    initial_files = {
        "batch_5.json": batch_json(a=1),
        f"batch_{DAY}.json": batch_json(a=2, b=1),
        "batch_backfill_1.json": batch_json(b=7),
        "batch_6.json": TRUNCATED_JSON,
    }
    all_files_df = make_batch_files_df(
        spark, initial_files | {f"batch_{DAY + 1}.json": batch_json(a=4, b=-1)}
    )
    daily = DailyOutputs(spark, folder)
    daily.compact(make_batch_files_df(spark, initial_files))
    with stopped_at(daily.replaced, "commit"):
        daily.compact(all_files_df)
    assert as_dict(daily.totals(all_files_df)) == {"a": 7, "b": 7}

    daily.compact(all_files_df)
    mtimes_before = snapshot_mtimes(folder)
    daily.compact(all_files_df)
    assert snapshot_mtimes(folder) == mtimes_before
    assert rows(daily.daily_counts()) == [(0, "a", 1), (DAY, "a", 6), (DAY, "b", 0)]
    assert as_dict(daily.totals(all_files_df)) == {"a": 7, "b": 7}
    assert rows(daily.replaced.read_all()) == [
        (0, "batch_5.json"),
        (DAY, f"batch_{DAY}.json"),
        (DAY, f"batch_{DAY + 1}.json"),
    ]


def test_export_writes_json_batch_files_of_bounded_size(spark, folder):
    counts = {
        key: i - 3
        for i, key in enumerate([*EDGE_CASE_IDS, *(f"id-{i}" for i in range(400))])
    }
    outputs = PartTable(spark, f"{folder}/_outputs", COUNT_SCHEMA)
    outputs.append(make_counts_df(spark, counts))
    export_runs(outputs, folder, file_bytes=4000)
    files = list(Path(folder).glob("[!._]*"))
    assert len(files) > 2
    assert all(re.fullmatch(r"batch_\d{10}\.json", path.name) for path in files)
    assert all(path.stat().st_size < 8000 for path in files)
    entries = [entry for path in files for entry in json.loads(path.read_text())]
    assert {entry["event_id"]: entry["count"] for entry in entries} == counts
    assert len(entries) == len(counts)


def test_interrupted_export_resumes_and_includes_later_runs(spark, folder):
    counts = {f"id-{i}": i for i in range(50)}
    original_add = Folder.add
    outputs = PartTable(spark, f"{folder}/_outputs", COUNT_SCHEMA)

    def add_one_file_then_fail(self, files_df):
        original_add(self, files_df.limit(1))
        raise Stop

    outputs.append(make_counts_df(spark, counts))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "add", add_one_file_then_fail)
        export_runs(outputs, folder, file_bytes=500)
    outputs.append(make_counts_df(spark, {"id-0": 7}))
    export_runs(outputs, folder, file_bytes=500)
    assert as_dict(stored_totals(read_batch_files(spark, folder))) == counts | {
        "id-0": 7
    }


def test_json_mirror_stays_in_sync_with_counters_across_runs(spark, folder):
    existing_files = {"batch_1.json": batch_json(a=10)}
    batch_counter = BatchCounter(
        spark,
        f"{folder}/batch",
        earlier_outputs=make_batch_files_df(spark, existing_files),
    )
    sketch_counter = SketchCounter(spark, f"{folder}/sketch")
    mirror = JsonMirror(spark, f"{folder}/json")
    for ids in ("a", "ab", "ab"):
        mtimes_before = snapshot_mtimes(f"{folder}/json")
        for counter in (batch_counter, sketch_counter):
            counter.run(
                make_queue_df(spark, {f"{key}.json": event_json(key) for key in ids})
            )
        mirror.update(batch_counter, sketch_counter)
    assert snapshot_mtimes(f"{folder}/json") == mtimes_before
    files_df = filter_timestamped_files(read_batch_files(spark, mirror.batch_files))
    assert as_dict(stored_totals(files_df)) == {"a": 11, "b": 1}
    assert json.loads(
        Path(mirror.sketch_state).read_text()
    ) == brute_force.sketch_matrix({"a": 1, "b": 1})
    for ledger_path in (mirror.batch_ledger, mirror.sketch_ledger):
        assert Path(ledger_path).read_text() == "a.json\nb.json\n"


@pytest.mark.parametrize(
    "query",
    [
        import_batch_counts,
        sketch_state_import,
        compact_queue_files,
        batch_file_validation,
    ],
)
def test_rerunning_load_or_validation_on_same_files_writes_nothing(
    spark, odd_tables, folder, query
):
    first_result = rows(query(spark, odd_tables, folder))
    mtimes_before = snapshot_mtimes(folder)
    assert rows(query(spark, odd_tables, folder)) == first_result
    assert snapshot_mtimes(folder) == mtimes_before


def test_running_totals_upsert_is_idempotent(spark, folder):
    totals = RunningTotals(spark, folder)
    for _ in range(2):
        totals.load(make_counts_df(spark, {"a": 5, "b": 1, "zero": 0}))
        totals.upsert(1, make_counts_df(spark, {"a": 2, "new": 3}))
        totals.upsert(3, make_counts_df(spark, {"a": 1, "zero": 1, "newer": 1}))
    assert rows(totals.read()) == [
        ("a", 7, 1, 8),
        ("b", 1, 0, 1),
        ("new", 3, 0, 3),
        ("newer", None, 1, 1),
        ("zero", 0, 1, 1),
    ]
    for stale_run in (0, 2):
        with pytest.raises(ValueError):
            totals.upsert(stale_run, make_counts_df(spark, {"a": 1}))


def test_totals_upsert_processes_queue_incrementally(spark, tmp_path, folder):
    actual = []
    for num_files in (1, 1, 3):
        queue_files = [
            (f"{i}.json", utc_datetime(i), event_json("a")) for i in range(num_files)
        ]
        batch_files = [("batch_1.json", batch_json(a=10))]
        tables_dir = write_tables(
            tmp_path, queue_files=queue_files, batch_files=batch_files
        )
        actual += rows(totals_upsert(spark, tables_dir, output=folder))
    assert actual == [("a", 10, 1, 11), ("a", 10, 1, 11), ("a", 11, 2, 13)]


def test_registry_inserts_only_missing_ids(spark, folder):
    registry_rows = [
        ("a", utc_datetime(9.9)),
        ("a", utc_datetime(20)),
        (None, utc_datetime(0)),
    ]
    event_rows = [
        ("a", utc_datetime(1)),
        ("b", utc_datetime(-0.5)),
        ("b", utc_datetime(3)),
    ]
    events_df = make_df(spark, "event_id string, modified_at timestamp", event_rows)
    registry = EventIdRegistry(spark, folder)
    registry.register(make_df(spark, SCHEMAS["item_registry"], registry_rows))
    registry.discover(events_df)
    mtimes_before = snapshot_mtimes(folder)
    registry.discover(events_df)
    assert snapshot_mtimes(folder) == mtimes_before
    assert rows(registry.read()) == [("a", 9, False), ("b", -1, True)]


def test_archiving_recovers_from_failure_without_overwriting_files(spark, folder):
    file_contents = {
        "1.json": event_json("a"),
        "2.json": event_json("resent"),
        "processed/2.json": event_json("first"),
        "3.json": TRUNCATED_JSON,
        "4.json": event_json("waiting"),
        "notes.txt": "keep",
    }
    processed_df = make_df(
        spark, "file_path string", [("1.json",), ("2.json",), ("3.json",)]
    )
    archive = QueueArchive(
        spark, f"{folder}/files", EventIdRegistry(spark, f"{folder}/ids")
    )
    with stopped_at(archive.candidates, "discover"):
        archive.move(make_queue_df(spark, file_contents), processed_df)

    for queue_df in (archive.remaining(), make_queue_df(spark, file_contents)):
        archive.move(queue_df, processed_df)
        assert rows(archive.candidates.read().select("event_id")) == [
            ("a",),
            ("resent",),
        ]
        assert rows(archive.remaining().select("file_path")) == [
            ("4.json",),
            ("notes.txt",),
        ]
        assert as_dict(archive.archived().drop("modified_at")) == {
            "processed/1.json": event_json("a"),
            "processed/2.json": event_json("first"),
            "processed/3.json": TRUNCATED_JSON,
        }
    assert {row.file_text for row in archive.parts.read_all().collect()} == set(
        file_contents.values()
    )

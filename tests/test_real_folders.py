"""Tests for counters on real directories: any file name is supported, and processed data is never reread or recounted."""

import os
from pathlib import Path

import pytest

from tallyboard.cli import main
from tallyboard.jobs.counters import BatchCounter, SketchCounter
from tallyboard.jobs.service import refresh_and_rank
from tallyboard.sources import folders
from tallyboard.sources.folders import Folder, read_batch_files, read_ledger, read_queue
from tallyboard.sources.screening import rejected
from tests.helpers import (
    as_dict,
    event_json,
    make_ledger_df,
    rows,
    snapshot_mtimes,
    write_files,
)


def test_file_name_prefixes_do_not_affect_discovery_or_parsing(spark, tmp_path, folder):
    # The empty file and the two-event file are synthetic test cases.
    file_contents = {
        "_b.json": event_json("b"),
        ".c.json": event_json("c"),
        "part-1-x.json": '{\n  "event_id": "d"\n}\n',
        "part-2-x.json": f"{event_json('e')}\n{event_json('e')}\n",
        "unchosen.jsonl": f"{event_json('f')}\n",
        "empty.json": "",
        "logged.json": event_json("g"),
        "_log.txt": "gone.json\r\nlogged.json",
    }
    write_files(tmp_path / "queue", file_contents)
    counter = BatchCounter(
        spark, folder, read_ledger(spark, f"{tmp_path}/queue/_log.txt")
    )
    run = counter.run(read_queue(spark, f"{tmp_path}/queue"))
    assert as_dict(counter.totals()) == {"b": 1, "c": 1, "d": 1}
    rejected_df = rejected(counter.claims.read(run.number)).select(
        "file_path", "reason"
    )
    assert rows(rejected_df) == [
        ("empty.json", "bad_json"),
        ("part-2-x.json", "bad_json"),
    ]


def test_processed_files_are_not_opened_when_broadcast_is_disabled(
    spark, tmp_path, folder, as_if_large
):
    write_files(tmp_path, {"old.json": event_json("a"), "new.json": event_json("b")})
    queue = read_queue(spark, str(tmp_path))
    # Replace the listed file with a directory so that any attempt to open it fails the run.
    (tmp_path / "old.json").unlink()
    (tmp_path / "old.json").mkdir()
    counter = BatchCounter(spark, folder, make_ledger_df(spark, "old.json"))
    counter.run(queue)
    assert as_dict(counter.totals()) == {"b": 1}


def test_lines_appended_to_bulk_file_are_counted_exactly_once(spark, tmp_path, folder):
    # The malformed line and the truncation offsets are synthetic test cases.
    line = f"{event_json('a')}\n"
    full_text = f"{line}oops\n{line}{line}"
    counter = BatchCounter(spark, folder)
    runs = []
    for end_offset in (len(line) + 2, len(line) + 9, len(full_text), len(full_text)):
        write_files(tmp_path, {"events.jsonl": full_text[:end_offset]})
        mtimes_before = snapshot_mtimes(folder)
        runs.append(counter.run(read_queue(spark, str(tmp_path), bulk=True)))
    assert [(run.accepted, run.rejected) for run in runs] == [
        (1, 0),
        (0, 1),
        (2, 0),
        (0, 0),
    ]
    assert snapshot_mtimes(folder) == mtimes_before
    assert as_dict(counter.totals()) == {"a": 3}
    rejected_df = rejected(counter.claims.read_all()).select(
        "file_path", "position", "reason"
    )
    assert rows(rejected_df) == [("events.jsonl", len(line), "bad_json")]


@pytest.mark.parametrize("piece_bytes", [1, 4, 1000])
def test_lines_stay_intact_across_split_boundaries(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(folders, "PIECE_BYTES", piece_bytes)
    Path(tmp_path, "a").write_bytes("one\n\né\r and longer\nend".encode())
    folder = Folder(spark, str(tmp_path))
    complete_lines = [(0, "one\n"), (4, "\n"), (5, "é\r and longer\n")]
    for complete_only, expected in [
        (True, complete_lines),
        (False, [*complete_lines, (20, "end")]),
    ]:
        lines_df = folder.lines(folder.listing(), complete_only)
        assert rows(lines_df.select("position", "file_text")) == expected


def test_candidates_are_persisted_and_dropped_for_deleted_or_corrupted_files(
    spark, tmp_path, folder
):
    write_files(tmp_path, {f"{key}.json": event_json(key) for key in "abcd"})
    counter = SketchCounter(spark, folder, make_ledger_df(spark, "d.json"))

    def refresh_leaderboard():
        return rows(refresh_and_rank(counter, read_queue(spark, str(tmp_path))))

    assert refresh_leaderboard() == [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 0)]
    # Change the ID but preserve the mtime: the new ID would appear only if the file were reparsed.
    for path in (tmp_path / "c.json", tmp_path / "d.json"):
        mtime_ns = path.stat().st_mtime_ns
        path.write_text(event_json("parsed again"))
        os.utime(path, ns=(mtime_ns, mtime_ns))
    (tmp_path / "a.json").unlink()
    (tmp_path / "b.json").write_text("{")
    assert refresh_leaderboard() == [(1, "c", 1), (2, "d", 0)]
    assert counter.candidates.buckets.numbers() == [1]


def test_missing_input_paths_are_reported(spark, folder, caplog):
    assert rows(read_batch_files(spark, f"{folder}/batches")) == []
    assert rows(read_ledger(spark, f"{folder}/log.txt")) == []
    assert f"{folder}/batches" in caplog.text and f"{folder}/log.txt" in caplog.text
    with pytest.raises(FileNotFoundError, match="mistyped"):
        main(["count", f"--queue={folder}/mistyped", f"--state={folder}"])


def test_state_path_with_glob_characters_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="path"):
        BatchCounter(spark, f"{folder}[1]")

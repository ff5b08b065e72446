"""End-to-end tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tallyboard.cli import main, get_available_queries
from tests import brute_force
from tests.helpers import batch_json, event_json, rows, snapshot_mtimes, write_files


def test_cli_resumes_from_legacy_installation(spark, tmp_path, capsys):
    legacy_files = {
        "queue/1.json": event_json("a"),
        "queue/2.json": event_json("b"),
        "queue/processed/0.json": event_json("a"),
        "old/batch_1.json": batch_json(a=1),
        "old/ledger.txt": "1.json\n",
        "old/state.json": json.dumps(brute_force.sketch_matrix({"a": 5})),
    }
    write_files(tmp_path, legacy_files)
    mtimes_before = snapshot_mtimes(tmp_path / "old")
    paths = {
        "queue": "queue",
        "state": "state",
        "batch-files": "old",
        "batch-ledger": "old/ledger.txt",
        "sketch-state": "old/state.json",
        "sketch-ledger": "old/absent.txt",
    }

    def run_cli(*command, options=tuple(paths)):
        main(
            [
                *command,
                *(f"--{option}={tmp_path / paths[option]}" for option in options),
            ]
        )
        return [
            tuple(json.loads(line).values())
            for line in capsys.readouterr().out.splitlines()
        ]

    published = run_cli("publish", "b", "b", options=["queue"])
    assert [event[:2] for event in published] == [("b", "view")] * 2
    assert run_cli("board", "--mode", "exact") == [("exact", 1, "a", 1)]
    assert run_cli("count") == [(3, 0)]
    assert run_cli("board", "--mode", "exact", "-k", "1") == [("exact", 1, "b", 3)]
    assert run_cli("board") == [("approximate", 1, "a", 6), ("approximate", 2, "b", 3)]
    assert run_cli("sketch") == [(0, 0)]
    assert snapshot_mtimes(tmp_path / "old") == mtimes_before


def test_query_command_applies_options(spark, odd_tables, tmp_path):
    path_args = [
        f"--tables={odd_tables}",
        f"--result={tmp_path}/board",
        f"--output={tmp_path}/saved",
    ]
    main(["query", "stream_exact_top_k", "-k", "1", *path_args])
    assert rows(spark.read.parquet(f"{tmp_path}/board")) == [(1, "hot", 95)]
    assert (tmp_path / "saved" / "checkpoint").exists()


def test_every_query_is_listed_in_help_and_docs(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_words = capsys.readouterr().out.split()
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for query in get_available_queries():
        assert query.__name__ in help_words
        assert f"`{query.__name__}`" in docs_text

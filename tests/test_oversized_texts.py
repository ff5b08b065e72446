"""Test parsing of oversized and deeply nested JSON. All inputs are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyboard.sources.batch_files import parse_entries
from tallyboard.sources.queue import parse_events
from tests.helpers import as_dict, make_batch_files_df, make_queue_df, rows
from tests.odd_rows import INVALID_EVENT_TEXTS, VALID_EVENT_TEXTS

LONG_NUMBER = "9" * 5000


def test_accepts_events_whose_unused_fields_exceed_parser_limits(spark):
    members = {
        "string": f'"note": "{"x" * 21_000_000}"',
        "key": f'"{"k" * 60_000}": 1',
        "number": f'"n": {LONG_NUMBER}',
        "deep": f'"n": {"[" * 1000}{"]" * 1000}',
        "deeper": f'"n": {"[" * 50_000}"]"{"]" * 50_000}',
    }
    texts = {name: f'{{{member}, "event_id": 7}}' for name, member in members.items()}
    malformed = {
        "unclosed": "[" * 50_000,
        "crossed": texts["deeper"].replace('"]"', "{]"),
    }
    events_df = parse_events(make_queue_df(spark, texts | malformed))
    actual = as_dict(events_df.select("file_path", F.coalesce("event_id", "reason")))
    assert actual == dict.fromkeys(texts, "7") | dict.fromkeys(malformed, "bad_json")


def test_fallback_parser_matches_primary_parser(spark):
    cases = {
        text: expected
        for text, expected in (VALID_EVENT_TEXTS | INVALID_EVENT_TEXTS).items()
        if '{"' in text
    }
    texts = {text: text.replace('{"', f'{{"n": {LONG_NUMBER}, "', 1) for text in cases}
    events_df = parse_events(make_queue_df(spark, texts))
    assert (
        as_dict(events_df.select("file_path", F.coalesce("event_id", "reason")))
        == cases
    )


def test_oversized_event_id_fails_job(spark):
    events_df = parse_events(
        make_queue_df(spark, {"a": f'{{"event_id": "{"x" * 21_000_000}"}}'})
    )
    with pytest.raises(PySparkException, match="too long"):
        events_df.select("reason").collect()


def test_parses_all_entries_in_144_mb_batch_file(spark):
    entry = F.lit(f'{{"event_id": "{"a" * 1170}", "count": 2}},\n')
    text = F.concat(
        F.lit("["), F.repeat(entry, F.col("id").cast("int")), F.lit("null]")
    )
    files_df = spark.range(120_000, 120_001).select(F.lit("batch_1.json"), text)
    entries_df = parse_entries(files_df.toDF("file_name", "file_text"))
    actual_df = entries_df.groupBy("reason").agg(F.sum("cnt"), F.max("position"))
    assert rows(actual_df) == [
        ("bad_event_id", None, 120_000),
        (None, 240_000, 119_999),
    ]


def test_oversized_batch_files_are_parsed_strictly(spark):
    entry = f'{{"event_id": "a", "count": 1, "n": {LONG_NUMBER}}}'
    texts = [f" [ {entry} , 5 ]\n", f"[{entry},]", f"[{entry}] x", f"[{entry}", entry]
    files_df = make_batch_files_df(
        spark, {f"batch_{i}.json": text for i, text in enumerate(texts)}
    )
    assert rows(parse_entries(files_df).select("run_ts", "reason")) == [
        (0, "bad_event_id"),
        (0, None),
        *[(i, "bad_json") for i in (1, 2, 3)],
        (4, "not_array"),
    ]

"""Fuzz the parsers against Python's json module with synthetic, randomly corrupted input."""

import json
import random

from tallyboard.sources.batch_files import parse_entries
from tallyboard.sources.queue import valid_events
from tallyboard.sources.sketch_files import parse_matrices
from tests.helpers import sort_rows, make_batch_files_df, make_queue_df, rows

KEYS = [
    '"event_id"',
    '"event_id"',
    '"count"',
    '"count"',
    '"timestamp"',
    '"Event_id"',
    '"note"',
]
SCALARS = [
    '"a"',
    '""',
    '"\\u00e9\\n"',
    '"7"',
    "7",
    "-12",
    "0",
    "1.0",
    "2e1",
    "true",
    "null",
]
SCALARS += [str(2**63 - 1), str(2**63), str(10**40)]
NOISE = [*'{}[]",:\\ \t\n\r\f-+.0e/', "", "NaN", "'", "\N{NO-BREAK SPACE}", "9" * 19]


def random_object(chance, nesting=1):
    def value():
        if nesting and chance.random() < 0.2:
            return chance.choice(["{}", "[{}]"]).format(
                random_object(chance, nesting - 1)
            )
        return chance.choice(SCALARS)

    members = [f"{chance.choice(KEYS)}: {value()}" for _ in range(chance.randint(0, 6))]
    return f"{{{', '.join(members)}}}"


def damaged_files(make_text):
    """Return contents by file name, each with up to two insertions, replacements or deletions."""
    chance, texts = random.Random(7), {}
    for i in range(6000):
        text = make_text(chance)
        for _ in range(chance.randint(0, 2)):
            offset = chance.randint(0, len(text))
            text = (
                text[:offset]
                + chance.choice(NOISE)
                + text[offset + chance.randint(0, 1) :]
            )
        texts[f"batch_{i}.json"] = text
    return texts


def load(text, kind):
    """Parse strict JSON, returning an empty `kind` if it is malformed or of another type."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return kind()
    return value if isinstance(value, kind) else kind()


def integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def expected_event_id(record):
    value = record.get("event_id") if isinstance(record, dict) else None
    return str(value) if isinstance(value, str) or integer(value) is not None else None


def test_event_parser_matches_python_json(spark):
    texts = damaged_files(random_object)
    events = {name: load(text, dict) for name, text in texts.items()}
    expected = [
        (name, expected_event_id(event), integer(event.get("timestamp")))
        for name, event in events.items()
        if expected_event_id(event) is not None
    ]
    actual_df = valid_events(make_queue_df(spark, texts)).select(
        "file_path", "event_id", "event_ts"
    )
    assert len(expected) > 500
    assert rows(actual_df) == sort_rows(expected)


def test_batch_entry_parser_matches_python_json(spark):
    def random_array(chance):
        return f"[1, {', '.join(random_object(chance) for _ in range(8))}]"

    texts = damaged_files(random_array)
    expected = [
        (name, expected_event_id(entry), entry["count"])
        for name, text in texts.items()
        for entry in load(text, list)
        if expected_event_id(entry) is not None
        and integer(entry.get("count")) is not None
    ]
    assert len(expected) > 500
    actual_df = parse_entries(make_batch_files_df(spark, texts)).filter(
        "reason is null"
    )
    assert rows(actual_df.select("file_name", "event_id", "cnt")) == sort_rows(expected)


def test_matrix_parser_matches_python_json(spark):
    def is_valid_matrix(matrix):
        if not matrix or not all(isinstance(row, list) and row for row in matrix):
            return False
        return all(
            len(row) == len(matrix[0]) and None not in map(integer, row)
            for row in matrix
        )

    texts = damaged_files(
        lambda chance: json.dumps([[10, -2][: chance.randint(1, 2)]] * 3)
    )
    matrices = {name: load(text, list) for name, text in texts.items()}
    expected = [
        (name, matrix) for name, matrix in matrices.items() if is_valid_matrix(matrix)
    ]
    actual_df = (
        parse_matrices(make_queue_df(spark, texts))
        .select("file_path", "matrix")
        .dropna()
    )
    assert len(expected) > 500
    assert rows(actual_df) == sort_rows(expected)

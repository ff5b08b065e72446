"""Tests for the Count-Min sketch and its persistence to files and tables."""

import json
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tallyboard.functions.hashing import MAX_WIDTH
from tallyboard.operators.sketch import (
    Sketch,
    SketchShape,
    explode_buckets,
    estimate_counts,
)
from tallyboard.sources.folders import read_state_file
from tallyboard.sources.sketch_files import (
    InvalidSketchState,
    export_state,
    load_state,
    merge_files,
    validate_files,
)
from tallyboard.sources.sketch_store import SketchStore, save_sketch
from tests import brute_force
from tests.helpers import (
    as_dict,
    make_counts_df,
    make_df,
    make_ids_df,
    make_batch_files_df,
    make_queue_df,
    rows,
)
from tests.odd_rows import EDGE_CASE_IDS

NARROW_SHAPE = SketchShape(width=7, depth=3)
COUNTS = {event_id: i + 1 for i, event_id in enumerate(EDGE_CASE_IDS)}


def test_buckets_are_compatible_with_saved_states(spark):
    known_buckets = {
        "song_A": [278, 528, 890, 477, 485],
        "song_B": [523, 9, 36, 842, 512],
        "song_C": [554, 505, 291, 496, 671],
    }
    expected = [
        (key, *position)
        for key, buckets in known_buckets.items()
        for position in enumerate(buckets)
    ]
    assert rows(explode_buckets(make_ids_df(spark, known_buckets))) == expected


@pytest.mark.parametrize(
    ("width", "depth"), [(1, 1), (1000, 5), (1024, 2), (MAX_WIDTH, 12)]
)
def test_buckets_use_full_hash_digest(spark, width, depth):
    ids = [*EDGE_CASE_IDS, *(f"id-{i}" for i in range(200))]
    expected = [
        (key, *position)
        for key in ids
        for position in brute_force.cell_positions(key, width, depth)
    ]
    assert rows(
        explode_buckets(make_ids_df(spark, ids), SketchShape(width, depth))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "values", [(0, 5), (-1, 5), (MAX_WIDTH + 1, 5), (9, 0), (9, 5, "md5")]
)
def test_invalid_shapes_are_rejected(values):
    with pytest.raises(ValueError):
        SketchShape(*values)


def test_shape_is_derived_from_error_and_confidence():
    assert SketchShape.for_error(0.0001, 0.99) == SketchShape(27183, 5, "xxhash64")
    with pytest.raises(ValueError):
        SketchShape.for_error(0.1, 1)


def test_estimates_use_minimum_cell_and_never_undercount(spark):
    estimates = as_dict(
        estimate_counts(make_counts_df(spark, COUNTS), NARROW_SHAPE).drop("cnt")
    )
    assert estimates == brute_force.estimates(COUNTS, 7, 3)
    assert all(estimates[key] >= count for key, count in COUNTS.items())
    assert estimates != COUNTS


def test_unseen_id_is_returned_with_zero_estimate(spark):
    sketch = Sketch.of_counts(make_counts_df(spark, {"a": 2}))
    assert as_dict(sketch.estimate(make_ids_df(spark, "ab"))) == {"a": 2, "b": 0}
    assert as_dict(Sketch.empty(spark).estimate(make_ids_df(spark, "a"))) == {"a": 0}


def test_each_group_uses_separate_sketch(spark):
    counts = [("x", "a", 1), (None, "a", 2), (None, "b", 4)]
    counts_df = make_df(spark, "kind string, event_id string, cnt bigint", counts)
    estimates_df = estimate_counts(counts_df, SketchShape(1, 2), per=["kind"]).drop(
        "cnt"
    )
    assert as_dict(estimates_df) == {("x", "a"): 1, (None, "a"): 6, (None, "b"): 6}


def test_merged_partial_sketches_equal_full_sketch(spark):
    events = random.Random(1).choices(EDGE_CASE_IDS, k=300)
    first, *others = [
        Sketch.of_counts(make_counts_df(spark, Counter(events[i::3])), NARROW_SHAPE)
        for i in range(3)
    ]
    assert as_dict(first.merge(*others).cells) == brute_force.cells(
        Counter(events), 7, 3
    )


def test_adding_negated_counts_reverts_update(spark):
    sketch = Sketch.of_counts(make_counts_df(spark, {"a": 2**40, "b": 1}))
    corrected = sketch.add(make_counts_df(spark, {"a": -(2**40)}))
    assert as_dict(corrected.cells) == brute_force.cells({"b": 1})


@pytest.mark.parametrize(
    "other", [NARROW_SHAPE, SketchShape(depth=4), SketchShape(hashing="xxhash64")]
)
def test_merge_rejects_mismatched_shapes(spark, other):
    with pytest.raises(ValueError, match="Cannot merge"):
        Sketch.empty(spark).merge(Sketch.empty(spark, other))


def test_sketch_shape_is_persisted_and_validated_on_read(spark, folder):
    save_sketch(
        Sketch.of_counts(make_counts_df(spark, {"old": 1}), NARROW_SHAPE), folder
    )
    saved = save_sketch(
        Sketch.of_counts(make_counts_df(spark, COUNTS), NARROW_SHAPE), folder
    )
    assert as_dict(saved.cells) == brute_force.cells(COUNTS, 7, 3)
    with pytest.raises(PySparkException, match="is not of"):
        SketchStore(spark, folder).read_latest().cells.collect()


def test_export_writes_single_file_and_overwrites_previous_export(spark, tmp_path):
    path = tmp_path / "state.json"
    for counts in ({}, COUNTS):
        export_state(Sketch.of_counts(make_counts_df(spark, counts)), str(path))
        assert json.loads(path.read_text()) == brute_force.sketch_matrix(counts)
    assert list(tmp_path.glob("[!.]*")) == [path]
    loaded = load_state(read_state_file(spark, str(path)))
    assert as_dict(loaded.cells) == brute_force.cells(COUNTS)


def test_export_rejects_unsupported_hash_family(spark, folder):
    with pytest.raises(ValueError, match="state file"):
        export_state(Sketch.empty(spark, SketchShape(hashing="xxhash64")), folder)


def test_large_sketch_is_exported_in_chunks(spark, tmp_path):
    path = tmp_path / "state.json"
    shape = SketchShape(width=1_024_000)
    export_state(Sketch.of_counts(make_counts_df(spark, COUNTS), shape), str(path))
    assert json.loads(path.read_text()) == brute_force.sketch_matrix(
        COUNTS, shape.width
    )


# The corrupted states are synthetic test cases.
@pytest.mark.parametrize(
    "text", ["", "[[1, 2]]", "[[1, 2], [3]]", "[[1, 2], [3, 4.0]]"]
)
def test_corrupted_state_fails_to_load(spark, text):
    with pytest.raises(InvalidSketchState):
        load_state(make_batch_files_df(spark, {"state.json": text}), SketchShape(2, 2))


def test_sketch_files_are_validated_and_rejected_at_file_level(spark, caplog):
    overflow_json = json.dumps([[2**62, 2**62]] * 3)
    file_contents = {
        "a": "[[1,2],[3,0]]",
        "b": "[[1,-2],[0,0]]",
        "c": "[[7]]",
        "d": "[[1],[]]",
        "e": overflow_json,
    }
    files_df = make_queue_df(spark, file_contents)
    shape = SketchShape(2, 2)
    assert rows(validate_files(files_df, shape)) == [
        ("a", "ok", 2, 2, 3),
        ("b", "uneven_rows", 2, 2, None),
        ("c", "wrong_size", 1, 1, 7),
        ("d", "malformed", None, None, None),
        ("e", "wrong_size", 3, 2, None),
    ]
    assert as_dict(merge_files(files_df, shape).cells) == {(0, 0): 2, (1, 0): 3}
    rejected_df = spark.read.parquet(caplog.records[-1].args[-1]).select(
        "file_path", "reason"
    )
    assert as_dict(rejected_df) == {
        "c": "wrong_size",
        "d": "malformed",
        "e": "wrong_size",
    }

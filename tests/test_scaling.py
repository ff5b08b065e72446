"""Tests for the query plan and session properties needed to handle large or skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tallyboard.jobs import counters
from tallyboard.operators.counting import count_items
from tallyboard.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tallyboard.operators.sketch import Sketch
from tallyboard.plans import approximate, exact, queue
from tallyboard.session import (
    CHECKPOINT_SETTING,
    ensure_checkpoint_dir,
    get_parallelism,
    unique_work_dir,
)
from tallyboard.sources import tables
from tallyboard.sources.folders import read_queue
from tests.helpers import (
    event_json,
    make_ids_df,
    make_queue_df,
    rows,
    settings,
    write_files,
)


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan, from root operator to scans."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_exact_top_k_prunes_columns_and_aggregates_before_shuffle(
    spark, odd_tables, plan_of
):
    plan = plan_of(exact.exact_top_k(spark, odd_tables))
    assert "ReadSchema: struct<event_id:string>" in plan
    assert "PushedFilters: [IsNotNull(event_id)]" in plan
    assert re.findall("TakeOrdered|Exchange|partial_count", plan) == [
        "TakeOrdered",
        "Exchange",
        "partial_count",
    ]


def test_window_group_limit_is_applied_before_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(exact.top_k_per_hour(spark, odd_tables))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_ids_are_hashed_after_aggregation_without_python_udfs(
    spark, odd_tables, plan_of
):
    plan = plan_of(approximate.sketch_build(spark, odd_tables))
    assert plan.rindex("sha2(") < plan.index("partial_count")
    assert "Python" not in plan


def test_large_input_is_not_reshuffled_for_hashing(spark, plan_of):
    events_df = spark.range(10**12).select(F.hex("id").alias("event_id"))
    cells_df = Sketch.of_counts(count_items(events_df)).cells
    assert plan_of(cells_df).count("Exchange") == 2


def test_estimation_does_not_shuffle_ids(spark, odd_tables, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        approximate.approx_top_k(spark, odd_tables)
    )


def test_trailing_top_k_does_not_recompute_bucket_join(
    spark, odd_tables, as_if_large, plan_of, monkeypatch
):
    monkeypatch.setattr(
        approximate, "trailing_sketch_top_k", lambda sketches, ids_df, *_: ids_df
    )
    assert "Exchange" not in plan_of(
        approximate.approx_top_k_trailing_week(spark, odd_tables)
    )


def test_file_text_is_parsed_once_and_read_only_when_needed(spark, odd_tables, plan_of):
    plan = plan_of(queue.scan_queue_events(spark, odd_tables))
    assert re.findall(r"parseJson.*?(\w+_text)#", plan) == ["reduced_text", "file_text"]
    assert "file_text" not in plan_of(queue.pending_files(spark, odd_tables))


def test_file_text_is_not_shuffled_regardless_of_file_count(
    spark, folder, plan_of, monkeypatch
):
    input_dfs = []
    original_parse_events = counters.parse_events
    monkeypatch.setattr(
        counters,
        "parse_events",
        lambda df: input_dfs.append(df) or original_parse_events(df),
    )
    first_df, second_df = (
        make_queue_df(
            spark, {f"{mtime}-{i}.json": event_json("a") for i in range(100)}, mtime
        )
        for mtime in (10, 20)
    )
    late_df = make_queue_df(spark, {"late.json": event_json("a")}, at=5)
    counter = counters.BatchCounter(spark, folder)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "500"}):
        assert counter.run(first_df).accepted == 100
        assert counter.run(first_df.union(second_df).union(late_df)).accepted == 101
    assert ["Exchange hashpartitioning" in plan_of(df) for df in input_dfs] == [
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (2000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, length, join):
    ids_df = make_ids_df(spark, ["x" * length])
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert join in plan_of(ids_df.join(Lookup(ids_df).hinted(), "event_id"))


def test_skewed_key_is_spread_across_partitions_when_broadcast_is_disabled(
    spark, as_if_large
):
    join_key = F.when(F.col("id") < 4000, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(8000).select("id", join_key)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = Lookup(skewed_df.select("key").distinct()).join_hot_keys(
            skewed_df, ["key"]
        )
        assignments = rows(joined_df.select("id", F.spark_partition_id()))
    partition_ids = [partition_id for _, partition_id in assignments]
    assert [row_id for row_id, _ in assignments] == list(range(8000))
    assert max(map(partition_ids.count, set(partition_ids))) < 2000


def test_single_file_table_is_parsed_on_all_cores(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(tables, "PARSE_TASK_BYTES", 1)
    files_df = tables.read_table(spark, odd_tables, "queue_files")
    assert files_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_small_files_do_not_inflate_partition_count(spark, folder):
    write_files(
        folder, {f"{i}.json": "{}" for i in range(100 * get_parallelism(spark))}
    )
    assert read_queue(spark, folder).files.rdd.getNumPartitions() <= get_parallelism(
        spark
    )


def test_work_dir_is_under_configured_checkpoint_dir(spark, folder):
    ensure_checkpoint_dir(spark)
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_overrides), settings(
        spark, {CHECKPOINT_SETTING: folder}
    ):
        assert unique_work_dir(spark, "job").startswith(f"{folder}/")


def test_cluster_requires_explicit_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(spark)

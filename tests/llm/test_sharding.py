"""Test that shards are balanced and have contiguous slots, even with heavily skewed input."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyboard.llm.sharding import assign_shards, write_shards
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df


def assert_contiguous_slots(assigned_rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in assigned_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_hot_key_but_not_small_groups(spark, as_if_large):
    doc_id = F.col("doc_id")
    text = F.when(doc_id % 3 == 0, "hot " * 9).otherwise(
        F.repeat(F.hex(doc_id % 4001), 10)
    )
    docs_df = spark.range(12_000).toDF("doc_id").withColumn("text", text)
    assigned_rows = assign_shards(docs_df, 6).collect()
    assert sorted(row.doc_id for row in assigned_rows) == list(range(12_000))
    assert_contiguous_slots(assigned_rows, 6)

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shard_sizes[row.shard] += len(row.text) + 1
        shards_by_text[row.text].add(row.shard)
    assert all(
        abs(size * 6 / shard_sizes.total() - 1) <= 1 / 64
        for size in shard_sizes.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 9
    ]
    assert rows(assign_shards(docs_df.repartition(5), 6)) == sorted(
        map(tuple, assigned_rows)
    )


def test_edge_case_rows_keep_columns_and_are_written_in_slot_order(spark, folder):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assigned_df = assign_shards(docs_df, 16)
    assert_contiguous_slots(assigned_df.collect(), 16)
    assert rows(assigned_df.drop("shard", "slot")) == rows(
        docs_df.drop("shard", "slot")
    )

    write_shards(assigned_df, folder, rows_per_file=2)
    chunks_df = (
        spark.read.parquet(folder).groupBy("shard", "chunk").agg(F.collect_list("slot"))
    )
    assert all(
        slots in ([2 * n], [2 * n, 2 * n + 1]) for _, n, slots in rows(chunks_df)
    )


def test_handles_empty_and_single_row_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
    assert assign_shards(make_documents_df(spark, EDGE_CASE_ROWS[:1]), 1).first()[
        -2:
    ] == (0, 0)

"""Test that every built-in query returns the same result as its reference SQL."""

import pytest

from tallyboard.plans import (
    accuracy,
    accuracy_sql,
    approximate,
    approximate_sql,
    boards,
    boards_sql,
    exact,
    exact_sql,
    queue,
    queue_sql,
    saved_sketches,
    saved_sketches_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import assert_matches_sql, settings, write_tables
from tests.odd_rows import EDGE_CASE_TABLES

SQL_BY_QUERY = {
    boards.batch_count_run: boards_sql.BATCH_COUNT_RUN,
    boards.sketch_update_run: boards_sql.SKETCH_UPDATE_RUN,
    boards.exact_board: boards_sql.EXACT_BOARD,
    boards.queue_to_exact_board: boards_sql.QUEUE_TO_EXACT_BOARD,
    boards.approximate_board: boards_sql.APPROXIMATE_BOARD,
    boards.stored_sketch_board: boards_sql.STORED_SKETCH_BOARD,
    boards.combined_board: boards_sql.COMBINED_BOARD,
    boards.board_history: boards_sql.BOARD_HISTORY,
    boards.board_diagnosis: boards_sql.BOARD_DIAGNOSIS,
    boards.serve_board_requests: boards_sql.SERVE_BOARD_REQUESTS,
    boards.publish_to_both_boards: boards_sql.PUBLISH_TO_BOTH_BOARDS,
    queue.scan_queue_events: queue_sql.SCAN_QUEUE_EVENTS,
    queue.quarantine_rejects: queue_sql.QUARANTINE_REJECTS,
    queue.ingest_metrics: queue_sql.INGEST_METRICS,
    queue.pending_files: queue_sql.PENDING_FILES,
    queue.ledger_union: queue_sql.LEDGER_UNION,
    queue.candidate_ids: queue_sql.CANDIDATE_IDS,
    exact.exact_counts: exact_sql.EXACT_COUNTS,
    exact.deduplicated_counts: exact_sql.DEDUPLICATED_COUNTS,
    exact.exact_top_k: exact_sql.EXACT_TOP_K,
    exact.shortlisted_top_k: exact_sql.SHORTLISTED_TOP_K,
    exact.full_ranking: exact_sql.FULL_RANKING,
    exact.weighted_top_k: exact_sql.WEIGHTED_TOP_K,
    exact.top_k_per_event_type: exact_sql.TOP_K_PER_EVENT_TYPE,
    exact.top_k_per_hour: exact_sql.TOP_K_PER_HOUR,
    exact.top_k_trailing_week: exact_sql.TOP_K_TRAILING_WEEK,
    exact.rank_movers: exact_sql.RANK_MOVERS,
    approximate.sketch_buckets: approximate_sql.SKETCH_BUCKETS,
    approximate.sketch_build: approximate_sql.SKETCH_BUILD,
    approximate.sketch_build_weighted: approximate_sql.SKETCH_BUILD_WEIGHTED,
    approximate.approx_top_k: approximate_sql.APPROX_TOP_K,
    approximate.approx_top_k_any_key: approximate_sql.APPROX_TOP_K_ANY_KEY,
    approximate.approx_top_k_per_event_type: approximate_sql.APPROX_TOP_K_PER_EVENT_TYPE,
    approximate.approx_top_k_trailing_week: approximate_sql.APPROX_TOP_K_TRAILING_WEEK,
    accuracy.sketch_accuracy_report: accuracy_sql.SKETCH_ACCURACY_REPORT,
    accuracy.sketch_heavy_hitters: accuracy_sql.SKETCH_HEAVY_HITTERS,
    accuracy.board_agreement: accuracy_sql.BOARD_AGREEMENT,
    accuracy.sketch_size_sweep: accuracy_sql.SKETCH_SIZE_SWEEP,
    accuracy.sketch_width_search: accuracy_sql.SKETCH_WIDTH_SEARCH,
    accuracy.popularity_skew_fit: accuracy_sql.POPULARITY_SKEW_FIT,
    saved_sketches.sketch_file_validation: saved_sketches_sql.SKETCH_FILE_VALIDATION,
    saved_sketches.sketch_state_import: saved_sketches_sql.SKETCH_STATE_IMPORT,
    saved_sketches.sketch_merge: saved_sketches_sql.SKETCH_MERGE,
    saved_sketches.merged_shard_board: saved_sketches_sql.MERGED_SHARD_BOARD,
    saved_sketches.sketch_point_estimates: saved_sketches_sql.SKETCH_POINT_ESTIMATES,
    saved_sketches.sketch_state_export: saved_sketches_sql.SKETCH_STATE_EXPORT,
    upkeep.import_batch_counts: upkeep_sql.IMPORT_BATCH_COUNTS,
    upkeep.export_batch_counts: upkeep_sql.EXPORT_BATCH_COUNTS,
    upkeep.counters_to_json_files: upkeep_sql.COUNTERS_TO_JSON_FILES,
    upkeep.batch_file_validation: upkeep_sql.BATCH_FILE_VALIDATION,
    upkeep.compact_batch_files: upkeep_sql.COMPACT_BATCH_FILES,
    upkeep.compact_queue_files: upkeep_sql.COMPACT_QUEUE_FILES,
    upkeep.totals_upsert: upkeep_sql.TOTALS_UPSERT,
    upkeep.registry_upsert: upkeep_sql.REGISTRY_UPSERT,
    upkeep.archive_consumed_files: upkeep_sql.ARCHIVE_CONSUMED_FILES,
    upkeep.rebuild_from_archive: upkeep_sql.REBUILD_FROM_ARCHIVE,
    upkeep.repair_sketch_state: upkeep_sql.REPAIR_SKETCH_STATE,
    upkeep.stored_counts_audit: upkeep_sql.STORED_COUNTS_AUDIT,
    upkeep.stored_sketch_audit: upkeep_sql.STORED_SKETCH_AUDIT,
    streams.stream_queue_ingest: streams_sql.STREAM_QUEUE_INGEST,
    streams.stream_queue_to_boards: streams_sql.STREAM_QUEUE_TO_BOARDS,
    streams.stream_exact_counts: streams_sql.STREAM_EXACT_COUNTS,
    streams.stream_deduplicated_counts: streams_sql.STREAM_DEDUPLICATED_COUNTS,
    streams.stream_exact_top_k: streams_sql.STREAM_EXACT_TOP_K,
    streams.stream_hourly_top_k: streams_sql.STREAM_HOURLY_TOP_K,
    streams.stream_board_changes: streams_sql.STREAM_BOARD_CHANGES,
    streams.stream_sketch: streams_sql.STREAM_SKETCH,
    streams.stream_approx_top_k: streams_sql.STREAM_APPROX_TOP_K,
    streams.stream_weighted_estimates: streams_sql.STREAM_WEIGHTED_ESTIMATES,
    streams.stream_sketch_merge: streams_sql.STREAM_SKETCH_MERGE,
    streams.stream_two_consumers: streams_sql.STREAM_TWO_CONSUMERS,
}
SKETCH_STATE_QUERIES = [
    query for query, sql in SQL_BY_QUERY.items() if "sketch_state" in sql
]


def assert_query_matches_sql(spark, query, tables_dir):
    assert_matches_sql(query(spark, tables_dir), tables_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_on_sample_tables(spark, sample_tables, query):
    assert_query_matches_sql(spark, query, sample_tables)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_on_edge_cases_without_broadcast_in_non_utc_timezone(
    spark, odd_tables, as_if_large, query
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_query_matches_sql(spark, query, odd_tables)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_on_empty_tables(spark, empty_tables, query):
    assert_query_matches_sql(spark, query, empty_tables)


@pytest.mark.parametrize("query", SKETCH_STATE_QUERIES)
def test_on_empty_sketch_state(spark, tmp_path, query):
    assert_query_matches_sql(
        spark, query, write_tables(tmp_path, **EDGE_CASE_TABLES | {"sketch_state": []})
    )

"""The sketches and approximate boards of the topic in DuckDB's SQL."""

from tallyboard.plans.shared_sql import (
    REGISTERED_IDS,
    TOPIC_COUNTS,
    TYPE_COUNTS,
    TRAILING_WEEK_COUNTS,
    WEIGHT_TOTALS,
    board,
    count_by_id,
    with_sketch_estimates,
    sum_sketch_cells,
    with_buckets,
)

SKETCH_BUCKETS = with_buckets(REGISTERED_IDS)

SKETCH_BUILD = sum_sketch_cells(with_buckets(TOPIC_COUNTS))

SKETCH_BUILD_WEIGHTED = sum_sketch_cells(with_buckets(WEIGHT_TOTALS))

APPROX_TOP_K = f"""
    SELECT rank, event_id, estimate FROM ({board(with_sketch_estimates(TOPIC_COUNTS), "estimate")})
"""

_PART_COUNTS = count_by_id("SELECT l_partkey::VARCHAR AS event_id FROM lineitem")
APPROX_TOP_K_ANY_KEY = f"""
    SELECT rank, event_id, estimate, cnt FROM ({board(with_sketch_estimates(_PART_COUNTS), "estimate")})
"""

APPROX_TOP_K_PER_EVENT_TYPE = f"""
    SELECT event_type, rank, event_id, estimate
    FROM ({board(with_sketch_estimates(TYPE_COUNTS, "event_type"), "estimate", "event_type")})
"""

APPROX_TOP_K_TRAILING_WEEK = f"""
    SELECT day_start, rank, event_id, estimate
    FROM ({board(with_sketch_estimates(TRAILING_WEEK_COUNTS, "day_start"), "estimate", "day_start")})
"""

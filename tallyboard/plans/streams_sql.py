"""DuckDB SQL for the streaming jobs' results after all available input is processed."""

from tallyboard.plans.approximate_sql import APPROX_TOP_K
from tallyboard.plans.boards_sql import APPROXIMATE_BOARD, QUEUE_TO_EXACT_BOARD
from tallyboard.plans.exact_sql import DEDUPLICATED_COUNTS, EVENTS_BY_HOUR, EXACT_TOP_K
from tallyboard.plans.saved_sketches_sql import SKETCH_MERGE
from tallyboard.plans.shared_sql import (
    IS_EVENT_FILE,
    PARSED_FILES,
    STATE_CELLS,
    TOPIC_COUNTS,
    WEIGHT_TOTALS,
    board,
    count_by_id,
    with_sketch_estimates,
    period_start,
    sum_sketch_cells,
    with_buckets,
)

STREAM_QUEUE_INGEST = f"""
    SELECT file_path, event_id IS NOT NULL AS accepted, event_id
    FROM ({PARSED_FILES}) WHERE {IS_EVENT_FILE}
"""

STREAM_EXACT_COUNTS = TOPIC_COUNTS

STREAM_DEDUPLICATED_COUNTS = f"SELECT event_id, cnt FROM ({DEDUPLICATED_COUNTS})"

STREAM_EXACT_TOP_K = EXACT_TOP_K

_RECEIVED = "floor(epoch(received_at))::BIGINT"
_TIMELY_EVENTS = f"FROM ({EVENTS_BY_HOUR}) WHERE {_RECEIVED} - 7200 < hour_start"
STREAM_HOURLY_TOP_K = f"""
    SELECT hour_start, rank, event_id, cnt
    FROM ({board(count_by_id(_TIMELY_EVENTS, "hour_start"), per="hour_start")})
"""

_RUNNING_TOTALS = f"""
    WITH hourly AS (
        {count_by_id("FROM topic_events", f"{period_start(_RECEIVED, 3600)} AS hour_start")}
    )
    SELECT ends.hour_start, event_id, sum(cnt)::BIGINT AS cnt
    FROM (SELECT DISTINCT hour_start FROM hourly) AS ends
    JOIN hourly ON hourly.hour_start <= ends.hour_start
    GROUP BY ALL
"""
STREAM_BOARD_CHANGES = f"""
    SELECT hour_start, rank, event_id, cnt,
        lag(event_id) OVER (PARTITION BY rank ORDER BY hour_start) AS prev_event_id
    FROM ({board(_RUNNING_TOTALS, per="hour_start")})
    QUALIFY event_id IS DISTINCT FROM prev_event_id
"""

STREAM_SKETCH = sum_sketch_cells(STATE_CELLS, with_buckets(TOPIC_COUNTS))

STREAM_APPROX_TOP_K = APPROX_TOP_K

STREAM_WEIGHTED_ESTIMATES = (
    f"SELECT event_id, estimate FROM ({with_sketch_estimates(WEIGHT_TOTALS)})"
)

STREAM_SKETCH_MERGE = SKETCH_MERGE

STREAM_TWO_CONSUMERS = with_sketch_estimates(TOPIC_COUNTS)

STREAM_QUEUE_TO_BOARDS = f"""
    SELECT 'exact' AS board_mode, * FROM ({QUEUE_TO_EXACT_BOARD})
    UNION ALL
    SELECT 'approximate', * FROM ({APPROXIMATE_BOARD})
"""

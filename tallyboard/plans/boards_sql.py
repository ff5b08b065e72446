"""The counters' runs and the service's boards in DuckDB's SQL."""

from tallyboard.plans.queue_sql import CANDIDATE_IDS
from tallyboard.plans.shared_sql import (
    IS_BATCH_FILE,
    IS_EVENT_FILE,
    PARSED_FILES,
    STATE_CELLS,
    STORED_DAY_COUNTS,
    STORED_TOTALS,
    PENDING_BATCH_COUNTS,
    VALID_FILES,
    board,
    count_by_id,
    with_sketch_estimates,
    logged,
    parse_matrices,
    lookup_estimates,
    parse_strict_json,
    sum_sketch_cells,
    with_buckets,
)

BATCH_COUNT_RUN = PENDING_BATCH_COUNTS

_PENDING_SKETCH_COUNTS = count_by_id(
    f"{VALID_FILES} AND file_path NOT IN ({logged('sketch')})"
)
SKETCH_UPDATE_RUN = sum_sketch_cells(STATE_CELLS, with_buckets(_PENDING_SKETCH_COUNTS))

EXACT_BOARD = board(STORED_TOTALS)

QUEUE_TO_EXACT_BOARD = board(f"""
    SELECT event_id, sum(cnt)::BIGINT AS cnt
    FROM ({STORED_TOTALS} UNION ALL {PENDING_BATCH_COUNTS}) GROUP BY event_id
""")

_QUEUED_IDS = f"""
    SELECT DISTINCT event_id FROM ({VALID_FILES})
    WHERE EXISTS (FROM sketch_state) OR EXISTS ({_PENDING_SKETCH_COUNTS})
"""
_REFRESHED_ESTIMATES = lookup_estimates(_QUEUED_IDS, SKETCH_UPDATE_RUN)
APPROXIMATE_BOARD = board(_REFRESHED_ESTIMATES, "estimate")

STORED_SKETCH_BOARD = board(
    lookup_estimates(f"{CANDIDATE_IDS} WHERE EXISTS (FROM sketch_state)", STATE_CELLS),
    "estimate",
)

COMBINED_BOARD = board(
    f"""
    SELECT event_id, coalesce(totals.cnt, 0) AS stored_cnt, coalesce(estimate, 0) AS recent_cnt,
        stored_cnt + recent_cnt AS total
    FROM ({STORED_TOTALS}) AS totals FULL JOIN ({with_sketch_estimates(PENDING_BATCH_COUNTS)}) USING (event_id)
    """,
    "total",
)

_RUNNING_TOTALS = f"""
    WITH daily AS ({STORED_DAY_COUNTS})
    SELECT ends.day_start, event_id, sum(cnt)::BIGINT AS cnt
    FROM (SELECT DISTINCT day_start FROM daily) AS ends
    JOIN daily ON daily.day_start <= ends.day_start
    GROUP BY ALL
"""
BOARD_HISTORY = f"""
    SELECT day_start, rank, event_id, cnt FROM ({board(_RUNNING_TOTALS, per="day_start")})
"""

BOARD_DIAGNOSIS = f"""
    WITH found AS (
        SELECT 'exact' AS board_mode, count(*) AS files,
            count(*) FILTER (json_type({parse_strict_json("file_text")}) IS DISTINCT FROM 'ARRAY')
                AS bad_files,
            (SELECT count(*) FROM ({STORED_TOTALS})) AS ids,
            CASE WHEN count(*) = 0 THEN 'no_batch_files' END AS cause
        FROM batch_files WHERE {IS_BATCH_FILE}
        UNION ALL
        SELECT 'approximate', count(*), count(*) - count(event_id), count(DISTINCT event_id),
            CASE WHEN NOT EXISTS (FROM sketch_state) THEN 'no_state'
                WHEN NOT EXISTS (FROM ({parse_matrices("sketch_state")}) WHERE depth = 5 AND width = 1000)
                THEN 'bad_state' END
        FROM ({PARSED_FILES})
        WHERE {IS_EVENT_FILE} AND file_path IN ({logged("batch")} UNION {logged("sketch")})
    )
    SELECT board_mode,
        coalesce(cause, CASE WHEN ids = 0 THEN 'no_ids' WHEN bad_files > 0 THEN 'damaged_files'
            ELSE 'ok' END) AS status,
        files, bad_files, ids
    FROM found
"""

SERVE_BOARD_REQUESTS = f"""
    WITH boards AS (
        SELECT board_mode, event_id, cnt,
            row_number() OVER (PARTITION BY board_mode ORDER BY cnt DESC, event_id)::INT AS rank
        FROM (
            SELECT 'exact' AS board_mode, event_id, cnt FROM ({STORED_TOTALS})
            UNION ALL
            SELECT 'approximate', event_id, estimate FROM ({_REFRESHED_ESTIMATES})
        )
    )
    SELECT request_id, boards.board_mode, rank, event_id, cnt
    FROM board_requests AS requests
    JOIN boards ON boards.board_mode = coalesce(requests.board_mode, 'approximate')
    WHERE rank <= coalesce(k, 5)
"""

_PUBLISHED_SCORES = f"""
    WITH estimates AS ({with_sketch_estimates(count_by_id("FROM publish_requests"))})
    SELECT 'exact' AS board_mode, event_id, cnt FROM estimates
    UNION ALL
    SELECT 'approximate', event_id, estimate FROM estimates
"""
PUBLISH_TO_BOTH_BOARDS = f"""
    SELECT board_mode, rank, event_id, cnt FROM ({board(_PUBLISHED_SCORES, per="board_mode")})
"""

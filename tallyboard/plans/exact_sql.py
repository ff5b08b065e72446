"""DuckDB SQL for the exact counts and leaderboards."""

from tallyboard.plans.shared_sql import (
    DAY_COUNTS,
    TOPIC_COUNTS,
    TYPE_COUNTS,
    TRAILING_WEEK_COUNTS,
    WEIGHT_TOTALS,
    board,
    count_by_id,
    period_start,
)

EXACT_COUNTS = TOPIC_COUNTS

DEDUPLICATED_COUNTS = """
    SELECT event_id, count(*) AS deliveries,
        count(DISTINCT message_id) + count(*) FILTER (message_id IS NULL) AS cnt
    FROM topic_events WHERE event_id IS NOT NULL GROUP BY event_id
"""

EXACT_TOP_K = board(TOPIC_COUNTS)

SHORTLISTED_TOP_K = EXACT_TOP_K

FULL_RANKING = f"""
    SELECT row_number() OVER (ORDER BY cnt DESC, event_id) AS rank, * FROM ({TOPIC_COUNTS})
"""

WEIGHTED_TOP_K = f"SELECT rank, event_id, cnt AS total FROM ({board(WEIGHT_TOTALS)})"

TOP_K_PER_EVENT_TYPE = f"""
    SELECT event_type, rank, event_id, cnt FROM ({board(TYPE_COUNTS, per="event_type")})
"""

EVENTS_BY_HOUR = f"""
    SELECT *, {period_start("event_ts", 3600)} AS hour_start
    FROM topic_events WHERE event_ts IS NOT NULL
"""
TOP_K_PER_HOUR = f"""
    SELECT hour_start, rank, event_id, cnt
    FROM ({board(count_by_id(EVENTS_BY_HOUR, "hour_start"), per="hour_start")})
"""

TOP_K_TRAILING_WEEK = f"""
    SELECT day_start, rank, event_id, cnt FROM ({board(TRAILING_WEEK_COUNTS, per="day_start")})
"""

RANK_MOVERS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY day_start ORDER BY cnt DESC, event_id) AS rank
        FROM ({DAY_COUNTS})
    )
    SELECT today.day_start, today.rank::INT AS rank, today.event_id, today.cnt,
        earlier.rank AS prev_rank, earlier.rank - today.rank AS climb
    FROM ranked AS today
    LEFT JOIN ranked AS earlier ON earlier.event_id = today.event_id
        AND earlier.day_start = today.day_start::HUGEINT - 86400
    WHERE today.rank <= 5
"""

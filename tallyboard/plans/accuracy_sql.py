"""DuckDB SQL equivalents of the accuracy and sizing reports."""

from tallyboard.plans.exact_sql import FULL_RANKING
from tallyboard.plans.shared_sql import TOPIC_COUNTS, board, with_sketch_estimates

_ESTIMATES = (
    f"SELECT *, sum(cnt) OVER () AS events FROM ({with_sketch_estimates(TOPIC_COUNTS)})"
)

SKETCH_ACCURACY_REPORT = f"""
    SELECT event_id, cnt, estimate, estimate - cnt AS over_count,
        estimate - cnt <= exp(1) * events / 1000 AS within_bound
    FROM ({_ESTIMATES})
"""

SKETCH_HEAVY_HITTERS = f"""
    SELECT event_id, estimate, cnt, cnt * 500 >= events AS confirmed
    FROM ({_ESTIMATES}) WHERE estimate * 500 >= events
"""

BOARD_AGREEMENT = f"""
    WITH estimates AS ({with_sketch_estimates(TOPIC_COUNTS)})
    SELECT event_id, cnt, estimate, exact.rank AS exact_rank, approximate.rank AS approx_rank
    FROM ({board("FROM estimates", k=100)}) AS exact
    FULL JOIN ({board("FROM estimates", "estimate", k=100)}) AS approximate
        USING (event_id, cnt, estimate)
"""


def _ranked_per_size(widths: str, depths: str) -> str:
    """Build SQL for each id's exact ``rank`` and ``approx_rank`` at every sketch size."""
    size_grid_sql = f"""
        SELECT *, unnest({depths})::INT AS depth
        FROM (SELECT *, unnest({widths})::INT AS width FROM ({FULL_RANKING}))
    """
    return f"""
        SELECT *, row_number() OVER (PARTITION BY width, depth ORDER BY estimate DESC, event_id)
            AS approx_rank
        FROM ({with_sketch_estimates(size_grid_sql, "width, depth", "width", "depth")})
    """


SKETCH_SIZE_SWEEP = f"""
    SELECT width, depth, count(*) FILTER (estimate = cnt) AS exact_ids,
        max(estimate - cnt) AS max_error, avg(estimate - cnt) AS mean_error,
        (count(*) FILTER (rank <= 100 AND approx_rank <= 100))::INT AS top_hits
    FROM ({_ranked_per_size("[250, 1000, 4000, 16000]", "[1, 3, 5, 7]")})
    GROUP BY width, depth
"""

_DOUBLING_WIDTHS = "list_transform(range(11), lambda n: 1000 << n)"
SKETCH_WIDTH_SEARCH = f"""
    WITH trials AS (
        SELECT width, (count(*) FILTER (rank <= 100 AND approx_rank > 100))::INT AS missed
        FROM (SELECT unnest({_DOUBLING_WIDTHS})::INT AS width)
        LEFT JOIN ({_ranked_per_size(_DOUBLING_WIDTHS, "[5]")}) USING (width)
        GROUP BY width
    )
    SELECT width, missed, missed = 0 AS converged FROM trials
    WHERE width <= ALL (SELECT width FROM trials WHERE missed = 0)
"""

POPULARITY_SKEW_FIT = f"""
    SELECT count(*) AS distinct_ids,
        CASE WHEN count(*) > 1 THEN -regr_slope(ln(cnt), ln(rank)) END AS exponent,
        CASE WHEN count(*) > 1 THEN regr_intercept(ln(cnt), ln(rank)) END AS intercept,
        CASE WHEN min(cnt) < max(cnt) THEN regr_r2(ln(cnt), ln(rank)) END AS r_squared
    FROM ({FULL_RANKING})
"""

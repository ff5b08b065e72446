"""DuckDB SQL for the JSON sketch file operations."""

from tallyboard.plans.approximate_sql import SKETCH_BUILD
from tallyboard.plans.shared_sql import (
    REGISTERED_IDS,
    STATE_CELLS,
    board,
    parse_matrices,
    matrix_cells,
    lookup_estimates,
    sum_sketch_cells,
)

SKETCH_FILE_VALIDATION = f"""
    SELECT file_path,
        CASE WHEN matrix IS NULL THEN 'malformed'
            WHEN depth <> 5 OR width <> 1000 THEN 'wrong_size'
            WHEN len(sums) > 1 THEN 'uneven_rows'
            ELSE 'ok' END AS status,
        depth, width, CASE WHEN len(sums) = 1 THEN try_cast(sums[1] AS BIGINT) END AS total
    FROM (
        SELECT *, list_distinct(list_transform(matrix, lambda line: list_sum(line))) AS sums
        FROM ({parse_matrices("shard_sketches")})
    )
"""

SKETCH_STATE_IMPORT = f"""
    SELECT file_path, depth, width, depth_row, bucket, cnt FROM ({matrix_cells("shard_sketches")})
"""

SKETCH_MERGE = sum_sketch_cells(
    f"{SKETCH_STATE_IMPORT} WHERE depth = 5 AND width = 1000"
)

MERGED_SHARD_BOARD = board(lookup_estimates(REGISTERED_IDS, SKETCH_MERGE), "estimate")

SKETCH_POINT_ESTIMATES = lookup_estimates(REGISTERED_IDS, STATE_CELLS)

SKETCH_STATE_EXPORT = f"""
    SELECT depth_row, list(coalesce(cnt, 0) ORDER BY bucket) AS cells
    FROM (SELECT (range // 1000)::INT AS depth_row, range % 1000 AS bucket FROM range(5000))
    LEFT JOIN ({SKETCH_BUILD}) USING (depth_row, bucket)
    GROUP BY depth_row
"""

"""DuckDB SQL queries that reproduce the results of the maintenance jobs."""

from tallyboard.plans.boards_sql import SKETCH_UPDATE_RUN
from tallyboard.plans.shared_sql import (
    BATCH_ENTRIES,
    CONSUMED_FILES,
    IS_BATCH_FILE,
    IS_EVENT_FILE,
    PARSED_FILES,
    REGISTERED_IDS,
    STATE_CELLS,
    STORED_DAY_COUNTS,
    STORED_TOTALS,
    TOPIC_COUNTS,
    PENDING_BATCH_COUNTS,
    VALID_FILES,
    count_by_id,
    with_sketch_estimates,
    logged,
    matrix_cells,
    lookup_estimates,
    parse_strict_json,
    sum_sketch_cells,
    with_buckets,
)

IMPORT_BATCH_COUNTS = f"""
    SELECT file_name, run_ts, event_id, sum(cnt)::BIGINT AS cnt FROM ({BATCH_ENTRIES}) GROUP BY ALL
"""

EXPORT_BATCH_COUNTS = TOPIC_COUNTS

_EXPORTED_TOTALS = f"""
    SELECT event_id, sum(cnt)::BIGINT AS cnt
    FROM (
        {STORED_TOTALS} UNION ALL {PENDING_BATCH_COUNTS}
        UNION ALL SELECT event_id, 0 FROM ({VALID_FILES})
    )
    GROUP BY event_id
"""
COUNTERS_TO_JSON_FILES = lookup_estimates(_EXPORTED_TOTALS, SKETCH_UPDATE_RUN)

BATCH_FILE_VALIDATION = f"""
    WITH good AS (
        SELECT file_name, count(*) AS entries, sum(cnt)::BIGINT AS cnt
        FROM ({BATCH_ENTRIES}) GROUP BY file_name
    ), checked AS (
        SELECT file_name, {parse_strict_json("file_text")} AS document,
            CASE WHEN NOT {IS_BATCH_FILE} THEN 'ignored' WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document) <> 'ARRAY' THEN 'not_array' END AS damage,
            CASE WHEN damage IS NULL THEN coalesce(entries, 0) END AS good_entries,
            json_array_length(document)::BIGINT - good_entries AS bad_entries,
            CASE WHEN damage IS NULL THEN coalesce(cnt, 0) END AS total
        FROM batch_files LEFT JOIN good USING (file_name)
    )
    SELECT file_name, coalesce(damage, if(bad_entries > 0, 'bad_entries', 'ok')) AS status,
        good_entries, bad_entries, total
    FROM checked
"""

COMPACT_BATCH_FILES = STORED_DAY_COUNTS

_RETAINED_EVENTS = f"""
    SELECT * FROM (
        SELECT regexp_replace(full_path, '^processed/', '') AS file_path, modified_at, event_id
        FROM (SELECT file_path AS full_path, modified_at, event_id FROM ({PARSED_FILES}))
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(full_path)) = 1
    )
    WHERE {IS_EVENT_FILE} AND event_id IS NOT NULL
"""

COMPACT_QUEUE_FILES = f"""
    SELECT make_timestamp(epoch_us(modified_at))::DATE AS arrival_day,
        count(*) AS events, count(DISTINCT event_id) AS distinct_ids
    FROM ({_RETAINED_EVENTS}) GROUP BY arrival_day
"""

REBUILD_FROM_ARCHIVE = with_sketch_estimates(count_by_id(_RETAINED_EVENTS))

_RESTORED_CELLS = sum_sketch_cells(matrix_cells("restored_sketch_state"))
_RETAINED_SKETCH_LEDGER_COUNTS = count_by_id(
    f"{_RETAINED_EVENTS} AND file_path IN ({logged('sketch')})"
)
_UNDERCOUNTS = with_buckets(f"""
    SELECT event_id, cnt - estimate AS cnt
    FROM ({lookup_estimates(_RETAINED_SKETCH_LEDGER_COUNTS, _RESTORED_CELLS)}) AS held WHERE held.cnt > estimate
""")
REPAIR_SKETCH_STATE = f"""
    SELECT cells.*, coalesce(additions.cnt, 0) AS added
    FROM ({sum_sketch_cells(_RESTORED_CELLS, _UNDERCOUNTS)}) AS cells
    LEFT JOIN ({sum_sketch_cells(_UNDERCOUNTS)}) AS additions USING (depth_row, bucket)
"""

TOTALS_UPSERT = f"""
    SELECT event_id, totals.cnt AS old_cnt, coalesce(run.cnt, 0) AS added,
        coalesce(totals.cnt, 0) + added AS cnt
    FROM ({STORED_TOTALS}) AS totals FULL JOIN ({PENDING_BATCH_COUNTS}) AS run USING (event_id)
"""

REGISTRY_UPSERT = f"""
    SELECT event_id, floor(epoch(min(registered_at)))::BIGINT AS known_since, false AS inserted
    FROM item_registry WHERE event_id IS NOT NULL GROUP BY event_id
    UNION ALL
    SELECT event_id, floor(epoch(min(modified_at)))::BIGINT, true
    FROM ({CONSUMED_FILES}) WHERE event_id NOT IN ({REGISTERED_IDS}) GROUP BY event_id
"""

ARCHIVE_CONSUMED_FILES = f"""
    SELECT file_path, 'processed/' || file_path AS archive_path,
        archive_path IN (SELECT file_path FROM queue_files) AS already_archived, event_id
    FROM ({PARSED_FILES})
    WHERE {IS_EVENT_FILE} AND file_path IN ({logged("batch")} INTERSECT {logged("sketch")})
"""

STORED_COUNTS_AUDIT = f"""
    SELECT event_id, files.cnt AS logged_cnt, coalesce(totals.cnt, 0) AS stored_cnt,
        logged_cnt - stored_cnt AS missing
    FROM ({count_by_id(f"{VALID_FILES} AND file_path IN ({logged('batch')})")}) AS files
    LEFT JOIN ({STORED_TOTALS}) AS totals USING (event_id)
    WHERE missing > 0
"""

_SKETCH_LEDGER_COUNTS = count_by_id(
    f"{VALID_FILES} AND file_path IN ({logged('sketch')})"
)
STORED_SKETCH_AUDIT = f"""
    SELECT event_id, cnt AS logged_cnt, estimate, greatest(cnt - estimate, 0) AS missing
    FROM ({lookup_estimates(_SKETCH_LEDGER_COUNTS, STATE_CELLS)})
"""

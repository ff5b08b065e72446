"""DuckDB SQL for the queue and ledger queries."""

from tallyboard.plans.shared_sql import (
    CONSUMED_FILES,
    IS_EVENT_FILE,
    PARSED_FILES,
    VALID_FILES,
    as_integer,
    as_text,
    logged,
    json_field,
)

SCAN_QUEUE_EVENTS = f"""
    SELECT file_path, {as_text(json_field("document", "message_id"))} AS message_id, event_id,
        {as_text(json_field("document", "event_type"))} AS event_type,
        {as_integer(json_field("document", "timestamp"))} AS event_ts
    FROM ({VALID_FILES})
"""

QUARANTINE_REJECTS = f"""
    SELECT file_path,
        CASE WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(id_value), 'NULL') = 'NULL' THEN 'no_event_id'
            ELSE 'bad_event_id' END AS reason,
        file_text
    FROM ({PARSED_FILES}) WHERE {IS_EVENT_FILE} AND event_id IS NULL
"""

INGEST_METRICS = " UNION ALL ".join(f"""
    SELECT '{consumer}' AS consumer,
        count(*) FILTER (class = 'ignored') AS ignored_files,
        count(*) FILTER (class = 'logged') AS logged_files,
        count(*) FILTER (class = 'new') AS new_events,
        count(*) FILTER (class = 'rejected') AS rejected_files,
        count(DISTINCT event_id) FILTER (class = 'new') AS distinct_ids,
        new_events > 0 AS has_work
    FROM (
        SELECT event_id,
            CASE WHEN NOT {IS_EVENT_FILE} THEN 'ignored'
                WHEN file_path IN ({logged(consumer)}) THEN 'logged'
                WHEN event_id IS NOT NULL THEN 'new'
                ELSE 'rejected' END AS class
        FROM ({PARSED_FILES})
    )
    """ for consumer in ("batch", "sketch"))

PENDING_FILES = " UNION ALL ".join(f"""
    SELECT '{consumer}' AS consumer, file_path FROM queue_files
    WHERE {IS_EVENT_FILE} AND file_path NOT IN ({logged(consumer)})
    """ for consumer in ("batch", "sketch"))

LEDGER_UNION = f"""
    SELECT file_path AS file_name,
        file_path IN ({logged("batch")}) AS in_batch,
        file_path IN ({logged("sketch")}) AS in_sketch,
        CASE WHEN file_path IN (SELECT file_path FROM queue_files) THEN 'queue'
            WHEN 'processed/' || file_path IN (SELECT file_path FROM queue_files) THEN 'archive'
            ELSE 'gone' END AS found_in
    FROM ({logged("batch")} UNION {logged("sketch")}) WHERE file_path <> ''
"""

CANDIDATE_IDS = f"SELECT DISTINCT event_id FROM ({CONSUMED_FILES})"

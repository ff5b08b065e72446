"""DuckDB SQL fragments and builders shared by the ``*_sql`` modules."""

# Matches JSON string literals, including escape sequences.
_JSON_STRINGS = r'"(?:[^"\\]|\\.)*"'
# Syntax DuckDB accepts outside strings but strict JSON rejects: trailing commas, NaN and Infinity.
_LENIENT_JSON = r"(?i),\s*[\]}]|nan|inf"


def parse_strict_json(text: str) -> str:
    """Parse ``text`` as JSON, yielding null unless it is exactly one strictly valid JSON value."""
    masked_text = f"regexp_replace({text}, '{_JSON_STRINGS}', '0', 'g')"
    is_strict = f"NOT regexp_matches({masked_text}, '{_LENIENT_JSON}')"
    return f"CASE WHEN json_valid({text}) AND {is_strict} THEN {text}::JSON END"


def json_field(value: str, key: str) -> str:
    """Extract a field from a JSON object, using the last value if the key is duplicated."""
    position = f"list_position(list_reverse(json_keys({value})), '{key}')"
    return f"list_reverse(json_extract({value}, '$.*'))[{position}]"


def as_text(value: str) -> str:
    """Extract a JSON string as VARCHAR, yielding null for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def as_integer(value: str) -> str:
    """Cast a JSON integer to BIGINT, yielding null on overflow or for other types."""
    is_integer = f"json_type({value}) IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({value}::VARCHAR AS BIGINT) END"


def as_id(value: str) -> str:
    """Convert a JSON string or integer to a VARCHAR ID."""
    return f"coalesce({as_text(value)}, ({as_integer(value)})::VARCHAR)"


def period_start(seconds: str, interval: int) -> str:
    """Floor epoch seconds to a multiple of ``interval``."""
    return f"({seconds} - (({seconds} % {interval}) + {interval}) % {interval})"


def board(scores_sql: str, score_col: str = "cnt", per: str = "", k: int = 5) -> str:
    """Select the top ``k`` rows of a query with their ``rank``, overall or per group."""
    partition = f"PARTITION BY {per} " if per else ""
    return f"""
        SELECT * FROM (
            SELECT row_number() OVER ({partition}ORDER BY {score_col} DESC, event_id)::INT AS rank, *
            FROM ({scores_sql})
        )
        WHERE rank <= {k}
    """


def with_buckets(ids_sql: str, width: str = "1000", depth: str = "5") -> str:
    """Explode each input row into one row per ``depth_row``, with its ID's hash ``bucket``."""
    words = "list_transform(range(8), lambda i: ('0x' || substr(digest, 8 * i + 1, 8))::BIGINT)"
    reducer = f"lambda rest, word: (rest % {width} * 4294967296 + word) % {width}"
    return f"""
        SELECT * EXCLUDE (digest), list_reduce({words}, {reducer}) AS bucket
        FROM (
            SELECT *, sha256(depth_row::VARCHAR || event_id) AS digest
            FROM (SELECT *, unnest(range({depth}))::INT AS depth_row FROM ({ids_sql}))
        )
    """


def sum_sketch_cells(*queries: str) -> str:
    """Sum ``cnt`` per sketch cell across ``queries``, dropping cells that sum to zero."""
    union_sql = " UNION ALL ".join(
        f"SELECT depth_row, bucket, cnt FROM ({sql})" for sql in queries
    )
    return f"""
        SELECT depth_row, bucket, sum(cnt)::BIGINT AS cnt FROM ({union_sql})
        GROUP BY depth_row, bucket HAVING sum(cnt) <> 0
    """


def lookup_estimates(ids_sql: str, cells_sql: str) -> str:
    """Add an ``estimate`` to each row of ``ids_sql`` from the sketch in ``cells_sql``."""
    return f"""
        SELECT ids.* EXCLUDE (depth_row, bucket), min(coalesce(cells.cnt, 0)) AS estimate
        FROM ({with_buckets(ids_sql)}) AS ids LEFT JOIN ({cells_sql}) AS cells USING (depth_row, bucket)
        GROUP BY ALL
    """


def with_sketch_estimates(
    counts_sql: str, per: str = "", width: str = "1000", depth: str = "5"
) -> str:
    """Add an ``estimate`` to each row of ``counts_sql`` from a sketch of its group's counts."""
    partition_keys = f"{per}, depth_row, bucket" if per else "depth_row, bucket"
    return f"""
        SELECT * EXCLUDE (depth_row, bucket, cell), min(cell)::BIGINT AS estimate
        FROM (
            SELECT *, sum(cnt) OVER (PARTITION BY {partition_keys}) AS cell
            FROM ({with_buckets(counts_sql, width, depth)})
        )
        GROUP BY ALL
    """


def count_by_id(events_sql: str, per: str = "") -> str:
    """Count rows per non-null ID, overall or per group."""
    keys = f"{per}, event_id" if per else "event_id"
    return f"SELECT {keys}, count(*) AS cnt FROM ({events_sql}) WHERE event_id IS NOT NULL GROUP BY ALL"


def logged(consumer: str) -> str:
    """Select the file paths recorded in a consumer's ledger."""
    return f"SELECT trim(line_text, E' \\t\\r\\n') AS file_path FROM {consumer}_ledger"


TOPIC_COUNTS = count_by_id("FROM topic_events")
TYPE_COUNTS = count_by_id(
    "FROM topic_events", "coalesce(event_type, 'view') AS event_type"
)
DAY_COUNTS = count_by_id(
    "FROM topic_events WHERE event_ts IS NOT NULL",
    f"{period_start('event_ts', 86400)} AS day_start",
)
TRAILING_WEEK_COUNTS = f"""
    WITH daily AS ({DAY_COUNTS})
    SELECT ends.day_start, event_id, sum(cnt)::BIGINT AS cnt
    FROM (SELECT DISTINCT day_start FROM daily) AS ends
    JOIN daily ON ends.day_start::HUGEINT - daily.day_start BETWEEN 0 AND 6 * 86400
    GROUP BY ALL
"""
WEIGHT_TOTALS = """
    SELECT event_id, sum(coalesce(weight, 1))::BIGINT AS cnt
    FROM count_updates WHERE event_id IS NOT NULL GROUP BY event_id
"""
REGISTERED_IDS = (
    "SELECT DISTINCT event_id FROM item_registry WHERE event_id IS NOT NULL"
)

IS_EVENT_FILE = "(ends_with(file_path, '.json') AND NOT contains(file_path, '/'))"
PARSED_FILES = f"""
    SELECT *, {as_id("id_value")} AS event_id
    FROM (
        SELECT *, {json_field("document", "event_id")} AS id_value
        FROM (SELECT *, {parse_strict_json("file_text")} AS document FROM queue_files)
    )
"""
VALID_FILES = (
    f"SELECT * FROM ({PARSED_FILES}) WHERE {IS_EVENT_FILE} AND event_id IS NOT NULL"
)
PENDING_BATCH_COUNTS = count_by_id(
    f"{VALID_FILES} AND file_path NOT IN ({logged('batch')})"
)
CONSUMED_FILES = (
    f"{VALID_FILES} AND file_path IN ({logged('batch')} UNION {logged('sketch')})"
)

IS_BATCH_FILE = "(starts_with(file_name, 'batch_') AND ends_with(file_name, '.json'))"
BATCH_ENTRIES = rf"""
    SELECT * FROM (
        SELECT file_name,
            try_cast(regexp_extract(file_name, '^batch_([0-9]{{1,12}})\.json$', 1) AS BIGINT)
                AS run_ts,
            {as_id(json_field("entry", "event_id"))} AS event_id,
            {as_integer(json_field("entry", "count"))} AS cnt
        FROM (
            SELECT file_name, unnest(json_extract({parse_strict_json("file_text")}, '$[*]')) AS entry
            FROM batch_files
            WHERE {IS_BATCH_FILE}
        )
    )
    WHERE event_id IS NOT NULL AND cnt IS NOT NULL
"""
STORED_TOTALS = (
    f"SELECT event_id, sum(cnt)::BIGINT AS cnt FROM ({BATCH_ENTRIES}) GROUP BY event_id"
)
STORED_DAY_COUNTS = f"""
    SELECT {period_start("run_ts", 86400)} AS day_start, event_id, sum(cnt)::BIGINT AS cnt
    FROM ({BATCH_ENTRIES}) WHERE run_ts IS NOT NULL GROUP BY ALL
"""


def parse_matrices(table: str) -> str:
    """Parse each file in ``table`` into ``matrix``, ``depth`` and ``width`` (null if malformed)."""
    cells = (
        f"list_transform(json_extract(line, '$[*]'), lambda cell: {as_integer('cell')})"
    )
    rows = f"json_extract({parse_strict_json('file_text')}, '$[*]')"
    is_valid_row = (
        "lambda line: len(line) = len(grid[1]) AND list_count(line) = len(line)"
    )
    return f"""
        SELECT *, len(matrix)::INT AS depth, len(matrix[1])::INT AS width
        FROM (
            SELECT * EXCLUDE (grid),
                CASE WHEN len(grid[1]) > 0 AND list_bool_and(list_transform(grid, {is_valid_row}))
                    THEN grid END AS matrix
            FROM (
                SELECT * EXCLUDE (file_text), list_transform({rows}, lambda line: {cells}) AS grid
                FROM {table}
            )
        )
    """


def matrix_cells(table: str) -> str:
    """Explode each matrix in ``table`` into one row per non-zero cell."""
    return f"""
        SELECT * FROM (
            SELECT * EXCLUDE (line), unnest(range(width)) AS bucket, unnest(line) AS cnt
            FROM (
                SELECT * EXCLUDE (matrix), unnest(range(depth))::INT AS depth_row,
                    unnest(matrix) AS line
                FROM ({parse_matrices(table)})
            )
        )
        WHERE cnt <> 0
    """


STATE_CELLS = sum_sketch_cells(matrix_cells("sketch_state"))

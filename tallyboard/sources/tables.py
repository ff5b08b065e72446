"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyboard.operators.frames import empty_frame, estimated_bytes
from tallyboard.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

TOPIC_SCHEMA = "message_id string, event_id string, event_type string, event_ts bigint, received_at timestamp"
FILES_SCHEMA = "file_path string, modified_at timestamp, file_text string"
NAMED_FILES_SCHEMA = "file_name string, file_text string"
LEDGER_SCHEMA = "line_text string"

SCHEMAS = {
    "topic_events": TOPIC_SCHEMA,
    "count_updates": "event_id string, weight int, received_at timestamp",
    "publish_requests": "request_id bigint, event_id string, event_type string",
    "board_requests": "request_id bigint, board_mode string, k int",
    "item_registry": "event_id string, registered_at timestamp",
    "queue_files": FILES_SCHEMA,
    "shard_sketches": FILES_SCHEMA,
    "batch_files": NAMED_FILES_SCHEMA,
    "sketch_state": NAMED_FILES_SCHEMA,
    "restored_sketch_state": NAMED_FILES_SCHEMA,
    "batch_ledger": LEDGER_SCHEMA,
    "sketch_ledger": LEDGER_SCHEMA,
}
# The counters' output tables do not exist before their first run.
OPTIONAL_TABLES = frozenset(
    {
        "batch_files",
        "batch_ledger",
        "sketch_ledger",
        "sketch_state",
        "restored_sketch_state",
    }
)
# These take far longer to parse than to read, so even a small partition justifies a task.
JSON_TABLES = frozenset({"batch_files", "queue_files", "shard_sketches"})
PARSE_TASK_BYTES = 1_500_000

ROW_GROUP_BYTES = 128 << 20
INCREMENT_BYTES = 256 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    path = f"{folder}/{name}.parquet"
    if name in OPTIONAL_TABLES and not FileSystem(spark, path).exists(path):
        log.warning("There is nothing at %s, which is read as empty.", path)
        return empty_frame(spark, SCHEMAS[name])
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(path)
    return _repartition_if_few_files(df) if name in JSON_TABLES else df


def stream_table(
    spark: SparkSession, folder: str, name: str, increment_bytes: int = INCREMENT_BYTES
) -> DataFrame:
    """Stream a table's files, reading up to about ``increment_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", increment_bytes
    )
    # The file stream source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _repartition_if_few_files(table: DataFrame) -> DataFrame:
    """Repartition a table with too few files to use the cores. Large tables are never shuffled."""
    size_bytes = estimated_bytes(table)
    num_partitions = min(
        table.sparkSession.sparkContext.defaultParallelism,
        size_bytes // PARSE_TASK_BYTES,
    )
    if (
        size_bytes // ROW_GROUP_BYTES >= num_partitions // 2
        or len(table.inputFiles()) > num_partitions // 2
    ):
        return table
    return table.repartition(num_partitions, table.columns[0])

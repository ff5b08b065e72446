"""Helpers for building small test inputs and inspecting results."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyboard.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
TABLE_SCHEMAS = {**SCHEMAS, "lineitem": "l_orderkey bigint, l_partkey bigint"}


class Stop(Exception):
    """Raised to simulate a killed job."""


def utc_datetime(seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(schema, values):
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, values):
    return spark.createDataFrame(arrow_table(schema, values))


def make_counts_df(spark, counts):
    return make_df(spark, "event_id string, cnt bigint", counts.items())


def make_ids_df(spark, ids):
    return make_df(spark, "event_id string", [(event_id,) for event_id in ids])


def event_json(event_id):
    return json.dumps({"message_id": "m", "event_id": event_id, "event_type": "view"})


def batch_json(**counts):
    return json.dumps(
        [{"event_id": key, "count": n} for key, n in counts.items()], indent=2
    )


def make_queue_df(spark, texts_by_path, at=0):
    """Build a DataFrame of queue files from a mapping of path to file content."""
    files = [(path, utc_datetime(at), text) for path, text in texts_by_path.items()]
    return make_df(spark, SCHEMAS["queue_files"], files)


def make_batch_files_df(spark, texts_by_path):
    return make_df(spark, SCHEMAS["batch_files"], texts_by_path.items())


def make_ledger_df(spark, *lines):
    return make_df(spark, SCHEMAS["batch_ledger"], [(line,) for line in lines])


def write_files(root, texts_by_path):
    for name, text in texts_by_path.items():
        Path(root, name).parent.mkdir(parents=True, exist_ok=True)
        Path(root, name).write_text(text)


def write_tables(folder, **tables):
    for name, values in tables.items():
        pq.write_table(
            arrow_table(TABLE_SCHEMAS[name], values), Path(folder, f"{name}.parquet")
        )
    return str(folder)


def rows(df):
    """Collect a DataFrame as sorted tuples, so the order is independent of the query plan."""
    return sort_rows(df.collect())


def sort_rows(values):
    return sorted(
        map(tuple, values), key=lambda row: [(value is None, value) for value in row]
    )


def as_dict(df):
    """Return the last column keyed by the other columns, which must form a unique key."""
    records = rows(df)
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in records}
    assert len(values_by_key) == len(records)
    return values_by_key


def snapshot_mtimes(folder):
    """Return the modification time of every file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(folder, query):
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, folder, query):
    columns, values = run_sql(folder, query)
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(values)
    ]
    assert df.columns == columns
    assert rows(df) == expected


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_at(target, method):
    """Patch a method of ``target`` to raise ``Stop``, and assert that the block raises it."""

    def raise_stop(*_):
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(target, method, raise_stop)
        yield

"""Helpers for DataFrames that store compressed NumPy arrays in binary columns.

A corpus has about as many n-grams as words. Shuffling one row per n-gram takes many times the disk
space and time of the corpus itself, so operators that join on n-grams pack thousands into one row.
The functions here pass such rows to tasks as dictionaries, with the arrays unpacked.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyboard.llm.documents import (
    Columns,
    arrow_schema,
    to_record_batch,
    release_memory,
)

PLAIN, BY_BYTE, DIFFERENCES_BY_BYTE, BY_ROW = range(4)

Record = dict[str, Any]


def pack_array(values: np.ndarray) -> bytes:
    """Compress a vector or matrix. Hashes must be ``uint64``, and other numbers must not.

    Numbers compress best with byte-stream splitting (all first bytes, then all second bytes, and
    so on), as do delta-encoded sorted hashes. Unsorted hashes and rows of floats are not split, so
    that the compressor can find repeated values.
    """
    layout = BY_ROW if values.ndim == 2 and values.dtype == np.float64 else BY_BYTE
    flat = values.ravel("C" if layout == BY_ROW else "F")
    if flat.dtype == np.uint64:
        layout = DIFFERENCES_BY_BYTE if np.all(flat[1:] >= flat[:-1]) else PLAIN
    if layout == DIFFERENCES_BY_BYTE:
        flat = np.concatenate([flat[:1], flat[1:] - flat[:-1]])
    body = (
        flat
        if layout in (PLAIN, BY_ROW)
        else flat.view(np.uint8).reshape(-1, flat.itemsize).T
    )
    width = values.shape[1] if values.ndim == 2 else 0
    header = bytes([ord(flat.dtype.char), width, layout])
    return header + zstandard.compress(np.ascontiguousarray(body).tobytes(), level=1)


def unpack_array(data: bytes) -> np.ndarray:
    """Decode an array serialized by ``pack_array``."""
    type_code, width, layout = data[:3]
    dtype = np.dtype(chr(type_code))
    body = zstandard.decompress(data[3:])
    if layout == BY_ROW:
        return np.frombuffer(body, dtype).reshape(-1, width)
    if layout == PLAIN:
        flat = np.frombuffer(body, dtype)
    else:
        byte_streams = np.frombuffer(body, np.uint8).reshape(dtype.itemsize, -1)
        flat = np.stack(list(byte_streams), axis=1).ravel().view(dtype)
    if layout == DIFFERENCES_BY_BYTE:
        flat = np.cumsum(flat)
    return flat.reshape(width, -1).T if width else flat


def to_columns(records: Iterable[Record]) -> Columns:
    """Convert records to columns, packing any arrays. Empty input returns an empty dict."""
    columns: dict[str, list] = {}
    for record in records:
        for name, value in record.items():
            encoded = pack_array(value) if isinstance(value, np.ndarray) else value
            columns.setdefault(name, []).append(encoded)
    return columns


def map_records(
    df: DataFrame, func: Callable[[Record], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, producing zero or more output rows."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in _iter_records(batch):
                yield from _to_arrow_table(func(record), output_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_batches, schema)


def map_record_groups(
    df: DataFrame, key: str, func: Callable[[list[Record]], Columns], schema: str
) -> DataFrame:
    """Group rows by ``key`` and apply ``func`` to each group's records."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(list(_iter_records(group))), output_schema)

    return df.groupBy(key).applyInArrow(process_group, schema)


def cogroup_records(
    owners_df: DataFrame,
    messages_df: DataFrame,
    key: str,
    func: Callable[[Record | None, list[Record]], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each key's single owner (or None) and messages."""
    output_schema = arrow_schema(schema)

    def process_cogroup(owner: pa.Table, messages: pa.Table) -> pa.Table:
        return _to_arrow_table(
            func(next(_iter_records(owner), None), list(_iter_records(messages))),
            output_schema,
        )

    return (
        owners_df.groupBy(key)
        .cogroup(messages_df.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def _iter_records(rows: pa.Table | pa.RecordBatch) -> Iterator[Record]:
    names = rows.schema.names
    for cells in zip(*rows.columns):
        yield dict(zip(names, map(_decode_cell, cells)))


def _decode_cell(cell: pa.Scalar) -> Any:
    if pa.types.is_list(cell.type):
        return cell.values
    value = cell.as_py()
    return unpack_array(value) if isinstance(value, bytes) else value


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table(to_record_batch(columns or dict.fromkeys(schema.names, ()), schema))

"""Fallback parser for JSON documents that exceed the limits of Spark's parser.

Spark rejects documents that are very large, deeply nested, or contain a very long string, key or
number. This module validates them, prunes them to the keys a job reads, and splits them into chunks.
"""

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_CHARS = 4 << 20
CHUNKS_TYPE = "array<struct<first_element: bigint, reduced_text: string>>"

STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
SEPARATOR = re.compile(r"[ \t\r\n]*([,\]])[ \t\r\n]*")
WHITESPACE = " \t\r\n"


def prune_json_to_chunks(
    text: Column, keys: Sequence[str], with_elements: bool
) -> Column:
    """Return small JSON chunks pruned to ``keys``, or null if the text is not strict JSON.

    If ``with_elements`` is set, an array is split into chunks, each with its first element's index.
    """

    def prune_batch(batch: pa.Array) -> pa.Array:
        fields = {"first_element": pa.int64(), "reduced_text": pa.string()}
        values = batch.to_numpy(zero_copy_only=False)
        chunks = [
            None if value is None else _prune_and_chunk(value, keys, with_elements)
            for value in values
        ]
        return pa.array(chunks, pa.list_(pa.struct(fields)))

    return F.arrow_udf(prune_batch, CHUNKS_TYPE)(text)


def _prune_and_chunk(
    text: str, keys: Sequence[str], with_elements: bool
) -> list[tuple[int, str]] | None:
    def build_chunks(source: str) -> list[tuple[int, str]]:
        if with_elements and source.startswith("["):
            return list(
                _chunk_elements(
                    _serialize_pruned(element, keys) for element in _elements(source)
                )
            )
        return [(0, _serialize_pruned(_create_strict_decoder().decode(source), keys))]

    try:
        try:
            return build_chunks(text.strip(WHITESPACE))
        except RecursionError:
            return build_chunks(_truncate_nesting(text.strip(WHITESPACE)))
    except ValueError:
        return None


def _create_strict_decoder() -> json.JSONDecoder:
    """Create a decoder that rejects NaN and Infinity and maps floats and overlong ints to 0.5."""
    return json.JSONDecoder(
        parse_constant=int,
        parse_float=lambda digits: 0.5,
        parse_int=lambda digits: int(digits) if len(digits) <= 20 else 0.5,
    )


def _serialize_pruned(value: object, keys: Sequence[str]) -> str:
    if not isinstance(value, dict):
        return "[]"
    pruned = {key: value[key] for key in keys if key in value}
    return json.dumps(
        {k: [] if isinstance(v, dict | list) else v for k, v in pruned.items()}
    )


def _elements(array_text: str) -> Iterator[object]:
    """Lazily decode the elements of a JSON array."""
    body = array_text[1:].lstrip(WHITESPACE)
    decoder = _create_strict_decoder()
    position = 0
    delimiter = "]" if body == "]" else ","
    while delimiter == ",":
        element, position = decoder.raw_decode(body, position)
        match = SEPARATOR.match(body, position)
        if not match or (match[1] == "]" and match.end() < len(body)):
            raise ValueError("The text is not exactly one array.")
        delimiter, position = match[1], match.end()
        yield element


def _chunk_elements(elements: Iterator[str]) -> Iterator[tuple[int, str]]:
    start_index, chunk, size = 0, [], 0
    for element in elements:
        if size >= MAX_CHUNK_CHARS:
            yield start_index, f"[{','.join(chunk)}]"
            start_index = start_index + len(chunk)
            chunk = []
            size = 0
        chunk.append(element)
        size += len(element)
    yield start_index, f"[{','.join(chunk)}]"


def _truncate_nesting(text: str) -> str:
    """Validate containers bottom-up and replace those deeper than two levels with ``[]``."""
    decoder, stack = _create_strict_decoder(), [[]]
    for token in STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = "".join(stack.pop())
            decoder.decode(container)
            stack[-1].append("[]" if len(stack) > 2 else container)
    if len(stack) > 1:
        raise ValueError("A bracket is never closed.")
    return "".join(stack[0])

"""Vectorized word tokenization of text batches, without creating a Python object per word."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyboard.llm.arrays import lengths_to_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase.encode() if lower_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


PRESERVE_CASE = build_translation_table(WHITESPACE, lower_case=False)
LOWER_CASE = build_translation_table(WHITESPACE, lower_case=True)
ALPHANUMERIC = build_translation_table(NON_ALPHANUMERIC, lower_case=True)


class TokenizedTexts:
    """The words of a text batch, dictionary-encoded as ``ids`` into a per-batch ``vocabulary``.

    The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``. Per-word values are computed
    once over the vocabulary and then expanded by indexing with ``ids``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = as_bytes(texts)
        joined = b" ".join([b"", *encoded, b""]).translate(translation_table)
        self._bytes = np.frombuffer(joined, np.uint8)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        boundaries = np.flatnonzero(np.diff(self._bytes != ord(" "))) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        word_offsets = lengths_to_offsets(self._ends - self._starts)
        self.vocabulary, self.ids = dictionary_encode_strings(
            joined.translate(None, b" "), word_offsets
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        return np.fromiter(map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``ids`` to the index of the text containing that word."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end code point offsets of word spans in their texts."""
        continuation_bytes = np.flatnonzero(self._bytes >> 6 == 0b10)
        text_starts = self._text_starts[self.text_of(first_words)]
        byte_offsets = np.stack(
            [text_starts, self._starts[first_words], self._ends[last_words]]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of ``str`` objects."""
    return texts.to_numpy(zero_copy_only=False)


def dictionary_encode_strings(
    data: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``offsets``, returning the distinct strings and each string's index."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' code points, with a space after each word, and the word offsets."""
    code_points = np.frombuffer(
        " ".join([*as_strings(words), ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.concatenate(
        [[0], np.flatnonzero(code_points == ord(" ")) + 1]
    )


def map_code_points(
    code_points: np.ndarray, function: Callable[[str], int]
) -> np.ndarray:
    """Apply a function to code points, calling it once per distinct value."""
    table = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(table)
    table[distinct_points] = [
        function(chr(code_point)) for code_point in distinct_points
    ]
    return table[code_points]

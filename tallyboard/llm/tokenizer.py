"""SentencePiece BPE encoding and decoding that exactly matches the library's output.

A piece sequence is the BPE encoding of a text if and only if every adjacent pair is the BPE
encoding of its own text. This allows left-to-right encoding: greedily take the longest piece that
forms a valid pair with the previous one, and backtrack if there is none. Failed positions are
memoized and never retried, which keeps the running time linear regardless of word length.
"""

import os
import re
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.arrays import lengths_to_offsets
from tallyboard.llm.documents import (
    Columns,
    doc_id,
    broadcast_per_worker,
    apply_text_udf,
)
from tallyboard.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    Piece,
    PieceModel,
)
from tallyboard.llm.words import as_bytes, as_strings, dictionary_encode_strings

DEFAULT_MODEL = "piece_bpe_32k.model"
# Per-worker cache limits for recently encoded segments and token pair validity checks.
SEGMENT_CACHE_BYTES = 6 << 20
PAIR_CACHE_SIZE = 170_000
SEGMENT_SCHEMA = pa.schema({"segment": pa.large_string(), "ids": pa.list_(pa.int32())})

NO_MERGE_SCORE = float("-inf")
# Sentinel for control pieces during decoding. It is invalid UTF-8, so it ends any byte piece run.
CONTROL_BYTE = b"\xff"
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Tokenizer:
    """A SentencePiece model broadcast to all executors. Its size depends only on the vocabulary.

    All methods return one row per input row and require no shuffle. Texts are never truncated.
    A null or empty text encodes to just the EOS id.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        """Load the model, by default from ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
        data = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.model = PieceModel.parse(data)
        self._codec = broadcast_per_worker(
            spark, lambda model: PieceCodec(PieceModel.parse(model)), data
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning doc_id and ``ids``, which ends with the EOS id."""
        get_codec = self._codec
        result = apply_text_udf(
            lambda texts: {"ids": get_codec().encode(texts)}, "ids array<int>"
        )
        return docs.select(doc_id(), result["ids"].alias("ids"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning doc_id and ``text``. Nulls are skipped; unknown ids raise."""
        get_codec = self._codec

        def decode_batch(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
        return encoded_df.select(
            doc_id(), F.arrow_udf(decode_batch, "string")(ids).alias("text")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning doc_id, ``ids`` and ``decoded``."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = get_codec().encode(texts)
            return {"ids": ids, "decoded": get_codec().decode(ids)}

        result = apply_text_udf(encode_and_decode, "ids array<int>, decoded string")
        return docs.select(doc_id(), result.alias("result")).select(
            "doc_id", "result.*"
        )


class BacktrackingSplitter:
    """Splits text into the same pieces as score-ordered BPE merging."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in scores:
            self._automaton.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(filter(scores.__contains__, prefixes), piece[0])
        self._automaton.make_automaton()
        self._go_together = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, scores)
        )

    def split(self, text: str) -> list[str]:
        """Split non-empty text into pieces. An out-of-vocabulary character is its own piece."""
        longest_matches = list(text)
        for last_index, piece in self._automaton.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        failed_bitmap = bytearray(len(text) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and self._go_together(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(text):
                    return pieces[1:]
                position, piece = end, longest_matches[end]
                continue
            while len(piece) == 1:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
            piece = self._shorter[piece]


class PieceCodec:
    """Encodes and decodes Arrow batches within one worker."""

    def __init__(self, model: PieceModel) -> None:
        self._end_id = model.end_id
        self._prefix = b" " if model.adds_leading_space else b""
        self._ids = {
            piece.text.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL and " " not in piece.text
        }
        self._byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        scores = {
            text: model.pieces[piece_id].score for text, piece_id in self._ids.items()
        }
        self._splitter = BacktrackingSplitter(scores)
        self._recent = pa.record_batch([[], []], SEGMENT_SCHEMA)
        self._may_join = _build_byte_adjacency(scores)
        self._surfaces = pa.array(
            [_get_surface_bytes(piece, model) for piece in model.pieces], pa.binary()
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.uint8)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, splitting into cacheable segments where no piece can span."""
        space_mark = SPACE_MARK.encode()
        normalized = [
            text and self._prefix + text.replace(space_mark, b" ")
            for text in as_bytes(texts)
        ]
        joined = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments, segment_indices = dictionary_encode_strings(joined, boundaries)
        encoded_segments = self._encode_segments(segments).take(segment_indices)
        offsets = encoded_segments.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        ids = np.insert(encoded_segments.values.to_numpy(), offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths())
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        kinds = np.append(self._kinds[ids], NORMAL)
        non_control_indices = np.flatnonzero(kinds != CONTROL)
        first_kinds = kinds[
            non_control_indices[np.searchsorted(non_control_indices, offsets[:-1])]
        ]
        texts = map(_decode_surface, as_bytes(pc.binary_join(surfaces, b"")))
        prefixes = np.where(first_kinds == NORMAL, self._prefix.decode(), "")
        return pa.array(map(str.removeprefix, texts, prefixes), pa.string())

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode distinct segments, splitting only those missing from the LRU cache."""
        batch_indices = pc.index_in(self._recent["segment"], segments)
        cache_hits = batch_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(segments)), cache_hits)
        encoded = [
            self._segment_ids(segment)
            for segment in as_strings(segments.take(cache_misses))
        ]
        batches = [
            self._recent.filter(batch_indices.is_valid()),
            pa.record_batch([segments.take(cache_misses), encoded], SEGMENT_SCHEMA),
            self._recent.filter(batch_indices.is_null()),
        ]
        cache_entries = pa.concat_batches(batches)
        cumulative_bytes = np.cumsum(pc.binary_length(cache_entries["segment"]))
        self._recent = cache_entries[
            : np.searchsorted(cumulative_bytes, SEGMENT_CACHE_BYTES)
        ]
        return cache_entries["ids"].take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _segment_ids(self, segment: str) -> tuple[int, ...]:
        pieces = self._splitter.split(segment)
        ids = tuple(map(self._ids.get, pieces))
        return (
            tuple(chain.from_iterable(map(self._with_fallback, pieces)))
            if None in ids
            else ids
        )

    def _with_fallback(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._byte_ids[byte] for byte in piece.encode()]


def _is_valid_token_pair(piece_scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE on ``left + right`` yields those same pieces. ``left`` may be empty."""
    get_score = piece_scores.get
    parts = list(left + right)
    scores = [
        get_score(first + second, NO_MERGE_SCORE) for first, second in pairwise(parts)
    ]
    while scores and (best_score := max(scores)) > NO_MERGE_SCORE:
        index = scores.index(best_score)
        parts[index] += parts.pop(index + 1)
        del scores[index]
        if index:
            scores[index - 1] = get_score(
                parts[index - 1] + parts[index], NO_MERGE_SCORE
            )
        if index < len(scores):
            scores[index] = get_score(parts[index] + parts[index + 1], NO_MERGE_SCORE)
    return parts == ([left, right] if left else [right])


def _build_byte_adjacency(pieces: dict[str, float]) -> np.ndarray:
    """Build a matrix of the byte pairs that can occur within a piece or a UTF-8 character."""
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        adjacency[pair] = True
    return adjacency


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)


def _get_surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == NORMAL:
        return piece.text.replace(SPACE_MARK, " ").encode()
    if piece.kind == BYTE:
        return bytes([_parse_byte_piece(piece)]).replace(
            CONTROL_BYTE, "\ufffd".encode()
        )
    return CONTROL_BYTE if piece.kind == CONTROL else model.unknown_surface.encode()


def _decode_surface(surface: bytes) -> str:
    runs = (run.decode(errors="surrogateescape") for run in surface.split(CONTROL_BYTE))
    return INVALID_BYTE_PATTERN.sub("\ufffd", "".join(runs))

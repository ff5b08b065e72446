"""Exact Jaccard verification of the candidate pairs within one tile of sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyboard.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums


class SetColumn:
    """A column of sets that supports vectorized one-to-many intersection."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        elements = lists.flatten().dictionary_encode()
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self.sizes)
        self._elements = elements.indices.to_numpy()
        self._last_seen_in = np.full(len(elements.dictionary), -1)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``index`` with each of ``other_indices``."""
        self._last_seen_in[
            self._elements[self._offsets[index] : self._offsets[index + 1]]
        ] = index
        elements = self._elements[
            concat_ranges(self._offsets[other_indices], self.sizes[other_indices])
        ]
        return segment_sums(
            self._last_seen_in[elements] == index,
            lengths_to_offsets(self.sizes[other_indices]),
        )


class Tile:
    """Rows with ``shingles`` and ``signatures``. Only rows that share a signature are compared."""

    def __init__(self, rows: pa.Table, threshold: Fraction) -> None:
        self._shingles = SetColumn(rows["shingles"])
        self._signatures = SetColumn(rows["signatures"])
        self._threshold = threshold

    def similar(
        self, index: int, other_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard scores of rows that meet the threshold against ``index``."""
        candidates = other_indices[self._signatures.overlaps(index, other_indices) > 0]
        intersection = self._shingles.overlaps(index, candidates)
        union = (
            self._shingles.sizes[index]
            + self._shingles.sizes[candidates]
            - intersection
        )
        is_similar = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        return candidates[is_similar], intersection[is_similar] / union[is_similar]


def find_spanning_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges connecting a tile's similar sets: at most one per set rather than all pairs.

    ``component`` is each row's currently known connected component. Only rows flagged ``probes``
    start comparisons, skipping rows already in their component. Each edge points to the smallest
    component id reached.
    """
    tile = Tile(rows, threshold)
    initial_components = rows["component"].to_numpy()
    components = initial_components.copy()
    is_unvisited = np.ones(len(rows), bool)
    for index in np.flatnonzero(rows["probes"].to_numpy()):
        is_unvisited[index] = False
        candidates = np.flatnonzero(is_unvisited & (components != components[index]))
        if len(candidates):
            connected = components[np.append(tile.similar(index, candidates)[0], index)]
            components[np.isin(components, connected)] = connected.min()
    is_merged = components != initial_components
    return pa.table(
        {"node": initial_components[is_merged], "other": components[is_merged]}
    )


def find_similar_pairs(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return all pairs of similar sets in a tile, with the smaller ``node`` as ``left_id``."""
    tile = Tile(rows, threshold)
    nodes = rows["node"].to_numpy()
    neighbors, scores = zip(
        *(tile.similar(index, np.arange(index)) for index in range(len(rows)))
    )
    endpoints = (
        np.repeat(nodes, [len(indices) for indices in neighbors]),
        nodes[np.concatenate(neighbors)],
    )
    left_ids, right_ids = np.sort(endpoints, axis=0)
    return pa.table(
        {
            "left_id": left_ids,
            "right_id": right_ids,
            "similarity": np.concatenate(scores),
        }
    )

"""Brute-force reference implementations that compute expected results for small inputs."""

import hashlib
from collections import Counter


def cell_positions(event_id, width=1000, depth=5):
    """Return the (row, bucket) position of an id in each sketch row."""
    digests = [
        hashlib.sha256(f"{row}{event_id}".encode()).digest() for row in range(depth)
    ]
    return list(enumerate(int.from_bytes(digest) % width for digest in digests))


def cells(counts, width=1000, depth=5):
    """Return the non-zero cells of the sketch built from ``counts``."""
    sums = Counter()
    for event_id, count in counts.items():
        sums.update(dict.fromkeys(cell_positions(event_id, width, depth), count))
    return {pos: total for pos, total in sums.items() if total}


def estimates(counts, width=1000, depth=5):
    sketch = Counter(cells(counts, width, depth))
    return {
        key: min(sketch[pos] for pos in cell_positions(key, width, depth))
        for key in counts
    }


def sketch_matrix(counts, width=1000, depth=5):
    sketch = Counter(cells(counts, width, depth))
    return [[sketch[row, bucket] for bucket in range(width)] for row in range(depth)]


def board(counts, k=5):
    """Return the top K (rank, id, count) by descending count, with tied ids in code point order."""
    sorted_counts = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
    return [(rank, *entry) for rank, entry in enumerate(sorted_counts[:k], start=1)]


def totals(entries, first=None, last=None):
    """Sum (period, id, count) entries per id over an inclusive range of periods."""
    sums = Counter()
    for period, event_id, count in entries:
        if (first is None or period >= first) and (last is None or period <= last):
            sums[event_id] += count
    return sums

"""A suffix array over the words of one corpus shard."""

import numpy as np

from tallyboard.llm.arrays import run_start_mask


class SuffixArray:
    """Suffix array of ``symbols``, stored in ``order``. Symbols must be in ``range(len(symbols))``."""

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort suffixes by prefix doubling; each pass only re-sorts those that are still tied."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        ranks = np.append(symbols, -1).astype(np.int64)
        tied, prefix_length = np.arange(size), 1
        while len(tied):
            suffixes = self.order[tied]
            keys = ranks[suffixes] * (size + 1) + ranks.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_indices = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_indices]
            is_run_start = run_start_mask(keys[sort_indices])
            ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
            prefix_length = 2 * prefix_length

    def search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's start index in ``order`` and its number of matching suffixes.

        Pattern ``i`` is the first ``lengths[i]`` symbols of row ``i``. The search is vectorized.
        """
        length_mask = np.arange(patterns.shape[1]) < lengths[:, None]
        lower_bounds = self._bisect(patterns, length_mask, past_equal=False)
        return (
            lower_bounds,
            self._bisect(patterns, length_mask, past_equal=True) - lower_bounds,
        )

    def _bisect(
        self, patterns: np.ndarray, length_mask: np.ndarray, past_equal: bool
    ) -> np.ndarray:
        rows = np.arange(len(patterns))
        columns = np.arange(patterns.shape[1])
        low = np.zeros_like(rows)
        high = np.full_like(rows, len(self.order))
        while np.any(is_active := low < high):
            middle = (low + high) // 2
            starts = self.order.take(middle, mode="clip")
            diffs = (
                self.symbols.take(starts[:, None] + columns, mode="clip") - patterns
            ) * length_mask
            first_diff = diffs[rows, (diffs != 0).argmax(axis=1)]
            is_before = is_active & (first_diff <= 0 if past_equal else first_diff < 0)
            low = np.where(is_before, middle + 1, low)
            high = np.where(is_before, high, middle)
        return low

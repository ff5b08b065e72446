"""Prefix-filter signatures for set similarity joins: any two similar sets share a signature.

Tokens are sorted by ascending frequency. If a set has similarity t to another, at most
``size - ceil(t * size)`` of its tokens are missing from the other, so a prefix one token longer
must contain a common token. Frequent tokens would generate too many candidate pairs, so they are
indexed only as k-combinations (Wang et al., 2016). Each frequency class is hash-partitioned into
groups to limit the number of combinations. Two sets can share up to k - 1 tokens of a group without
sharing a combination, so the prefix is extended by that many tokens for each group it covers.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from tallyboard.llm.arrays import distinct


@dataclass(frozen=True)
class PrefixScheme:
    """Indexes a token in k-combinations if its frequency exceeds k - 1 of the ``class_bounds``."""

    threshold: Fraction
    class_bounds: tuple[int, ...]

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the signatures of a set from its tokens (sorted ascending) and their frequencies.

        Tokens unique to this set come first in the prefix and need no signature.
        """
        size = len(tokens)
        shared_indices = np.flatnonzero(frequencies > 1)
        if not size or len(shared_indices) < self.threshold * size:
            return np.zeros(0, np.uint64)
        rarest_first = shared_indices[
            np.argsort(frequencies[shared_indices], kind="stable")
        ]
        widths = 1 + np.searchsorted(self.class_bounds, frequencies[rarest_first])
        sorted_tokens = list(zip(tokens[rarest_first].tolist(), widths.tolist()))
        # The group count must grow with the set size, yet match for both sets of a pair.
        # Each pair therefore uses the size of its larger set, rounded down to a power of two.
        powers = range(size.bit_length() - 1, int(size / self.threshold).bit_length())
        signatures = [
            sig
            for power in powers
            for sig in self._at_scale(sorted_tokens, size, 1 << power)
        ]
        return distinct(np.array(signatures, np.uint64))

    def _at_scale(
        self, shared_tokens: list[tuple[int, int]], size: int, scale: int
    ) -> Iterator[int]:
        allowed_misses = len(shared_tokens) - math.ceil(
            self.threshold * max(size, scale)
        )
        group_count = self._group_count(scale)
        groups = defaultdict(list)
        for token, width in shared_tokens:
            if allowed_misses < 0:
                return
            width, group = (width, token % group_count) if group_count else (1, 0)
            group_tokens = groups[width, group]
            for combination in combinations(
                group_tokens if width > 1 else (), width - 1
            ):
                yield sum(combination, token + scale) % 2**64
            group_tokens.append(token)
            allowed_misses -= len(group_tokens) >= width

    def _group_count(self, scale: int) -> int:
        """Return the groups per class, capped to guarantee a shared combination; 0 for tiny sets."""
        min_overlap = math.ceil(self.threshold * scale)
        slack_per_group = max(sum(range(len(self.class_bounds) + 1)), 1)
        return min((scale - min_overlap) // 2 + 1, (min_overlap - 1) // slack_per_group)

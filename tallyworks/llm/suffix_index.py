"""A suffix array indexed by a wavelet tree, for finding the next occurrence of a substring.

Query methods are vectorized, with one query per array element, so a task can run all its queries in a few NumPy calls.
"""

import numpy as np


class WaveletTree:
    """Range order statistics over an array of integers in ``[0, limit)``.

    Uses a pointerless, level-wise layout (Claude and Navarro, 2012). Each level partitions the values by one bit,
    zeros first, and stores the number of zeros before each position.
    """

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self._levels = []
        for bit in reversed(range(limit.bit_length())):
            is_zero = values & (1 << bit) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, dtype=np.int32, out=zero_counts[1:])
            self._levels.append((bit, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def count_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Count the elements of ``values[low:high]`` less than ``bound``, which must not exceed ``limit``."""
        count = np.zeros_like(low)
        for bit, zero_counts in self._levels:
            go_right = bound & (1 << bit) != 0
            low_zeros = zero_counts[low]
            high_zeros = zero_counts[high]
            count += (high_zeros - low_zeros) * go_right
            low = np.where(go_right, zero_counts[-1] + low - low_zeros, low_zeros)
            high = np.where(go_right, zero_counts[-1] + high - high_zeros, high_zeros)
        return count

    def smallest(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Return the element of ``values[low:high]`` at the zero-based ``rank`` in sorted order."""
        value = np.zeros_like(low)
        for _, zero_counts in self._levels:
            low_zeros = zero_counts[low]
            high_zeros = zero_counts[high]
            go_right = rank >= high_zeros - low_zeros
            rank = rank - (high_zeros - low_zeros) * go_right
            value = 2 * value + go_right
            low = np.where(go_right, zero_counts[-1] + low - low_zeros, low_zeros)
            high = np.where(go_right, zero_counts[-1] + high - high_zeros, high_zeros)
        return value

    def successor(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest element of ``values[low:high]`` that is at least ``bound``, or -1 if there is none."""
        rank = self.count_below(low, high, bound)
        return np.where(rank < high - low, self.smallest(low, high, rank), -1)


class SuffixIndex:
    """Internal pattern matching index over ``symbols``, whose first and last elements must be unique sentinels.

    Suffixes are sorted by prefix doubling. After step k, a position's rank is the first suffix-array index of the
    suffixes that share its next ``2 ** k`` symbols. Each step sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self._names: list[np.ndarray] = []
        self._blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranks = np.zeros(self.size, np.int32)
        tied = np.arange(self.size)
        keys = symbols
        while len(tied):
            width = 1 << len(self._names)
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            (parent_starts, _), (group_starts, group_sizes) = _find_equal_ranges(
                ranks[tied]
            ), _find_equal_ranges(keys)
            ranks = ranks.copy()
            ranks[tied] += group_starts - parent_starts
            tied = tied[group_sizes > 1]
            group_sizes = group_sizes[group_sizes > 1]
            is_aligned = tied % width == 0
            low = ranks[tied[is_aligned]]
            self._names.append(ranks)
            self._blocks.append((tied[is_aligned], low, low + group_sizes[is_aligned]))
            keys = ranks[tied].astype(np.int64) * self.size + ranks[tied + width]
        suffix_array = np.empty(self.size, np.int32)
        suffix_array[ranks] = np.arange(self.size)
        self._starts = WaveletTree(suffix_array, self.size)

    @property
    def levels(self) -> int:
        """The number of prefix-doubling levels. Every substring of length ``2 ** (levels - 1)`` is unique."""
        return len(self._names)

    def repeated_blocks(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position and suffix-array range of each aligned ``2 ** level``-symbol block that is repeated."""
        return self._blocks[level]

    def occurrences(
        self, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(first, step, count)`` for the occurrences of a substring that start in ``[begin, end)``.

        The substring is identified by its suffix-array range ``[low, high)``. In a window no wider than the
        substring, its occurrences form a single arithmetic progression. The step is 0 for a single occurrence.
        """
        tree = self._starts
        begin = np.minimum(begin, self.size)
        end = np.minimum(end, self.size)
        count = tree.count_below(low, high, end) - tree.count_below(low, high, begin)
        first = np.zeros_like(begin)
        step = np.zeros_like(begin)
        has_match, has_multiple = count > 0, count > 1
        first[has_match] = tree.successor(
            low[has_match], high[has_match], begin[has_match]
        )
        step[has_multiple] = (
            tree.successor(
                low[has_multiple], high[has_multiple], first[has_multiple] + 1
            )
            - first[has_multiple]
        )
        return first, step, count

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at two distinct positions."""
        length = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self._names))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def common_suffix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before two positions, with ``left < right``."""
        length = np.zeros_like(left)
        for level, ranks in reversed(list(enumerate(self._names))):
            start = np.maximum(left - length - (1 << level), 0)
            length += (ranks[start] == ranks[start + right - left]) * (1 << level)
        return length


def _find_equal_ranges(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the run of equal values that contains each element."""
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    ).astype(np.int32)
    lengths = np.diff(starts, append=np.int32(len(sorted_values)))
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)

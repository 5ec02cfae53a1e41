"""Range minimum/maximum queries over a series, and search for the first index that reaches a threshold.

An inequality self-join produces every pair of rows in a series. A sparse table (Bender and Farach-Colton,
*The LCA Problem Revisited*, 2000) stores the extremum of every range whose length is a power of two. Two
such ranges cover any query, and a search skips the longest ranges that do not reach its threshold. So n rows
take O(n log n) time, regardless of the distance to each match.
"""

from collections.abc import Callable

import numpy as np

ExtremumFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
Test = Callable[[np.ndarray], np.ndarray]


class RangeExtrema:
    """A sparse table of ``np.fmax`` or ``np.fmin`` over ranges of up to ``longest`` values. NaN is ignored.

    All methods are vectorized over half-open index ranges ``[start, end)``.
    """

    def __init__(self, values: np.ndarray, extremum_fn: ExtremumFunction, longest: int):
        self._pick = extremum_fn
        self._levels = np.tile(
            np.append(values, np.nan), (max(int(longest), 1).bit_length(), 1)
        )
        for level in range(1, len(self._levels)):
            prev_level = self._levels[level - 1]
            half = 2 ** (level - 1)
            self._levels[level] = prev_level
            self._levels[level, :-half] = extremum_fn(
                prev_level[:-half], prev_level[half:]
            )

    def extreme(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the extremum of each range, or NaN if the range has no values."""
        level = np.frexp(np.maximum(end - start, 1))[1].astype(np.int64) - 1
        extrema = self._pick(
            self._levels[level, start], self._levels[level, end - 2**level]
        )
        return np.where(start < end, extrema, np.nan)

    def first_reaching(
        self, start: np.ndarray, end: np.ndarray, predicate: Test
    ) -> np.ndarray:
        """Return the first index in each range whose value satisfies ``predicate``, or ``end`` if there is none.

        ``predicate`` receives one value per range. It must be false for NaN and monotonic: if it is true
        for a value, it must be true for every more extreme value.
        """
        index = np.minimum(start, end)
        for level in reversed(range(len(self._levels))):
            index = np.where(
                predicate(self._levels[level, index]),
                index,
                np.minimum(index + 2**level, end),
            )
        return index

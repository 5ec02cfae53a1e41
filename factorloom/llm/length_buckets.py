"""Top-k inner product search with norm and coordinate pruning (Teflioudi, Gemulla and Mykytiuk, *LEMP*, 2015).

A score is the product of two vector lengths (norms) and a cosine, so rows are grouped into *buckets* of similar
norm, in descending order. An anchor's score threshold either prunes a whole bucket or implies a minimum cosine.

That cosine bounds how far each coordinate of a row's unit vector can be from the anchor's. The bound is tightest
for the anchor's largest coordinates, its *focus coordinates*. A bucket keeps one sorted list per coordinate, in
which the feasible values form a contiguous range. Rows within range on every focus coordinate are candidates and
are verified by exact score. Each row inserted into a full top-k list raises the threshold for later buckets.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from factorloom.llm.vectors import HIGHEST, TopKLists

FOCUS_COORDINATES = 3
_LENGTH_RATIO = 0.9
_FEWEST_ROWS, _MOST_ROWS = 64, 1024

# Scoring a single pair costs about as much as scoring this many pairs in a matrix multiplication.
_SINGLE_PAIR_COST = 24

# Much larger than the rounding error of an angle or unit vector, so a range never excludes a valid row.
_TOLERANCE = 1e-6

# Unit vector coordinates are in [-1, 1], so sorted lists offset by this spacing concatenate into one sorted array.
_LIST_SPACING = 4


class Rows(NamedTuple):
    """Integer ``vectors`` with their ids, integer-encoded labels and norms (``lengths``)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Rows":
        return Rows(*(column[indices] for column in self))

    def directions(self) -> np.ndarray:
        return self.vectors / np.maximum(self.lengths, 1)[:, None]


def get_focus_coordinates(anchors: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each anchor's largest-magnitude coordinates and its angles to those axes."""
    directions = anchors.directions()
    focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
    return focus, np.arccos(
        np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1)
    )


class LengthBucket:
    """Rows of similar norm, in descending order.

    The sorted coordinate lists are built lazily, when an anchor first passes the norm check.
    """

    def __init__(self, rows: Rows):
        self.rows, self.least_id = rows, rows.ids.min()
        self.longest = rows.lengths[0] * (1 + _TOLERANCE)
        self.shortest = rows.lengths[-1] * (1 - _TOLERANCE)

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted values of all coordinates, and each row's rank in each coordinate's list."""
        directions = np.ascontiguousarray(self.rows.directions().T)
        order = np.argsort(directions, axis=1)
        ranks = np.empty(directions.shape, np.uint16)
        np.put_along_axis(ranks, order, np.arange(directions.shape[1]), axis=1)
        offsets = _LIST_SPACING * np.arange(len(directions))[:, None]
        return (np.take_along_axis(directions, order, axis=1) + offsets).ravel(), ranks

    def candidates(
        self,
        norms: np.ndarray,
        focus: np.ndarray,
        angles: np.ndarray,
        cutoffs: np.ndarray,
    ) -> np.ndarray:
        """Return an (anchor, row) mask of the rows within the feasible range of all the anchor's focus coordinates."""
        with np.errstate(all="ignore"):
            min_cosine = np.nan_to_num(
                cutoffs / (norms * np.where(cutoffs > 0, self.longest, self.shortest)),
                nan=-1,
            )
        radius = np.arccos(np.clip(min_cosine, -1, 1))[:, None] + _TOLERANCE
        bounds = (
            np.cos(np.minimum(angles + radius, np.pi)) - _TOLERANCE,
            np.cos(np.maximum(angles - radius, 0)) + _TOLERANCE,
        )
        (values, ranks), num_rows = self._lists, len(self.rows.ids)
        start, end = (
            (
                np.searchsorted(values, bound + _LIST_SPACING * focus)
                - num_rows * focus
            ).astype(np.uint16)
            for bound in bounds
        )
        in_range = np.ones((len(cutoffs), num_rows), bool)
        for coordinates, starts, sizes in zip(
            focus.T, start.T, (end - start).T, strict=True
        ):
            prunable = np.flatnonzero(sizes < num_rows)
            # Ranks below the range underflow to a large uint16, so one comparison checks both bounds.
            in_range[prunable] &= (
                ranks[coordinates[prunable]] - starts[prunable, None]
                < sizes[prunable, None]
            )
        return in_range

    def verify(
        self, vectors: np.ndarray, candidates: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, row index and exact score of each candidate that meets its score cutoff."""
        if np.count_nonzero(candidates) * _SINGLE_PAIR_COST < candidates.size:
            anchor_idx, row_idx = np.nonzero(candidates)
            scores = np.einsum(
                "ij,ij->i", vectors[anchor_idx], self.rows.vectors[row_idx]
            )
            return tuple(
                column[scores >= cutoffs[anchor_idx]]
                for column in (anchor_idx, row_idx, scores)
            )
        scores = vectors @ self.rows.vectors.T
        is_match = candidates & (scores >= cutoffs[:, None].astype(scores.dtype))
        anchor_idx, row_idx = np.divmod(np.flatnonzero(is_match), scores.shape[1])
        return anchor_idx, row_idx, scores[anchor_idx, row_idx]


def build_length_buckets(rows: Rows) -> list[LengthBucket]:
    """Bucket rows by descending norm. The first buckets are small, so top-k lists fill and start pruning early."""
    rows = rows.take(np.lexsort((rows.ids, -rows.lengths)))
    buckets = []
    start = 0
    while start < len(rows.ids):
        window = rows.lengths[start : start + min(start, _MOST_ROWS)]
        end = start + max(
            np.count_nonzero(window >= _LENGTH_RATIO * rows.lengths[start]),
            _FEWEST_ROWS,
        )
        buckets.append(LengthBucket(rows.take(slice(start, end))))
        start = end
    return buckets


def update_top_k(
    buckets: list[LengthBucket],
    anchors: Rows,
    top_k: TopKLists,
    max_scores: np.ndarray,
    *,
    alike: bool
) -> None:
    """Update each anchor's top-k lists with other rows of the same label if ``alike``, else rows of other labels.

    ``max_scores`` has one row per anchor, with the highest score that each of its lists accepts. ``top_k`` holds
    those lists in the same order.
    """
    list_ids, (focus, angles) = np.arange(max_scores.size).reshape(
        max_scores.shape
    ), get_focus_coordinates(anchors)
    for bucket in buckets:
        list_cutoffs = top_k.needed(list_ids, bucket.least_id)
        cutoffs = np.where(list_cutoffs <= max_scores, list_cutoffs, HIGHEST).min(
            axis=1
        )
        active = np.flatnonzero(anchors.lengths * bucket.longest >= cutoffs)
        if not len(active):
            continue
        candidates = bucket.candidates(
            anchors.lengths[active], focus[active], angles[active], cutoffs[active]
        )
        candidates &= (np.equal if alike else np.not_equal)(
            anchors.labels[active, None], bucket.rows.labels
        )
        if alike:
            candidates &= anchors.ids[active, None] != bucket.rows.ids
        anchor_idx, row_idx, scores = bucket.verify(
            anchors.vectors[active], candidates, cutoffs[active]
        )
        pair_idx, band_idx = np.nonzero(
            scores[:, None] <= max_scores[active[anchor_idx]]
        )
        top_k.offer(
            list_ids[active[anchor_idx[pair_idx]], band_idx],
            scores[pair_idx],
            bucket.rows.ids[row_idx[pair_idx]],
        )

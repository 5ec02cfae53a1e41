"""Labels and features based on when a price first crosses a level, however many bars away.

Each is a :class:`~factorloom.operators.series.Step`, so it shares one shuffle and one pass with other steps.
Distances are measured in bars. A bar with a missing price gets no crossing and never triggers one, but it
still counts toward distances.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from factorloom.operators.frames import require_positive
from factorloom.operators.labels import DEFAULT_LABELS
from factorloom.operators.range_extrema import RangeExtrema
from factorloom.operators.series import SeriesBatch, Step


def _get_lookahead_bounds(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each row's index, the exclusive end index of its series, and the maximum series length."""
    lengths = np.diff(bounds)
    return np.arange(bounds[-1]), np.repeat(bounds[1:], lengths), lengths.max(initial=0)


def _take_dates(
    batch: SeriesBatch, indices: np.ndarray, is_valid: np.ndarray
) -> pa.ChunkedArray:
    return batch.table["date"].take(pa.array(indices, mask=~is_valid))


def first_crossing_step(threshold: float = DEFAULT_LABELS.threshold) -> Step:
    """Build a step that adds the date of, and bars until, the first gain and first loss of at least ``threshold``.

    ``label`` is 1 if the gain occurs first or is the only crossing, 0 if the same holds for the loss, and null if
    neither occurs. The return ``future_close / close - 1`` is non-decreasing in ``future_close``, even with rounding,
    so testing only a range's maximum or minimum is exact. Returns are undefined for a non-positive close.
    """
    if not 0 < threshold < math.inf:
        raise ValueError(f"threshold must be positive and finite, not {threshold}")
    output_types = {
        "gain_date": DateType(),
        "gain_bars": LongType(),
        "loss_date": DateType(),
        "loss_bars": LongType(),
    }
    output_types["label"] = LongType()

    def add_first_crossings(batch: SeriesBatch) -> SeriesBatch:
        (row_idx, end_idx, max_length), close = (
            _get_lookahead_bounds(batch.bounds()),
            batch["close"],
        )
        base_close = np.where(close > 0, close, np.nan)
        range_max, range_min = (
            RangeExtrema(close, reducer, max_length) for reducer in (np.fmax, np.fmin)
        )
        gain_idx = range_max.first_reaching(
            row_idx + 1, end_idx, lambda price: price / base_close - 1 >= threshold
        )
        loss_idx = range_min.first_reaching(
            row_idx + 1, end_idx, lambda price: price / base_close - 1 <= -threshold
        )
        columns = []
        for idx in (gain_idx, loss_idx):
            columns += [
                _take_dates(batch, idx, idx < end_idx),
                pa.array(idx - row_idx, mask=idx == end_idx),
            ]
        return batch.append(
            output_types,
            [
                *columns,
                pa.array(
                    (gain_idx < loss_idx).astype(np.int64), mask=gain_idx == loss_idx
                ),
            ],
        )

    return Step("finding first crossings", add_first_crossings, ["close"], output_types)


def barrier_exit_step(
    width_column: str = "atr_14", multiple: float = 2.0, horizon: int = 20
) -> Step:
    """Build a step that adds the triple-barrier exit of a position opened at each close.

    The barriers lie ``multiple`` times the volatility in ``width_column`` above and below the close. ``outcome`` is
    'gain' or 'loss' at the first bar whose high or low touches a barrier, and 'timeout' after ``horizon`` bars
    (López de Prado, *Advances in Financial Machine Learning*, 2018). A bar that touches both barriers counts as a
    loss, since the intrabar order is unknown. ``best_return`` and ``worst_return`` are the returns at the highest
    high and lowest low up to the exit. All outputs are null if the position is still open at the end of its series,
    or if the close or width is not positive.
    """
    require_positive(multiple=multiple, horizon=horizon)
    exit_types = {
        "outcome": StringType(),
        "exit_date": DateType(),
        "exit_bars": LongType(),
    }
    return_types = dict.fromkeys(("best_return", "worst_return"), DoubleType())

    def add_barrier_exits(batch: SeriesBatch) -> SeriesBatch:
        (row_idx, end_idx, max_length), close = (
            _get_lookahead_bounds(batch.bounds()),
            batch["close"],
        )
        upper = close + multiple * batch[width_column]
        lower = close - multiple * batch[width_column]
        highs = RangeExtrema(batch["high"], np.fmax, min(max_length, horizon))
        lows = RangeExtrema(batch["low"], np.fmin, min(max_length, horizon))
        limit_idx = np.minimum(row_idx + horizon + 1, end_idx)
        gain_idx = highs.first_reaching(
            row_idx + 1, limit_idx, lambda high: high >= upper
        )
        loss_idx = lows.first_reaching(row_idx + 1, limit_idx, lambda low: low <= lower)

        touched = np.minimum(gain_idx, loss_idx) < limit_idx
        exit_idx = np.where(touched, np.minimum(gain_idx, loss_idx), limit_idx - 1)
        has_exit = (
            (close > 0)
            & (batch[width_column] > 0)
            & (touched | (exit_idx == row_idx + horizon))
        )
        outcomes = pa.array(["timeout", "loss", "gain"]).take(
            pa.array(touched * (1 + (gain_idx < loss_idx)), mask=~has_exit)
        )
        with_exits = batch.append(
            exit_types,
            [
                outcomes,
                _take_dates(batch, exit_idx, has_exit),
                pa.array(exit_idx - row_idx, mask=~has_exit),
            ],
        )
        extremes = (
            np.where(has_exit, prices.extreme(row_idx + 1, exit_idx + 1), np.nan)
            for prices in (highs, lows)
        )
        return with_exits.assign(
            return_types, [extreme / close - 1 for extreme in extremes]
        )

    return Step(
        "finding barrier exits",
        add_barrier_exits,
        ["high", "low", "close", width_column],
        exit_types | return_types,
    )


def bars_since_extreme_step(measure: str = "close") -> Step:
    """Build a step that adds ``highest_in`` and ``lowest_in``: bars since ``measure`` was at least as high or as low.

    They are null at an all-time high or low, respectively. Unlike a rolling maximum, they need no window size.
    They never look ahead.
    """
    output_types = dict.fromkeys(("highest_in", "lowest_in"), LongType())

    def add_bars_since_extreme(batch: SeriesBatch) -> SeriesBatch:
        (row_idx, end_idx, max_length), values = (
            _get_lookahead_bounds(len(batch) - batch.bounds()[::-1]),
            batch[measure][::-1],
        )
        high_idx = RangeExtrema(values, np.fmax, max_length).first_reaching(
            row_idx + 1, end_idx, lambda x: x >= values
        )
        low_idx = RangeExtrema(values, np.fmin, max_length).first_reaching(
            row_idx + 1, end_idx, lambda x: x <= values
        )
        return batch.append(
            output_types,
            [
                pa.array(idx - row_idx, mask=idx == end_idx)[::-1]
                for idx in (high_idx, low_idx)
            ],
        )

    return Step("finding records", add_bars_since_extreme, [measure], output_types)

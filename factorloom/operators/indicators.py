"""Recursive indicators that depend on a symbol's full history: MACD, RSI and average true range.

The moving averages are seeded with simple means, as in Wilder's *New Concepts in Technical Trading
Systems* (1978). Leading missing bars only delay the start; after a later gap the state is unknown, so
the indicator stays undefined. The state is only a few numbers, so a full computation and a daily
incremental one give identical results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from factorloom.operators.frames import find_missing_columns, require_positive
from factorloom.operators.series import SeriesBatch, Step, map_series

SmoothingFunction = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def _ema_update(average: np.ndarray, value: np.ndarray, period: int) -> np.ndarray:
    return (value - average) * (2 / (period + 1)) + average


def _wilder_update(average: np.ndarray, value: np.ndarray, period: int) -> np.ndarray:
    return ((period - 1) * average + value) / period


def _apply_recurrence(
    results: np.ndarray, values: np.ndarray, mask: np.ndarray, update_fn: Callable
) -> None:
    """Update each row selected by ``mask`` in place, from the previous row's result and the current value.

    This is vectorized across all series in the batch, so the loop runs once per day rather than once per row.
    """
    mask = np.append(mask, False)
    indices = np.flatnonzero(mask[1:] & ~mask[:-1]) + 1
    while len(indices):
        results[indices] = update_fn(results[indices - 1], values[indices])
        indices += 1
        indices = indices[mask[indices]]


class Smoother:
    """Compute the recursive moving averages of one indicator over one batch.

    A bar's ``age`` is its offset from the first bar in its series that has all ``inputs``. Bars with an age
    already stored in the ``counter`` column were computed by an earlier run and keep their averages.
    """

    def __init__(self, batch: SeriesBatch, inputs: Sequence[str], counter: str):
        self._batch = batch
        indices = np.arange(len(batch))
        bounds = batch.bounds()
        stored_age = self._stored(counter)
        has_inputs = ~np.isnan([batch[name] for name in inputs]).any(axis=0)
        start_indices = np.fmin.reduceat(
            np.fmin(indices - stored_age, np.where(has_inputs, indices, np.nan)),
            bounds[:-1],
        )
        self.age = indices - np.repeat(start_indices, np.diff(bounds))
        self.state = {counter: self.age}
        self._new_age = np.where(np.isnan(stored_age), self.age, np.nan)

    def _stored(self, name: str) -> np.ndarray:
        return (
            self._batch[name].copy()
            if name in self._batch
            else np.full(len(self._batch), np.nan)
        )

    def average(
        self,
        name: str,
        values: np.ndarray,
        update_fn: SmoothingFunction,
        period: int,
        seeded_at: int,
    ) -> np.ndarray:
        """Seed the average at age ``seeded_at`` with the mean of the last ``period`` values, then apply ``update_fn``.

        Before that age the result holds the running sum, so that a later run can finish computing the seed.
        """
        averages = self.state[name] = self._stored(name)
        age = self._new_age
        seed_start = seeded_at - period + 1
        np.copyto(averages, values, where=age == seed_start)
        _apply_recurrence(
            averages, values, (age > seed_start) & (age <= seeded_at), np.add
        )
        averages[age == seeded_at] /= period
        _apply_recurrence(
            averages, values, age > seeded_at, partial(update_fn, period=period)
        )
        return averages


@dataclass(frozen=True)
class Indicator:
    """An indicator whose ``formula`` derives ``outputs`` from ``inputs`` via named ``averages``, from age ``warm_up``."""

    inputs: Sequence[str]
    outputs: Sequence[str]
    averages: Sequence[str]
    warm_up: int
    formula: Callable[[SeriesBatch, Smoother], Sequence[np.ndarray]]

    @property
    def state(self) -> tuple[str, ...]:
        """Names of the double columns that hold the indicator's state. They are read and updated only if present."""
        return (f"_{self.outputs[0]}_age", *self.averages)

    @property
    def step(self) -> Step:
        return Step(
            "computing indicators",
            self._append,
            self.inputs,
            dict.fromkeys(self.outputs, DoubleType()),
        )

    def _append(self, batch: SeriesBatch) -> SeriesBatch:
        smoother = Smoother(batch, self.inputs, counter=self.state[0])
        output_values = np.where(
            smoother.age >= self.warm_up, self.formula(batch, smoother), np.nan
        )
        state = {
            name: values for name, values in smoother.state.items() if name in batch
        }
        return batch.assign([*self.outputs, *state], [*output_values, *state.values()])


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Build the MACD indicator: the fast minus the slow EMA of the close, its signal line, and the histogram."""
    require_positive(fast=fast, slow=slow, signal=signal)
    if fast > slow:
        raise ValueError("the fast period must not exceed the slow one")
    macd_start = slow - 1
    signal_start = slow + signal - 2

    def formula(batch: SeriesBatch, smoother: Smoother) -> list[np.ndarray]:
        fast_ema = smoother.average(
            "_macd_fast", batch["close"], _ema_update, fast, macd_start
        )
        slow_ema = smoother.average(
            "_macd_slow", batch["close"], _ema_update, slow, macd_start
        )
        macd_line = fast_ema - slow_ema
        signal_line = smoother.average(
            "_macd_signal", macd_line, _ema_update, signal, signal_start
        )
        return [macd_line, signal_line, macd_line - signal_line]

    outputs = ["macd", "macd_signal", "macd_hist"]
    averages = ["_macd_fast", "_macd_slow", "_macd_signal"]
    return Indicator(["close"], outputs, averages, signal_start, formula)


def rsi(period: int = 14, name: str = "rsi") -> Indicator:
    """Build the RSI indicator: smoothed gains as a percentage of smoothed absolute changes; 0 for a flat series."""
    require_positive(period=period)
    gain_col = f"_{name}_gain"
    loss_col = f"_{name}_loss"

    def formula(batch: SeriesBatch, smoother: Smoother) -> list[np.ndarray]:
        change = batch["close"] - batch.previous("close")
        avg_gain = smoother.average(
            gain_col, np.maximum(change, 0), _wilder_update, period, seeded_at=period
        )
        avg_loss = smoother.average(
            loss_col, np.maximum(-change, 0), _wilder_update, period, seeded_at=period
        )
        return [
            np.where(
                avg_gain + avg_loss == 0, 0, 100 * avg_gain / (avg_gain + avg_loss)
            )
        ]

    return Indicator(["close"], [name], [gain_col, loss_col], period, formula)


def atr(period: int = 14) -> Indicator:
    """Build the average true range indicator. True range falls back to high - low if the previous close is missing."""
    require_positive(period=period)
    name = f"atr_{period}"

    def formula(batch: SeriesBatch, smoother: Smoother) -> list[np.ndarray]:
        high = batch["high"]
        low = batch["low"]
        prev_close = batch.previous("close")
        true_range = np.fmax(
            high - low, np.maximum(abs(high - prev_close), abs(low - prev_close))
        )
        return [
            smoother.average(
                f"_{name}", true_range, _wilder_update, period, seeded_at=period
            )
        ]

    return Indicator(["high", "low", "close"], [name], [f"_{name}"], period, formula)


DATASET_INDICATORS = (macd(), rsi(), atr())


def add_state_columns(
    series: DataFrame, indicators: Sequence[Indicator] = DATASET_INDICATORS
) -> DataFrame:
    """Add any missing state columns as nulls, so that :func:`add_indicators` records the state of every row."""
    missing = find_missing_columns(
        series, (name for indicator in indicators for name in indicator.state)
    )
    return series.selectExpr(
        "*", *[f"CAST(NULL AS DOUBLE) AS {name}" for name in missing]
    )


def add_indicators(
    series: DataFrame,
    indicators: Sequence[Indicator] = DATASET_INDICATORS,
    *extra_steps: Step,
) -> DataFrame:
    """Append the indicator columns, keeping all rows and columns, then run ``extra_steps`` in the same pass."""
    return map_series(
        series, [*(indicator.step for indicator in indicators), *extra_steps]
    )

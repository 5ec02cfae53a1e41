"""Robust scaling per symbol: subtract the median and divide by the interquartile range.

MLlib's ``RobustScaler`` is global and approximate, while these statistics are exact and computed per
symbol. Fitting is a step over whole series (see :mod:`factorloom.operators.series`), so it can run in the same
pass as the indicators and needs neither twenty ``percentile`` aggregates nor a join back to the rows.

Rows with a missing feature are dropped. Each code must have at most one row per date.
"""

import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from factorloom.functions.text import text_literal
from factorloom.operators.frames import (
    aggregate,
    assign,
    quoted,
    require_columns,
    require_positive,
)
from factorloom.operators.joins import fits_broadcast, total_bytes_sql
from factorloom.operators.series import (
    SeriesBatch,
    Step,
    map_series,
    map_contiguous_runs,
)
from factorloom.schemas import FEATURES
from factorloom.workspace import materialize

# A feature with an IQR below ten machine epsilons is treated as constant: it is centred but not scaled.
MIN_SCALE = 10 * sys.float_info.epsilon

_FIT_COLUMNS = {
    "feature": StringType(),
    "n": LongType(),
    "center": DoubleType(),
    "scale": DoubleType(),
}


def _require_features(features: Sequence[str]) -> None:
    if not features:
        raise ValueError("name at least one feature")


def drop_incomplete(
    dataset: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Drop rows with any missing feature. Missing keys or targets are ignored."""
    _require_features(features)
    require_columns(dataset, features, "selecting complete rows")
    return dataset.dropna(subset=[quoted(name) for name in features])


def _filter_complete_rows(
    batch: SeriesBatch, features: Sequence[str]
) -> tuple[SeriesBatch, np.ndarray]:
    """Return the rows with no missing features, and their values as an ``(n_features, n_rows)`` array."""
    values = np.array([batch[name] for name in features])
    is_complete = ~np.isnan(values).any(axis=0)
    return batch.where(is_complete), values.compress(is_complete, axis=1)


def _fit_center_and_scale(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's centre (median) and scale (IQR), using linearly interpolated quartiles."""
    sorted_values = np.sort(values)
    positions = (values.shape[1] - 1) * np.array([0.25, 0.5, 0.75])
    lower = sorted_values[:, np.floor(positions).astype(int)]
    upper = sorted_values[:, np.ceil(positions).astype(int)]
    q1, median, q3 = (lower + (upper - lower) * (positions % 1)).T
    return median, np.where(q3 - q1 < MIN_SCALE, 1, q3 - q1)


def _robust_scale(values: np.ndarray, sample: np.ndarray) -> np.ndarray:
    centers, scales = _fit_center_and_scale(sample)
    return (values - centers[:, None]) / scales[:, None]


def scaling(features: Sequence[str] = FEATURES, *, fit_on: str | None = None) -> Step:
    """Build a step that scales each code, fitting on all its rows or on those where the ``fit_on`` column is true.

    Codes with no rows to fit on are dropped. By default the fit uses a symbol's full history, including future
    rows; :func:`walk_forward_scaling_step` and :func:`apply_scaler` avoid that look-ahead bias.
    """
    _require_features(features)

    def kernel(batch: SeriesBatch) -> SeriesBatch:
        batch, values = _filter_complete_rows(batch, features)
        fit_mask = batch[fit_on] == 1 if fit_on else np.ones(len(batch), bool)
        is_scaled = np.zeros(len(batch), bool)
        for start, end in pairwise(batch.bounds()):
            if fit_mask[start:end].any():
                series_values = values[:, start:end]
                series_values[:] = _robust_scale(
                    series_values,
                    sample=series_values.compress(fit_mask[start:end], axis=1),
                )
                is_scaled[start:end] = True
        return batch.assign(features, values).where(is_scaled)

    return Step("scaling", kernel, [*features, fit_on] if fit_on else features)


def walk_forward_scaling_step(
    features: Sequence[str] = FEATURES,
    *,
    period: str = "quarter",
    min_fit_rows: int = 20,
) -> Step:
    """Build a step that scales each week, month, quarter or year using a fit on all of the code's earlier rows.

    Rows with null dates and periods with fewer than ``min_fit_rows`` earlier rows are dropped.
    The added ``fit_rows`` column holds the number of rows used for the fit.
    """
    _require_features(features)
    require_positive(min_fit_rows=min_fit_rows)
    if period not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown period: {period}")

    def kernel(batch: SeriesBatch) -> SeriesBatch:
        batch, values = _filter_complete_rows(
            batch.where(batch.table["date"].is_valid().to_numpy()), features
        )
        periods = pc.floor_temporal(batch.table["date"], unit=period).to_numpy()
        scaled = np.zeros_like(values)
        fit_rows = np.zeros(len(batch), np.int64)
        for start, end in pairwise(batch.bounds()):
            period_starts = start + np.unique(periods[start:end], return_index=True)[1]
            for period_start, period_end in pairwise(
                [*period_starts[period_starts >= start + min_fit_rows], end]
            ):
                scaled[:, period_start:period_end] = _robust_scale(
                    values[:, period_start:period_end],
                    sample=values[:, start:period_start],
                )
                fit_rows[period_start:period_end] = period_start - start
        return batch.assign([*features, "fit_rows"], [*scaled, fit_rows]).where(
            fit_rows > 0
        )

    return Step("scaling", kernel, features, {"fit_rows": LongType()})


def fitting(features: Sequence[str] = FEATURES) -> Step:
    """Build a step that emits one row per code and ``feature`` with its ``center``, ``scale`` and row count ``n``."""
    _require_features(features)

    def kernel(batch: SeriesBatch) -> SeriesBatch:
        batch, values = _filter_complete_rows(batch, features)
        bounds = batch.bounds()
        stats = [
            _fit_center_and_scale(values[:, start:end])
            for start, end in pairwise(bounds)
        ]
        columns = {
            "code": batch.table["code"].take(bounds[:-1].repeat(len(features))),
            "feature": pa.array(list(features) * len(stats), pa.string()),
            "n": np.diff(bounds).repeat(len(features)),
            "center": np.ravel([centers for centers, _ in stats]),
            "scale": np.ravel([scales for _, scales in stats]),
        }
        return SeriesBatch(pa.table(columns))

    return Step("fitting a scaler", kernel, features, _FIT_COLUMNS, keeps=["code"])


def scale_features(
    dataset: DataFrame, features: Sequence[str] = FEATURES, *, fit_on: str | None = None
) -> DataFrame:
    """Run :func:`scaling` on a dataset whose features may be of any numeric type."""
    cast_df = assign(
        drop_incomplete(dataset, features),
        {name: f"double({quoted(name)})" for name in features},
    )
    return map_series(cast_df, [scaling(features, fit_on=fit_on)])


def fit_scaler(
    dataset: DataFrame, features: Sequence[str] = FEATURES, *, clustered: bool = False
) -> DataFrame:
    """Run :func:`fitting` on a dataset.

    Stored rows that are ``clustered`` by code are fitted without a shuffle, and only codes that are split
    across several contiguous runs are shuffled and refitted. The result does not depend on row order.
    """
    require_columns(dataset, ("code", "date", *features), "fitting a scaler")
    df = dataset.selectExpr("code", "date", *map(quoted, features))
    steps = [fitting(features)]
    if not clustered:
        return map_series(df, steps)
    run_stats = materialize(map_contiguous_runs(df, steps), "stretch-fits")
    fit_counts = aggregate(run_stats, ["code"], "count(*) AS fits")
    split_codes = materialize(
        fit_counts.where(f"fits > {len(features)}").selectExpr("code AS _scattered"),
        "scattered",
    )
    join_condition = F.expr("code <=> _scattered")
    refitted = map_series(df.join(split_codes, join_condition, "left_semi"), steps)
    return run_stats.join(split_codes, join_condition, "left_anti").unionByName(
        refitted
    )


def apply_scaler(
    dataset: DataFrame, scaler: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale features using the statistics from :func:`fit_scaler`. Codes without statistics are dropped.

    The scaler's size is computed eagerly, and it is broadcast if small enough. Otherwise a shuffle hash
    join is used, which avoids a sort.
    """
    require_columns(scaler, ("code", "feature", "center", "scale"), "applying a scaler")
    stat_exprs = [
        f"max({stat}) FILTER (WHERE feature = {text_literal(name)}) AS _{stat}_{i}"
        for i, name in enumerate(features)
        for stat in ("center", "scale")
    ]
    scaled_exprs = {
        name: f"({quoted(name)} - _center_{i}) / _scale_{i}"
        for i, name in enumerate(features)
    }
    complete_df = drop_incomplete(dataset, features)
    stats = aggregate(scaler, ["code"], *stat_exprs)
    can_broadcast = fits_broadcast(
        stats, *aggregate(stats, [], "count(*)", total_bytes_sql(stats)).first()
    )
    joined = complete_df.join(
        stats.hint("broadcast" if can_broadcast else "shuffle_hash"), "code"
    )
    return joined.selectExpr(
        *[
            f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in dataset.columns
        ]
    )


def unfitted_codes(dataset: DataFrame, scaler: DataFrame) -> DataFrame:
    """Return the codes that :func:`apply_scaler` would drop for lack of statistics, with their ``row_count``."""
    counts = aggregate(dataset, ["code"], "count(*) AS row_count")
    return counts.join(scaler.select("code").distinct(), "code", "left_anti")

"""Find pairs of symbols in the same industry whose daily returns are correlated.

A self-join of an industry's returns would emit every pair for every day. Instead, its codes are
hashed into tiles of bounded size. Each task correlates two tiles using matrix products and emits only
the qualifying pairs, so the result is exact and a skewed industry is split into many equal tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.operators.frames import aggregate, require_positive
from factorloom.operators.joins import salted_join
from factorloom.operators.market import add_daily_return

PEER_SCHEMA = "code_a string, code_b string, industry string, shared_days bigint, correlation double"

# Variation below this fraction of the sum of squares is floating-point cancellation error: the returns are constant.
_VARIANCE_TOLERANCE = 1e-12


def _build_return_matrix(histories: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code-by-day matrix of mean-centred returns (0 where missing) and a 0/1 mask of the observed entries."""
    histories = histories.combine_chunks()
    observations = pc.list_flatten(histories)
    row_idx = pc.list_parent_indices(histories).to_numpy()
    days, col_idx = np.unique(observations.field("day").to_numpy(), return_inverse=True)
    returns = observations.field("daily_return").to_numpy()
    values, mask = np.zeros((2, len(histories), len(days)))
    values[row_idx, col_idx] = (
        returns - (np.bincount(row_idx, returns) / np.bincount(row_idx))[row_idx]
    )
    mask[row_idx, col_idx] = 1
    return values, mask


def _compute_correlations(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and the correlation over those days (NaN if undefined) for each x, y row pair."""
    shared_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(all="ignore"):
        variation_x = sum_sq_x - sum_x**2 / shared_days
        variation_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(
            variation_x * variation_y
        )
    has_variance = (variation_x > _VARIANCE_TOLERANCE * sum_sq_x) & (
        variation_y > _VARIANCE_TOLERANCE * sum_sq_y
    )
    return shared_days, np.where(has_variance, correlation.clip(-1, 1), np.nan)


def find_correlated_pairs(
    bars: DataFrame,
    industries: DataFrame,
    *,
    min_correlation: float = 0.4,
    min_shared_days: int = 60,
    tile_codes: int = 512,
) -> DataFrame:
    """Return the same-industry pairs that meet both thresholds, with ``code_a`` sorting before ``code_b``.

    Expects ``bars`` with non-null dates and one ``industry`` per code.
    """
    require_positive(min_shared_days=min_shared_days, tile_codes=tile_codes)

    def correlate_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("code")
        values, mask = _build_return_matrix(table["history"])
        tile_ids = table["tile"].to_numpy()
        low_tile = table["low"][0].as_py()
        high_tile = table["high"][0].as_py()
        left = np.flatnonzero(tile_ids == low_tile)
        right = np.flatnonzero(tile_ids == high_tile)
        shared_days, correlation = _compute_correlations(
            values[left], mask[left], values[right], mask[right]
        )
        meets_thresholds = (shared_days >= min_shared_days) & (
            correlation >= min_correlation
        )
        matches = np.nonzero(
            np.triu(meets_thresholds, 1) if low_tile == high_tile else meets_thresholds
        )
        idx_a, idx_b = np.sort([left[matches[0]], right[matches[1]]], axis=0)
        return pa.table(
            {
                "code_a": table["code"].take(idx_a),
                "code_b": table["code"].take(idx_b),
                "industry": table["industry"].take(idx_a),
                "shared_days": shared_days[matches].astype(np.int64),
                "correlation": correlation[matches],
            }
        )

    tile_counts = aggregate(
        industries, ["industry"], f"CAST(ceil(count(*) / {tile_codes}) AS INT) AS tiles"
    )
    tile_assignments = salted_join(
        industries, tile_counts, ["industry"], spread_by=["code"]
    ).selectExpr("*", "CAST(pmod(xxhash64(code), tiles) AS INT) AS tile")
    returns = add_daily_return(bars).where("daily_return IS NOT NULL")
    histories = aggregate(
        returns,
        ["code"],
        "collect_list(struct(unix_date(date) AS day, daily_return)) AS history",
    )
    tile_pairs = (
        histories.where(f"size(history) >= {min_shared_days}")
        .join(tile_assignments, "code")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr(
            "industry",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "tile",
            "code",
            "history",
        )
    )
    return tile_pairs.groupBy("industry", "low", "high").applyInArrow(
        correlate_tile_pair, PEER_SCHEMA
    )

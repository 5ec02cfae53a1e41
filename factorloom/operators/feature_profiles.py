"""Feature distribution profiles: quantiles, clipping bounds and drift. The input is a dataset of complete rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.dates import date_literal
from factorloom.functions.numbers import to_fixed_point, double_literal
from factorloom.functions.text import sql_string_list
from factorloom.operators.frames import aggregate, unpivot_features
from factorloom.operators.ranking import compute_quantile_edges
from factorloom.schemas import FEATURES
from factorloom.workspace import materialize


def _sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Compute ``n`` and ``quantiles`` per group and feature with mergeable KLL sketches (Karnin, Lang and Liberty, 2016).

    Results are exact for up to ``accuracy`` rows. Beyond that, the rank error is below 3 / accuracy with 99% confidence.
    """
    sketch_exprs = [
        f"kll_sketch_agg_double({name}, {accuracy}) AS {name}" for name in features
    ]
    sketches_df = unpivot_features(
        aggregate(df, keys, "count(*) AS n", *sketch_exprs).where("n > 0"),
        features,
        "sketch",
    )
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, array({', '.join(map(double_literal, probabilities))}))"
    return sketches_df.selectExpr(
        *keys, "feature", "n", f"{quantiles_sql} AS quantiles"
    )


def compute_pooled_quantiles(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of each feature over all codes and dates."""
    quantiles_df = _sketch_quantiles(
        dataset,
        [],
        features,
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return quantiles_df.selectExpr(
        "feature", "n", "posexplode(quantiles) AS (place, value)"
    ).selectExpr(
        "feature",
        f"array({', '.join(map(str, percentiles))})[place] AS percent",
        "n",
        "value",
    )


def compute_daily_clip_bounds(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    tail_fraction: float = 0.01,
    accuracy: int = 2000,
) -> DataFrame:
    """Compute each feature's approximate daily median and the bounds that clip ``tail_fraction`` from each tail."""
    return _sketch_quantiles(
        dataset, ["date"], features, [tail_fraction, 0.5, 1 - tail_fraction], accuracy
    ).selectExpr(
        "date",
        "feature",
        "n",
        "quantiles[0] AS lower",
        "quantiles[1] AS middle",
        "quantiles[2] AS upper",
    )


def compute_monthly_drift(
    dataset: DataFrame,
    baseline_end: date,
    features: Sequence[str] = FEATURES,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index ``psi`` per feature and month from ``baseline_end`` onward.

    The bin edges are exact quantiles of the baseline, the rows before ``baseline_end``. Add-one smoothing ensures
    that no bin is empty. The result is empty if there are no baseline rows.
    """
    month_sql = (
        f"if(date < {date_literal(baseline_end)}, NULL, trunc(date, 'month')) AS month"
    )
    fixed_point_df = materialize(
        dataset.selectExpr(
            month_sql, *[f"{to_fixed_point(name)} AS {name}" for name in features]
        ),
        "drift",
    )
    edges = compute_quantile_edges(
        fixed_point_df.where("month IS NULL"), features, num_bins
    )
    unpivoted_df = (
        fixed_point_df if edges else fixed_point_df.where("false")
    ).selectExpr("month", f"posexplode(array({', '.join(features)})) AS (place, value)")
    edge_exprs = [
        f"array({', '.join(map(double_literal, edge_values))})[place]"
        for edge_values in zip(*edges.values(), strict=True)
    ]
    bin_sql = " + ".join(["0", *(f"int(value > {edge})" for edge in edge_exprs)])
    bin_counts_df = aggregate(
        unpivoted_df.selectExpr("*", f"{bin_sql} AS bin"),
        ["place", "month", "bin"],
        "count(*) AS size",
    )
    proportions_sql = ", ".join(
        f"(sum(if(bin = {i}, size, 0)) + 1) / (sum(size) + {num_bins})"
        for i in range(num_bins)
    )
    histograms_df = aggregate(
        bin_counts_df,
        ["place", "month"],
        "sum(size) AS n",
        f"array({proportions_sql}) AS shares",
    )
    # Each feature has one row per calendar month here, which bounds the size of the window partition.
    baseline_sql = (
        "max(if(month IS NULL, shares, NULL)) OVER (PARTITION BY place) AS base"
    )
    psi_sql = "aggregate(zip_with(shares, base, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term)"
    monthly_df = histograms_df.selectExpr("*", baseline_sql).where("month IS NOT NULL")
    return monthly_df.selectExpr(
        f"array({sql_string_list(features)})[place] AS feature",
        "month",
        "n",
        f"{psi_sql} AS psi",
    )

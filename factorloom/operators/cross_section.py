"""Daily cross-sectional analysis: ranks, information coefficients and quantile returns.

The input is a dataset of complete rows. Values are compared at eight decimal places. ``symbols``, the number of
codes, is an upper bound on the rows per day; if omitted, the maximum is computed with an extra pass over the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.numbers import to_fixed_point
from factorloom.operators.frames import aggregate, assign, unpivot_features
from factorloom.operators.ranking import rank_columns
from factorloom.schemas import FEATURES

MIN_SYMBOLS_PER_DAY = 5


def _compute_daily_ranks(
    df: DataFrame, columns: Sequence[str], ties: str, symbols: int | None
) -> DataFrame:
    fixed_point_df = assign(df, {name: to_fixed_point(name) for name in columns})
    return rank_columns(
        fixed_point_df, "date", "code", columns, ties=ties, largest_group=symbols
    )


def compute_percentile_ranks(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    symbols: int | None = None,
) -> DataFrame:
    """Replace each feature with its rank divided by the day's row count; ties get their average rank."""
    ranked_df = _compute_daily_ranks(dataset, features, "mean", symbols)
    return assign(ranked_df, {name: f"{name} / n" for name in features}).drop("n")


def compute_rank_correlations(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    symbols: int | None = None,
) -> DataFrame:
    """Compute each feature's daily Spearman correlation ``rank_ic`` with forward return; null if either is constant."""
    labeled_df = dataset.where("future_return IS NOT NULL").select(
        "date", "code", *features, "future_return"
    )
    ranked_df = _compute_daily_ranks(
        labeled_df, [*features, "future_return"], "mean", symbols
    )

    def comoment_sql(left: str, right: str) -> str:
        # The mean rank is always (n + 1) / 2, so plain sums suffice and a constant column gives exactly 0.
        return f"sum(({left} - (n + 1) / 2) * ({right} - (n + 1) / 2))"

    def pearson_sql(left: str, right: str) -> str:
        return f"try_divide({comoment_sql(left, right)}, sqrt({comoment_sql(left, left)} * {comoment_sql(right, right)}))"

    daily_ic_df = aggregate(
        ranked_df.where(f"n >= {MIN_SYMBOLS_PER_DAY}"),
        ["date", "n"],
        *[f"{pearson_sql(name, 'future_return')} AS {name}" for name in features],
    )
    return unpivot_features(daily_ic_df, features, "rank_ic").select(
        "date", "feature", "n", "rank_ic"
    )


def compute_quintile_returns(
    dataset: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    symbols: int | None = None,
) -> DataFrame:
    """Compute mean forward return and hit rate by feature and daily quintile over all days; ties share a quintile."""
    ranked_df = _compute_daily_ranks(
        dataset.where("future_return IS NOT NULL"), features, "lowest", symbols
    )
    unpivoted_df = unpivot_features(
        ranked_df.where(f"n >= {MIN_SYMBOLS_PER_DAY}"), features, "rank"
    )
    return aggregate(
        unpivoted_df.selectExpr(
            "*", "CAST(1 + 5 * (CAST(rank AS BIGINT) - 1) DIV n AS INT) AS quintile"
        ),
        ["feature", "quintile"],
        "count(*) AS row_count",
        "avg(future_return) AS mean_return",
        "avg(label) AS positive_rate",
    )

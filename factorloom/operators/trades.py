"""Backtest a model's scores against a momentum baseline and the whole market.

A prediction becomes available after that day's close. Its trade buys at the next bar's open and sells at the
following open, with no transaction costs. Each day, a strategy holds the top quintile of predictions, equally weighted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numbers import to_fixed_point
from factorloom.functions.windows import later
from factorloom.operators.frames import aggregate, require_columns
from factorloom.operators.ranking import count_preceding

SELECTION_DIVISOR = 5
STRATEGIES = ("model", "baseline", "market")


def build_candidate_trades(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one trade per prediction.

    ``prices`` must have one row per code and date. The return is 0 unless both the buy and sell prices are positive.
    """
    require_columns(predictions, ("code", "date", "score"), "pricing predictions")
    require_columns(
        prices, ("code", "date", "open", "return_10d"), "pricing predictions"
    )
    leg_exprs = [
        f"{later(column, offset)} AS {leg}_{suffix}"
        for leg, offset in (("buy", 1), ("sell", 2))
        for column, suffix in (("date", "date"), ("open", "price"))
    ]
    trade_prices = prices.selectExpr(
        "code", "date", f"{to_fixed_point('return_10d')} AS momentum", *leg_exprs
    )
    trades = predictions.select("code", "date", "score").join(
        trade_prices, ["code", "date"], "left"
    )
    return_expr = "if(buy_price > 0 AND sell_price > 0, sell_price / buy_price - 1, 0D)"
    return trades.selectExpr("*", f"{return_expr} AS trade_return")


def select_top_trades(
    trades: DataFrame, rank_col: str, max_rows_per_day: int | None = None
) -> DataFrame:
    """Select each day's top quintile of trades by ``rank_col``. Nulls rank last, and ties go to the lowest code."""
    with_sort_key = trades.selectExpr(
        "*", f"coalesce(-{rank_col}, double('inf')) AS _key"
    )
    ranked = count_preceding(
        with_sort_key, ["date"], ["_key", "code"], largest_group=max_rows_per_day
    )
    return ranked.where(f"preceding * {SELECTION_DIVISOR} < total").select(
        trades.columns
    )


def compute_equity_curve(
    model: DataFrame, baseline: DataFrame, market: DataFrame
) -> DataFrame:
    """Compute each strategy's daily mean return and compounded equity from its trades, plus the model's drawdown."""
    model_returns, baseline_returns, market_returns = (
        trades.selectExpr("date", "trade_return", f"'{name}' AS strategy")
        for name, trades in zip(STRATEGIES, (model, baseline, market), strict=True)
    )
    daily_returns = aggregate(
        model_returns.union(baseline_returns).union(market_returns),
        ["date"],
        "count_if(strategy = 'market') AS candidates",
        "count_if(strategy = 'model') AS picks",
        *[
            f"avg(trade_return) FILTER (WHERE strategy = '{name}') AS {name}_return"
            for name in STRATEGIES
        ],
    )
    # An unpartitioned window is safe here: there is one row per date, regardless of market size.
    cumulative_window = Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = daily_returns.withColumns(
        {
            f"{name}_equity": F.product(1 + F.col(f"{name}_return")).over(
                cumulative_window
            )
            for name in STRATEGIES
        }
    )
    peak = F.greatest(F.lit(1.0), F.max("model_equity").over(cumulative_window))
    return curve.withColumn("model_drawdown", 1 - F.col("model_equity") / peak)


def summarize_performance(curve: DataFrame) -> DataFrame:
    """Return one row with the day and trade counts, each strategy's total return and the model's maximum drawdown."""
    return aggregate(
        curve,
        [],
        "count(*) AS days",
        "coalesce(sum(picks), 0) AS trades",
        *[
            f"coalesce(max_by({name}_equity, date), 1) - 1 AS {name}_total_return"
            for name in STRATEGIES
        ],
        "coalesce(max(model_drawdown), 0) AS greatest_drawdown",
    )

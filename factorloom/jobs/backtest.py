"""Backtest stored predictions by simulating the resulting trades. No model is required."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from factorloom.concurrency import run_concurrently
from factorloom.operators.bars import get_dated_bars
from factorloom.operators.corporate_actions import add_adjustment_factor
from factorloom.operators.factors import add_factors, price_return
from factorloom.operators.trades import (
    compute_equity_curve,
    summarize_performance,
    select_top_trades,
    build_candidate_trades,
)
from factorloom.sources.lake import Lake
from factorloom.sources.versions import VersionDirectory
from factorloom.workspace import materialize, materialize_to_parquet


def get_trading_prices(
    bars: DataFrame, corporate_actions: DataFrame, today: date
) -> DataFrame:
    """Return each dated bar's forward-adjusted ``open`` and the ``return_10d`` used to rank the momentum baseline."""
    series = add_factors(
        get_dated_bars(bars.select("row_id", "code", "date", "open", "close")),
        [price_return(10)],
    )
    return add_adjustment_factor(series, corporate_actions, today).selectExpr(
        "code", "date", "open * factor AS open", "return_10d"
    )


def run_backtest(lake: Lake, predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """Write the model's ``trades`` (CSV), ``equity`` curve (Parquet) and ``performance`` (JSON); return the curve."""
    candidate_trades = materialize(
        build_candidate_trades(predictions, prices), "trades"
    )
    model_trades = materialize(select_top_trades(candidate_trades, "score"), "picks")
    with VersionDirectory(lake.spark, lake.path("backtest")).writing() as output_dir:
        equity_curve, _ = run_concurrently(
            lake.spark,
            [
                lambda: materialize_to_parquet(
                    compute_equity_curve(
                        model_trades,
                        select_top_trades(candidate_trades, "momentum"),
                        candidate_trades,
                    ),
                    f"{output_dir}/equity",
                ),
                partial(
                    model_trades.drop("momentum").write.csv,
                    f"{output_dir}/trades",
                    header=True,
                ),
            ],
        )
        summarize_performance(equity_curve).write.json(f"{output_dir}/performance")
    return equity_curve

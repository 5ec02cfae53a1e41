"""Queries for market-wide statistics and correlations between symbols."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.clusters import cluster_codes
from factorloom.operators.industries import get_industries_as_of
from factorloom.operators.market import (
    compute_market_breadth,
    get_most_traded,
    compute_rolling_beta,
)
from factorloom.operators.peers import find_correlated_pairs
from factorloom.plans.inputs import (
    AS_OF,
    load_daily_bars,
    read_stored_bars,
    symbol_count,
    table,
)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth per exchange and for the whole market."""
    return compute_market_breadth(
        load_daily_bars(spark, folder, "close", "amount"),
        symbols=symbol_count(spark, folder),
    )


def rolling_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each symbol's rolling beta against the equal-weighted market return."""
    return compute_rolling_beta(load_daily_bars(spark, folder, "close"))


def liquidity_leaders(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Select each month's most traded symbols as a liquid research universe."""
    return get_most_traded(load_daily_bars(spark, folder, "amount"), top)


def correlated_peers(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Find pairs of symbols in the same industry with correlated daily returns."""
    industries_df = get_industries_as_of(
        table(spark, folder, "industry_members"), today
    )
    return find_correlated_pairs(load_daily_bars(spark, folder, "close"), industries_df)


def correlation_clusters(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Cluster symbols into the connected components of the correlated-peer graph."""
    return cluster_codes(
        read_stored_bars(spark, folder), correlated_peers(spark, folder, today)
    )

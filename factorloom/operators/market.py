"""Market-wide aggregates of dated bars. Daily and monthly totals are bounded by the calendar, so they are broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.codes import infer_exchange
from factorloom.functions.numbers import relative_change
from factorloom.functions.windows import ROW_INDEX, earlier, over_last_n_rows
from factorloom.operators.frames import aggregate, require_positive
from factorloom.operators.ranking import aggregate_with_median

WHOLE_MARKET = "ALL"
MIN_MARKET_VARIANCE = 1e-12


def add_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the code's previous bar; null unless both closes are positive."""
    price = "if(close > 0, close, NULL)"
    return bars.selectExpr(
        "*", f"{relative_change(price, earlier(price))} AS daily_return"
    )


def compute_market_breadth(bars: DataFrame, *, symbols: int | None = None) -> DataFrame:
    """Compute daily advancers, decliners, mean and median return and traded value, by exchange and market-wide.

    Pass ``symbols``, the number of codes, to avoid computing the maximum row count per day.
    """
    markets = f"explode(array({infer_exchange('code')}, '{WHOLE_MARKET}')) AS exchange"
    count_exprs = {
        "symbols": "count(*)",
        "advancers": "count_if(daily_return > 0)",
        "decliners": "count_if(daily_return < 0)",
        "unchanged": "count_if(daily_return = 0)",
    }
    daily_stats = aggregate_with_median(
        add_daily_return(bars).selectExpr("date", markets, "daily_return", "amount"),
        ["date", "exchange"],
        "daily_return",
        *[f"{expr} AS {name}" for name, expr in count_exprs.items()],
        "avg(daily_return) AS mean_return",
        "sum(amount) AS amount",
        largest_group=symbols,
    )
    return daily_stats.selectExpr(
        "date",
        "exchange",
        *count_exprs,
        "mean_return",
        "median AS median_return",
        "amount",
    )


def compute_rolling_beta(bars: DataFrame, returns: int = 60) -> DataFrame:
    """Compute beta and alpha of each code's last ``returns`` daily returns against the equal-weighted market."""
    require_positive(returns=returns)
    stock_returns = add_daily_return(bars.select("code", "date", "close")).where(
        "daily_return IS NOT NULL"
    )
    market_returns = aggregate(
        stock_returns, ["date"], "avg(daily_return) AS market_return"
    )
    # Spark re-aggregates a sliding window frame for every row, and plain sums are three times cheaper than covar_samp.
    rolling_sums = stock_returns.join(F.broadcast(market_returns), "date").selectExpr(
        "*",
        f"{ROW_INDEX} AS position",
        f"{over_last_n_rows('sum(daily_return * market_return)', returns)} AS products",
        f"{over_last_n_rows('sum(market_return * market_return)', returns)} AS squares",
        f"{over_last_n_rows('sum(daily_return)', returns)} AS own_sum",
        f"{over_last_n_rows('sum(market_return)', returns)} AS market_sum",
    )
    sum_sq_dev = f"(squares - market_sum * market_sum / {returns})"
    slope = f"(products - own_sum * market_sum / {returns}) / {sum_sq_dev}"
    beta = f"if(try_divide({sum_sq_dev}, {returns - 1}) >= {MIN_MARKET_VARIANCE}, {slope}, NULL)"
    return rolling_sums.where(f"position >= {returns - 1}").selectExpr(
        "code",
        "date",
        "market_return",
        f"{beta} AS beta",
        f"(own_sum - {beta} * market_sum) / {returns} AS alpha",
    )


def get_most_traded(bars: DataFrame, top: int = 20) -> DataFrame:
    """Return each month's ``top`` codes by traded value, with their share of the monthly total."""
    require_positive(top=top)
    traded = bars.where("amount > 0").selectExpr(
        "trunc(date, 'month') AS month", "code", "amount"
    )
    code_totals = aggregate(
        traded, ["month", "code"], "sum(amount) AS total_amount", "count(*) AS bar_days"
    )
    market_totals = aggregate(traded, ["month"], "sum(amount) AS market_amount")
    # Spark applies the window group limit in each task before shuffling by month.
    position = "row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, code) AS position"
    top_codes = code_totals.selectExpr("*", position).where(f"position <= {top}")
    return top_codes.join(F.broadcast(market_totals), "month").selectExpr(
        "month",
        "position",
        "code",
        "total_amount",
        "bar_days",
        "total_amount / market_amount AS market_share",
    )

"""DuckDB SQL reference implementations of the factor queries.

Recursive indicators are computed by brute force: each row reduces over the full history of its series.
"""

from factorloom.plans.bars_sql import BARS_CLEAN, BARS_FORWARD_ADJUST
from factorloom.plans.shared_sql import (
    SERIES_WINDOW,
    DATED_BARS,
    SERIES,
    TODAY,
    expand_template,
    rolling,
)
from factorloom.schemas import FEATURES, MEASURES


def price(series: str) -> str:
    return f"""
        SELECT row_id, code, date, {expand_template("close / nullif(lag(close, @) OVER w, 0) - 1 AS return_@d", (1, 5, 10))},
            {expand_template("close - lag(close, @) OVER w AS momentum_@d", (5, 10))}
        FROM ({series}) {SERIES_WINDOW}"""


def volume(series: str) -> str:
    return f"""
        SELECT row_id, code, date, {expand_template("volume / nullif(lag(volume, @) OVER w, 0) - 1 AS volume_change_@d", (1, 5))},
            {rolling("avg", "volume", 5)} AS volume_ma_5, {rolling("avg", "volume", 10)} AS volume_ma_10,
            volume / nullif(volume_ma_5, 0) AS volume_ratio_5, {rolling("avg", "turnover", 5)} AS turnover_ma_5,
            turnover / nullif(lag(turnover) OVER w, 0) - 1 AS turnover_change_1d
        FROM ({series}) {SERIES_WINDOW}"""


def volatility(series: str) -> str:
    return f"""
        SELECT row_id, code, date, {rolling("stddev_samp", "move", 5)} AS rolling_std_5,
            {rolling("stddev_samp", "move", 10)} AS rolling_std_10,
            {rolling("stddev_samp", "move", 20)} * sqrt(252) AS historical_volatility_20
        FROM (SELECT *, filled / nullif(lag(filled) OVER w, 0) - 1 AS move
              FROM (SELECT *, last_value(close IGNORE NULLS) OVER w AS filled FROM ({series}) {SERIES_WINDOW}) {SERIES_WINDOW})
        {SERIES_WINDOW}"""


def _with_step_index(series: str, start_condition: str) -> str:
    """Build SQL that adds a ``step`` index: 0 on the first row matching ``start_condition`` and -1 before it."""
    return f"""
        SELECT *, count(*) FILTER (begun) OVER w - 1 AS step, lag(close) OVER w AS before
        FROM (SELECT *, bool_or({start_condition}) OVER w AS begun FROM ({series}) {SERIES_WINDOW}) {SERIES_WINDOW}"""


def _recursive_average(
    value_expr: str, from_step: int, period: int, update_expr: str
) -> str:
    """Build SQL for a recursive average from ``from_step`` on, seeded with the mean of the first ``period`` values."""
    history = f"(list({value_expr}) FILTER (step >= {from_step}) OVER w)"
    seed = f"list_reduce({history}[:{period}], lambda s, x: s + x) / {period}"
    return f"if(len({history}) >= {period}, list_reduce([{seed}] || {history}[{period + 1}:], lambda s, x: {update_expr}), NULL)"


def _ema(value_expr: str, from_step: int, period: int) -> str:
    return _recursive_average(
        value_expr, from_step, period, f"(x - s) * (2 / {period + 1}) + s"
    )


def _wilder_average(value_expr: str) -> str:
    return _recursive_average(value_expr, 1, 14, "(13 * s + x) / 14")


def macd(series: str) -> str:
    return f"""
        SELECT row_id, code, date, if(step >= 33, line, NULL) AS macd, {_ema("line", 25, 9)} AS macd_signal,
            line - macd_signal AS macd_hist
        FROM (SELECT *, {_ema("close", 14, 12)} - {_ema("close", 0, 26)} AS line
              FROM ({_with_step_index(series, "close IS NOT NULL")}) {SERIES_WINDOW}) {SERIES_WINDOW}"""


def rsi(series: str) -> str:
    return f"""
        SELECT row_id, code, date, if(gain + loss = 0, 0, 100 * gain / (gain + loss)) AS rsi
        FROM (SELECT *, {_wilder_average("if(close < before, 0, close - before)")} AS gain,
                {_wilder_average("if(close > before, 0, before - close)")} AS loss
              FROM ({_with_step_index(series, "close IS NOT NULL")}) {SERIES_WINDOW})"""


def atr(series: str) -> str:
    true_range = "if(high - low IS NULL, NULL, greatest(high - low, abs(high - before), abs(low - before)))"
    return f"""
        SELECT row_id, code, date, {_wilder_average(true_range)} AS atr_14
        FROM ({_with_step_index(series, "high + low + close IS NOT NULL")}) {SERIES_WINDOW}"""


def features_sql(series: str) -> str:
    feature_joins = " ".join(
        f"JOIN (SELECT * EXCLUDE (date) FROM ({build_sql('FROM base')})) USING (code, row_id)"
        for build_sql in (macd, rsi, price, volume, volatility, atr)
    )
    return f"""
        WITH base AS MATERIALIZED ({series})
        SELECT row_id, code, date, {expand_template("@", (*MEASURES, *FEATURES))} FROM base {feature_joins}"""


def targets(series: str) -> str:
    """Build SQL for each row's forward return and label; ``rows_after`` counts the later rows in its series."""
    return f"""
        SELECT row_id, code, date, lead(date, 5) OVER w AS label_date,
            lead(close, 5) OVER w / nullif(close, 0) - 1 AS future_return,
            if(future_return >= 0.02::DOUBLE, 1, 0)::BIGINT AS label,
            count(*) OVER (PARTITION BY code) - row_number() OVER w AS rows_after
        FROM ({series}) {SERIES_WINDOW}"""


PRICE_FACTORS = price(SERIES)
VOLUME_FACTORS = volume(SERIES)
VOLATILITY_FACTORS = volatility(SERIES)
MACD_INDICATOR = macd(SERIES)
RSI_INDICATOR = rsi(SERIES)
ATR_INDICATOR = atr(SERIES)
FACTOR_FEATURES = features_sql(SERIES)
STORED_SERIES_FEATURES = FACTOR_FEATURES
FORWARD_LABELS = f"SELECT * EXCLUDE (label_date, rows_after) FROM ({targets(SERIES)}) WHERE rows_after >= 5"

CLOSE_MOVING_AVERAGES = f"""
    SELECT code, date, close, {rolling("avg", "close", 5)} AS ma_5, {rolling("avg", "close", 10)} AS ma_10
    FROM ({DATED_BARS}) {SERIES_WINDOW}"""

FEATURES_INCREMENTAL = f"""
    SELECT code, date, if(date < date_trunc('month', {TODAY}), 1, 2) AS run_no, {expand_template("@", FEATURES)}
    FROM ({FACTOR_FEATURES}) WHERE date IS NOT NULL"""

LABEL_GRID = f"""
    WITH clean AS ({BARS_CLEAN}), outcomes AS (
        SELECT horizon, unnest([0.02, 0.03])::DOUBLE AS threshold, year(a.date)::INT AS year,
            b.close / a.close - 1 AS gain
        FROM (SELECT *, unnest([1, 5, 10, 20]) AS horizon FROM clean) a
        JOIN clean b ON b.code = a.code AND b.position = a.position + horizon
    )
    SELECT horizon, threshold, year, count(*) AS row_count, count(*) - count(gain) AS null_returns,
        count(*) FILTER (gain >= threshold) AS positives, positives / row_count AS positive_rate,
        avg(gain) AS mean_return
    FROM outcomes GROUP BY horizon, threshold, year"""

MACD_CROSS_OUTCOMES = f"""
    WITH steps AS (
        SELECT c.code, c.date, position, rsi, future_return, sign(round(macd_hist, 8)) AS side
        FROM ({BARS_CLEAN}) c JOIN ({MACD_INDICATOR}) USING (row_id) JOIN ({RSI_INDICATOR}) USING (row_id)
        LEFT JOIN ({FORWARD_LABELS}) USING (row_id) WHERE c.date IS NOT NULL
    )
    SELECT code, date, if(side > 0, 'up', 'down') AS direction, rsi, future_return,
        position - lag(position) OVER w AS bars_since
    FROM (FROM steps {SERIES_WINDOW} QUALIFY side <> 0 AND side <> lag(side) OVER w) {SERIES_WINDOW}"""

_CLEAN_DAYS_CTE = f"days AS MATERIALIZED (FROM ({BARS_CLEAN}) WHERE date IS NOT NULL)"

FIRST_CROSSING_LABELS = f"""
    WITH {_CLEAN_DAYS_CTE}, pairs AS (
        SELECT a.code, a.date, b.date AS later, b.position - a.position AS bars, b.close / a.close - 1 AS move
        FROM days a LEFT JOIN days b ON b.code = a.code AND b.position > a.position
    )
    SELECT *, CASE WHEN gain_bars = least(gain_bars, loss_bars) THEN 1 WHEN loss_bars > 0 THEN 0 END::BIGINT AS label
    FROM (
        SELECT code, date,
            min(later) FILTER (move >= 0.02::DOUBLE) gain_date, min(bars) FILTER (move >= 0.02::DOUBLE) gain_bars,
            min(later) FILTER (move <= -0.02::DOUBLE) loss_date, min(bars) FILTER (move <= -0.02::DOUBLE) loss_bars
        FROM pairs GROUP BY code, date)"""

BARRIER_LABELS = f"""
    WITH {_CLEAN_DAYS_CTE}, opened AS MATERIALIZED (
        SELECT days.*, atr_14 FROM days JOIN ({atr("FROM days")}) USING (row_id)
    ), held AS (
        SELECT a.row_id,
            CASE WHEN b.low <= a.close - 2 * a.atr_14 THEN 'loss' WHEN b.high >= a.close + 2 * a.atr_14 THEN 'gain'
                WHEN b.position = a.position + 20 THEN 'timeout' END AS outcome,
            b.date AS exit_date, b.position - a.position AS exit_bars,
            max(b.high) OVER h / a.close - 1 AS best_return, min(b.low) OVER h / a.close - 1 AS worst_return
        FROM opened a JOIN days b ON b.code = a.code AND b.position - a.position BETWEEN 1 AND 20
        WHERE a.close > 0 AND a.atr_14 > 0 WINDOW h AS (PARTITION BY a.row_id ORDER BY b.position)
    ), exits AS (
        FROM held WHERE outcome IS NOT NULL QUALIFY exit_bars = min(exit_bars) OVER (PARTITION BY row_id)
    )
    SELECT code, date, close, atr_14, exits.* EXCLUDE (row_id) FROM opened LEFT JOIN exits USING (row_id)"""

BREAKOUT_SPANS = f"""
    WITH {_CLEAN_DAYS_CTE}
    SELECT a.code, a.date, a.close, min(a.position - b.position) FILTER (b.close >= a.close) AS highest_in,
        min(a.position - b.position) FILTER (b.close <= a.close) AS lowest_in
    FROM days a LEFT JOIN days b ON b.code = a.code AND b.position < a.position GROUP BY ALL"""

_ADJUSTED_SERIES = f"""
    SELECT row_id, code, date, a.high, a.low, a.close, volume
    FROM ({BARS_CLEAN}) JOIN ({BARS_FORWARD_ADJUST}) a USING (code, date)
    SEMI JOIN trade_calendar ON cal_date = date AND is_open"""

ADJUSTED_FEATURE_TABLE = f"""
    WITH base AS MATERIALIZED ({_ADJUSTED_SERIES}), averaged AS (
        SELECT *, {rolling("avg", "close", 5)} AS ma_5, {rolling("avg", "close", 10)} AS ma_10 FROM base {SERIES_WINDOW}
    )
    SELECT b.date, b.code, close, volume, ma_5, ma_10, macd, macd_signal, macd_hist, rsi, atr_14, future_return,
        if(round(future_return, 8) >= 0.02::DOUBLE, 1, 0)::BIGINT AS label
    FROM averaged b {expand_template("JOIN (@) USING (row_id)", [build_sql("FROM base") for build_sql in (macd, rsi, atr, targets)], " ")}
    WHERE rows_after >= 5"""

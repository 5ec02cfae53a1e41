"""DuckDB SQL reference implementations of the market queries."""

from factorloom.plans.shared_sql import SERIES_WINDOW, DATED_BARS, TODAY, exchange

_RETURNS = f"""
    SELECT code, date, amount, if(close > 0 AND lag(close) OVER w > 0, close / lag(close) OVER w - 1, NULL) AS gain
    FROM ({DATED_BARS}) {SERIES_WINDOW}"""

MARKET_BREADTH = f"""
    SELECT date, coalesce(venue, 'ALL') AS exchange, count(*) AS symbols, count(*) FILTER (gain > 0) AS advancers,
        count(*) FILTER (gain < 0) AS decliners, count(*) FILTER (gain = 0) AS unchanged,
        avg(gain) AS mean_return, median(gain) AS median_return, sum(amount) AS amount
    FROM (SELECT *, {exchange("code")} AS venue FROM ({_RETURNS})) GROUP BY date, ROLLUP (venue)"""

ROLLING_MARKET_BETA = f"""
    SELECT code, date, market_return,
        if(var_samp(market_return) OVER recent < 1e-12, NULL, regr_slope(gain, market_return) OVER recent) AS beta,
        avg(gain) OVER recent - beta * avg(market_return) OVER recent AS alpha
    FROM (SELECT *, avg(gain) OVER (PARTITION BY date) AS market_return FROM ({_RETURNS}) WHERE gain IS NOT NULL)
    WINDOW recent AS (PARTITION BY code ORDER BY date ROWS 59 PRECEDING) QUALIFY count(*) OVER recent = 60"""

LIQUIDITY_LEADERS = f"""
    SELECT month, (row_number() OVER (PARTITION BY month ORDER BY total_amount DESC, code))::INT AS position,
        code, total_amount, bar_days, total_amount / sum(total_amount) OVER (PARTITION BY month) AS market_share
    FROM (SELECT date_trunc('month', date)::DATE AS month, code, sum(amount) AS total_amount, count(*) AS bar_days
          FROM ({DATED_BARS}) WHERE amount > 0 GROUP BY ALL)
    QUALIFY position <= 20"""

CORRELATED_PEERS = f"""
    WITH members AS (
        FROM industry_members WHERE effective_date <= {TODAY}
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY effective_date DESC, row_id DESC) = 1
    ), moves AS (FROM ({_RETURNS}) JOIN members USING (code) WHERE gain IS NOT NULL)
    SELECT a.code AS code_a, b.code AS code_b, industry, count(*) AS shared_days, corr(a.gain, b.gain) AS correlation
    FROM moves a JOIN moves b USING (industry, date) WHERE a.code < b.code GROUP BY ALL
    HAVING shared_days >= 60 AND correlation >= 0.4 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)"""

CORRELATION_CLUSTERS = f"""
    WITH RECURSIVE edges AS (
        SELECT unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS peer FROM ({CORRELATED_PEERS})
    ), reached AS (
        SELECT DISTINCT code, code AS other FROM daily_bars
        UNION SELECT r.code, e.peer FROM reached r JOIN edges e ON e.code = r.other
    )
    SELECT code, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size,
        (SELECT count(*) FROM edges e WHERE e.code = c.code) AS links
    FROM (SELECT code, min(other) AS cluster FROM reached GROUP BY code) c"""

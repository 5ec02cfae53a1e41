"""DuckDB SQL reference implementations of the bar queries."""

from factorloom.plans.master_sql import MASTER_HISTORY
from factorloom.plans.shared_sql import (
    VIOLATED_RULES,
    SERIES_WINDOW,
    CURRENT_MASTER,
    DATED_BARS,
    TODAY,
    day,
    expand_template,
    pad_code,
    series,
)
from factorloom.schemas import MEASURES, PRICES


def rule_violations_sql(bars_table: str) -> str:
    return f"""
        FROM (SELECT row_id, code, date, unnest([1, 2, 3, 4, 5, 6]) AS rule_no, unnest({VIOLATED_RULES}) AS rule
              FROM ({series(bars_table)}))
        WHERE rule IS NOT NULL"""


def all_violations_sql(bars_table: str) -> str:
    """Return SQL for all rule violations, including rows with an invalid date as rule 0."""
    return f"""
        ({rule_violations_sql(bars_table)}) UNION ALL
        SELECT row_id, code, NULL, 0, 'bad_date' FROM {bars_table} WHERE date IS NOT NULL AND {day("date")} IS NULL"""


def accepted(bars_table: str) -> str:
    return f"FROM ({series(bars_table)}) ANTI JOIN ({all_violations_sql(bars_table)}) USING (code)"


BARS_RULE_VIOLATIONS = rule_violations_sql("daily_bars")

BARS_VALIDATE = f"""
    SELECT code, coalesce(rule, 'ok') AS status, coalesce(len(ids), 0) AS bad_rows,
        coalesce(ids[:3], []) AS sample_row_ids
    FROM (SELECT DISTINCT code FROM daily_bars) LEFT JOIN (
        SELECT code, rule, list(row_id ORDER BY date NULLS LAST, row_id) AS ids FROM ({all_violations_sql("daily_bars")})
        GROUP BY code, rule, rule_no QUALIFY rule_no = min(rule_no) OVER (PARTITION BY code)
    ) USING (code)"""

BARS_CLEAN = f"""
    SELECT row_id, code, date, row_number() OVER w - 1 AS position, {expand_template("@", MEASURES)}
    FROM ({accepted("daily_bars")}) {SERIES_WINDOW}"""

STORE_FRESHNESS = f"""
    SELECT code, coalesce(days, 0) AS bar_days, first_date, last_date,
        CASE WHEN listed IS NULL THEN 'orphan' WHEN bar_days = 0 THEN 'missing'
            WHEN last_date < {TODAY} - 7 THEN 'stale' ELSE 'fresh' END AS status
    FROM (SELECT code, count(date) AS days, min(date) AS first_date, max(date) AS last_date
          FROM ({series()}) GROUP BY code)
    FULL JOIN (SELECT DISTINCT {pad_code("code")} AS code, true AS listed FROM ({CURRENT_MASTER}) WHERE code IS NOT NULL)
        USING (code)"""

BARS_DUPLICATE_CONFLICTS = f"""
    SELECT code, date, count(*) AS copies, count(DISTINCT [{expand_template("@", MEASURES)}]) AS variants,
        min(row_id) AS kept_row_id, min(close) AS min_close, max(close) AS max_close
    FROM (SELECT row_id, code, {day("date")} AS date, {expand_template("if(isfinite(@), @, NULL) AS @", MEASURES)} FROM daily_bars)
    WHERE date IS NOT NULL GROUP BY code, date HAVING copies > 1"""

BARS_PRICE_BREAKS = f"""
    SELECT *, EXISTS (
        FROM adjust_factors a WHERE a.code = b.code AND a.ex_date > b.previous_date AND a.ex_date <= b.date
    ) AS explained
    FROM (SELECT code, date, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close, close,
            close - previous_close - change AS gap
          FROM ({DATED_BARS}) {SERIES_WINDOW}) b
    WHERE abs(gap) > 0.015::DOUBLE"""

BARS_FORWARD_ADJUST = f"""
    WITH actions AS (
        FROM adjust_factors QUALIFY row_id = max(row_id) OVER (PARTITION BY code, ex_date)
            AND isfinite(ratio) AND ratio > 0 AND ex_date <= {TODAY}
    )
    SELECT code, date, factor, {expand_template("@ * factor AS @", PRICES)} FROM (
        SELECT *, (SELECT coalesce(product(ratio), 1) FROM actions a WHERE a.code = b.code AND ex_date > date) AS factor
        FROM ({DATED_BARS}) b)"""

_TRADING_GRID = f"""
    WITH open_days AS (SELECT cal_date AS date FROM trade_calendar WHERE is_open),
    traded AS (FROM ({DATED_BARS}) SEMI JOIN open_days USING (date)),
    grid AS (
        SELECT code, date
        FROM (SELECT code, min(date) AS first_date, max(date) AS last_date FROM traded GROUP BY code)
        JOIN open_days ON date BETWEEN first_date AND last_date
    )
    FROM grid LEFT JOIN traded USING (code, date)"""

BARS_CALENDAR_ALIGN = f"""
    SELECT code, date, row_id IS NOT NULL AS has_bar, last_value(g.close IGNORE NULLS) OVER w AS close,
        max(date) FILTER (g.close IS NOT NULL) OVER w AS close_date, if(has_bar, g.volume, 0) AS volume
    FROM ({_TRADING_GRID}) g {SERIES_WINDOW}"""

BARS_CALENDAR_GAPS = f"""
    SELECT code, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
    FROM (SELECT *, count(row_id) OVER w AS bars_so_far FROM ({_TRADING_GRID}) {SERIES_WINDOW})
    WHERE row_id IS NULL GROUP BY code, bars_so_far"""

SUSPENSION_PERIODS = f"""
    WITH periods AS (
        SELECT code, 'master:' || provider AS source, valid_from, valid_to, name AS value FROM ({MASTER_HISTORY})
        UNION ALL
        SELECT code, 'industry', effective_date,
            lead(effective_date) OVER (PARTITION BY code ORDER BY effective_date), industry
        FROM (FROM industry_members QUALIFY row_id = max(row_id) OVER (PARTITION BY code, effective_date))
    ), suspended_days AS (
        SELECT code, gap_start, gap_end, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS cal_date
        FROM ({BARS_CALENDAR_GAPS})
    )
    SELECT code, gap_start, gap_end, source, valid_from, valid_to, value,
        min(cal_date) AS overlap_start, max(cal_date) AS overlap_end, count(*) FILTER (is_open) AS trading_days
    FROM suspended_days JOIN periods USING (code) LEFT JOIN trade_calendar USING (cal_date)
    WHERE cal_date >= valid_from AND (valid_to IS NULL OR cal_date < valid_to) GROUP BY ALL"""

ACTIONS_IN_SUSPENSIONS = f"""
    SELECT a.*, gap_start, gap_end, missing_days, g.code IS NOT NULL AS suspended
    FROM adjust_factors a
    LEFT JOIN ({BARS_CALENDAR_GAPS}) g ON g.code = a.code AND ex_date BETWEEN gap_start AND gap_end"""

INDUSTRY_HALTS = f"""
    WITH absences AS (
        SELECT value AS industry, code, unnest(generate_series(overlap_start, overlap_end, INTERVAL 1 DAY))::DATE AS day
        FROM ({SUSPENSION_PERIODS}) WHERE source = 'industry' AND value IS NOT NULL
    ), halted AS (
        SELECT industry, day, day - row_number() OVER (PARTITION BY industry ORDER BY day)::INTEGER AS run
        FROM absences GROUP BY industry, day HAVING count(*) >= 2
    )
    SELECT industry, min(day) AS halt_start, max(day) AS halt_end, count(DISTINCT code) AS codes,
        count(DISTINCT day) FILTER (is_open) AS trading_days
    FROM halted JOIN absences USING (industry, day) LEFT JOIN trade_calendar ON cal_date = day GROUP BY industry, run"""

EX_DATE_RECOVERIES = f"""
    WITH days AS MATERIALIZED (
        SELECT code, date, a.close FROM ({BARS_CLEAN}) JOIN ({BARS_FORWARD_ADJUST}) a USING (code, date)
    ), events AS (
        FROM adjust_factors QUALIFY row_id = max(row_id) OVER (PARTITION BY code, ex_date)
            AND isfinite(ratio) AND ratio > 0 AND ex_date <= {TODAY}
    ), priced AS (
        SELECT code, ex_date, ratio, arg_max(close, date) / ratio AS old_close
        FROM events JOIN days USING (code) WHERE date < ex_date AND close IS NOT NULL GROUP BY code, ex_date, ratio
    ), recovered AS (
        SELECT p.*, min(date) FILTER (close >= old_close * (1 - 1e-12)) AS recovered_date
        FROM priced p LEFT JOIN days d ON d.code = p.code AND date >= ex_date GROUP BY ALL
    )
    SELECT r.*, count(date) FILTER (date IS DISTINCT FROM recovered_date) AS bars_waited,
        min(close / old_close - 1) AS worst_return
    FROM recovered r LEFT JOIN days d ON d.code = r.code AND date BETWEEN ex_date AND coalesce(recovered_date, date)
    GROUP BY ALL"""

BARS_RESAMPLE = f"""
    SELECT frequency, code, period_start, max(date) AS last_date, count(*) AS bar_days,
        any_value(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
        any_value(close ORDER BY date DESC) AS close, {expand_template("sum(@) AS @", ("volume", "amount", "turnover"))}
    FROM (SELECT *, unnest(['1w', '1mo']) AS frequency,
            unnest([date_trunc('week', date), date_trunc('month', date)])::DATE AS period_start
          FROM ({DATED_BARS}))
    GROUP BY frequency, code, period_start"""

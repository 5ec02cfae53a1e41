"""DuckDB reference SQL for the final results of the streaming queries."""

from factorloom.plans.factors_sql import features_sql, targets
from factorloom.plans.refresh_sql import FETCH_COVERAGE, TYPED_RESPONSES
from factorloom.plans.shared_sql import (
    VIOLATED_RULES,
    DATED_BARS,
    expand_template,
    pad_code,
)
from factorloom.schemas import MEASURES

_FETCHES = f"""
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), {pad_code("symbol")} AS code
    FROM bar_fetches"""

STREAM_BARS_UPSERT = f"""
    SELECT code, date, row_id, make_timestamp(epoch_us(r.fetched_at)) AS fetched_at, {expand_template("@", MEASURES)}
    FROM ({TYPED_RESPONSES}) r WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY r.fetched_at DESC, row_id DESC) = 1"""

STREAM_BARS_QUARANTINE = f"""
    SELECT row_id, fetch_id, code, raw_date,
        CASE WHEN date IS NULL THEN 'bad_date'
            WHEN {expand_template("@ IS NULL AND raw_@ IS NOT NULL", MEASURES, " OR ")} THEN 'bad_number'
            ELSE list_any_value({VIOLATED_RULES}) END AS reason
    FROM ({TYPED_RESPONSES}) WHERE reason IS NOT NULL"""

STREAM_FETCH_COVERAGE = FETCH_COVERAGE

STREAM_LATEST_INDICATORS = f"""
    SELECT code, date, count(*) OVER (PARTITION BY code) AS bar_days, close, macd, macd_signal, macd_hist, rsi, atr_14
    FROM ({features_sql(DATED_BARS)}) QUALIFY date = max(date) OVER (PARTITION BY code)"""

STREAM_MATURED_LABELS = f"SELECT * EXCLUDE (row_id, rows_after) FROM ({targets(DATED_BARS)}) WHERE rows_after >= 5"

STREAM_FETCH_HEALTH = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS requests,
        count(error_text) AS errors, errors / requests AS error_rate,
        avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
    FROM ({_FETCHES}) GROUP BY window_start"""

STREAM_RETRY_SESSIONS = f"""
    WITH paused AS (
        SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY code ORDER BY fetched_at, fetch_id) AS pause
        FROM ({_FETCHES})
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 600 SECOND)
            OVER (PARTITION BY code ORDER BY fetched_at, fetch_id) AS session
        FROM paused
    )
    SELECT code, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS attempts,
        count(error_text) AS errors, last(error_text IS NULL ORDER BY fetched_at, fetch_id) AS ended_ok
    FROM numbered GROUP BY code, session"""

STREAM_SILENT_SYMBOLS = f"""
    SELECT code, fetch_id, fetched_at AS silent_since, fetched_at + INTERVAL 1800 SECOND AS alert_at,
        lead(fetched_at) OVER (PARTITION BY code ORDER BY fetched_at, fetch_id) AS resumed_at,
        error_text IS NOT NULL AS after_error
    FROM ({_FETCHES}) QUALIFY coalesce(resumed_at, max(fetched_at) OVER ()) > alert_at"""

REQUEST_SILENCES = STREAM_SILENT_SYMBOLS

"""DuckDB reference SQL for the refresh queries."""

from factorloom.plans.shared_sql import (
    CURRENT_MASTER,
    DATED_BARS,
    MEASURES_WITHOUT_NAN,
    TODAY,
    parse_flexible_date,
    day,
    expand_template,
    json_object_or_null,
    pad_code,
    series,
)
from factorloom.schemas import MEASURES

REQUESTED_MASTER = f"""
    SELECT row_id, {pad_code("code")} AS code, name, list_date FROM ({CURRENT_MASTER}) m
    WHERE {pad_code("m.code")} IN (SELECT {pad_code("symbol")} FROM bar_fetches)"""

UNIVERSE_TOP = f"""
    SELECT row_number() OVER (ORDER BY code, row_id) AS position, * FROM ({REQUESTED_MASTER}) QUALIFY position <= 100"""

_PARSE_NUMBER_TEMPLATE = r"""if(
    regexp_full_match(raw_@, ' *[-+]?([0-9]+|[0-9]+\.[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *')
        AND isfinite(try_cast(raw_@ AS DOUBLE)), try_cast(raw_@ AS DOUBLE), NULL) AS @"""

TYPED_RESPONSES = f"""
    SELECT DISTINCT *, {pad_code("symbol")} AS code, {parse_flexible_date("raw_date")} AS date, {expand_template(_PARSE_NUMBER_TEMPLATE, MEASURES)}
    FROM raw_bars"""

BARS_NORMALIZE = f"SELECT row_id, fetch_id, code, date::VARCHAR AS date, {expand_template('@', MEASURES)} FROM ({TYPED_RESPONSES})"


def refresh_ctes(master_query: str = CURRENT_MASTER) -> str:
    """Build a WITH clause with one CTE per refresh step for the securities in ``master_query``."""
    return f"""
    WITH windows AS (
        SELECT code, list_date,
            CASE WHEN listed > earliest THEN listed WHEN listed <= earliest THEN earliest END AS start_date,
            if(listed IS NULL, NULL, {TODAY}) AS end_date
        FROM (SELECT row_id, {pad_code("code")} AS code, list_date, {day("list_date")} AS listed,
                ({TODAY} - INTERVAL 5 YEAR)::DATE AS earliest
              FROM ({master_query}))
        WHERE code IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY code)
    ), attempts AS (
        SELECT DISTINCT f.*, w.* FROM bar_fetches f JOIN windows w ON w.code = {pad_code("f.symbol")}
        WHERE start_date IS NOT NULL
    ), delivered AS (
        SELECT r.* REPLACE (a.code AS code) FROM ({TYPED_RESPONSES}) r JOIN attempts a USING (fetch_id)
        WHERE (r.date BETWEEN start_date AND end_date) IS NOT FALSE
    ), coverage AS (
        SELECT fetch_id, code, fetched_at, coalesce(size, 0) AS bar_rows, first_date, last_date,
            CASE WHEN error_text IS NOT NULL THEN 'provider_error' WHEN size IS NULL THEN 'empty'
                WHEN list_contains(headers, '日期') IS NOT TRUE THEN 'no_date_column'
                WHEN first_date IS NULL THEN 'no_valid_dates' WHEN first_date > start_date + 7 THEN 'starts_late'
                WHEN last_date < end_date - 7 THEN 'ends_early' ELSE 'covered' END AS outcome
        FROM attempts LEFT JOIN (
            SELECT fetch_id, count(*) AS size, min(date) AS first_date, max(date) AS last_date
            FROM delivered GROUP BY ALL
        ) USING (fetch_id)
    ), latest AS (
        FROM coverage QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ), outcomes AS (
        SELECT code,
            CASE WHEN start_date IS NULL THEN 'skipped' WHEN outcome = 'covered' THEN 'saved' ELSE 'failed' END
                AS status,
            if(start_date IS NULL, 'invalid_list_date', nullif(coalesce(outcome, 'no_fetch'), 'covered')) AS reason,
            fetch_id, if(outcome = 'covered', bar_rows, 0) AS saved_rows
        FROM windows LEFT JOIN latest USING (code)
    ), fetched AS (
        SELECT row_id, code, date::VARCHAR AS date, {expand_template("@", MEASURES)} FROM delivered
        WHERE fetch_id IN (SELECT fetch_id FROM outcomes WHERE status = 'saved')
    ), store AS (
        SELECT 'fetched' AS origin, * FROM fetched
        UNION ALL SELECT 'stored', row_id, code, date, {MEASURES_WITHOUT_NAN}
        FROM daily_bars ANTI JOIN fetched USING (code)
    )"""


REFRESH_WINDOWS = f"{refresh_ctes()} FROM windows"
FETCH_COVERAGE = f"{refresh_ctes()} SELECT * EXCLUDE (fetched_at) FROM coverage"
BARS_REFRESH = f"{refresh_ctes()} FROM outcomes"
BARS_STORE_REPLACE = f"{refresh_ctes()} FROM store"

FAILURES_WITHOUT_MESSAGES = f"""
    {refresh_ctes()}
    SELECT code, status, reason, fetch_id, w.list_date, error_text, first_date, last_date,
        CASE reason WHEN 'starts_late' THEN w.start_date + 7 WHEN 'ends_early' THEN w.end_date - 7 END AS limit_date
    FROM outcomes JOIN windows w USING (code)
    LEFT JOIN latest USING (code, fetch_id) LEFT JOIN attempts USING (code, fetch_id) WHERE status <> 'saved'"""

REFRESH_REPORT = f"""
    SELECT {TODAY} AS today, {expand_template("count(*) FILTER (status = '@') AS @_count", ("saved", "skipped", "failed"))},
        {expand_template("coalesce(list(code ORDER BY code) FILTER (status = '@'), []) AS @_codes", ("skipped", "failed"))},
        {expand_template("coalesce(list(reason ORDER BY code) FILTER (status = '@'), []) AS @_reasons", ("skipped", "failed"))}
    FROM ({BARS_REFRESH})"""

_REPORTS = f"""
    SELECT *, {day("(report ->> 'today')")} AS today
    FROM (SELECT audit_id, {json_object_or_null("body")} AS report FROM refresh_audits) WHERE today IS NOT NULL"""

CODES_TO_RETRY = f"""
    SELECT DISTINCT {pad_code("code")} AS code FROM (
        SELECT unnest(report ->> '$.failed_codes[*]') AS code
        FROM (FROM ({_REPORTS}) QUALIFY today = max(today) OVER ())
    ) WHERE code IS NOT NULL"""

REFRESH_RETRY_FAILED = (
    f"FROM ({BARS_REFRESH}) SEMI JOIN ({CODES_TO_RETRY}) USING (code)"
)

REFRESH_FAILURE_HISTORY = f"""
    WITH mentions AS (
        SELECT *, true AS failed, unnest(report ->> '$.failed_codes[*]') AS code FROM ({_REPORTS})
        UNION ALL SELECT *, false, unnest(report ->> '$.skipped_codes[*]') FROM ({_REPORTS})
    )
    SELECT code, count(DISTINCT today) FILTER (failed) AS failed_days,
        count(DISTINCT today) FILTER (NOT failed) AS skipped_days,
        min(today) FILTER (failed) AS first_failed, max(today) FILTER (failed) AS last_failed,
        first(try_cast(report -> 'failed_reasons' AS MAP(VARCHAR, VARCHAR))[code] ORDER BY today DESC, audit_id DESC)
            FILTER (failed) AS last_reason
    FROM mentions WHERE code IS NOT NULL GROUP BY code"""

BARS_RESTATEMENTS = f"""
    {refresh_ctes()}, compared AS (
        SELECT code, date, o.row_id AS old_id, n.row_id AS new_id, abs(o.close - n.close) > 0.005::DOUBLE AS restated
        FROM ({DATED_BARS}) o FULL JOIN (FROM ({series("fetched")}) WHERE date IS NOT NULL) n USING (code, date)
    )
    SELECT code, count(*) FILTER (old_id IS NULL) AS new_days, count(*) FILTER (new_id IS NULL) AS dropped_days,
        count(*) FILTER (old_id IS NOT NULL AND new_id IS NOT NULL) AS shared_days,
        count(*) FILTER (restated) AS restated_days,
        min(date) FILTER (restated) AS first_restated, max(date) FILTER (restated) AS last_restated
    FROM compared WHERE code IN (SELECT code FROM outcomes WHERE status = 'saved') GROUP BY code"""

EXACT_LANDING_VOLUME = f"""
    SELECT coalesce(hour, 'ALL') AS period, count(*) AS delivered, count(DISTINCT code) AS symbols,
        count(DISTINCT (code, date)) FILTER (date IS NOT NULL) AS bars
    FROM (SELECT strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d %H') AS hour,
            {pad_code("symbol")} AS code, {parse_flexible_date("raw_date")} AS date
          FROM raw_bars)
    GROUP BY ROLLUP (hour)"""

FETCH_CONCURRENCY = """
    WITH flights AS (
        SELECT DISTINCT fetch_id, epoch_us(fetched_at) AS sent, sent + 1000::BIGINT * elapsed_ms AS answered
        FROM bar_fetches WHERE elapsed_ms > 0
    ), loads AS (
        SELECT moment, count(fetch_id) AS in_flight
        FROM (SELECT sent AS moment FROM flights UNION SELECT answered FROM flights)
        LEFT JOIN flights ON sent <= moment AND moment < answered GROUP BY moment
    ), steps AS (
        FROM loads QUALIFY in_flight IS DISTINCT FROM lag(in_flight) OVER (ORDER BY moment)
    )
    SELECT make_timestamp(moment) AS busy_from, make_timestamp(lead(moment) OVER (ORDER BY moment)) AS busy_until,
        in_flight
    FROM steps QUALIFY in_flight > 0"""

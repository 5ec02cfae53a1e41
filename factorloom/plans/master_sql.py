"""DuckDB SQL reference implementations of the security master queries."""

from factorloom.plans.shared_sql import (
    DATED_BARS,
    TODAY,
    parse_flexible_date,
    day,
    exchange,
    json_object_or_null,
    pad_code,
)

UNIONED_LISTINGS = f"""
    SELECT row_id, venue,
        entry ->> if(venue = 'SZ', 'A股代码', '证券代码') AS code,
        entry ->> if(venue = 'SZ', 'A股简称', '证券简称') AS name,
        entry ->> if(venue = 'SZ', 'A股上市日期', '上市日期') AS list_date
    FROM (SELECT *, {json_object_or_null("payload")} AS entry FROM exchange_listings)"""

LISTED_MASTER = f"""
    SELECT row_number() OVER (ORDER BY n.row_id, l.row_id) AS row_id, 'lists' AS provider, {TODAY} AS version_date,
        n.code, n.name, {exchange("n.code")} AS exchange, {parse_flexible_date("l.list_date")}::VARCHAR AS list_date
    FROM code_names n LEFT JOIN ({UNIONED_LISTINGS}) l ON l.code = n.code"""

MASTER_REFRESH_LISTS = f"SELECT code, name, exchange, list_date FROM ({LISTED_MASTER})"

PARSED_PAGES = rf"""
    SELECT *, if(page IS NULL, NULL, coalesce(json_array_length(page, '$.data.diff'), 0))::BIGINT AS entries
    FROM (SELECT *, regexp_extract(body, '(?s)\((.*)\)', 1) AS inner_text, {json_object_or_null("inner_text")} AS page
          FROM listing_pages)"""

LISTING_PAGE_AUDIT = f"""
    WITH landed AS (
        FROM ({PARSED_PAGES}) QUALIFY page_id = max(page_id) OVER (PARTITION BY crawl_id, page_no)
    ), expected AS (
        SELECT crawl_id, true AS is_expected, unnest(generate_series(1, greatest(1, max(
            ceil(coalesce(nullif(try_cast(page ->> '$.data.total' AS DOUBLE), 0), entries) / page_size)
        ) FILTER (page_no = 1 AND page_size > 0))::BIGINT))::INT AS page_no
        FROM landed GROUP BY crawl_id
    )
    SELECT crawl_id, page_no, page_id,
        CASE WHEN is_expected IS NULL THEN 'extra' WHEN page_id IS NULL THEN 'missing'
            WHEN page IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
        entries
    FROM expected FULL JOIN landed USING (crawl_id, page_no)"""

PAGE_ENTRIES = f"""
    SELECT page_id, crawl_id, page_no, place, entry ->> 'f12' AS f12, entry ->> 'f14' AS f14, entry ->> 'f26' AS f26
    FROM (SELECT *, unnest(range(entries))::INT AS place, unnest(json_extract(page, '$.data.diff[*]')) AS entry
          FROM ({PARSED_PAGES}))"""

SECURITY_COLUMNS_FROM_ENTRY = rf"""
    {pad_code("coalesce(f12, '')")} AS code,
    regexp_replace(coalesce(f14, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
    {exchange("coalesce(f12, '')")} AS exchange,
    {parse_flexible_date("f26")}::VARCHAR AS list_date"""

MASTER_REFRESH_PAGES = f"""
    WITH usable AS (
        SELECT page_id FROM ({LISTING_PAGE_AUDIT})
        QUALIFY status = 'ok' AND bool_and(status IN ('ok', 'extra')) OVER (PARTITION BY crawl_id)
    )
    SELECT crawl_id, row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, place) AS position, {SECURITY_COLUMNS_FROM_ENTRY}
    FROM ({PAGE_ENTRIES}) JOIN usable USING (page_id)"""

MASTER_SYMBOLS = f"""
    SELECT row_id, provider, {pad_code("code")} AS symbol, name, {exchange("code")} AS inferred_exchange
    FROM securities QUALIFY version_date = max(version_date) OVER (PARTITION BY provider)"""


def rule_counts_sql(masters: str, group_keys: str) -> str:
    """Build SQL that evaluates every structural rule, grouped by ``group_keys`` (which may be a constant)."""
    return f"""
        SELECT * EXCLUDE (n), if(rule IN ('unknown_exchange', 'missing_list_date'), 'warning', 'error') AS level, n,
            if(rule = 'row_count', n NOT BETWEEN 4001 AND 6499, n > 0) AS fired
        FROM (
            SELECT {group_keys}, count(*) AS row_count,
                count(*) - count(DISTINCT [code]) AS duplicate_code,
                count(*) FILTER (code IS NULL) AS null_code,
                count(*) FILTER (name IS NULL) AS null_name,
                count(*) FILTER (regexp_full_match(code, '[0-9]{{6}}') IS NOT TRUE) AS code_format,
                count(*) FILTER ((exchange IN ('SH', 'SZ', 'BJ', 'UNKNOWN')) IS NOT TRUE) AS exchange_value,
                count(*) FILTER (exchange IS DISTINCT FROM {exchange("code")}) AS exchange_mismatch,
                count(*) FILTER ({day("list_date")} > {TODAY}) AS future_list_date,
                count(*) FILTER (exchange = 'UNKNOWN') AS unknown_exchange,
                count(*) FILTER ({day("list_date")} IS NULL) AS missing_list_date
            FROM {masters} GROUP BY ALL
        ) UNPIVOT (n FOR rule IN (row_count, duplicate_code, null_code, null_name, code_format, exchange_value,
            exchange_mismatch, future_list_date, unknown_exchange, missing_list_date))"""


def cleaned(masters: str) -> str:
    """Build SQL that selects the rows kept by normal (non-strict) cleaning."""
    return f"""
        SELECT * FROM {masters}
        QUALIFY row_id = min(row_id) OVER (PARTITION BY provider, version_date, code)
            AND name IS NOT NULL AND regexp_full_match(code, '[0-9]{{6}}') AND exchange = {exchange("code")}
            AND ({day("list_date")} > {TODAY}) IS NOT TRUE"""


MASTER_VALIDATE = f"SELECT * EXCLUDE (fired) FROM ({rule_counts_sql('securities', 'provider, version_date')}) WHERE fired"

MASTER_CLEAN = f"SELECT *, {day('list_date')} IS NOT NULL AS kept_strict FROM ({cleaned('securities')})"

MASTER_CLEAN_DRY_RUN = f"""
    SELECT provider, version_date, strict, count(*) AS row_count_before,
        count(*) FILTER (stays) AS row_count_after, count(*) FILTER (NOT stays) AS removed_count,
        coalesce(list(code ORDER BY code) FILTER (NOT stays AND code IS NOT NULL), []) AS removed_codes
    FROM (
        SELECT s.*, unnest([false, true]) AS strict, unnest([kept_strict IS NOT NULL, kept_strict IS TRUE]) AS stays
        FROM securities s LEFT JOIN ({MASTER_CLEAN}) c USING (row_id)
    ) GROUP BY ALL"""

MASTER_REFRESH_TO_CLEAN = f"""
    WITH refreshed AS ({LISTED_MASTER}), kept AS ({cleaned("refreshed")})
    ({rule_counts_sql("refreshed", "'refreshed' AS stage")}) UNION ALL ({rule_counts_sql("kept", "'cleaned' AS stage")})"""

VERSION_PAIRS = """
    SELECT provider, version_date, lag(version_date) OVER w AS previous_date,
        CASE WHEN has_null OR lag(has_null) OVER w THEN 'null_code'
            WHEN repeats OR lag(repeats) OVER w THEN 'repeated_code' ELSE 'compared' END AS status,
        size AS current_rows, lag(size) OVER w AS previous_rows
    FROM (SELECT provider, version_date, count(*) AS size, bool_or(code IS NULL) AS has_null,
            count(DISTINCT code) < count(code) AS repeats
          FROM securities GROUP BY ALL)
    WINDOW w AS (PARTITION BY provider ORDER BY version_date) QUALIFY previous_date IS NOT NULL"""

_VERSION_COMPARISON_CTES = f"""
    pairs AS (FROM ({VERSION_PAIRS}) WHERE status = 'compared'),
    entries AS (SELECT provider, version_date, code, name, {parse_flexible_date("list_date")}::VARCHAR AS listed FROM securities),
    newer AS (SELECT e.* FROM entries e JOIN pairs USING (provider, version_date)),
    older AS (
        SELECT e.* REPLACE (p.version_date AS version_date)
        FROM entries e JOIN pairs p ON p.provider = e.provider AND p.previous_date = e.version_date
    ),
    in_both AS (
        SELECT provider, version_date, code, o AS was, n AS now
        FROM older o JOIN newer n USING (provider, version_date, code)
    )"""

SHARED_CODES = (
    f"WITH {_VERSION_COMPARISON_CTES} SELECT provider, version_date, code FROM in_both"
)

MASTER_DIFF = f"""
    WITH {_VERSION_COMPARISON_CTES}
    SELECT provider, version_date, code, 'added' AS kind, NULL::VARCHAR AS old_value, name AS new_value
    FROM newer ANTI JOIN older USING (provider, version_date, code)
    UNION ALL SELECT provider, version_date, code, 'removed', name, NULL
    FROM older ANTI JOIN newer USING (provider, version_date, code)
    UNION ALL SELECT provider, version_date, code, 'name_changed', was.name, now.name
    FROM in_both WHERE was.name IS DISTINCT FROM now.name
    UNION ALL SELECT provider, version_date, code, 'list_date_changed', was.listed, now.listed
    FROM in_both WHERE was.listed IS DISTINCT FROM now.listed"""

MASTER_DRIFT = f"""
    WITH counts AS (
        SELECT provider, version_date,
            count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'removed') AS removed,
            count(*) FILTER (kind = 'name_changed') AS name_changed,
            count(*) FILTER (kind = 'list_date_changed') AS list_date_changed
        FROM ({VERSION_PAIRS}) LEFT JOIN ({MASTER_DIFF}) USING (provider, version_date)
        WHERE status = 'compared' GROUP BY ALL
    )
    SELECT provider, version_date, previous_date, status, current_rows - added AS shared,
        added, removed, name_changed, list_date_changed,
        100 * removed > previous_rows AS removed_alarm, 100 * added > current_rows AS added_alarm,
        name_changed > 100 AS name_alarm, list_date_changed > 0 AS list_date_alarm
    FROM ({VERSION_PAIRS}) LEFT JOIN counts USING (provider, version_date)"""

MASTER_ISSUES = f"""
    WITH drift AS ({MASTER_DRIFT})
    ({MASTER_VALIDATE})
    UNION ALL SELECT provider, version_date, 'not_compared', 'warning', NULL FROM drift WHERE status <> 'compared'
    UNION ALL SELECT provider, version_date, 'codes_removed', 'error', removed FROM drift WHERE removed_alarm
    UNION ALL SELECT provider, version_date, 'codes_added', 'warning', added FROM drift WHERE added_alarm
    UNION ALL SELECT provider, version_date, 'names_changed', 'warning', name_changed FROM drift WHERE name_alarm
    UNION ALL SELECT provider, version_date, 'list_dates_changed', 'warning', list_date_changed
    FROM drift WHERE list_date_alarm"""

MASTER_VALIDATE_VERDICT = f"""
    WITH issues AS (
        SELECT provider, version_date,
            count(*) FILTER (level = 'error') AS hard, count(*) FILTER (level = 'warning') AS soft
        FROM ({MASTER_ISSUES}) GROUP BY ALL
    ), totals AS (
        SELECT provider, version_date, strict, row_count, coalesce(hard, 0) AS own_errors,
            coalesce(soft, 0) + if(strict AND changed, 1, 0) AS warnings
        FROM (SELECT provider, version_date, count(*) AS row_count, unnest([false, true]) AS strict
              FROM securities GROUP BY provider, version_date)
        LEFT JOIN issues USING (provider, version_date)
        LEFT JOIN (SELECT DISTINCT provider, version_date, true AS changed FROM ({MASTER_DIFF}))
            USING (provider, version_date)
    )
    SELECT provider, version_date, strict, row_count, own_errors + if(strict, warnings, 0) AS errors, warnings,
        errors = 0 AS passed
    FROM totals"""

_DEDUPLICATED_SECURITIES = """
    SELECT * FROM securities WHERE code IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY provider, version_date, code)"""

MASTER_HISTORY = f"""
    WITH versions AS (
        SELECT *, row_number() OVER (PARTITION BY provider ORDER BY version_date) AS number
        FROM (SELECT DISTINCT provider, version_date FROM securities)
    ), islands AS (
        SELECT *, number - row_number() OVER (
            PARTITION BY provider, code, name, exchange, list_date ORDER BY number) AS island
        FROM ({_DEDUPLICATED_SECURITIES}) JOIN versions USING (provider, version_date)
    ), runs AS (
        SELECT provider, code, name, exchange, list_date, island,
            min(version_date) AS valid_from, max(number) + 1 AS number
        FROM islands GROUP BY ALL
    )
    SELECT provider, code, valid_from, version_date AS valid_to, name, exchange, list_date
    FROM runs LEFT JOIN versions USING (provider, number)"""

PROVIDER_RECONCILE = f"""
    WITH newest AS (
        SELECT row_id, provider, {pad_code("code")} AS code, name, {day("list_date")} AS listed FROM securities
        QUALIFY version_date = max(version_date) OVER (PARTITION BY provider)
    ), firsts AS (
        FROM newest WHERE code IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY provider, code)
    )
    SELECT code,
        CASE WHEN p.row_id IS NULL THEN 'lists_only' WHEN l.row_id IS NULL THEN 'pages_only' ELSE 'both' END
            AS presence,
        l.name AS lists_name, p.name AS pages_name, l.listed AS lists_date, p.listed AS pages_date,
        if(presence = 'both', l.name IS DISTINCT FROM p.name, NULL) AS name_differs,
        if(presence = 'both', l.listed IS DISTINCT FROM p.listed, NULL) AS date_differs
    FROM (FROM firsts WHERE provider = 'lists') l FULL JOIN (FROM firsts WHERE provider = 'pages') p USING (code)"""

BARS_WITH_MASTER_ASOF = f"""
    SELECT b.code, b.date, b.close, v.version_date, m.row_id IS NOT NULL AS in_master, m.name, m.exchange
    FROM ({DATED_BARS}) b
    ASOF LEFT JOIN (SELECT DISTINCT version_date FROM securities WHERE provider = 'lists') v
        ON b.date >= v.version_date
    LEFT JOIN ({_DEDUPLICATED_SECURITIES}) m ON m.provider = 'lists' AND m.version_date = v.version_date AND m.code = b.code"""

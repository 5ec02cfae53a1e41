"""DuckDB reference SQL for the snapshot queries."""

from factorloom.plans.inputs import AS_OF
from factorloom.plans.shared_sql import (
    CURRENT_MASTER,
    MEASURES_WITHOUT_NAN,
    day,
    json_object_or_null,
    pad_code,
)

BAR_SUMMARY = f"""
    SELECT count(DISTINCT code) AS symbol_count, coalesce(list_sort(list(DISTINCT code)), []) AS symbols,
        min({day("date")})::VARCHAR AS start_date, max({day("date")})::VARCHAR AS end_date
    FROM daily_bars"""

SNAPSHOT_PUBLISH = f"""
    SELECT unnest(['{AS_OF}T180000', 'latest']) AS snapshot_name,
        'lists' AS metadata_provider, 'qfq' AS adjust, '1d' AS frequency, *,
        (SELECT count(*) FROM ({CURRENT_MASTER})) AS master_rows, (SELECT count(*) FROM daily_bars) AS bar_rows
    FROM ({BAR_SUMMARY})"""

SNAPSHOT_SYMBOLS = f"""
    SELECT code, count(*) AS bar_rows, min({day("date")}) AS first_date, max({day("date")}) AS last_date
    FROM daily_bars GROUP BY code"""

LISTED_SYMBOLS = f"""
    SELECT DISTINCT manifest_id, {pad_code("symbol")} AS code
    FROM (SELECT manifest_id, unnest({json_object_or_null("body")} ->> '$.symbols[*]') AS symbol FROM snapshot_manifests)
    WHERE symbol IS NOT NULL"""

MISSING_SYMBOLS = f"FROM ({LISTED_SYMBOLS}) ANTI JOIN daily_bars USING (code)"

SNAPSHOT_CHECK = f"""
    SELECT manifest_id, snapshot_name,
        CASE WHEN {json_object_or_null("body")} IS NULL THEN 'unreadable' WHEN listed IS NULL THEN 'no_symbols'
            WHEN missing IS NOT NULL THEN 'missing_bars' ELSE 'ok' END AS status,
        if(status = 'unreadable', NULL, coalesce(listed, 0)) AS symbol_count,
        if(status = 'unreadable', NULL, coalesce(missing, [])) AS missing_symbols
    FROM snapshot_manifests
    LEFT JOIN (SELECT manifest_id, count(*) AS listed FROM ({LISTED_SYMBOLS}) GROUP BY ALL) USING (manifest_id)
    LEFT JOIN (SELECT manifest_id, list(code ORDER BY code) AS missing FROM ({MISSING_SYMBOLS}) GROUP BY ALL)
        USING (manifest_id)"""

SNAPSHOT_LOAD = f"""
    SELECT manifest_id, row_id, code, date, {MEASURES_WITHOUT_NAN}
    FROM ({LISTED_SYMBOLS}) JOIN daily_bars USING (code)
    WHERE manifest_id NOT IN (SELECT manifest_id FROM ({MISSING_SYMBOLS}))"""

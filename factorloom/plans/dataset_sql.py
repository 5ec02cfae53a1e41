"""DuckDB SQL reference implementations of the dataset queries."""

from factorloom.plans.bars_sql import accepted
from factorloom.plans.factors_sql import features_sql, targets
from factorloom.plans.master_sql import cleaned
from factorloom.plans.refresh_sql import refresh_ctes
from factorloom.plans.shared_sql import CURRENT_MASTER, HOLDOUT, SERIES, expand_template
from factorloom.schemas import FEATURES

FEATURE_LIST = expand_template("@", FEATURES)
IS_COMPLETE = expand_template("@ IS NOT NULL", FEATURES, " AND ")

_QUARTILES = expand_template("quantile_cont(@, [0.25, 0.5, 0.75]) AS q_@", FEATURES)
_SCALED = expand_template(
    "(@ - q_@[2]) / if(q_@[3] - q_@[1] < 2.22e-15, 1, q_@[3] - q_@[1]) AS @", FEATURES
)


def build_dataset_ctes(bars_table: str = "daily_bars") -> str:
    """Return the CTEs for each stage from ``bars_table`` to the scaled dataset."""
    return f"""
        valid AS MATERIALIZED ({accepted(bars_table)}),
        labelled AS MATERIALIZED (
            SELECT f.date, code, {FEATURE_LIST}, future_return, label, label_date, rows_after
            FROM ({features_sql("FROM valid")}) f JOIN ({targets("FROM valid")}) USING (code, row_id)
        ),
        unscaled AS (SELECT * EXCLUDE (label_date, rows_after) FROM labelled WHERE rows_after >= 5),
        complete AS (FROM unscaled WHERE {IS_COMPLETE}),
        quartiles AS (SELECT code, {_QUARTILES} FROM complete GROUP BY code),
        scaled AS (SELECT date, code, {_SCALED}, future_return, label FROM complete JOIN quartiles USING (code))"""


WITH_DATASET = f"WITH {build_dataset_ctes()}"

DATASET_BUILD = f"{WITH_DATASET} FROM unscaled"
FACTOR_DATASET = f"{WITH_DATASET} FROM scaled"

FACTOR_DATASET_RESUME = f"""
    {WITH_DATASET}
    SELECT code, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
        count(*) FILTER (label = 1) AS positives, avg(abs(macd)) AS mean_abs_macd
    FROM scaled GROUP BY code"""

NIGHTLY_RAW_TO_DATASET = f"{refresh_ctes(cleaned(f'({CURRENT_MASTER})'))}, {build_dataset_ctes('store')} FROM scaled"

STAGE_ROW_COUNTS = f"""
    {WITH_DATASET}, sizes AS (
        SELECT code, loaded, (SELECT count(*) FROM ({SERIES}) s WHERE s.code = b.code) AS days,
            {expand_template("(SELECT count(*) FROM @ s WHERE s.code = b.code) AS @_rows", ("valid", "unscaled", "complete"))}
        FROM (SELECT code, count(*) AS loaded FROM daily_bars GROUP BY code) b
    )
    SELECT code, loaded, loaded - days AS duplicates, days - valid_rows AS rejected,
        valid_rows - unscaled_rows AS tail_rows, unscaled_rows - complete_rows AS incomplete, complete_rows AS exported
    FROM sizes"""

DATASET_EXPORT_TOTALS = f"""
    SELECT count(*) FILTER (exported > 0) AS exported_codes, count(*) FILTER (rejected > 0) AS rejected_codes,
        count(*) - exported_codes - rejected_codes AS empty_codes, 0::BIGINT AS damaged_codes,
        coalesce(sum(COLUMNS(* EXCLUDE (code))), 0)::BIGINT
    FROM ({STAGE_ROW_COUNTS})"""

SCALER_FIT = f"""
    {WITH_DATASET}
    SELECT code, feature, n, q[2] AS center, if(q[3] - q[1] < 2.22e-15, 1, q[3] - q[1]) AS scale FROM (
        SELECT code, feature, count(*) AS n, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
        FROM complete UNPIVOT (value FOR feature IN ({FEATURE_LIST})) GROUP BY code, feature)"""

SCALER_TRANSFORM_HOLDOUT = f"""
    {WITH_DATASET}
    SELECT date, code, {_SCALED}, future_return, label
    FROM complete JOIN (SELECT code, {_QUARTILES} FROM complete WHERE date < {HOLDOUT} GROUP BY code) USING (code)
    WHERE date >= {HOLDOUT}"""

WALK_FORWARD_SCALING = f"""
    {WITH_DATASET}, by_quarter AS (SELECT *, date_trunc('quarter', date) AS quarter FROM complete), fits AS (
        SELECT code, quarter, count(*) AS fit_rows, {_QUARTILES}
        FROM (SELECT DISTINCT code, quarter FROM by_quarter) JOIN complete USING (code)
        WHERE date < quarter GROUP BY code, quarter HAVING fit_rows >= 20
    )
    SELECT date, code, {_SCALED}, future_return, label, fit_rows FROM by_quarter JOIN fits USING (code, quarter)"""

LATEST_FEATURES_SCALED = f"""
    {WITH_DATASET}, newest AS (FROM labelled QUALIFY date = max(date) OVER (PARTITION BY code) AND {IS_COMPLETE})
    SELECT code, date, {_SCALED} FROM newest JOIN quartiles USING (code)"""

WITH_FOLDS = f"""
    {WITH_DATASET}, blocks AS (
        SELECT (5 - from_end // size)::INT AS fold, min(date) AS first_date, max(date) AS last_date
        FROM (SELECT date, row_number() OVER (ORDER BY date DESC) - 1 AS from_end, count(*) OVER () // 6 AS size
              FROM (SELECT DISTINCT date FROM complete))
        WHERE from_end < 5 * size GROUP BY fold
    ), folds AS (
        SELECT fold, code, date, label_date, if(date >= first_date, 'test', 'train') AS role, label
        FROM (FROM labelled SEMI JOIN complete USING (code, date))
        JOIN blocks ON date BETWEEN first_date AND last_date OR label_date < first_date
    )"""

TIME_SERIES_FOLDS = f"{WITH_FOLDS} FROM folds"

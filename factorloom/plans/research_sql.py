"""DuckDB reference SQL for the research queries."""

from factorloom.plans.dataset_sql import FEATURE_LIST, WITH_DATASET
from factorloom.plans.shared_sql import HOLDOUT, expand_template
from factorloom.schemas import FEATURES


def _mean_rank(column: str, partition_by: str) -> str:
    over_clause = f"OVER (PARTITION BY {partition_by} ORDER BY round({column}, 8))"
    return f"(rank() {over_clause} + count(*) {over_clause}) / 2"


_UNPIVOTED_FEATURES_CTE = (
    f"cells AS (FROM complete UNPIVOT (value FOR feature IN ({FEATURE_LIST})))"
)

CROSS_SECTIONAL_RANKS = f"""
    {WITH_DATASET}
    SELECT date, code, {expand_template(f"{_mean_rank('@', 'date')} / count(*) OVER (PARTITION BY date) AS @", FEATURES)},
        future_return, label
    FROM complete"""

INDUSTRY_NEUTRAL_FEATURES = f"""
    {WITH_DATASET}, assigned AS (
        SELECT c.*, m.industry FROM complete c
        ASOF JOIN (FROM industry_members QUALIFY row_id = max(row_id) OVER (PARTITION BY code, effective_date)) m
            ON m.code = c.code AND c.date >= m.effective_date
    )
    SELECT date, code, {expand_template("@ - avg(@) OVER g AS @", FEATURES)}, future_return, label, industry,
        count(*) OVER g AS peers
    FROM assigned WHERE industry IS NOT NULL WINDOW g AS (PARTITION BY date, industry)"""

FACTOR_RANK_IC = f"""
    {WITH_DATASET}, {_UNPIVOTED_FEATURES_CTE}
    SELECT date, feature, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_ic
    FROM (SELECT *, {_mean_rank("value", "date, feature")} AS x, {_mean_rank("future_return", "date, feature")} AS y
          FROM cells WHERE future_return IS NOT NULL)
    GROUP BY date, feature HAVING n >= 5"""

FACTOR_QUINTILE_RETURNS = f"""
    {WITH_DATASET}, {_UNPIVOTED_FEATURES_CTE}
    SELECT feature, (1 + 5 * below // n)::INT AS quintile, count(*) AS row_count,
        avg(future_return) AS mean_return, avg(label) AS positive_rate
    FROM (SELECT *, rank() OVER (g ORDER BY round(value, 8)) - 1 AS below, count(*) OVER g AS n
          FROM cells WHERE future_return IS NOT NULL WINDOW g AS (PARTITION BY date, feature))
    WHERE n >= 5 GROUP BY feature, quintile"""

FEATURE_CORRELATIONS = f"""
    {WITH_DATASET}, cells AS (FROM scaled UNPIVOT (value FOR feature IN ({FEATURE_LIST}))),
    names AS (SELECT unnest([{expand_template("'@'", FEATURES)}]) AS name), measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS size,
            if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
        FROM cells a JOIN cells b USING (code, date) WHERE a.feature < b.feature GROUP BY ALL
    )
    SELECT feature_a, feature_b, coalesce(size, 0) AS n, correlation
    FROM (SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name)
    LEFT JOIN measured USING (feature_a, feature_b)"""

FEATURE_DRIFT = f"""
    {WITH_DATASET}, {_UNPIVOTED_FEATURES_CTE}, edges AS (
        SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
        FROM (
            SELECT feature, list_sort(list(round(value, 8))) AS ordered FROM cells WHERE date < {HOLDOUT} GROUP BY ALL
        )
    ), shares AS (
        SELECT feature, month, bin, count(*) AS n, (count(*) FILTER (own_bin = bin) + 1) / (n + 10) AS share
        FROM (SELECT feature, if(date < {HOLDOUT}, NULL, date_trunc('month', date)::DATE) AS month,
                len([cut FOR cut IN cuts IF cut < round(value, 8)]) AS own_bin, unnest(range(10)) AS bin
              FROM cells JOIN edges USING (feature))
        GROUP BY feature, month, bin
    )
    SELECT feature, a.month, a.n, sum((a.share - b.share) * ln(a.share / b.share)) AS psi
    FROM shares a JOIN shares b USING (feature, bin) WHERE a.month IS NOT NULL AND b.month IS NULL GROUP BY ALL"""

"""Shared fragments and helpers for the DuckDB reference SQL."""

from collections.abc import Iterable

from factorloom.plans.inputs import AS_OF, HOLDOUT_START
from factorloom.schemas import MEASURES

TODAY = f"DATE '{AS_OF}'"
HOLDOUT = f"DATE '{HOLDOUT_START}'"
SERIES_WINDOW = "WINDOW w AS (PARTITION BY code ORDER BY date NULLS LAST)"


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Render the template once per name, substituting the name for every '@', and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def pad_code(code: str) -> str:
    return f"(repeat('0', 6 - length({code})) || {code})"


def exchange(code: str) -> str:
    return f"""CASE WHEN regexp_matches({pad_code(code)}, '^(60|68)') THEN 'SH'
        WHEN regexp_matches({pad_code(code)}, '^(00|30)') THEN 'SZ'
        WHEN regexp_matches({pad_code(code)}, '^(92|4|8)') THEN 'BJ' ELSE 'UNKNOWN' END"""


def day(expr: str) -> str:
    """Build an expression that parses a yyyy-M-d date, or returns NULL if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return f"if(regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%', try_cast({expr} AS DATE), NULL)"


def parse_flexible_date(expr: str) -> str:
    """Build an expression that parses a yyyy-M-d, yyyy/M/d or yyyyMMdd date, or returns NULL if it is invalid."""
    slash_pattern = "^([0-9]+)/([0-9]+)/([0-9]+)$"
    compact_pattern = "^([0-9]{4})([0-9]{2})([0-9]{2})$"
    return day(
        rf"regexp_replace(regexp_replace({expr}, '{slash_pattern}', '\1-\2-\3'), '{compact_pattern}', '\1-\2-\3')"
    )


def json_object_or_null(expr: str) -> str:
    """Build an expression that returns ``expr`` if it is a valid JSON object, and NULL otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def series(bars_table: str = "daily_bars") -> str:
    """Build a query that parses dates, nulls non-finite measures and keeps the first row per code and date."""
    return f"""
        SELECT * FROM (
            SELECT row_id, code, {day("date")} AS date, {expand_template("if(isfinite(@), @, NULL) AS @", MEASURES)} FROM {bars_table}
        ) QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY row_id) = 1"""


def rolling(agg_func: str, expr: str, window_size: int) -> str:
    """Build a rolling aggregate over window ``w`` that is NULL unless the frame has ``window_size`` non-null values."""
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return (
        f"if(count({expr}) {frame} = {window_size}, {agg_func}({expr}) {frame}, NULL)"
    )


# DuckDB evaluates isnan against Parquet statistics, which omit NaN, so detect NaN as neither finite nor infinite.
MEASURES_WITHOUT_NAN = expand_template(
    "if(isfinite(@) OR isinf(@), @, NULL) AS @", MEASURES
)

SERIES = series()
DATED_BARS = f"SELECT * FROM ({SERIES}) WHERE date IS NOT NULL"
CURRENT_MASTER = """
    SELECT * FROM securities WHERE provider = 'lists' QUALIFY version_date = max(version_date) OVER ()"""

VIOLATED_RULES = """[
    if(high < open AND close IS NOT NULL OR high < close AND open IS NOT NULL, 'high_below_body', NULL),
    if(low > open AND close IS NOT NULL OR low > close AND open IS NOT NULL, 'low_above_body', NULL),
    if(high < low, 'high_below_low', NULL),
    if(close <= 0, 'close_not_positive', NULL),
    if(volume < 0, 'negative_volume', NULL),
    if(turnover < 0, 'negative_turnover', NULL)]"""

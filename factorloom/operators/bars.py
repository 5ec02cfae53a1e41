"""Convert stored bars to series: parse dates, deduplicate to one bar per day, and validate prices.

Stored bars contain duplicates and can be heavily skewed toward one frequently polled symbol. Deduplication
is an aggregate by code and day, so map-side aggregation collapses duplicates before the shuffle.
Afterwards a symbol has at most one row per calendar day, which bounds the size of every downstream
per-symbol window, list and kernel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import format_iso_date, parse_date_strict
from factorloom.functions.numbers import finite_or_null
from factorloom.functions.text import sql_string_list
from factorloom.functions.windows import ROW_INDEX, over_series
from factorloom.operators.frames import (
    aggregate,
    first_per_key,
    quoted,
    require_columns,
)
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.schemas import BAR_COLUMNS, MEASURES, PRICES
from factorloom.workspace import materialize

SAMPLE_ROWS = 3
RULE_INPUT_COLUMNS = ("row_id", "code", "date", *PRICES, "volume", "turnover")

# Conditions that make a bar invalid, in reporting order. A rule with a null operand does not fire.
_HAS_BODY = "open IS NOT NULL AND close IS NOT NULL"
BAR_RULES = {
    "high_below_body": f"{_HAS_BODY} AND high < greatest(open, close)",
    "low_above_body": f"{_HAS_BODY} AND low > least(open, close)",
    "high_below_low": "high < low",
    "close_not_positive": "close <= 0",
    "negative_volume": "volume < 0",
    "negative_turnover": "turnover < 0",
}
_VIOLATES_ANY_RULE = f"coalesce({' OR '.join(f'({condition})' for condition in BAR_RULES.values())}, false)"
_VIOLATION_CONDITIONS = {"bad_date": "bad_date", **BAR_RULES}
_FIRST_VIOLATION_SQL = f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(_VIOLATION_CONDITIONS.values()))} END"


def cast_bars(bars: DataFrame) -> DataFrame:
    """Cast the date, cast measures to finite doubles or null, and flag unparseable dates as ``bad_date``."""
    is_string_date = dict(bars.dtypes)["date"] == "string"
    date_expr = parse_date_strict("date") if is_string_date else "CAST(date AS DATE)"
    cast_exprs = {"date": date_expr} | {
        name: finite_or_null(f"try_cast({name} AS DOUBLE)") for name in MEASURES
    }
    return bars.selectExpr(
        *[
            f"{cast_exprs[name]} AS {name}" if name in cast_exprs else quoted(name)
            for name in bars.columns
        ],
        f"date IS NOT NULL AND {date_expr} IS NULL AS bad_date",
    )


def bar_days(bars: DataFrame) -> DataFrame:
    """Return the first-ingested row for each code and day, with counts of ``copies`` and ``bad_dates``.

    Rows without a valid date are grouped under a null date. Extra columns pass through.
    """
    require_columns(bars, ("row_id", "code", "date"), "deduplicating bars")
    # One aggregate per column keeps the buffers fixed-width, so Spark uses hash rather than sort aggregation.
    value_cols = [
        quoted(name) for name in bars.columns if name not in ("row_id", "code", "date")
    ]
    return aggregate(
        cast_bars(bars),
        ["code", "date"],
        "min(row_id) AS row_id",
        *[f"min_by({name}, row_id) AS {name}" for name in value_cols],
        "count(*) AS copies",
        "count_if(bad_date) AS bad_dates",
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep each code's first row per day and its first undated row, which sorts last. Does not validate."""
    return bar_days(bars).selectExpr(*map(quoted, bars.columns))


def get_dated_bars(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars with non-null dates, for calendar-based operations."""
    return deduplicate_bars(bars).where("date IS NOT NULL")


def flag_first_occurrences(bars: DataFrame) -> DataFrame:
    """Add ``first_copy``, which marks the rows that deduplication keeps. The stored bars are otherwise unchanged."""
    keyed_bars = bars.selectExpr(
        "*",
        f"coalesce(unix_date({parse_date_strict(format_iso_date('date'))}), {2**31 - 1}) AS _day",
    )
    duplicates = aggregate(
        keyed_bars, ["code", "_day"], "min(row_id) AS _first", "count(*) AS copies"
    ).where("copies > 1")
    joined = broadcast_or_salted_join(
        keyed_bars,
        materialize(duplicates.drop("copies"), "repeated-days"),
        ["code", "_day"],
        "left",
    )
    return joined.selectExpr(
        *map(quoted, bars.columns), "coalesce(row_id = _first, true) AS first_copy"
    )


def flag_accepted_codes(daily_bars: DataFrame) -> DataFrame:
    """Add ``accepted`` to the output of :func:`bar_days`: true if the code has no bad dates or rule violations."""
    return daily_bars.selectExpr(
        "*",
        f"NOT {over_series(f'max(bad_dates > 0 OR {_VIOLATES_ANY_RULE})')} AS accepted",
    )


def get_accepted_series(bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars of codes that pass validation. One invalid bar rejects only its own code."""
    require_columns(bars, RULE_INPUT_COLUMNS, "validating bars")
    return (
        flag_accepted_codes(bar_days(bars))
        .where("accepted")
        .selectExpr(*map(quoted, bars.columns))
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """Return the accepted series with a 0-based ``position``. Requires all bar columns. Gaps are not filled."""
    require_columns(bars, BAR_COLUMNS, "cleaning bars")
    value_cols = [
        quoted(name) for name in bars.columns if name not in ("row_id", "code", "date")
    ]
    return get_accepted_series(bars).selectExpr(
        "row_id", "code", "date", f"{ROW_INDEX} AS position", *value_cols
    )


def _get_invalid_rows(bars: DataFrame) -> DataFrame:
    """Materialize the typed rows with a bad date or a rule violation, including duplicates. Such rows are rare."""
    require_columns(bars, RULE_INPUT_COLUMNS, "validating bars")
    return materialize(
        cast_bars(bars.select(*RULE_INPUT_COLUMNS)).where(
            f"bad_date OR {_VIOLATES_ANY_RULE}"
        ),
        "faulty-bars",
    )


def _filter_first_occurrences(bars: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Keep the ``invalid_rows`` that are first for their day. Only the affected codes' ids and dates are shuffled."""
    affected_codes = invalid_rows.select("code").distinct()
    affected_bars = cast_bars(
        broadcast_or_salted_join(
            bars.select("row_id", "code", "date"), affected_codes, ["code"], "left_semi"
        )
    )
    first_rows = aggregate(affected_bars, ["code", "date"], "min(row_id)").toDF(
        "first_code", "first_date", "first_id"
    )
    return invalid_rows.join(
        first_rows,
        F.expr("code = first_code AND date <=> first_date AND row_id = first_id"),
        "left_semi",
    )


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Later duplicates of a day are ignored."""
    violation_exprs = ", ".join(
        f"if({condition}, struct({rule_no} AS rule_no, '{rule}' AS rule), NULL)"
        for rule_no, (rule, condition) in enumerate(BAR_RULES.items(), start=1)
    )
    invalid_bars = _filter_first_occurrences(bars, _get_invalid_rows(bars))
    return invalid_bars.selectExpr(
        "row_id", "code", "date", f"inline(array_compact(array({violation_exprs})))"
    )


def prepare_days_for_validation(bars: DataFrame) -> DataFrame:
    """Return each day's first row and every bad-date row with its ``fault``, as input for validation and features.

    For a code that passes :func:`validate_days`, these rows are its deduplicated series.
    """
    require_columns(bars, RULE_INPUT_COLUMNS, "validating bars")
    typed_bars = cast_bars(bars.select(*RULE_INPUT_COLUMNS)).selectExpr(
        "*", "if(bad_date, row_id, NULL) AS bad_row_id"
    )
    first_value_exprs = [
        f"min_by({name}, row_id) AS {name}"
        for name in RULE_INPUT_COLUMNS
        if name in MEASURES
    ]
    quality_exprs = ("count(*) AS copies", "bad_row_id IS NOT NULL AS bad_date")
    daily_bars = aggregate(
        typed_bars,
        ["code", "date", "bad_row_id"],
        "min(row_id) AS row_id",
        *first_value_exprs,
        *quality_exprs,
    )
    return daily_bars.selectExpr(
        *RULE_INPUT_COLUMNS, "copies", f"{_FIRST_VIOLATION_SQL} AS fault"
    )


def validate_days(daily_bars: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return each code's ``status`` ('ok', 'bad_date' or its first violated rule) and matching ``bad_rows`` count.

    Any ``extra_aggs`` are SQL aggregates over the code's days, appended as additional columns.
    """
    count_exprs = ", ".join(
        f"count_if(fault = {index})" for index in range(len(_VIOLATION_CONDITIONS))
    )
    return aggregate(
        daily_bars,
        ["code"],
        f"coalesce(get(array({sql_string_list(_VIOLATION_CONDITIONS)}), min(fault)), 'ok') AS status",
        f"coalesce(get(array({count_exprs}), min(fault)), 0) AS bad_rows",
        *extra_aggs,
    )


def add_sample_row_ids(
    validation_results: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Add ``sample_row_ids``, the ids of the first few rows with each code's reported violation."""
    sample_rows = first_per_key(
        daily_bars.where("fault IS NOT NULL"),
        ["code"],
        "fault, date NULLS LAST, row_id",
        SAMPLE_ROWS,
    )
    samples = aggregate(
        sample_rows,
        ["code"],
        "sort_array(collect_list(struct(fault, date IS NULL, date, row_id))) AS bad",
    )
    row_ids_expr = "coalesce(filter(bad, day -> day.fault = bad[0].fault).row_id, array()) AS sample_row_ids"
    return validation_results.join(samples, "code", "left").selectExpr(
        *validation_results.columns, row_ids_expr
    )


def _get_invalid_days(bars: DataFrame) -> DataFrame:
    invalid_rows = _get_invalid_rows(bars)
    reported_rows = invalid_rows.where("bad_date").union(
        _filter_first_occurrences(bars, invalid_rows.where("NOT bad_date"))
    )
    return materialize(
        reported_rows.selectExpr(
            "row_id", "code", "date", f"{_FIRST_VIOLATION_SQL} AS fault"
        ),
        "faulty-days",
    )


def rejected_codes(bars: DataFrame) -> DataFrame:
    """Return validation results and sample rows for failing codes, for callers that do not need every code's days."""
    invalid_days = _get_invalid_days(bars)
    return add_sample_row_ids(validate_days(invalid_days), invalid_days)


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return the :func:`rejected_codes`, plus all other codes with ``status`` 'ok'."""
    invalid_days = _get_invalid_days(bars)
    return add_sample_row_ids(
        validate_days(
            invalid_days.unionByName(bars.select("code"), allowMissingColumns=True)
        ),
        invalid_days,
    )


def clustered_by_code(bars: DataFrame) -> DataFrame:
    """Range-partition and sort the bars by code and ``row_id``, so that reading one code skips nearly all files.

    A typical code spans one or two partitions, while a hot code is split across as many as it needs.
    """
    sort_cols = [name for name in ("code", "row_id") if name in bars.columns]
    return bars.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

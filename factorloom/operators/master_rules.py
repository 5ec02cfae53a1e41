"""Validation rules for security masters, and the cleaning that enforces the row-level rules.

All operators accept any number of masters in one DataFrame, keyed by provider and version date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.codes import (
    EXCHANGES,
    UNKNOWN_EXCHANGE,
    infer_exchange,
    is_well_formed,
)
from factorloom.functions.dates import date_literal, parse_date_strict
from factorloom.functions.numbers import double_literal
from factorloom.functions.text import format_percent, sql_string_list, text_literal
from factorloom.operators.frames import find_missing_columns, aggregate, first_per_key
from factorloom.schemas import MASTER_COLUMNS, MASTER_KEY

MAX_SAMPLE_CODES = 5
HAS_LIST_DATE = f"{parse_date_strict('list_date')} IS NOT NULL"


@dataclass(frozen=True)
class MasterLimits:
    """Validation thresholds for a master. Row count bounds are exclusive; all other limits are inclusive."""

    min_rows: int = 4000
    max_rows: int = 6500
    max_undated_share: float = 0.05
    max_removed_share: float = 0.01
    max_added_share: float = 0.01
    max_renamed: int = 100


DEFAULT_LIMITS = MasterLimits()


def finding(rule: str, level: str, *, n: str, fired: str, message: str) -> str:
    """Build the SQL struct for one rule's result from SQL expressions for its count, condition and message."""
    return (
        f"struct('{rule}' AS rule, '{level}' AS level, CAST({n} AS BIGINT) AS n, "
        f"coalesce({fired}, false) AS fired, {message} AS message)"
    )


def _build_row_rules(today: date) -> dict[str, tuple[str, str, str]]:
    """Return the severity level, violation condition and description of each row-level rule."""
    return {
        "null_code": ("error", "code IS NULL", "have no code"),
        "null_name": ("error", "name IS NULL", "have no name"),
        "code_format": (
            "error",
            f"NOT {is_well_formed('code')}",
            "have a code that is not six digits",
        ),
        "exchange_value": (
            "error",
            f"exchange IS NULL OR exchange NOT IN ({sql_string_list(EXCHANGES)})",
            "name no valid exchange",
        ),
        "unknown_exchange": (
            "warning",
            f"exchange = '{UNKNOWN_EXCHANGE}'",
            "belong to no known exchange",
        ),
        "exchange_mismatch": (
            "error",
            f"NOT exchange <=> {infer_exchange('code')}",
            "name another exchange than their code implies",
        ),
        "future_list_date": (
            "error",
            f"{parse_date_strict('list_date')} > {date_literal(today)}",
            "list in the future",
        ),
    }


def check_structure(
    masters: DataFrame,
    today: date,
    limits: MasterLimits = DEFAULT_LIMITS,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return one row per master with its ``row_count`` and the ``findings`` of every rule, fired or not.

    If a required column is missing, that is the only finding. ``names`` holds the keys of the masters
    to report on, so that empty masters can be included.
    """

    def count_per_master(*count_exprs: str) -> DataFrame:
        aggregated = aggregate(
            masters, MASTER_KEY, "count(*) AS row_count", *count_exprs
        )
        return (
            aggregated
            if names is None
            else names.join(aggregated, list(MASTER_KEY), "left").fillna(0)
        )

    if missing_columns := find_missing_columns(masters, MASTER_COLUMNS):
        message = text_literal(f"missing required columns {missing_columns}")
        schema_finding = finding(
            "required_columns",
            "error",
            n=str(len(missing_columns)),
            fired="true",
            message=message,
        )
        return count_per_master().selectExpr(
            "*", f"array({schema_finding}) AS findings"
        )

    rules = _build_row_rules(today)
    counts = count_per_master(
        "count(*) - count(DISTINCT code) - max(int(code IS NULL)) AS duplicate_code",
        *[
            f"count_if({condition}) AS {rule}"
            for rule, (_, condition, _) in rules.items()
        ],
        f"count_if(NOT {HAS_LIST_DATE}) AS undated",
    )

    def build_count_finding(rule: str, level: str, description: str) -> str:
        return finding(
            rule,
            level,
            n=rule,
            fired=f"{rule} > 0",
            message=f"concat({rule}, ' row(s) {description}')",
        )

    share = "try_divide(undated, row_count)"
    limit = double_literal(limits.max_undated_share)
    findings = [
        finding(
            "row_count",
            "error",
            n="row_count",
            fired=f"row_count <= {limits.min_rows} OR row_count >= {limits.max_rows}",
            message=f"concat(row_count, ' row(s), expected between {limits.min_rows} and {limits.max_rows}')",
        ),
        build_count_finding("duplicate_code", "error", "repeat an earlier code"),
        *[
            build_count_finding(rule, level, description)
            for rule, (level, _, description) in rules.items()
        ],
        finding(
            "missing_list_date",
            "warning",
            n="undated",
            fired="undated > 0",
            message=f"""format_string(
                '%d row(s) have no usable list date: share=%s, limit=%s, status=%s, sample=[%s]',
                undated, {format_percent(f"coalesce({share}, 0)")}, {format_percent(limit)},
                if({share} > {limit}, 'too_high', 'ok'), concat_ws(', ', undated_codes))""",
        ),
    ]
    with_samples = counts.join(_sample_undated_codes(masters), list(MASTER_KEY), "left")
    return with_samples.selectExpr(
        *MASTER_KEY, "row_count", f"array({', '.join(findings)}) AS findings"
    )


def _sample_undated_codes(masters: DataFrame) -> DataFrame:
    undated = masters.where(f"code IS NOT NULL AND NOT {HAS_LIST_DATE}")
    sample = first_per_key(undated, MASTER_KEY, "row_id", MAX_SAMPLE_CODES)
    return aggregate(
        sample,
        MASTER_KEY,
        "sort_array(collect_list(struct(row_id, code))).code AS undated_codes",
    )


def flag_rows_to_keep(masters: DataFrame, today: date) -> DataFrame:
    """Add ``kept`` and ``kept_strict`` flags indicating whether normal and strict cleaning keep the row.

    Cleaning removes rows with an error and later duplicates of a code; strict cleaning also removes rows
    without a list date. Deduplication comes first, so if a code's first row is invalid, valid duplicates
    are dropped too. If a required column is missing, the rules cannot be evaluated and every row is kept.
    """
    if find_missing_columns(masters, MASTER_COLUMNS):
        return masters.selectExpr("*", "true AS kept", "true AS kept_strict")
    has_error = " OR ".join(
        f"({condition})"
        for level, condition, _ in _build_row_rules(today).values()
        if level == "error"
    )
    # Join back on row_id rather than code to avoid skew from heavily duplicated codes.
    first_rows = aggregate(
        masters, [*MASTER_KEY, "code"], "min(row_id) AS row_id", "true AS first_copy"
    ).drop("code")
    return (
        masters.join(first_rows, [*MASTER_KEY, "row_id"], "left")
        .selectExpr(
            *masters.columns,
            f"first_copy IS NOT NULL AND NOT coalesce({has_error}, false) AS kept",
        )
        .selectExpr("*", f"kept AND {HAS_LIST_DATE} AS kept_strict")
    )


def filter_kept_rows(flagged_masters: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the cleaned masters from the output of :func:`flag_rows_to_keep`."""
    return flagged_masters.where("kept_strict" if strict else "kept").drop(
        "kept", "kept_strict"
    )


def build_cleanup_reports(
    flagged_masters: DataFrame, modes: Sequence[bool] = (False, True)
) -> DataFrame:
    """Summarize the rows that cleaning removes from each master in each of the ``modes`` (``True`` is strict)."""
    code = "code" if "code" in flagged_masters.columns else "CAST(NULL AS STRING)"
    rows_by_mode = flagged_masters.selectExpr(
        "*", f"explode(array({', '.join(map(str, modes))})) AS strict"
    )
    return aggregate(
        rows_by_mode.selectExpr("*", "NOT if(strict, kept_strict, kept) AS removed"),
        [*MASTER_KEY, "strict"],
        "count(*) AS row_count_before",
        "count_if(NOT removed) AS row_count_after",
        "count_if(removed) AS removed_count",
        f"sort_array(collect_list(if(removed, {code}, NULL))) AS removed_codes",
    )

"""Validation reports for security masters: structural checks, drift from the previous version, and strict mode."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.text import format_percent, text_literal
from factorloom.operators.frames import find_missing_columns, aggregate, assign
from factorloom.operators.master_changes import (
    CHANGE_KINDS,
    COMPARED_COLUMNS,
    measure_drift,
)
from factorloom.operators.master_rules import (
    DEFAULT_LIMITS,
    MasterLimits,
    check_structure,
    finding,
)
from factorloom.schemas import MASTER_KEY

STRICT_PREFIX = "[strict] "

_TOTAL_CHANGES_SQL = " + ".join(CHANGE_KINDS)
_DRIFT_FINDINGS = (
    finding(
        "not_compared",
        "warning",
        n="NULL",
        fired="status <> 'compared'",
        message="concat('not compared with the previous version: ', status)",
    ),
    finding(
        "codes_removed",
        "error",
        n="removed",
        fired="removed_alarm",
        message=f"concat(removed, ' code(s) removed, ', {format_percent('removed / previous_rows')}, ' of the old rows')",
    ),
    finding(
        "codes_added",
        "warning",
        n="added",
        fired="added_alarm",
        message=f"concat(added, ' code(s) added, ', {format_percent('added / current_rows')}, ' of the new rows')",
    ),
    finding(
        "names_changed",
        "warning",
        n="name_changed",
        fired="name_alarm",
        message="concat(name_changed, ' renamed')",
    ),
    finding(
        "list_dates_changed",
        "warning",
        n="list_date_changed",
        fired="list_date_alarm",
        message="concat(list_date_changed, ' list date(s) changed')",
    ),
    finding(
        "any_change",
        "warning",
        n=_TOTAL_CHANGES_SQL,
        fired=f"strict AND {_TOTAL_CHANGES_SQL} > 0",
        message="'differs from the previous version'",
    ),
)


def build_validation_reports(
    masters: DataFrame,
    today: date,
    *,
    archive: DataFrame | None = None,
    modes: Sequence[bool] = (False,),
    limits: MasterLimits = DEFAULT_LIMITS,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return one row per master and mode (``True`` is strict) with ``errors``, ``warnings`` and ``passed``.

    If ``archive`` is given, each master is also compared with its previous version in the archive, and
    ``diff`` lists the changed codes. In strict mode any change is a warning, and every warning is also
    reported as an error. ``checks`` holds the count for each rule, including those that did not fire.
    """
    reports = check_structure(masters, today, limits, names).selectExpr(
        "*", f"explode(array({', '.join(map(str, modes))})) AS strict"
    )
    if archive is not None:
        reports = _add_drift_findings(reports, masters, archive, limits)

    def build_issues_sql(level: str, *, reported_as: str, prefix: str = "") -> str:
        issue = f"struct(f.rule AS rule, '{reported_as}' AS level, f.n AS n, '{prefix}' || f.message AS message)"
        return f"transform(filter(findings, f -> f.fired AND f.level = '{level}'), f -> {issue})"

    promoted_warnings = f"if(strict, {build_issues_sql('warning', reported_as='error', prefix=STRICT_PREFIX)}, array())"
    return reports.selectExpr(
        *MASTER_KEY,
        "strict",
        "row_count",
        "NOT exists(findings, f -> f.fired AND (strict OR f.level = 'error')) AS passed",
        f"concat({build_issues_sql('error', reported_as='error')}, {promoted_warnings}) AS errors",
        f"{build_issues_sql('warning', reported_as='warning')} AS warnings",
        "transform(findings, f -> struct(f.rule AS rule, f.level AS level, f.n AS n, f.fired AS fired)) AS checks",
        *(["diff"] if "diff" in reports.columns else []),
    )


def _add_drift_findings(
    reports: DataFrame, masters: DataFrame, archive: DataFrame, limits: MasterLimits
) -> DataFrame:
    missing_current, missing_previous = (
        find_missing_columns(df, COMPARED_COLUMNS) for df in (masters, archive)
    )
    if missing_current or missing_previous:
        reason = f"not compared with the previous version: it lacks {missing_previous} and this one {missing_current}"
        findings = [
            finding(
                "not_compared",
                "warning",
                n="NULL",
                fired="oldest < version_date",
                message=text_literal(reason),
            )
        ]
        joined = reports.join(
            aggregate(archive, ["provider"], "min(version_date) AS oldest"),
            "provider",
            "left",
        )
    else:
        findings = _DRIFT_FINDINGS
        joined = reports.join(
            measure_drift(masters, archive, limits, list_codes=True),
            list(MASTER_KEY),
            "left",
        )
    return assign(
        joined, {"findings": f"concat(findings, array({', '.join(findings)}))"}
    )

"""Point-in-time history of the security master, for historical analysis without look-ahead bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.text import text_literal
from factorloom.operators.frames import aggregate, first_per_key
from factorloom.operators.joins import salted_join
from factorloom.schemas import MASTER_COLUMNS, MASTER_KEY

TRACKED_ATTRIBUTES = ("name", "exchange", "list_date")

# A provider has at most one version per calendar day, which bounds the size of this window and of every version list.
_NEXT_VERSION_SQL = (
    "lead(version_date) OVER (PARTITION BY provider ORDER BY version_date)"
)


def deduplicate_master_entries(masters: DataFrame) -> DataFrame:
    """Keep the first row for each non-null code in each version."""
    rows_with_code = masters.where("code IS NOT NULL").select(
        "row_id", *MASTER_KEY, *MASTER_COLUMNS
    )
    return first_per_key(rows_with_code, [*MASTER_KEY, "code"], "row_id").drop("row_id")


def build_validity_periods(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per provider, code and run of consecutive versions with unchanged attributes.

    ``valid_to`` is exclusive, and null for an open period. A period also ends when the code is missing from a version.
    """
    next_versions = versions.selectExpr(
        *MASTER_KEY, f"{_NEXT_VERSION_SQL} AS next_date"
    )
    code_window = "OVER (PARTITION BY provider, code ORDER BY version_date)"
    attributes = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
    continues_period = f"lag(next_date) {code_window} <=> version_date AND lag({attributes}) {code_window} <=> {attributes}"
    with_valid_from = (
        salted_join(entries, next_versions, MASTER_KEY, spread_by=["code"])
        .selectExpr("*", f"if({continues_period}, NULL, version_date) AS opens")
        .selectExpr("*", f"max(opens) {code_window} AS valid_from")
    )
    periods = aggregate(
        with_valid_from,
        ["provider", "code", "valid_from", *TRACKED_ATTRIBUTES],
        "max_by(next_date, version_date) AS valid_to",
    )
    return periods.select(
        "provider", "code", "valid_from", "valid_to", *TRACKED_ATTRIBUTES
    )


def expand_periods_to_entries(periods: DataFrame, versions: DataFrame) -> DataFrame:
    """Invert :func:`build_validity_periods`, so that a version with any date can be merged in."""
    version_dates = aggregate(
        versions, ["provider"], "collect_list(version_date) AS dates"
    )
    dates_in_period = "filter(dates, day -> day >= valid_from AND (valid_to IS NULL OR day < valid_to))"
    return salted_join(
        periods, version_dates, ["provider"], spread_by=["code"]
    ).selectExpr(
        "provider", f"explode({dates_in_period}) AS version_date", *MASTER_COLUMNS
    )


def join_master_as_of(bars: DataFrame, masters: DataFrame, provider: str) -> DataFrame:
    """Add the ``version_date`` in effect on each dated bar's day, and that version's attributes for its code.

    The as-of join is implemented as an equi-join against a broadcast table with one row per calendar day.
    """
    provider_masters = masters.where(f"provider = {text_literal(provider)}")
    versions = provider_masters.select(*MASTER_KEY).distinct()
    version_by_day = versions.selectExpr(
        "version_date",
        f"coalesce(date_sub({_NEXT_VERSION_SQL}, 1), version_date) AS until",
    ).selectExpr("version_date", "explode(sequence(version_date, until)) AS _day")
    latest_date = aggregate(versions, [], "max(version_date)").scalar()
    versioned_bars = bars.withColumn("_day", F.least("date", latest_date)).join(
        F.broadcast(version_by_day), "_day", "left"
    )
    return versioned_bars.join(
        deduplicate_master_entries(provider_masters), ["version_date", "code"], "left"
    ).selectExpr(
        *bars.columns,
        "version_date",
        "provider IS NOT NULL AS in_master",
        "name",
        "exchange",
    )

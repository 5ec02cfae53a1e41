"""Compare security masters across consecutive versions and across providers."""

from pyspark.sql import DataFrame

from factorloom.functions.codes import pad_code
from factorloom.functions.dates import (
    format_iso_date,
    parse_date_lenient,
    parse_date_strict,
)
from factorloom.functions.numbers import double_literal
from factorloom.functions.text import first_match
from factorloom.operators.frames import aggregate, first_per_key
from factorloom.operators.joins import salted_join
from factorloom.operators.master_rules import DEFAULT_LIMITS, MasterLimits
from factorloom.operators.universe import get_latest_masters
from factorloom.schemas import MASTER_KEY

COMPARED_COLUMNS = ("code", "name", "list_date")

# Each change kind maps to its SQL condition and the attribute whose old and new values are reported.
IN_BOTH_VERSIONS = "old IS NOT NULL AND new IS NOT NULL"
CHANGE_KINDS = {
    "added": ("old IS NULL", "name"),
    "removed": ("new IS NULL", "name"),
    "name_changed": (f"{IN_BOTH_VERSIONS} AND NOT old.name <=> new.name", "name"),
    "list_date_changed": (
        f"{IN_BOTH_VERSIONS} AND NOT old.list_date <=> new.list_date",
        "list_date",
    ),
}


def pair_consecutive_versions(masters: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one row per master with a previous version in ``archive``, with ``previous_date`` and both row counts.

    ``status`` is 'compared' if ``code`` is a unique, non-null key in both, otherwise 'null_code' or 'repeated_code'.
    """

    def summarize_versions(df: DataFrame, archived: bool) -> DataFrame:
        stats = "struct(version_date, count(*) AS size, count(code) AS coded, count(DISTINCT code) AS codes)"
        return aggregate(df, MASTER_KEY, f"{stats} AS new").selectExpr(
            "*", f"{archived} AS archived"
        )

    previous_version = """last(if(archived, new, NULL), true) OVER (
        PARTITION BY provider ORDER BY version_date, archived ROWS UNBOUNDED PRECEDING)"""
    status = first_match(
        {
            "null_code": "new.coded < new.size OR old.coded < old.size",
            "repeated_code": "new.codes < new.size OR old.codes < old.size",
        },
        otherwise="compared",
    )
    return (
        summarize_versions(masters, False)
        .unionByName(summarize_versions(archive, True))
        .selectExpr("*", f"{previous_version} AS old")
        .where("NOT archived AND old IS NOT NULL")
        .selectExpr(
            *MASTER_KEY,
            "old.version_date AS previous_date",
            f"{status} AS status",
            "new.size AS current_rows",
            "old.size AS previous_rows",
        )
    )


def align_versions(
    masters: DataFrame, archive: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Full outer join each comparable pair of versions on code.

    The ``old`` and ``new`` structs hold the name and list date, and are null if that version lacks the code.
    """
    comparable = pairs.where("status = 'compared'").select(*MASTER_KEY, "previous_date")
    attributes = (
        f"struct(name, {format_iso_date(parse_date_lenient('list_date'))} AS list_date)"
    )
    new = salted_join(masters, comparable, MASTER_KEY)
    old = salted_join(
        archive.withColumnRenamed("version_date", "previous_date"),
        comparable,
        ["provider", "previous_date"],
    )
    keys = [*MASTER_KEY, "code"]
    return old.selectExpr(*keys, f"{attributes} AS old").join(
        new.selectExpr(*keys, f"{attributes} AS new"), keys, "full"
    )


def diff_master_versions(masters: DataFrame) -> DataFrame:
    """Return one row per version, code and ``kind`` of change since the provider's previous version."""
    changes = ", ".join(
        f"if({condition}, struct('{kind}' AS kind, old.{field} AS old_value, new.{field} AS new_value), NULL)"
        for kind, (condition, field) in CHANGE_KINDS.items()
    )
    aligned = align_versions(
        masters, masters, pair_consecutive_versions(masters, masters)
    )
    return aligned.selectExpr(
        *MASTER_KEY, "code", f"inline(array_compact(array({changes})))"
    )


def measure_drift(
    masters: DataFrame,
    archive: DataFrame,
    limits: MasterLimits = DEFAULT_LIMITS,
    *,
    list_codes: bool = False,
) -> DataFrame:
    """Return the output of :func:`pair_consecutive_versions` with change counts and four alarm flags.

    The counts and flags are null for pairs that could not be compared. ``list_codes`` adds a ``diff``
    struct with the sorted codes for each kind of change.
    """
    pairs = pair_consecutive_versions(masters, archive)
    code_lists = ", ".join(
        f"sort_array(collect_list(if({condition}, code, NULL))) AS {kind}_codes"
        for kind, (condition, _) in CHANGE_KINDS.items()
    )
    counts = aggregate(
        align_versions(masters, archive, pairs),
        MASTER_KEY,
        f"count_if({IN_BOTH_VERSIONS}) AS shared",
        *[
            f"count_if({condition}) AS {kind}"
            for kind, (condition, _) in CHANGE_KINDS.items()
        ],
        *([f"struct({code_lists}) AS diff"] if list_codes else []),
    )
    return pairs.join(counts, list(MASTER_KEY), "left").selectExpr(
        "*",
        f"removed / previous_rows > {double_literal(limits.max_removed_share)} AS removed_alarm",
        f"added / current_rows > {double_literal(limits.max_added_share)} AS added_alarm",
        f"name_changed > {limits.max_renamed} AS name_alarm",
        "list_date_changed > 0 AS list_date_alarm",
    )


def reconcile_providers(masters: DataFrame, left: str, right: str) -> DataFrame:
    """Compare two providers' latest masters, with one row per padded code and columns prefixed by provider."""

    def get_provider_rows(provider: str) -> DataFrame:
        latest = get_latest_masters(masters, provider).where("code IS NOT NULL")
        prefixed = latest.selectExpr(
            f"{pad_code('code')} AS code",
            f"row_id AS {provider}_row",
            f"name AS {provider}_name",
            f"{parse_date_strict('list_date')} AS {provider}_date",
        )
        return first_per_key(prefixed, ["code"], f"{provider}_row")

    presence = first_match(
        {
            f"{left}_only": f"{right}_row IS NULL",
            f"{right}_only": f"{left}_row IS NULL",
        },
        "both",
    )
    joined = (
        get_provider_rows(left)
        .join(get_provider_rows(right), "code", "full")
        .selectExpr("*", f"{presence} AS presence")
    )
    return joined.selectExpr(
        "code",
        "presence",
        *[
            f"{provider}_{field}"
            for field in ("name", "date")
            for provider in (left, right)
        ],
        *[
            f"if(presence = 'both', NOT {left}_{field} <=> {right}_{field}, NULL) AS {field}_differs"
            for field in ("name", "date")
        ],
    )

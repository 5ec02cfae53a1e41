"""Point-in-time industry membership. For the same code and effective date, the latest row takes precedence."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.dates import date_literal
from factorloom.operators.frames import aggregate
from factorloom.operators.joins import salted_join, broadcast_or_salted_join
from factorloom.operators.ranking import fits_one_task
from factorloom.schemas import FEATURES
from factorloom.workspace import materialize


def get_industries_as_of(members: DataFrame, as_of_date: date) -> DataFrame:
    """Return each code's ``industry`` on ``as_of_date``, omitting codes without one."""
    effective = members.where(f"effective_date <= {date_literal(as_of_date)}")
    latest = aggregate(
        effective,
        ["code"],
        "max_by(industry, struct(effective_date, row_id)) AS industry",
    )
    return latest.where("industry IS NOT NULL")


def _get_latest_assignments(members: DataFrame) -> DataFrame:
    return aggregate(
        members, ["code", "effective_date"], "max_by(industry, row_id) AS industry"
    )


def build_industry_periods(members: DataFrame) -> DataFrame:
    """Return the validity period of each assignment, including withdrawals (null ``industry``).

    ``valid_to`` is the start of the code's next assignment, or null if there is none.
    """
    valid_to = "lead(effective_date) OVER (PARTITION BY code ORDER BY effective_date) AS valid_to"
    return _get_latest_assignments(members).selectExpr(
        "code", "effective_date AS valid_from", valid_to, "industry"
    )


def add_industry(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``industry`` as of each row's date, and drop rows without one."""
    history = aggregate(
        _get_latest_assignments(members),
        ["code"],
        "sort_array(collect_list(struct(effective_date, industry)), false) assignments",
    )
    industry_sql = "get(filter(assignments, assignment -> assignment.effective_date <= date), 0).industry"
    joined = broadcast_or_salted_join(
        df, history, ["code"], spread_by=["date"], salts=1
    )
    return joined.selectExpr(*df.columns, f"{industry_sql} AS industry").where(
        "industry IS NOT NULL"
    )


def neutralize(
    dataset: DataFrame, members: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Demean each feature by date and industry, and add the group size as ``peers``.

    Each code has one row per day, so an industry's member count bounds its group size. If the largest group fits
    in one task, a window is used, with a single shuffle. Otherwise the means are computed by partial aggregation
    and joined back, so no task has to hold a whole group.
    """
    sizes = aggregate(
        members.where("industry IS NOT NULL"),
        ["industry"],
        "count(DISTINCT code) AS size",
    )
    if fits_one_task(
        dataset, aggregate(sizes, [], "coalesce(max(size), 0)").first()[0]
    ):
        df, window = (
            add_industry(dataset, members),
            "OVER (PARTITION BY date, industry)",
        )
        columns = [
            f"{name} - avg({name}) {window} AS {name}" if name in features else name
            for name in df.columns
        ]
        return df.selectExpr(*columns, f"count(*) {window} AS peers")

    df = materialize(add_industry(dataset, members), "industry-rows")
    means = aggregate(
        df,
        ["date", "industry"],
        "count(*) AS peers",
        *[f"avg({name}) AS _mean_{name}" for name in features],
    )
    columns = [
        f"{name} - _mean_{name} AS {name}" if name in features else name
        for name in df.columns
    ]
    return salted_join(
        df, means, ["date", "industry"], spread_by=["code"], salts=1
    ).selectExpr(*columns, "peers")

"""Streaming jobs over the provider's response rows."""

from pyspark.sql import DataFrame

from factorloom.operators.frames import first_per_key
from factorloom.operators.refresh import (
    compute_attempt_coverage,
    select_fetch_attempts,
    select_response_days,
)
from factorloom.operators.replies import (
    to_store_schema,
    parse_responses,
    add_bar_keys,
    add_rejection_reason,
    add_measures,
)
from factorloom.schemas import MEASURES, RAW_FIELDS
from factorloom.sources.lake import Lake
from factorloom.streaming.runner import StreamJob


def newest_bars(raw_bars: DataFrame, lake: Lake) -> StreamJob:
    """Maintain the most recently fetched version of every dated bar. A late row never overwrites a newer one."""
    latest_first = "fetched_at DESC, row_id DESC"
    table = lake.table("streams/newest_bars", "code", "date", precedence=latest_first)
    keyed_bars = add_bar_keys(raw_bars).select(
        "code", "date", "row_id", "fetched_at", *RAW_FIELDS
    )

    def upsert_batch(batch: DataFrame) -> None:
        table.upsert(
            add_measures(first_per_key(batch, table.key, latest_first)).drop(
                *RAW_FIELDS
            )
        )

    return StreamJob(keyed_bars.where("date IS NOT NULL"), upsert_batch, table)


def quarantine(raw_bars: DataFrame, lake: Lake) -> StreamJob:
    """Pass sound rows on, typed, to ``streams/accepted_bars``; keep the others with raw values and a reason."""
    accepted_table = lake.table("streams/accepted_bars", "row_id")
    quarantine_table = lake.table("streams/quarantine", "row_id")
    raw_if_invalid = f"if(reason IS NULL, NULL, struct({', '.join(RAW_FIELDS)})) AS raw"

    def route_batch(batch: DataFrame) -> None:
        parsed = add_rejection_reason(parse_responses(batch))
        validated = parsed.selectExpr(
            "row_id", "fetch_id", "code", "date", *MEASURES, "reason", raw_if_invalid
        ).persist()
        try:
            accepted_table.upsert(to_store_schema(validated.where("reason IS NULL")))
            quarantine_table.upsert(
                validated.where("reason IS NOT NULL").select(
                    "row_id", "fetch_id", "code", "raw.*", "reason"
                )
            )
        finally:
            validated.unpersist()

    return StreamJob(raw_bars, route_batch, quarantine_table)


def coverage(
    fetches: DataFrame, raw_bars: DataFrame, windows: DataFrame, lake: Lake
) -> StreamJob:
    """Maintain each request's coverage of its window, whether its log row or its bars arrive first."""
    log_table = lake.table("streams/coverage_log", "fetch_id")
    days_table = lake.table(
        "streams/coverage_days", "fetch_id", "row_id", precedence="row_id"
    )
    coverage_table = lake.table("streams/coverage", "fetch_id")
    attempts = select_fetch_attempts(fetches)
    responses = select_response_days(raw_bars)

    def update_coverage(batch: DataFrame) -> None:
        new_attempts = log_table.upsert(
            batch.where("row_id IS NULL").select(*attempts.columns).distinct()
        )
        new_responses = days_table.upsert(
            batch.where("row_id IS NOT NULL").select(*responses.columns).distinct()
        )
        affected_ids = (
            new_attempts.select("fetch_id")
            .union(new_responses.select("fetch_id"))
            .distinct()
        )
        coverage_table.upsert(
            compute_attempt_coverage(
                windows, log_table.read(affected_ids), days_table.read(affected_ids)
            )
        )

    return StreamJob(
        attempts.unionByName(responses, allowMissingColumns=True),
        update_coverage,
        coverage_table,
    )

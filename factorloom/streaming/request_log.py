"""Streaming jobs over the request log."""

from pyspark.sql import DataFrame

from factorloom.functions.dates import time_bucket
from factorloom.operators.fetch_log import (
    HEALTH_WINDOW_SECONDS,
    fetch_health,
    select_request_results,
    retry_sessions,
    aggregate_by_slot,
    add_session_slot,
)
from factorloom.operators.refresh import select_fetch_attempts
from factorloom.sources.lake import Lake
from factorloom.streaming.runner import StreamJob


def health(
    fetches: DataFrame, lake: Lake, *, forget_after: str | None = None
) -> StreamJob:
    """Maintain the provider's error rate and latency per five-minute window, including arbitrarily late requests.

    With ``forget_after``, such as '2 days', rows later than that are dropped instead. This bounds the
    state size, and the job runs as a stateful aggregation with a watermark.
    """
    table = lake.table("streams/fetch_health", "window_start")
    requests = select_request_results(fetches)
    if forget_after is not None:
        window_metrics = fetch_health(
            requests.withWatermark("fetched_at", forget_after)
        )
        return StreamJob(window_metrics, table.upsert, table, output_mode="update")

    log_table = lake.table(
        "streams/health_log", "slot", "fetch_id", precedence="fetch_id"
    )

    def update_health(batch: DataFrame) -> None:
        table.upsert(
            fetch_health(log_table.upsert_and_gather(batch.distinct(), "slot"))
        )

    slot_expr = f"{time_bucket('fetched_at', HEALTH_WINDOW_SECONDS)} AS slot"
    return StreamJob(requests.selectExpr(slot_expr, "*"), update_health, table)


def sessions(fetches: DataFrame, lake: Lake) -> StreamJob:
    """Maintain each code's retry sessions. A late request can merge two, so a code's sessions are replaced together.

    A batch rereads requests only for its own time slots. For its codes' history, it reads one aggregate per slot.
    """
    log_table = lake.history(
        "streams/session_requests", "slot", "fetch_id", precedence="fetch_id"
    )
    slots_table = lake.history(
        "streams/session_slots", "code", "slot", precedence="attempts DESC"
    )
    table = lake.table("streams/retry_sessions", "code")

    def update_sessions(batch: DataFrame) -> None:
        slot_totals = aggregate_by_slot(
            log_table.upsert_and_gather(batch.distinct(), "slot", "code")
        )
        table.upsert(retry_sessions(slots_table.upsert_and_gather(slot_totals, "code")))

    return StreamJob(
        add_session_slot(select_fetch_attempts(fetches)), update_sessions, table
    )

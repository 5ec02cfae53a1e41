"""Detect silences in the request log: inactivity gaps in which a code has no requests while the log keeps advancing.

The ``clock`` is the latest request time across all codes. A request starts a silence if its code's next request, or
the clock if there is none, is more than ``gap_seconds`` later. Timestamp ties are broken by ``fetch_id``.
"""

from pyspark.sql import DataFrame

from factorloom.functions.dates import time_bucket
from factorloom.operators.frames import aggregate, require_positive

SILENCE_SECONDS = 1800


def filter_overdue_pauses(
    pauses: DataFrame, event_times: DataFrame, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return the ``pauses`` longer than ``gap_seconds``, measured to ``resumed_at`` or, if null, the max ``clock``."""
    alert_at_sql = f"timestamp_micros(unix_micros(silent_since) + {gap_seconds * 1_000_000}L) AS alert_at"
    alerts = pauses.selectExpr(
        "code", "fetch_id", "silent_since", alert_at_sql, "resumed_at", "after_error"
    )
    with_max_event_time = alerts.withColumn(
        "clock", aggregate(event_times, [], "max(clock)").scalar()
    )
    return with_max_event_time.where("coalesce(resumed_at, clock) > alert_at").drop(
        "clock"
    )


def find_silences(attempts: DataFrame, gap_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Return each request in a full log that starts a silence, with its alert time and the code's next request time.

    A silence cannot fit inside a ``gap_seconds`` time bucket, so each bucket is pre-aggregated to its first and last
    request. This removes duplicates and leaves at most one row per code and bucket, however often the code is polled.
    """
    require_positive(gap_seconds=gap_seconds)
    buckets = aggregate(
        attempts.selectExpr("*", f"{time_bucket('fetched_at', gap_seconds)} AS slot"),
        ["code", "slot"],
        "min(fetched_at) AS opened",
        "max(struct(fetched_at AS silent_since, fetch_id, errored AS after_error)) AS last",
    )
    pauses = buckets.selectExpr(
        "code",
        "last.*",
        "lead(opened) OVER (PARTITION BY code ORDER BY slot) AS resumed_at",
    )
    return filter_overdue_pauses(
        pauses, attempts.selectExpr("fetched_at AS clock"), gap_seconds
    )

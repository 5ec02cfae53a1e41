"""Ingestion monitoring: provider health, retry sessions and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.codes import pad_code
from factorloom.functions.dates import time_bucket, format_utc_hour
from factorloom.operators.frames import aggregate, require_positive
from factorloom.operators.heavy_hitters import capacity_for_tolerance, summarize_keys
from factorloom.operators.intervals import Span
from factorloom.operators.replies import add_bar_keys
from factorloom.operators.timelines import Timeline

HEALTH_WINDOW_SECONDS = 300
SESSION_GAP_SECONDS = 600

# A symbol is a hot key above HOT_KEY_SHARE of the ingested rows; its count may be off by HOT_KEY_TOLERANCE of those rows.
HOT_KEY_SHARE = 0.01
HOT_KEY_TOLERANCE = 0.001

# 2**14 HyperLogLog registers give the distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def select_request_results(fetches: DataFrame) -> DataFrame:
    """Select the request log columns needed for provider health metrics. Supports batch and streaming input."""
    return fetches.selectExpr(
        "fetch_id", "fetched_at", "elapsed_ms", "error_text IS NOT NULL AS errored"
    )


def fetch_health(
    requests: DataFrame, window_seconds: int = HEALTH_WINDOW_SECONDS
) -> DataFrame:
    """Deduplicate the output of :func:`select_request_results` and aggregate counts, errors and latency per time window."""
    deduplicated_df = requests.dropDuplicates(["fetch_id", "fetched_at"])
    metrics = {
        "requests": "count(*)",
        "errors": "count_if(errored)",
        "error_rate": "count_if(errored) / count(*)",
        "mean_elapsed_ms": "avg(elapsed_ms)",
        "max_elapsed_ms": "max(elapsed_ms)",
    }
    window = F.window("fetched_at", f"{window_seconds} seconds")
    metrics_df = aggregate(
        deduplicated_df,
        [window],
        *[f"{sql} AS {name}" for name, sql in metrics.items()],
    )
    return metrics_df.selectExpr("window.start AS window_start", *metrics)


def count_concurrent_requests(requests: DataFrame) -> DataFrame:
    """Count the requests ``in_flight`` during each half-open interval from ``busy_from`` to ``busy_until``.

    Takes the output of :func:`select_request_results` and shows whether a fetcher respected its concurrency limit.
    Requests are deduplicated, and each is in flight from its logged timestamp for the duration of its response time.
    Requests without a positive response time are excluded.
    """
    end_time_sql = (
        "timestamp_micros(unix_micros(fetched_at) + 1000L * elapsed_ms) AS busy_until"
    )
    intervals_df = (
        requests.where("elapsed_ms > 0")
        .selectExpr("fetch_id", "fetched_at AS busy_from", end_time_sql)
        .distinct()
    )
    return Timeline(intervals_df, [], Span("busy_from", "busy_until")).depths(
        "in_flight"
    )


def add_session_slot(
    attempts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``slot``, a time bucket of ``gap_seconds``. Supports batch and streaming input.

    A code's attempts within one slot always belong to the same session.
    """
    require_positive(gap_seconds=gap_seconds)
    return attempts.selectExpr("*", f"{time_bucket('fetched_at', gap_seconds)} AS slot")


def aggregate_by_slot(attempts: DataFrame) -> DataFrame:
    """Aggregate distinct attempts by code and ``slot``, which keeps the output small however often a code is polled."""
    return aggregate(
        attempts.distinct(),
        ["code", "slot"],
        "min(fetched_at) AS opened",
        "max(fetched_at) AS closed",
        "count(*) AS attempts",
        "count_if(errored) AS errors",
        "max_by(NOT errored, struct(fetched_at, fetch_id)) AS ended_ok",
    )


def retry_sessions(
    slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize the output of :func:`aggregate_by_slot` and report each session's totals and final outcome.

    A session is a run of attempts for one code, each within ``gap_seconds`` of the previous one.
    """
    window_sql = "OVER (PARTITION BY code ORDER BY slot)"
    is_same_session = f"unix_micros(opened) - unix_micros(lag(closed) {window_sql}) <= {gap_seconds * 1_000_000}L"
    sessions_df = slots.selectExpr(
        "*", f"if({is_same_session}, NULL, opened) AS begins"
    ).selectExpr("*", f"max(begins) {window_sql} AS first_at")
    return aggregate(
        sessions_df,
        ["code", "first_at"],
        "max(closed) AS last_at",
        "sum(attempts) AS attempts",
        "sum(errors) AS errors",
        "max_by(ended_ok, slot) AS ended_ok",
    )


def compute_ingestion_volume(raw_bars: DataFrame) -> DataFrame:
    """Count the rows delivered per UTC hour and in total ('ALL'), with approximate distinct counts of symbols and bars.

    The total is computed by merging the hourly sketches, so each row is read and hashed once.
    """
    keys_df = add_bar_keys(raw_bars).selectExpr(
        f"{time_bucket('fetched_at', 3600)} AS hour", "code", "date"
    )
    sketches_df = aggregate(
        keys_df,
        ["hour"],
        "count(*) AS delivered",
        f"hll_sketch_agg(xxhash64(code), {_SKETCH_BITS}) AS symbols",
        f"hll_sketch_agg(if(date IS NULL, NULL, xxhash64(code, date)), {_SKETCH_BITS}) AS bars",
    )
    estimate_exprs = (
        "coalesce(sum(delivered), 0) AS delivered",
        *[
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in ("symbols", "bars")
        ],
    )
    hourly_df = aggregate(
        sketches_df.selectExpr("*", f"{format_utc_hour('hour')} AS period"),
        ["period"],
        *estimate_exprs,
    )
    return hourly_df.unionByName(
        aggregate(sketches_df, [], "'ALL' AS period", *estimate_exprs)
    )


def summarize_symbols(
    raw_bars: DataFrame, tolerance: float = HOT_KEY_TOLERANCE
) -> DataFrame:
    """Build a mergeable heavy-hitters summary of the ingested rows by padded ``code``.

    Duplicate deliveries are counted, since they cost as much as any other row.
    """
    return summarize_keys(
        raw_bars.selectExpr(f"{pad_code('symbol')} AS code"),
        ["code"],
        capacity_for_tolerance(tolerance),
    )

"""Queries that read the input tables as streams, process all available data, and return the stored result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.refresh import select_fetch_attempts
from factorloom.operators.silences import find_silences
from factorloom.plans.inputs import AS_OF
from factorloom.plans.refresh import refresh_windows
from factorloom.sources.lake import Lake
from factorloom.sources.tables import TableReader
from factorloom.streaming import landing, replies, request_log, series, silences


def stream_bars_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily bars as responses arrive, keeping the latest version of each."""
    return replies.newest_bars(
        TableReader(spark, folder).stream("raw_bars"), Lake.scratch(spark)
    ).catch_up()


def stream_bars_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Pass valid response rows downstream and return the quarantined rows with their rejection reason."""
    quarantined_df = replies.quarantine(
        TableReader(spark, folder).stream("raw_bars"), Lake.scratch(spark)
    ).catch_up()
    return quarantined_df.select("row_id", "fetch_id", "code", "raw_date", "reason")


def stream_hot_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Track heavy hitters (symbols with over 1% of all ingested rows), with guaranteed bounds on their counts."""
    return landing.hot_symbols(
        TableReader(spark, folder).stream("raw_bars"), Lake.scratch(spark)
    ).catch_up()


def stream_fetch_coverage(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Check each request's date coverage as its log row and bars arrive on separate streams."""
    reader = TableReader(spark, folder)
    windows_df = refresh_windows(spark, folder, today)
    job = replies.coverage(
        reader.stream("bar_fetches"),
        reader.stream("raw_bars"),
        windows_df,
        Lake.scratch(spark),
    )
    return job.catch_up()


def stream_latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each symbol's latest MACD, RSI and average true range."""
    latest_df = series.latest_indicators(
        TableReader(spark, folder).stream("daily_bars"), Lake.scratch(spark)
    ).catch_up()
    return latest_df.select(
        "code",
        "date",
        "bar_days",
        "close",
        "macd",
        "macd_signal",
        "macd_hist",
        "rsi",
        "atr_14",
    )


def stream_matured_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar as soon as five subsequent bars are available."""
    return series.matured_labels(
        TableReader(spark, folder).stream("daily_bars"), Lake.scratch(spark)
    ).catch_up()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the provider's error rate and latency in five-minute tumbling windows."""
    return request_log.health(
        TableReader(spark, folder).stream("bar_fetches"), Lake.scratch(spark)
    ).catch_up()


def stream_retry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each symbol's requests into retry sessions and report each session's outcome."""
    return request_log.sessions(
        TableReader(spark, folder).stream("bar_fetches"), Lake.scratch(spark)
    ).catch_up()


def stream_silent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a symbol has had no requests for 30 minutes, and record when its requests resume."""
    return silences.silent_symbols(
        TableReader(spark, folder).stream("bar_fetches"), Lake.scratch(spark)
    ).catch_up()


def request_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find inactivity gaps in a complete request log; the batch equivalent of ``stream_silent_symbols``."""
    return find_silences(
        select_fetch_attempts(TableReader(spark, folder).read("bar_fetches"))
    )

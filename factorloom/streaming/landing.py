"""Streaming heavy-hitter detection over all ingested symbols, using a fixed-size summary."""

from pyspark.sql import DataFrame

from factorloom.operators.fetch_log import (
    HOT_KEY_SHARE,
    HOT_KEY_TOLERANCE,
    summarize_symbols,
)
from factorloom.operators.heavy_hitters import (
    capacity_for_tolerance,
    get_frequent_keys,
    merge_summaries,
)
from factorloom.sources.lake import Lake
from factorloom.streaming.runner import StreamJob


def hot_symbols(
    raw_bars: DataFrame,
    lake: Lake,
    share: float = HOT_KEY_SHARE,
    tolerance: float = HOT_KEY_TOLERANCE,
) -> StreamJob:
    """Track every code that may account for more than ``share`` of all ingested rows, with bounds on its count.

    Each batch is summarized map-side and merged into the stored summary. The bounds differ by less than
    ``tolerance`` times the total row count, regardless of batch boundaries. Counts are additive, so the summary
    records the last merged batch id to avoid double counting a batch that is replayed after a failure.
    """
    table = lake.table("streams/landing_summary")
    capacity = capacity_for_tolerance(tolerance)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        summary = summarize_symbols(batch, tolerance)
        if batch_id > 0:
            previous_summary = table.read()
            if previous_summary.select("batch_no").first().batch_no == batch_id:
                return
            summary = merge_summaries(
                summary.unionByName(previous_summary.drop("batch_no")), capacity
            )
        table.replace(summary.selectExpr("*", f"{batch_id}L AS batch_no"))

    symbols = raw_bars.select("symbol")
    return StreamJob(
        symbols,
        merge_batch,
        table,
        view=lambda summary: get_frequent_keys(summary, share),
        numbered=True,
    )

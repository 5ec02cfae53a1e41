"""Inactivity alerts per code, using keyed state and event-time timers in Spark's state store.

A code's state is its *bursts*: sessions of requests that are at most one gap apart. A silence is the interval
between two bursts. A request can only extend, add or merge bursts, and a duplicate has no effect, so neither
arrival order nor seen ids need to be tracked. State size grows with the number of silences, not requests.

No input row signals the silence after the last burst, so a timer is set and Spark invokes the state function
when the watermark passes it. State and timers are stored in the stream's checkpoint and survive a restart.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from factorloom.operators.frames import aggregate, assign, require_positive
from factorloom.operators.refresh import select_fetch_attempts
from factorloom.operators.silences import SILENCE_SECONDS, filter_overdue_pauses
from factorloom.sources.lake import Lake
from factorloom.streaming.runner import StreamJob
from factorloom.workspace import materialize

_BURST_SCHEMA = "code string, first_at long, last_at long, fetch_id long, errored long"
_STATE_SCHEMA = "bursts array<array<long>>, alerted boolean"
_CHANGE_COLUMNS = {
    "code": "string",
    "change": "string",
    "fetch_id": "long",
    "silent_since": "long",
    "resumed_at": "long",
    "after_error": "boolean",
}


class Burst(NamedTuple):
    """A session's first and last request times in epoch microseconds, plus the last request's id and error flag."""

    first_at: int
    last_at: int
    fetch_id: int
    errored: int


def _reported_silences(bursts: Sequence[Burst], alerted: bool) -> dict[int, tuple]:
    """Return the start, end and ``after_error`` of each reported silence, keyed by the preceding request's id."""
    resume_times = [burst.first_at for burst in bursts[1:]] + [None] * alerted
    return {
        burst.fetch_id: (burst.last_at, resumed_at, bool(burst.errored))
        for burst, resumed_at in zip(bursts, resume_times, strict=False)
    }


@dataclass(frozen=True)
class SilenceDetector:
    """Executor-side detection logic. ``gap`` and ``memory`` are in microseconds; without ``memory``, state never expires."""

    gap: int
    memory: int | None = None

    def condense(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate requests into bursts before the shuffle, to limit skew from frequently polled codes."""
        for batch in filter(len, batches):
            requests = batch.sort_by(
                [(name, "ascending") for name in ("code", "last_at", "fetch_id")]
            )
            codes = requests["code"].dictionary_encode().indices.to_numpy()
            end_indices = np.flatnonzero(
                (np.diff(codes) != 0)
                | (np.diff(requests["last_at"].to_numpy()) > self.gap)
            )
            first_at = requests["last_at"].take(np.append(0, end_indices + 1))
            yield requests.take(np.append(end_indices, len(requests) - 1)).add_column(
                1, "first_at", first_at
            )

    def revise(
        self, key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge a code's new bursts (none on a timeout) into its state and emit the changes to its silences."""
        stored_bursts, alerted = state.get if state.exists else ([], False)
        bursts, watermark_ms = [
            Burst(*burst) for burst in stored_bursts
        ], state.getCurrentWatermarkMs()
        old_silences = _reported_silences(bursts, alerted)
        cutoff = None if self.memory is None else 1000 * watermark_ms - self.memory
        for pdf in batches:
            new_bursts = map(Burst._make, pdf[list(Burst._fields)].to_numpy().tolist())
            bursts = self._united(
                [
                    *bursts,
                    *(
                        burst
                        for burst in new_bursts
                        if cutoff is None or burst.last_at >= cutoff
                    ),
                ]
            )
        if not bursts:
            return

        # The timeout timestamp must be positive, and fires once the watermark exceeds it.
        timeout_ms = (bursts[-1].last_at + self.gap) // 1000 - 1
        alerted = timeout_ms < max(watermark_ms, 1)
        new_silences = _reported_silences(bursts, alerted)
        num_expired = (
            0
            if cutoff is None
            else sum(burst.first_at < cutoff for burst in bursts[1:])
        )
        state.update(([list(burst) for burst in bursts[num_expired:]], alerted))
        if not alerted:
            state.setTimeoutTimestamp(timeout_ms)

        changes = [
            ("seen", None, bursts[-1].last_at, None, None),
            *(
                ("withdrawn", fetch_id, *old)
                for fetch_id, old in old_silences.items()
                if fetch_id not in new_silences
            ),
            *(
                ("raised", fetch_id, *new)
                for fetch_id, new in new_silences.items()
                if new != old_silences.get(fetch_id)
            ),
        ]
        yield pd.DataFrame(
            [(*key, *change) for change in changes],
            columns=list(_CHANGE_COLUMNS),
            dtype=object,
        )

    def _united(self, bursts: Iterable[Burst]) -> list[Burst]:
        merged = []
        for burst in sorted(bursts):
            if merged and burst.first_at - merged[-1].last_at <= self.gap:
                merged[-1] = Burst(merged[-1].first_at, *max(merged[-1][1:], burst[1:]))
            else:
                merged.append(burst)
        return merged


def silence_changes(fetches: DataFrame, detector: SilenceDetector) -> DataFrame:
    """Return a changelog stream of silences, where ``change`` is 'raised' (new or updated) or 'withdrawn' (retracted).

    Rows marked 'seen' only report, in ``silent_since``, the latest request time of each code the batch affected.
    """
    requests = select_fetch_attempts(fetches).selectExpr(
        "code",
        "unix_micros(fetched_at) AS last_at",
        "fetch_id",
        "bigint(errored) AS errored",
    )
    bursts = requests.mapInArrow(detector.condense, _BURST_SCHEMA).selectExpr(
        "*", "timestamp_micros(last_at) AS event_time"
    )
    watermarked = bursts.withWatermark("event_time", "0 seconds")
    # Spark drops rows behind the watermark. Null out the event time after it has advanced the watermark, so no row is late.
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("event_time", metadata=watermarked.schema["event_time"].metadata)
    )
    changes = (
        watermarked.select("code", *Burst._fields, null_event_time)
        .groupBy("code")
        .applyInPandasWithState(
            detector.revise,
            ", ".join(f"{name} {dtype}" for name, dtype in _CHANGE_COLUMNS.items()),
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return assign(
        changes,
        {name: f"timestamp_micros({name})" for name in ("silent_since", "resumed_at")},
    )


def silent_symbols(
    fetches: DataFrame,
    lake: Lake,
    gap_seconds: int = SILENCE_SECONDS,
    *,
    forget_after_seconds: int | None = None,
) -> StreamJob:
    """Maintain the result of :func:`~factorloom.operators.silences.find_silences`, including arbitrarily late requests.

    With ``forget_after_seconds``, requests further than that behind the watermark are dropped instead, and silences
    that ended before that cutoff are evicted from the state. They remain in the table.

    Timers have millisecond precision, so one may fire a fraction of a millisecond early. The exact latest event
    time is also stored, and the job's ``read`` uses it to filter out such premature alerts.
    """
    require_positive(gap_seconds=gap_seconds)
    retention_micros = (
        None if forget_after_seconds is None else forget_after_seconds * 1_000_000
    )
    table = lake.table("streams/silences", "fetch_id")
    clock_table = lake.table(
        "streams/silence_clock", "log", precedence="clock DESC NULLS LAST"
    )

    def upsert_changes(batch: DataFrame) -> None:
        changes = materialize(batch, "silence-changes")
        table.upsert(changes.where("change <> 'seen'"))
        clock_table.upsert(
            aggregate(changes, [], "'requests' AS log", "max(silent_since) AS clock")
        )

    def get_current_silences(df: DataFrame) -> DataFrame:
        return filter_overdue_pauses(
            df.where("change = 'raised'"), clock_table.read(), gap_seconds
        )

    changes = silence_changes(
        fetches, SilenceDetector(gap_seconds * 1_000_000, retention_micros)
    )
    return StreamJob(
        changes, upsert_changes, table, output_mode="update", view=get_current_silences
    )

"""Export the training dataset from a snapshot."""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.errors import BarValidationError, EmptyDatasetError
from factorloom.functions.text import first_match, text_literal
from factorloom.operators.bars import (
    prepare_days_for_validation,
    validate_days,
    add_sample_row_ids,
)
from factorloom.operators.dataset import build_scaled_dataset_from_series
from factorloom.operators.frames import aggregate, observe_metrics, require_positive
from factorloom.operators.joins import broadcast_or_salted_join
from factorloom.operators.labels import DEFAULT_LABELS, LabelRule
from factorloom.sources.exports import DatasetExport
from factorloom.sources.snapshots import Snapshot, load_snapshot
from factorloom.workspace import materialize

log = logging.getLogger(__name__)

# Row counts per code before and after deduplication. All bars without a valid date count as one series row.
_ROW_COUNT_EXPRS = (
    "sum(copies) AS loaded",
    "count(date) + bigint(bool_or(date IS NULL)) AS series_rows",
)


@dataclass
class DatasetJob:
    """Clean, featurize, label, scale and export the given ``symbols`` of a snapshot (all by default).

    Exported codes overwrite their previous output; other codes are left unchanged. Every run stores
    and returns a report with one row per processed code, listing that code's files. Rejected or empty
    codes do not fail the run unless ``fail_on_rejected`` is set. A run that produces no rows at all
    fails unless ``allow_empty`` is set.

    With ``resume``, codes already completed from the same snapshot and label rule are skipped if their files
    are intact. Codes in a corrupt file are re-exported, or reported as 'damaged' if this run cannot rewrite them.

    The bars are read once; validation results and output rows both derive from the materialized daily rows.
    Symbol counts, emptiness checks and the last run's ``totals`` use metrics observed during writes, so they
    trigger no extra Spark jobs.
    """

    spark: SparkSession
    snapshot_folder: str
    output_folder: str
    symbols: Sequence[str] | None = None
    labels: LabelRule = DEFAULT_LABELS
    resume: bool = False
    fail_on_rejected: bool = False
    allow_empty: bool = False

    def __post_init__(self) -> None:
        self.export = DatasetExport(self.spark, self.output_folder)
        self.totals = Counter()

    @cached_property
    def _snapshot(self) -> Snapshot:
        return load_snapshot(self.spark, self.snapshot_folder)

    @property
    def _source(self) -> str:
        return f"{self._snapshot.identity} with {self.labels}"

    @property
    def _totals(self) -> dict[str, str]:
        """SQL expressions for code counts by status and bar counts by outcome. The last five sum to ``loaded``."""
        accepted_rows = "if(rule IS NULL, series_rows, 0)"
        tail_rows = (
            f"least({accepted_rows}, {self.labels.horizon})"
            if self.labels.horizon > 0
            else accepted_rows
        )
        status_counts = {
            f"{status}_codes": f"bigint(status = '{status}')"
            for status in ("exported", "rejected", "empty", "damaged")
        }
        return status_counts | {
            "loaded": "loaded",
            "duplicates": "loaded - series_rows",
            "rejected": f"series_rows - {accepted_rows}",
            "tail_rows": tail_rows,
            "incomplete": f"{accepted_rows} - {tail_rows} - row_count",
            "exported": "row_count",
        }

    def run(self) -> DataFrame:
        """Export all codes in a single batch."""
        (report,) = self.run_in_parts(1)
        return report

    def run_in_parts(self, num_batches: int) -> Iterator[DataFrame]:
        """Commit the codes in batches and yield each report, so that an interruption loses only the current batch."""
        require_positive(parts=num_batches)
        bars = self._snapshot.unchecked_bars(self.symbols)
        completed_codes = None
        damaged_codes = None
        if self.resume and self.export.reports.runs():
            damaged_codes = materialize(self.export.damaged(), "damaged")
            completed_codes = materialize(
                self._reported_codes().join(damaged_codes, "code", "left_anti"),
                "finished",
            )
            bars = broadcast_or_salted_join(
                bars, completed_codes, ["code"], "left_anti"
            )
        daily_df, validation_df = self._judge(bars, completed_codes)
        # Valid daily rows are bounded per code, which limits skew. If this join shuffles, the windows reuse that shuffle.
        series = daily_df.where("fault IS NULL").join(
            validation_df.where("status = 'ok'"), "code", "left_semi"
        )

        log.info("exporting %s to %s", self._source, self.output_folder)
        self.totals = Counter()
        for batch_index in range(num_batches):
            batch_filter = f"pmod(xxhash64(code), {num_batches}) = {batch_index}"
            written_df, validation_with_samples = run_concurrently(
                self.spark,
                [
                    partial(
                        self.export.write,
                        build_scaled_dataset_from_series(
                            series.where(batch_filter), self.labels
                        ),
                        allow_empty=True,
                    ),
                    partial(
                        materialize,
                        add_sample_row_ids(validation_df.where(batch_filter), daily_df),
                        "explained",
                    ),
                ],
            )
            unrepaired_codes = (
                None
                if damaged_codes is None
                else damaged_codes.where(batch_filter).join(
                    written_df, "code", "left_anti"
                )
            )
            yield self._report(validation_with_samples, written_df, unrepaired_codes)
        log.info("finished with %s", dict(self.totals))
        self._refuse_empty()

    def _reported_codes(self) -> DataFrame:
        """Return codes whose latest report is from this source and whose reported files, if any, are still current."""
        reports = self.export.reports.read(
            "report_path string, source string, code string, files array<string>"
        )
        latest_reports = aggregate(
            reports, ["code"], "max(struct(report_path, source, files)) AS report"
        )
        same_source_reports = latest_reports.where(
            F.col("report.source") == self._source
        )
        reports_with_files = same_source_reports.join(
            self.export.locations(self.export.catalog()), "code", "left"
        )
        return reports_with_files.where(
            "report.files IS NULL OR report.files = files"
        ).select("code")

    def _judge(
        self, bars: DataFrame, completed_codes: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Validate the bars and return the materialized daily rows and the validation results for the requested codes."""
        daily_df = materialize(prepare_days_for_validation(bars), "days")
        present_codes = validate_days(daily_df, *_ROW_COUNT_EXPRS)
        if completed_codes is not None:
            present_codes = present_codes.unionByName(
                completed_codes, allowMissingColumns=True
            )
        validation_df = self._snapshot.check_symbols(
            present_codes, self.symbols
        ).rows.where("status IS NOT NULL")
        rejected_df = validation_df.where("status <> 'ok'")
        if self.fail_on_rejected and (
            first_rejected := add_sample_row_ids(rejected_df, daily_df)
            .orderBy("code")
            .first()
        ):
            raise BarValidationError(
                f"{first_rejected.code}: {first_rejected.status} in {first_rejected.bad_rows} row(s), such as {first_rejected.sample_row_ids}"
            )
        return daily_df, validation_df

    def _report(
        self,
        validation_df: DataFrame,
        written_df: DataFrame,
        unrepaired_codes: DataFrame | None,
    ) -> DataFrame:
        """Write a report marking each code 'exported', 'rejected' (with rule, count and samples), 'empty' or 'damaged'."""
        rule_results = validation_df.selectExpr(
            "* EXCEPT (status)", "nullif(status, 'ok') AS rule"
        )
        metric_only_cols = ("rule", "loaded", "series_rows")
        status_expr = first_match(
            {"rejected": "rule IS NOT NULL", "empty": "row_count IS NULL"},
            otherwise="exported",
        )
        report_rows = rule_results.join(
            self.export.locations(written_df), "code", "left"
        ).selectExpr(
            f"{text_literal(self._source)} AS source",
            "code",
            f"{status_expr} AS status",
            "coalesce(row_count, 0) AS row_count",
            "files",
            "coalesce(rule, if(row_count IS NULL, 'no_complete_labelled_row', NULL)) AS reason",
            "nullif(bad_rows, 0) AS bad_rows",
            "sample_row_ids",
            *metric_only_cols,
        )
        if unrepaired_codes is not None:
            damaged_exprs = (
                "code",
                "'damaged' AS status",
                "files",
                "'unreadable_file' AS reason",
            )
            damaged_rows = self.export.locations(unrepaired_codes).selectExpr(
                *damaged_exprs, "0L AS row_count", "0L AS series_rows"
            )
            report_rows = report_rows.unionByName(
                damaged_rows, allowMissingColumns=True
            )
        report_rows, observation = observe_metrics(
            report_rows,
            *(
                f"coalesce(sum({sql}), 0) AS {name}"
                for name, sql in self._totals.items()
            ),
        )
        report = self.export.reports.write(report_rows.drop(*metric_only_cols))
        self.totals.update(observation.get)
        if self.fail_on_rejected and (
            self.totals["empty_codes"] or self.totals["damaged_codes"]
        ):
            first_failure = report.where("status <> 'exported'").orderBy("code").first()
            raise EmptyDatasetError(f"{first_failure.code}: {first_failure.reason}")
        return report

    def _refuse_empty(self) -> None:
        if self.allow_empty or self.totals["exported"]:
            return
        if not self.resume or self.export.catalog().isEmpty():
            raise EmptyDatasetError(
                f"no code of {self._snapshot.folder} has a complete, labelled row"
            )

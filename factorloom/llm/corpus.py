"""Shared helpers for document tables: text selection, row keys, id range partitioning and sampling."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.errors import DataError
from factorloom.operators.frames import (
    aggregate,
    observe_metrics,
    repeat_rows,
    require_columns,
    require_positive,
    create_small_dataframe,
)
from factorloom.operators.joins import (
    fits_broadcast,
    broadcast_or_salted_join,
    total_bytes_sql,
)
from factorloom.workspace import (
    materialize,
    new_work_folder,
    work_scope,
    materialize_to_parquet,
)

MAX_CLASSES = 500
ID_KEY = f"coalesce(bigint(doc_id), {2**63 - 1})"
TEXT_KEY = "xxhash64(coalesce(string(text), ''))"
ROW_KEY = ("id_key", "text_key")
_SAMPLE_DRAW = f"pmod(xxhash64(doc_id, 'sample'), {2**48}) / {2**48}"

# These can only be set per session. They affect a query's memory and disk usage, never its result. An Arrow
# batch is held twice off-heap in the JVM and once in Python, and by default may reach 64 MB.
LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_conf_override_lock = threading.Lock()
_conf_overrides_by_session: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    require_columns(docs, ("doc_id", "text"), "reading documents")
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def add_copy_number(texts: DataFrame) -> DataFrame:
    """Add a ``copy`` column to the output of :func:`select_texts`, numbering identical rows from 1.

    Unlike a row's position, the number is stable across retries. Only rows with a duplicated id can be identical,
    so only those are aggregated, and each task shuffles a given text once. If there are too many such ids to
    broadcast, all rows are aggregated instead, which avoids a join that a hot key could skew.
    """
    keyed_df = texts.selectExpr("*", f"{ID_KEY} AS id_key")
    duplicate_ids = (
        aggregate(keyed_df, ["id_key"], "count(*) AS rows")
        .where("rows > 1")
        .select("id_key")
    )
    observed_df, metrics = observe_metrics(
        duplicate_ids, "count(*) AS rows", f"{total_bytes_sql(duplicate_ids)} AS size"
    )
    duplicate_ids = materialize(observed_df, "shared-ids")
    if not metrics.get["rows"]:
        return texts.selectExpr("*", "1L AS copy")

    unique_df = keyed_df.where("false")
    candidates_df = keyed_df
    if fits_broadcast(duplicate_ids, **metrics.get):
        unique_df, candidates_df = (
            keyed_df.join(F.broadcast(duplicate_ids), "id_key", how)
            for how in ("left_anti", "left_semi")
        )
    numbered_df = repeat_rows(
        aggregate(candidates_df, texts.columns, "count(*) AS copies"), "copies", "copy"
    )
    return unique_df.selectExpr(*texts.columns, "1L AS copy").unionByName(
        numbered_df.drop("copies")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add a key that distinguishes texts sharing an id."""
    return docs.selectExpr(
        "struct(*) AS row", f"{ID_KEY} AS id_key", f"{TEXT_KEY} AS text_key"
    )


def join_on_row_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Join :func:`with_row_key` output to ``keyed_df``. A Bloom filter avoids shuffling most unmatched texts."""
    return broadcast_or_salted_join(
        with_row_key(docs),
        keyed_df,
        ROW_KEY,
        how,
        spread_by=ROW_KEY,
        salts=1,
        screened=True,
    )


def join_results(
    docs: DataFrame, results: DataFrame, how: str, *columns: str
) -> DataFrame:
    """Join :func:`with_row_key` output to a narrow ``results`` table that has ``doc_id`` and ``text_key``."""
    return join_on_row_key(
        docs, results.selectExpr(f"{ID_KEY} AS id_key", "text_key", *columns), how
    )


def _swap_conf(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous_conf


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`LOW_FOOTPRINT_CONF`. Overlapping calls are reference-counted; the last to exit restores the old values."""
    with _conf_override_lock:
        ref_count, previous_conf = _conf_overrides_by_session.get(spark) or (
            0,
            _swap_conf(spark, LOW_FOOTPRINT_CONF),
        )
        _conf_overrides_by_session[spark] = ref_count + 1, previous_conf
    try:
        yield
    finally:
        with _conf_override_lock:
            ref_count, previous_conf = _conf_overrides_by_session.pop(spark)
            if ref_count > 1:
                _conf_overrides_by_session[spark] = ref_count - 1, previous_conf
            else:
                _swap_conf(spark, previous_conf)


def materialize_and_cleanup(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then clean up its intermediate tables and shuffle files."""
    folder = new_work_folder(spark, purpose)
    with lean_settings(spark), work_scope(spark):
        return materialize_to_parquet(compute(), folder)


def compute_id_boundaries(docs: DataFrame, ranges: int) -> list[int]:
    """Return ascending id boundaries that split the documents into at most ``ranges`` ranges of similar row count.

    Unlike ``repartitionByRange``, this reads only the ids, and retried tasks use the same boundaries.
    """
    require_positive(ranges=ranges)
    percentiles_sql = ", ".join(f"{index / ranges}D" for index in range(ranges))
    quantiles = docs.selectExpr(
        f"percentile_approx({ID_KEY}, array({percentiles_sql}), {20 * ranges})"
    ).first()[0]
    return sorted(set((quantiles or [])[1:]))


def range_index_expr(boundaries: Sequence[int]) -> str:
    """Build SQL that binary-searches a row's range index, the number of boundaries at or below its id. Null ids go last."""
    if not boundaries:
        return "0"
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    boundary_expr = f"get(array({', '.join(f'{value}L' for value in boundaries)}), passed + step - 1)"
    return f"aggregate(array({steps_sql}), 0, (passed, step) -> if({boundary_expr} <= {ID_KEY}, passed + step, passed))"


class StratifiedSample(NamedTuple):
    """Sampled rows (``doc_id``, ``text``, ``label``, pseudo-random ``draw``) and the class sizes before sampling."""

    rows: DataFrame
    class_sizes: dict
    max_rows: int

    def within_bytes(self, bytes_per_class: int) -> DataFrame:
        """Take distinct rows in ``draw`` order until each class reaches ``bytes_per_class``, without truncating texts."""
        require_positive(bytes_per_class=bytes_per_class)
        sample_df = materialize(
            self.rows.selectExpr("*", f"{TEXT_KEY} AS text_key"), "sample"
        )
        sizes_df = sample_df.selectExpr(
            "draw", "doc_id", "text_key", "label", "octet_length(text) AS size"
        ).distinct()
        selected_keys = _limit_per_class(sizes_df, self.max_rows, bytes_per_class)
        return (
            sample_df.join(
                F.broadcast(selected_keys), ["doc_id", "text_key"], "left_semi"
            )
            .drop("text_key")
            .distinct()
        )


def _limit_per_class(df: DataFrame, max_rows: int, size_per_class: int) -> DataFrame:
    """From the first ``max_rows`` sorted by all columns, take rows until each label's total ``size`` reaches the limit."""
    size_by_label, selected_rows = Counter(), []
    for row in df.orderBy(df.columns).limit(max_rows).collect():
        if size_by_label[row.label] < size_per_class:
            size_by_label[row.label] += row.size
            selected_rows.append(row)
    return create_small_dataframe(df.sparkSession, selected_rows, df.schema.toDDL())


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, docs_per_class: int
) -> StratifiedSample:
    """Sample the texts of at most ``docs_per_class`` ids per class. Sampling is hash-based and deterministic.

    Rows of ``labels`` with a null id or label are ignored. If an id has conflicting labels, the maximum is used.
    """
    require_positive(docs_per_class=docs_per_class)
    require_columns(labels, ("doc_id", label_col), "sampling labels")
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).alias("label")
    ).dropna()
    valid_labels = aggregate(valid_labels, ["doc_id"], "max(label) AS label")
    class_sizes = dict(
        valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise DataError(f"{label_col} has more than {MAX_CLASSES} values")

    class_sizes_df = create_small_dataframe(
        docs.sparkSession,
        class_sizes.items(),
        f"label {dict(valid_labels.dtypes)['label']}, members long",
    )
    draws_df = valid_labels.join(F.broadcast(class_sizes_df), "label").selectExpr(
        f"{_SAMPLE_DRAW} * members AS draw", "doc_id", "label", "1 AS size"
    )
    # ``draw`` approximates the row's rank within its class, so this prefilter keeps only slightly more than the sample.
    candidates_df = draws_df.where(f"draw < {1.2 * docs_per_class + 50}")
    max_rows = 2 * (docs_per_class + 50) * len(class_sizes)
    sampled_ids = _limit_per_class(candidates_df, max_rows, docs_per_class).drop("size")
    return StratifiedSample(
        select_texts(docs).join(F.broadcast(sampled_ids), "doc_id"),
        class_sizes,
        max_rows,
    )

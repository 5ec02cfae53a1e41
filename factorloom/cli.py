"""Run jobs from a shell or a scheduler. Exits with code 1 if a job rejects the data or an argument as invalid."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from factorloom.jobs import master, models
from factorloom.jobs.backtest import run_backtest, get_trading_prices
from factorloom.jobs.dataset import DatasetJob
from factorloom.jobs.features import extend_features, store_adjusted_features
from factorloom.jobs.landing import hot_symbols, record_landing_summary
from factorloom.jobs.nightly import run_nightly
from factorloom.jobs.refresh import refresh_bars, retry_failed
from factorloom.models.adaptive import Budget
from factorloom.models.boosting import BoostSettings
from factorloom.models.evaluation import area_under_roc
from factorloom.operators.features import add_features
from factorloom.operators.labels import LabelRule
from factorloom.operators.master_rules import MasterLimits
from factorloom.operators.trades import summarize_performance
from factorloom.operators.universe import plan_fetch_windows, select_universe
from factorloom.plans.catalog import QUERIES
from factorloom.sources.lake import LISTS_PROVIDER, PAGES_PROVIDER, BarFeed, Lake
from factorloom.sources.masters import with_master_key
from factorloom.sources.retention import find_expired_folders
from factorloom.sources.snapshots import load_snapshot, publish_snapshot
from factorloom.sources.symbol_files import import_symbol_files
from factorloom.sources.tables import (
    TableReader,
    read_with_inferred_schema,
    with_row_ids,
)
from factorloom.streaming import landing, replies, request_log, series, silences
from factorloom.workspace import parquet_writer, work_scope

Arguments = argparse.Namespace

# Single-source streams: name -> (job builder, source table).
STREAMS = {
    "newest-bars": (replies.newest_bars, "raw_bars"),
    "quarantine": (replies.quarantine, "raw_bars"),
    "hot-symbols": (landing.hot_symbols, "raw_bars"),
    "indicators": (series.latest_indicators, "daily_bars"),
    "labels": (series.matured_labels, "daily_bars"),
    "health": (request_log.health, "bar_fetches"),
    "sessions": (request_log.sessions, "bar_fetches"),
    "silences": (silences.silent_symbols, "bar_fetches"),
}


def _parse_symbols(text: str) -> list[str]:
    return [symbol for symbol in map(str.strip, text.split(",")) if symbol]


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "--lake": {
        "required": True,
        "help": "folder that holds the stores, snapshots and audits",
    },
    "--tables": {"required": True, "help": "folder of the landed input tables"},
    "--today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day of the run, as yyyy-mm-dd",
    },
    "--provider": {
        "choices": (LISTS_PROVIDER, PAGES_PROVIDER),
        "default": LISTS_PROVIDER,
        "help": "whose master",
    },
    "--bar-provider": {"default": BarFeed.provider, "help": "whose bars"},
    "--adjust": {
        "default": BarFeed.adjust,
        "help": "how the bars' prices are adjusted",
    },
    "--frequency": {"default": BarFeed.frequency, "help": "the bars' frequency"},
    "--strict": _flag_option("treat warnings as errors"),
    "--compare": _flag_option("also judge the drift from the previous version"),
    "--min-rows": {
        "type": int,
        "default": MasterLimits.min_rows,
        "help": "a master must have more rows",
    },
    "--max-rows": {
        "type": int,
        "default": MasterLimits.max_rows,
        "help": "a master must have fewer rows",
    },
    "--dry-run": _flag_option("only show what would be removed"),
    "--symbols": {
        "type": _parse_symbols,
        "help": "comma-separated codes; all by default",
    },
    "--top": {"type": int, "help": "only the first N of the chosen codes"},
    "--name": {"help": "the snapshot's name; a time stamp by default"},
    "--keep-latest": _flag_option("leave 'latest' as it is"),
    "--snapshot": {
        "required": True,
        "help": "folder of a snapshot, such as LAKE/snapshots/latest",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--horizon": {
        "type": int,
        "default": LabelRule.horizon,
        "help": "bars until a label is known",
    },
    "--threshold": {
        "type": float,
        "default": LabelRule.threshold,
        "help": "least return that is labelled 1",
    },
    "--resume": _flag_option(
        "keep the codes that an earlier run finished from this snapshot"
    ),
    "--parts": {
        "type": int,
        "default": 1,
        "help": "commit the codes in so many parts, one after the other",
    },
    "--fail-on-rejected": _flag_option(
        "stop if any code is rejected or left without rows"
    ),
    "--bars": {"required": True, "help": "Parquet table of the new bars"},
    "--master-file": {
        "required": True,
        "help": "Parquet file with code, name, exchange and list_date",
    },
    "--bar-files": {
        "required": True,
        "help": "folder with one Parquet file of bars per symbol",
    },
    "--run-no": {
        "type": int,
        "required": True,
        "help": "number to record with the new rows",
    },
    "--days": {
        "type": int,
        "default": 1,
        "help": "how many days up to --today to judge together",
    },
    "--brackets": {
        "type": int,
        "help": "search adaptively in so many brackets; by default try a fixed grid",
    },
    "--tuned": _flag_option("use the settings that the last 'tune' found best"),
    "--every": {
        "help": "keep running at an interval such as '30 seconds'; by default catch up and stop"
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "stream": {"choices": (*STREAMS, "coverage")},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from 'factorloom queries'",
    },
}
FEED_OPTIONS = ("--bar-provider", "--adjust", "--frequency")
LABEL_OPTIONS = ("--horizon", "--threshold")
COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]] = (
    {}
)


def command(name: str, *options: str) -> Callable:
    """Register a function as a subcommand with the given :data:`OPTIONS`, using its docstring as the help text."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    feed = (
        BarFeed(args.bar_provider, args.adjust, args.frequency)
        if "adjust" in args
        else BarFeed()
    )
    return Lake(spark, args.lake, feed)


def _build_label_rule(args: Arguments) -> LabelRule:
    return LabelRule(args.horizon, args.threshold)


def _get_boost_settings(spark: SparkSession, args: Arguments) -> BoostSettings:
    return (
        models.tuned_settings(_open_lake(spark, args))
        if args.tuned
        else BoostSettings()
    )


@command("import-tables", "--lake", "--tables", *FEED_OPTIONS)
def _import_tables(spark: SparkSession, args: Arguments) -> None:
    """Initialize a lake from existing securities and daily_bars tables."""
    tables = TableReader(spark, args.tables)
    _open_lake(spark, args).start_from(
        tables.as_stored("securities"), tables.as_stored("daily_bars")
    )


@command(
    "import-files",
    "--lake",
    "--master-file",
    "--bar-files",
    "--today",
    "--provider",
    *FEED_OPTIONS,
)
def _import_files(spark: SparkSession, args: Arguments) -> None:
    """Initialize a lake from a security master file, stored as of today, and a directory of per-symbol bar files."""
    lake = _open_lake(spark, args)
    master_df = with_row_ids(read_with_inferred_schema(spark, args.master_file))
    import_symbol_files(lake.bars, args.bar_files)
    lake.masters.save(with_master_key(master_df, args.provider, args.today))


@command("import-bars", "--lake", "--bar-files", *FEED_OPTIONS)
def _import_bars(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the history of each symbol that has a file in the directory, leaving other symbols unchanged."""
    print(
        f"imported {import_symbol_files(_open_lake(spark, args).bars, args.bar_files)} bars"
    )


@command("refresh-master", "--lake", "--tables", "--today", "--provider")
def _refresh_master(spark: SparkSession, args: Arguments) -> None:
    """Build and store a provider's security master from landed data, without validating it."""
    lake = _open_lake(spark, args)
    tables = TableReader(spark, args.tables)
    if args.provider == PAGES_PROVIDER:
        master_df = master.refresh_from_pages(lake, tables)
    else:
        master_df = master.refresh_from_lists(lake, tables, args.today)
    print(f"stored {master_df.count()} rows")


@command(
    "validate-master",
    "--lake",
    "--today",
    "--provider",
    "--strict",
    "--compare",
    "--min-rows",
    "--max-rows",
)
def _validate_master(spark: SparkSession, args: Arguments) -> None:
    """Audit the current security master and fail if it has errors."""
    limits = MasterLimits(args.min_rows, args.max_rows)
    audit = master.validate_master(
        _open_lake(spark, args),
        args.today,
        args.provider,
        strict=args.strict,
        compare=args.compare,
        limits=limits,
    )
    audit.selectExpr("row_count", "passed", "warnings.message AS warnings").show(
        truncate=False
    )


@command("clean-master", "--lake", "--today", "--provider", "--strict", "--dry-run")
def _clean_master(spark: SparkSession, args: Arguments) -> None:
    """Remove invalid rows from the current security master."""
    master.clean_master(
        _open_lake(spark, args),
        args.today,
        args.provider,
        strict=args.strict,
        dry_run=args.dry_run,
    ).show()


@command("show-master", "--lake", "--provider")
def _show_master(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of the current security master."""
    _open_lake(spark, args).masters.current(args.provider).rows.orderBy("code").show()


@command("merge-history", "--lake")
def _merge_history(spark: SparkSession, args: Arguments) -> None:
    """Merge the stored security masters into an SCD Type 2 history of each security's attributes."""
    lake = _open_lake(spark, args)
    print(
        f"the history has {master.merge_history(lake, lake.masters.read().rows).count()} periods"
    )


@command(
    "plan-fetch", "--lake", "--output", "--today", "--provider", "--symbols", "--top"
)
def _plan_fetch(spark: SparkSession, args: Arguments) -> None:
    """Write the date range needed to refresh each symbol as JSON Lines for a fetcher."""
    universe = select_universe(
        _open_lake(spark, args).masters.current(args.provider).rows,
        args.symbols,
        args.top,
    )
    plan_fetch_windows(universe, args.today).where("start_date <= end_date").drop(
        "list_date"
    ).write.json(args.output)


@command("hot-symbols", "--lake", "--tables", "--today", "--days")
def _hot_symbols(spark: SparkSession, args: Arguments) -> None:
    """Record a summary of today's landed responses and print symbols with over 1 percent of the last N days' rows."""
    lake = _open_lake(spark, args)
    record_landing_summary(
        lake, TableReader(spark, args.tables).read("raw_bars"), args.today
    )
    hot_symbols_df = hot_symbols(
        lake, args.today - timedelta(args.days - 1), args.today
    )
    for symbol in hot_symbols_df.orderBy(
        "estimated_rows", "code", ascending=[False, True]
    ).collect():
        print(
            f"{symbol.code}: {symbol.least_rows} to {symbol.most_rows} of {symbol.total_rows} rows"
        )


@command(
    "refresh-bars",
    "--lake",
    "--tables",
    "--today",
    "--provider",
    "--symbols",
    "--top",
    *FEED_OPTIONS,
)
def _refresh_bars(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the history of each symbol whose landed response covers its fetch window."""
    tables = TableReader(spark, args.tables)
    refresh = refresh_bars(
        _open_lake(spark, args),
        tables,
        args.today,
        args.provider,
        symbols=args.symbols,
        top=args.top,
    )
    refresh.outcomes.groupBy("status", "reason").count().show()
    refresh.failures.select("code", "message").orderBy("code").show(truncate=100)


@command("retry-bars", "--lake", "--tables", "--today", "--provider", *FEED_OPTIONS)
def _retry_bars(spark: SparkSession, args: Arguments) -> None:
    """Refresh only the symbols that failed in the last run."""
    refresh = retry_failed(
        _open_lake(spark, args),
        TableReader(spark, args.tables),
        args.today,
        args.provider,
    )
    refresh.outcomes.groupBy("status", "reason").count().show()


@command(
    "publish-snapshot", "--lake", "--provider", "--name", "--keep-latest", *FEED_OPTIONS
)
def _publish_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Publish the current security master and all bars as a named snapshot."""
    lake = _open_lake(spark, args)
    print(
        publish_snapshot(
            lake,
            args.name,
            master_provider=args.provider,
            update_latest=not args.keep_latest,
        )
    )


@command(
    "export-dataset",
    "--snapshot",
    "--output",
    "--symbols",
    *LABEL_OPTIONS,
    "--resume",
    "--parts",
    "--fail-on-rejected",
)
def _export_dataset(spark: SparkSession, args: Arguments) -> None:
    """Export the scaled training dataset from a snapshot."""
    job = DatasetJob(
        spark,
        args.snapshot,
        args.output,
        symbols=args.symbols,
        labels=_build_label_rule(args),
        resume=args.resume,
        fail_on_rejected=args.fail_on_rejected,
    )
    for report in job.run_in_parts(args.parts):
        report.groupBy("status", "reason").count().show(truncate=False)
    print(", ".join(f"{name}: {count}" for name, count in job.totals.items()))


@command("nightly", "--lake", "--tables", "--today", "--provider", *FEED_OPTIONS)
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Validate and clean the security master, refresh the bars, publish a snapshot and export LAKE/dataset."""
    dataset = run_nightly(
        _open_lake(spark, args),
        TableReader(spark, args.tables),
        args.today,
        args.provider,
    )
    print(f"the dataset has {dataset.count()} rows")


@command("list-expired", "--lake")
def _list_expired(spark: SparkSession, args: Arguments) -> None:
    """List directories no longer needed by any table, snapshot or export, one per line. Nothing is deleted."""
    for folder in find_expired_folders(_open_lake(spark, args)):
        print(folder)


@command("extend-features", "--lake", "--bars", "--run-no")
def _extend_features(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the stored feature table with new or late-arriving bars."""
    extend_features(
        _open_lake(spark, args),
        read_with_inferred_schema(spark, args.bars),
        args.run_no,
    )


@command(
    "adjust-features",
    "--lake",
    "--snapshot",
    "--tables",
    "--today",
    "--symbols",
    *LABEL_OPTIONS,
)
def _adjust_features(spark: SparkSession, args: Arguments) -> None:
    """Store indicators and labels computed from prices adjusted for dividends and splits."""
    tables = TableReader(spark, args.tables)
    bars = load_snapshot(spark, args.snapshot).bars(args.symbols)
    corporate_actions = tables.read("adjust_factors")
    calendar = tables.read("trade_calendar")
    store_adjusted_features(
        _open_lake(spark, args),
        bars,
        corporate_actions,
        calendar,
        args.today,
        labels=_build_label_rule(args),
    )


@command("store-series", "--lake", "--snapshot", "--symbols", *FEED_OPTIONS)
def _store_series(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot's deduplicated series to a bucketed table, or upsert only the given symbols."""
    store = _open_lake(spark, args).series
    bars = load_snapshot(spark, args.snapshot).bars(args.symbols)
    (store.replace if args.symbols is None else store.upsert)(bars)
    print(f"the series lie in {store.buckets} buckets")


@command("series-features", "--lake", "--output", "--symbols", *FEED_OPTIONS)
def _series_features(spark: SparkSession, args: Arguments) -> None:
    """Compute and write all twenty features for the stored series, without a shuffle."""
    parquet_writer(
        add_features(_open_lake(spark, args).series.read(args.symbols))
    ).save(args.output)


@command("tune", "--lake", "--snapshot", "--brackets", *LABEL_OPTIONS)
def _tune(spark: SparkSession, args: Arguments) -> None:
    """Tune the classifier's hyperparameters with time-series validation and store the best settings."""
    dataset = models.training_table(
        load_snapshot(spark, args.snapshot).bars(), _build_label_rule(args)
    )
    if args.brackets is None:
        trials = models.tune_settings(_open_lake(spark, args), dataset)
    else:
        trials = models.tune_adaptively(
            _open_lake(spark, args), dataset, budget=Budget(args.brackets)
        )
    trials.show(trials.count(), truncate=False)


@command("walk-forward", "--lake", "--snapshot", "--tuned", *LABEL_OPTIONS)
def _walk_forward(spark: SparkSession, args: Arguments) -> None:
    """Store out-of-sample scores for five walk-forward folds and print the ROC AUC of each."""
    lake = _open_lake(spark, args)
    settings = _get_boost_settings(spark, args)
    dataset = models.training_table(
        load_snapshot(spark, args.snapshot).bars(), _build_label_rule(args)
    )
    area_under_roc(models.walk_forward(lake, dataset, settings), ["fold"]).orderBy(
        "fold"
    ).show()


@command("backtest", "--lake", "--snapshot", "--tables", "--today")
def _backtest(spark: SparkSession, args: Arguments) -> None:
    """Backtest the latest 'walk-forward' scores and store the trades, equity curve and performance metrics."""
    lake = _open_lake(spark, args)
    corporate_actions = TableReader(spark, args.tables).read("adjust_factors")
    prices = get_trading_prices(
        load_snapshot(spark, args.snapshot).bars(), corporate_actions, args.today
    )
    summarize_performance(
        run_backtest(lake, lake.table("predictions/walk_forward").read(), prices)
    ).show()


@command("train", "--lake", "--snapshot", "--tuned", *LABEL_OPTIONS)
def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit and store the scaler and classifier, and report feature importances."""
    lake = _open_lake(spark, args)
    settings = _get_boost_settings(spark, args)
    features_df = models.scoring_rows(
        load_snapshot(spark, args.snapshot).bars(), _build_label_rule(args)
    )
    models.report_importances(
        lake, models.train_scorer(lake, features_df, settings)
    ).show(truncate=False)


@command("score", "--lake", "--snapshot")
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score each symbol's latest bar with the stored model and print the top-ranked symbols."""
    features_df = models.scoring_rows(load_snapshot(spark, args.snapshot).bars())
    models.score_newest(_open_lake(spark, args), features_df).orderBy("position").show()


@command(
    "stream",
    "stream",
    "--lake",
    "--tables",
    "--today",
    "--provider",
    "--every",
    "--files-per-batch",
)
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates one of the tables under LAKE/streams."""
    lake = _open_lake(spark, args)
    tables = TableReader(spark, args.tables)
    if args.stream in STREAMS:
        build_job, source_table = STREAMS[args.stream]
        job = build_job(tables.stream(source_table, args.files_per_batch), lake)
    else:
        fetches, raw_bars = (
            tables.stream(name, args.files_per_batch)
            for name in ("bar_fetches", "raw_bars")
        )
        fetch_windows = plan_fetch_windows(
            lake.masters.current(args.provider).rows, args.today
        )
        job = replies.coverage(fetches, raw_bars, fetch_windows, lake)
    job.start(args.every).awaitTermination()


@command("queries")
def _queries(spark: SparkSession, args: Arguments) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__}")


@command("query", "query", "--tables", "--output", "--today")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query and write its result as Parquet to a new directory."""
    query = QUERIES[args.query]
    options = (
        {"today": args.today} if "today" in inspect.signature(query).parameters else {}
    )
    parquet_writer(query(spark, args.tables, **options)).save(args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on the active Spark session, creating one if needed, and return the exit code."""
    parser = argparse.ArgumentParser(prog="factorloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        with work_scope(spark):
            args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        print(f"factorloom: {error}", file=sys.stderr)
        return 1
    return 0

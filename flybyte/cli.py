"""Run the ingestion, training, scoring, monitoring and reporting jobs against a persistent store."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from flybyte.dates import (
    ALL_DATES,
    DateRange,
    feed_week,
    last_sunday,
    parse_date,
    single_day,
    training_cutoff,
)
from flybyte.ml.promotion import PromotionPolicy
from flybyte.ml.splits import SplitFractions
from flybyte.ml.training import BoostingParams
from flybyte.operators.drift import ALERT_SHARE
from flybyte.plans import (
    ingest,
    lifecycle,
    monitoring,
    rejects,
    reporting,
    scoring,
    training,
    views,
)
from flybyte.plans.archive import rebuild_store, write_archive
from flybyte.plans.audit import audit_store
from flybyte.plans.provisional import score_provisionally
from flybyte.schema import PREDICTION_COLUMNS
from flybyte.session import build_session
from flybyte.sources.landing import filter_feed_by_date
from flybyte.sources.tables import CATALOG, FEED, LOOKUPS, PARSED, PREDICTIONS
from flybyte.store.workspace import Workspace
from flybyte.streaming.drift import stream_drift
from flybyte.streaming.ingest import (
    AWAITING_ORBIT_SPEC,
    LATEST_PARSED_SPEC,
    ORBITS_SPEC,
    stream_feed,
    stream_latest,
    stream_orbits,
    stream_predictions,
)
from flybyte.streaming.monitors import stream_profile, stream_quality
from flybyte.streaming.performance import MODEL_CONFUSION_SPEC, stream_performance
from flybyte.streaming.verdicts import stream_classification_changes

CommandHandler = Callable[[Workspace, Namespace], DataFrame | None]

STREAMS = (
    "feed",
    "latest",
    "orbits",
    "scoring",
    "verdicts",
    "quality",
    "drift",
    "profile",
    "performance",
)

# Maps each boosting parameter to its CLI option.
BOOSTING_OPTIONS = {
    "n_estimators": "--trees",
    "max_depth": "--depth",
    "learning_rate": "--rate",
    "seed": "--seed",
    "max_bins": "--bins",
    "row_share": "--row-share",
    "feature_share": "--feature-share",
    "min_node_weight": "--min-node-weight",
    "min_gain": "--min-gain",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write the full result to `--output`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flybyte").setLevel(logging.INFO)
    work = Workspace(build_session(args.master), args.data, args.store, args.buckets)
    result = args.run(work, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="flybyte", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of input tables; only read"
    )
    parser.add_argument(
        "--store", required=True, help="shared folder for tables, models and runs"
    )
    parser.add_argument("--run-date", type=parse_date, default=datetime.now(UTC).date())
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--buckets", type=int, help="of a new store; by default about one per core"
    )
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: CommandHandler) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    load = add_command("ingest", _ingest)
    backfill = add_command("backfill", _backfill)
    daily = add_command("daily", _daily)
    load.add_argument("mode", choices=("daily", "weekly", "all", "parsed"))
    load.add_argument("--start-date", type=parse_date, help="first day of a weekly run")
    backfill.add_argument("--start-page", type=int, default=0)
    backfill.add_argument("--max-pages", type=int, help="none or 0 means all")
    archive = add_command("archive", _archive)
    rebuild = add_command("rebuild", _rebuild)
    archive.add_argument("folder", help="of the archive")
    rebuild.add_argument("folder", nargs="?", help="of the archive; by default --data")
    for command in (load, backfill, daily, rebuild):
        command.add_argument(
            "--strict", action="store_true", help="stop on invalid approach dates"
        )
    add_command("refresh", _refresh)
    add_command("ledger", _reconcile)
    add_command("quarantine", _quarantine)
    add_command("damage", _list_corrupt_files)
    add_command("create-views", _create_views)
    add_command("audit", _audit)
    add_command("sql", _sql).add_argument("statement")
    add_command("compact", _compact)
    add_command("rebucket", _rebucket).add_argument("n_buckets", type=int)
    add_command("superseded", _list_superseded_files)

    train = add_command("train", _train)
    cold_start = add_command("cold-start", _cold_start)
    train.add_argument(
        "--cutoff", type=parse_date, help="by default a week before the last Sunday"
    )
    train.add_argument(
        "--metric", default=PromotionPolicy.metric, help="decides on promotion"
    )
    train.add_argument("--force-promote", action="store_true")
    train.add_argument("--no-auto-promote", action="store_true")
    for command in (train, cold_start, add_command("provisional", _score_provisional)):
        for name, option in BOOSTING_OPTIONS.items():
            default = getattr(BoostingParams, name)
            command.add_argument(option, dest=name, type=type(default), default=default)
        command.add_argument(
            "--validation-share", type=float, default=SplitFractions.validation
        )
        command.add_argument("--test-share", type=float, default=SplitFractions.test)
    add_command("promote", _promote).add_argument(
        "version", nargs="?", help="by default the newest"
    )
    add_command("rollback", _rollback).add_argument("version")

    score = add_command("score", _score)
    score.add_argument("mode", choices=("daily", "range", "missed"))
    score.add_argument("--model-version", help="by default the champion")
    add_command("monitor", _monitor).add_argument(
        "--alert-share", type=float, default=ALERT_SHARE
    )
    add_command("alerts", _list_alerts)
    report = add_command("report", _report)
    leaderboard = add_command("leaderboard", _leaderboard)
    for command in (score, report, leaderboard):
        command.add_argument("--start-date", type=parse_date)
        command.add_argument("--end-date", type=parse_date, help="included")
    for command in (report, leaderboard):
        command.add_argument(
            "--preset", choices=reporting.PRESETS, default="last_7_days"
        )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help='such as "5 minutes"; by default catch up and stop'
    )
    stream.add_argument(
        "--max-files", type=int, help="per batch; the rest wait for the next one"
    )
    return parser


def _ingest(work: Workspace, args: Namespace) -> None:
    """Ingest a day, a week or all of the raw feed, or the log of parsed rows."""
    store, tables = work.store, work.tables
    windows = {
        "daily": single_day(args.run_date),
        "weekly": feed_week(args.run_date, args.start_date),
    }
    if args.mode != "parsed":
        _quarantine_corrupt_feed(work, windows.get(args.mode, ALL_DATES))
        _quarantine_corrupt_records(work, args, LOOKUPS)
    if args.mode == "daily":
        ingest.ingest_day(
            store, tables.feed, tables.lookups, args.run_date, args.strict
        )
    elif args.mode == "weekly":
        ingest.ingest_week(
            store,
            tables.feed,
            tables.lookups,
            args.run_date,
            args.start_date,
            args.strict,
        )
    elif args.mode == "all":
        ingest.ingest_feed(store, tables.feed, tables.lookups, strict=args.strict)
    else:
        ingest.ingest_parsed(store, tables.parsed, args.strict)


def _backfill(work: Workspace, args: Namespace) -> None:
    """Backfill objects from the raw catalog pages."""
    _quarantine_corrupt_records(work, args, CATALOG)
    ingest.backfill_catalog(
        work.store, work.tables.catalog, args.start_page, args.max_pages, args.strict
    )


def _daily(work: Workspace, args: Namespace) -> DataFrame:
    """Ingest and score the data for the run date."""
    _quarantine_corrupt_feed(work, single_day(args.run_date))
    _quarantine_corrupt_records(work, args, LOOKUPS)
    result = lifecycle.ingest_and_score_day(
        work.store,
        work.registry,
        work.tables.feed,
        work.tables.lookups,
        args.run_date,
        args.strict,
    )
    return result.scored.select(*PREDICTION_COLUMNS)


def _archive(work: Workspace, args: Namespace) -> None:
    """Archive all API responses, one JSON file per response."""
    write_archive(work.tables, args.folder)


def _rebuild(work: Workspace, args: Namespace) -> DataFrame:
    """Load all approaches from an archive into a new store."""
    return rebuild_store(
        work.blank_store(), args.folder or args.data, args.strict
    ).stored.batch


def _refresh(work: Workspace, _: Namespace) -> DataFrame:
    """Update all stored approaches with revised sizes, orbits and labels from the lookups."""
    _quarantine_corrupt_records(work, args, LOOKUPS)
    return ingest.refresh_revisions(work.store, work.tables.lookups).batch


def _reconcile(work: Workspace, _: Namespace) -> DataFrame:
    """Reconcile all raw feed objects by fetch date, starting from the input history table."""
    _quarantine_corrupt_records(work, args, FEED, LOOKUPS)
    return ingest.record_ledger(
        work.store, work.tables.feed, work.tables.lookups, work.tables.history
    )


def _quarantine(work: Workspace, args: Namespace) -> DataFrame:
    """Quarantine corrupt records and misnamed files, and list malformed feed and catalog objects."""
    _quarantine_corrupt_records(work, args, FEED, LOOKUPS, CATALOG)
    return rejects.quarantine_rejected_objects(
        work.store, work.tables.feed, work.tables.catalog, args.run_date
    )


def _list_corrupt_files(work: Workspace, _: Namespace) -> DataFrame:
    """List corrupt files found by batch and streaming jobs, with error types and counts."""
    return rejects.build_quarantine_report(work.store)


def _create_views(work: Workspace, _: Namespace) -> DataFrame:
    """Create the inference, training and monitoring views."""
    return views.create_views(work.store)


def _audit(work: Workspace, _: Namespace) -> DataFrame:
    """Count unscored approaches, orphaned predictions and rows that differ from their latest record, by day."""
    return audit_store(work.store)


def _sql(work: Workspace, args: Namespace) -> DataFrame:
    """Run a Spark SQL query over the feature views and the predictions."""
    views.register_views(work.store)
    return work.spark.sql(args.statement)


def _compact(work: Workspace, _: Namespace) -> None:
    """Compact small files and layers, adding buckets if the row count requires it. Stop all writers first."""
    store = work.store
    store.grow_buckets()
    streaming_tables = map(
        store.table,
        (LATEST_PARSED_SPEC, ORBITS_SPEC, AWAITING_ORBIT_SPEC, MODEL_CONFUSION_SPEC),
    )
    for table in (store.history, store.latest, store.predictions, *streaming_tables):
        print(f"{table.spec.name}: merged {table.compact()} parts")


def _rebucket(work: Workspace, args: Namespace) -> None:
    """Rewrite the history and predictions tables with a new bucket count. Stop their writers first."""
    work.store.rebucket(args.n_buckets)


def _list_superseded_files(work: Workspace, _: Namespace) -> None:
    """Print the table files and directories superseded by upserts. Nothing is deleted."""
    for path in work.store.superseded_paths():
        print(path)


def _train(work: Workspace, args: Namespace) -> DataFrame:
    """Train, evaluate and register a model, then apply the promotion policy."""
    cutoff = args.cutoff or training_cutoff(last_sunday(args.run_date))
    policy = PromotionPolicy(args.metric, not args.no_auto_promote, args.force_promote)
    result = training.train_model(
        work.store,
        work.registry,
        cutoff,
        _get_boosting_params(args),
        policy,
        _get_split_fractions(args),
    )
    return result.summary


def _cold_start(work: Workspace, args: Namespace) -> DataFrame:
    """Run the full pipeline: backfill, ingest, train, score, monitor and report."""
    _quarantine_corrupt_records(work, args, FEED, LOOKUPS, CATALOG)
    inputs = work.tables.catalog, work.tables.feed, work.tables.lookups
    options = args.run_date, _get_boosting_params(args), _get_split_fractions(args)
    return lifecycle.cold_start(work.store, work.registry, *inputs, *options)


def _score_provisional(work: Workspace, args: Namespace) -> DataFrame:
    """Generate provisional predictions for parsed approaches that are too incomplete to store."""
    return score_provisionally(
        work.store,
        work.tables.parsed,
        _get_boosting_params(args),
        _get_split_fractions(args),
    ).verdicts


def _promote(work: Workspace, args: Namespace) -> None:
    """Promote a registered model to champion."""
    work.registry.promote(args.version)


def _rollback(work: Workspace, args: Namespace) -> DataFrame:
    """Roll back the champion to an earlier model and rescore rows scored by later models."""
    return scoring.roll_back(work.store, work.registry, args.version).affected


def _score(work: Workspace, args: Namespace) -> DataFrame:
    """Score the run date, a date range, or all unscored approaches."""
    if args.mode == "daily":
        result = scoring.score_day(
            work.store, work.registry, args.run_date, args.model_version
        )
    elif args.mode == "range":
        dates = args.start_date, args.end_date
        result = scoring.score_range(
            work.store, work.registry, *dates, args.model_version
        )
    else:
        result = scoring.score_unscored_approaches(
            work.store, work.registry, args.model_version
        )
    return result.scored.select(*PREDICTION_COLUMNS)


def _monitor(work: Workspace, args: Namespace) -> DataFrame:
    """Check data quality, drift, predictions and lagged model performance."""
    return monitoring.monitor(work.store, args.run_date, args.alert_share)


def _list_alerts(work: Workspace, _: Namespace) -> None:
    """Print the run dates with open drift alerts."""
    for run_date in monitoring.list_open_alerts(work.store):
        print(run_date)


def _report(work: Workspace, args: Namespace) -> DataFrame:
    """Report summary metrics for a preset or custom date range."""
    return reporting.build_dashboard(
        work.store, work.registry, dict([_resolve_date_range(args)])
    )


def _leaderboard(work: Workspace, args: Namespace) -> DataFrame:
    """Rank predictions for a preset or custom date range."""
    return reporting.leaderboard(work.store, _resolve_date_range(args)[1])


def _stream(work: Workspace, args: Namespace) -> None:
    """Start or resume a streaming query."""
    store = work.store
    read_stream = partial(work.tables.stream, max_files_per_batch=args.max_files)
    read_lookups = read_stream if args.interval else work.tables.read
    if args.name == "feed" and not args.interval:
        _quarantine_corrupt_records(work, args, LOOKUPS)
    query_factories = {
        "feed": lambda: stream_feed(
            store, read_stream(FEED), read_lookups(LOOKUPS), args.interval
        ),
        "latest": lambda: stream_latest(store, read_stream(PARSED), args.interval),
        "orbits": lambda: stream_orbits(store, read_stream(LOOKUPS), args.interval),
        "scoring": lambda: stream_predictions(
            store, work.registry, read_stream(PARSED), args.interval
        ),
        "verdicts": lambda: stream_classification_changes(
            store, work.registry, read_stream(PARSED), args.interval
        ),
        "quality": lambda: stream_quality(store, read_stream(PARSED), args.interval),
        "drift": lambda: stream_drift(store, read_stream(PARSED), args.interval),
        "profile": lambda: stream_profile(
            store, read_stream(PREDICTIONS), args.interval
        ),
        "performance": lambda: stream_performance(
            store, read_stream(PREDICTIONS), read_stream(PARSED), args.interval
        ),
    }
    query_factories[args.name]().awaitTermination()


def _quarantine_corrupt_records(
    work: Workspace, args: Namespace, *table_names: str
) -> None:
    rejects.quarantine_corrupt_responses(
        work.store, work.tables, table_names, args.run_date
    )


def _quarantine_corrupt_feed(work: Workspace, date_range: DateRange) -> None:
    rejects.quarantine_corrupt_records(
        work.store,
        filter_feed_by_date(work.tables.scan(FEED), date_range),
        f"feed_{date_range}",
    )


def _get_boosting_params(args: Namespace) -> BoostingParams:
    return BoostingParams(**{name: getattr(args, name) for name in BOOSTING_OPTIONS})


def _get_split_fractions(args: Namespace) -> SplitFractions:
    return SplitFractions(args.validation_share, args.test_share)


def _resolve_date_range(args: Namespace) -> tuple[str, DateRange]:
    if args.start_date or args.end_date:
        date_range = DateRange(args.start_date, args.end_date)
        return str(date_range), date_range
    return args.preset, reporting.PRESETS[args.preset](args.run_date)

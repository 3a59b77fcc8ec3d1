"""Command-line interface for running jobs from a scheduler via `spark-submit` or `python -m spindlecast`."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.errors import SpindlecastError
from spindlecast.functions.calendar import Calendar
from spindlecast.functions.times import HISTORY_START, Period
from spindlecast.functions.trees import BoostingSettings
from spindlecast.operators.features import (
    CAUSAL_SETTINGS,
    SAME_DAY_SETTINGS,
    FeatureSettings,
)
from spindlecast.operators.recursion import HORIZON
from spindlecast.operators.serving import MAX_DAYS, json_documents
from spindlecast.plans.backfill import backfill_signals
from spindlecast.plans.extract import extract_signals, import_signals, stored_signals
from spindlecast.plans.features import prepare_features
from spindlecast.plans.forecast import train_and_publish
from spindlecast.plans.nightly import Workspace, run_nightly
from spindlecast.plans.publish import publish_batch, purge_runs, restore_current
from spindlecast.plans.sync import deliver_store, served_forecast
from spindlecast.plans.training import BOOSTING
from spindlecast.queries import (
    effectiveness,
    extraction,
    features,
    feed,
    models,
    results,
)
from spindlecast.runtime import build_session
from spindlecast.signals import FLEET_KEYS, SITE_ID
from spindlecast.sources.catalogues import read_calendar, read_tags, translate_tag_names
from spindlecast.sources.database import Database
from spindlecast.sources.exports import export_forecast
from spindlecast.sources.results import CURRENT, ensure_result_tables, import_results
from spindlecast.sources.sheets import (
    SiteCatalogues,
    read_catalogue_csv,
    read_signals_csv,
)
from spindlecast.sources.store import TableStore
from spindlecast.sources.tables import (
    read_signals,
    read_table,
    read_tables,
    stream_table,
    table_path,
)
from spindlecast.sources.telemetry import (
    ReplySource,
    TelemetryServer,
    live_replies,
    recorded_replies,
)
from spindlecast.streaming.feed import BatchStep, start_stream
from spindlecast.streaming.forecasts import HistoryFeed
from spindlecast.streaming.readings import ReadingFeed
from spindlecast.streaming.responses import ResponseFeed

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
EXIT_STALE_SIGNALS = 3

QUERIES = {
    name: function
    for module in (effectiveness, extraction, feed, features, models, results)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _field(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_STREAM_SOURCES = {
    "latest": "readings",
    "daily": "readings",
    "rolling": "readings",
    "hours": "responses",
    "forecast": "forecast_history",
}
_KEY_VALUE_OPTION = {
    "type": _field,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "store": {
        "required": True,
        "help": "folder of the store that the job keeps its tables in",
    },
    "results": {"required": True, "help": "folder of the result store"},
    "model": {"required": True, "help": "folder of the model store"},
    "workspace": {
        "required": True,
        "help": "folder of the signal, model and result stores",
    },
    "signals": {
        "help": "store written by 'extract', to be read in place of the data folder's signals_wide"
    },
    "run-date": {
        "type": date.fromisoformat,
        "help": "history ends on the day before this date, by default today",
    },
    "start": {
        "type": date.fromisoformat,
        "default": HISTORY_START,
        "help": "first day of history",
    },
    "run-key": {
        "required": True,
        "help": "name of this run, such as the scheduler's; a name is never published twice",
    },
    "horizon": {"type": int, "default": HORIZON, "help": "days to forecast"},
    "trees": {"type": int, "default": BOOSTING.trees, "help": "rounds of boosting"},
    "reuse-model": {
        "action": "store_true",
        "help": "train only if no model is saved yet",
    },
    "same-day": {
        "dest": "settings",
        "action": "store_const",
        "const": SAME_DAY_SETTINGS,
        "default": CAUSAL_SETTINGS,
        "help": "use same-day features and the shift-and-append recursion",
    },
    "server": {
        "nargs": 2,
        "metavar": ("LOGIN_URL", "DATA_URL"),
        "help": "ask a live server, as SPINDLECAST_SERVER_USER with SPINDLECAST_SERVER_PASSWORD",
    },
    "login-field": _KEY_VALUE_OPTION
    | {"help": "further field of the server's login form"},
    "query-field": _KEY_VALUE_OPTION
    | {"help": "further parameter of each request to the server"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "most connections to hold open at once",
    },
    "machines": {"required": True, "help": "CSV file of the machine catalogue"},
    "tags": {"required": True, "help": "CSV file of the tag catalogue"},
    "header": _KEY_VALUE_OPTION
    | {"help": "the site's header for machine_id, machine_name, tag_id or tag_name"},
    "site-id": {
        "type": int,
        "help": f"plant of all the site's machines, by default {SITE_ID}",
    },
    "database": {
        "dest": "url",
        "help": "JDBC URL to end the run at, with the login of 'sync'",
    },
    "file": {
        "required": True,
        "help": "CSV file with a machine name, a time and a column of hours per signal",
    },
    "crlf": {
        "dest": "line_end",
        "action": "store_const",
        "const": "\r\n",
        "default": "\n",
        "help": "Windows files",
    },
    "target": {
        "required": True,
        "help": "folder whose subfolder forecast_csv receives the export",
    },
    "load-from": {
        "help": "folder of tables whose run log, history and current forecast replace the store's"
    },
    "before": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "runs created before this time go",
    },
    "url": {
        "required": True,
        "help": "JDBC URL, used as SPINDLECAST_DB_USER with SPINDLECAST_DB_PASSWORD",
    },
    "plant": {"type": int, "required": True, "help": "id of the plant"},
    "days": {
        "type": int,
        "default": MAX_DAYS,
        "help": f"number of days, from 1 to {MAX_DAYS}",
    },
    "table": {
        "required": True,
        "choices": list(_STREAM_SOURCES),
        "help": "the table to keep up to date",
    },
    "through": {
        "type": date.fromisoformat,
        "help": "last day of history; later readings count as clock faults",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '10 minutes'"
    },
    "files-per-batch": {"type": int, "help": "most input files to apply in one commit"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "out": {
        "help": "new folder for the whole result as Parquet; without it the first rows are shown"
    },
}
_SERVER_OPTIONS = ("server", "login-field", "query-field", "connections")
_TRAINING_OPTIONS = ("run-key", "horizon", "same-day", "trees")
_NIGHTLY_OPTIONS = (
    "data",
    "workspace",
    "run-date",
    "start",
    "database",
    *_TRAINING_OPTIONS,
    *_SERVER_OPTIONS,
)

Command = Callable[[SparkSession, argparse.Namespace], int | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _build_live_source(args: argparse.Namespace) -> ReplySource | None:
    if not args.server:
        return None
    user, password = (
        os.environ.get(f"SPINDLECAST_SERVER_{key}", "") for key in ("USER", "PASSWORD")
    )
    server = TelemetryServer(
        *args.server, user, password, dict(args.login_field), dict(args.query_field)
    )
    return live_replies(server.connect, args.connections)


def _load_training_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Calendar]:
    wide_df = (
        stored_signals(TableStore(spark, args.signals))
        if args.signals
        else read_signals(spark, args.data)
    )
    return wide_df, read_calendar(spark, args.data)


def _build_boosting_settings(args: argparse.Namespace) -> BoostingSettings:
    return replace(BOOSTING, trees=args.trees)


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ.get(f"SPINDLECAST_DB_{key.upper()}")
        for key in ("user", "password")
    }
    return Database(
        spark,
        args.url,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )


def _build_site_catalogues(args: argparse.Namespace) -> SiteCatalogues:
    plant_id = SITE_ID if args.site_id is None else args.site_id
    return SiteCatalogues(
        args.machines, args.tags, dict(args.header), plant_id, args.line_end
    )


def _run_nightly_pipeline(
    spark: SparkSession,
    args: argparse.Namespace,
    settings: FeatureSettings,
    site: SiteCatalogues | None = None,
) -> int | None:
    workspace = Workspace.at(spark, args.workspace)
    source = _build_live_source(args)
    options = {name: getattr(args, name) for name in ("start", "horizon", "run_key")}
    options |= {
        "settings": settings,
        "site": site,
        "database": _build_database(spark, args) if args.url else None,
    }
    result = run_nightly(
        spark,
        args.data,
        workspace,
        args.run_date,
        source,
        boosting=_build_boosting_settings(args),
        **options,
    )
    print(result.run_id)
    return EXIT_STALE_SIGNALS if result.extraction_error else None


@_register_command("nightly", *_NIGHTLY_OPTIONS)
def _nightly(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Extract, train, forecast and publish. Exits with 3 if extraction failed and stale signals were used."""
    return _run_nightly_pipeline(spark, args, args.settings)


@_register_command(
    "site", "machines", "tags", "header", "site-id", "crlf", *_NIGHTLY_OPTIONS
)
def _site(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Run the nightly pipeline for one site from its catalogue files, aggregating all machines into one series."""
    return _run_nightly_pipeline(
        spark,
        args,
        replace(args.settings, keys=FLEET_KEYS),
        _build_site_catalogues(args),
    )


@_register_command(
    "catalogues", "machines", "tags", "header", "site-id", "crlf", "data"
)
def _catalogues(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import CSV catalogues into a data folder. Plant and order columns are not required with --header or --site-id."""
    if args.header or args.site_id is not None:
        machines, tags = _build_site_catalogues(args).read(spark)
    else:
        machines = read_catalogue_csv(spark, args.machines, "machines", args.line_end)
        tags = read_catalogue_csv(spark, args.tags, "signal_tags", args.line_end)
    machines.write.parquet(table_path(args.data, "machines"))
    translate_tag_names(tags).write.parquet(table_path(args.data, "signal_tags"))


@_register_command("sheet", "file", "plant", "crlf", "store")
def _sheet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the wide signal table with a CSV export of one plant's signal workbook."""
    import_signals(
        read_signals_csv(spark, args.file, args.plant, args.line_end),
        TableStore(spark, args.store),
    )


def _load_extraction_inputs(spark: SparkSession, args: argparse.Namespace) -> tuple:
    source = _build_live_source(args) or recorded_replies(
        read_table(spark, args.data, "responses")
    )
    machines = read_table(spark, args.data, "machines")
    tags = read_tags(spark, args.data)
    period = Period.before(args.run_date or date.today(), args.start)
    return machines, tags, source, period, TableStore(spark, args.store)


@_register_command("extract", "data", "store", "run-date", "start", *_SERVER_OPTIONS)
def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the wide signal table with data from a live server or from recorded responses."""
    extract_signals(*_load_extraction_inputs(spark, args))


@_register_command("backfill", "data", "store", "run-date", "start", *_SERVER_OPTIONS)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry the failed requests from an extraction of the same date range and print the number of changed cells."""
    print(backfill_signals(*_load_extraction_inputs(spark, args)).count())


@_register_command("features", "data", "signals", "store", "same-day")
def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, split and save the feature matrix along with its preprocessing parameters."""
    prepare_features(
        *_load_training_inputs(spark, args),
        args.settings,
        TableStore(spark, args.store),
    )


@_register_command(
    "forecast", "data", "signals", "model", "results", *_TRAINING_OPTIONS, "reuse-model"
)
def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the model, and publish its forecast as a new run."""
    stores = TableStore(spark, args.model), TableStore(spark, args.results)
    options = {
        name: getattr(args, name)
        for name in ("settings", "horizon", "run_key", "reuse_model")
    }
    options["boosting"] = _build_boosting_settings(args)
    print(
        train_and_publish(
            *_load_training_inputs(spark, args), *stores, datetime.now(), **options
        )
    )


@_register_command("init", "results", "load-from")
def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the result store if it does not exist, and optionally import existing tables."""
    store = TableStore(spark, args.results)
    ensure_result_tables(store)
    if args.load_from:
        import_results(store, args.load_from)


@_register_command("publish", "data", "results", "run-key")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the data folder's forecast_batch and publish the plants that pass as a new run."""
    batch_df = read_table(spark, args.data, "forecast_batch")
    print(
        publish_batch(
            batch_df, TableStore(spark, args.results), datetime.now(), args.run_key
        )
    )


def _print_forecast(forecast_df: DataFrame, args: argparse.Namespace) -> None:
    row = json_documents(
        forecast_df.filter(F.col("plant_id") == args.plant), args.days
    ).first()
    print(row.document if row else '{"forecast":[]}')


@_register_command("show", "results", "plant", "days")
def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one plant's current forecast as JSON."""
    _print_forecast(TableStore(spark, args.results).read(CURRENT), args)


@_register_command("serve", "url", "plant", "days", "connections")
def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one plant's current forecast as JSON, reading only from the database."""
    _print_forecast(served_forecast(_build_database(spark, args)), args)


@_register_command("recover", "results")
def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the current forecast from each plant's latest complete run."""
    restore_current(TableStore(spark, args.results))


@_register_command("purge", "results", "before")
def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete old runs and their history from the result store."""
    purge_runs(TableStore(spark, args.results), args.before)


@_register_command("export", "results", "target")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current forecast as CSV files per plant and print the output folder."""
    print(export_forecast(TableStore(spark, args.results).read(CURRENT), args.target))


@_register_command("sync", "results", "store", "url", "connections")
def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the result tables to a relational database."""
    deliver_store(
        TableStore(spark, args.results),
        _build_database(spark, args),
        TableStore(spark, args.store),
    )


def _build_batch_step(spark: SparkSession, args: argparse.Namespace) -> BatchStep:
    if args.table == "forecast":
        return HistoryFeed(read_table(spark, args.data, "forecast_runs")).update_current
    # A stream processes each reading only once, so the period ends tomorrow by default to cover today in any time zone.
    period = Period(args.start, args.through or date.today() + timedelta(days=1))
    catalogues = read_tables(spark, args.data, "machines", "signal_tags")
    if args.table == "hours":
        return ResponseFeed(*catalogues, period).update_daily_hours
    reading_feed = ReadingFeed(*catalogues, period)
    return {
        "latest": reading_feed.update_latest,
        "daily": reading_feed.update_daily,
        "rolling": reading_feed.update_rolling,
    }[args.table]


@_register_command(
    "follow",
    "table",
    "data",
    "store",
    "start",
    "through",
    "interval",
    "files-per-batch",
)
def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from new input files, reloading the catalogues for each micro-batch."""
    stream_df = stream_table(
        spark, args.data, _STREAM_SOURCES[args.table], args.files_per_batch
    )
    store = TableStore(spark, args.store)
    with store.update() as txn:
        if (
            tracked_table := txn.notes.setdefault("followed", args.table)
        ) != args.table:
            raise SpindlecastError(
                f"{store.folder} already follows '{tracked_table}'; each table needs a store of its own"
            )
    start_stream(
        stream_df,
        lambda txn, batch_df: _build_batch_step(spark, args)(txn, batch_df),
        store,
        args.interval,
    ).awaitTermination()


@_register_command("unused", "store")
def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a store's superseded and orphaned folders, which can be deleted while no job reads or writes the store."""
    for folder in TableStore(spark, args.store).unused_folders():
        print(folder)


@_register_command("query", "name", "data", "out")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, or dry-run a job on temporary copies of its tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spindlecast", description="Measure and forecast equipment effectiveness."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spindlecast").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or 0
    except (SpindlecastError, ValueError) as error:
        log.error("%s", error)
        return EXIT_FAILURE

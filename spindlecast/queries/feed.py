"""Batch and streaming queries over the readings feed, plus the response and forecast streams."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.numbers import ms_to_hours
from spindlecast.functions.times import Period, timestamp_ntz_literal
from spindlecast.operators.monitoring import arrival_delays, duration_distribution
from spindlecast.operators.oee import HOUR_COLUMNS
from spindlecast.operators.readings import (
    CELL_KEY,
    build_cell_versions,
    summarise_overwritten_readings,
    readings_to_wide,
    compute_tag_coverage,
    select_latest_versions,
    join_machines,
)
from spindlecast.operators.wide import conform_signals, replace_nan_with_null
from spindlecast.plans.extract import import_signals, merge_into_signals
from spindlecast.queries import RUN_DATE
from spindlecast.sources.catalogues import read_tags
from spindlecast.sources.store import Snapshot, TableStore
from spindlecast.sources.tables import (
    read_signals,
    read_table,
    read_tables,
    stream_table,
)
from spindlecast.streaming.feed import BatchStep, process_available_batches
from spindlecast.streaming.forecasts import SERVED_FORECAST, HistoryFeed
from spindlecast.streaming.readings import (
    DAILY,
    ROLLING,
    ReadingFeed,
    read_latest_values,
)
from spindlecast.streaming.responses import DAILY_HOURS, ResponseFeed

_READING_HOURS_EXPR = f"{ms_to_hours('value_ms')} AS hours"


def _build_reading_feed(
    spark: SparkSession, data_dir: str, run_date: date
) -> ReadingFeed:
    return ReadingFeed(
        *read_tables(spark, data_dir, "machines", "signal_tags"),
        Period.before(run_date),
    )


def _run_stream_to_snapshot(
    spark: SparkSession, data_dir: str, source_table: str, step: BatchStep
) -> Snapshot:
    store = TableStore.scratch(spark, source_table)
    process_available_batches(stream_table(spark, data_dir, source_table), step, store)
    return store.snapshot()


def latest_readings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the period's latest reading per machine, second and signal, with the machine's name and plant."""
    readings, machines, tags = read_tables(
        spark, data_dir, "readings", "machines", "signal_tags"
    )
    latest = join_machines(
        select_latest_versions(
            build_cell_versions(readings, tags, Period.before(run_date))
        ),
        machines,
    )
    return latest.selectExpr(
        *CELL_KEY,
        "plant_id",
        "machine_name",
        "reading_id",
        "value_ms",
        _READING_HOURS_EXPR,
    )


def pivot_readings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot the latest readings into a wide signal table."""
    readings, machines = read_tables(spark, data_dir, "readings", "machines")
    return conform_signals(
        readings_to_wide(
            readings, machines, read_tags(spark, data_dir), Period.before(run_date)
        )
    )


def upsert_signals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the readings into a copy of the stored wide table and return each row with its change type."""
    store = TableStore.scratch(spark, "upsert")
    import_signals(read_signals(spark, data_dir), store)
    merged = merge_into_signals(pivot_readings(spark, data_dir, run_date), store)
    return replace_nan_with_null(conform_signals(merged, also=["change_kind"]))


def incremental_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2022, 12, 15),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the daily plant OEE rows inserted or updated by readings received at or after `since`."""
    readings = read_table(spark, data_dir, "readings")
    feed = _build_reading_feed(spark, data_dir, run_date)
    store = TableStore.scratch(spark, "refresh")
    feed.apply_increment(
        readings.filter(f"received_at < {timestamp_ntz_literal(since)}"), store
    )
    return feed.apply_increment(
        readings.filter(f"received_at >= {timestamp_ntz_literal(since)}"), store
    )


def overwritten_readings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the reported time dropped by last-write-wins deduplication, per machine and signal."""
    readings, machines, tags = read_tables(
        spark, data_dir, "readings", "machines", "signal_tags"
    )
    return summarise_overwritten_readings(
        build_cell_versions(readings, tags, Period.before(run_date)), machines
    )


def signal_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute reading coverage per machine and tag to identify machines and tags with no data."""
    readings, machines = read_tables(spark, data_dir, "readings", "machines")
    return compute_tag_coverage(
        readings, machines, read_tags(spark, data_dir), Period.before(run_date)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of reported durations per tag to identify skewed or faulty signals."""
    return duration_distribution(read_table(spark, data_dir, "readings"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays per plant, including how many readings miss the nightly extraction."""
    return arrival_delays(*read_tables(spark, data_dir, "readings", "machines"))


def stream_latest_readings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the readings and return the resulting table of latest values."""
    snapshot = _run_stream_to_snapshot(
        spark,
        data_dir,
        "readings",
        _build_reading_feed(spark, data_dir, run_date).update_latest,
    )
    return read_latest_values(snapshot).selectExpr(
        *CELL_KEY, "reading_id", _READING_HOURS_EXPR, "n_versions"
    )


def stream_daily_oee(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the readings, including late arrivals and corrections, and return each plant's daily OEE."""
    daily = _run_stream_to_snapshot(
        spark,
        data_dir,
        "readings",
        _build_reading_feed(spark, data_dir, run_date).update_daily,
    ).read(DAILY)
    return daily.select("plant_id", "day", *HOUR_COLUMNS, "oee")


def stream_rolling_oee(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the readings and return each plant's latest OEE and rolling statistics."""
    return _run_stream_to_snapshot(
        spark,
        data_dir,
        "readings",
        _build_reading_feed(spark, data_dir, run_date).update_rolling,
    ).read(ROLLING)


def stream_response_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stream the server responses and return daily hours per machine and signal."""
    feed = ResponseFeed(
        *read_tables(spark, data_dir, "machines", "signal_tags"),
        Period.before(run_date),
    )
    return (
        _run_stream_to_snapshot(spark, data_dir, "responses", feed.update_daily_hours)
        .read(DAILY_HOURS)
        .drop("batch_no")
    )


def stream_current_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the forecast history and return each plant's latest complete forecast."""
    feed = HistoryFeed(read_table(spark, data_dir, "forecast_runs"))
    return _run_stream_to_snapshot(
        spark, data_dir, "forecast_history", feed.update_current
    ).read(SERVED_FORECAST)

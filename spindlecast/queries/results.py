"""Publishing, serving, maintaining and evaluating stored forecasts."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.operators import history, serving
from spindlecast.operators.oee import compute_daily_oee
from spindlecast.operators.validation import batch_problems
from spindlecast.plans.nightly import PUBLICATION_TIME
from spindlecast.plans.publish import (
    current_with_run,
    publish_batch,
    purge_runs,
    restore_current,
)
from spindlecast.plans.sync import (
    deliver_results,
    deliver_store,
    read_delivered,
    served_forecast,
)
from spindlecast.queries import RUN_DATE
from spindlecast.runtime import new_scratch_path
from spindlecast.sources.database import Database, get_session_database
from spindlecast.sources.exports import export_forecast, read_export
from spindlecast.sources.results import (
    HISTORY,
    RESULT_TABLES,
    RUNS,
    ensure_result_tables,
    read_result_tables,
    working_copy,
)
from spindlecast.sources.store import Table, TableStore
from spindlecast.sources.tables import read_signals, read_table, read_tables


def _with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = compute_daily_oee(read_signals(spark, data_dir))
    return history.match_actuals(read_table(spark, data_dir, "forecast_history"), daily)


def _publish_delivered_batch(store: TableStore, data_dir: str, run_date: date) -> int:
    batch = read_table(store.spark, data_dir, "forecast_batch")
    return publish_batch(
        batch,
        store,
        datetime.combine(run_date, PUBLICATION_TIME),
        run_key=f"batch of {run_date}",
    )


def init_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new result store, reinitialise it as on a restart, and return each table's columns and row count."""
    store = working_copy(spark, data_dir)
    ensure_result_tables(store)
    snapshot = store.snapshot()

    def summarise_table(table: Table) -> DataFrame:
        df = snapshot.read(table)
        summary = df.agg(F.lit(table.name), F.lit(df.columns), F.count("*"))
        return summary.toDF("table_name", "column_names", "n_rows")

    return reduce(DataFrame.union, map(summarise_table, RESULT_TABLES))


def validate_forecast_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming forecast rows that violate result table constraints, by plant, date and violation type."""
    return batch_problems(read_table(spark, data_dir, "forecast_batch"))


def publish_forecast_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the incoming batch and return the current forecast, with the new run ID on the batch's rows."""
    store = working_copy(spark, data_dir)
    return current_with_run(store, _publish_delivered_batch(store, data_dir, run_date))


def recover_current_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current forecast from each plant's latest complete run and return it."""
    return restore_current(working_copy(spark, data_dir))


def purge_old_runs(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2022, 11, 1)
) -> DataFrame:
    """Purge old runs and orphaned rows, and return the deleted and remaining history row counts per run."""
    store = working_copy(spark, data_dir, [RUNS, HISTORY])
    counts = purge_runs(store, before)
    store.release_own_folders()
    return counts


def next_days_forecast(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Return the earliest `days` rows of each plant's current forecast."""
    return serving.first_days(read_table(spark, data_dir, "current_forecast"), days)


def forecast_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's current forecast as the JSON document served to clients."""
    return serving.json_documents(read_table(spark, data_dir, "current_forecast"))


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged forecast request."""
    return serving.answer_requests(
        *read_tables(spark, data_dir, "forecast_requests", "current_forecast")
    )


def export_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current forecast to per-plant CSV files and read them back."""
    current = read_table(spark, data_dir, "current_forecast")
    return read_export(
        spark, export_forecast(current, new_scratch_path(spark, "export"))
    )


def sync_results_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Sync the results twice and return the database's forecast rows. The sync must be idempotent."""
    database = database or get_session_database(spark)
    store = TableStore.scratch(spark, "sync")
    for _ in range(2):
        deliver_results(*read_result_tables(spark, data_dir), database, store)
    return read_delivered(database)


def database_serving_job(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    days: int = 30,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish and sync a nightly batch, then return each plant's earliest `days` rows from the serving database."""
    database = database or get_session_database(spark)
    sync_store = TableStore.scratch(spark, "sync")
    store = working_copy(spark, data_dir)
    deliver_store(store, database, sync_store)
    _publish_delivered_batch(store, data_dir, run_date)
    deliver_store(store, database, sync_store)
    return serving.first_days(served_forecast(database), days)


def run_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history with the run log, classifying runs as orphaned, empty, partially written or complete."""
    return history.audit_runs(
        *read_tables(spark, data_dir, "forecast_runs", "forecast_history")
    )


def forecast_accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for stored forecasts against actual OEE, per run and plant."""
    return history.errors_by_run(_with_actuals(spark, data_dir))


def forecast_accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for stored forecasts per forecast step (days ahead)."""
    return history.errors_by_step(_with_actuals(spark, data_dir))


def approx_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an 80% error band for each forecast step from the residuals of stored forecasts."""
    return history.error_bands(_with_actuals(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise forecast revisions across runs for each plant and date."""
    return history.revisions(read_table(spark, data_dir, "forecast_history"))


def forecast_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant's latest run as of each request, with that run's forecast for the request date."""
    tables = read_tables(
        spark, data_dir, "forecast_requests", "forecast_runs", "forecast_history"
    )
    return history.as_of_requests(*tables)

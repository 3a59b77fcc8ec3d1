"""OEE metrics and related reports, computed from the stored wide signal table."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.sql import to_aliased_columns
from spindlecast.operators import monitoring, reports
from spindlecast.operators.oee import (
    AVAILABILITY,
    HOUR_COLUMNS,
    PERFORMANCE,
    compute_daily_oee,
    compute_daily_totals,
)
from spindlecast.signals import FLEET_KEYS, MACHINE_KEYS
from spindlecast.sources.catalogues import read_calendar
from spindlecast.sources.tables import read_signals


def daily_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute productive, operating and planned hours and OEE per plant and observed day."""
    return compute_daily_oee(read_signals(spark, data_dir))


def daily_signal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each candidate signal per plant and day. All features are built on these totals."""
    return compute_daily_totals(read_signals(spark, data_dir)).drop("oee")


def fleet_daily_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide daily OEE, with counts of reporting plants and machines."""
    count_exprs = to_aliased_columns(
        {
            "n_plants": "count(DISTINCT plant_id)",
            "n_machines": "count(DISTINCT machine_id)",
        }
    )
    return compute_daily_oee(read_signals(spark, data_dir), FLEET_KEYS, count_exprs)


def machine_daily_oee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OEE per machine, with its availability and performance factors."""
    factor_exprs = (
        f"{AVAILABILITY} AS availability_ratio",
        f"{PERFORMANCE} AS performance_ratio",
    )
    return compute_daily_oee(read_signals(spark, data_dir), MACHINE_KEYS).selectExpr(
        "machine_id", "day", *HOUR_COLUMNS, *factor_exprs, "oee"
    )


def monthly_oee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly OEE at machine, plant and fleet level."""
    return reports.roll_up_monthly_oee(
        reports.aggregate_by_machine_month(read_signals(spark, data_dir))
    )


def worst_machines(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the `count` machines with the lowest OEE per plant and month."""
    return reports.rank_worst_machines(
        reports.aggregate_by_machine_month(read_signals(spark, data_dir)), count
    )


def oee_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's OEE across workdays, weekends and holidays."""
    return reports.compare_day_types(
        daily_oee(spark, data_dir), read_calendar(spark, data_dir)
    )


def time_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each plant's non-productive states by lost time and OEE impact."""
    return reports.rank_time_losses(read_signals(spark, data_dir))


def oee_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a plant's OEE fell far below its rolling baseline."""
    return reports.detect_oee_drops(daily_oee(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with missing or undefined OEE, which lengthen row-based lags or remove feature rows."""
    return monitoring.find_oee_gaps(daily_oee(spark, data_dir))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active machines per day and trailing 30 days, to distinguish OEE changes from coverage changes."""
    return monitoring.count_active_machines(read_signals(spark, data_dir))


def wide_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-days with duplicate, conflicting or invalid values that silently affect OEE and training."""
    return monitoring.find_suspect_machine_days(read_signals(spark, data_dir))

"""Reports that break down OEE by month, day type, cause of lost time and machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.calendar import Calendar, is_weekend
from spindlecast.functions.sql import to_aliased_columns, double_literal, text
from spindlecast.functions.times import start_of
from spindlecast.functions.windows import rolling
from spindlecast.operators.oee import (
    HOUR_COLUMNS,
    bucket_totals,
    sum_signal_hours,
    with_oee,
)
from spindlecast.signals import LOSS_STATES, PLANT_KEYS, QUALITY, STATES, Keys


def _sum_hours_exprs() -> list[Column]:
    return to_aliased_columns({column: f"sum({column})" for column in HOUR_COLUMNS})


def aggregate_by_machine_month(wide_df: DataFrame) -> DataFrame:
    """Sum the three time buckets per machine and month."""
    month = F.expr(f"{start_of('month', 'event_time')} AS month_start")
    return wide_df.groupBy(month, "plant_id", "machine_id").agg(*bucket_totals())


def roll_up_monthly_oee(monthly: DataFrame) -> DataFrame:
    """Roll up `aggregate_by_machine_month` output to monthly OEE at the 'machine', 'plant' and 'fleet' grains."""
    grouping_sets = [
        ["month_start", "plant_id", "machine_id"],
        ["month_start", "plant_id"],
        ["month_start"],
    ]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'machine' WHEN 1 THEN 'plant' ELSE 'fleet' END AS grain"
    )
    totals = monthly.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain, *_sum_hours_exprs()
    )
    return with_oee(totals.select("grain", *grouping_sets[0], *HOUR_COLUMNS))


def rank_worst_machines(monthly: DataFrame, limit: int = 3) -> DataFrame:
    """Return the `limit` machines with the lowest OEE per plant and month, along with the plant's OEE.

    `monthly` is the output of `aggregate_by_machine_month`. Spark applies the rank limit before the shuffle, which
    avoids sending all of a plant's machines to one task.
    """
    # Round so that values differing only by summation order tie, and `machine_id` breaks the tie.
    rank_expr = "row_number() OVER (PARTITION BY plant_id, month_start ORDER BY round(oee, 9), machine_id) AS worst_rank"
    worst_machines = (
        with_oee(monthly)
        .filter("oee IS NOT NULL")
        .selectExpr("*", rank_expr)
        .filter(f"worst_rank <= {limit:d}")
    )
    plant_oee = with_oee(
        monthly.groupBy("plant_id", "month_start").agg(*_sum_hours_exprs())
    )
    joined = worst_machines.join(
        plant_oee.selectExpr("plant_id", "month_start", "oee AS plant_oee"),
        ["plant_id", "month_start"],
    )
    return joined.select(
        "plant_id",
        "month_start",
        "worst_rank",
        "machine_id",
        "oee",
        "planned_h",
        "plant_oee",
    )


def compare_day_types(
    daily: DataFrame, calendar: Calendar, keys: Keys = PLANT_KEYS
) -> DataFrame:
    """Compute the mean and standard deviation of daily OEE for holidays, non-holiday weekends and workdays."""
    day_type = f"""CASE WHEN {calendar.is_holiday("day")} THEN 'holiday'
                        WHEN {is_weekend("day")} THEN 'weekend' ELSE 'workday' END AS day_type"""
    aggs = {
        "n_days": "count(*)",
        "n_undefined": "count_if(oee IS NULL)",
        "mean_oee": "avg(oee)",
        "std_oee": "stddev_samp(oee)",
        "planned_h": "sum(planned_h)",
    }
    return daily.groupBy(*keys, F.expr(day_type)).agg(*to_aliased_columns(aggs))


def rank_time_losses(wide_df: DataFrame, quality: float = QUALITY) -> DataFrame:
    """Build a Pareto table per plant with each non-productive state's hours, share of lost time and OEE cost."""
    total_exprs = {
        "all_lost_h": " + ".join(LOSS_STATES),
        "planned_h": " + ".join(STATES),
    }
    plant_totals = wide_df.groupBy("plant_id").agg(
        *to_aliased_columns({state: sum_signal_hours(state) for state in STATES})
    )
    # Unlike `unpivot`, `explode` preserves the partitioning by plant for the window below.
    map_args = ", ".join(f"{text(state)}, {state}" for state in LOSS_STATES)
    losses = plant_totals.select(
        "plant_id",
        *to_aliased_columns(total_exprs),
        F.expr(f"explode(map({map_args})) AS (state_name, lost_h)"),
    )
    loss_window = "PARTITION BY plant_id ORDER BY round(lost_h, 6) DESC, state_name"
    return losses.selectExpr(
        "plant_id",
        "state_name",
        "lost_h",
        f"row_number() OVER ({loss_window}) AS loss_rank",
        "try_divide(lost_h, all_lost_h) AS loss_share",
        f"try_divide(sum(lost_h) OVER ({loss_window} ROWS UNBOUNDED PRECEDING), all_lost_h) AS cumulative_share",
        f"try_divide({double_literal(quality)} * lost_h, planned_h) AS oee_cost",
    )


def detect_oee_drops(
    daily: DataFrame,
    keys: Keys = PLANT_KEYS,
    baseline_rows: int = 30,
    z_threshold: float = 2.0,
) -> DataFrame:
    """Return days whose OEE is more than `z_threshold` standard deviations below the rolling mean of prior rows."""
    with_baseline = daily.selectExpr(
        *keys,
        "day",
        "oee",
        f"{rolling('avg', 'oee', baseline_rows, keys, back=1)} AS baseline_mean",
        f"{rolling('stddev_samp', 'oee', baseline_rows, keys, back=1)} AS baseline_std",
    ).filter("baseline_std > 1e-9")
    scored = with_baseline.selectExpr(
        "*", "try_divide(oee - baseline_mean, baseline_std) AS z_score"
    )
    return scored.filter(f"z_score < {double_literal(-z_threshold)}")

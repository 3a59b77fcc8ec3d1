"""Compute signal totals and overall equipment effectiveness (OEE): availability x performance x quality.

Durations are always summed before dividing, so a group's OEE is a ratio of sums rather than a mean of ratios. The sums
use partial aggregation, so even a skewed plant or machine key shuffles only one row per day from each scan task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.numbers import finite_or_zero, ms_to_hours
from spindlecast.functions.sql import to_aliased_columns, double_literal, quoted, text
from spindlecast.functions.times import EVENT_DAY
from spindlecast.operators.wide import signal_names
from spindlecast.signals import (
    DOWNTIME_STATES,
    IDLE_STATES,
    PLANT_KEYS,
    PRODUCTIVE_STATES,
    QUALITY,
    SERVER_RATIOS,
    STATES,
    TIME_BUCKETS,
    Keys,
)
from spindlecast.sources.tables import require_columns

HOUR_COLUMNS = [f"{bucket}_h" for bucket in TIME_BUCKETS]
MILLISECOND_COLUMNS = [f"{bucket}_ms" for bucket in TIME_BUCKETS]
AVAILABILITY = "try_divide(operating_h, planned_h)"
PERFORMANCE = "try_divide(productive_h, operating_h)"


def get_candidate_signals(wide: DataFrame) -> list[str]:
    """Return the additive signals that can be used as features, excluding the server-computed ratios."""
    return [name for name in signal_names(wide) if name not in SERVER_RATIOS]


def sum_signal_hours(*signals: str) -> str:
    """Return a SQL aggregate that sums the signals' hours, treating null and non-finite values as zero."""
    return f"sum({' + '.join(finite_or_zero(quoted(signal)) for signal in signals)})"


def bucket_totals() -> list[Column]:
    """Return the `productive_h`, `operating_h` and `planned_h` aggregates for a wide table.

    The totals are cumulative: each includes the previous one.
    """
    sums = [
        sum_signal_hours(*states)
        for states in (PRODUCTIVE_STATES, IDLE_STATES, DOWNTIME_STATES)
    ]
    return to_aliased_columns(
        {
            column: " + ".join(sums[: index + 1])
            for index, column in enumerate(HOUR_COLUMNS)
        }
    )


def with_oee(hours: DataFrame, quality: float = QUALITY) -> DataFrame:
    """Add the `oee` column. The factors are computed separately so that a downtime-only day is null instead of zero."""
    return hours.selectExpr(
        "*", f"{AVAILABILITY} * {PERFORMANCE} * {double_literal(quality)} AS oee"
    )


def compute_daily_oee(
    wide: DataFrame,
    keys: Keys = PLANT_KEYS,
    extra_aggs: Sequence[Column] = (),
    quality: float = QUALITY,
) -> DataFrame:
    """Compute `extra_aggs`, the three time bucket totals and OEE for each series and observed day."""
    require_columns(wide.columns, STATES, "the wide signal table")
    return with_oee(
        wide.groupBy(*keys, F.expr(EVENT_DAY)).agg(*extra_aggs, *bucket_totals()),
        quality,
    )


def compute_daily_totals(
    wide: DataFrame, keys: Keys = PLANT_KEYS, quality: float = QUALITY
) -> DataFrame:
    """Compute `n_rows`, the total of every candidate signal and `oee` for each series and observed day."""
    totals = to_aliased_columns(
        {"n_rows": "count(*)"}
        | {signal: sum_signal_hours(signal) for signal in get_candidate_signals(wide)}
    )
    return compute_daily_oee(wide, keys, totals, quality).drop(*HOUR_COLUMNS)


def update_daily_oee(
    upserts: DataFrame, existing: DataFrame | None = None, quality: float = QUALITY
) -> DataFrame:
    """Incrementally update each plant's daily OEE by applying upserted readings to the `existing` daily totals.

    Totals are stored as integer milliseconds alongside the hours, so adding and retracting values causes no
    floating-point drift.
    """
    delta_ms = "CAST(value_ms AS decimal(19, 0)) - coalesce(replaced_ms, 0)"
    bucket_deltas = {
        f"{bucket}_ms": f"if(tag_name IN ({', '.join(map(text, states))}), {delta_ms}, 0)"
        for bucket, states in TIME_BUCKETS.items()
    }
    changes = upserts.select(
        "plant_id", F.expr(EVENT_DAY), *to_aliased_columns(bucket_deltas)
    )
    if existing is not None:
        changes = changes.union(existing.select(changes.columns))
    totals = {
        column: f"CAST(sum({column}) AS decimal(38, 0))"
        for column in MILLISECOND_COLUMNS
    }
    plant_days = changes.groupBy("plant_id", "day").agg(*to_aliased_columns(totals))
    hours = {f"{bucket}_h": ms_to_hours(f"{bucket}_ms") for bucket in TIME_BUCKETS}
    return with_oee(plant_days.select("*", *to_aliased_columns(hours)), quality)


def find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the plant days in `new` that are absent from `old` or whose totals differ by at least one millisecond."""

    def add_prefix(daily: DataFrame, prefix: str) -> DataFrame:
        totals = f"array({', '.join(MILLISECOND_COLUMNS)}) AS {prefix}_ms"
        return daily.selectExpr(
            "plant_id",
            "day",
            totals,
            f"planned_h AS {prefix}_planned_h",
            f"oee AS {prefix}_oee",
        )

    joined = add_prefix(new, "new").join(
        add_prefix(old, "old"), ["plant_id", "day"], "left"
    )
    return joined.filter("old_ms IS DISTINCT FROM new_ms").selectExpr(
        "plant_id",
        "day",
        "if(old_ms IS NULL, 'inserted', 'updated') AS change_kind",
        "old_planned_h",
        "new_planned_h",
        "old_oee",
        "new_oee",
    )

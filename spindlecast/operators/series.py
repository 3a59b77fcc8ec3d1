"""Lags, rolling statistics, calendar features and time-based splits for tables with one row per series and day."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import groupby, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.calendar import Calendar
from spindlecast.functions.sql import (
    to_aliased_columns,
    double_literal,
    quoted,
    double_array,
)
from spindlecast.functions.windows import (
    is_window_complete,
    lagged,
    over_days,
    over_series,
    rolling,
)
from spindlecast.runtime import collect_bounded
from spindlecast.signals import Keys
from spindlecast.sources.catalogues import MAX_CALENDAR_DAYS

LAGS = (1, 7, 14, 30, 60)
WINDOWS = (7, 14, 30, 60)
HISTORY_ROWS = max(LAGS + WINDOWS)
TRAIN_FRACTION = 0.8
ROLLING_STATISTICS = {"mean": "avg", "std": "stddev_samp"}


def with_lags(
    daily: DataFrame,
    keys: Keys,
    columns: Sequence[str] = ("oee",),
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add `<column>_lag_<k>`: the value k rows earlier in the same series."""
    features = {
        f"{name}_lag_{lag}": lagged(quoted(name), lag, keys)
        for lag in lags
        for name in columns
    }
    return daily.select("*", *to_aliased_columns(features))


def with_rolling(
    daily: DataFrame,
    keys: Keys,
    columns: Sequence[str] = ("oee",),
    windows: Sequence[int] = WINDOWS,
    back: int = 0,
) -> DataFrame:
    """Add `<column>_mean_<n>` and `<column>_std_<n>` over the n rows ending `back` rows earlier, if none is null."""
    features = {
        f"{name}_{statistic}_{size}": rolling(
            agg_function, quoted(name), size, keys, back
        )
        for size in windows
        for name in columns
        for statistic, agg_function in ROLLING_STATISTICS.items()
    }
    return daily.select("*", *to_aliased_columns(features))


def with_rolling_vectors(
    daily: DataFrame,
    keys: Keys,
    column: str,
    windows: Sequence[int] = WINDOWS,
    width: int | None = None,
) -> DataFrame:
    """Add `<column>_<n>`: the element-wise mean and sample standard deviation of an array column over the last n rows.

    Spark recomputes a sliding frame from scratch on every row, 111 updates per element for the default windows. Here a
    frame's moments are merged from those of its two halves (Chan, Golub and LeVeque, 1983), which takes nine merges,
    loses no precision, and returns null if the frame is incomplete or contains a null.

    Pass `width` if all arrays have the same length, so the merges use codegen instead of interpreted lambdas.
    """
    if width is None:
        return _with_rolling_stats_via_arrays(daily, keys, column, windows)
    return _with_rolling_stats_via_columns(daily, keys, column, windows, width)


def _with_rolling_stats_via_arrays(
    daily: DataFrame, keys: Keys, column: str, windows: Sequence[int]
) -> DataFrame:
    moments = daily.selectExpr(
        "*", f"transform({column}, x -> struct(x AS mean, 0D AS squares)) AS moments_1"
    )
    for sizes in _plan_window_merge_levels(windows):
        moments = moments.select(
            "*",
            *to_aliased_columns(
                {
                    f"moments_{size}": _merge_half_windows_expr(size, keys)
                    for size in sizes
                }
            ),
        )
    statistics = {
        f"{column}_{size}": f"flatten(transform(moments_{size}, m -> array(m.mean, sqrt(m.squares / {size - 1}))))"
        for size in windows
    }
    return moments.select(*map(quoted, daily.columns), *to_aliased_columns(statistics))


def _with_rolling_stats_via_columns(
    daily: DataFrame, keys: Keys, column: str, windows: Sequence[int], width: int
) -> DataFrame:
    indices = range(width)
    initial_exprs = {f"mean_1_{i}": f"{column}[{i}]" for i in indices} | {
        f"squares_1_{i}": "0D" for i in indices
    }
    moments = _with_expressions(daily, initial_exprs)
    for sizes in _plan_window_merge_levels(windows):
        lag_exprs, merge_exprs = {}, {}
        for size, i in product(sizes, indices):
            older_size, newer_size = _split_window_size(size)
            for moment, expression in _merge_moments_exprs(
                size, f"{{}}_{newer_size}_{i}", f"older_{{}}_{size}_{i}"
            ).items():
                lag_exprs[f"older_{moment}_{size}_{i}"] = lagged(
                    f"{moment}_{older_size}_{i}", newer_size, keys
                )
                merge_exprs[f"{moment}_{size}_{i}"] = expression
        moments = _with_expressions(
            _with_expressions(moments, lag_exprs), merge_exprs
        ).drop(*lag_exprs)
    statistics = {
        f"{column}_{size}": double_array(
            f"mean_{size}_{i}, sqrt(squares_{size}_{i} / {size - 1})" for i in indices
        )
        for size in windows
    }
    return moments.select(*map(quoted, daily.columns), *to_aliased_columns(statistics))


def _with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def _split_window_size(size: int) -> tuple[int, int]:
    """Return the sizes of a window's older and newer halves."""
    return size // 2, size - size // 2


def _plan_window_merge_levels(windows: Iterable[int]) -> list[list[int]]:
    """Group the window sizes produced by recursive halving into levels that depend only on earlier levels."""
    sizes, pending = set(), set(windows)
    while pending := pending - {1}:
        sizes |= pending
        pending = {half for size in pending for half in _split_window_size(size)}
    return [
        list(group)
        for _, group in groupby(sorted(sizes), key=lambda size: (size - 1).bit_length())
    ]


def _merge_moments_exprs(
    size: int, newer_template: str, older_template: str
) -> dict[str, str]:
    """Build SQL that merges the `mean` and `squares` of two half windows. Each template takes a moment name."""
    (older_size, newer_size), newer_moment, older_moment = (
        _split_window_size(size),
        newer_template.format,
        older_template.format,
    )
    delta = f"({older_moment('mean')} - {newer_moment('mean')})"
    return {
        "mean": f"{newer_moment('mean')} + {delta} * {double_literal(older_size / size)}",
        "squares": f"{newer_moment('squares')} + {older_moment('squares')} + {delta} * {delta} * {double_literal(older_size * newer_size / size)}",
    }


def _merge_half_windows_expr(size: int, keys: Keys) -> str:
    (older_size, newer_size), merge_exprs = _split_window_size(
        size
    ), _merge_moments_exprs(size, "a.{}", "b.{}")
    halves = (
        f"moments_{newer_size}, {lagged(f'moments_{older_size}', newer_size, keys)}"
    )
    return f"zip_with({halves}, (a, b) -> struct({merge_exprs['mean']} AS mean, {merge_exprs['squares']} AS squares))"


def with_calendar(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Add calendar features derived from `day`."""
    return daily.select("*", *to_aliased_columns(calendar.features("day")))


def collect_distinct_days(daily: DataFrame) -> list[date]:
    """Collect the sorted distinct days. The result is bounded by the date range, regardless of the number of series."""
    rows = collect_bounded(
        daily.select("day").distinct(), MAX_CALENDAR_DAYS, "the list of days"
    )
    return sorted(row.day for row in rows)


def last_training_day(
    days: Sequence[date], train_fraction: float = TRAIN_FRACTION
) -> date | None:
    """Return the last day in the first `train_fraction` of the sorted `days`, or None if that is less than one day."""
    n_train = int(train_fraction * len(days))
    return days[n_train - 1] if n_train else None


def filter_complete_history(
    daily: DataFrame, keys: Keys, history_rows: int = HISTORY_ROWS
) -> DataFrame:
    """Keep rows where OEE is non-null on the row itself and on all `history_rows` preceding rows."""
    flagged = daily.selectExpr(
        "*", f"{is_window_complete('oee', history_rows + 1, keys)} AS is_complete"
    )
    return flagged.filter("is_complete").drop("is_complete")


def split_by_time(
    df: DataFrame, keys: Keys, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `row_no` and `is_train`, which is true for the earliest `train_fraction` of each series' rows."""
    numbered = df.selectExpr("*", f"bigint(row_number() {over_days(keys)}) AS row_no")
    return numbered.selectExpr(
        "*",
        f"row_no <= floor({double_literal(train_fraction)} * count(*) {over_series(keys)}) AS is_train",
    )


def get_latest_rows(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the latest row of each series. Spark pushes the rank limit down to prune older rows before the shuffle."""
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("day")))
    return df.withColumn("row_age", recency_rank).filter("row_age = 1").drop("row_age")


def compute_latest_rolling_stats(
    daily: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return each plant's OEE and rolling statistics as of its latest day."""
    aggs = {"last_day": "max(day)", "n_days": "count(*)", "oee": "max_by(oee, day)"}
    for size in windows:
        agg_suffix = f"(oee) FILTER (WHERE age <= {size})"
        for statistic, agg_function in ROLLING_STATISTICS.items():
            aggs[f"oee_{statistic}_{size}"] = (
                f"if(count{agg_suffix} = {size}, {agg_function}{agg_suffix}, NULL)"
            )
    ranked = daily.selectExpr(
        "*", "row_number() OVER (PARTITION BY plant_id ORDER BY day DESC) AS age"
    )
    return ranked.groupBy("plant_id").agg(*to_aliased_columns(aggs))

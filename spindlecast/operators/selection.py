"""Feature selection: drop sparse daily signals and select target-correlated ones for lags and rolling statistics."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.sql import (
    to_aliased_columns,
    nested_literal,
    double_literal,
    quoted,
    double_array,
)
from spindlecast.functions.statistics import correlation
from spindlecast.runtime import create_literal_df

SPARSITY_THRESHOLD = 0.7
MIN_CORRELATION = 0.2


def to_long(
    daily: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns`, which may be empty, into rows of `keep`, `position`, `signal_name` and `value`."""
    exploded = daily.selectExpr(
        *keep, f"posexplode({double_array(map(quoted, columns))}) AS (position, value)"
    )
    return exploded.withColumn(
        "signal_name", F.get(nested_literal(list(columns), "array<string>"), "position")
    )


def value_histogram(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts for each column as `signal_name`, `value` and `n`. Zeros collapse into one row."""
    return (
        to_long(daily, columns)
        .groupBy("signal_name", "value")
        .agg(F.expr("count(*) AS n"))
    )


def sparsity_agg_exprs(
    weight: str = "1", share: float = SPARSITY_THRESHOLD
) -> dict[str, str]:
    """Build sparsity aggregates over `value`. `kept` is true if neither the null nor zero fraction exceeds `share`."""
    counts = {
        "n_rows": f"sum({weight})",
        "n_null": f"sum(if(value IS NULL, {weight}, 0))",
        "n_zero": f"sum(if(value = 0D, {weight}, 0))",
    }
    return counts | {
        "kept": "greatest({n_null}, {n_zero}) <= {n_rows} * ".format(**counts)
        + double_literal(share)
    }


def profile_sparsity(
    daily: DataFrame,
    signals: Sequence[str],
    target: str = "oee",
    share: float = SPARSITY_THRESHOLD,
) -> DataFrame:
    """Compute sparsity metrics for each signal and the target. The target is always kept."""
    columns = [*signals, target]
    long_df = to_long(daily, columns).selectExpr("signal_name", "value", "1 AS n")
    # Add a zero-weight row per column so that every column appears in the profile even if the input is empty.
    placeholders = create_literal_df(
        daily.sparkSession, [(name, None, 0) for name in columns], dict(long_df.dtypes)
    )
    profile = (
        long_df.union(placeholders)
        .groupBy("signal_name")
        .agg(*to_aliased_columns(sparsity_agg_exprs("n", share)))
    )
    return profile.withColumn("kept", F.col("kept") | (F.col("signal_name") == target))


def selection_agg_exprs(
    value: str, target: str, threshold: float = MIN_CORRELATION
) -> dict[str, str]:
    """Build the `n_pairs`, `r` and `selected` aggregates. `selected` is false if the correlation is undefined."""
    corr_expr = correlation(value, target)
    return {
        "n_pairs": f"count({value}, {target})",
        "r": corr_expr,
        "selected": f"(abs({corr_expr}) > {double_literal(threshold)}) IS TRUE",
    }


def correlate_with_target(
    daily: DataFrame,
    signals: Sequence[str],
    target: str = "oee",
    threshold: float = MIN_CORRELATION,
) -> DataFrame:
    """Compute each signal's correlation with the target and flag the selected signals."""
    long_df = to_long(daily, signals, keep=[f"{quoted(target)} AS target"])
    return long_df.groupBy("signal_name").agg(
        *to_aliased_columns(selection_agg_exprs("value", "target", threshold))
    )


def correlate_columns(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix of `columns` in long format, using pairwise complete rows.

    A single scan computes partial aggregates for the upper triangle, so only matrix entries are shuffled.
    """
    index_pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    ]
    vectors = daily.selectExpr(f"{double_array(map(quoted, columns))} AS cells")
    entries = vectors.select(
        "cells", F.inline(nested_literal(index_pairs, "array<struct<a: int, b: int>>"))
    )
    aggs = to_aliased_columns({"n_pairs": "count(x, y)", "r": correlation("x", "y")})
    upper_triangle = (
        entries.selectExpr("a", "b", "cells[a] AS x", "cells[b] AS y")
        .groupBy("a", "b")
        .agg(*aggs)
    )
    full_matrix = upper_triangle.selectExpr(
        "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))",
        "n_pairs",
        "r",
    )
    column_names = nested_literal(list(columns), "array<string>")
    return full_matrix.select(
        F.get(column_names, "a").alias("name_a"),
        F.get(column_names, "b").alias("name_b"),
        "n_pairs",
        "r",
    )

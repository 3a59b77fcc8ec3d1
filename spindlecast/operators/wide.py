"""The wide signal table: one row per machine and second, with one column of hours per signal."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.numbers import nan_to_null
from spindlecast.functions.sql import (
    to_aliased_columns,
    nested_literal,
    quoted,
    replace_columns,
    double_array,
)
from spindlecast.operators.joins import lookup_join
from spindlecast.schemas import WIDE_ID_SCHEMA
from spindlecast.signals import SIGNALS
from spindlecast.sources.catalogues import Tag

ROW_KEY = ["machine_id", "event_time"]


def signal_names(wide_df: DataFrame) -> list[str]:
    """Return the signal column names of a wide table in schema order."""
    return [name for name, dtype in wide_df.dtypes if dtype == "double"]


def column_names(tags: Sequence[Tag]) -> dict[str, str]:
    """Map each distinct tag name to its column name, in catalogue order.

    Spark column names are case-insensitive, so a name that would collide with another column gets a numeric suffix.
    """
    used_names = {"", *WIDE_ID_SCHEMA, *SIGNALS}
    columns = {}
    for name in dict.fromkeys(tag.tag_name for tag in tags):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        columns[name] = (
            name
            if name in SIGNALS
            else next(col for col in candidates if col.lower() not in used_names)
        )
        used_names.add(columns[name].lower())
    return columns


def pivot_signals(
    readings_df: DataFrame,
    machines_df: DataFrame,
    tags: Sequence[Tag],
    version_col: str,
    precedence: Callable[[Tag], object],
) -> DataFrame:
    """Pivot (machine_id, event_time, tag_id, hours) rows of catalogued machines and tags into the wide table.

    When several values map to one cell, keep the one with the highest tag `precedence`, then the highest `version_col`.
    Each tag is assigned its own aggregation slot, so deduplication and pivoting run as a single hash aggregation on
    numeric values, with one shuffle.
    """
    slot_keys = sorted({(precedence(tag), tag.tag_name) for tag in tags}, reverse=True)
    slot_by_key = {key: slot for slot, key in enumerate(slot_keys)}
    slot_by_tag_id = {
        tag.tag_id: slot_by_key[precedence(tag), tag.tag_name] for tag in tags
    }
    slot_exprs = defaultdict(list)
    for (_, name), slot in slot_by_key.items():
        slot_exprs[name].append(
            f"max_by(hours, {version_col}) FILTER (WHERE slot = {slot})"
        )
    agg_exprs = {
        column: f"coalesce({', '.join(slot_exprs[name])})"
        for name, column in column_names(tags).items()
    }

    slotted_df = readings_df.withColumn(
        "slot",
        F.try_element_at(nested_literal(slot_by_tag_id, "map<string, int>"), "tag_id"),
    )
    grouped = slotted_df.filter("slot IS NOT NULL").groupBy(ROW_KEY)
    pivoted_df = (
        grouped.agg(*to_aliased_columns(agg_exprs)) if agg_exprs else grouped.count()
    )
    enriched_df = lookup_join(
        pivoted_df, machines_df, ["machine_id"], spread=["event_time"]
    )
    return enriched_df.selectExpr(*WIDE_ID_SCHEMA, *map(quoted, agg_exprs))


def conform_signals(
    wide_df: DataFrame, signals: Sequence[str] = SIGNALS, also: Sequence[str] = ()
) -> DataFrame:
    """Select the ID columns, `signals` in order (null if missing), and then the extra columns in `also`."""
    existing_cols = set(wide_df.columns)
    signal_exprs = [
        quoted(name) if name in existing_cols else f"double(NULL) AS {quoted(name)}"
        for name in signals
    ]
    return wide_df.selectExpr(*WIDE_ID_SCHEMA, *signal_exprs, *also)


def replace_nan_with_null(wide_df: DataFrame) -> DataFrame:
    """Replace NaN with null in every signal column."""
    return replace_columns(
        wide_df, {name: nan_to_null(quoted(name)) for name in signal_names(wide_df)}
    )


def union_signals(**extracts: DataFrame) -> DataFrame:
    """Union the extracts by column name, recording each extract's keyword in `origin` and replacing NaN with null."""
    labelled_dfs = [
        df.select(F.lit(origin).alias("origin"), "*") for origin, df in extracts.items()
    ]
    return replace_nan_with_null(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            labelled_dfs,
        )
    )


def merge_signals(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert the non-null values of `source_df` into `target_df`, marking each row 'kept', 'updated' or 'inserted'.

    Uses a left join plus an anti join because adaptive query execution cannot split skewed partitions in a full outer
    join, which matters if the target contains many duplicates of one row.
    """
    signals = list(dict.fromkeys(signal_names(target_df) + signal_names(source_df)))
    target_df = conform_signals(target_df, signals)
    source_df = conform_signals(source_df, signals)
    signal_cols = [quoted(name) for name in signals]
    updates_df = source_df.selectExpr(
        *ROW_KEY, f"struct({', '.join(signal_cols)}) AS incoming"
    )
    existing_df = target_df.join(updates_df, ROW_KEY, "left").selectExpr(
        *WIDE_ID_SCHEMA,
        *(f"coalesce(incoming.{col}, {col}) AS {col}" for col in signal_cols),
        "if(incoming IS NULL, 'kept', 'updated') AS change_kind",
    )
    inserted_df = source_df.join(target_df.select(ROW_KEY).distinct(), ROW_KEY, "anti")
    return existing_df.unionByName(
        inserted_df.withColumn("change_kind", F.lit("inserted"))
    )


def find_changed_cells(
    before_df: DataFrame, after_df: DataFrame, tags: Sequence[Tag]
) -> DataFrame:
    """Return `old_hours` and `new_hours` for each machine, second and tag name added or changed in `after_df`."""
    columns = column_names(tags)
    hours_expr = double_array(map(quoted, columns.values()))
    signals = list(columns.values())
    old_df = conform_signals(before_df, signals).selectExpr(
        *ROW_KEY, f"{hours_expr} AS old_hours"
    )
    new_df = conform_signals(after_df, signals).selectExpr(
        *ROW_KEY, "plant_id", f"{hours_expr} AS new_hours"
    )
    diff_df = new_df.join(old_df, ROW_KEY, "left").filter(
        "old_hours IS DISTINCT FROM new_hours"
    )
    tag_names = nested_literal(list(columns), "array<string>").alias("tag_name")
    cells = F.arrays_zip(
        tag_names, F.expr("coalesce(old_hours, array()) AS old_hours"), "new_hours"
    )
    changed_df = diff_df.select(*ROW_KEY, "plant_id", F.inline(cells)).filter(
        "old_hours IS DISTINCT FROM new_hours"
    )
    return changed_df.select(*ROW_KEY, "tag_name", "plant_id", "old_hours", "new_hours")

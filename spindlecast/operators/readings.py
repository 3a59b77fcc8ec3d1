"""Process the readings feed with last-write-wins semantics per cell (machine, second and signal).

The feed can be heavily skewed towards one machine, so readings are aggregated on keys that include the time before
they are joined to the machine catalogue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.numbers import ms_to_hours
from spindlecast.functions.sql import to_aliased_columns
from spindlecast.functions.times import Period, to_day, truncate_to_second
from spindlecast.operators.extraction import REQUEST_KEY, request_grid
from spindlecast.operators.joins import lookup_join
from spindlecast.operators.wide import pivot_signals
from spindlecast.sources.catalogues import Tag

CELL_KEY = ["machine_id", "event_time", "tag_name"]
VERSION_COLUMNS = ["tag_order", "reading_id", "value_ms"]
_PARTITION_BY_CELL = f"PARTITION BY {', '.join(CELL_KEY)}"
_VERSION_STRUCT = f"struct({', '.join(VERSION_COLUMNS)})"


def _filter_non_null_in_period(readings: DataFrame, period: Period) -> DataFrame:
    return readings.filter(f"value_ms IS NOT NULL AND {period.contains('event_time')}")


def to_cell_versions(tagged_readings: DataFrame) -> DataFrame:
    """Project readings that have `tag_name` and `tag_order` to the cell key and version columns."""
    return tagged_readings.selectExpr(
        "machine_id",
        f"{truncate_to_second('event_time')} AS event_time",
        "tag_name",
        *VERSION_COLUMNS,
    )


def build_cell_versions(
    readings: DataFrame, tags: DataFrame, period: Period
) -> DataFrame:
    """Build cell versions from the readings in `period` that have a non-null value and a catalogued tag."""
    return to_cell_versions(
        lookup_join(
            _filter_non_null_in_period(readings, period),
            tags,
            ["tag_id"],
            spread=["reading_id"],
        )
    )


def select_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each cell, by `tag_order` and then `reading_id`, along with any `extra_aggs`."""
    latest = versions.groupBy(CELL_KEY).agg(
        F.expr(f"max(struct({', '.join(VERSION_COLUMNS)})) AS winner"), *extra_aggs
    )
    return latest.select("*", "winner.*").drop("winner")


def join_machines(cells: DataFrame, machines: DataFrame) -> DataFrame:
    """Join the machine catalogue, dropping rows for unknown machines."""
    return lookup_join(cells, machines, ["machine_id"], spread=["event_time"])


def _repartition_by_time_range(versions: DataFrame) -> DataFrame:
    """Repartition into balanced time ranges for time-partitioned tables, keeping each cell in one partition."""
    return versions.repartitionByRange("event_time", "machine_id")


def find_new_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct `incoming` versions that are not in `existing`, using one shuffle and one sort.

    The latest new version of each cell also has the cell's `n_versions` and, if an existing version still takes
    precedence, that version as `beaten_by`. Both columns are null on all other rows.
    """
    combined = incoming.selectExpr("*", "false AS is_seen").union(
        existing.selectExpr(*incoming.columns, "true")
    )
    reading_window = (
        f"{_PARTITION_BY_CELL} ORDER BY reading_id, is_seen DESC, tag_order, value_ms"
    )
    is_duplicate = f"""lag({_VERSION_STRUCT}) OVER ({reading_window}) = {_VERSION_STRUCT}
                    OR max(if(is_seen, reading_id, NULL)) OVER ({reading_window} ROWS UNBOUNDED PRECEDING) = reading_id"""
    flagged = _repartition_by_time_range(combined).selectExpr(
        "*", f"({is_duplicate}) IS TRUE AS is_repeat"
    )
    cell_state_exprs = {
        "n_versions": f"count(*) OVER ({_PARTITION_BY_CELL})",
        "winner": f"max({_VERSION_STRUCT}) OVER ({_PARTITION_BY_CELL})",
        "is_best": f"max(if(is_seen, NULL, {_VERSION_STRUCT})) OVER ({_PARTITION_BY_CELL}) = {_VERSION_STRUCT}",
    }
    new_versions = (
        flagged.filter("is_seen OR NOT is_repeat")
        .select("*", *to_aliased_columns(cell_state_exprs))
        .filter("NOT is_seen")
    )
    return new_versions.selectExpr(
        *incoming.columns,
        "if(is_best, n_versions, NULL) AS n_versions",
        f"if(is_best AND winner > {_VERSION_STRUCT}, winner, NULL) AS beaten_by",
    )


def summarise_cell_versions(new_versions: DataFrame) -> DataFrame:
    """Return the latest version and `n_versions` of each cell in the output of `find_new_versions`."""
    cells = new_versions.filter("n_versions IS NOT NULL").selectExpr(
        "*", f"coalesce(beaten_by, {_VERSION_STRUCT}) AS winner"
    )
    return cells.select(*CELL_KEY, "winner.*", "n_versions")


def find_superseding_versions(
    incoming: DataFrame, machines: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each cell's latest `incoming` version if it supersedes all `existing` ones.

    Adds `plant_id` and `replaced_ms`. A cell keeps its original plant even if its machine has since moved.
    """
    candidates = incoming.selectExpr("*", "bigint(NULL) AS counted_for")
    if existing is not None:
        candidates = candidates.union(existing.select(*incoming.columns, "plant_id"))
    previous_version = F.expr(
        f"max(struct({', '.join(VERSION_COLUMNS)}, counted_for)) FILTER (WHERE counted_for IS NOT NULL) AS holder"
    )
    superseding = select_latest_versions(
        _repartition_by_time_range(candidates), previous_version
    ).filter("reading_id IS DISTINCT FROM holder.reading_id")
    return join_machines(
        superseding, machines.select("machine_id", "plant_id")
    ).selectExpr(
        *incoming.columns,
        "coalesce(holder.counted_for, plant_id) AS plant_id",
        "holder.value_ms AS replaced_ms",
    )


def find_unknown_machines(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the distinct `machine_id` values in `readings` that have no plant in the catalogue."""
    return (
        readings.select("machine_id")
        .distinct()
        .join(machines.filter("plant_id IS NOT NULL"), "machine_id", "anti")
    )


def validate_readings(
    readings: DataFrame, unknown_machines: DataFrame, tags: DataFrame, period: Period
) -> DataFrame:
    """Add the tag columns and a `reject_reason` to every reading. The reason is null for valid readings.

    `unknown_machines` comes from `find_unknown_machines` and can usually be broadcast even if the catalogue cannot.
    """
    tagged_readings = lookup_join(readings, tags, ["tag_id"], ["reading_id"], "left")
    unknown_flags = unknown_machines.selectExpr("machine_id", "true AS is_unknown")
    reason_expr = f"""CASE WHEN value_ms IS NULL THEN 'no_value'
                      WHEN event_time IS NULL THEN 'no_time'
                      WHEN NOT {period.contains("event_time")} THEN 'out_of_period'
                      WHEN machine_id IS NULL OR is_unknown THEN 'unknown_machine'
                      WHEN tag_name IS NULL THEN 'unknown_tag' END"""
    flagged = lookup_join(
        tagged_readings, unknown_flags, ["machine_id"], ["reading_id"], "left"
    )
    return flagged.withColumn("reject_reason", F.expr(reason_expr)).drop("is_unknown")


def readings_to_wide(
    readings: DataFrame, machines: DataFrame, tags: Sequence[Tag], period: Period
) -> DataFrame:
    """Pivot the latest reading of each cell into the wide signal table."""
    values = _filter_non_null_in_period(readings, period).selectExpr(
        *REQUEST_KEY,
        "reading_id",
        f"{truncate_to_second('event_time')} AS event_time",
        f"{ms_to_hours('value_ms')} AS hours",
    )
    return pivot_signals(
        values, machines, tags, "reading_id", precedence=lambda tag: tag.tag_order
    )


def summarise_overwritten_readings(
    versions: DataFrame, machines: DataFrame
) -> DataFrame:
    """Count overwritten readings and sum their hours per machine and signal.

    Most cells have a single reading, so map-side aggregation would save nothing. One range shuffle colocates the rows
    of each machine and signal, except for hot keys, and one sort puts each cell's latest version first.
    """
    latest_first_window = f"OVER ({_PARTITION_BY_CELL} ORDER BY {', '.join(f'{name} DESC' for name in VERSION_COLUMNS)})"
    window_exprs = {
        "next_better": f"lag({_VERSION_STRUCT}) {latest_first_window}",
        "winner_ms": f"nth_value(value_ms, 1) {latest_first_window}",
    }
    signal_aggs = {
        "n_readings": "count(*)",
        "n_overwritten": "count(next_better)",
        "n_different": "count_if(value_ms <> winner_ms)",
        "overwritten_h": ms_to_hours(
            "sum(CAST(value_ms AS decimal(38, 0))) FILTER (WHERE next_better IS NOT NULL)"
        ),
    }
    ranked = versions.repartitionByRange("machine_id", "tag_name", "event_time").select(
        "*", *to_aliased_columns(window_exprs)
    )
    deduplicated = ranked.filter(f"next_better IS DISTINCT FROM {_VERSION_STRUCT}")
    signal_stats = deduplicated.groupBy("machine_id", "tag_name").agg(
        *to_aliased_columns(signal_aggs)
    )
    return signal_stats.filter("n_overwritten > 0").join(
        machines.select("machine_id"), "machine_id"
    )


def compute_tag_coverage(
    readings: DataFrame, machines: DataFrame, tags: Sequence[Tag], period: Period
) -> DataFrame:
    """Return reading counts and time ranges in `period` per machine and tag, including pairs with no readings."""
    daily_aggs = {
        "n": "count(DISTINCT reading_id)",
        "earliest": "min(event_time)",
        "latest": "max(event_time)",
    }
    coverage_aggs = {
        "n_readings": "sum(n)",
        "n_days": "count(*)",
        "first_time": "min(earliest)",
        "last_time": "max(latest)",
    }
    daily_stats = (
        _filter_non_null_in_period(readings, period)
        .groupBy(*REQUEST_KEY, F.expr(to_day("event_time")))
        .agg(*to_aliased_columns(daily_aggs))
    )
    reported = daily_stats.groupBy(REQUEST_KEY).agg(*to_aliased_columns(coverage_aggs))
    expected = request_grid(machines, tags).select(*REQUEST_KEY, "plant_id")
    return expected.join(reported, REQUEST_KEY, "left").fillna(
        0, ["n_readings", "n_days"]
    )

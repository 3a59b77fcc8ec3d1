"""Data quality checks for telemetry. Missing durations count as zero, so gaps and delays appear as changes in OEE."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.numbers import finite_or_zero, is_finite
from spindlecast.functions.sql import to_aliased_columns
from spindlecast.functions.statistics import percentiles
from spindlecast.functions.times import EVENT_DAY, start_of_day
from spindlecast.functions.windows import lagged, over_days
from spindlecast.operators.joins import lookup_join
from spindlecast.signals import PLANT_KEYS, STATES, Keys

# 2^14 buckets give a standard error below 1% in at most 8 KB per sketch.
_SKETCH_BITS = 14


def catalogue_entries(machines: DataFrame, tags: DataFrame) -> DataFrame:
    """Union both catalogues and add `name_uses`, the number of tags, or machines in the same plant, with that name."""
    entries = machines.selectExpr(
        "'machines'", "machine_id", "machine_name", "plant_id", "int(NULL)"
    ).union(tags.selectExpr("'signal_tags'", "tag_id", "tag_name", "NULL", "tag_order"))
    entries = entries.toDF(
        "catalogue", "entry_id", "entry_name", "plant_id", "tag_order"
    )
    # Aggregate and join to avoid skew: a window by name would send all machines with a default name to one task.
    scoped = entries.selectExpr("*", "coalesce(plant_id, 0) AS scope")
    join_keys = ["catalogue", "scope", "entry_name"]
    duplicate_names = (
        scoped.groupBy(join_keys).agg(F.expr("count(*) AS n")).filter("n > 1")
    )
    name_uses = "if(entry_name IS NULL, NULL, coalesce(n, 1)) AS name_uses"
    return lookup_join(
        scoped, duplicate_names, join_keys, ["entry_id"], "left"
    ).selectExpr(*entries.columns, name_uses)


def catalogue_layout(machines: DataFrame, tags: DataFrame) -> DataFrame:
    """Union both catalogues and add `column_no`, each tag's position among the wide table's signal columns."""
    tags_with_first_use = tags.selectExpr(
        "*", "min(tag_order) OVER (PARTITION BY tag_name) AS first_use"
    )
    column_no = "dense_rank() OVER (ORDER BY first_use, tag_name)"
    entries = machines.selectExpr(
        "'machines'", "machine_id", "machine_name", "plant_id", "NULL", "NULL"
    ).union(
        tags_with_first_use.selectExpr(
            "'signal_tags'", "tag_id", "tag_name", "NULL", "tag_order", column_no
        )
    )
    return entries.toDF(
        "catalogue", "entry_id", "entry_name", "plant_id", "tag_order", "column_no"
    )


def find_suspect_machine_days(wide: DataFrame) -> DataFrame:
    """Find machine days with duplicate rows, conflicting rows for one timestamp, or non-finite or negative states.

    Rows are duplicates if their event time and states match, treating missing durations as zero. `repeated_h` is the
    portion of the day's planned hours that deduplication would remove.
    """
    cleaned = {f"clean_{state}": finite_or_zero(state) for state in STATES}
    nonfinite_count = " + ".join(
        f"int({state} IS NOT NULL AND NOT {is_finite(state)})" for state in STATES
    )
    row_aggs = {"copies": "count(*)", "nonfinite": f"sum({nonfinite_count})"}
    planned_hours = f"({' + '.join(cleaned)})"
    daily_aggs = {
        "n_rows": "sum(copies)",
        "n_repeats": "sum(copies - 1)",
        "n_conflicts": "count(*) - count(DISTINCT event_time)",
        "n_nonfinite": "sum(nonfinite)",
        "n_negative": f"sum(copies * ({' + '.join(f'int({state} < 0)' for state in cleaned)}))",
        "planned_h": f"sum(copies * {planned_hours})",
        "repeated_h": f"sum(if(copies > 1, (copies - 1) * {planned_hours}, 0D))",
    }
    deduped = wide.groupBy(
        "plant_id", "machine_id", "event_time", *to_aliased_columns(cleaned)
    ).agg(*to_aliased_columns(row_aggs))
    machine_days = deduped.groupBy("plant_id", "machine_id", F.expr(EVENT_DAY)).agg(
        *to_aliased_columns(daily_aggs)
    )
    return machine_days.filter("n_repeats + n_conflicts + n_nonfinite + n_negative > 0")


def find_oee_gaps(daily: DataFrame, keys: Keys = PLANT_KEYS) -> DataFrame:
    """Find each series' maximal runs of consecutive days that are missing or have a null OEE.

    Gaps are derived from consecutive valid rows, so no date spine is needed.
    """
    numbered = daily.selectExpr(
        *keys,
        "day",
        "oee",
        f"row_number() {over_days(keys)} AS row_no",
        f"min(day) {over_days(keys)} AS first_day",
        f"lead(day) {over_days(keys)} IS NULL AS is_last",
    )
    # If a series ends with a null OEE, use the next day as a sentinel boundary to close the trailing gap.
    boundaries = numbered.filter("oee IS NOT NULL OR is_last").selectExpr(
        "*",
        "date_add(day, int(oee IS NULL)) AS edge_day",
        "row_no + bigint(oee IS NULL) AS edge_row",
    )
    gaps = boundaries.selectExpr(
        *keys,
        f"coalesce(date_add({lagged('edge_day', 1, keys)}, 1), first_day) AS gap_start",
        "date_sub(edge_day, 1) AS gap_end",
        f"edge_row - coalesce({lagged('edge_row', 1, keys)}, 0) - 1 AS n_undefined",
    ).filter("gap_start <= gap_end")
    n_missing = "datediff(gap_end, gap_start) + 1 - n_undefined AS n_missing"
    return gaps.selectExpr(*keys, "gap_start", "gap_end", n_missing, "n_undefined")


def duration_distribution(readings: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and approximate percentiles of raw durations per tag."""
    exact_aggs = {
        "n_rows": "count(*)",
        "min_ms": "min(value_ms)",
        "max_ms": "max(value_ms)",
    }
    valid = readings.filter("tag_id IS NOT NULL AND value_ms IS NOT NULL")
    return valid.groupBy("tag_id").agg(
        *to_aliased_columns(
            exact_aggs | percentiles("value_ms", (50, 90, 99), "p{}_ms")
        )
    )


def _estimate_cardinality(sketch: str) -> str:
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the result deterministic.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def count_active_machines(wide: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct machine count for each observed day and for the `days`-day window ending on it.

    One HyperLogLog sketch is built per day, then exploded to every window containing that day and merged.
    """
    # Hash the ID because HLL sketches ignore empty strings.
    daily_aggs = {
        "n": "count(*)",
        "sketch": f"hll_sketch_agg(xxhash64(machine_id), {_SKETCH_BITS})",
    }
    sketches = wide.groupBy(F.expr(EVENT_DAY)).agg(*to_aliased_columns(daily_aggs))
    exploded = sketches.selectExpr(
        "n",
        "sketch",
        f"posexplode(sequence(day, date_add(day, {days - 1}))) AS (age, day)",
    )
    estimates = {
        "n_rows": "sum(n) FILTER (WHERE age = 0)",
        "machines_day": f"max({_estimate_cardinality('sketch')}) FILTER (WHERE age = 0)",
        f"machines_{days}d": _estimate_cardinality("hll_union_agg(sketch)"),
    }
    return (
        exploded.groupBy("day")
        .agg(*to_aliased_columns(estimates))
        .filter("n_rows IS NOT NULL")
    )


def arrival_delays(
    readings: DataFrame, machines: DataFrame, extraction_time: str = "03:30"
) -> DataFrame:
    """Compute each plant's approximate delay percentiles and count readings that missed the next nightly extraction."""
    deadline = (
        f"{start_of_day('event_time')} + INTERVAL '1 {extraction_time}' DAY TO MINUTE"
    )
    valid = readings.filter("event_time IS NOT NULL AND machine_id IS NOT NULL")
    deduped = valid.select(
        "reading_id", "machine_id", "event_time", "received_at"
    ).distinct()
    with_plant = lookup_join(
        deduped,
        machines.select("machine_id", "plant_id"),
        ["machine_id"],
        spread=["reading_id"],
    )
    delays = with_plant.selectExpr(
        "plant_id",
        "double(CAST(received_at - event_time AS decimal(18, 6))) AS delay_s",
        f"received_at > {deadline} AS missed",
    )
    counts = {"n_readings": "count(*)", "n_missed": "count_if(missed)"}
    return delays.groupBy("plant_id").agg(
        *to_aliased_columns(counts | percentiles("delay_s", (50, 95, 99), "p{}_s"))
    )

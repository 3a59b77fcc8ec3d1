"""DuckDB reference queries for `feed`. A stream's final state must match the batch query over its full input."""

from spindlecast.queries.effectiveness_sql import OEE
from spindlecast.queries.extraction_sql import (
    IN_PERIOD,
    REQUEST_PLAN,
    SIGNAL_PIVOT_COLUMNS,
    DEDUPLICATED_ITEMS,
)
from spindlecast.signals import SIGNALS, TIME_BUCKETS


def _ranked_readings_sql(condition: str = "true") -> str:
    return f"""
    SELECT *, row_number() OVER cell AS place, first_value(value_ms) OVER cell AS winning_ms,
           count(*) OVER (PARTITION BY machine_id, event_time, tag_name) AS n_versions, value_ms / 3600000e0 AS hours
    FROM (SELECT DISTINCT reading_id, machine_id, tag_id, date_trunc('second', event_time) AS event_time, value_ms
          FROM readings WHERE value_ms IS NOT NULL AND {IN_PERIOD} AND {condition})
    JOIN machines USING (machine_id) JOIN signal_tags USING (tag_id)
    WINDOW cell AS (PARTITION BY machine_id, event_time, tag_name ORDER BY tag_order DESC, reading_id DESC)
    """


def _daily_oee_sql(condition: str = "true") -> str:
    totals = ", ".join(
        f"coalesce(sum(value_ms) FILTER (WHERE tag_name IN {states}), 0) AS {bucket}_ms, "
        f"{bucket}_ms / 3600000e0 AS {bucket}_h"
        for bucket, states in TIME_BUCKETS.items()
    )
    return f"""
    SELECT *, {OEE} AS oee
    FROM (SELECT plant_id, event_time::DATE AS day, {totals} FROM ({_ranked_readings_sql(condition)})
          WHERE place = 1 GROUP BY 1, 2)
    """


def _latest_rolling_stats_sql(rows: int) -> str:
    full_window = f"if(list_count(newest[:{rows}]) = {rows}, newest[:{rows}], NULL)"
    return f"list_avg({full_window}) AS oee_mean_{rows}, list_stddev_samp({full_window}) AS oee_std_{rows}"


LATEST_READINGS = f"""
SELECT machine_id, event_time, tag_name, plant_id, machine_name, reading_id, value_ms, hours
FROM ({_ranked_readings_sql()}) WHERE place = 1
"""

LATEST_READINGS_WITH_VERSIONS = f"""
SELECT machine_id, event_time, tag_name, reading_id, hours, n_versions FROM ({_ranked_readings_sql()}) WHERE place = 1
"""

PIVOTED_READINGS = f"""
SELECT machine_id, machine_name, plant_id, event_time, {SIGNAL_PIVOT_COLUMNS} FROM ({LATEST_READINGS}) GROUP BY 1, 2, 3, 4
"""

MERGED_SIGNALS = f"""
SELECT machine_id, if(s.plant_id IS NULL, i.machine_name, s.machine_name) AS machine_name,
       coalesce(s.plant_id, i.plant_id) AS plant_id, event_time,
       {", ".join(f"coalesce(i.{name}, if(isnan(s.{name}), NULL, s.{name})) AS {name}" for name in SIGNALS)},
       if(s.plant_id IS NULL, 'inserted', if(i.plant_id IS NULL, 'kept', 'updated')) AS change_kind
FROM signals_wide s FULL JOIN ({PIVOTED_READINGS}) i USING (machine_id, event_time)
"""

DAILY_OEE_OF_FEED = f"SELECT plant_id, day, productive_h, operating_h, planned_h, oee FROM ({_daily_oee_sql()})"

RESTATED_DAYS = f"""
SELECT plant_id, day, if(o.planned_h IS NULL, 'inserted', 'updated') AS change_kind,
       o.planned_h AS old_planned_h, n.planned_h AS new_planned_h, o.oee AS old_oee, n.oee AS new_oee
FROM ({_daily_oee_sql()}) n LEFT JOIN ({_daily_oee_sql("received_at < TIMESTAMP '2022-12-15'")}) o USING (plant_id, day)
WHERE o.planned_h IS NULL
   OR o.productive_ms <> n.productive_ms OR o.operating_ms <> n.operating_ms OR o.planned_ms <> n.planned_ms
"""

NEWEST_ROLLING_OEE = f"""
SELECT plant_id, last_day, len(newest) AS n_days, newest[1] AS oee,
       {", ".join(map(_latest_rolling_stats_sql, (7, 14, 30, 60)))}
FROM (SELECT plant_id, max(day) AS last_day, list(oee ORDER BY day DESC) AS newest FROM ({_daily_oee_sql()}) GROUP BY 1)
"""

OVERWRITTEN_READINGS = f"""
SELECT machine_id, tag_name, count(*) AS n_readings, count(*) FILTER (place > 1) AS n_overwritten,
       count(*) FILTER (value_ms <> winning_ms) AS n_different,
       sum(value_ms) FILTER (place > 1) / 3600000e0 AS overwritten_h
FROM ({_ranked_readings_sql()}) GROUP BY 1, 2 HAVING n_overwritten > 0
"""

SIGNAL_COVERAGE = f"""
SELECT machine_id, tag_id, plant_id, count(DISTINCT reading_id) AS n_readings,
       count(DISTINCT event_time::DATE) AS n_days, min(event_time) AS first_time, max(event_time) AS last_time
FROM ({REQUEST_PLAN})
LEFT JOIN (SELECT * FROM readings WHERE value_ms IS NOT NULL AND {IN_PERIOD}) USING (machine_id, tag_id)
GROUP BY 1, 2, 3
"""

DAILY_ITEM_HOURS = f"""
SELECT machine_id, event_time::DATE AS day, tag_name, count(*) AS n_readings, sum(hours) AS hours
FROM ({DEDUPLICATED_ITEMS}) GROUP BY 1, 2, 3
"""

NEWEST_COMPLETE_FORECASTS = """
WITH complete AS (
    SELECT plant_id, run_id FROM forecast_history WHERE run_id IN (SELECT run_id FROM forecast_runs)
    GROUP BY 1, 2 HAVING count(DISTINCT forecast_date) >= 60)
SELECT plant_id, forecast_date, run_id, oee
FROM forecast_history JOIN (SELECT plant_id, max(run_id) AS run_id FROM complete GROUP BY 1) USING (plant_id, run_id)
QUALIFY row_id = max(row_id) OVER (PARTITION BY plant_id, forecast_date)
"""

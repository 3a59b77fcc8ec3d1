"""DuckDB reference queries for `effectiveness`, run against views named after the input tables."""

from spindlecast.signals import AUXILIARY_SIGNALS, LOSS_STATES, STATES, TIME_BUCKETS

SUMMED_SIGNALS = STATES + AUXILIARY_SIGNALS
OEE = "(operating_h / nullif(planned_h, 0)) * (productive_h / nullif(operating_h, 0)) * 0.95e0"


def _sum_finite_sql(signal: str) -> str:
    return f"coalesce(sum({signal}) FILTER (WHERE isfinite({signal})), 0)"


_HOURS_AGGREGATES = ", ".join(
    f"{' + '.join(map(_sum_finite_sql, states))} AS {bucket}_h"
    for bucket, states in TIME_BUCKETS.items()
)

DAILY_OEE = f"""
SELECT *, {OEE} AS oee
FROM (SELECT plant_id, event_time::DATE AS day, {_HOURS_AGGREGATES} FROM signals_wide GROUP BY 1, 2)
"""

DAILY_SIGNAL_TOTALS = f"""
SELECT plant_id, event_time::DATE AS day, count(*) AS n_rows,
       {", ".join(f"{_sum_finite_sql(signal)} AS {signal}" for signal in SUMMED_SIGNALS)}
FROM signals_wide GROUP BY 1, 2
"""

FLEET_DAILY_OEE = f"""
SELECT *, {OEE} AS oee
FROM (SELECT event_time::DATE AS day, count(DISTINCT plant_id) AS n_plants, count(DISTINCT machine_id) AS n_machines,
             {_HOURS_AGGREGATES}
      FROM signals_wide GROUP BY 1)
"""

MACHINE_DAILY_OEE = f"""
SELECT *, operating_h / nullif(planned_h, 0) AS availability_ratio,
       productive_h / nullif(operating_h, 0) AS performance_ratio, {OEE} AS oee
FROM (SELECT machine_id, event_time::DATE AS day, {_HOURS_AGGREGATES} FROM signals_wide GROUP BY 1, 2)
"""

MONTHLY_OEE_ROLLUP = f"""
WITH dated AS (SELECT *, date_trunc('month', event_time)::DATE AS month_start FROM signals_wide)
SELECT *, {OEE} AS oee FROM (
    SELECT 'machine' AS grain, month_start, plant_id, machine_id, {_HOURS_AGGREGATES} FROM dated GROUP BY 2, 3, 4
    UNION ALL SELECT 'plant', month_start, plant_id, NULL, {_HOURS_AGGREGATES} FROM dated GROUP BY 2, 3
    UNION ALL SELECT 'fleet', month_start, NULL, NULL, {_HOURS_AGGREGATES} FROM dated GROUP BY 2)
"""

WORST_MACHINES = f"""
WITH monthly AS ({MONTHLY_OEE_ROLLUP})
SELECT m.plant_id, m.month_start,
       row_number() OVER (PARTITION BY m.plant_id, m.month_start ORDER BY round(m.oee, 9), m.machine_id)::INT
           AS worst_rank,
       m.machine_id, m.oee, m.planned_h, p.oee AS plant_oee
FROM monthly m JOIN monthly p ON p.grain = 'plant' AND p.plant_id = m.plant_id AND p.month_start = m.month_start
WHERE m.grain = 'machine' AND m.oee IS NOT NULL
QUALIFY worst_rank <= 3
"""

OEE_BY_DAY_TYPE = f"""
SELECT plant_id,
       CASE WHEN day IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN isodow(day) > 5 THEN 'weekend' ELSE 'workday' END AS day_type,
       count(*) AS n_days, count(*) - count(oee) AS n_undefined, avg(oee) AS mean_oee, stddev_samp(oee) AS std_oee,
       sum(planned_h) AS planned_h
FROM ({DAILY_OEE}) GROUP BY 1, 2
"""

TIME_LOSS_RANKING = f"""
WITH totals AS (
    SELECT plant_id, {" + ".join(map(_sum_finite_sql, STATES))} AS planned_h,
           {", ".join(f"{_sum_finite_sql(state)} AS {state}" for state in LOSS_STATES)}
    FROM signals_wide GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY round(lost_h, 6) DESC, state_name)::INT AS loss_rank,
           lost_h / nullif(sum(lost_h) OVER (PARTITION BY plant_id), 0) AS loss_share
    FROM totals UNPIVOT (lost_h FOR state_name IN ({", ".join(LOSS_STATES)})))
SELECT plant_id, state_name, lost_h, loss_rank, loss_share,
       sum(loss_share) OVER (PARTITION BY plant_id ORDER BY loss_rank) AS cumulative_share,
       0.95e0 * lost_h / nullif(planned_h, 0) AS oee_cost
FROM ranked
"""

OEE_DROP_ALERTS = f"""
SELECT plant_id, day, oee, baseline_mean, baseline_std, (oee - baseline_mean) / baseline_std AS z_score
FROM (SELECT *, count(oee) OVER w AS n, avg(oee) OVER w AS baseline_mean, stddev_samp(oee) OVER w AS baseline_std
      FROM ({DAILY_OEE})
      WINDOW w AS (PARTITION BY plant_id ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
WHERE n = 30 AND baseline_std > 1e-9 AND z_score < -2
"""

REPORTING_GAPS = f"""
WITH daily AS ({DAILY_OEE}),
spans AS (SELECT plant_id, min(day) AS first_day, max(day) AS last_day FROM daily GROUP BY 1),
calendar AS (SELECT plant_id, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM spans),
unusable AS (
    SELECT plant_id, day, planned_h, day - row_number() OVER (PARTITION BY plant_id ORDER BY day)::INT AS stretch
    FROM calendar LEFT JOIN daily USING (plant_id, day) WHERE oee IS NULL)
SELECT plant_id, min(day) AS gap_start, max(day) AS gap_end, count(*) - count(planned_h) AS n_missing,
       count(planned_h) AS n_undefined
FROM unusable GROUP BY plant_id, stretch
"""

SUSPECT_MACHINE_DAYS = f"""
WITH listed AS (SELECT plant_id, machine_id, event_time, [{", ".join(STATES)}] AS cells FROM signals_wide),
cleaned AS (SELECT *, list_transform(cells, lambda x: if(isfinite(x), x + 0e0, 0e0)) AS clean FROM listed),
numbered AS (SELECT *, row_number() OVER (PARTITION BY plant_id, machine_id, event_time, clean) AS copy_no FROM cleaned)
SELECT plant_id, machine_id, event_time::DATE AS day, count(*) AS n_rows, count(*) FILTER (copy_no > 1) AS n_repeats,
       n_rows - n_repeats - count(DISTINCT event_time) AS n_conflicts,
       sum(len(list_filter(cells, lambda x: NOT isfinite(x))))::BIGINT AS n_nonfinite,
       sum(len(list_filter(clean, lambda x: x < 0)))::BIGINT AS n_negative,
       sum(list_sum(clean)) AS planned_h, coalesce(sum(list_sum(clean)) FILTER (copy_no > 1), 0) AS repeated_h
FROM numbered GROUP BY 1, 2, 3 HAVING n_repeats + n_conflicts + n_nonfinite + n_negative > 0
"""

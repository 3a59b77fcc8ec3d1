"""DuckDB reference queries for `results`, run against views named after the input tables."""

from spindlecast.queries.effectiveness_sql import DAILY_OEE
from spindlecast.queries.feed_sql import NEWEST_COMPLETE_FORECASTS
from spindlecast.queries.models_sql import ERROR_METRICS

_DEDUPLICATED_HISTORY = """
SELECT * FROM forecast_history QUALIFY row_id = max(row_id) OVER (PARTITION BY run_id, plant_id, forecast_date)
"""


def _updated_current_forecast_sql(new_forecast_sql: str) -> str:
    return f"""
    WITH fresh AS ({new_forecast_sql})
    SELECT plant_id, forecast_date, oee, run_id FROM fresh
    UNION ALL
    SELECT plant_id, forecast_date, oee, NULL FROM current_forecast WHERE plant_id NOT IN (SELECT plant_id FROM fresh)
    """


RESULT_TABLE_SHAPES = """
SELECT 'forecast_runs' AS table_name, ['run_id', 'created_at'] AS column_names, count(*) AS n_rows FROM forecast_runs
UNION ALL
SELECT 'forecast_history', ['row_id', 'run_id', 'plant_id', 'forecast_date', 'oee'], count(*) FROM forecast_history
UNION ALL
SELECT 'current_forecast', ['row_id', 'plant_id', 'forecast_date', 'oee'], count(*) FROM current_forecast
"""

BATCH_PROBLEMS = """
SELECT plant_id, forecast_date, problem, count(*) AS n_rows
FROM (SELECT *, CASE WHEN plant_id IS NULL THEN 'null_plant' WHEN forecast_date IS NULL THEN 'null_date'
                     WHEN oee IS NULL OR NOT isfinite(oee) THEN 'bad_oee'
                     WHEN count(*) OVER (PARTITION BY plant_id, forecast_date) > 1 THEN 'repeated_date' END AS problem
      FROM forecast_batch)
WHERE problem IS NOT NULL GROUP BY 1, 2, 3
"""

_ACCEPTED_BATCH = """
SELECT *, (SELECT coalesce(max(run_id), 0) + 1 FROM forecast_runs) AS run_id FROM forecast_batch
WHERE plant_id IN (SELECT plant_id FROM forecast_batch
                   GROUP BY 1 HAVING count(*) = count(DISTINCT forecast_date) FILTER (isfinite(oee)))
"""

CURRENT_AFTER_PUBLICATION = _updated_current_forecast_sql(_ACCEPTED_BATCH)

SERVED_AFTER_PUBLICATION = f"""
WITH accepted AS ({_ACCEPTED_BATCH}),
served AS (SELECT plant_id, forecast_date, oee, 0 AS row_id FROM accepted
           UNION ALL
           SELECT plant_id, forecast_date, oee, row_id FROM current_forecast ANTI JOIN accepted USING (plant_id))
SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY forecast_date, row_id)::INT AS row_no,
       forecast_date, oee
FROM served WHERE isfinite(oee) QUALIFY row_no <= 30
"""

CURRENT_AFTER_RECOVERY = _updated_current_forecast_sql(NEWEST_COMPLETE_FORECASTS)

PURGED_RUNS = """
SELECT run_id, r.run_id IS NOT NULL AND coalesce(created_at >= TIMESTAMP '2022-11-01', true) AS run_kept,
       if(run_kept, 0, coalesce(n, 0)) AS n_deleted, if(run_kept, coalesce(n, 0), 0) AS n_remaining
FROM forecast_runs r FULL JOIN (SELECT run_id, count(*) AS n FROM forecast_history GROUP BY 1) USING (run_id)
"""

NEXT_DAYS = """
SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY forecast_date, row_id)::INT AS row_no,
       forecast_date, oee
FROM current_forecast QUALIFY row_no <= 30
"""

ANSWERED_REQUESTS = """
WITH asked AS (
    SELECT *, CASE WHEN days_param IS NULL THEN 60
                   WHEN regexp_full_match(days_param, ' *0*([1-9]|[1-5][0-9]|60) *')
                   THEN try_cast(days_param AS INT) END AS days
    FROM forecast_requests),
stored AS (
    SELECT plant_id, list({'date': forecast_date, 'oee': oee} ORDER BY forecast_date, row_id) AS entries
    FROM current_forecast GROUP BY 1)
SELECT request_id, plant_id,
       CASE WHEN days IS NULL THEN 'bad_days' WHEN entries IS NULL THEN 'no_forecast' ELSE 'ok' END AS status, days,
       CASE status WHEN 'ok' THEN entries[:days] WHEN 'no_forecast' THEN [] END AS forecast
FROM asked LEFT JOIN stored USING (plant_id)
"""

EXPORTED_FORECAST = "SELECT plant_id, forecast_date AS date, oee FROM current_forecast"

DELIVERED_ROWS = """
SELECT 'forecast_history' AS table_name, row_id, run_id, created_at, plant_id, forecast_date, oee
FROM forecast_history JOIN forecast_runs USING (run_id) WHERE isfinite(oee)
UNION ALL
SELECT 'current_forecast', row_id, NULL, NULL, plant_id, forecast_date, oee FROM current_forecast WHERE isfinite(oee)
"""

RUN_INTEGRITY = """
WITH per_plant AS (
    SELECT run_id, plant_id, count(*) AS n, count(DISTINCT forecast_date) AS dates FROM forecast_history GROUP BY 1, 2)
SELECT run_id, max(created_at) AS created_at,
       CASE WHEN count(r.run_id) = 0 THEN 'orphan' WHEN count(n) = 0 THEN 'empty'
            WHEN min(dates) < 60 THEN 'short' ELSE 'complete' END AS status,
       coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_plants, count(*) FILTER (dates < 60) AS n_short_plants,
       coalesce(sum(n) - sum(dates), 0)::BIGINT AS n_repeats
FROM forecast_runs r FULL JOIN per_plant USING (run_id) GROUP BY 1
"""

SCORED_FORECASTS = f"""
SELECT run_id, h.plant_id, (forecast_date - first_date + 1)::INT AS step, h.oee AS prediction, d.oee AS actual
FROM ({_DEDUPLICATED_HISTORY}) h
JOIN (SELECT run_id, plant_id, min(forecast_date) AS first_date FROM forecast_history GROUP BY 1, 2)
     USING (run_id, plant_id)
JOIN ({DAILY_OEE}) d ON d.plant_id = h.plant_id AND d.day = forecast_date
WHERE isfinite(h.oee) AND d.oee IS NOT NULL
"""

ERRORS_BY_RUN = (
    f"SELECT run_id, plant_id, {ERROR_METRICS} FROM ({SCORED_FORECASTS}) GROUP BY 1, 2"
)

ERRORS_BY_STEP = f"""
SELECT step, count(*) AS n_rows, avg(prediction - actual) AS bias, avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) ** 2)) AS rmse
FROM ({SCORED_FORECASTS}) GROUP BY 1
"""

FORECAST_REVISIONS = f"""
SELECT plant_id, forecast_date, len(v) AS n_versions, first_run_id, v[1] AS first_oee, last_run_id, v[-1] AS last_oee,
       list_max([abs(v[i + 1] - v[i]) FOR i IN range(1, len(v))]) AS max_revision
FROM (SELECT plant_id, forecast_date, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
             list(oee ORDER BY run_id) AS v
      FROM ({_DEDUPLICATED_HISTORY}) WHERE isfinite(oee) GROUP BY 1, 2)
"""

FORECAST_AS_OF_REQUEST = f"""
WITH covering AS (SELECT DISTINCT plant_id, run_id, created_at FROM forecast_history JOIN forecast_runs USING (run_id)),
newest AS (
    SELECT request_id, q.plant_id, run_id, created_at, requested_at::DATE AS forecast_date
    FROM forecast_requests q LEFT JOIN covering c ON c.plant_id = q.plant_id AND created_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, run_id DESC) = 1)
SELECT request_id, plant_id, run_id, created_at, oee
FROM newest LEFT JOIN ({_DEDUPLICATED_HISTORY}) USING (run_id, plant_id, forecast_date)
"""

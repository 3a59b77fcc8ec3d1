"""DuckDB reference queries for the results in `models` that do not depend on a trained model."""

from spindlecast.queries.effectiveness_sql import DAILY_OEE
from spindlecast.queries.features_sql import CHRONOLOGICAL_SPLIT

ERROR_METRICS = """
count(*) AS n_rows, avg(abs(prediction - actual)) AS mae, avg((prediction - actual) ** 2) AS mse, sqrt(mse) AS rmse,
avg(abs(prediction - actual) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
CASE WHEN count(*) = 1 THEN NULL WHEN count(DISTINCT actual) = 1 THEN (mse = 0)::DOUBLE
     ELSE 1 - mse / var_pop(actual) END AS r2
"""

NAIVE_ERRORS = f"""
WITH guesses AS (
    SELECT plant_id, day, lag(oee, 1) OVER w AS lag_1, lag(oee, 7) OVER w AS lag_7,
           avg(oee) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7
    FROM ({DAILY_OEE}) WINDOW w AS (PARTITION BY plant_id ORDER BY day))
SELECT plant_id, predictor, {ERROR_METRICS}
FROM (SELECT * FROM guesses UNPIVOT (prediction FOR predictor IN (lag_1, lag_7, mean_7)))
JOIN (SELECT plant_id, day, oee AS actual FROM ({CHRONOLOGICAL_SPLIT}) WHERE NOT is_train) USING (plant_id, day)
GROUP BY 1, 2
"""

_OBSERVED_SERIES = f"""
SELECT plant_id, start_day, list(oee ORDER BY day) AS s
FROM ({DAILY_OEE})
JOIN (SELECT plant_id, max(day) AS start_day FROM ({CHRONOLOGICAL_SPLIT}) GROUP BY 1) USING (plant_id)
WHERE day <= start_day GROUP BY 1, 2
"""

SHIFT_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT plant_id, 0 AS step, start_day AS forecast_date, [s[-2], s[-8], s[-15], s[-31], s[-61]] AS v
    FROM ({_OBSERVED_SERIES})
    UNION ALL
    SELECT plant_id, step + 1, forecast_date + 1,
           v[2:] || [0.02 + 0.1 * v[1] + 0.1 * v[2] + 0.15 * v[3] + 0.25 * v[4] + 0.35 * v[5]]
    FROM steps WHERE step < 60)
SELECT plant_id, step, forecast_date, v[5] AS oee FROM steps WHERE step > 0
"""

CAUSAL_FORECAST = f"""
WITH RECURSIVE steps AS (
    SELECT plant_id, 0 AS step, start_day AS forecast_date, s FROM ({_OBSERVED_SERIES})
    UNION ALL
    SELECT plant_id, step + 1, forecast_date + 1,
           s || [0.04 + 0.3 * s[-1] + 0.25 * s[-7] + 0.05 * s[-60] + 0.35 * list_avg(s[-30:])
                 - 0.1 * list_stddev_samp(s[-14:]) - 0.04e0 * (isodow(forecast_date + 1) > 5)::INT
                 - 0.06e0 * (forecast_date + 1 IN (SELECT holiday_date FROM holidays))::INT]
    FROM steps WHERE step < 60)
SELECT plant_id, step, forecast_date, s[-1] AS oee FROM steps WHERE step > 0
"""

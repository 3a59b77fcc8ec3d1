"""DuckDB reference queries for `features`, run against views named after the input tables."""

from spindlecast.queries.effectiveness_sql import (
    DAILY_OEE,
    DAILY_SIGNAL_TOTALS,
    MACHINE_DAILY_OEE,
    SUMMED_SIGNALS,
)

_LAGS = (1, 7, 14, 30, 60)
_WINDOWS = (7, 14, 30, 60)
_CALENDAR = {
    "day_of_week": "isodow(day) - 1",
    "month": "month(day)",
    "quarter": "quarter(day)",
    "day_of_year": "dayofyear(day)",
    "week_of_year": "week(day)",
    "is_weekend": "isodow(day) > 5",
    "holiday": "day IN (SELECT holiday_date FROM holidays)",
}
_PASSES_SPARSITY_CHECK = (
    "greatest(count(*) FILTER (x IS NULL), count(*) FILTER (x = 0)) <= count(*) * 0.7e0"
)

_DAILY_VALUES = f"""
SELECT plant_id, day, oee, signal_name, list_position({list(SUMMED_SIGNALS)}, signal_name) AS signal_no, x
FROM (SELECT * FROM ({DAILY_SIGNAL_TOTALS}) UNPIVOT (x FOR signal_name IN ({", ".join(SUMMED_SIGNALS)})))
JOIN ({DAILY_OEE}) USING (plant_id, day)
"""

# Yeo-Johnson transform with exponent L, up to a shift and a positive scale factor. For non-negative data, dividing
# 1 + x by `base` avoids catastrophic cancellation in (1 + x)^L - 1; otherwise `base` is 1, giving the standard formula.
_YEO_JOHNSON_EXPR = """
CASE WHEN x >= 0 AND L = 0 THEN ln((1 + x) / base) WHEN x >= 0 THEN (pow((1 + x) / base, L) - 1) / L
     ELSE (if(L = 2, -ln(1 - x), -(pow(1 - x, 2 - L) - 1) / (2 - L)) - if(L = 0, ln(base), (pow(base, L) - 1) / L))
          / pow(base, L) END
"""


def _pearson_sql(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {a}) {non_null_filter} > 1 AND count(DISTINCT {b}) {non_null_filter} > 1 THEN corr({a}, {b}) END"


def _power_transform_ctes(scope: str = "0", seen: str = "true") -> str:
    """Build the `long`, `fitted`, `scored` and `chosen` CTEs, fitting per `scope` value on rows matching `seen`.

    The exponent is found by a coarse-to-fine grid search with an initial step size of 655.36.
    """
    grid_ctes = "".join(
        f"""
        grid_{level} AS (
            SELECT scope, signal_name, step, low, high, L, base, avg(t) AS centre, sqrt(var_pop(t)) AS spread,
                   -count(*) / 2 * (ln(nullif(var_pop(t), 0)) + 2 * L * ln(base))
                       + (L - 1) * sum(sign(x) * ln(1 + abs(x))) AS log_likelihood
            FROM (SELECT *, least(greatest({_YEO_JOHNSON_EXPR}, -1e140), 1e140) AS t
                  FROM (SELECT *, step / 100e0 AS L, if(low < 0, 1, 1 + if(step < 0, low, high)) AS base
                        FROM (SELECT scope, signal_name, low, high,
                                     step + unnest(range(-4, 5)) * {4 ** (9 - level)} AS step
                              FROM grid_{level - 1}))
                  JOIN seen USING (scope, signal_name))
            GROUP BY scope, signal_name, step, low, high, L, base HAVING max(abs(t)) < 1e140
            QUALIFY row_number() OVER (PARTITION BY scope, signal_name ORDER BY log_likelihood DESC, step) = 1),"""
        for level in range(1, 10)
    )
    return f"""
    long AS MATERIALIZED (SELECT *, {scope} AS scope FROM ({_DAILY_VALUES})),
    seen AS MATERIALIZED (SELECT * FROM long WHERE {seen}),
    kept AS (SELECT scope, signal_name, min(x) AS low, max(x) AS high FROM seen GROUP BY 1, 2 HAVING {_PASSES_SPARSITY_CHECK}),
    grid_0 AS (SELECT *, 0 AS step FROM kept WHERE low < high),{grid_ctes}
    fitted AS MATERIALIZED (
        SELECT scope, signal_name, L, base, centre, spread, log_likelihood FROM grid_9
        UNION ALL SELECT scope, signal_name, 1, 1, low, 1, NULL FROM kept WHERE low = high),
    scored AS MATERIALIZED (
        SELECT *, ({_YEO_JOHNSON_EXPR} - centre) / spread AS z FROM long JOIN fitted USING (scope, signal_name)),
    chosen AS (
        SELECT scope, signal_name, count(oee) AS n_pairs, {_pearson_sql("z", "oee")} AS r,
               coalesce(abs(r) > 0.2e0, false) AS selected
        FROM scored WHERE {seen} GROUP BY 1, 2)
    """


def _rolling_agg_sql(
    agg_func: str, column: str, partition_by: str, window_size: int, back: int = 0
) -> str:
    window_spec = f"OVER (PARTITION BY {partition_by} ORDER BY day ROWS BETWEEN {window_size - 1 + back} PRECEDING AND {back} PRECEDING)"
    return f"CASE WHEN count({column}) {window_spec} = {window_size} THEN {agg_func}({column}) {window_spec} END"


def _feature_matrix_sql(seen: str, back: int, is_train: str) -> str:
    partition_by = "plant_id, signal_no"
    feature_blocks = [f"[lag(z, {lag}) OVER w]" for lag in _LAGS] + [
        f"[{_rolling_agg_sql('avg', 'z', partition_by, window_size, back)}, {_rolling_agg_sql('stddev_samp', 'z', partition_by, window_size, back)}]"
        for window_size in _WINDOWS
    ]
    return f"""
    WITH {_power_transform_ctes(seen=seen)},
    daily AS ({DAILY_OEE}),
    expanded AS (
        SELECT plant_id, day, signal_no, z FROM scored JOIN chosen USING (signal_name) WHERE selected
        UNION ALL SELECT plant_id, day, 0, oee FROM daily),
    pieces AS (
        (SELECT plant_id, day, signal_no, 0 AS block, [lag(z, {back}) OVER w] AS piece
         FROM scored WINDOW w AS (PARTITION BY {partition_by} ORDER BY day))
        UNION ALL
        SELECT plant_id, day, signal_no, generate_subscripts(blocks, 1), unnest(blocks)
        FROM (SELECT *, [{", ".join(feature_blocks)}] AS blocks
              FROM expanded WINDOW w AS (PARTITION BY {partition_by} ORDER BY day))),
    vectors AS (SELECT plant_id, day, flatten(list(piece ORDER BY block, signal_no)) AS v FROM pieces GROUP BY 1, 2)
    SELECT plant_id, day, oee, {is_train} AS is_train,
           v || [{", ".join(f"({expr})::DOUBLE" for expr in _CALENDAR.values())}] AS features
    FROM vectors JOIN daily USING (plant_id, day) WHERE oee IS NOT NULL AND list_count(v) = len(v)
    """


SPARSITY_PROFILE = f"""
SELECT signal_name, count(day) AS n_rows, count(day) - count(x) AS n_null, count(*) FILTER (x = 0) AS n_zero,
       greatest(n_null, n_zero) <= n_rows * 0.7e0 OR signal_name = 'oee' AS kept
FROM (SELECT unnest({[*SUMMED_SIGNALS, "oee"]}) AS signal_name)
LEFT JOIN (SELECT signal_name, day, x FROM ({_DAILY_VALUES}) UNION ALL SELECT 'oee', day, oee FROM ({DAILY_OEE}))
USING (signal_name) GROUP BY 1
"""

POWER_TRANSFORM_PARAMETERS = f"""
WITH {_power_transform_ctes()}
SELECT signal_name, L AS lambda_value, log_likelihood,
       centre * pow(base, L) + if(L = 0, ln(base), (pow(base, L) - 1) / L) AS t_mean, spread * pow(base, L) AS t_std
FROM fitted
"""

POWER_TRANSFORMED_SIGNALS = f"WITH {_power_transform_ctes()} SELECT plant_id, day, signal_name, x AS hours, z FROM scored"

CORRELATION_MATRIX = f"""
WITH {_power_transform_ctes()},
variables AS (
    SELECT plant_id, day, signal_name, z FROM scored UNION ALL SELECT plant_id, day, 'oee', oee FROM ({DAILY_OEE}))
SELECT a.signal_name AS name_a, b.signal_name AS name_b, count(a.z + b.z) AS n_pairs, {_pearson_sql("a.z", "b.z")} AS r
FROM variables a JOIN variables b USING (plant_id, day) GROUP BY 1, 2
"""

SELECTED_SIGNALS = f"WITH {_power_transform_ctes()} SELECT signal_name, n_pairs, r, selected FROM chosen"

SELECTED_SIGNALS_PER_PLANT = f"""
WITH {_power_transform_ctes(scope="plant_id")}
SELECT scope AS plant_id, signal_name, L IS NOT NULL AS kept, L AS lambda_value, r, selected IS TRUE AS selected
FROM (SELECT DISTINCT scope, signal_name FROM long)
LEFT JOIN fitted USING (scope, signal_name) LEFT JOIN chosen USING (scope, signal_name)
"""

LAG_FEATURES = f"""
SELECT machine_id, day, oee, {", ".join(f"lag(oee, {lag}) OVER w AS oee_lag_{lag}" for lag in _LAGS)}
FROM ({MACHINE_DAILY_OEE}) WINDOW w AS (PARTITION BY machine_id ORDER BY day)
"""

_ROLLING_COLUMNS = ", ".join(
    f"{_rolling_agg_sql(agg_func, 'oee', 'machine_id', window_size)} AS oee_{name}_{window_size}"
    for window_size in _WINDOWS
    for name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
)
ROLLING_FEATURES = (
    f"SELECT machine_id, day, oee, {_ROLLING_COLUMNS} FROM ({MACHINE_DAILY_OEE})"
)

CALENDAR_FEATURES = f"""
SELECT plant_id, day, {", ".join(f'({expr})::INT AS "{name}"' for name, expr in _CALENDAR.items())} FROM ({DAILY_OEE})
"""

_IS_TRAIN_ROW = """row_number() OVER (PARTITION BY plant_id ORDER BY day) * 5
                   <= count(*) OVER (PARTITION BY plant_id) * 4"""
CHRONOLOGICAL_SPLIT = f"""
SELECT plant_id, day, oee, row_number() OVER (PARTITION BY plant_id ORDER BY day) AS row_no, {_IS_TRAIN_ROW} AS is_train
FROM (SELECT * FROM ({DAILY_OEE}) QUALIFY count(oee) OVER (PARTITION BY plant_id ORDER BY day ROWS 60 PRECEDING) = 61)
"""

_STANDARD_SCALE_TEMPLATE = """({0} - avg({0}) FILTER (is_train) OVER ())
             / if(count(DISTINCT {0}) FILTER (is_train) OVER () = 1, 1, stddev_pop({0}) FILTER (is_train) OVER ())
             AS {0}"""
SCALED_FEATURES = f"""
SELECT plant_id, day, is_train, {", ".join(map(_STANDARD_SCALE_TEMPLATE.format, SUMMED_SIGNALS))}
FROM ({CHRONOLOGICAL_SPLIT}) JOIN ({DAILY_SIGNAL_TOTALS}) USING (plant_id, day) QUALIFY bool_or(is_train) OVER ()
"""

SAME_DAY_FEATURES = _feature_matrix_sql(seen="true", back=0, is_train=_IS_TRAIN_ROW)

_IS_TRAIN_DAY = """day IN (SELECT d FROM (SELECT DISTINCT event_time::DATE AS d FROM signals_wide)
                            QUALIFY row_number() OVER (ORDER BY d) * 5 <= count(*) OVER () * 4)"""
CAUSAL_FEATURES = _feature_matrix_sql(
    seen=_IS_TRAIN_DAY, back=1, is_train=_IS_TRAIN_DAY
)

"""DuckDB reference queries for the regression jobs with at most three numeric factors."""

from coilyard.plans.coils_sql import (
    CLEAN_COILS,
    COILS,
    FIRST_STAND,
    IN_TRAINING_PERIOD,
    USABLE_COILS,
    bin_index_expr,
    explained,
    finite_or_null,
    linear_fit,
    pearson,
    union,
)

_R2 = "CASE WHEN min(pf1) < max(pf1) THEN 1 - avg(pow(prediction - pf1, 2)) / var_pop(pf1) END"
_ABS_PERCENT_ERROR = "100 * abs((prediction - pf1) / nullif(pf1, 0))"
_MAPE = f"coalesce(avg({_ABS_PERCENT_ERROR}) FILTER ({_ABS_PERCENT_ERROR} <= 100), 0)"

FIT_POWER_LAW = f"""
WITH points AS (
    SELECT mill, tonnage AS x, energy / tonnage AS y FROM {COILS}
    WHERE {IN_TRAINING_PERIOD} AND isfinite(tonnage) AND isfinite(energy) AND tonnage > 0 AND energy > 0),
laws AS (
    SELECT mill, exp(regr_intercept(ln(y), ln(x))) AS a, regr_slope(ln(y), ln(x)) AS b
    FROM points GROUP BY mill HAVING min(x) < max(x))
SELECT mill, count(*) AS n_rows, a, b,
       CASE WHEN min(y) < max(y) THEN 1 - avg(pow(a * pow(x, b) - y, 2)) / var_pop(y) END AS r2
FROM points LEFT JOIN laws USING (mill) GROUP BY mill, a, b"""

PREDICT_FROM_STORED_MODELS = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(COILS, "mill", join="LEFT JOIN")}
SELECT coil_id, mill, prediction, {finite_or_null("pf1")} - prediction AS residual FROM explained"""

_SPLIT_CTES = f"""{linear_fit(CLEAN_COILS, "0")}, {explained(USABLE_COILS, "0")},
splits AS (
    SELECT *, CASE WHEN {IN_TRAINING_PERIOD} THEN 'train' ELSE 'test' END AS split
    FROM explained WHERE ts >= TIMESTAMP '2024-01-01 09:45:00')"""

REGRESSION_METRICS = f"""
WITH {_SPLIT_CTES}
SELECT mill, split, count(*) AS n_rows, {_R2} AS r2, avg(pow(prediction - pf1, 2)) AS mse, sqrt(mse) AS rmse,
       avg(abs(prediction - pf1)) AS mae, stddev_samp(abs(prediction - pf1)) AS std_abs_error, {_MAPE} AS mape
FROM splits GROUP BY mill, split"""

MODEL_VS_MEASURE_DENSITY = f"""
WITH {_SPLIT_CTES}
SELECT *, count(*) AS n_rows
FROM (SELECT split, {bin_index_expr("pf1")} AS measured_bin, {bin_index_expr("prediction")} AS predicted_bin FROM splits)
GROUP BY ALL"""

_REPORT_METRICS = [
    ("model", "rows_after", "count(*)"),
    ("model", "r2", _R2),
    ("model", "mean_deviation", "avg(abs(prediction - pf1))"),
    ("model", "standard_deviation", "stddev_samp(abs(prediction - pf1))"),
    ("model", "mape", _MAPE),
    *((name, "corr", pearson(name, "pf1")) for name in ["pf1", *FIRST_STAND]),
    *(
        (name, "influence", f"min(slope_{name}) * (max({name}) - min({name})) / 2")
        for name in FIRST_STAND
    ),
    *(
        (name, metric, f"{aggregate}({name})")
        for name in ["pf1", *FIRST_STAND]
        for metric, aggregate in {
            "min": "min",
            "max": "max",
            "mean": "avg",
            "std": "stddev_samp",
        }.items()
    ),
]

MODEL_REPORT = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(CLEAN_COILS, "mill")}
{union("SELECT mill, '{}' AS subject, '{}' AS metric, ({})::DOUBLE AS value FROM explained GROUP BY mill", _REPORT_METRICS)}
UNION ALL SELECT mill, 'model', 'rows_before', count(*)
FROM {COILS} JOIN model ON mill = grp WHERE {IN_TRAINING_PERIOD} GROUP BY mill
UNION ALL SELECT grp, 'metal=' || metal, 'occurrences', occurrences FROM effects
UNION ALL SELECT grp, 'metal=' || metal, 'influence', effect FROM effects"""


def _predictions_subquery(training_sql: str) -> str:
    return f"""(WITH {linear_fit(training_sql, "mill")}, {explained(COILS, "mill", join="LEFT JOIN")}
    SELECT coil_id, mill, prediction FROM explained)"""


_COILS_SINCE_TRAINING_START = (
    f"(SELECT * FROM {USABLE_COILS} WHERE ts >= TIMESTAMP '2024-01-01 09:45:00')"
)

RETRAIN_MODEL_VERSIONS = f"""
SELECT coil_id, mill, earlier.prediction AS prediction_previous, later.prediction AS prediction_current,
       later.prediction - earlier.prediction AS change
FROM {_predictions_subquery(CLEAN_COILS)} earlier
JOIN {_predictions_subquery(_COILS_SINCE_TRAINING_START)} later USING (coil_id, mill)"""

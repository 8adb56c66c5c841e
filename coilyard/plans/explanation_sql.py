"""DuckDB reference queries for the linear model explanation jobs."""

from coilyard.plans.coils_sql import (
    CLEAN_COILS,
    COILS,
    FIRST_STAND,
    IN_TRAINING_PERIOD,
    USABLE_COILS,
    each,
    explained,
    finite_or_null,
    expand_time_buckets,
    linear_fit,
    valid_coil_predicate,
    union,
)

FACTORS = [*FIRST_STAND, "metal"]
_COMPONENTS = [
    ("baseline", "baseline"),
    *((factor, f"contrib_{factor}") for factor in FACTORS),
    ("remainder", "pf1 - prediction"),
]

EXPLAIN_POWER_BY_PERIOD = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(USABLE_COILS, "mill")},
buckets AS ({expand_time_buckets("explained", ["ShiftWork", "Day", "Month"])})
{union(
    "SELECT mill, freq, bucket_start, '{}' AS component, avg({}) AS value, count(*) AS n_coils "
    "FROM buckets GROUP BY ALL",
    _COMPONENTS,
)}"""

_METERED_COILS = f"(SELECT * FROM {COILS} WHERE isfinite(energy) AND isfinite(tonnage) AND tonnage >= 0)"
_SPECIFIC_ENERGY_COILS = (
    f"(SELECT *, energy / tonnage AS per_ton FROM {_METERED_COILS} "
    f"WHERE {IN_TRAINING_PERIOD} AND {valid_coil_predicate(['esort_7'])} AND tonnage > 0)"
)

EXPLAIN_SPECIFIC_ENERGY = f"""
WITH {linear_fit(_SPECIFIC_ENERGY_COILS, "0", "per_ton", ["larg", "esort_7"])}, {explained(_METERED_COILS, "0", ["larg", "esort_7"])},
shares AS (
    SELECT mill, freq, bucket_start, sum(energy) / nullif(sum(tonnage), 0) AS indicator,
           CASE WHEN sum(tonnage) > 0 THEN min(baseline) END AS baseline,
           {each(
               "sum(CASE WHEN in_domain THEN tonnage * contrib_{0} ELSE 0 END) "
               "/ nullif(sum(tonnage), 0) AS contrib_{0}",
               ["larg", "esort_7", "metal"],
           )},
           sum(CASE WHEN in_domain AND tonnage > 0 THEN 0 ELSE energy END) / nullif(sum(tonnage), 0) AS out_of_domain
    FROM ({expand_time_buckets("explained", ["Minute", "Hour", "ShiftWork", "Day", "Week", "Month"])})
    GROUP BY mill, freq, bucket_start)
SELECT *, indicator - baseline - contrib_larg - contrib_esort_7 - contrib_metal - out_of_domain AS remainder
FROM shares"""

COIL_CONTRIBUTIONS = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(COILS, "mill")}
SELECT coil_id, mill, CASE WHEN isfinite(pf1) THEN baseline END AS baseline, {each("contrib_{}", FACTORS)},
       {finite_or_null("pf1")} - prediction AS remainder
FROM explained"""

TERM_IMPORTANCE = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(CLEAN_COILS, "mill")},
means AS (
    {union("SELECT mill, '{0}' AS term, avg(abs(contrib_{0})) AS mean_abs FROM explained GROUP BY mill", FIRST_STAND)}
    UNION ALL
    SELECT mill, 'metal=' || known.metal,
           avg(abs(known.effect * ((explained.metal = known.metal)::INT - known.occurrences / n_rows)))
    FROM explained JOIN effects known USING (grp) GROUP BY ALL),
shares AS (SELECT *, coalesce(mean_abs / nullif(sum(mean_abs) OVER (PARTITION BY mill), 0), 0) AS share FROM means)
SELECT *, share > 0.005 AS kept,
       row_number() OVER (PARTITION BY mill ORDER BY round(share, 12) DESC, term)::INT AS term_rank
FROM shares"""

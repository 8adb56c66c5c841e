"""DuckDB reference queries for the profiling jobs."""

from coilyard.plans.coils_sql import (
    BUCKETS,
    CLEAN_COILS,
    CLEAN_TOTAL_POWER_COILS,
    COILS,
    FIRST_STAND,
    IN_TRAINING_PERIOD,
    POWERS,
    THICKNESSES,
    bin_index_expr,
    each,
    finite_or_null,
    in_bounds,
    expand_time_buckets,
    pearson,
    union,
)

_NUMERICS = ["larg", *THICKNESSES]
_BINNED_CTES = f"""
clean AS MATERIALIZED {CLEAN_TOTAL_POWER_COILS},
measured AS ({union(
    f"SELECT mill, ts, pftot, {bin_index_expr('pftot')} AS target_bin, "
    f"'{{0}}' AS name, {{0}} AS x, {bin_index_expr('{0}')} AS bin FROM clean",
    ["pftot", *_NUMERICS],
)})"""

NUMERIC_PROFILE = f"""
WITH {_BINNED_CTES}
SELECT mill, name AS column_name, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM measured GROUP BY ALL"""

LEVEL_PROFILE = f"""
SELECT mill, factor, level, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY mill, factor) AS percent,
       row_number() OVER (PARTITION BY mill, factor ORDER BY count(*) DESC, level)::INT AS level_rank
FROM ({union(f"SELECT mill, '{{0}}' AS factor, {{0}} AS level FROM {COILS} WHERE {IN_TRAINING_PERIOD}", ["metal", "crew"])})
WHERE level IS NOT NULL GROUP BY mill, factor, level"""

MEASURE_HISTOGRAMS = f"""
WITH {_BINNED_CTES},
bins AS (SELECT name, min(x) AS low, max(x) - min(x) AS span, unnest(range(20))::INT AS bin FROM measured GROUP BY name)
SELECT name AS column_name, bin, low + bin * span / 20 AS lower_edge, low + (bin + 1) * span / 20 AS upper_edge,
       count(x) AS n_rows
FROM bins LEFT JOIN measured USING (name, bin) GROUP BY ALL"""

TARGET_FACTOR_DENSITY = f"""
WITH {_BINNED_CTES}
SELECT name AS factor, bin AS factor_bin, target_bin, count(*) AS n_rows
FROM measured WHERE name != 'pftot' GROUP BY ALL"""

_VALIDITY_PREDICATES = {name: in_bounds(name) for name in _NUMERICS} | {
    name: f"isfinite({name})" for name in POWERS
}

CORRELATION_MATRIX = f"""
WITH period AS MATERIALIZED (SELECT * FROM {COILS} WHERE {IN_TRAINING_PERIOD}),
measured AS ({union(
    "SELECT mill, coil_id, {0} AS place, '{1}' AS name, CASE WHEN {2} THEN {1} END AS x FROM period",
    [(i, *item) for i, item in enumerate(_VALIDITY_PREDICATES.items())],
)}),
paired AS (
    SELECT mill, a.name AS column_a, b.name AS column_b, a.x + 0 * b.x AS u, b.x + 0 * a.x AS v
    FROM measured a JOIN measured b USING (mill, coil_id) WHERE a.place > b.place)
SELECT mill, column_a, column_b, count(u) AS n_pairs, {pearson("u", "v")} AS r FROM paired GROUP BY ALL"""

TARGET_CORRELATIONS = f"""
WITH {_BINNED_CTES},
levels AS ({union("SELECT mill, pftot, '{0}' AS name, {0} AS level FROM clean", ["metal", "crew"])}),
indicators AS (
    SELECT mill, name, known, pftot, coalesce(level = known, false)::INT AS x
    FROM levels JOIN (SELECT DISTINCT mill, name, level AS known FROM levels) USING (mill, name)
    UNION ALL SELECT mill, name, NULL, pftot, x FROM measured WHERE name != 'pftot')
SELECT mill, name AS factor, max(r) AS r
FROM (SELECT mill, name, known, {pearson("x", "pftot")} AS r FROM indicators GROUP BY ALL) GROUP BY ALL"""

MODEL_DOMAIN = f"""
WITH {_BINNED_CTES}
SELECT mill, name AS term, min(x) AS min_value, max(x) AS max_value, count(*) AS n_rows
FROM measured WHERE name != 'pftot' GROUP BY ALL
UNION ALL SELECT mill, 'metal=' || metal, NULL, NULL, count(*) FROM clean GROUP BY mill, metal"""

FREQUENCY_LADDER_TOTALS = f"""
SELECT mill, freq, bucket_start, count(*) AS n_coils,
       {each(f"coalesce(sum({finite_or_null('{0}')}), 0) AS {{0}}", ["tonnage", "energy"])}
FROM ({expand_time_buckets(COILS, list(BUCKETS))}) GROUP BY ALL"""

DOMAIN_SPLIT_SHIFTS = f"""
WITH domains AS (
    SELECT mill, {each("min({0}) AS low_{0}, max({0}) AS high_{0}", FIRST_STAND)}, list(DISTINCT metal) AS metals
    FROM {CLEAN_COILS} GROUP BY mill),
flagged AS (
    SELECT *, {BUCKETS["ShiftWork"]} AS shift_start,
           coalesce({each("{0} BETWEEN low_{0} AND high_{0}", FIRST_STAND, " AND ")} AND list_contains(metals, metal),
           false) AS inside
    FROM {COILS} LEFT JOIN domains USING (mill)),
grid AS (
    SELECT mill, unnest(generate_series(min(shift_start), max(shift_start), INTERVAL 8 HOUR)) AS shift_start
    FROM flagged GROUP BY mill)
SELECT mill, shift_start, count(coil_id) AS n_coils, {each(
    "coalesce(sum({0}) FILTER (isfinite({0}) AND inside), 0) AS {0}_in, "
    "coalesce(sum({0}) FILTER (isfinite({0}) AND NOT inside), 0) AS {0}_out",
    ["tonnage", "energy"],
)}
FROM grid LEFT JOIN flagged USING (mill, shift_start) GROUP BY ALL"""

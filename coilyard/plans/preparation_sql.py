"""DuckDB reference queries for the data preparation jobs."""

from coilyard.plans.coils_sql import (
    CLEAN_COILS,
    COILS,
    FIRST_STAND,
    USABLE_COILS,
    each,
    finite_or_null,
    union,
)

LATEST_COILS = f"""
SELECT mill, row_number() OVER (PARTITION BY mill ORDER BY ts DESC, coil_id DESC)::INT AS recency, coil_id, ts, metal,
       {each(finite_or_null("{0}") + " AS {0}", ["larg", "epentr_1", "esort_7"])}
FROM {COILS} QUALIFY recency BETWEEN 2 AND 50"""

_FACTOR_VALUES = (
    "SELECT coil_id, mill, '{0}' AS factor, " + finite_or_null("{0}") + " AS x FROM "
)

SCALE_PER_MILL = f"""
WITH scales AS (
    SELECT mill, factor, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high
    FROM ({union(_FACTOR_VALUES + CLEAN_COILS, FIRST_STAND)}) GROUP BY ALL)
SELECT coil_id, factor,
       CASE WHEN high = low THEN 0 * x ELSE (x - mean) / deviation END AS standardized,
       CASE WHEN high = low THEN 0 * x ELSE (x - low) / (high - low) END AS min_max
FROM ({union(_FACTOR_VALUES + COILS, FIRST_STAND)}) LEFT JOIN scales USING (mill, factor)"""

_TERM_VALUES = [(i, name, f"'{name}'", name) for i, name in enumerate(FIRST_STAND)] + [
    (i, name, f"'{name}=' || {name}", "1.0")
    for i, name in enumerate(["metal", "crew"], 3)
]
_TERM_ROW_TEMPLATE = (
    "SELECT coil_id, {} AS factor_no, '{}' AS factor, {} AS term, {}::DOUBLE AS x FROM "
)

DESIGN_MATRIX = f"""
WITH terms AS (
    SELECT term, (row_number() OVER (ORDER BY factor_no, term) - 1)::INT AS term_index,
           avg(x) AS mean, stddev_pop(x) AS deviation, min(x) < max(x) AS varies
    FROM ({union(_TERM_ROW_TEMPLATE + CLEAN_COILS, _TERM_VALUES)}) WHERE term IS NOT NULL GROUP BY factor_no, term)
SELECT coil_id, term_index, term, factor,
       CASE WHEN factor_no >= 3 THEN 1 WHEN varies THEN (x - mean) / deviation ELSE 0 END AS value
FROM ({union(_TERM_ROW_TEMPLATE + USABLE_COILS, _TERM_VALUES)}) JOIN terms USING (term)"""

POLYNOMIAL_FEATURES = f"""
WITH scales AS (SELECT {each("min({0}) AS low_{0}, nullif(max({0}) - min({0}), 0) AS span_{0}", FIRST_STAND)}
    FROM {CLEAN_COILS})
SELECT coil_id, {each("coalesce(({1} - low_{1}) / span_{1}, 0) AS {0}", zip("abc", FIRST_STAND))},
       a * a AS aa, a * b AS ab, a * c AS ac, b * b AS bb, b * c AS bc, c * c AS cc, metal
FROM {USABLE_COILS}, scales"""

SERIES_CATALOG = """
WITH attributed AS (
    SELECT spec_name, attribution.parent_scope AS scope, series[1].frequency AS native,
           coalesce(attribution.is_conso_spec, false) AS is_specific,
           string_split(attribution.prod_series, '.')[-1] AS production,
           ['Second', 'ProductUnit', 'Minute', 'Hour', 'ShiftWork', 'Day', 'Week', 'Month'] AS ladder,
           [series[1].tagname || '_VAL_MOY', 'Contrib_Autre'] || ['Contrib_' || it.tagname FOR it IN series[2:]] AS tags
    FROM model_specs WHERE attribution IS NOT NULL AND len(series) > 0),
derived AS (
    SELECT spec_name, scope, native AS frequency, unnest(tags) AS tag FROM attributed
    UNION ALL
    SELECT spec_name, scope, native,
           unnest(['Conso_Hors_Domaine', production || '_Domaine', production || '_Hors_Domaine'])
    FROM attributed WHERE is_specific
    UNION ALL
    SELECT spec_name, scope, coarser, unnest(tags || ['Contrib_Prod_Hors_Domaine'])
    FROM (SELECT *, unnest(ladder[list_position(ladder, native) + 1:]) AS coarser FROM attributed WHERE is_specific)),
listed AS (
    SELECT spec_name, 'source' AS origin, it.parent_scope AS scope, it.frequency, it.tagname AS tag, it.tag_role
    FROM (SELECT spec_name, unnest(series) AS it FROM model_specs)
    UNION ALL SELECT spec_name, 'derived', scope, frequency, tag, NULL FROM derived WHERE tag IS NOT NULL)
SELECT DISTINCT spec_name, origin, concat_ws('.', scope, tag, frequency, nullif(tag_role, 'Data')) AS series_name,
       frequency,
       string_split(scope, '.')[1] AS site, coalesce(string_split(scope, '.')[2], site) AS area
FROM listed"""

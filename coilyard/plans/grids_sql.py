"""DuckDB reference queries for the power grid jobs that do not use a solver."""

from coilyard.plans.coils_sql import each, finite_or_null

_PLANT_TYPES = ["NUCLEAR", "COAL", "GAS", "HYDRO", "OIL", "BIOMASS"]

_PLANT_HOUR_CTES = f"""
listed AS (SELECT *, unnest(plants) AS it, generate_subscripts(plants, 1) AS plant_no FROM grid_days),
prices AS (SELECT day_id, unnest(tariffs, recursive := true) FROM grid_days),
plant_days AS (
    SELECT listed.day_id, grid, loads, plant_no, it.plant, it.plant_type, it.health_costs, it.metered,
           {each(finite_or_null("prices.{0}") + " AS {0}", ["fuel_cost", "operating_cost", "startup_cost"])},
           {finite_or_null("it.capacity")} AS capacity, it.plant_type IS NOT DISTINCT FROM 'NUCLEAR' AS nuclear,
           capacity * CASE WHEN nuclear THEN 0.8 ELSE 0.01 END AS min_mw,
           capacity * CASE WHEN nuclear THEN 0.2 WHEN it.plant_type IN ('BIOMASS', 'GAS', 'HYDRO', 'OIL') THEN 1
                           ELSE 0.25 END AS ramp_mw
    FROM listed LEFT JOIN prices
      ON prices.day_id = listed.day_id AND cost_year = year(plan_date) AND prices.fuel_type = it.fuel_type),
hours AS (
    SELECT *, loads[hour_no] AS load_mw, coalesce({finite_or_null("health_costs[hour_no]")}, 0) AS health_cost,
           {finite_or_null("metered[hour_no]")} AS reading,
           lag({finite_or_null("metered[hour_no]")}) OVER (PARTITION BY day_id, plant ORDER BY hour_no) AS previous
    FROM (SELECT *, generate_subscripts(loads, 1)::INT AS hour_no FROM plant_days))"""

LOAD_DAY_PROFILE = f"""
SELECT day_id, grid, hour_no, {finite_or_null("loads[hour_no]")} AS load_mw
FROM (SELECT *, generate_subscripts(loads, 1)::INT AS hour_no FROM grid_days WHERE plan_date = DATE '2011-07-01')"""

PLANT_HOUR_PARAMETERS = f"""
WITH {_PLANT_HOUR_CTES}
SELECT day_id, plant, hour_no, fuel_cost, health_cost, operating_cost, startup_cost, startup_cost AS shutdown_cost,
       min_mw, ramp_mw
FROM hours"""

MERIT_ORDER_DISPATCH = f"""
WITH {_PLANT_HOUR_CTES},
offers AS (
    SELECT *, fuel_cost + health_cost AS unit_cost, nuclear::INT * min_mw AS base FROM hours
    QUALIFY bool_and(coalesce(isfinite(load_mw) AND load_mw >= 0 AND capacity >= 0 AND fuel_cost >= 0, false))
            OVER (PARTITION BY day_id)),
filled AS (
    SELECT *, base + least(capacity - base, greatest(0, load_mw - sum(base) OVER (PARTITION BY day_id, hour_no)
           - sum(capacity - base) OVER (PARTITION BY day_id, hour_no ORDER BY unit_cost,
           plant_no) + capacity - base)) AS output_mw
    FROM offers)
SELECT day_id, plant, hour_no, unit_cost, output_mw,
       load_mw - sum(output_mw) OVER (PARTITION BY day_id, hour_no) AS shortfall_mw
FROM filled"""

SCHEDULE_EVENTS = f"""
WITH {_PLANT_HOUR_CTES}
SELECT day_id, plant, hour_no, reading > 0 AS is_on,
       CASE WHEN hour_no = 1 THEN false WHEN reading + previous IS NOT NULL THEN reading > 0
           AND previous <= 0 END AS started,
       CASE WHEN hour_no = 1 THEN false WHEN reading + previous IS NOT NULL THEN reading <= 0
           AND previous > 0 END AS stopped,
       CASE WHEN reading + capacity IS NOT NULL
            THEN reading > capacity + 1e-6
                OR (reading < min_mw - 1e-6 AND (reading > 0 OR nuclear)) END AS load_violation,
       CASE WHEN hour_no = 1 THEN false ELSE abs(reading - previous) > ramp_mw + 1e-6 END AS ramp_violation
FROM hours"""

SCHEDULE_COST_BREAKDOWN = f"""
WITH {_PLANT_HOUR_CTES},
counted AS (
    SELECT grid, plant, fuel_cost, operating_cost, startup_cost, reading, previous, health_cost
    FROM plant_days LEFT JOIN (SELECT day_id, plant, reading, previous, health_cost FROM hours) USING (day_id, plant)
    WHERE fuel_cost + operating_cost + startup_cost IS NOT NULL)
SELECT ['plant', 'grid', '', 'all'][grouping(grid, plant) + 1] AS scope, coalesce(grid, '') AS grid,
       coalesce(plant, '') AS plant,
       coalesce(sum(reading * fuel_cost) FILTER (reading > 0), 0) AS fuel,
       coalesce(sum(reading * health_cost) FILTER (reading > 0), 0) AS health,
       coalesce(sum(operating_cost) FILTER (reading > 0), 0) AS operating,
       coalesce(sum(startup_cost) FILTER (reading > 0 AND previous <= 0), 0) AS startup,
       coalesce(sum(startup_cost) FILTER (reading <= 0 AND previous > 0), 0) AS shutdown,
       fuel + health + operating + startup + shutdown AS total
FROM counted GROUP BY ROLLUP (counted.grid, counted.plant)"""

_READING_SUM_TEMPLATE = "coalesce(sum(reading::DECIMAL(28, 12)) FILTER ({}), 0)"
_GIGAWATTS_TEMPLATE = (
    f"round_even({_READING_SUM_TEMPLATE}::DOUBLE / 10, 0) / 100 AS {{}}"
)

GENERATION_MIX_MATRIX = f"""
WITH {_PLANT_HOUR_CTES}
SELECT day_id, hour_no, {each(_GIGAWATTS_TEMPLATE, [(f"plant_type = '{name}'", name.lower()) for name in _PLANT_TYPES])},
       {_GIGAWATTS_TEMPLATE.format(f"coalesce(plant_type, '') NOT IN {tuple(_PLANT_TYPES)}", "other")}
FROM (SELECT day_id, generate_subscripts(loads, 1)::INT AS hour_no FROM grid_days)
LEFT JOIN hours USING (day_id, hour_no)
GROUP BY day_id, hour_no"""

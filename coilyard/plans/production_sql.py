"""DuckDB reference queries for the workshop jobs that have a unique solution."""

from coilyard.plans.coils_sql import finite_or_null
from coilyard.plans.networks_sql import all_finite_non_negative

PRODUCTION_LOT_SIZING = f"""
WITH steps AS (
    SELECT workshop_id, holding_cost, generate_subscripts(periods, 1)::INT AS period_no,
           unnest(periods, recursive := true)
    FROM workshops WHERE {all_finite_non_negative("[holding_cost] || flatten([[it.demand, it.unit_cost] FOR it IN periods])")}),
sources AS (
    SELECT workshop_id, made.period_no, needed.demand AS served
    FROM steps needed JOIN steps made USING (workshop_id) WHERE made.period_no <= needed.period_no
    QUALIFY row_number() OVER (
        PARTITION BY workshop_id, needed.period_no
        ORDER BY round(made.unit_cost + made.holding_cost * (needed.period_no - made.period_no), 9),
        made.period_no DESC) = 1),
lots AS (
    SELECT steps.*, coalesce(sum(served), 0)::BIGINT AS produced
    FROM steps LEFT JOIN sources USING (workshop_id, period_no) GROUP BY ALL),
stocked AS (SELECT *, sum(produced - demand) OVER (PARTITION BY workshop_id ORDER BY period_no)::BIGINT AS stock
    FROM lots)
SELECT workshop_id, period_no, demand, produced, stock, produced * unit_cost + stock * holding_cost AS period_cost,
       sum(period_cost) OVER (PARTITION BY workshop_id) AS total_cost
FROM stocked"""

LINEAR_PLAN_AUDIT = f"""
WITH quantities AS (
    SELECT *, coalesce({finite_or_null("planned")}, 0) AS quantity
    FROM (SELECT workshop_id, unnest(products, recursive := true) FROM workshops)),
limits AS (SELECT workshop_id, unnest(rules, max_depth := 2) FROM workshops),
activities AS (
    SELECT workshop_id, rule_name, sum(coef * coalesce(quantity, 0)) AS used,
           count({finite_or_null("coef")}) < count(*) AS unknown_use
    FROM (SELECT workshop_id, rule_name, unnest(terms, recursive := true) FROM limits)
    LEFT JOIN quantities USING (workshop_id, product) GROUP BY ALL),
margins AS (SELECT workshop_id, sum({finite_or_null("margin")} * quantity) AS earned FROM quantities GROUP BY ALL)
SELECT workshop_id, rule_name, CASE WHEN unknown_use IS NOT TRUE THEN coalesce(used, 0) END AS activity,
       CASE WHEN isfinite(rhs) THEN
           CASE sense WHEN '<=' THEN rhs - activity WHEN '>=' THEN activity - rhs WHEN '=' THEN -abs(activity - rhs) END
       END AS slack,
       slack < -1e-6 AS violated, coalesce(earned, 0) AS objective
FROM limits LEFT JOIN activities USING (workshop_id, rule_name) LEFT JOIN margins USING (workshop_id)"""

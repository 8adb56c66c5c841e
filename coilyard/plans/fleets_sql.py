"""DuckDB reference queries for the jobs that audit the managers' weekly rental plans."""

from coilyard.plans.coils_sql import each, finite_or_null
from coilyard.plans.networks_sql import all_finite_non_negative


def _fleet_ctes(predicate: str) -> str:
    return f"""
fleets AS (SELECT * FROM rental_fleets WHERE {predicate}),
sites AS (SELECT fleet_id, unnest(depots, max_depth := 2) FROM fleets),
ways AS (SELECT fleet_id, unnest(links, max_depth := 2) FROM fleets),
stays AS (SELECT fleet_id, unnest(durations, max_depth := 2) FROM fleets)"""


def _valid_fleet_predicate(
    depot_array_fields: list[str], extra_values: str = "[]"
) -> str:
    weekly_arrays = f"""flatten([[{each("it.{}", depot_array_fields)}] FOR it IN depots]
        || [[it.moved_ok, it.moved_damaged] FOR it IN links IF it.src != it.dst])"""
    shares = "[it.return_share FOR it IN links] || [it.rent_share FOR it IN durations]"
    return f"""len([1 FOR week IN {weekly_arrays} IF len(week) IS DISTINCT FROM 6]) = 0
    AND {all_finite_non_negative(f"flatten({weekly_arrays}) || {shares} || {extra_values}")}
    AND list_sort([[it.src, it.dst] FOR it IN links])
        = list_sort(flatten([[[a.depot, b.depot] FOR b IN depots] FOR a IN depots]))"""


RENTAL_LANE_MARGINS = f"""
WITH {_fleet_ctes("true")},
lanes AS (
    SELECT fleet_id, a.depot AS src, b.depot AS dst, a.demand, unnest(range(6))::INT AS weekday
    FROM sites a JOIN sites b USING (fleet_id) WHERE a.depot != b.depot)
SELECT fleet_id, src, dst, weekday, rent_days,
       {each(finite_or_null("{0}"), ["demand[weekday + 1]", "return_share", "rent_share"], " * ")} AS expected_demand,
       {finite_or_null("price_other")} - {finite_or_null("marginal_cost")} + 10 AS unit_margin,
       expected_demand * unit_margin AS expected_margin
FROM lanes JOIN stays USING (fleet_id) LEFT JOIN ways USING (fleet_id, src, dst)"""

_COSTS_AND_PRICES = """[it.transfer_cost FOR it IN links IF it.src != it.dst]
    || flatten([[it.marginal_cost, it.price_same, it.price_other] FOR it IN durations])"""

RENTAL_PLAN_ECONOMICS = f"""
WITH {_fleet_ctes(_valid_fleet_predicate(["rented", "stock_ok", "stock_damaged"], _COSTS_AND_PRICES))},
entries AS (
    SELECT fleet_id, 0::DOUBLE AS held, 0::DOUBLE AS earned, 0::DOUBLE AS paid FROM fleets
    UNION ALL SELECT fleet_id, stock_ok[3] + stock_damaged[3], 0, 0 FROM sites
    UNION ALL SELECT fleet_id, rent_share * (rented[1] * (rent_days = 3)::INT + rented[2] * (rent_days >= 2)::INT), 0, 0
              FROM sites JOIN stays USING (fleet_id)
    UNION ALL SELECT fleet_id, 0, list_sum(rented) * return_share * rent_share
                     * (CASE WHEN src = dst THEN price_same ELSE price_other END - marginal_cost + 10), 0
              FROM sites JOIN ways USING (fleet_id) JOIN stays USING (fleet_id) WHERE src = depot
    UNION ALL SELECT fleet_id, 0, 0, transfer_cost * list_sum(moved_ok || moved_damaged) FROM ways WHERE src != dst)
SELECT fleet_id, sum(held) AS cars, sum(earned) AS rental_margin, sum(paid) AS transfers, 15 * cars AS ownership,
       rental_margin - transfers - ownership AS profit
FROM entries GROUP BY fleet_id"""

RENTAL_RETURNS_BALANCE = f"""
WITH {_fleet_ctes(_valid_fleet_predicate(["rented", "repaired", "stock_ok", "stock_damaged"]))},
mornings AS (SELECT *, unnest(range(1, 7)) AS t FROM sites),
arriving AS (
    SELECT fleet_id, dst AS depot, (t - 1 + rent_days) % 6 + 1 AS t,
           sum(rented[mornings.t] * return_share * rent_share) AS back
    FROM mornings JOIN ways USING (fleet_id) JOIN stays USING (fleet_id) WHERE src = mornings.depot GROUP BY 1, 2, 3),
moves AS (
    SELECT fleet_id, depot, t, {each(
        "sum(moved_{0}[t]) FILTER (src = depot) AS out_{0}, sum(moved_{0}[t]) FILTER (dst = depot) AS in_{0}",
        ["ok", "damaged"],
    )}
    FROM mornings JOIN ways USING (fleet_id) WHERE src != dst GROUP BY ALL),
days AS (
    SELECT *, 0.9 * coalesce(back, 0) AS returns_ok, 0.1 * coalesce(back, 0) AS returns_damaged,
           stock_ok[t] - rented[t] - coalesce(out_ok, 0) AS left_ok,
           stock_damaged[t] - repaired[t] - coalesce(out_damaged, 0) AS left_damaged
    FROM mornings LEFT JOIN arriving USING (fleet_id, depot, t) LEFT JOIN moves USING (fleet_id, depot, t))
SELECT fleet_id, depot, (d.t - 1)::INT AS weekday, d.returns_ok, d.returns_damaged, d.left_ok, d.left_damaged,
       d.stock_ok[d.t] - d.returns_ok - eve.left_ok - eve.repaired[eve.t] - coalesce(eve.in_ok, 0) AS gap_ok,
       d.stock_damaged[d.t] - d.returns_damaged - eve.left_damaged - coalesce(eve.in_damaged, 0) AS gap_damaged
FROM days d JOIN days eve USING (fleet_id, depot) WHERE d.t = eve.t % 6 + 1"""

"""DuckDB reference queries for the supply network jobs that do not use a solver."""

from coilyard.plans.coils_sql import each, finite_or_null, union

_NODE_LISTS = [
    ("factory", "factories", "supply"),
    ("depot", "depots", "throughput"),
    ("customer", "customers", "demand"),
]
_DEPOT_NUMERIC_FIELDS = ["throughput", "open_cost", "extra_throughput", "extra_cost"]


def all_finite_non_negative(list_expr: str) -> str:
    return f"len([1 FOR x IN {list_expr} IF NOT coalesce(isfinite(x) AND x >= 0, false)]) = 0"


FLOW_BALANCE_AUDIT = f"""
WITH shipments AS (
    SELECT * FROM (SELECT network_id, unnest(lanes, recursive := true) FROM supply_networks)
    WHERE isfinite(shipped) AND shipped > 1e-6),
defined AS ({union(
    f"SELECT network_id, '{{0}}' AS kind, it.node, {finite_or_null('it.{2}')} AS bound "
    "FROM (SELECT network_id, unnest({1}) AS it FROM supply_networks)",
    _NODE_LISTS,
)}),
nodes AS (
    SELECT * FROM defined
    UNION SELECT network_id, 'unknown', node, NULL
    FROM (SELECT network_id, unnest([src, dst]) AS node FROM shipments) ANTI JOIN defined USING (network_id, node)),
flows AS (
    SELECT *, (SELECT coalesce(sum(shipped), 0)
    FROM shipments s WHERE s.network_id = n.network_id AND dst = node) AS inflow,
              (SELECT coalesce(sum(shipped), 0)
                  FROM shipments s WHERE s.network_id = n.network_id AND src = node) AS outflow
    FROM nodes n)
SELECT network_id, kind, node, inflow, outflow, bound - CASE kind WHEN 'factory' THEN outflow ELSE inflow END AS slack,
       coalesce(CASE kind WHEN 'factory' THEN slack >= -1e-6 WHEN 'customer' THEN abs(slack) <= 1e-6
                          ELSE slack >= -1e-6 AND abs(inflow - outflow) <= 1e-6 END, false) AS is_ok
FROM flows"""

DEPOT_OPTION_SETS = f"""
WITH RECURSIVE choices AS (
    SELECT network_id, depots, '' AS choice, 0 AS n_open, 0::DOUBLE AS throughput, 0::DOUBLE AS fixed_cost
    FROM supply_networks
    WHERE len(depots) > 0 AND {all_finite_non_negative(f"flatten([[{each('it.{}', _DEPOT_NUMERIC_FIELDS)}] FOR it IN depots])")}
    UNION ALL
    SELECT network_id, depots[2:], choice || letter, n_open + (letter != 'C')::INT,
           throughput + (letter != 'C')::INT * depots[1].throughput + (letter = 'E')::INT * depots[1].extra_throughput,
           fixed_cost + ((letter != 'C')::INT - coalesce(depots[1].open_now, false)::INT) * depots[1].open_cost
                      + (letter = 'E')::INT * depots[1].extra_cost
    FROM (SELECT *, unnest(['C', 'O', 'E']) AS letter FROM choices WHERE len(depots) > 0)
    WHERE CASE letter WHEN 'C' THEN depots[1].must_open IS NOT TRUE
                      ELSE n_open < 4 AND (letter = 'O' OR depots[1].extra_throughput > 0) END)
SELECT * EXCLUDE (depots) FROM choices WHERE len(depots) = 0"""

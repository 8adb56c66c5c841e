"""Tests for the optimization plans against problems with known optimal solutions.

The distribution and mining cases are from H. P. Williams, Model Building in Mathematical Programming.
"""

from pytest import approx
from coilyard.plans import networks, production
from tests.support import collect_sorted_tuples, write_tables

# Monthly supply of each factory and demand of each customer in tons, and the cost per ton of each lane.
SUPPLY = {"Liverpool": 150_000, "Brighton": 200_000}
DEMAND = {
    "C1": 50_000,
    "C2": 10_000,
    "C3": 40_000,
    "C4": 35_000,
    "C5": 60_000,
    "C6": 20_000,
}
LANE_COSTS = """
    to           Liverpool  Brighton  Newcastle  Birmingham  London  Exeter  Bristol  Northampton
    Newcastle    0.5        -         -          -           -       -       -        -
    Birmingham   0.5        0.3       -          -           -       -       -        -
    London       1.0        0.5       -          -           -       -       -        -
    Exeter       0.2        0.2       -          -           -       -       -        -
    Bristol      0.6        0.4       -          -           -       -       -        -
    Northampton  0.4        0.3       -          -           -       -       -        -
    C1           1.0        2.0       -          1.0         -       -       1.2      -
    C2           -          -         1.5        0.5         1.5     -       0.6      0.4
    C3           1.5        -         0.5        0.5         2.0     0.2     0.5      -
    C4           2.0        -         -          1.0         -       1.5     -        0.5
    C5           -          -         1.5        0.5         0.5     0.5     0.3      0.6
    C6           1.0        -         1.0        -           1.5     1.5     0.8      0.9
"""

# The four existing depots, followed by the two candidate sites.
DEPOT_FIELDS = (
    "node",
    "throughput",
    "open_cost",
    "must_open",
    "open_now",
    "extra_throughput",
    "extra_cost",
)
DEPOTS = [
    ("Newcastle", 70_000, 10_000, False, True, 0, 0),
    ("Birmingham", 50_000, 0, True, True, 20_000, 3_000),
    ("London", 100_000, 0, True, True, 0, 0),
    ("Exeter", 40_000, 5_000, False, True, 0, 0),
    ("Bristol", 30_000, 12_000, False, False, 0, 0),
    ("Northampton", 25_000, 4_000, False, False, 0, 0),
]

# Linear power model for a coil rolled from 34 to 2.5 mm. STAND_LIMITS holds each stand's entry and exit thickness
# coefficients and the upper bound on the sum of those two terms. TOTAL_CONSTANT and TOTAL_SLOPES are the intercept
# and coefficients of total power as a function of the six intermediate thicknesses.
STAND_LIMITS = [
    (0.0, -0.295277905864285, -1.409753378329324),
    (0.5358258835652198, -0.8574295492821795, 5.447931721393919),
    (1.111705999003748, -1.714048652798057, 5.274982729606171),
    (1.580107270534108, -2.423124981470143, 3.610368815896264),
    (2.350600921558399, -3.287116689912771, 6.095392940601074),
    (2.977036122523272, -4.124942517226981, 3.68159536591245),
    (3.18983134564704, 0.0, 11.74407100570578),
]
TOTAL_CONSTANT = 40.555410799
TOTAL_SLOPES = [
    0.240547978,
    0.254276450,
    -0.133941382,
    -0.072524060,
    -0.310080567,
    -0.935111172,
]


def make_network(depots: list[tuple]) -> dict:
    (_, *sources), *rows = map(str.split, LANE_COSTS.strip().splitlines())
    costs = {
        (src, dst): cost
        for dst, *row_costs in rows
        for src, cost in zip(sources, row_costs)
        if cost != "-"
    }
    return {
        "network_id": 1,
        "factories": [{"node": node, "supply": tons} for node, tons in SUPPLY.items()],
        "depots": [dict(zip(DEPOT_FIELDS, depot)) for depot in depots],
        "customers": [{"node": node, "demand": tons} for node, tons in DEMAND.items()],
        "lanes": [
            {"src": src, "dst": dst, "unit_cost": float(cost)}
            for (src, dst), cost in costs.items()
        ],
    }


def test_distribution(spark, tmp_path):
    flows_df = networks.supply_network_flows(
        spark, write_tables(tmp_path, supply_networks=[make_network(DEPOTS[:4])])
    )
    assert flows_df.count() == 29 and flows_df.first().total_cost == approx(198_500)


def test_depot_location(spark, tmp_path):
    depots_df = networks.depot_selection(
        spark, write_tables(tmp_path, supply_networks=[make_network(DEPOTS)])
    )
    expected = [
        ("Birmingham", True),
        ("Exeter", False),
        ("London", False),
        ("Northampton", False),
    ]
    assert (
        depots_df.first().total_cost == approx(174_000)
        and collect_sorted_tuples(
            depots_df.filter("is_open").select("depot", "expanded")
        )
        == expected
    )


def test_mining(spark, tmp_path):
    mines = [
        (1, 5e6, 2e6, 1.0),
        (2, 4e6, 2.5e6, 0.7),
        (3, 4e6, 1.3e6, 1.5),
        (4, 5e6, 3e6, 0.5),
    ]
    case = {"mine_case_id": 1, "mines": mines, "targets": [0.9, 0.8, 1.2, 0.6, 1.0]}
    plan_df = production.mine_plan(
        spark, write_tables(tmp_path, mine_cases=[case]), tmp_path / "out"
    )
    sales_df = spark.read.parquet(str(tmp_path / "out" / "sales_plan"))
    assert plan_df.first().profit == approx(146.862e6) and [
        row[-1] for row in collect_sorted_tuples(sales_df)
    ] == [5.75, 6.0, 3.25, 5.62, 5.47]


def test_workshop(spark, tmp_path):
    workshop = {
        "workshop_id": 1,
        "holding_cost": 1.0,
        "periods": [(100, 9.0), (150, 12.0), (200, 10.0), (170, 13.0)],
        "products": [("a", 9.0, None), ("b", 18.0, None)],
        "rules": [
            ("material", "<=", 50.0, [("a", 7.0), ("b", 4.0)]),
            ("hours", "<=", 10.0, [("a", 1 / 1.1), ("b", 1 / 0.7)]),
        ],
    }
    data_dir = write_tables(tmp_path, workshops=[workshop])
    lots_df = production.production_lot_sizing(spark, data_dir).select(
        "period_no", "produced", "total_cost"
    )
    assert collect_sorted_tuples(lots_df) == [
        (1, 250, 6270),
        (2, 0, 6270),
        (3, 370, 6270),
        (4, 0, 6270),
    ]
    assert production.product_mix(spark, data_dir).first().total_margin == approx(126)

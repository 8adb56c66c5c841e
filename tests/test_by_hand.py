"""Test jobs against hand-computed results for a small synthetic plant.

The 16 training coils form a two-level full factorial design over width, entry thickness, exit thickness and grade.
Power and energy are exactly linear in these factors, so every fit is known in advance.
"""

import json
import math
from datetime import date, datetime
from itertools import product

import pytest
from pytest import approx

from coilyard.__main__ import jobs
from tests.support import collect_sorted_tuples, write_tables

TRAINED = datetime(2024, 3, 4, 6)
LATER = datetime(2025, 1, 6, 4, 59, 59)
NIGHT_SHIFT = datetime(2025, 1, 5, 21)
DAY = datetime(2025, 1, 5, 5)
WEEK = datetime(2024, 12, 30, 5)


def make_coil(
    coil_id: int,
    width: float,
    entry_thickness: float,
    exit_thickness: float,
    grade: int,
) -> dict:
    return {
        **{
            "coil_id": coil_id,
            "mill": "m",
            "ts": TRAINED,
            "logged_at": TRAINED,
            "crew": "X",
        },
        **{
            "larg": 1000 + 100 * width,
            "epentr_1": 30 + entry_thickness,
            "esort_1": 18 + 2 * exit_thickness,
            "esort_2": 12,
        },
        **{
            "esort_3": 8,
            "esort_4": 6,
            "esort_5": 4.5,
            "esort_6": 3.5,
            "esort_7": 3 + exit_thickness / 8,
        },
        "metal": "A" if grade > 0 else "B",
        "pf1": 8 + 2 * width + entry_thickness / 2 - exit_thickness + grade / 4,
        "pftot": 40 + 3 * width + 4 * grade,
        "tonnage": 10,
        "energy": 10 * (50 + 4 * width + 2 * exit_thickness + grade),
    }


def make_road_segment(segment_id: int, *coordinates: list) -> dict:
    geojson = json.dumps({"type": "LineString", "coordinates": coordinates})
    return {"segment_id": segment_id, "area_id": 1, "geojson": geojson, "longueur": 5}


TRAINING_COILS = [
    make_coil(coil_id, *signs)
    for coil_id, signs in enumerate(product((-1, 1), repeat=4))
]
IN_DOMAIN_COIL = make_coil(100, 0.5, 0, 0, 1) | {
    "ts": LATER,
    "logged_at": LATER,
    "pf1": 10,
    "tonnage": 30,
    "energy": 1800,
}
OUT_OF_DOMAIN_COIL = make_coil(101, 2, 0, 0, 0) | {
    "ts": LATER,
    "logged_at": LATER,
    "metal": "new",
    "energy": 600,
}
EXPORTED_COLUMNS = ["larg", "epentr_1", "esort_1", "metal", "pf1"]
CSV_LINES = [
    ";".join(["04/03/2024 06:00:00", *(str(row[name]) for name in EXPORTED_COLUMNS)])
    for row in TRAINING_COILS
]
FIRST_MATCH = {
    "geometry": {"coordinates": [2.5, 48]},
    "properties": {"label": "Église", "postcode": "01234"},
}

TABLES = {
    "coils": [*TRAINING_COILS, IN_DOMAIN_COIL, OUT_OF_DOMAIN_COIL, OUT_OF_DOMAIN_COIL],
    "coil_exports": [
        {
            **{"file_id": 1, "mill": "m", "exported_at": LATER},
            "csv_text": "\n".join(
                [";".join(["Date", *EXPORTED_COLUMNS]), *CSV_LINES]
            ).replace(".", ","),
        }
    ],
    "road_segments": [
        make_road_segment(1, [4, 0], [2, 9], [0, 0]),
        make_road_segment(2, [0, 0], [4, 0]),
        make_road_segment(3, [4, 0], [5, 5], [4, 0]),
    ],
    "delivery_points": [
        {
            "point_id": 1,
            "route_id": 1,
            "area_id": 1,
            "x": 2,
            "y": 9,
            "stop_type": "depart",
        },
        {"point_id": 2, "route_id": 1, "area_id": 1, "x": -7, "y": 0, "stop_type": "c1"}
        | {
            "geocoder_reply": json.dumps(
                {"features": [FIRST_MATCH, {"properties": {"city": "Later"}}]}
            )
        },
    ],
    "grid_days": [
        {
            **{
                "day_id": 1,
                "grid": "g",
                "plan_date": date(2011, 7, 1),
                "loads": [700, 1100, 2500],
            },
            "plants": [
                {
                    "plant": "atom",
                    "plant_type": "NUCLEAR",
                    "fuel_type": "u",
                    "capacity": 1000,
                    "metered": [1000, 700],
                },
                {
                    "plant": "gas",
                    "plant_type": "GAS",
                    "fuel_type": "g",
                    "capacity": 1200,
                    "metered": [0, 1225, 0],
                }
                | {"health_costs": [None, 9]},
            ],
            "tariffs": [
                {
                    "cost_year": 2011,
                    "fuel_type": fuel,
                    "fuel_cost": cost,
                    "operating_cost": 1,
                    "startup_cost": 1,
                }
                for fuel, cost in (("u", 10), ("g", 5))
            ],
        }
    ],
    "supply_networks": [
        {
            **{
                "network_id": 1,
                "factories": [{"node": "f", "supply": 9}],
                "customers": [{"node": "c", "demand": 4}],
            },
            "depots": [
                {
                    "node": "d",
                    "throughput": 8,
                    "open_cost": 3,
                    "open_now": True,
                    "extra_throughput": 2,
                    "extra_cost": 1,
                }
            ],
            "lanes": [
                {"src": "f", "dst": "d", "shipped": 6},
                {"src": "d", "dst": "c", "shipped": 4},
            ],
        }
    ],
    "rental_fleets": [
        {
            "fleet_id": 1,
            "depots": [{"depot": "a", "demand": [100]}, {"depot": "b", "demand": [50]}],
            "links": [{"src": "a", "dst": "b", "return_share": 0.2}],
            "durations": [
                {
                    "rent_days": 2,
                    "rent_share": 0.5,
                    "marginal_cost": 25,
                    "price_other": 100,
                }
            ],
        }
    ],
    "workshops": [
        {
            **{
                "workshop_id": 1,
                "periods": [],
                "products": [{"product": "p", "margin": 7, "planned": 3}],
            },
            "rules": [
                {
                    "rule_name": sense,
                    "sense": sense,
                    "rhs": 10,
                    "terms": [{"product": "p", "coef": 2}],
                }
                for sense in ("<=", "=", ">=")
            ],
        }
    ],
}


def test_model_domain_uses_only_clean_coils(spark, tmp_path):
    valid_coils = [
        make_coil(1, -1, 1, -1, 1),
        make_coil(2, 1, 1, 1, -1),
        *[make_coil(3, 0, -1, 0, 1)] * 2,
    ]
    invalid_coils = [
        make_coil(4, 9, 0, 0, 1),
        make_coil(5, 2, 2, 2, 1) | {"ts": LATER, "metal": "C"},
    ]
    domain_df = jobs()["model_domain"](
        spark, write_tables(tmp_path, coils=valid_coils + invalid_coils)
    )
    actual = {row.term: row[2:] for row in domain_df.collect()}
    assert len(actual) == 11 and actual["esort_2"] == (12, 12, 3)
    assert [actual[term] for term in ("larg", "epentr_1", "esort_7")] == [
        (900, 1100, 3),
        (29, 31, 3),
        (2.875, 3.125, 3),
    ]
    assert (actual["metal=A"], actual["metal=B"]) == ((None, None, 2), (None, None, 1))


def test_fit_power_law_recovers_known_parameters(spark, tmp_path):
    measurements = [("m", tons, tons * 60 / math.sqrt(tons)) for tons in (1, 4, 9, 25)]
    measurements += [
        ("m", 0, 5),
        ("m", 3, -1),
        ("one weight", 2, 10),
        ("one weight", 2, 30),
    ]
    overrides = (dict(zip(("mill", "tonnage", "energy"), row)) for row in measurements)
    coils = [
        make_coil(coil_id, 0, 0, 0, 1) | override
        for coil_id, override in enumerate(overrides)
    ]
    assert collect_sorted_tuples(
        jobs()["fit_power_law"](spark, write_tables(tmp_path, coils=coils))
    ) == [
        ("m", 4, approx(60), approx(-0.5), approx(1)),
        ("one weight", 2, None, None, None),
    ]

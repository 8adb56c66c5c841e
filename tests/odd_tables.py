"""Shared test tables extended with edge-case rows. All added values, including malformed strings, are synthetic."""

import copy
import json
import math
import random
from datetime import datetime
from itertools import count

from tests.support import read_rows, get_shared_data_dir

BAD_NUMBERS = (None, math.nan, math.inf, -math.inf, -1.0, 0.0)
CASE_TABLES = (
    "supply_networks",
    "grid_days",
    "mine_cases",
    "rental_fleets",
    "workshops",
)
TABLES = (
    "coils",
    "coil_exports",
    "model_specs",
    "road_segments",
    "delivery_points",
    "gazetteer",
    "province_maps",
    *CASE_TABLES,
)

EDGE_CASE_GRADE = "l'or \\ ${x}=1/2\" A;B"
EDGE_CASE_MILLS = ("007", "a/b=c d+é%", "")
EDGE_CASE_AREA_ID = 900


def build_edge_case_tables() -> dict[str, list[dict]]:
    tables = {name: read_rows(get_shared_data_dir("sf0.01"), name) for name in TABLES}
    rng, ids = random.Random(7), count(10**9)
    tables["coils"] += _make_coils(tables["coils"], rng, ids)
    tables["coil_exports"] += _make_exports(ids)
    tables["road_segments"] += _make_segments(ids)
    tables["delivery_points"] += _make_points(ids)
    tables["gazetteer"] += _make_gazetteer(ids)
    tables["province_maps"] += _make_province_maps(ids)
    for name in CASE_TABLES:
        tables[name] += _make_corrupted_cases(tables[name], rng, ids)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_coils(coils: list[dict], rng: random.Random, ids: count) -> list[dict]:
    def variant(**overrides) -> dict:
        return rng.choice(coils) | {"coil_id": next(ids)} | overrides

    measurement_cols = list(coils[0])[6:]
    boundary_times = [
        "2024-01-01 09:45",
        "2024-01-01 09:44:59.999999",
        "2024-12-31 09:45",
        "2024-12-31 09:45:00.000001",
    ]
    dst_times = [
        "2024-03-31 02:30",
        "2024-10-27 02:30",
        "2024-04-01 04:59:59.5",
        "2024-04-01 05:00",
    ]
    return [
        *(
            variant(**{name: value})
            for name in measurement_cols
            for value in BAD_NUMBERS
        ),
        *(
            variant(ts=datetime.fromisoformat(timestamp))
            for timestamp in boundary_times + dst_times
        ),
        *(variant(mill=mill) for mill in EDGE_CASE_MILLS for _ in range(150)),
        *(variant(mill="one grade", metal="KD12", crew=None) for _ in range(40)),
        *(
            variant(mill="M00000", metal=metal)
            for metal in (EDGE_CASE_GRADE, "", "other")
            for _ in range(12)
        ),
        *[variant()] * 300,
    ]


def _make_exports(ids: count) -> list[dict]:
    csv_texts = [
        None,
        "",
        "\n\n",
        "Date;pf1",
        "pf1;metal;Date\r\n 1,5 ; x ;31/03/2024 02:30:00\r\n\r\n-2;;29/02/2023 10:00:00\r\n1.5;a;01/05/2024 10:00:00",
        "Date;larg\n1/5/2024 10:00:00;3\n01/05/2024 24:00:00;3\n"
        "01/05/2024 10:00:00;,5\n01/05/2024 10:00:00;1e3\n;\n \n",
        "larg;pf1\n1;2\n1;2;3\n",
    ]
    exported_at = datetime(2024, 6, 1, 8, 0, 0, 250)
    return [
        {
            "file_id": next(ids),
            "mill": mill,
            "exported_at": exported_at,
            "csv_text": csv_text,
        }
        for csv_text in csv_texts
        for mill in EDGE_CASE_MILLS
    ]


def _make_segments(ids: count) -> list[dict]:
    def dump_geojson(coordinates, geometry_type="LineString") -> str:
        return json.dumps({"coordinates": coordinates, "type": geometry_type})

    geojson_texts = [
        dump_geojson([[0, 0], [10, 0]]),
        dump_geojson([[10.0, 0.0], [5, 5], [0.0, 0]]),
        dump_geojson([[10, 0], [10, 10], [10, 0]]),
        dump_geojson([[], [[10, 0]], [[20, 0], [1e1, 2e1]]], "MultiLineString"),
        dump_geojson([[500, 500], [510, 500]]),
        dump_geojson([[0, 0]]),
        dump_geojson([[0, 0], [1, None]]),
        dump_geojson([[0, 0], ["1", 1]]),
        dump_geojson([[0, 0], [1, 1, 1]]),
        dump_geojson([[0, 0], [1, 1]], "MultiLineString"),
        dump_geojson([[[0, 0], [1, 1]]]),
        dump_geojson([[0, 0], [1, 1]], "linestring"),
        dump_geojson(None),
        dump_geojson([[0, 0], [1, 1]]) + " and more",
        "[1]",
        "{}",
        '{"type": "LineString", "coordinates": [[0, 0], [1',
    ]
    rows = [
        {"geojson": text, "longueur": 10.0 + i} for i, text in enumerate(geojson_texts)
    ]
    rows += [
        {"geojson": dump_geojson([[0, 0], [-7, i]]), "longueur": length}
        for i, length in enumerate(BAD_NUMBERS)
    ]
    return [
        row | {"segment_id": next(ids), "area_id": EDGE_CASE_AREA_ID} for row in rows
    ] * 2


def _make_points(ids: count) -> list[dict]:
    stops = [
        (1, "depart", "c1", 5.0, 0.0, "3 rue de l'Été 99001 Ys", '{"features": {}}'),
        (1, "c1", "depart", 11.0, 19.0, "99002 then 99001", '{"features": [null, {}]}'),
        (1, "c1", "c9", 1e7, -1e7, "no code 123456", '[{"features": []}]'),
        (
            1,
            "c2",
            "c2",
            505.0,
            500.0,
            "1 STRASSE 99002 X",
            '{"features": [{"properties": {"label": "\\u00e9"}}]}',
        ),
        (1, "c3", None, math.nan, 0.0, "", ""),
        (2, "depart", "depart", None, None, None, '{"features": []} and more'),
        (3, "depart", None, math.inf, 0.0, "99003", None),
        (3, "depart", None, 0.0, 0.0, None, None),
        (3, "c1", None, 0.0, 0.0, None, None),
        (4, "c1", "c2", 0.0, 0.0, None, None),
        (4, "c2", "c1", 10.0, 0.0, None, None),
    ]
    columns = ("stop_type", "next_stop", "x", "y", "address", "geocoder_reply")
    rows = [
        {
            "point_id": next(ids),
            "route_id": 10**6 + stop[0],
            "area_id": EDGE_CASE_AREA_ID,
            **dict(zip(columns, stop[1:])),
        }
        for stop in stops
    ]
    return rows + [
        rows[1] | {"point_id": next(ids), "area_id": area_id, "stop_type": "away"}
        for area_id in (0, EDGE_CASE_AREA_ID + 1)
    ]


def _make_gazetteer(ids: count) -> list[dict]:
    entries = [
        (house_no, "Rue de l'Été", "99001", "Ys", 1.0)
        for house_no in (None, "1", "3", "3", "3 bis", "30", "1003")
    ]
    entries += [
        ("1", "Strasse", "99002", "X", 1.0),
        ("1", "Nowhere", "99003", "X", math.nan),
    ]
    columns = ("house_no", "street", "postcode", "town", "lon")
    return [
        {"address_id": next(ids), "lat": 2.0, **dict(zip(columns, entry))}
        for entry in entries
    ]


def _make_province_maps(ids: count) -> list[dict]:
    def make_borders(pairs) -> list[dict]:
        return [{"province": a, "neighbour": b} for a, b in pairs]

    capitals = {
        "b": {"lat": "1.5", "long": 2},
        "a": {"capital": "A", "lat": 1.5, "long": "2"},
        "c": 5,
        "z": {"lat": 0, "long": 0},
    }
    capitals |= {
        "d": {"lat": "NaN", "long": 1},
        "e": {"lat": True, "long": 1},
        "f": {"lat": "1d", "long": 1},
    }
    fully_connected_pairs = [(a, b) for a in "vwxyz" for b in "vwxyz"]
    cases = [
        (json.dumps(capitals), fully_connected_pairs),
        ("{}", [("a", None), (None, "b"), ("c", "c")]),
        ("[]", []),
        (None, []),
    ]
    return [
        {
            "map_id": next(ids),
            "capitals": text,
            "left_out": ["z", None],
            "borders": make_borders(pairs),
        }
        for text, pairs in cases
    ]


def _make_corrupted_cases(
    cases: list[dict], rng: random.Random, ids: count
) -> list[dict]:
    """Return copies of cases with one list emptied, or one number, nested list or boolean corrupted."""
    id_col = next(iter(cases[0]))
    corrupted_cases = [
        cases[0] | {name: []}
        for name, value in cases[0].items()
        if isinstance(value, list)
    ]
    for _ in range(60):
        case = copy.deepcopy(rng.choice(cases))
        container = case
        key = rng.choice(
            [
                name
                for name, value in case.items()
                if value and isinstance(value, (list, float))
            ]
        )
        while isinstance(container[key], (list, dict)) and container[key]:
            if (
                isinstance(container[key], list)
                and container is not case
                and rng.random() < 0.3
            ):
                container[key] = rng.choice([None, container[key][:-1]])
                break
            container = container[key]
            key = (
                rng.choice(list(container))
                if isinstance(container, dict)
                else rng.randrange(len(container))
            )
        if isinstance(container[key], (float, bool)):
            container[key] = (
                rng.choice(BAD_NUMBERS) if isinstance(container[key], float) else None
            )
        corrupted_cases.append(case)
    return [case | {id_col: next(ids)} for case in corrupted_cases]

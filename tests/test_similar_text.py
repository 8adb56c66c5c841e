"""Compare the edit-distance join with a brute-force cross join, and free-text match ranking with hand-computed results."""

import random

import duckdb
import pytest

from coilyard.functions.records import create_local_df
from coilyard.operators import similar_text
from coilyard.plans import deliveries
from tests.support import collect_sorted_tuples, write_tables


@pytest.mark.parametrize("max_distance", [0, 3])
def test_splitting_frequent_ngrams_preserves_all_pairs(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(similar_text, "KEY_ENTRIES", 3)
    rng = random.Random(5)

    def generate_texts(count: int) -> list[str]:
        words = ("".join(rng.choices("ABé", k=rng.randrange(12))) for _ in range(count))
        return sorted(
            {word + rng.choice(["", " BIG TOWN", " BG TOWN"]) for word in words}
        )

    queries = generate_texts(60)
    entries = generate_texts(300)
    reference_sql = """SELECT a, b, levenshtein(replace(a, 'é', 'e'), replace(b, 'é', 'e')) AS distance
        FROM unnest($1) questions(a), unnest($2) entries(b) WHERE distance <= $3"""
    expected = duckdb.execute(
        reference_sql, [queries, entries, max_distance]
    ).fetchall()
    join_inputs = create_local_df(
        spark, [*zip(queries)], "text string"
    ), create_local_df(spark, [*zip(entries)], "label string")
    assert (
        collect_sorted_tuples(similar_text.similar_pairs(*join_inputs, max_distance))
        == sorted(expected)
        != []
    )


def test_digit_blocking_indexes_street_once_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_text, "KEY_ENTRIES", 20)
    index_sizes = []
    original_similar_pairs = similar_text.similar_pairs
    monkeypatch.setattr(
        similar_text,
        "similar_pairs",
        lambda *args: index_sizes.append(args[1].count())
        or original_similar_pairs(*args),
    )
    # Synthetic addresses.
    streets = {
        "RUE HAUTE YS": 20,
        "RUE HALTE YS": 15,
        "RUE DU 8 MAI YS": 10,
        "QUAI NEUF YS": 21,
    }
    entries = [
        "",
        "12",
        *(
            f"{number * 7} {street}"
            for street, count in streets.items()
            for number in range(count)
        ),
    ]
    queries = [
        "7 RUE HAUTE YS",
        "RUE HAUTE YS",
        "I4 RUE HA1TE Y5",
        "7 RUE DU B MAI YS",
        "70 QUAI NEF YS",
        "3",
        "AB",
    ]
    reference_sql = "SELECT a, b, levenshtein(a, b) AS d FROM unnest($1) questions(a), unnest($2) entries(b) WHERE d <= 3"
    join_inputs = create_local_df(
        spark, [*zip(queries)], "text string"
    ), create_local_df(spark, [*zip(entries)], "label string")
    pairs_df = similar_text.similar_pairs_with_digit_blocking(*join_inputs, 3)
    assert collect_sorted_tuples(pairs_df) == sorted(
        duckdb.execute(reference_sql, [queries, entries]).fetchall()
    )
    assert index_sizes == [5, 21]


def test_matching_postcode_breaks_ties_among_duplicate_address_texts(spark, tmp_path):
    entry = {
        "house_no": "7",
        "street": "Avenue de l'Été",
        "town": "Ys",
        "lon": 1.0,
        "lat": 2.0,
    }
    gazetteer = [
        entry | {"address_id": i, "postcode": f"{i:05}" if i else None}
        for i in range(9)
    ]
    gazetteer += [entry | {"address_id": 9, "house_no": "77", "postcode": "00099"}]
    gazetteer += [entry | {"address_id": -1, "lon": None}]
    addresses = [
        "7 av. de l'ete 00003 00008 YS",
        "7 AVENUE DE L ETE 00099 YS",
        "77 av de lete Ys",
        "00008",
        None,
        "Ys",
    ]
    points = [
        {"point_id": i, "address": address} for i, address in enumerate(addresses)
    ]
    data_dir = write_tables(tmp_path, gazetteer=gazetteer, delivery_points=points)
    assert [
        row[:4]
        for row in collect_sorted_tuples(
            deliveries.geocode_free_text(spark, data_dir, matches=2, max_distance=1)
        )
    ] == [
        *[(0, 1, 8, 0), (0, 2, 0, 0), (1, 1, 0, 0), (1, 2, 1, 0), (2, 1, 9, 1)],
        *[(point_id, 0, None, None) for point_id in (3, 4, 5)],
    ]

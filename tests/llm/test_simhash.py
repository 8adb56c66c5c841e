"""Test SimHash fingerprints and near-duplicate grouping against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from coilyard.functions.records import create_local_df
from coilyard.llm import components, jobs, simhash
from coilyard.operators import partitioning
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    reference_split_words,
    generate_text,
)
from tests.support import read_rows, collect_sorted_tuples, get_shared_data_dir


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in reference_split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.fixture
def tiny_batches(spark):
    """Force many small tasks and Arrow batches so that none contains an entire connected component."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_near_duplicates_job_matches_reference(spark):
    docs = sorted(
        read_rows(get_shared_data_dir("sf0.001"), "documents"),
        key=lambda doc: doc["doc_id"],
    )
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_components(fingerprints, 3)
        )
    ]
    assert (
        collect_sorted_tuples(
            jobs.near_duplicates(spark, get_shared_data_dir("sf0.001"))
        )
        == expected
    )


def test_fingerprint_handles_edge_cases_ties_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A  B\nC D", generate_text(1, 70_000)]
    actual = collect_sorted(
        documents(spark, texts).withColumn("print", simhash.fingerprint("text"))
    )
    assert [row.print % 2**64 for row in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3, 5])
def test_pigeonring_filter_has_no_false_negatives(max_distance):
    layout = simhash.PigeonringLayout(max_distance)
    samples = (
        random.Random(seed).sample(range(64), max_distance) for seed in range(20_000)
    )
    bit_combinations = (
        combinations(range(64), max_distance) if max_distance <= 3 else samples
    )
    diff_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    is_candidate = np.zeros(len(diff_masks), bool)
    for start, mask in layout.keys():
        within_budget = [
            np.bitwise_count(diff_masks & chains[start]) <= budget
            for budget, chains in layout.checks()
        ]
        is_candidate |= np.all(
            [diff_masks & np.uint64(mask) == 0, *within_budget], axis=0
        )
    assert is_candidate.all()


def test_pigeonring_filter_prunes_nearly_all_random_candidates():
    layout, diff_masks = simhash.PigeonringLayout(3), np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    )
    start, mask = layout.keys()[0]
    diff_masks &= ~np.uint64(mask)
    within_budget = [
        np.bitwise_count(diff_masks & chains[start]) <= budget
        for budget, chains in layout.checks()
    ]
    assert np.all(within_budget, axis=0).mean() < 0.001


def test_grouping_handles_skewed_buckets_and_long_chains(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", 40)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(26), rng.randint(2, 9)))
        for _ in range(300)
    ]
    fingerprints = [*chain, *cluster, *[centre] * 200, 0, 7, 2**64 - 1]
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    groups_df = simhash.group_fingerprints(
        create_local_df(spark, list(enumerate(signed)), "doc_id long, fingerprint long")
    )
    expected = reference_components(fingerprints, 3)
    assert [row.component_id for row in collect_sorted(groups_df)] == expected and len(
        set(expected)
    ) > 50


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (4, text, 1),
        (4, text, 1),
        (9, text.upper(), 2),
        (5, other_text, 3),
        (None, "x", 4),
        (7, None, 5),
        (8, "", 6),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, component_id int")
    assert collect_sorted_tuples(simhash.drop_near_duplicates(docs)) == [
        (4, text, 1),
        (5, other_text, 3),
        (7, None, 5),
    ]


def test_distance_zero_groups_equal_fingerprints_only(spark):
    fingerprints_df = create_local_df(
        spark, [(3, 8), (2, 8), (1, 9)], "doc_id long, fingerprint long"
    )
    assert collect_sorted_tuples(simhash.group_fingerprints(fingerprints_df, 0)) == [
        (1, 9, 1),
        (2, 8, 2),
        (3, 8, 2),
    ]
    with pytest.raises(ValueError):
        simhash.group_fingerprints(fingerprints_df, 32)


def test_salted_join_preserves_edges_of_high_degree_node(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "JOIN_BLOCK_ROWS", 50)
    edges = [*((node, 3) for node in range(10, 500)), (3, 2), (2, 1), (5, 4)]
    components_df = components.connected_components(
        create_local_df(spark, edges, components.EDGE_SCHEMA)
    )
    assert collect_sorted_tuples(components_df) == [
        (2, 1),
        (3, 1),
        (5, 4),
        *((node, 1) for node in range(10, 500)),
    ]


def test_star_contraction_links_nodes_to_component_minimum():
    edges = np.array([[9, 7, 30, 5, 20, 7], [7, 5, 20, -1, 30, 7]])
    assert components.contract_to_stars(edges).tolist() == [
        [5, 7, 9, 30],
        [-1, -1, -1, 20],
    ]

"""Test top-k search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coilyard.functions.records import create_local_df
from coilyard.llm import impact_search, jobs
from tests.support import read_rows, collect_sorted_tuples, get_shared_data_dir

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def reference_top_k(
    embeddings: dict[int, list[float]], query_ids: list[int], k: int = 5
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("spread", [0.6, 30, 10**7])
def test_early_termination_keeps_top_k_rows_and_ties(spread):
    rng = np.random.default_rng(1)
    vectors, queries = (
        np.rint(rng.standard_t(5, (n, 24)) * spread).astype(np.int64)
        for n in (1500, 40)
    )
    candidates = dict(
        impact_search.find_top_k_candidates(
            vectors, *impact_search.build_segments(vectors), queries, 5
        )
    )
    for i, scores in enumerate(queries @ vectors.T):
        assert (
            set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates[i])
            and len(candidates[i]) <= 80
        )


def test_early_termination_skips_low_impact_segments():
    vectors = np.random.default_rng(2).integers(-3, 4, (2000, 8))
    vectors[:5] = 500
    impacts, dimensions, postings = impact_search.build_segments(vectors)
    assert (np.diff(np.abs(impacts)) <= 0).all()
    # Give low-impact segments an out-of-range dimension so that reading one fails.
    dimensions = np.where(np.abs(impacts) <= 3, 99, dimensions)
    ((_, rows),) = impact_search.find_top_k_candidates(
        vectors, impacts, dimensions, postings, vectors[:1], 5
    )
    assert list(rows) == [0, 1, 2, 3, 4]


def test_handles_edge_case_vectors_across_shards_and_blocks(spark, monkeypatch):
    for name, size in {
        "SHARD_CELLS": 3000,
        "BLOCK_CELLS": 5000,
        "ACCUMULATORS": 500,
    }.items():
        monkeypatch.setattr(impact_search, name, size)
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(0, 0.3, (100, 6)).tolist(),
        *[[0.5, -0.5, 0.5, 0, 0, 0]] * 50,
    ]
    vectors += [[], [0.0] * 6, [0.7], [1e5, -1e5], rng.normal(0, 0.3, 90).tolist()]
    valid_vectors = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    invalid_rows = [
        (500, None),
        (501, [1.0, None]),
        (502, [math.nan]),
        (503, [-math.inf]),
        (504, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = create_local_df(
        spark,
        [*valid_vectors.items(), (7, valid_vectors[7]), *invalid_rows],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = impact_search.to_integer_vectors(
        embeddings_df.withColumns({"vector": F.lit(1), "shard": F.lit(2)})
    )
    index = impact_search.build_index(vectors_df)
    assert index.n_shards > 3 and collect_sorted_tuples(
        impact_search.search(index, vectors_df)
    ) == reference_top_k(valid_vectors, list(valid_vectors))


def test_returns_all_rows_when_fewer_than_k(spark):
    vectors_df = impact_search.to_integer_vectors(
        create_local_df(spark, [(1, [1.0]), (2, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    result_df = impact_search.search(
        impact_search.build_index(vectors_df),
        vectors_df.filter("vec_id = 1"),
        skip_own=False,
    )
    assert collect_sorted_tuples(result_df) == [(1, 1, 1, 65536), (1, 2, 2, -65536)]


def test_nearest_embeddings_matches_reference_on_shared_dataset(spark):
    data_dir = get_shared_data_dir("sf0.01")
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    result_df = jobs.nearest_embeddings(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_tuples(result_df) == reference_top_k(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 50 == 0]
    )

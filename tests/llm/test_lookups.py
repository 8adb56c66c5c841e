"""Test Bloom filter joins against standard Spark joins."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coilyard.functions.records import create_local_df
from coilyard.llm import lookups
from coilyard.operators import partitioning
from tests.support import collect_sorted_tuples

ROWS = [
    ("a", 1, 5),
    ("b", 2, 6),
    ("b", 2, 6),
    ("c", None, 7),
    ("d", -3, 8),
    (None, 4, 9),
]
LOOKUP = [(2, "two"), (2, "twice"), (-3, None), (None, "none"), (99, "unused")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_join_sparse_matches_standard_join_for_large_lookup(
    spark, monkeypatch, how, key_type
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    df = create_local_df(spark, ROWS, "words string, id long, `block.no` int")
    lookup_df = create_local_df(spark, LOOKUP, f"id {key_type}, block string")
    expected_df = df.join(lookup_df, df["id"] == lookup_df["id"], how).drop(
        lookup_df["id"]
    )
    joined_df = lookups.join_sparse(df, lookup_df, "id", how)
    assert (joined_df.columns, collect_sorted_tuples(joined_df)) == (
        expected_df.columns,
        collect_sorted_tuples(expected_df),
    )


def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BLOCK_BITS", 6)
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 40)
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(df, lookup_df, "id")
    n_candidates, n_keys = candidates_df.agg(
        F.count("*"), F.count_if(F.col("id") % 40 == 0)
    ).first()
    assert n_keys == 2_500 and n_candidates + unmatched_df.count() == 100_000
    keys_per_block = np.random.default_rng(0).binomial(n_keys, 2**-6, 10_000)
    expected_fpp = np.mean((1 - (63 / 64) ** keys_per_block) ** lookups.BLOCK_WORDS)
    assert (n_candidates - n_keys) / (100_000 - n_keys) == pytest.approx(
        expected_fpp, rel=0.2
    )


def test_skips_bloom_filter_when_it_would_saturate(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BLOCK_BITS", 1)
    df = spark.range(1_000)
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        df, spark.range(500), "id"
    )
    assert candidates_df is df and unmatched_df.isEmpty()

"""Test source mixing against iteratively redistributed reference targets, and the output stream's layout."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, mixing
from coilyard.operators import partitioning
from tests.llm.support import EDGE_CASE_TEXTS, reference_split_words, get_executed_plan
from tests.support import collect_sorted_tuples, write_tables


def reference_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name in weights if rate * weights[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: rate * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_sampled_token_counts_match_source_targets(spark, tmp_path):
    rng = random.Random(0)
    doc_counts = {
        "hot": 300,
        "Z": 2,
        "a": 25,
        "é": 40,
        "\uff21": 9,
        "😀": 60,
        "": 1,
        None: 30,
    }
    rows = [
        (source, "word " * rng.randint(1, 200))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [
        *(("hot", text) for text in EDGE_CASE_TEXTS),
        ("silent", None),
        ("hot", "long " * 50_000),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": i, "source": source, "text": text}
            for i, (source, text) in enumerate(rows)
        ],
    )
    mixed_df = jobs.source_mix(spark, data_dir)
    result = collect_sorted_tuples(mixed_df)
    sizes = Counter()
    sampled_tokens = Counter()
    for (source, text), (_, size, _, _, n_sampled, _) in zip(rows, result, strict=True):
        assert size == len(reference_split_words(text)) and 0 <= n_sampled <= 3 * size
        sizes[source] += size
        sampled_tokens[source] += n_sampled
    targets = reference_targets(sizes)
    assert all(
        (size, target) == (sizes[source], approx(targets[source]))
        for _, _, size, target, _, source in result
    )
    assert (
        dict(sampled_tokens) == approx(targets, abs=0.5)
        and targets["Z"] == 3 * sizes["Z"]
        and targets["hot"] < sizes["hot"]
    )
    assert collect_sorted_tuples(
        jobs.source_mix(spark, data_dir)
    ) == result and "Python" not in get_executed_plan(mixed_df)


def test_range_partitioned_planning_handles_many_sources_and_skew(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "JOIN_BLOCK_ROWS", 100)
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*[None] * 1_000, *(f"site{i}" for i in range(2_000))]
    rows = [(i, name, int(rng.paretovariate(0.8))) for i, name in enumerate(names)]
    docs_df = create_local_df(session, rows, "doc_id long, source string, n long")
    result = (
        mixing.mix_sources(docs_df, (5, 2, 1), block_tokens=16, size=F.col("n"))
        .taken()
        .collect()
    )
    sizes, sampled_tokens = Counter(), Counter()
    for row in result:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes)
    assert len(result) == len(rows) and {
        row.source: row.target for row in result
    } == approx(targets)
    assert dict(sampled_tokens) == approx(targets, abs=0.5)


def test_stream_interleaves_full_blocks_in_proportion_to_weights(spark):
    source = (
        F.when(F.col("id") % 10 < 7, "web")
        .when(F.col("id") % 10 < 9, "books")
        .otherwise("code")
    )
    docs_df = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        (F.col("id") % 97).alias("n"),
    )
    weights = {"web": 0.5, "books": 0.3, "code": 0.2}
    mix = mixing.mix_sources(docs_df, weights, block_tokens=64, size=F.col("n"))
    chunks = (
        mix.pieces.join(docs_df, "doc_id")
        .toPandas()
        .sort_values(["slot", "slot_offset"])
    )
    slots = chunks.groupby("slot").agg(
        source=("source", "first"), n=("source", "nunique"), tokens=("n_tokens", "sum")
    )

    assert (
        (slots.n == 1).all()
        and (slots.tokens != 64).sum() <= len(weights)
        and slots.index[-1] < len(slots) + 10
    )
    assert (
        chunks.groupby("slot").n_tokens.cumsum() - chunks.n_tokens == chunks.slot_offset
    ).all()
    assert (
        chunks.groupby(["doc_id", "epoch"]).n_tokens.cumsum() - chunks.n_tokens
        == chunks.first_token
    ).all()
    for name, weight in weights.items():
        assert (
            np.abs(
                np.cumsum(slots.source == name) - weight * np.arange(1, len(slots) + 1)
            ).max()
            < 4
        )
    first_epoch, second_epoch = (
        chunks[(chunks.source == "code") & (chunks.epoch == epoch)].doc_id.unique()
        for epoch in (0, 1)
    )
    assert list(first_epoch) != sorted(first_epoch) and list(first_epoch[:20]) != list(
        second_epoch[:20]
    )


def test_emits_documents_once_per_epoch_and_preserves_columns(spark):
    rows = [(1, "a", "x y", "old", 5)] * 2 + [
        (2, "b", "x " * 9, "old", 6),
        (None, "a", "x", "old", 7),
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id long, source string, text string, slot string, size int"
    )
    mixed_df = mixing.mix_sources(docs_df, {"a": 1}).documents().drop("source", "text")
    assert collect_sorted_tuples(mixed_df) == [
        (1, 5, epoch, 0, 2 * epoch, 2) for epoch in range(3)
    ]
    with pytest.raises(ValueError):
        mixing.mix_sources(docs_df, [1, -1])


def test_golden_ratio_sequence_covers_n_blocks_within_2n_points():
    for n_blocks in [*range(1, 700), 10_945, 10_946, 75_024]:
        points = (
            np.arange(1, 2 * n_blocks + 1) * float(mixing.GOLDEN_RATIO_CONJUGATE) % 1
        )
        assert len(np.unique(np.floor(points * n_blocks))) == n_blocks


def test_slots_match_sequential_golden_ratio_reference(spark):
    docs_df = spark.range(90).selectExpr(
        "id AS doc_id", "char(97 + id % 3) AS source", "repeat('word ', 16) AS text"
    )
    chunks_df = mixing.mix_sources(docs_df, (5, 2, 1), block_tokens=10).pieces.join(
        docs_df, "doc_id"
    )
    block_sources = "a" * 90 + "b" * 36 + "c" * 18
    remaining_blocks = Counter(block_sources)
    expected = []
    for slot in range(2 * len(block_sources)):
        source = block_sources[
            int((slot + 1) * (5**0.5 - 1) / 2 % 1 * len(block_sources))
        ]
        expected += [(slot, source, 10)] * (remaining_blocks[source] > 0)
        remaining_blocks[source] -= 1
    assert (
        collect_sorted_tuples(chunks_df.groupBy("slot", "source").sum("n_tokens"))
        == expected
    )

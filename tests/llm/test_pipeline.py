"""Test each corpus pipeline stage, and run every corpus job on empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coilyard.__main__ import build_parser
from coilyard.llm import jobs
from coilyard.operators import partitioning
from coilyard.sources.tables import read_table
from coilyard.workspace import get_workspace_root, materialize
from tests.support import (
    read_rows,
    collect_sorted_tuples,
    get_shared_data_dir,
    write_tables,
)

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    tables = {name: read_rows(get_shared_data_dir("sf0.001"), name) for name in TABLES}
    clean_ids = {
        label["doc_id"]
        for label in tables["labels"]
        if (label["quality"], label["toxic"]) == (1, 0)
    }
    benchmark_texts = [item["text"] for item in tables["benchmark"]]
    texts = [
        doc["text"]
        for doc in tables["documents"]
        if doc["doc_id"] in clean_ids and doc["lang"] == "en"
    ]
    words = " ".join(
        dict.fromkeys(
            text for text in texts if not any(item in text for item in benchmark_texts)
        )
    ).split()
    clean_text, second_text, third_text = (
        " ".join(words[start:3000:9]) for start in range(3)
    )
    # Synthetic texts, each paired with the stage expected to drop it (None if it should be retained).
    cases = [
        (clean_text, None),
        (" ".join(words[::-1]), None),
        (" ".join(random.Random(0).choices(words, k=150_000)), None),
        (None, "language_id"),
        ("12 345 " * 60, "language_id"),
        ("Это текст на языке, которого нет среди меток. " * 9, "language_id"),
        (" ".join(words[:20]), "quality_rules"),
        (third_text.replace(" ", " | "), "quality_rules"),
        (clean_text, "simhash_near_dedup"),
        (clean_text.replace(" ", "  "), "simhash_near_dedup"),
        (f"{second_text} {benchmark_texts[0]}", "benchmark_decontamination"),
    ]
    rows = [{"doc_id": 10_000 + i, "text": text} for i, (text, _) in enumerate(cases)]
    tables["documents"] += [*rows, rows[0], {"text": third_text}]
    data_dir = write_tables(tmp_path, **tables)
    conflicting_cols = dict.fromkeys(
        ["score", "kept", "document", "fingerprint", "item_id", "size"], F.lit("mine")
    )
    docs = read_table(spark, data_dir, "documents").withColumns(conflicting_cols)
    columns, dropped_by = docs.columns, {}

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        retained = docs.drop("text").collect()
        assert docs.columns == columns and {
            row[column] for row in retained for column in conflicting_cols
        } == {"mine"}
        dropped_by = (
            dict.fromkeys(
                {row["doc_id"] for row in rows} - {row.doc_id for row in retained}, name
            )
            | dropped_by
        )
    assert [dropped_by.get(row["doc_id"]) for row in rows] == [
        name for _, name in cases
    ]
    assert (
        len(retained)
        == len({row.doc_id for row in retained} - {None})
        > 0.6 * len(tables["documents"])
    )

    mixture_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    n_words = docs.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert mixture_df.columns == [*columns, "epoch", "slot", "slot_offset", "taken"]
    assert mixture_df.agg(F.sum("taken"), F.max("epoch")).first() == (
        pytest.approx(n_words, rel=0.001),
        2,
    )


def test_run_removes_intermediate_tables(spark):
    root = Path(get_workspace_root(spark))
    existing_dirs = set(root.glob("run-*"))
    mixture_df = corpus_pipeline.run(spark, get_shared_data_dir("sf0.001"))
    (result_dir,) = set(root.glob("run-*")) - existing_dirs
    assert spark.read.parquet(str(result_dir)).count() == mixture_df.count() > 0


def test_results_match_with_broadcast_disabled(spark, monkeypatch):
    size_aware_jobs = [corpus_pipeline.run, jobs.url_verdicts, jobs.archive_pages]

    def run_jobs() -> list:
        with ThreadPoolExecutor(len(size_aware_jobs)) as pool:
            return list(
                pool.map(
                    lambda job: collect_sorted_tuples(
                        job(spark, get_shared_data_dir("sf0.001")).drop("text")
                    ),
                    size_aware_jobs,
                )
            )

    broadcast_results = run_jobs()
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    assert run_jobs() == broadcast_results and all(broadcast_results)


def test_empty_tables_give_empty_results(spark, empty):
    all_jobs = [corpus_pipeline.run, *(getattr(jobs, name) for name in jobs.__all__)]
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, empty).collect(), all_jobs)) == [
            []
        ] * len(all_jobs)


def test_cli_exposes_job_parameters():
    parser = build_parser({name: getattr(jobs, name) for name in jobs.__all__})
    options = parser.parse_args(["near_duplicates", "data", "--max-distance", "5"])
    assert (options.job, options.max_distance) == (jobs.near_duplicates, 5)

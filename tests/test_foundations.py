"""Test time arithmetic, skew-resistant operators, the workspace and the CLI."""

import math
import re
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from coilyard.functions.clock import bucket_start, timestamp_literal
from coilyard.mill import FIRST_STAND
from coilyard.operators import partitioning, rollups
from coilyard.operators.cleaning import clean
from coilyard.plans import profiling
from coilyard.sources.tables import to_safe_path_segment, read_coils, overwrite_table
from coilyard.workspace import (
    resolve_job_folder,
    get_workspace_root,
    run_concurrently,
    materialize,
    materialize_with_cleanup,
)
from tests.support import collect_sorted_tuples

FIVE_HOURS = timedelta(hours=5)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "time, frequency, start",
    [
        ("2024-04-01 04:59:59.999999", "Month", "2024-03-01 05:00"),
        ("2024-04-01 05:00", "Month", "2024-04-01 05:00"),
        ("2024-04-01 04:59", "Week", "2024-03-25 05:00"),
        ("2024-03-31 02:30", "Hour", "2024-03-31 02:00"),
        ("2024-03-31 04:30", "ShiftWork", "2024-03-30 21:00"),
        ("1969-12-31 23:59:59.5", "Second", "1969-12-31 23:59:59"),
    ],
)
def test_bucket_start(spark, time, frequency, start):
    bucket = bucket_start(
        timestamp_literal(datetime.fromisoformat(time)), frequency, FIVE_HOURS
    )
    assert spark.range(1).select(bucket).first()[0] == datetime.fromisoformat(start)


def test_rolls_up_weeks_and_months_separately_and_fills_missing_months(spark):
    timestamps = [
        datetime(2024, 1, 31, 12),
        datetime(2024, 2, 1, 12),
        datetime(2024, 4, 2),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "ts timestamp_ntz")
    rollup_df = rollups.rollup_by_frequency(
        df, [], {"n": F.lit(1)}, ["Week", "Month"], FIVE_HOURS
    )
    assert [(freq, n) for freq, _, n in collect_sorted_tuples(rollup_df)] == [
        ("Month", 1)
    ] * 3 + [("Week", 2), ("Week", 1)]
    monthly_df = rollups.fill_missing_buckets(
        rollup_df.where("freq = 'Month'").drop("freq"), [], "Month"
    )
    assert collect_sorted_tuples(monthly_df) == [
        (datetime(2024, month, 1, 5), int(month != 3)) for month in (1, 2, 3, 4)
    ]


def test_approximate_percentiles_are_within_rank_tolerance(spark, plant):
    coils = pd.read_parquet(f"{plant}/coils.parquet").drop_duplicates("coil_id")
    values = (
        coils.melt("mill", coils.columns[6:], "column_name")
        .replace([math.inf, -math.inf], math.nan)
        .dropna()
    )
    values_by_key = {
        key: np.sort(rows.value)
        for key, rows in values.groupby(["mill", "column_name"])
    }
    estimates = profiling.measure_percentiles(spark, plant).collect()
    assert len(estimates) == 5 * len(values_by_key)
    for row in estimates:
        sorted_values = values_by_key[row.mill, row.column_name]
        ranks = 1 + np.flatnonzero(sorted_values == row.estimate)
        assert row.n_values == len(sorted_values)
        assert (
            np.abs(ranks - len(sorted_values) * row.percentile / 100).min()
            <= 0.001 * len(sorted_values) + 1
        )


def test_clean_pushes_down_filters_and_prunes_columns(spark, plant):
    coils_df = clean(read_coils(spark, plant, FIRST_STAND.columns), FIRST_STAND)
    plan = spark._jvm.PythonSQLUtils.explainString(
        coils_df._jdf.queryExecution(), "formatted"
    )
    assert (
        "LessThanOrEqual(larg,1800.0)" in plan
        and "GreaterThanOrEqual(ts," in plan
        and "pf2" not in plan
    )


def test_join_lookup_broadcasts_small_tables_and_salts_large_ones(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "least(id % 4, 2) AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS value")
    broadcast_df = partitioning.join_lookup(df, lookup_df, ["key"], "left")
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 10)
    salted_df = partitioning.join_lookup(df, lookup_df, ["key"], "left")
    assert "SortMergeJoin" not in get_executed_plan(broadcast_df) and re.search(
        r"SortMergeJoin \[key#\w+, _salt", get_executed_plan(salted_df)
    )
    assert (
        collect_sorted_tuples(broadcast_df) == collect_sorted_tuples(salted_df)
        and broadcast_df.count() == 3000
    )


def test_join_lookup_without_keys_preserves_values(spark):
    values = (
        "it's \\ ${x}",
        [0.1, math.inf, None],
        {"é": -1e-300},
        (2**62, datetime(2024, 3, 31, 2, 30), []),
        None,
    )
    schema = (
        "a string, b array<double>, c map<string, double>, "
        "d struct<n: long, at: timestamp_ntz, none: array<int>>, e boolean"
    )
    lookup_df = spark.createDataFrame([values], schema)
    assert (
        partitioning.join_lookup(spark.range(1), lookup_df).drop("id").collect()
        == lookup_df.collect()
    )
    assert partitioning.join_lookup(spark.range(1), lookup_df.limit(0)).isEmpty()


def test_range_partitioned_row_numbers_match_window_row_numbers(spark):
    df = spark.range(5000).selectExpr(
        "least(id % 10, 3) AS key", "hash(id) AS value", "id"
    )
    range_df, window_df = (
        partitioning.number_rows(df, ["key"], ["value", "id"], max_group_size)
        for max_group_size in (None, 3500)
    )
    assert collect_sorted_tuples(range_df) == collect_sorted_tuples(window_df)


def test_job_folders_are_unique_and_under_checkpoint_dir(spark):
    assert resolve_job_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    ) and resolve_job_folder(spark) != resolve_job_folder(spark)


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_workspace_root(SimpleNamespace(conf={}, sparkContext=context))


def test_safe_path_segments_prevent_traversal_and_collisions():
    names = [
        to_safe_path_segment(name)
        for name in ("..", "a/b", "a%2Fb", "", "_hidden", "*", "plain_name")
    ]
    assert len(set(names)) == 7 and names[-1] == "plain_name"
    assert not any(set(name) & set("./*") or name.startswith("_") for name in names)


def test_overwrite_table_only_replaces_previous_output(spark, tmp_path):
    overwrite_table(spark.range(5), str(tmp_path))
    assert overwrite_table(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), str(tmp_path))


def test_materialize_with_cleanup_removes_only_its_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    root = Path(get_workspace_root(spark))
    initial_dirs = set(root.glob("run-*"))

    def build():
        (concurrent_df,) = run_concurrently(
            spark, lambda: materialize(existing_df.selectExpr("id + 3 AS id"))
        )
        return concurrent_df.union(
            materialize_with_cleanup(spark, lambda: materialize(existing_df))
        )

    with pytest.raises(KeyError):
        materialize_with_cleanup(
            spark, lambda: materialize(existing_df).schema["absent"]
        )
    assert set(root.glob("run-*")) == initial_dirs
    result_df = materialize_with_cleanup(spark, build)
    assert len(set(root.glob("run-*")) ^ initial_dirs) == 1
    assert (
        collect_sorted_tuples(result_df) == [*zip(range(6))]
        and existing_df.count() == 3
    )

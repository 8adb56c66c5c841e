"""Tests for sum rollups by time bucket."""

import pytest
from pyspark.sql import functions as F

from coilyard.mill import DAY_START
from coilyard.operators.rollups import rollup_by_frequency
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    ts_expr = (
        "timestampadd(SECOND, id * id * 53, TIMESTAMP_NTZ'2024-02-25 04:00:00') AS ts"
    )
    return spark.range(400).selectExpr(
        "nullif(id % 3, 0) AS mill", ts_expr, "nullif(id % 7, 2) AS amount"
    )


@pytest.mark.parametrize(
    "frequencies", [["Minute", "Hour", "ShiftWork", "Day", "Week", "Month"], ["Month"]]
)
def test_repartitioning_by_day_preserves_sums(rows, frequencies):
    args = rows, ["mill"], {"twice": 2 * F.col("amount")}, frequencies, DAY_START
    assert collect_sorted_tuples(
        rollup_by_frequency(*args, n_tasks=3)
    ) == collect_sorted_tuples(rollup_by_frequency(*args))


def test_daily_and_finer_buckets_share_one_shuffle_with_requested_partition_count(rows):
    rollup_df = rollup_by_frequency(
        rows,
        ["mill"],
        {"amount": F.col("amount")},
        ["Minute", "Hour", "Day"],
        DAY_START,
        n_tasks=7,
    )
    assert (
        rollup_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert rollup_df.rdd.getNumPartitions() == 7

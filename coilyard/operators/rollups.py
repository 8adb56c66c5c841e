"""Aggregate time series into buckets at multiple frequencies and fill gaps."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.clock import (
    BUCKET_SECONDS,
    add_seconds,
    bucket_start,
    seconds_between,
)
from coilyard.functions.records import make_struct, explode_records

# Time grids are generated in chunks of this many buckets to avoid one huge array for a long time range.
GRID_CHUNK_SIZE = 4096


def sum_by_bucket(
    df: DataFrame,
    by: Sequence[str],
    values: dict[str, Column],
    frequency: str,
    offset: timedelta,
) -> DataFrame:
    """Sum each value per group and ``bucket_start``, bucketing rows by ``ts``."""
    start = bucket_start(F.col("ts"), frequency, offset).alias("bucket_start")
    return df.groupBy(*by, start).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )


def rollup_by_frequency(
    df: DataFrame,
    by: Sequence[str],
    values: dict[str, Column],
    frequencies: Sequence[str],
    offset: timedelta,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute ``sum_by_bucket`` at each ``freq``, aggregating once at the finest grain and rolling up from there.

    Pre-aggregation does not help when the finest buckets hold about one row each. In that case, pass ``n_tasks`` to
    repartition by group and day into that many partitions, so daily and finer buckets need no further shuffle.
    """
    if n_tasks:
        return _rollup_partitioned_by_day(df, by, values, frequencies, offset, n_tasks)
    # Weeks cross month boundaries, so the base frequency cannot be coarser than a day.
    base_frequency = min({*frequencies, "Day"} - {"Month"}, key=BUCKET_SECONDS.get)
    base_sums = sum_by_bucket(df, by, values, base_frequency, offset)
    base_rollup = base_sums.select(
        *by, F.lit(base_frequency).alias("freq"), "bucket_start", *values
    )
    buckets = [
        make_struct(
            freq=frequency,
            bucket_start=bucket_start(F.col("bucket_start"), frequency, offset),
        )
        for frequency in frequencies
        if frequency != base_frequency
    ]
    if not buckets:
        return base_rollup
    exploded = base_sums.select(*by, explode_records(buckets), *values)
    coarser_rollups = exploded.groupBy(*by, "freq", "bucket_start").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    return (
        base_rollup.unionByName(coarser_rollups)
        if base_frequency in frequencies
        else coarser_rollups
    )


def _rollup_partitioned_by_day(
    df: DataFrame,
    by: Sequence[str],
    values: dict[str, Column],
    frequencies: Sequence[str],
    offset: timedelta,
    n_tasks: int,
) -> DataFrame:
    value_columns = (value.alias(name) for name, value in values.items())
    day = bucket_start(F.col("ts"), "Day", offset).alias("_day")
    partitioned = df.select(*by, "ts", day, *value_columns).repartition(
        n_tasks, *by, "_day"
    )

    def aggregate_buckets(frequency_names: list[str], *extra_keys: str) -> DataFrame:
        buckets = [
            make_struct(freq=name, bucket_start=bucket_start(F.col("ts"), name, offset))
            for name in frequency_names
        ]
        grouped = partitioned.select("*", explode_records(buckets)).groupBy(
            *by, "freq", "bucket_start", *extra_keys
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in values)).drop(
            *extra_keys
        )

    multi_day_frequencies = [name for name in frequencies if name in ("Week", "Month")]
    groupings = [
        ([name for name in frequencies if name not in multi_day_frequencies], "_day"),
        (multi_day_frequencies,),
    ]
    return reduce(
        DataFrame.union,
        (aggregate_buckets(*grouping) for grouping in groupings if grouping[0]),
    )


def fill_missing_buckets(
    sums: DataFrame, by: Sequence[str], frequency: str, fill_value: float = 0
) -> DataFrame:
    """Add missing buckets within each group's ``bucket_start`` range, filling numeric nulls with ``fill_value``."""
    first = F.col("first")
    last = F.col("last")
    step = F.col("step")
    chunk_start = F.col("run")
    if frequency == "Month":
        n_steps = 12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)
        start = first + F.make_ym_interval(months=step)
    else:
        n_steps = F.floor(seconds_between(first, last) / BUCKET_SECONDS[frequency])
        start = add_seconds(first, step * BUCKET_SECONDS[frequency])
    grid = (
        sums.groupBy(*by)
        .agg(F.min("bucket_start").alias("first"), F.max("bucket_start").alias("last"))
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), n_steps, F.lit(GRID_CHUNK_SIZE)))
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + GRID_CHUNK_SIZE - 1, n_steps)
                )
            ),
        )
        .select(*by, start.alias("bucket_start"))
    )
    join_keys = [*by, "bucket_start"]
    return grid.join(sums, join_keys, "left").fillna(
        fill_value, [name for name in sums.columns if name not in join_keys]
    )

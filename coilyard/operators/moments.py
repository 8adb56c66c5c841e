"""Sufficient statistics for least squares: counts, means and covariances per combination of levels.

Partial aggregation runs before the shuffle, so skewed groups add no extra cost.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The number of covariances is quadratic in the width. Above this limit, matrix products outperform SQL aggregates.
MAX_AGGREGATED_VALUES = 16

# The solver loads all of a model's cells at once. Exceeding this limit suggests an ID column was used as a category.
MAX_CELLS = 20_000


def compute_cell_moments(
    df: DataFrame,
    values: Sequence[Column],
    categories: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per group, with a ``cells`` array holding one entry per combination of levels.

    Each cell contains its ``levels``, row count ``n``, and per-value ``means``, ``lows``, ``highs`` and
    ``covariances``. Covariances pair each value with itself and the next ``len(values) // 2`` values, wrapping
    around, which covers every pair.
    """
    level_cols = [f"_level_{i}" for i in range(len(categories))]
    width = len(values)
    rows = df.select(
        *by,
        *(
            F.col(category).cast("string").alias(level_col)
            for category, level_col in zip(categories, level_cols)
        ),
        F.array(*values).cast("array<double>").alias("_values"),
    )
    stats_df = (
        _moments_by_aggregation
        if width <= MAX_AGGREGATED_VALUES
        else _moments_by_matmul
    )(rows, [*by, *level_cols], width)
    cells_df = (
        _limit_per_group(stats_df, by, level_cols, width * (MAX_CELLS + 1))
        .groupBy(*by, *level_cols, "_n")
        .agg(F.expr("sort_array(collect_list(_strip)) AS _strips"))
    )
    cell_sql = f"""struct(CAST(array({", ".join(level_cols)}) AS array<string>) AS levels, _n AS n, _strips.mean AS means,
        _strips.low AS lows, _strips.high AS highs, _strips.covariances AS covariances)"""
    cardinality_error = F.raise_error(
        f"a linear model takes at most {MAX_CELLS} combinations of levels"
    )
    cells_agg = F.when(F.count("*") > MAX_CELLS, cardinality_error).otherwise(
        F.sort_array(F.collect_list(F.expr(cell_sql)))
    )
    return (
        cells_df.groupBy(*by).agg(cells_agg.alias("cells")).where(F.size("cells") > 0)
    )


def _limit_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Keep at most ``limit`` rows per group, so oversized groups can be detected without running out of memory."""
    if not by:
        return rows.limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by, "_n"))
    return rows.withColumn("_number", row_number).where(F.col("_number") <= limit)


def _moments_by_aggregation(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute moments with SQL aggregates, returning one row per cell and value.

    A single row holding all pairs would be too wide for whole-stage code generation.
    """
    lag_exprs = [
        f"_values[(_at + {lag}) % {width}] AS _x{lag}" for lag in range(width // 2 + 1)
    ]
    covariances_sql = ", ".join(
        f"covar_pop(_x0, _x{lag})" for lag in range(len(lag_exprs))
    )
    stats_sql = f"struct(_at, avg(_x0) AS mean, min(_x0) AS low, max(_x0) AS high, array({covariances_sql}) AS covariances)"
    paired_df = rows.selectExpr(
        "*", f"explode(sequence(0, {width - 1})) AS _at"
    ).select(*keys, "_at", *map(F.expr, lag_exprs))
    return paired_df.groupBy(*keys, "_at").agg(
        F.count("*").alias("_n"), F.expr(stats_sql).alias("_strip")
    )


def _moments_by_matmul(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Compute the same moments as ``_moments_by_aggregation`` using per-batch matrix products.

    Values are centred on the global mean for numerical stability.
    """
    global_means = dict(
        rows.select(F.posexplode("_values")).groupBy("pos").avg("col").collect()
    )
    origin = np.array([global_means.get(i, 0.0) for i in range(width)])
    lags = range(width // 2 + 1)
    value_idx = np.arange(width)[:, None]
    lagged_idx = (value_idx + lags) % width

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for key, cell in (
                batch.groupby(keys, dropna=False) if keys else [((), batch)]
            ):
                values = np.stack(cell["_values"].to_numpy())
                centred = values - origin
                sums, products = (
                    centred.sum(axis=0)[lagged_idx],
                    (centred.T @ centred)[value_idx, lagged_idx],
                )
                records += [
                    (*key, len(cell), *stats)
                    for stats in zip(
                        range(width), values.min(0), values.max(0), sums, products
                    )
                ]
            yield pd.DataFrame(records)

    schema_fields = [f"`{key}` {dtype}" for key, dtype in rows.dtypes[:-1]]
    schema_fields.append(
        "_n long, _at int, _low double, _high double, _sums array<double>, _products array<double>"
    )
    mean_sql = "(sum({}[{}]) / sum(_n))".format
    covariances_sql = ", ".join(
        f"{mean_sql('_products', lag)} - {mean_sql('_sums', 0)} * {mean_sql('_sums', lag)}"
        for lag in lags
    )
    stats_struct = F.struct(
        "_at",
        (F.lit(origin)[F.col("_at")] + F.expr(mean_sql("_sums", 0))).alias("mean"),
        F.min("_low").alias("low"),
        F.max("_high").alias("high"),
        F.expr(f"array({covariances_sql})").alias("covariances"),
    )
    partials_df = rows.mapInPandas(compute_partial_moments, ", ".join(schema_fields))
    return partials_df.groupBy(*keys, "_at").agg(
        F.sum("_n").alias("_n"), stats_struct.alias("_strip")
    )

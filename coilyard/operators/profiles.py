"""Descriptive statistics. Input rows are always aggregated first; window functions run only on per-level aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import (
    bin_index,
    finite,
    pearson,
    r_squared,
    is_non_constant,
)
from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.partitioning import join_lookup

BINS = 20

# Percentage errors above this threshold are excluded from MAPE because they come from near-zero targets.
MAX_PERCENT_ERROR = 100


def numeric_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's count, min, max, mean and sample standard deviation, plus the group's timestamp range."""
    statistics = [
        make_struct(
            column_name=name,
            n_rows=F.count(name),
            min_value=F.min(name),
            max_value=F.max(name),
            mean_value=F.avg(name),
            std_value=F.stddev_samp(name) * is_non_constant(name).cast("int"),
            first_ts=F.min("ts"),
            last_ts=F.max("ts"),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*statistics).alias("statistics"))
        .select(*by, F.inline("statistics"))
    )


def level_counts(
    df: DataFrame, categorical_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per factor and non-null level."""
    pairs = F.array(
        *(make_struct(factor=name, level=F.col(name)) for name in categorical_cols)
    )
    levels = df.select(
        *by, F.inline(pairs.cast("array<struct<factor: string, level: string>>"))
    )
    return (
        levels.filter(F.col("level").isNotNull())
        .groupBy(*by, "factor", "level")
        .agg(F.count("*").alias("n_rows"))
    )


def level_profile(
    df: DataFrame, categorical_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each level's count, percentage of the factor's non-null rows, and frequency rank."""
    factor_window = Window.partitionBy(*by, "factor")
    return level_counts(df, categorical_cols, by).select(
        "*",
        (100.0 * F.col("n_rows") / F.sum("n_rows").over(factor_window)).alias(
            "percent"
        ),
        F.row_number()
        .over(factor_window.orderBy(F.desc("n_rows"), "level"))
        .alias("level_rank"),
    )


def compute_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of each column's finite values using mergeable sketches with rank error ``1/accuracy``."""
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    sketches = [
        make_struct(
            column_name=name,
            n_values=F.count(name),
            estimates=F.percentile_approx(name, probabilities, accuracy),
        )
        for name in columns
    ]
    values = df.select(*by, *(finite(name).alias(name) for name in columns))
    per_column = (
        values.groupBy(*by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return per_column.select("*", estimates).select(
        *by, "column_name", "percentile", "n_values", "estimate"
    )


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty group, with a ``ranges`` array of each column's name, ``low`` and ``high``."""
    ranges = F.array(
        *(
            make_struct(column_name=name, low=F.min(name), high=F.max(name))
            for name in columns
        )
    )
    return (
        df.groupBy(*by)
        .agg(ranges.alias("ranges"))
        .filter(F.col("ranges")[0]["low"].isNotNull())
    )


def _bin_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], bins: int
) -> DataFrame:
    """Replace each column with its bin index and add the ``ranges`` used for binning."""
    ranges = F.col("ranges")
    return join_lookup(df, compute_column_ranges(df, columns, by), by).withColumns(
        {
            name: bin_index(F.col(name), ranges[idx]["low"], ranges[idx]["high"], bins)
            for idx, name in enumerate(columns)
        }
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = BINS
) -> DataFrame:
    """Count rows in equal-width bins between each column's min and max, including empty bins."""
    binned = _bin_columns(df, columns, by, bins).select(
        *by, "ranges", F.posexplode(F.array(*columns)).alias("at", "bin")
    )
    column_range = F.col("ranges")[F.col("at")]
    counts = binned.groupBy(
        *by,
        "at",
        column_range["low"].alias("low"),
        column_range["high"].alias("high"),
        "bin",
    ).count()
    per_column = counts.groupBy(*by, "at", "low", "high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    bin_idx = F.col("bin")
    range_width = F.col("high") - F.col("low")
    return per_column.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        F.lit(list(columns))[F.col("at")].alias("column_name"),
        bin_idx,
        (F.col("low") + bin_idx * range_width / bins).alias("lower_edge"),
        (F.col("low") + (bin_idx + 1) * range_width / bins).alias("upper_edge"),
        F.coalesce(F.col("counts")[bin_idx], F.lit(0)).alias("n_rows"),
    )


def compute_density_grid(
    df: DataFrame,
    target: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Compute a 2D histogram of each factor against the target. All ``by`` groups share the same bin edges."""
    cells = _bin_columns(df, [target, *factors], (), bins).select(
        *by,
        explode_records(
            make_struct(factor=name, factor_bin=F.col(name)) for name in factors
        ),
        F.col(target).alias("target_bin"),
    )
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n_rows"))


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r for each column pair, using rows where both values are non-null."""
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    index_pairs_sql = ", ".join(
        f"({names.index(a)} AS at_a, {names.index(b)} AS at_b)" for a, b in pairs
    )
    values = df.select(*by, F.array(*names).alias("values")).select(
        "*", F.expr(f"inline(array({index_pairs_sql}))")
    )
    a = F.col("values")[F.col("at_a")]
    b = F.col("values")[F.col("at_b")]
    complete_pairs = values.withColumns(
        {"a": F.when(b.isNotNull(), a), "b": F.when(a.isNotNull(), b)}
    )
    summary = complete_pairs.groupBy(*by, "at_a", "at_b").agg(
        F.count("a").alias("n_pairs"), pearson("a", "b").alias("r")
    )
    labels = F.lit(names)
    return summary.select(
        *by,
        labels[F.col("at_a")].alias("column_a"),
        labels[F.col("at_b")].alias("column_b"),
        "n_pairs",
        "r",
    )


def lower_triangle(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [
        (col_a, col_b) for idx, col_a in enumerate(columns) for col_b in columns[:idx]
    ]


def compute_category_correlations(
    df: DataFrame, target: str, categorical_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """For each categorical factor, return the highest correlation between a level's indicator and the target.

    Correlations are derived from per-level counts and means, which avoids one-hot encoding.
    """
    levels = df.select(
        *by,
        target,
        explode_records(
            make_struct(factor=name, level=F.col(name)) for name in categorical_cols
        ),
    )
    level_stats = levels.groupBy(*by, "factor", "level").agg(
        F.count("*").cast("double").alias("n"),
        F.avg(target).alias("mean"),
        F.var_pop(target).alias("variance"),
        F.min(target).alias("low"),
        F.max(target).alias("high"),
    )
    factor_window = Window.partitionBy(*by, "factor")
    n = F.col("n")
    total = F.sum("n").over(factor_window)
    mean_diff = F.col("gap")
    centred = level_stats.withColumn(
        "gap", F.col("mean") - F.sum(n * F.col("mean")).over(factor_window) / total
    )
    variance = (
        F.sum(n * (F.col("variance") + mean_diff * mean_diff)).over(factor_window)
        / total
    )
    is_defined = F.col("level").isNotNull() & (
        F.min("low").over(factor_window) < F.max("high").over(factor_window)
    )
    r = F.when(is_defined, mean_diff * F.sqrt(F.try_divide(n, (total - n) * variance)))
    return centred.withColumn("r", r).groupBy(*by, "factor").agg(F.max("r").alias("r"))


def domain(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the training domain: each numeric column's min and max, and each categorical level as ``factor=level``."""
    range_exprs = [
        make_struct(
            term=name,
            min_value=F.min(name),
            max_value=F.max(name),
            n_rows=F.count(name),
        )
        for name in numeric_cols
    ]
    ranges = (
        df.groupBy(*by)
        .agg(F.array(*range_exprs).alias("spans"))
        .select(*by, F.inline("spans"))
    )
    levels = level_counts(df, categorical_cols, by).select(
        *by, F.concat_ws("=", "factor", "level").alias("term"), "n_rows"
    )
    return ranges.unionByName(levels, allowMissingColumns=True)


def regression_metrics(
    predictions: DataFrame, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute R-squared and squared, absolute and percentage error metrics for ``prediction`` against the target."""
    actual = F.col(target)
    predicted = F.col("prediction")
    abs_error = F.abs(predicted - actual)
    percent_error = 100 * F.try_divide(abs_error, F.abs(actual))
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        r_squared(actual, predicted).alias("r2"),
        F.avg(abs_error * abs_error).alias("mse"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(abs_error).alias("mae"),
        F.stddev_samp(abs_error).alias("std_abs_error"),
        F.coalesce(
            F.avg(F.when(percent_error <= MAX_PERCENT_ERROR, percent_error)), F.lit(0.0)
        ).alias("mape"),
    )

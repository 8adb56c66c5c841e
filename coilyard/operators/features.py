"""Feature transforms. Each is fitted once into a small table that can be stored and applied to any DataFrame."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import finite, is_non_constant
from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.partitioning import join_lookup, number_rows
from coilyard.operators.profiles import level_counts
from coilyard.workspace import checkpoint


def fit_scales(
    df: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a ``scales`` struct of each column's mean, population stddev, min and max."""
    scales = {
        name: make_struct(
            mean=F.avg(name),
            deviation=F.stddev_pop(name) * is_non_constant(name).cast("int"),
            low=F.min(name),
            high=F.max(name),
        )
        for name in numeric_cols
    }
    return df.groupBy(*group_cols).agg(make_struct(**scales).alias("scales"))


def standardized(col_name: str) -> Column:
    """Return the z-score of a numeric column. Requires the ``scales`` column."""
    scale = F.col("scales")[col_name]
    return _rescale(finite(col_name), scale["mean"], scale["deviation"])


def min_max(col_name: str) -> Column:
    """Min-max scale a numeric column by its fitted range, without clipping. Requires the ``scales`` column."""
    scale = F.col("scales")[col_name]
    return _rescale(finite(col_name), scale["low"], scale["high"] - scale["low"])


def _rescale(value: Column, offset: Column, scale: Column) -> Column:
    return F.when(scale > 0, (value - offset) / scale).when(
        value.isNotNull() & scale.isNotNull(), 0.0
    )


def polynomial_terms(numeric_cols: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """List the factors of each term up to ``degree``: linear terms first, then squares and pairwise products, etc."""
    return [
        term
        for power in range(1, degree + 1)
        for term in combinations_with_replacement(numeric_cols, power)
    ]


def term_value(term: Sequence[str]) -> Column:
    return reduce(operator.mul, map(F.col, term))


def fit_terms(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Fit the design matrix terms: numeric columns with their scaling, then one indicator per sorted level."""
    scales = F.col("scales")
    numeric_terms = fit_scales(df, numeric_cols).select(
        explode_records(
            make_struct(
                factor=name,
                mean=scales[name]["mean"],
                deviation=scales[name]["deviation"],
            )
            for name in numeric_cols
        )
    )
    terms = numeric_terms.filter(F.col("mean").isNotNull()).unionByName(
        level_counts(df, categorical_cols), True
    )
    indexed_terms = terms.withColumn(
        "factor_no",
        F.array_position(F.lit([*numeric_cols, *categorical_cols]), F.col("factor")),
    )
    return number_rows(checkpoint(indexed_terms), [], ["factor_no", "level"]).select(
        F.col("row_no").cast("int").alias("term_index"),
        F.concat_ws("=", "factor", "level").alias("term"),
        "factor",
        "mean",
        "deviation",
    )


def encode(
    df: DataFrame,
    terms: DataFrame,
    key: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Build a sparse design matrix with one row per numeric term and matching level. Unseen levels are dropped."""
    entries = [make_struct(term=name, raw=F.col(name)) for name in numeric_cols]
    entries += [
        make_struct(term=F.concat(F.lit(f"{name}="), name), raw=1.0)
        for name in categorical_cols
    ]
    scaled = _rescale(F.col("raw"), F.col("mean"), F.col("deviation"))
    return join_lookup(
        df.select(key, explode_records(entries)), terms, ["term"]
    ).select(
        key, "term_index", "term", "factor", F.coalesce(scaled, "raw").alias("value")
    )

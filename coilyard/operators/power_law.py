"""Fit the power laws ``y = a * x^b`` and ``y = a * x^b + c`` per group, on rows with positive x and y."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import is_finite, r_squared, is_non_constant
from coilyard.functions.records import make_arrow_udf, make_struct
from coilyard.operators.partitioning import join_lookup
from coilyard.sources.tables import overwrite_table

EXPONENT_LIMIT = 5.0

# Three parameters fit any three points exactly, so the offset model needs a fourth distinct x value.
MIN_DISTINCT_X = 4

# ln(x) is binned into slices of this width. Within a slice, a Taylor series with this many terms gives x^b and x^2b to
# machine precision for every allowed exponent, so the whole grid search needs only one aggregation.
SLICE_WIDTH = 1 / 16
SERIES_TERMS = 13

_EQUATION_PATTERN = re.compile(
    r"(?P<a>[^*]+)\*\[.*]\.Pow\((?P<b>[^)]+)\)(\+\((?P<c>[^)]+)\))?", re.DOTALL
)


@dataclass(frozen=True)
class PowerLaw:
    """A fitted model with coefficients ``a``, ``b`` and ``c`` per ``by`` group, null where the fit is underdetermined."""

    table: DataFrame
    x: str
    y: str
    by: Sequence[str] = ()

    def save(self, path: str) -> "PowerLaw":
        with_metadata = self.table.withColumns(
            {"factor": F.lit(self.x), "target": F.lit(self.y)}
        )
        return replace(
            self, table=overwrite_table(with_metadata, path).drop("factor", "target")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PowerLaw":
        model_df = spark.read.parquet(path)
        x, y = model_df.select("factor", "target").first()
        return cls(
            model_df.drop("factor", "target"),
            x,
            y,
            model_df.columns[: model_df.columns.index("a")],
        )

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null if the group has no fitted model or x is not positive."""
        return self._bind(frame).select(
            *frame.columns, self._prediction().alias("prediction")
        )

    def summary(self, frame: DataFrame) -> DataFrame:
        """Return each group's coefficients with its row count, SSE and R-squared on ``frame``, in original units."""
        actual = F.col(self.y)
        predicted = self._prediction()
        return (
            self._bind(frame)
            .groupBy(*self.by)
            .agg(
                F.count("*").alias("n_rows"),
                *(F.first(F.col("_law")[name]).alias(name) for name in "abc"),
                F.sum((predicted - actual) ** 2).alias("sse"),
                r_squared(actual, predicted).alias("r2"),
            )
        )

    def _bind(self, frame: DataFrame) -> DataFrame:
        return join_lookup(
            frame,
            self.table.select(*self.by, F.struct("a", "b", "c").alias("_law")),
            self.by,
            "left",
        )

    def _prediction(self) -> Column:
        coefficients = F.col("_law")
        return F.when(
            is_positive(self.x),
            coefficients.a * F.pow(self.x, coefficients.b) + coefficients.c,
        )


def format_equation(a: float, b: float, c: float | None, series: str) -> str:
    """Format a power law in the series evaluator's syntax at full precision. ``series`` is the bracketed name of x."""
    return f"{a!r}*{series}.Pow({b!r})" + ("" if c is None else f"+({c!r})")


def evaluate_equation(equation: str, x: str) -> Column:
    """Parse a string produced by ``format_equation`` and evaluate it on column ``x``."""
    a, b, c = (
        float(number or 0)
        for number in _EQUATION_PATTERN.fullmatch(equation).group("a", "b", "c")
    )
    return a * F.pow(x, b) + c


def is_positive(name: str) -> Column:
    return (F.col(name) > 0) & is_finite(name)


def fit_power_law(frame: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> PowerLaw:
    """Fit ``y = a * x^b`` by least-squares regression of ln(y) on ln(x)."""
    slope = F.when(
        is_non_constant(x),
        F.try_divide(F.covar_pop(F.log(x), F.log(y)), F.var_pop(F.log(x))),
    )
    scale = F.exp(F.avg(F.log(y)) - slope * F.avg(F.log(x)))
    return PowerLaw(
        frame.groupBy(*by).agg(
            scale.alias("a"), slope.alias("b"), F.lit(0.0).alias("c")
        ),
        x,
        y,
        by,
    )


def fit_power_law_offset(
    frame: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> PowerLaw:
    """Fit ``y = a * x^b + c`` by least squares in original units, subject to ``abs(b) <= EXPONENT_LIMIT``."""
    points = frame.groupBy(*by, F.col(x).alias("x")).agg(
        F.count("*").alias("n"), F.sum(y).alias("y")
    )
    centre = F.round(F.log("x") / SLICE_WIDTH) * SLICE_WIDTH
    binned = points.withColumns({"centre": centre, "gap": F.log("x") - centre})

    def compute_power_sums(weight: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum({weight} * pow(gap, {power}))")
                for power in range(SERIES_TERMS)
            )
        )

    slices = binned.groupBy(*by, "centre").agg(
        make_struct(
            centre=F.col("centre"),
            n_x=F.count("*"),
            plain=compute_power_sums("n"),
            times_y=compute_power_sums("y"),
        ).alias("slice")
    )
    fit_udf = make_arrow_udf(
        _grid_search_offset_law, "struct<a: double, b: double, c: double>"
    )
    slices_by_group = slices.groupBy(*by).agg(
        F.sort_array(F.collect_list("slice")).alias("slices")
    )
    return PowerLaw(
        slices_by_group.select(*by, fit_udf("slices").alias("law")).select(
            *by, "law.*"
        ),
        x,
        y,
        by,
    )


def _grid_search_offset_law(slices: list[dict]) -> tuple[float, float, float] | None:
    """Fit ``(a, b, c)`` by coarse-to-fine grid search over ``b`` alone, as the model is linear for a fixed exponent."""
    if sum(stats["n_x"] for stats in slices) < MIN_DISTINCT_X:
        return None
    centres, count_moments, y_moments = (
        np.array([stats[field] for stats in slices])
        for field in ("centre", "plain", "times_y")
    )
    n = count_moments[:, 0].sum()
    mean_centre = centres @ count_moments[:, 0] / n
    mean_y = y_moments[:, 0].sum() / n
    factorials = np.array([math.factorial(power) for power in range(SERIES_TERMS)])

    def compute_mean_power(moments: np.ndarray, exponents: np.ndarray) -> np.ndarray:
        taylor_coefs = exponents[:, None] ** np.arange(SERIES_TERMS) / factorials
        return (
            np.exp(np.outer(exponents, centres - mean_centre))
            * (taylor_coefs @ moments.T)
        ).sum(axis=1) / n

    low, high = -EXPONENT_LIMIT, EXPONENT_LIMIT
    for _ in range(4):
        grid = np.linspace(low, high, 400)
        # Avoid an exponent of 0, where x^b is constant and a and c are not identifiable.
        exponents = np.copysign(np.maximum(np.abs(grid), 1e-4), grid)
        mean = compute_mean_power(count_moments, exponents)
        covariance = compute_mean_power(y_moments, exponents) - mean * mean_y
        variance = compute_mean_power(count_moments, 2 * exponents) - mean**2
        slopes = np.divide(
            covariance,
            variance,
            out=np.zeros_like(grid),
            where=variance > 1e-12 * mean**2,
        )
        best_idx = np.nan_to_num(slopes * covariance).argmax()
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, len(grid) - 1)]
    return (
        slopes[best_idx] * np.exp(-exponents[best_idx] * mean_centre),
        exponents[best_idx],
        mean_y - slopes[best_idx] * mean[best_idx],
    )

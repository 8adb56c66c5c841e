"""Standard errors and Student's t-tests for the coefficients of a linear model."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_arrow_udf
from coilyard.operators.linear import LinearModel

SIGNIFICANCE_LEVEL = 0.05
NEGLIGIBLE_P_VALUE = 1e-9

# Above this many degrees of freedom, log-gamma differences are less precise than a corrected normal approximation.
_NORMAL_APPROX_DOF = 10**6


def compute_significance(model: LinearModel) -> DataFrame:
    """Return each term's coefficient and t-test, with a null test unless degrees of freedom and standard error are positive."""
    std_error = F.when(
        (F.col("freedom") > 0) & (F.col("std_error") > 0), F.col("std_error")
    )
    t_stats = model.terms().withColumns(
        {"std_error": std_error, "t_value": F.col("coefficient") / std_error}
    )
    p_value = F.col("p_value")
    return t_stats.withColumn(
        "p_value", make_arrow_udf(two_sided_p, "double")("t_value", "freedom")
    ).select(
        *model.by,
        "term",
        "coefficient",
        "std_error",
        "t_value",
        F.when(p_value < NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value).alias("p_value"),
        (p_value <= SIGNIFICANCE_LEVEL).alias("significant"),
    )


def two_sided_p(t_value: float | None, freedom: int) -> float | None:
    """Return the two-sided p-value of a t-statistic with ``freedom`` degrees of freedom."""
    if t_value is None or math.isnan(t_value):
        return None
    t_squared = t_value * t_value
    if freedom > _NORMAL_APPROX_DOF:
        density = math.exp(-t_squared / 2) / math.sqrt(2 * math.pi)
        return math.erfc(math.sqrt(t_squared / 2)) + density * abs(t_value) * (
            t_squared + 1
        ) / (2 * freedom)
    if t_squared > 3 * freedom / (freedom + 2):
        return _incomplete_beta(freedom / 2, 0.5, freedom / (freedom + t_squared))
    return 1 - _incomplete_beta(0.5, freedom / 2, t_squared / (freedom + t_squared))


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Compute the regularised incomplete beta function by evaluating its continued fraction backwards (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    fraction = 1.0
    for m in range(200, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    return math.exp(log_prefactor) / (a * fraction)

"""Select a ridge penalty by cross-validation, reusing a single aggregation for all folds and penalties."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_arrow_udf
from coilyard.kernels import least_squares
from coilyard.operators.linear import Design
from coilyard.operators.moments import compute_cell_moments
from coilyard.operators.partitioning import number_rows

_SCORES_SCHEMA = (
    "array<struct<alpha_no: int, alpha: double, mean_r2: double, is_best: boolean>>"
)


def assign_contiguous_folds(
    df: DataFrame, order_by: Sequence[str], n_folds: int
) -> DataFrame:
    """Add ``fold``: contiguous, equal-sized folds along ``order_by``. Any remainder adds a row to each leading fold."""
    fold_size, remainder = divmod(df.count(), n_folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)
    ]
    fold = sum((F.col("row_no") >= start).cast("int") for start in fold_starts)
    return number_rows(df, [], order_by).withColumn("fold", fold).drop("row_no")


def cross_validate(
    df: DataFrame,
    design: Design,
    order_by: Sequence[str],
    alphas: Sequence[float],
    n_folds: int = 5,
) -> DataFrame:
    """Return each penalty's mean R-squared across folds, or no rows if a fold is empty or has a constant target."""
    cells = compute_cell_moments(
        assign_contiguous_folds(df, order_by, n_folds),
        design.values(),
        [*design.categories, "fold"],
        [],
    )
    score_udf = make_arrow_udf(
        partial(_score_alphas, list(alphas), n_folds), _SCORES_SCHEMA
    )
    return cells.select(score_udf("cells").alias("scores")).select(F.inline("scores"))


def _score_alphas(alphas: list[float], n_folds: int, cells: list[dict]) -> list[tuple]:
    *levels, folds = least_squares.get_factor_levels(cells)
    if len(folds) < n_folds:
        return []
    scores = []
    for fold in folds:
        train = least_squares.pool_moments(
            [cell for cell in cells if cell["levels"][-1] != fold], levels
        )
        test = least_squares.pool_moments(
            [cell for cell in cells if cell["levels"][-1] == fold], levels
        )
        scores.append(
            [least_squares.ridge_score(train, test, alpha) for alpha in alphas]
        )
    if any(None in fold_scores for fold_scores in scores):
        return []
    mean_scores = [sum(alpha_scores) / n_folds for alpha_scores in zip(*scores)]
    best_index = min(range(len(alphas)), key=lambda i: (-mean_scores[i], alphas[i]))
    return [
        (i, alpha, mean_scores[i], i == best_index) for i, alpha in enumerate(alphas)
    ]

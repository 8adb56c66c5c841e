"""Test that evaluating a formula once per equivalence class matches row-by-row evaluation."""

import numpy as np
from pyspark.sql import functions as F

from coilyard.operators import tree_formulas
from coilyard.operators.tree_formulas import (
    Likeness,
    TreeFormula,
    predict_with_formula,
    compute_mean_tree_outputs,
)
from tests.support import collect_sorted_tuples

TREES = [
    TreeFormula(
        1.0,
        "CASE WHEN x < -2.0E0 THEN 1E0 WHEN c = 'a' THEN 2.5E0 WHEN x < 1E-05 THEN 4E0 ELSE 8E0 END",
    ),
    TreeFormula(
        1.0,
        "CASE WHEN `a z` < 3.0E0 THEN CASE WHEN x < 7.25E0 THEN 16E0 ELSE 32E0 END ELSE 64E0 END",
    ),
]


def test_formula_is_evaluated_once_per_equivalence_class(spark, monkeypatch):
    monkeypatch.setattr(tree_formulas, "GROUPING_COST_ROWS", 0)
    x_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 101 / 4 - 10 END AS x"
    df = spark.range(3000).selectExpr(
        "id", x_expr, "id % 7D AS `a z`", "get(array('a', 'b'), int(id % 3)) AS c"
    )
    formula = " + ".join(tree.formula for tree in TREES)
    equivalence = Likeness.of(formula, ["x", "a z"], ["c"])
    is_complete = F.expr("abs(x) < 1e9 AND c IS NOT NULL")
    complete_df = df.filter(is_complete)
    scored_df = predict_with_formula(df, formula, equivalence, is_complete)
    assert equivalence.classes(complete_df).count() == 4 * 2 * 2
    assert (
        "lambdafunction"
        not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    )
    expected_df = df.select("id", F.when(is_complete, F.expr(formula)))
    assert collect_sorted_tuples(
        scored_df.select("id", "prediction")
    ) == collect_sorted_tuples(expected_df)
    expected_means = complete_df.agg(
        *(F.avg(F.expr(tree.formula)) for tree in TREES)
    ).first()
    np.testing.assert_allclose(
        collect_sorted_tuples(
            compute_mean_tree_outputs(complete_df, TREES, equivalence)
        ),
        list(enumerate(expected_means)),
        rtol=1e-12,
    )

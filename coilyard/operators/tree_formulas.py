"""Export tree models as SQL expressions for scoring in Spark without Python UDFs, or in any other SQL engine."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.operators.formulas import NON_PORTABLE_CHARS
from coilyard.operators.partitioning import join_materialised_lookup, spread
from coilyard.operators.tree_model import TreeModel, binary_search_sql
from coilyard.workspace import materialize

# Fixed and per-class cost, in rows, of grouping into ``Likeness`` classes. Grouping is cheaper above their total.
GROUPING_COST_ROWS, CLASS_COST_ROWS = 100_000, 2


class TreeFormula(NamedTuple):
    """One tree's weight and SQL. The prediction is the model's base plus ``weight * formula`` for each tree."""

    weight: float
    formula: str


def build_tree_formulas(model: TreeModel) -> list[TreeFormula]:
    """Render each tree as a full-precision ``CASE`` expression over the raw factors.

    An unseen level matches no categorical condition. Random forest trees have equal weights. For boosted trees, the
    first has weight 1 and the rest are weighted by the learning rate.
    """
    splits = model.grid.tests().to_pylist()
    nodes = {name: column.tolist() for name, column in model.nodes.items()}
    row_by_node = {
        key: row for row, key in enumerate(zip(nodes["tree"], nodes["node"]))
    }

    def render_subtree(row: int, weight: float) -> str:
        """Render a subtree as SQL. The false branch continues in the same ``CASE``, which halves the nesting."""
        cases = []
        while nodes["slot"][row] >= 0:
            split = splits[nodes["slot"][row]]
            left, right = (
                row_by_node[nodes["tree"][row], nodes[side][row]]
                for side in ("left", "right")
            )
            if split["level"] is None:
                condition, true_child, row = (
                    f"< {_number(split['threshold'])}",
                    left,
                    right,
                )
            else:
                condition, true_child, row = (
                    f"= {_quote_sql_string(split['level'])}",
                    right,
                    left,
                )
            cases.append(
                f"WHEN {_name(split['factor'])} {condition} THEN {render_subtree(true_child, weight)}"
            )
        leaf = _number(nodes["value"][row] / weight)
        return f"CASE {' '.join(cases)} ELSE {leaf} END" if cases else leaf

    roots = [
        row
        for row, tree in enumerate(nodes["tree"])
        if row == 0 or tree != nodes["tree"][row - 1]
    ]
    rate = model.settings.learning_rate
    weights = (
        [1 / len(roots)] * len(roots)
        if model.settings.is_forest
        else [1.0, *[rate] * (len(roots) - 1)]
    )
    return [
        TreeFormula(weight, render_subtree(root, weight))
        for root, weight in zip(roots, weights)
    ]


def build_ensemble_formula(model: TreeModel) -> str:
    """Build the SQL for the ensemble's prediction. It assumes finite numerics and non-null categories."""
    return _balanced_sum_sql(
        [
            _number(model.base),
            *(
                f"{_number(weight)} * {formula}"
                for weight, formula in build_tree_formulas(model)
            ),
        ]
    )


def evaluated(formula: str) -> Column:
    """Return the equivalent of ``F.expr(formula)`` for a formula of any size.

    Wrapping it in a higher-order function makes Spark interpret it, following one path per tree. Otherwise codegen
    would emit all branches as one Java method, which is too large to compile for more than a few trees.
    """
    return F.expr(f"transform(array({formula}), value -> value)[0]")


@dataclass(frozen=True)
class Likeness:
    """Equivalence classes of complete rows that satisfy the same split conditions of a formula.

    Any row can represent its class, and the formula bounds the number of classes. The grouping ``keys`` are derived
    from the SQL text alone.
    """

    numerics: Sequence[str]
    categories: Sequence[str]
    keys: dict[str, Column]

    @classmethod
    def of(
        cls, formula: str, numerics: Sequence[str], categories: Sequence[str]
    ) -> "Likeness":
        def bucketize(name: str) -> Column:
            thresholds = re.findall(
                rf"WHEN {re.escape(_name(name))} < (-?\d+\.?\d*E[+-]?\d+) THEN", formula
            )
            return F.expr(
                binary_search_sql(_name(name), sorted(set(map(float, thresholds))), 0)
            )

        keys = [*map(bucketize, numerics), *map(F.col, categories)]
        return cls(
            numerics, categories, {f"_like_{i}": key for i, key in enumerate(keys)}
        )

    def pays_for(self, rows: DataFrame) -> bool:
        n_rows, n_classes = rows.agg(
            F.count("*"), F.approx_count_distinct(F.xxhash64(*self.keys.values()))
        ).first()
        return n_rows > GROUPING_COST_ROWS + CLASS_COST_ROWS * n_classes

    def classes(self, rows: DataFrame) -> DataFrame:
        """Return one row per class with its keys, levels, row count (``_size``) and the minimum of each numeric."""
        grouped = rows.withColumns(self.keys).groupBy(*self.keys, *self.categories)
        return spread(
            grouped.agg(
                F.count("*").alias("_size"),
                *(F.min(name).alias(name) for name in self.numerics),
            )
        )


def predict_with_formula(
    rows: DataFrame, formula: str, grouping: Likeness, is_complete: Column
) -> DataFrame:
    """Add the formula's value as ``prediction``, null for incomplete rows. ``rows`` should be materialized."""
    if not grouping.pays_for(rows.filter(is_complete)):
        return rows.withColumn("prediction", F.when(is_complete, evaluated(formula)))
    lookup_df = materialize(
        grouping.classes(rows.filter(is_complete)).select(
            *grouping.keys, evaluated(formula).alias("_value")
        )
    )
    joined_df = join_materialised_lookup(
        rows.withColumns(grouping.keys), lookup_df, list(grouping.keys), "left"
    )
    return joined_df.select(
        *rows.columns, F.when(is_complete, F.col("_value")).alias("prediction")
    )


def compute_mean_tree_outputs(
    rows: DataFrame, trees: Sequence[TreeFormula], grouping: Likeness
) -> DataFrame:
    """Return each tree's index and the mean of its formula. ``rows`` should be materialized and complete."""
    outputs = F.posexplode(
        evaluated(f"array({', '.join(tree.formula for tree in trees)})")
    )
    weighted_df = (
        grouping.classes(rows)
        if grouping.pays_for(rows)
        else rows.withColumn("_size", F.lit(1))
    )
    return (
        weighted_df.select("_size", outputs)
        .groupBy("pos")
        .agg(F.expr("sum(_size * col) / sum(_size)"))
    )


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, since parsers limit expression depth and a flat sum adds a level per term."""
    middle = len(terms) // 2
    return (
        " + ".join(terms)
        if len(terms) <= 16
        else f"({_balanced_sum_sql(terms[:middle])}) + ({_balanced_sum_sql(terms[middle:])})"
    )


def _number(value: float) -> str:
    """Format a numeric literal with an exponent so that SQL parses it as a double rather than a decimal."""
    literal = repr(float(value)).upper()
    return literal if "E" in literal else f"{literal}E0"


def _quote_sql_string(level: str) -> str:
    return f"'{''.join(f"' || chr({ord(char)}) || '" if char in NON_PORTABLE_CHARS else char for char in level)}'"


def _name(factor: str) -> str:
    """Quote an identifier with Spark's backticks, but only when required, since quoting varies by SQL dialect."""
    return (
        factor
        if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", factor)
        else f"`{factor.replace('`', '``')}`"
    )

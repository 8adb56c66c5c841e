"""Solve one linear program per DataFrame row.

Callers define each program with Spark expressions in the array columns ``variables`` and ``rules`` (the constraints).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.records import evaluate_once, make_struct
from coilyard.kernels.simplex import INFEASIBLE, OPTIMAL, UNBOUNDED, LinearProgram
from coilyard.operators.partitioning import spread

# A program's options are solved in batches of this size, reusing the basis within each batch as a warm start.
OPTIONS_PER_BATCH = 1024

_SOLUTION_SCHEMA = (
    "struct<status: string, objective: double, option_no: int, values: array<double>>"
)
_SOLUTION_ARROW_TYPE = pa.struct(
    {
        "status": pa.string(),
        "objective": pa.float64(),
        "option_no": pa.int32(),
        "values": pa.list_(pa.float64()),
    }
)

Value = Column | float | None


def variable(
    cost: Value,
    terms: Column,
    upper: Value = None,
    limit_no: Value = None,
    **labels: Column,
) -> Column:
    """Build a non-negative decision variable whose ``terms`` give its constraint coefficients.

    If ``limit_no`` is set, the upper bound is that entry of an option's ``limits``. Labels are passed through unchanged.
    """
    return make_struct(
        **labels,
        cost=_to_double(cost),
        upper=_to_double(upper),
        limit_no=F.lit(limit_no).cast("int"),
        terms=terms,
    )


def term(constraint_name: Column, coef: Value = 1.0) -> Column:
    """Define a variable's coefficient in a constraint. It is ignored if the program has no such constraint."""
    return make_struct(rule=constraint_name, coef=_to_double(coef))


def rule(name: Column, low: Value = None, high: Value = None) -> Column:
    """Build a constraint that bounds the weighted sum of the variables with a term in it. Null means no bound."""
    return make_struct(rule=name, low=_to_double(low), high=_to_double(high))


def _to_double(value: Value) -> Column:
    return F.lit(value).cast("double")


def minimise(programs: DataFrame, key: str) -> DataFrame:
    """Solve each program, adding a ``status`` and, if optimal, the minimum ``objective`` and variable ``values``."""
    default_options = F.array(
        make_struct(fixed_cost=0.0, limits=F.array().cast("array<double>"))
    )
    solved = spread(programs, key).withColumn("_solution", _solve(default_options))
    return solved.select(*programs.columns, "_solution.*").drop("rules", "option_no")


def minimise_over_options(
    programs: DataFrame, options: DataFrame, key: str
) -> DataFrame:
    """Solve each program as in ``minimise``, also selecting the best ``option`` from its rows in ``options``.

    Each option has a ``fixed_cost``, which is added to the objective, and an array of finite ``limits``.
    """
    option = F.struct(*(name for name in options.columns if name != key))
    option_no = F.row_number().over(Window.partitionBy(key).orderBy(option)) - 1
    batches = (
        options.withColumn("_batch", F.floor(option_no / OPTIONS_PER_BATCH))
        .groupBy(key, "_batch")
        .agg(F.sort_array(F.collect_list(option)).alias("_options"))
    )
    rank_window = Window.partitionBy(key).orderBy(
        F.col("status") != UNBOUNDED, F.asc_nulls_last("objective"), "_batch"
    )
    return (
        spread(programs.join(batches.hint("merge"), key, "left"), key, "_batch")
        .withColumn("_solution", _solve(F.col("_options")))
        .select(
            *programs.columns,
            "_batch",
            "_solution.*",
            F.get("_options", "_solution.option_no").alias("option"),
        )
        .withColumn("_rank", F.row_number().over(rank_window))
        .filter(F.col("_rank") == 1)
        .drop("rules", "option_no", "_batch", "_rank")
    )


def _solve(options: Column) -> Column:
    def solve_batch(
        variables: pa.Array, constraints: pa.Array, options: pa.Array
    ) -> pa.Array:
        rows = zip(variables, constraints, options)
        return pa.array(
            [_find_best_option(*(field.values for field in row)) for row in rows],
            _SOLUTION_ARROW_TYPE,
        )

    return evaluate_once(
        F.arrow_udf(solve_batch, _SOLUTION_SCHEMA)("variables", "rules", options)
    )


def _field_to_numpy(
    records: pa.StructArray, name: str, default: float = 0.0
) -> np.ndarray:
    values = records.field(name).to_numpy(zero_copy_only=False)
    return np.where(np.isnan(values), default, values)


def _build_constraint_matrix(
    variables: pa.StructArray, constraints: pa.StructArray
) -> np.ndarray:
    terms = variables.field("terms")
    row_indices = pc.index_in(
        terms.flatten().field("rule"), constraints.field("rule")
    ).fill_null(len(constraints))
    matrix = np.zeros((len(constraints) + 1, len(variables)))
    np.add.at(
        matrix,
        (row_indices.to_numpy(), terms.value_parent_indices().to_numpy()),
        _field_to_numpy(terms.flatten(), "coef"),
    )
    return matrix[:-1]


def _find_best_option(
    variables: pa.StructArray,
    constraints: pa.StructArray,
    options: pa.StructArray | None,
) -> tuple:
    """Search options in order of objective lower bound, tightening the bounds with each solution's reduced costs."""
    best_solution = (INFEASIBLE, None, None, None)
    if options is None:
        return best_solution
    cost = _field_to_numpy(variables, "cost")
    limit_no = _field_to_numpy(variables, "limit_no", -1).astype(int)
    lower = np.concatenate(
        [np.zeros(len(cost)), _field_to_numpy(constraints, "low", -np.inf)]
    )
    upper = np.concatenate(
        [
            _field_to_numpy(variables, "upper", np.inf),
            _field_to_numpy(constraints, "high", np.inf),
        ]
    )
    limited_indices = np.flatnonzero(limit_no >= 0)
    fixed_costs = _field_to_numpy(options, "fixed_cost")
    limits = (
        options.field("limits")
        .flatten()
        .to_numpy()
        .reshape(len(options), -1)[:, limit_no[limited_indices]]
    )

    program = LinearProgram(cost, _build_constraint_matrix(variables, constraints))
    objective_bounds = np.full(len(options), -np.inf)
    cutoff = np.inf
    option_idx = limits.sum(axis=1).argmax()
    while objective_bounds[option_idx] < cutoff:
        upper[limited_indices] = limits[option_idx]
        status, values = program.solve(lower, upper)
        if status == UNBOUNDED:
            return UNBOUNDED, None, None, None
        if status == INFEASIBLE:
            objective_bounds[(limits <= limits[option_idx]).all(axis=1)] = np.inf
        else:
            shadow_prices = np.minimum(program.reduced_costs()[limited_indices], 0.0)
            objective_bounds = np.maximum(
                objective_bounds,
                fixed_costs
                + cost @ values
                + (limits - limits[option_idx]) @ shadow_prices,
            )
            if (objective := fixed_costs[option_idx] + cost @ values) < cutoff:
                best_solution = (OPTIMAL, objective, option_idx, values)
                cutoff = objective - 1e-11 * abs(objective)
        objective_bounds[option_idx] = np.inf
        option_idx = objective_bounds.argmin()
    return best_solution

"""Least squares with factors of any cardinality, whose effects are kept as tables and never collected.

Rows are first aggregated into cells, one per combination of levels. The highest-cardinality factor is then absorbed:
demeaning all other variables within its levels leaves a small dense system in the numerics and the other factors,
with exactly the same solution as the full system (Frisch and Waugh, 1933). Any further factors with too many levels
for the dense system are backfitted: each is absorbed in turn with the others held fixed, until the fit converges.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, all_of, finite
from coilyard.functions.records import make_struct, create_local_df
from coilyard.operators import moments
from coilyard.operators.features import term_value
from coilyard.operators.linear import Design
from coilyard.operators.partitioning import join_materialised_lookup
from coilyard.sources.tables import (
    to_safe_path_segment,
    read_text_file,
    overwrite_table,
    write_text_file,
)
from coilyard.workspace import release, rematerialize, materialize, staged

# Maximum total number of levels that the low-cardinality factors may add to the dense system.
MAX_DENSE_LEVELS = 1000

TOLERANCE = 1e-6
MAX_SWEEPS = 200

# Holds a saved model's intercept and slopes. It is written last.
METADATA_FILE = "effects.json"

# Eigenvalues of the scaled system below this threshold mark directions that the data does not identify.
_RANK_TOLERANCE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge to within its tolerance."""


@dataclass(frozen=True)
class EffectsModel:
    """A model with an intercept, a slope per term, and a table per factor (key columns, ``effect`` and ``n_rows``).

    A term is a numeric, or the product of the numerics that ``products`` lists under its name.
    """

    target: str
    intercept: float
    slopes: dict[str, float]
    effects: dict[str, DataFrame]
    products: dict[str, list[str]] = field(default_factory=dict)

    def explain(self, df: DataFrame) -> DataFrame:
        """Add each ``<factor>_effect``, the ``numeric_part``, and their sum as ``prediction``.

        An unseen level has effect 0. A missing level or numeric makes its component and the prediction null.
        """
        for name, table in self.effects.items():
            keys = table.columns[:-2]
            effect_col = f"{name}_effect"
            df = join_materialised_lookup(
                df, table.select(*keys, F.col("effect").alias(effect_col)), keys, "left"
            )
            df = df.withColumn(
                effect_col,
                F.when(
                    all_of(map(F.isnotnull, keys)), F.coalesce(effect_col, F.lit(0.0))
                ),
            )
        numeric_part = self.intercept + sum_columns(
            slope * math.prod(map(finite, term)) for slope, term in self._terms()
        )
        prediction = sum_columns(
            [*(F.col(f"{name}_effect") for name in self.effects), numeric_part]
        )
        return df.withColumns({"numeric_part": numeric_part, "prediction": prediction})

    def predict(self, df: DataFrame) -> DataFrame:
        return self.explain(df).select(*df.columns, "prediction")

    def formula(self) -> str:
        """Return the prediction as SQL, where ``<factor>_effect`` is the factor table's value for the row's level."""
        terms = (
            " * ".join([f"({slope:.17E})", *term]) for slope, term in self._terms()
        )
        return " + ".join(
            [
                f"{self.intercept:.17E}",
                *terms,
                *(f"{name}_effect" for name in self.effects),
            ]
        )

    def save(self, path: str) -> "EffectsModel":
        """Save the model to a new directory and return the reloaded copy."""
        spark = next(iter(self.effects.values())).sparkSession
        for name, table in self.effects.items():
            overwrite_table(table, f"{path}/effects/{to_safe_path_segment(name)}")
        write_text_file(
            spark,
            f"{path}/{METADATA_FILE}",
            json.dumps(vars(self) | {"effects": list(self.effects)}),
        )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        metadata = json.loads(read_text_file(spark, f"{path}/{METADATA_FILE}"))
        effects = {
            name: spark.read.parquet(f"{path}/effects/{to_safe_path_segment(name)}")
            for name in metadata["effects"]
        }
        return cls(**metadata | {"effects": effects})

    def _terms(self) -> list[tuple[float, list[str]]]:
        return [
            (slope, self.products.get(name, [name]))
            for name, slope in self.slopes.items()
        ]


@dataclass(frozen=True)
class _DenseSystem:
    """The dense system's within-cell scatter matrix, term magnitudes and number of low-cardinality factors."""

    scatter: np.ndarray
    sizes: np.ndarray
    n_narrow: int

    @property
    def values(self) -> list[str]:
        """Column names of the cell means: the numerics first, then the target."""
        return [f"_mean_{i}" for i in range(len(self.scatter))]

    def fitted(self, coefficients: np.ndarray) -> Column:
        """Return the contribution of the numerics and low-cardinality factors to a cell's fitted value."""
        *numerics, _ = self.values
        coefficient_array = F.lit(np.append(coefficients, 0.0))
        level_effects = F.aggregate(
            "_slots", F.lit(0.0), lambda acc, slot: acc + coefficient_array[slot]
        )
        return sum_columns(
            [
                level_effects,
                *(
                    float(slope) * F.col(name)
                    for name, slope in zip(numerics, coefficients)
                ),
            ]
        )


def has_many_levels(df: DataFrame, categories: Sequence[str]) -> bool:
    """Check whether there are too many levels for one dense system, or too many level combinations for one task."""
    if not categories:
        return False
    cells = df.select(*categories).distinct()
    n_cells, *n_levels = cells.agg(
        F.count("*"), *map(F.count_distinct, categories)
    ).first()
    return n_cells > moments.MAX_CELLS or sum(n_levels) > MAX_DENSE_LEVELS


def fit_design(df: DataFrame, design: Design) -> EffectsModel | None:
    """Fit a linear or quadratic design with ``fit_effects``, treating each category as a factor."""
    products = {"*".join(term): list(term) for term in design.terms if len(term) > 1}
    expanded = df.withColumns(
        {name: term_value(term) for name, term in products.items()}
    )
    factors = {name: [name] for name in design.categories}
    model = fit_effects(expanded, design.target, [*design.numerics, *products], factors)
    return model and replace(model, products=products)


def fit_effects(
    df: DataFrame,
    target: str,
    numerics: Sequence[str],
    factors: Mapping[str, Sequence[str]],
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_SWEEPS,
) -> EffectsModel | None:
    """Fit a fixed-effects model to rows without missing values, or return None if ``df`` is empty.

    ``factors`` maps each factor to its key columns. Each factor's effects sum to zero over its levels. If the solution
    is not unique, one of the equivalent fits is returned. Raises ``ConvergenceError`` unless the residuals average 0
    within every level and the predictions converge, both to within ``tolerance`` in the units of the target.
    """
    if not factors:
        raise ValueError("a model without factors is a plain linear one")
    cells, n_rows, scatter, ranges = _aggregate_cells(df, [*numerics, target], factors)
    if not n_rows:
        return None
    dense_levels = _collect_low_cardinality_levels(
        cells, factors, first_slot=len(numerics)
    )
    absorbed_factors = {
        name: list(keys) for name, keys in factors.items() if name not in dense_levels
    }
    level_sizes = [
        level["n_rows"] for levels in dense_levels.values() for level in levels
    ]
    system = _DenseSystem(
        scatter,
        np.append(ranges[:-1] * math.sqrt(n_rows), np.sqrt(level_sizes)),
        len(dense_levels),
    )

    indexed = cells.withColumn("_slots", F.lit([]).cast("array<int>"))
    for name, levels in dense_levels.items():
        indexed = indexed.join(
            F.broadcast(_build_level_table(cells, factors[name], levels, "_slot int")),
            [*factors[name]],
        )
        indexed = indexed.withColumn(
            "_slots", F.array_append("_slots", F.col("_slot"))
        ).drop("_slot")
    effect_cols = {name: f"_effect_{i}" for i, name in enumerate(absorbed_factors)}
    cells = rematerialize(
        cells,
        indexed.withColumns(
            dict.fromkeys([*effect_cols.values(), "_residual", "_moved"], F.lit(0.0))
        ),
    )

    prev_delta = math.nan
    for _ in range(max_sweeps):
        for i, (name, keys) in enumerate(absorbed_factors.items()):
            cells, coefficients = _absorb_factor(
                cells,
                system,
                keys,
                effect_cols[name],
                effect_cols.values(),
                starts_sweep=i == 0,
            )
        delta = (
            cells.agg(F.max("_moved")).first()[0] if len(absorbed_factors) > 1 else 0.0
        )
        # Updates shrink geometrically per sweep, so the tail of that series bounds the remaining change in predictions.
        if (
            delta <= 1e-3 * tolerance
            or delta <= tolerance
            and delta**2 <= tolerance * (prev_delta - delta)
        ):
            break
        prev_delta = delta
    else:
        raise ConvergenceError(
            f"predictions still moved by {delta:g} in sweep {max_sweeps}"
        )
    _check_residuals(cells, factors, tolerance)

    effect_aggs = {
        name: [
            F.max(effect_cols[name]).alias("effect"),
            F.sum("n_rows").alias("n_rows"),
        ]
        for name in absorbed_factors
    }
    tables = {
        name: materialize(cells.groupBy(keys).agg(*effect_aggs[name]))
        for name, keys in absorbed_factors.items()
    }
    for name, levels in dense_levels.items():
        fitted_levels = [
            level | {"effect": coefficients[level["_slot"]]} for level in levels
        ]
        tables[name] = _build_level_table(
            cells, factors[name], fitted_levels, "effect double, n_rows long"
        )
    release(cells)
    means = {
        name: table.agg(F.avg("effect")).first()[0] for name, table in tables.items()
    }
    centred = {
        name: tables[name].withColumn("effect", F.col("effect") - means[name])
        for name in factors
    }
    return EffectsModel(
        target, sum(means.values()), dict(zip(numerics, coefficients.tolist())), centred
    )


def _aggregate_cells(
    df: DataFrame, value_cols: list[str], factors: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, int, np.ndarray, np.ndarray]:
    """Return the materialized cells (``n_rows`` and means), total row count, within-cell scatter and value ranges."""
    keys = list(
        dict.fromkeys(key for factor_keys in factors.values() for key in factor_keys)
    )
    pairs = list(combinations_with_replacement(range(len(value_cols)), 2))
    cells = materialize(
        df.groupBy(keys).agg(
            F.count("*").alias("n_rows"),
            *(F.avg(name).alias(f"_mean_{i}") for i, name in enumerate(value_cols)),
            F.array(
                *(F.covar_pop(value_cols[a], value_cols[b]) for a, b in pairs)
            ).alias("_covariances"),
            F.array(
                *(
                    agg_fn(name).cast("double")
                    for name in value_cols
                    for agg_fn in (F.min, F.max)
                )
            ).alias("_ends"),
        )
    )
    scatter_aggs = (
        F.sum(F.col("n_rows") * F.col("_covariances")[i]) for i in range(len(pairs))
    )
    range_aggs = (
        F.max(F.col("_ends")[2 * i + 1]) - F.min(F.col("_ends")[2 * i])
        for i in range(len(value_cols))
    )
    n_rows, scatter_entries, ranges = cells.agg(
        F.sum("n_rows"), F.array(*scatter_aggs), F.array(*range_aggs)
    ).first()
    scatter, (a, b) = np.zeros((len(value_cols), len(value_cols))), np.transpose(pairs)
    scatter[a, b] = scatter[b, a] = np.array(scatter_entries, float)
    return cells, n_rows, scatter, np.array(ranges, float)


def _collect_low_cardinality_levels(
    cells: DataFrame, factors: Mapping[str, Sequence[str]], first_slot: int
) -> dict[str, list[dict]]:
    """Collect the levels of the factors that fit in the dense system, each with ``n_rows`` and its ``_slot`` index."""
    cardinalities = cells.agg(
        *(F.approx_count_distinct(F.xxhash64(*keys)) for keys in factors.values())
    ).first()
    dense_levels, next_slot = {}, first_slot
    for _, name in sorted(zip(cardinalities, factors))[:-1]:
        free_slots = first_slot + MAX_DENSE_LEVELS - next_slot
        levels = (
            cells.groupBy(*factors[name])
            .agg(F.sum("n_rows").alias("n_rows"))
            .take(free_slots + 1)
        )
        if len(levels) <= free_slots:
            dense_levels[name] = [
                level.asDict() | {"_slot": slot}
                for slot, level in enumerate(sorted(levels), next_slot)
            ]
            next_slot += len(levels)
    return dense_levels


def _build_level_table(
    cells: DataFrame, keys: Sequence[str], levels: list[dict], fields_ddl: str
) -> DataFrame:
    schema = f"{cells.select(*keys).schema.toNullable().toDDL()}, {fields_ddl}"
    names = [*keys, *(field.split()[0] for field in fields_ddl.split(","))]
    return create_local_df(
        cells.sparkSession,
        [tuple(level[name] for name in names) for level in levels],
        schema,
    )


def _absorb_factor(
    cells: DataFrame,
    system: _DenseSystem,
    keys: list[str],
    effect_col: str,
    all_effect_cols: Sequence[str],
    starts_sweep: bool,
) -> tuple[DataFrame, np.ndarray]:
    """Solve for the dense coefficients and one absorbed factor's effects, holding the other absorbed factors fixed.

    The returned cells have these effects in ``effect_col``, their mean ``_residual``, and that residual's cumulative
    absolute change during the sweep in ``_moved``.
    """
    *numerics, target = map(F.col, system.values)
    partial_residual = target - sum_columns(
        F.col(name) for name in all_effect_cols if name != effect_col
    )
    n = F.col("n_rows")
    values = [*numerics, partial_residual]
    value_slots = [*range(len(numerics)), len(system.sizes)]

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    with staged(
        cells.groupBy(keys).agg(F.array(*map(weighted_mean, values)).alias("_centre"))
    ) as level_means:
        centred = (
            make_struct(at=slot, value=values[i] - F.col("_centre")[i])
            for i, slot in enumerate(value_slots)
        )
        entries = F.concat(
            F.array(*centred),
            F.transform("_slots", lambda slot: make_struct(at=slot, value=1.0)),
        )
        cell_vectors = join_materialised_lookup(cells, level_means, keys).select(
            n.alias("weight"), entries.alias("entries")
        )
        # Centred indicators would be dense, so subtract the scaled outer product of each level's counts instead.
        counts = cells.select(*keys, "n_rows", F.explode("_slots").alias("at")).groupBy(
            *keys, "at"
        )
        counts = counts.agg(F.sum(n).cast("double").alias("value")).groupBy(keys)
        level_size = F.sum("value") / system.n_narrow
        level_vectors = counts.agg(
            -1 / level_size, F.collect_list(F.struct("at", "value"))
        ).drop(*keys)
        gram = _sum_outer_products(
            cell_vectors.union(level_vectors), len(system.sizes) + 1
        )
    gram[np.ix_(value_slots, value_slots)] += system.scatter
    coefficients = _solve_normal_equations(gram, system.sizes)

    dense_residuals = cells.withColumn(
        "_gap", partial_residual - system.fitted(coefficients)
    ).drop(effect_col)
    with staged(
        dense_residuals.groupBy(keys).agg(
            weighted_mean(F.col("_gap")).alias(effect_col)
        )
    ) as effects:
        residual = F.col("_gap") - F.col(effect_col)
        delta = F.abs(residual - F.col("_residual")) + (
            0.0 if starts_sweep else F.col("_moved")
        )
        updated = join_materialised_lookup(dense_residuals, effects, keys).withColumns(
            {"_residual": residual, "_moved": delta}
        )
        return (
            rematerialize(cells, updated.drop("_gap", "_covariances", "_ends")),
            coefficients,
        )


def _sum_outer_products(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the outer products of the sparse vectors in ``entries``, weighted by ``weight``."""
    pairs = (
        vectors.withColumn("a", F.explode("entries"))
        .withColumn("b", F.explode("entries"))
        .filter("a.at <= b.at")
    )
    grouped = pairs.groupBy(F.col("a.at").alias("row"), F.col("b.at").alias("column"))
    row, column, total = map(
        np.array,
        grouped.agg(F.expr("sum(weight * a.value * b.value)")).toArrow().columns,
    )
    matrix = np.zeros((size, size))
    matrix[row, column] = matrix[column, row] = total
    return matrix


def _solve_normal_equations(gram: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution (after scaling) of normal equations whose right-hand side is the last column."""
    scale = np.divide(
        1, magnitudes, out=np.zeros(len(magnitudes)), where=magnitudes > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1] * np.outer(scale, scale))
    basis = eigenvectors[:, eigenvalues > _RANK_TOLERANCE]
    return scale * (
        basis
        @ (
            basis.T
            @ (scale * gram[:-1, -1])
            / eigenvalues[eigenvalues > _RANK_TOLERANCE]
        )
    )


def _check_residuals(
    cells: DataFrame, factors: Mapping[str, Sequence[str]], tolerance: float
) -> None:
    bias = F.abs(F.sum(F.col("n_rows") * F.col("_residual")) / F.sum("n_rows")).alias(
        "bias"
    )
    level_biases = reduce(
        DataFrame.union,
        (cells.groupBy(*keys).agg(bias).select("bias") for keys in factors.values()),
    )
    if not (max_bias := level_biases.agg(F.max("bias")).first()[0]) <= tolerance:
        raise ConvergenceError(f"the residuals of a level average {max_bias:g}")

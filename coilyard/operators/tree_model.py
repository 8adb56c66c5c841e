"""Persistence, scoring and Shapley explanations for fitted tree ensembles."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, all_of, is_finite
from coilyard.functions.records import evaluate_once
from coilyard.kernels import leaves
from coilyard.kernels.trees import (
    NODE_COLUMNS,
    SlotLayout,
    EnsembleSettings,
    take_unchecked,
)
from coilyard.operators.partitioning import join_lookup, share, spread
from coilyard.sources.tables import build_overwrite_writer

# Maximum number of approximate quantile bins per numeric factor. Trees split on bin boundaries.
BINS = 32

# Searches score candidates from a precomputed lookup table if the model's grid has at most this many cells.
TABLE_CELLS = 2**20

NODE_SCHEMA = "tree long, node long, left long, right long, slot long, value double, n_rows double"


@dataclass(frozen=True)
class Grid:
    """A model's feature encoding: bin edges for each numeric factor and known levels for each categorical one."""

    cuts: dict[str, list[float]]
    levels: dict[str, list[str]]

    @property
    def factors(self) -> list[str]:
        return [*self.cuts, *self.levels]

    @property
    def layout(self) -> SlotLayout:
        """The slot layout, with one extra slot per categorical factor for unseen levels."""
        return SlotLayout(
            len(self.cuts),
            BINS,
            tuple(len(levels) + 1 for levels in self.levels.values()),
        )

    @property
    def terms(self) -> list[str | None]:
        indicators = (
            [*(f"{name}={level}" for level in levels), None]
            for name, levels in self.levels.items()
        )
        return sum(indicators, list(self.cuts))

    def slot_columns(self) -> list[Column]:
        """Return each factor's slot index as columns ``slot_0``, ``slot_1``, ..., computed in the JVM."""
        offsets = np.searchsorted(
            self.layout.factors, range(len(self.factors))
        ).tolist()
        slots = [
            F.expr(binary_search_sql(f"coalesce(`{name}`, 0D)", cuts, offset))
            for (name, cuts), offset in zip(self.cuts.items(), offsets)
        ]
        for (name, levels), offset in zip(
            self.levels.items(), offsets[len(self.cuts) :]
        ):
            position = F.array_position(F.lit(levels), F.col(name))
            slots.append(
                (offset + F.pmod(position - 1, F.lit(len(levels) + 1))).cast("int")
            )
        return [slot.alias(f"slot_{i}") for i, slot in enumerate(slots)]

    def cell_keys(self, slot_cols: Sequence[str]) -> dict[str, Column]:
        """Bit-pack the named ``slot_columns`` into as few long key columns as possible."""
        bits = len(self.layout.factors).bit_length()
        return {
            f"_key_{key_idx}": sum(
                F.shiftleft(F.col(slot).cast("long"), bits * i)
                for i, slot in enumerate(chunk)
            )
            for key_idx, chunk in enumerate(batched(slot_cols, 63 // bits))
        }

    def slots(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Compute the same indices as ``slot_columns`` for a batch of factor values, with one row per factor."""
        values = dict(zip(self.factors, columns))
        codes = [
            np.searchsorted(cuts, np.asarray(values[name]), "right")
            for name, cuts in self.cuts.items()
        ]
        codes += [
            pc.index_in(values[name], pa.array(levels)).fill_null(len(levels))
            for name, levels in self.levels.items()
        ]
        return (
            np.array(codes)
            + np.searchsorted(self.layout.factors, range(len(codes)))[:, None]
        )

    def place(self, name: str, values: pa.Array | np.ndarray) -> np.ndarray:
        """Encode one factor's values as zero-based bin or level indices.

        Comparing against every bin edge is faster than a binary search.
        """
        if name in self.levels:
            return np.asarray(
                pc.index_in(values, pa.array(self.levels[name])).fill_null(
                    len(self.levels[name])
                )
            )
        return (
            np.less_equal.outer(self.cuts[name], np.asarray(values))
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )

    def tests(self) -> pa.Table:
        """Return each slot's split condition, for consumers of a saved model.

        A condition is either ``factor >= threshold`` or ``factor = level``.
        """
        rows = [
            (name, cut, None)
            for name, cuts in self.cuts.items()
            for cut in [*cuts, *[None] * (BINS - len(cuts))]
        ]
        rows += [
            (name, None, level)
            for name, levels in self.levels.items()
            for level in [*levels, None]
        ]
        schema = pa.schema(
            {"factor": pa.string(), "threshold": pa.float64(), "level": pa.string()}
        )
        return pa.table([list(column) for column in zip(*rows)], schema=schema)


def binary_search_sql(expr: str, cuts: Sequence[float], offset: int) -> str:
    """Build SQL that returns ``offset`` plus the number of ``cuts`` at or below ``expr``. Cuts must be ascending."""
    if not cuts:
        return str(offset)
    middle = len(cuts) // 2
    lower = binary_search_sql(expr, cuts[:middle], offset)
    upper = binary_search_sql(expr, cuts[middle + 1 :], offset + middle + 1)
    return f"IF({expr} < {cuts[middle]!r}D, {lower}, {upper})"


@dataclass(frozen=True)
class TreeModel:
    """An ensemble predicting ``base`` plus one leaf value per tree. Its size depends on the settings, not the data."""

    spark: SparkSession
    target: str
    grid: Grid
    settings: EnsembleSettings
    base: float
    nodes: dict[str, np.ndarray]

    def save(self, path: str) -> "TreeModel":
        """Save the model as a single node table, overwriting any existing one, and return the reloaded copy.

        Raises ``OSError`` unless every value round-trips exactly, which guarantees identical predictions.
        """
        splits = self.grid.tests().take(
            pa.array(self.nodes["slot"], mask=self.nodes["slot"] < 0)
        )
        header = {
            "target": self.target,
            "base": self.base,
            "grid": asdict(self.grid),
            "settings": asdict(self.settings),
        }
        headers = pa.concat_arrays(
            [pa.array([json.dumps(header)]), pa.nulls(len(splits) - 1, pa.string())]
        )
        table = pa.table(
            self.nodes
            | dict(zip(splits.column_names, splits.columns))
            | {"header": headers}
        )
        build_overwrite_writer(
            self.spark.createDataFrame(table).coalesce(1), path
        ).parquet(path)
        reloaded = self.load(self.spark, path)
        nodes_match = all(
            np.array_equal(reloaded.nodes[name], column)
            for name, column in self.nodes.items()
        )
        if not nodes_match or (reloaded.grid, reloaded.base) != (self.grid, self.base):
            raise OSError(
                f"the model read back from {path} differs from the one written"
            )
        return reloaded

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        table = (
            spark.read.schema(f"{NODE_SCHEMA}, header string").parquet(path).toArrow()
        )
        header = json.loads(table["header"].drop_null()[0].as_py())
        grid = Grid(**header["grid"])
        settings = EnsembleSettings(**header["settings"])
        return cls(
            spark,
            header["target"],
            grid,
            settings,
            header["base"],
            to_node_arrays(table),
        )

    @property
    def terms(self) -> list[str]:
        """The numeric factor names, followed by a ``factor=level`` indicator for each known level."""
        return [term for term in self.grid.terms if term]

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return a boosted model truncated to its first ``n_trees`` trees."""
        nodes = {
            name: column[self.nodes["tree"] < n_trees]
            for name, column in self.nodes.items()
        }
        return replace(
            self, settings=replace(self.settings, n_trees=n_trees), nodes=nodes
        )

    def prediction(self) -> Column:
        """Return the prediction column, which is null where any factor is missing."""
        grid = self.grid
        base = self.base
        masks = self.shared_masks

        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(base + leaves.outputs(masks.value, grid.slots(columns)))

        is_complete = all_of(
            [*map(is_finite, grid.cuts), *map(F.isnotnull, grid.levels)]
        )
        return F.when(is_complete, F.arrow_udf(score, "double")(*grid.factors))

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())

    def scorer(self) -> Callable[[pa.RecordBatch, dict[str, np.ndarray]], np.ndarray]:
        """Return an executor-side function that scores a batch under several sets of numeric factor overrides.

        The scores match ``prediction``, with NaN in place of null.
        """
        grid, base, masks, lookup = self.grid, self.base, self.shared_masks, None
        shape = np.bincount(grid.layout.factors)
        offsets = (shape.cumsum() - shape)[:, None]
        if math.prod(shape.tolist()) <= TABLE_CELLS:
            cells = np.indices(shape).reshape(len(shape), -1) + offsets
            lookup = share(self.spark, base + leaves.outputs(masks.value, cells))

        def score(
            batch: pa.RecordBatch, overrides: dict[str, np.ndarray]
        ) -> np.ndarray:
            values = {
                name: overrides[name] if name in overrides else batch[name]
                for name in grid.factors
            }
            codes = np.broadcast_arrays(
                *(grid.place(*item) for item in values.items()), *overrides.values()
            )[: len(values)]
            if lookup:
                scores = take_unchecked(
                    lookup.value, np.ravel_multi_index(codes, shape)
                )
            else:
                slots = np.reshape(codes, (len(codes), -1)) + offsets
                scores = base + leaves.outputs(masks.value, slots).reshape(
                    codes[0].shape
                )
            valid = [
                np.isfinite(arr) if name in grid.cuts else np.asarray(arr.is_valid())
                for name, arr in values.items()
            ]
            return np.where(reduce(np.logical_and, valid), scores, np.nan)

        return score

    def explain(
        self, df: DataFrame, derived_cols: dict[str, Column] | None = None
    ) -> DataFrame:
        """Add ``prediction``, ``expected_value`` and the ``shapley`` values of the ``terms`` to complete rows.

        Rows in the same grid cell have identical values, so each distinct cell is explained only once.
        If given, ``derived_cols`` are computed from ``shapley`` and replace it in the output. With only a few values
        per cell, the lookup table can often be broadcast, which avoids shuffling the rows.
        """
        expected, tables = leaves.shapley_tables(self.grid.layout, self.nodes)
        broadcast_tables = share(self.spark, tables)
        terms = self.grid.terms
        term_indices = [i for i, term in enumerate(terms) if term]
        masks = self.shared_masks

        def explain_cells(*columns: pa.Array) -> pa.Array:
            slots = np.array(columns, dtype=np.intp)
            values = leaves.shapley_values(len(terms), broadcast_tables.value, slots)[
                :, term_indices
            ]
            shapley_lists = pa.ListArray.from_arrays(
                np.arange(len(values) + 1) * len(term_indices), values.ravel()
            )
            outputs = leaves.outputs(masks.value, slots)
            return pa.StructArray.from_arrays(
                [pa.array(outputs), shapley_lists], ["output", "values"]
            )

        binned_df = df.select("*", *self.grid.slot_columns())
        slot_cols = binned_df.columns[len(df.columns) :]
        explanation = F.arrow_udf(
            explain_cells, "struct<output: double, values: array<double>>"
        )(*slot_cols)
        cells_df = spread(binned_df.select(*slot_cols).distinct()).withColumn(
            "_cell", evaluate_once(explanation)
        )
        keys = self.grid.cell_keys(slot_cols)
        value_cols = derived_cols or {"shapley": F.col("shapley")}
        cells_df = cells_df.withColumns(
            keys | {"_output": F.col("_cell.output"), "shapley": F.col("_cell.values")}
        )
        lookup_df = cells_df.withColumns(value_cols).select(
            *keys, "_output", *value_cols
        )
        return join_lookup(
            binned_df.withColumns(keys).drop(*slot_cols), lookup_df, list(keys)
        ).select(
            *df.columns,
            (self.base + F.col("_output")).alias("prediction"),
            F.lit(float(self.base + expected)).alias("expected_value"),
            *value_cols,
        )

    def factor_contributions(self) -> dict[str, Column]:
        """Return each factor's Shapley value from ``explain`` output, summing a categorical factor's indicators."""
        term_factors = [
            *self.grid.cuts,
            *(name for name, levels in self.grid.levels.items() for _ in levels),
        ]
        return {
            name: sum_columns(
                F.get("shapley", i)
                for i, factor in enumerate(term_factors)
                if factor == name
            )
            for name in self.grid.factors
        }

    @cached_property
    def shared_masks(self) -> Broadcast:
        return share(self.spark, leaves.leaf_masks(self.grid.layout, self.nodes))


def to_node_arrays(table: pa.Table) -> dict[str, np.ndarray]:
    sorted_table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
    return {name: sorted_table[name].to_numpy() for name in NODE_COLUMNS}

"""Prepare training data for tree models: encode factors as bin or level indices and quantize the target to integers.

Integer sums do not depend on task completion order, so training is deterministic across reruns.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from coilyard.functions.draws import extend_xxhash64
from coilyard.functions.numeric import bin_index
from coilyard.functions.records import make_struct, explode_records
from coilyard.kernels.trees import EnsembleSettings
from coilyard.operators.cleaning import TRAIN, TUNING
from coilyard.operators.partitioning import task_count
from coilyard.operators.tree_model import BINS, Grid, TreeModel
from coilyard.workspace import checkpoint, persisted, get_workspace_root

# Bin edges are chosen from a histogram with this many equal-width bins. Its counts are exact, so edges are reproducible.
FINE_BINS = 4096
MAX_LEVELS = 2000

# The target's range is quantized to about 2**TARGET_BITS steps.
TARGET_BITS = 30

# Minimum rows needed to justify a separate task, and maximum rows per task.
TASK_ROWS, MAX_TASK_ROWS = 8_000, 2_000_000

# Scanning one level of a single tree is cheap, so a task needs this many rows to justify its overhead.
TREE_TASK_ROWS = 30_000

# Task startup still dominates at that size, so use at most FEW_TREE_TASKS until each has FULL_TREE_TASK_ROWS rows.
FEW_TREE_TASKS, FULL_TREE_TASK_ROWS = 4, 400_000

# Pre-aggregate by grid cell only if the ratio of cells to rows is at most this.
CELL_SHARE = 0.75

# Cap on a row's bootstrap sample count. A Poisson draw exceeds it for fewer than one row in ten billion.
MAX_DRAWS = 12

# Rows per block, chosen so that a block's arrays fit in the CPU cache.
BLOCK_ROWS = 2**15

PARTS = (TRAIN, TUNING)

# Rows sorted by cell: (slot matrix with one column per cell, cell start offsets, row labels, row hashes).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BinnedDataset:
    """Binned training data. ``placed`` holds the slot columns, ``split``, ``hash`` and ``label``.

    ``label`` is the target quantized to steps of ``unit`` above ``low``. ``moments`` maps each split to its row count,
    label sum and sum of squared labels. ``n_cells`` is the approximate number of non-empty grid cells.
    """

    target: str
    grid: Grid
    placed: DataFrame
    low: float
    unit: float
    moments: dict[str, tuple[int, int, int]]
    n_cells: int
    _dealt: dict[str | tuple, DataFrame | RDD] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _dealing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @property
    def spark(self) -> SparkSession:
        return self.placed.sparkSession

    @property
    def slots(self) -> list[str]:
        return self.placed.columns[: len(self.grid.factors)]

    @property
    def rows(self) -> DataFrame:
        """The binned rows, repartitioned once and reused across fits."""
        n_rows = self.count(PARTS)
        return self._deal(
            "rows", self.placed, n_rows, min(task_count(self.spark), n_rows / TASK_ROWS)
        )

    @property
    def cells(self) -> DataFrame:
        """The label count ``n_<split>`` and sum ``sum_<split>`` per non-empty cell, repartitioned once and reused."""
        labels = {
            split: F.when(F.col("split") == split, F.col("label").cast("long"))
            for split in PARTS
        }
        cells = self.placed.groupBy(*self.slots).agg(
            *(F.count(label).alias(f"n_{split}") for split, label in labels.items()),
            *(
                F.coalesce(F.sum(label), F.lit(0)).alias(f"sum_{split}")
                for split, label in labels.items()
            ),
        )
        n_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            estimate_tree_tasks(self.n_cells),
        )
        return self._deal(
            "cells",
            cells.withColumn("hash", F.xxhash64(*self.slots)),
            self.n_cells,
            n_tasks,
        )

    def _deal(self, name: str, df: DataFrame, size: int, n_tasks: float) -> DataFrame:
        """Repartition, sort and checkpoint once per ``name``. The deterministic layout makes MLlib sampling reproducible.

        Large inputs are sorted by cell, so adjacent rows follow the same tree path, which improves CPU cache locality.
        """
        sort_cols = (
            [*reversed(self.slots), "hash"]
            if size > FEW_TREE_TASKS * TREE_TASK_ROWS
            else ["hash"]
        )
        with self._dealing:
            if name not in self._dealt:
                partitioned = df.repartition(
                    math.ceil(max(n_tasks, size / MAX_TASK_ROWS, 1)), "hash"
                )
                self._dealt[name] = checkpoint(
                    partitioned.sortWithinPartitions(sort_cols).drop("hash")
                )
            return self._dealt[name]

    def tickets(self, splits: Sequence[str]) -> DataFrame:
        """Range-partition the given splits by cell and add a sampling key (``ticket``), distinct even for duplicates."""
        partition_cols = [*self.slots, "hash"]
        n_tasks = max(
            task_count(self.spark), math.ceil(self.count(splits) / MAX_TASK_ROWS)
        )
        partitioned = self.placed.filter(
            F.col("split").isin(*splits)
        ).repartitionByRange(n_tasks, *partition_cols)
        duplicate_index = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy("label")
        )
        return partitioned.select(
            *self.slots,
            F.col("label").cast("long"),
            F.xxhash64("hash", duplicate_index).alias("ticket"),
        )

    def blocks(self, splits: Sequence[str], seed: int) -> RDD:
        """Pack ``tickets`` into an RDD with one ``Block`` per ``BLOCK_ROWS`` rows, checkpointed once per splits and seed."""

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(filter(len, batches)):
                for batch in (
                    pa.Table.from_batches(batches)
                    .combine_chunks()
                    .to_batches(BLOCK_ROWS)
                ):
                    yield pa.record_batch(
                        [[pickle.dumps(_batch_to_block(batch))]], ["block"]
                    )

        with self._dealing:
            if (cache_key := (*splits, seed)) not in self._dealt:
                get_workspace_root(self.spark)
                serialized = self._seeded(self.tickets(splits), seed).mapInArrow(
                    serialize_blocks, "block binary"
                )
                with persisted(
                    serialized.rdd.map(lambda row: pickle.loads(row.block))
                ) as blocks:
                    blocks.checkpoint()
                    blocks.count()
                self._dealt[cache_key] = blocks
            return self._dealt[cache_key]

    def _seeded(self, keyed_rows: DataFrame, seed: int) -> DataFrame:
        return keyed_rows.select(
            *self.slots, "label", F.xxhash64("ticket", F.lit(seed))
        )

    def bootstraps(
        self, keyed_rows: DataFrame, settings: EnsembleSettings, trees: Sequence[int]
    ) -> DataFrame:
        """Aggregate each tree's bootstrap sample by cell into a row count ``n_<tree>`` and label sum ``sum_<tree>``."""
        slots = self.slots
        agg_names = [f"{stat}_{tree}" for tree in trees for stat in ("n", "sum")]

        def aggregate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                (_, cell_offsets, labels, hashes), sums = _batch_to_block(batch), []
                for tree in trees:
                    sample_counts = draw_sample_counts(hashes, settings, tree)
                    sums += [
                        np.add.reduceat(sample_counts, cell_offsets),
                        np.add.reduceat(sample_counts * labels, cell_offsets),
                    ]
                yield pa.record_batch(
                    [*batch.select(slots).take(cell_offsets).columns, *sums],
                    [*slots, *agg_names],
                )

        schema = ", ".join(
            [
                *map(" ".join, keyed_rows.select(slots).dtypes),
                *(f"{name} long" for name in agg_names),
            ]
        )
        partial_sums = self._seeded(keyed_rows, settings.seed).mapInArrow(
            aggregate_batches, schema
        )
        cells = partial_sums.repartition(
            estimate_tree_tasks(self.n_cells), *slots
        ).groupBy(slots)
        return cells.agg(
            *(F.expr(f"sum({name}) AS {name}") for name in agg_names)
        ).sortWithinPartitions(slots[::-1])

    @property
    def has_crowded_cells(self) -> bool:
        return self.fewest_tasks > 1 and self.n_cells <= CELL_SHARE * self.count(PARTS)

    def variance_within_cells(self, split: str) -> float:
        """Return the irreducible mean squared error on a split, given that all rows in a cell share one prediction."""
        count, _, sum_squares = self.moments[split]
        explained = F.expr(
            f"sum(CAST(sum_{split} * try_divide(sum_{split}, n_{split}) AS decimal(38, 0)))"
        )
        return max(sum_squares - int(self.cells.agg(explained).first()[0]), 0) / count

    @property
    def fewest_tasks(self) -> int:
        return estimate_tree_tasks(self.count(PARTS))

    def count(self, splits: Sequence[str]) -> int:
        return sum(self.moments[split][0] for split in splits)

    def mean(self, splits: Sequence[str]) -> int:
        return sum(self.moments[split][1] for split in splits) // max(
            self.count(splits), 1
        )

    def rmse(self, split: str, base: int, gain: float) -> float | None:
        """Return the RMSE on a split for a model that reduces the squared error of the constant ``base`` by ``gain``."""
        count, total, sum_squares = self.moments[split]
        squared_error = max(sum_squares - 2 * base * total + count * base**2 - gain, 0)
        return self.unit * math.sqrt(squared_error / count) if count else None

    def model(
        self, settings: EnsembleSettings, base: int, nodes: dict[str, np.ndarray]
    ) -> TreeModel:
        """Build a model in the target's original scale from trees trained on the quantized labels."""
        scaled = nodes | {"value": self.unit * nodes["value"]}
        return TreeModel(
            self.spark,
            self.target,
            self.grid,
            settings,
            self.low + self.unit * base,
            scaled,
        )


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    *slot_arrays, labels, hashes = (column.to_numpy() for column in batch.columns)
    cell_offsets = np.flatnonzero(np.append(True, np.diff(slot_arrays).any(axis=0)))
    return (
        np.array([slots[cell_offsets] for slots in slot_arrays]),
        cell_offsets,
        labels.astype(np.int32),
        hashes,
    )


def draw_sample_counts(
    hashes: np.ndarray, settings: EnsembleSettings, tree: int
) -> np.ndarray:
    """Return the number of times each row is sampled for a tree.

    As in MLlib, random forests draw an independent Poisson count for each row.
    Boosted trees use Bernoulli sampling, so each count is 0 or 1.
    """
    rate = settings.row_share
    cdf = accumulate(
        math.exp(-rate) * rate**count / math.factorial(count)
        for count in range(MAX_DRAWS)
    )
    cdf = cdf if settings.is_forest else [1 - rate]
    thresholds = [
        min(int(probability * 2**64), 2**64 - 1) - 2**63 for probability in cdf
    ]
    exceeds_threshold = np.less.outer(
        thresholds, extend_xxhash64(hashes, np.array([tree], np.int32))
    )
    return exceeds_threshold.view(np.uint8).sum(axis=0, dtype=np.uint8).astype(np.int64)


def estimate_tree_tasks(n_examples: int) -> int:
    """Estimate the number of tasks to use when scanning the examples for a single tree."""
    return math.ceil(
        max(
            min(n_examples / TREE_TASK_ROWS, FEW_TREE_TASKS),
            n_examples / FULL_TREE_TASK_ROWS,
            1,
        )
    )


def fit_grid(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> Grid | None:
    """Fit quantile bins and categorical levels on rows with no missing values. Return None if no rows or factors."""
    n_rows, *ranges = rows.agg(
        F.count("*"), *(F.array(F.min(name), F.max(name)) for name in numeric_cols)
    ).first()
    if not n_rows or not (numeric_cols or categorical_cols):
        return None
    entries = [
        make_struct(factor=name, step=0, level=F.col(name), value=0.0)
        for name in categorical_cols
    ]
    for name, (low, high) in zip(numeric_cols, ranges):
        bucket = bin_index(F.col(name), F.lit(low), F.lit(high), FINE_BINS)
        entries.append(
            make_struct(
                factor=name, step=bucket, level="", value=F.col(name).cast("double")
            )
        )
    histogram = (
        rows.select(explode_records(entries))
        .groupBy("factor", "step", "level")
        .agg(F.count("*").alias("n"), F.min("value").alias("first"))
    )
    buckets = sorted(histogram.take(FINE_BINS * len(numeric_cols) + MAX_LEVELS + 1))
    levels = {
        name: [bucket.level for bucket in buckets if bucket.factor == name]
        for name in categorical_cols
    }
    if sum(map(len, levels.values())) > MAX_LEVELS:
        raise ValueError(f"a tree model takes at most {MAX_LEVELS} levels")
    return Grid(
        {
            name: _compute_bin_edges(
                [bucket for bucket in buckets if bucket.factor == name]
            )
            for name in numeric_cols
        },
        levels,
    )


def _compute_bin_edges(buckets: list[Row]) -> list[float]:
    counts = np.array([bucket.n for bucket in buckets])
    min_values = np.array([bucket.first for bucket in buckets])
    if len(buckets) <= BINS:
        return min_values[1:].tolist()
    bins = (BINS * (counts.cumsum() - counts / 2) / counts.sum()).astype(int)
    return min_values[1:][np.diff(bins) > 0].tolist()


def estimate_cell_count(rows: DataFrame, grid: Grid) -> int:
    """Estimate the number of non-empty grid cells."""
    return rows.agg(F.approx_count_distinct(F.xxhash64(*grid.slot_columns()))).first()[
        0
    ]


def bin_rows(
    rows: DataFrame, target: str, grid: Grid, n_cells: int | None = None
) -> BinnedDataset:
    """Bin materialized rows once for reuse across fits. Without a ``split`` column, all rows are used for training.

    Pass ``n_cells`` to share one ``estimate_cell_count`` result across several targets on the same rows.
    """
    rows = rows if "split" in rows.columns else rows.withColumn("split", F.lit(TRAIN))
    n_cells, (low, high) = (
        n_cells or estimate_cell_count(rows, grid),
        rows.agg(F.min(target), F.max(target)).first(),
    )
    unit = 2.0 ** (math.frexp(high - low)[1] - TARGET_BITS)
    label = F.rint((F.col(target) - low) / unit).alias("label")
    binned = rows.select(
        *grid.slot_columns(), "split", label, F.xxhash64(*rows.columns).alias("hash")
    )
    # Sum the high and low bits of the squared labels separately to avoid overflowing a long.
    int_label = F.col("label").cast("long")
    square_halves = (
        F.shiftright(int_label * int_label, TARGET_BITS),
        int_label * int_label % 2**TARGET_BITS,
    )
    sums = (
        binned.groupBy("split")
        .agg(F.count("*"), F.sum(int_label), *map(F.sum, square_halves))
        .collect()
    )
    moments = {
        split: (count, total, (upper << TARGET_BITS) + lower)
        for split, count, total, upper, lower in sums
    }
    return BinnedDataset(
        target,
        grid,
        binned,
        low,
        unit,
        dict.fromkeys(PARTS, (0, 0, 0)) | moments,
        n_cells,
    )

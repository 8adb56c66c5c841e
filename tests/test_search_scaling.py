"""Vectorized search matches row-based search without materializing a row per candidate."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from coilyard.functions import draws
from coilyard.kernels.trees import NODE_COLUMNS, EnsembleSettings
from coilyard.mill import POWER_SPECS, STANDS, THICKNESSES
from coilyard.operators.tree_model import Grid, TreeModel

NOMINAL_DIMENSIONS = dict(
    zip(["larg", *THICKNESSES], [1000, 30, 18, 12, 8.5, 6.2, 4.7, 3.8, 3.4])
)


def make_synthetic_coils(count: int) -> list[dict]:
    rng = np.random.default_rng(1)
    coil_dimensions = (
        {
            name: round(nominal * rng.uniform(0.9, 1.1), 1)
            for name, nominal in NOMINAL_DIMENSIONS.items()
        }
        for _ in range(count)
    )
    return [
        {"coil_id": i, "mill": "m", "metal": "abc"[i % 3]} | dimensions
        for i, dimensions in enumerate(coil_dimensions)
    ]


@pytest.fixture(scope="module")
def models(spark) -> list[TreeModel]:
    """Build synthetic decision-stump ensembles that predict power slightly below each stand's cap."""
    rng, tree_models = np.random.default_rng(0), []
    for spec, base in zip(
        POWER_SPECS, [*(stand.power_cap - 0.4 for stand in STANDS), 40.0]
    ):
        thresholds = {
            name: np.unique(
                (NOMINAL_DIMENSIONS[name] * np.linspace(0.8, 1.2, 31)).round(1)
            ).tolist()
            for name in spec.numerics
        }
        grid = Grid(thresholds, {"metal": ["a", "b"]})
        nodes = []
        for tree_id, slot in enumerate(rng.integers(len(grid.layout.factors), size=30)):
            nodes += [(tree_id, 0, 1, 2, slot, 0.0, 2.0)]
            nodes += [
                (tree_id, node_id, -1, -1, -1, rng.normal(0, 0.05), 1.0)
                for node_id in (1, 2)
            ]
        columns = dict(zip(NODE_COLUMNS, map(np.array, zip(*nodes))))
        tree_models.append(
            TreeModel(spark, spec.name, grid, EnsembleSettings(30, 1), base, columns)
        )
    return tree_models


@pytest.mark.parametrize("seed", [0, -7, 2**40])
def test_vectorized_uniform_draws_match_spark_expression(spark, seed):
    salts = ["", "x", "esort_1", "épaisseur de sortie no. 12"]
    keys_df = spark.range(20).select(F.xxhash64("id").alias("key"))
    expected = keys_df.select(
        "key", *(draws.uniform_draw(seed, salt, "key") for salt in salts)
    ).toPandas()
    assert np.array_equal(
        draws.uniform_draws(seed, salts, expected.key.to_numpy()),
        expected.iloc[:, 1:].T,
    )

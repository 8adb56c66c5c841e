"""Connected components over integer node ids, for duplicate clusters of any size and shape."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.partitioning import join_lookup
from coilyard.workspace import rematerialize, materialize

EDGE_SCHEMA = "high long, low long"


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Contract ``high``-to-``low`` edges until each non-root node has one edge, to the smallest id in its component.

    Each iteration redirects every edge to the smallest neighbour of its low endpoint, then each task contracts its
    local edges. These are the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations is
    logarithmic in component size. Edges are grouped by their high endpoint, which a task emits at most once per batch.
    The join is salted so that the many edges into the root of a large component do not skew one partition.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        redirected = join_lookup(edges, min_neighbours, ["low"], "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        adjacency = redirected.groupBy("high").agg(F.collect_set("low").alias("lows"))
        edges = rematerialize(
            edges, adjacency.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
    return edges


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for high, lows in (batch.columns for batch in batches):
        edges = np.stack(
            [
                high.take(lows.value_parent_indices()).to_numpy(),
                lows.flatten().to_numpy(),
            ]
        )
        yield pa.record_batch([*contract_to_stars(edges)], ["high", "low"])


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        explode_records(
            [
                make_struct(node=F.col("high"), is_leaf=True),
                make_struct(node=F.col("low"), is_leaf=False),
            ]
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0

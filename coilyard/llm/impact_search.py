"""Exact top-k inner product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

A posting's impact is its vector component, quantised to a few significant bits. Postings with the same dimension and
impact form a segment, and segments are added to the accumulators in descending order of magnitude. The remaining change
in a row's score is bounded by the query norm times the norm of the row's residual. A query terminates early once these
bounds leave only a few top-k candidates, which are then rescored exactly.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. A task searches one
shard for one block of queries, and only each shard's top-k rows per query are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import is_finite, array_sum_by
from coilyard.functions.records import evaluate_once
from coilyard.llm.frames import deduplicate_by_key
from coilyard.operators.partitioning import spread
from coilyard.workspace import materialize

SCALE = 256
TOP = 5
IMPACT_BITS = 5

# Size limits: vector components per shard and per query block, and accumulators a task holds in memory at once.
SHARD_CELLS = 2**20
BLOCK_CELLS = 2**21
ACCUMULATORS = 2**21

# Small tables are split into up to one shard per core, subject to this minimum number of rows per shard.
FEWEST_SHARD_ROWS = 1000

# A query terminates early once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 16

_SHARD = """shard int, vec_ids array<long>, vectors array<array<long>>,
    impacts array<double>, dimensions array<int>, postings array<array<int>>"""


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded index with one row per shard, holding its ids, its vectors and its segments in traversal order."""

    shards: DataFrame
    n_shards: int


def to_integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, mapping each ``embedding`` component x to ``floor(scale * x)``.

    Drops rows with a null id and vectors that are null, contain a null or non-finite component, or are large enough
    for a score to overflow 64 bits. Rows are deduplicated by id, and extra columns are ignored.
    """
    all_finite = F.forall("embedding", lambda x: is_finite(x))
    rows = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding").filter(all_finite),
        "vec_id",
    )
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    squared_norm = array_sum_by("vector", lambda x: x.cast("double") * x)
    return rows.select("vec_id", evaluate_once(vector).alias("vector")).filter(
        squared_norm < 2.0**63 * (1 - 1e-9)
    )


def build_index(vectors: DataFrame) -> ImpactIndex:
    """Build an index from the output of ``to_integer_vectors``. Shorter vectors are padded with trailing zeros."""
    n_rows, width = _matrix_shape(vectors)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows * width / SHARD_CELLS),
        min(n_cores, n_rows // FEWEST_SHARD_ROWS),
        1,
    )
    sharded = spread(vectors.withColumn("shard", _dealt(n_shards)), "shard")
    return ImpactIndex(
        materialize(sharded.groupBy("shard").applyInArrow(_index_shard, _SHARD)),
        n_shards,
    )


def search(
    index: ImpactIndex, queries: DataFrame, top_k: int = TOP, skip_own: bool = True
) -> DataFrame:
    """Return the ``top_k`` rows per query by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` comes from ``to_integer_vectors``. Ranks start at 1, and ties go to the smaller id. If there are fewer
    than ``top_k`` indexed rows, all are returned. ``skip_own`` excludes the row with the query's own id. The result is
    empty if there are no queries or the index is empty.
    """
    n_blocks = max(math.ceil(math.prod(_matrix_shape(queries)) / BLOCK_CELLS), 1)
    tile_keys = ["shard", "block"]
    shards = index.shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiled_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(index.n_shards - 1)))
    )
    tiled_queries = tiled_queries.withColumn("block", _dealt(n_blocks))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            np.zeros((3, 0), np.int64),
            *(_search_shard(shard, block, top_k, skip_own) if len(shard) else []),
        ]
        return pa.table([*np.hstack(results)], ["query_id", "vec_id", "score"])

    tiles = (
        spread(shards, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(spread(tiled_queries, *tile_keys).groupBy(*tile_keys))
    )
    shard_results = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= top_k)


def _matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, width or 1


def _dealt(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=width or 1)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


def quantise(components: np.ndarray) -> np.ndarray:
    """Round each component to ``IMPACT_BITS`` significant bits, so outliers do not reduce the precision of others."""
    mantissa, exponent = np.frexp(components)
    return np.ldexp(np.rint(mantissa * 2**IMPACT_BITS), exponent - IMPACT_BITS)


def build_segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each segment's impact, dimension and posting list, by descending magnitude. Zeros have no postings."""
    rows, dimensions = (indices.astype(np.int32) for indices in np.nonzero(vectors))
    impacts = quantise(vectors[rows, dimensions])
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(
        (np.diff(dimensions, prepend=-1) != 0) | (np.diff(impacts, prepend=0) != 0)
    )
    return (
        impacts[starts],
        dimensions[starts],
        pa.ListArray.from_arrays(np.append(starts, len(rows)), rows),
    )


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    columns = [rows[name].combine_chunks() for name in ("vec_id", "vector")]
    list_cols = (
        pa.ListArray.from_arrays([0, len(array)], array)
        for array in [*columns, *build_segments(_to_padded_matrix(columns[1]))]
    )
    return pa.table(
        [rows["shard"][:1], *list_cols],
        ["shard", "vec_ids", "vectors", "impacts", "dimensions", "postings"],
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, top_k: int, skip_own: bool
) -> Iterator[np.ndarray]:
    """Yield each query's top-k results in the shard as a three-row matrix of query id, vector ids and exact scores."""
    names = ("vec_ids", "vectors", "impacts", "dimensions", "postings")
    ids, vectors, *segments = (shard[name][0].values for name in names)
    ids = ids.to_numpy()
    vectors = _to_padded_matrix(vectors)
    for batch in block.combine_chunks().to_batches(max(ACCUMULATORS // len(ids), 1)):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_padded_matrix(batch["vector"], vectors.shape[1])
        # With skip_own, request one extra result because the query's own row may be in the top k.
        for query_idx, rows in find_top_k_candidates(
            vectors, *segments, queries, top_k + skip_own
        ):
            rows = rows[ids[rows] != query_ids[query_idx]] if skip_own else rows
            scores = vectors[rows] @ queries[query_idx]
            best = np.argsort(-scores, kind="stable")[:top_k]
            yield np.stack(
                [
                    np.full(len(best), query_ids[query_idx]),
                    ids[rows[best]],
                    scores[best],
                ]
            )


def find_top_k_candidates(
    vectors: np.ndarray,
    impacts: np.ndarray,
    dimensions: np.ndarray,
    postings: pa.Array,
    queries: np.ndarray,
    top_k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index with ascending row indices guaranteed to include its ``top_k`` results and any ties.

    Early termination is checked each time the sum of the remaining squared impacts halves, and after the last segment.
    """
    impacts = np.asarray(impacts)
    dimensions = np.asarray(dimensions)
    offsets = postings.offsets.to_numpy()
    posting_rows = postings.values.to_numpy().astype(np.intp)
    remaining_energy = (impacts**2 * np.diff(offsets))[::-1].cumsum()[::-1]
    n_halvings = np.log2(remaining_energy[:1] / remaining_energy).astype(int)
    stage_bounds = [
        0,
        *(1 + np.flatnonzero(np.diff(n_halvings))).tolist(),
        len(impacts),
    ]

    residuals = vectors.astype(float)
    active_queries = np.arange(len(queries))
    weights, norms = np.ascontiguousarray(queries.T, np.float32), np.linalg.norm(
        queries, axis=1
    ).astype(np.float32)
    accumulators = np.zeros((len(vectors), len(queries)), np.float32)
    # Widen the score bounds to cover the worst-case float32 rounding error.
    rounding_error = (
        4
        * (vectors.shape[1] + 4)
        * np.finfo(np.float32).eps
        * np.linalg.norm(residuals, axis=1)
    )
    for start, end in pairwise(stage_bounds):
        for segment in range(start, end):
            rows = posting_rows[offsets[segment] : offsets[segment + 1]]
            dimension = dimensions[segment]
            accumulators[rows] += np.float32(impacts[segment]) * weights[dimension]
            residuals[rows, dimension] -= impacts[segment]
        error_bound = np.outer(
            norms,
            (np.linalg.norm(residuals, axis=1) + rounding_error).astype(np.float32),
        )
        scores = np.ascontiguousarray(accumulators.T)
        kth = max(len(vectors) - top_k, 0)
        threshold = np.partition(scores - error_bound, kth, axis=1)[:, [kth]]
        is_candidate = scores + error_bound >= threshold
        is_done = (is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * top_k) | (
            end == len(impacts)
        )
        yield from zip(
            active_queries[is_done], map(np.flatnonzero, is_candidate[is_done])
        )
        if is_done.all():
            return
        active_queries = active_queries[~is_done]
        norms = norms[~is_done]
        weights, accumulators = (
            matrix.compress(~is_done, axis=1) for matrix in (weights, accumulators)
        )

"""Near-duplicate grouping with SimHash, using pigeonring filtering to generate candidates (Qin and Xiao, 2018).

The 64 bits of a fingerprint form a ring of m segments. If two fingerprints differ in at most d bits, there is a start
segment from which every chain of k consecutive segments has at most k * d / m differing bits. The chain's prefix is
the bucket key, the remainder prunes candidate pairs within a bucket, and only the remaining pairs get the full Hamming
distance check. No step introduces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_struct
from coilyard.llm.batches import batched_text_udf, rebatch_by_key
from coilyard.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from coilyard.llm.frames import deduplicate_by_key
from coilyard.llm.lookups import join_sparse
from coilyard.operators.partitioning import join_lookup, broadcast_if_small
from coilyard.workspace import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Buckets with more fingerprints than this are split on additional bits before pairwise comparison.
BUCKET_FINGERPRINTS = 1_000

# Per-task buffer sizes: shingle hashes before they are summed, and edges before they are contracted.
HELD_HASHES = 2**15
HELD_LINKS = 2**20


@dataclass(frozen=True)
class PigeonringLayout:
    """Fingerprint segments and per-chain distance budgets for a given maximum Hamming distance."""

    max_distance: int

    @property
    def n_segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        segments = {(start + offset) % self.n_segments for offset in range(length)}
        return sum(
            1 << bit for bit in range(BITS) if bit * self.n_segments // BITS in segments
        )

    def longest_chain(self, budget: int) -> int:
        """Return the maximum chain length whose share of ``max_distance``, rounded down, is within ``budget``."""
        return max(
            k
            for k in range(self.n_segments + 1)
            if k * self.max_distance // self.n_segments <= budget
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return the (start, mask) pairs that define the bucket keys.

        Two fingerprints with a viable chain from a start match under one of that start's masks: the chain's leading
        segments are equal, and at most one of the segments that raise its budget to one can differ.
        """
        exact_length = self.longest_chain(0)
        one_bit_length = self.longest_chain(1)
        return [
            (start, self.chain(start, one_bit_length) & ~self.chain(start + skipped, 1))
            for start in range(self.n_segments)
            for skipped in range(exact_length, one_bit_length)
        ]

    def checks(self) -> list[tuple[int, np.ndarray]]:
        """Return each budget not enforced by the bucket keys, with the mask of its longest chain from every start."""
        lengths = {
            budget: self.longest_chain(budget) for budget in range(1, self.max_distance)
        }
        return [
            (
                budget,
                np.array(
                    [self.chain(start, length) for start in range(self.n_segments)],
                    np.uint64,
                ),
            )
            for budget, length in lengths.items()
        ]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is treated as a single
    shingle. A null text or a text with no words has fingerprint zero.
    """
    return batched_text_udf(
        lambda texts: [_fingerprint(value, shingle_words) for value in texts], "long"
    )(text)


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, HELD_HASHES), "<u8")):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int.from_bytes(np.packbits(bit_votes > 0), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each ``doc_id`` with the ``fingerprint`` of its ``text`` and its ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is labelled with its
    minimum id. Null and empty texts have fingerprint zero, which is matched like any other. Rows are deduplicated by
    id, rows with a null id are dropped, and extra columns are ignored. Long texts are not truncated. Empty input
    returns an empty result.
    """
    return _group_documents(
        deduplicate_by_key(docs, "doc_id"), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    duplicates = materialize(
        _group_documents(docs, shingle_words, max_distance)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_sparse(docs, duplicates, "doc_id", "left_anti")


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Identical fingerprints are aggregated before the shuffle, so exact duplicates are searched as a single row.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("n_docs")
        )
    )
    if max_distance:
        roots = connected_components(
            _find_near_duplicate_edges(
                nodes.drop("n_docs"), PigeonringLayout(max_distance)
            )
        )
        nodes = nodes.join(roots.toDF("node", "root"), "node", "left")
    else:
        nodes = nodes.withColumn("root", F.col("node"))
    duplicate_roots = nodes.filter("n_docs > 1 OR root < node").select(
        "fingerprint", F.least("root", "node").alias("root")
    )
    return join_lookup(fingerprints, duplicate_roots, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def _find_near_duplicate_edges(nodes: DataFrame, layout: PigeonringLayout) -> DataFrame:
    """Return at most one edge per bucket member, preserving the connectivity of all pairs within the distance."""
    keys = [
        make_struct(start=start, mask=F.expr(f"{np.uint64(mask).view(np.int64)}L"))
        for start, mask in layout.keys()
    ]
    members = nodes.select("*", F.inline(F.array(*keys))).select(
        F.xxhash64(
            "start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        ).alias("bucket"),
        "start",
        "fingerprint",
        F.col("node").cast("long"),
    )
    checks = layout.checks()
    max_distance = layout.max_distance

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "bucket"):
            yield pa.record_batch(
                [*_find_bucket_edges(buckets, checks, max_distance)], ["high", "low"]
            )

    bounded = _split_oversized_buckets(members, max_distance)
    return (
        bounded.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_partition_edges, EDGE_SCHEMA)
        .distinct()
    )


def _split_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Repeatedly split oversized buckets, keeping every near-duplicate pair together in at least one sub-bucket.

    The bits that vary within an oversized bucket are assigned round-robin to ``max_distance + 1`` masks, so by the
    pigeonhole principle a pair matches under at least one. Each mask keys its own sub-buckets, with fewer varying bits.
    """
    split_masks = F.expr(f"""transform(sequence(0, {max_distance}), hand -> aggregate(
                filter(filter(sequence(0, {BITS - 1}), bit -> bit_get(varying, bit) = 1),
                       (bit, turn) -> turn % {max_distance + 1} = hand),
                0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")
    completed = []
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("n"), varying_bits.alias("varying")
        )
        is_oversized = (F.col("n") > BUCKET_FINGERPRINTS) & (
            F.bit_count("varying") > max_distance
        )
        oversized = materialize(
            bucket_stats.filter(is_oversized).select(
                "bucket", split_masks.alias("hands")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, completed, members)
        oversized = broadcast_if_small(oversized)
        completed.append(members.join(oversized, "bucket", "left_anti"))
        exploded = members.join(oversized, "bucket").withColumn(
            "mask", F.explode("hands")
        )
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = materialize(
            exploded.select(sub_bucket.alias("bucket"), *members.columns[1:])
        )


def _find_bucket_edges(
    buckets: pa.Table, checks: list[tuple[int, np.ndarray]], max_distance: int
) -> np.ndarray:
    """Compare all pairs within each bucket by increasing row offset, and contract the matching edges to stars."""
    bucket_ids, starts, fingerprints, nodes = (
        column.to_numpy() for column in buckets.columns
    )
    fingerprints = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
    active_rows = np.arange(len(bucket_ids))
    offset = 1
    edges = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    while len(
        active_rows := active_rows[active_rows + offset < bucket_ends[active_rows]]
    ):
        candidates = active_rows
        diff_bits = fingerprints[active_rows] ^ fingerprints[active_rows + offset]
        for budget, chain_masks in checks:
            within_budget = (
                np.bitwise_count(diff_bits & chain_masks[starts[candidates]]) <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        edges.append(np.stack([nodes[candidates], nodes[candidates + offset]]))
        offset = offset + 1
        n_buffered = n_buffered + len(candidates)
        if n_buffered > HELD_LINKS:
            edges = [contract_to_stars(np.hstack(edges))]
            n_buffered = 0
    return contract_to_stars(np.hstack(edges))

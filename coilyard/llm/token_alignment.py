"""Align the output of two tokenizers, A and B, by byte offset and count the aligned token id pairs.

Token boundaries common to both tokenizers split a text into groups, and two tokens are linked if their byte ranges
overlap. The ``twins`` lookup array maps each A id to the B id with identical bytes. Every one-to-one group is a pair of
identical tokens, which each task counts in a dense vector the size of A's vocabulary. Only links from the remaining
groups are shuffled as pairs, after map-side aggregation. Texts are encoded once, and counting shuffles neither the
texts nor their token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.llm import batches
from coilyard.llm.encoders import Encoder
from coilyard.llm.lookups import join_sparse
from coilyard.operators.partitioning import join_lookup, share
from coilyard.workspace import materialize, staged

# Broadcast counts for up to this many of the most frequent pairs (at most 32 MB). Rarer pairs are looked up by a join.
SHARED_PAIRS = 1_900_000

# Encode several slices at once, since encoding benefits from words that repeat across them.
_SLICE_BYTES, _ENCODED_SLICES = 2**20, 16

_NO_TWIN = -1
_PARTIAL_COUNTS = "twins array<long>, pair array<long>, n_documents array<long>"
_FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@dataclass(frozen=True)
class Alignment:
    """Alignment results: ``documents`` has one row per input row, and ``pairs`` one per distinct linked id pair."""

    documents: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class _Tokens:
    """One tokenizer's flattened ``ids`` for a batch, with document offsets (``bounds``) and token end byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, packed: pa.Array, encoder: Encoder) -> "_Tokens":
        ids, offsets = batches.from_binary_array(
            pa.concat_arrays([packed.cast(pa.large_binary())]), encoder.id_type
        )
        return cls(
            ids,
            offsets,
            pc.binary_length(encoder.token_bytes).to_numpy().take(ids).cumsum(),
        )


class _Links:
    """Ordered alignment links for a batch. Each link spans the bytes up to the next token boundary in A or B."""

    def __init__(self, documents: pa.RecordBatch, a: Encoder, b: Encoder):
        self.documents, self.b_size = documents, b.size
        self.a = _Tokens.of(documents["a"], a)
        self.b = _Tokens.of(documents["b"], b)
        self.ending = np.zeros(self.a.ends.max(initial=0) + 1, np.uint8)
        self.ending[self.a.ends] = 1
        self.ending[self.b.ends] |= 2
        end_offsets = np.flatnonzero(self.ending)
        self.sides = self.ending[end_offsets]
        self.bounds = np.searchsorted(
            end_offsets, np.append(0, self.a.ends)[self.a.bounds], "right"
        )
        is_a_end = self.sides & 1
        is_b_end = self.sides >> 1
        self.a_id = self.a.ids.take(is_a_end.cumsum(dtype=np.int64) - is_a_end).astype(
            np.int64
        )
        self.b_id = self.b.ids.take(is_b_end.cumsum(dtype=np.int64) - is_b_end)

    @cached_property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.documents)), np.diff(self.bounds))

    @cached_property
    def pair(self) -> np.ndarray:
        return self.a_id * self.b_size + self.b_id

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, values.cumsum())[self.bounds])

    def once_per_document(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the link values selected by ``mask`` in ascending order, deduplicated within each document."""
        keys = np.sort(values[mask] * len(self.documents) + self.document[mask])
        return keys[np.diff(keys, prepend=-1) != 0] // len(self.documents)

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each document's groups as ``a1,a2|b1;a3|b2,b3``, using the lookup table from ``_build_id_strings``."""
        a_group_ends, b_group_ends = (
            self.ending[side.ends] == 3 for side in (self.a, self.b)
        )
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (a_group_ends, b_group_ends)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        offsets = self.a.bounds + self.b.bounds
        string_indices = np.empty(len(is_a), np.int32)
        string_indices[is_a] = 4 * self.a.ids.astype(np.int32) + a_group_ends
        string_indices[~is_a] = 4 * self.b.ids.astype(np.int32) + 2 * b_group_ends
        string_indices[offsets[1:][np.diff(offsets) > 0] - 1] += 1
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, id_strings.take(string_indices)), ""
        )


def match_identical_tokens(a: Encoder, b: Encoder) -> np.ndarray:
    """Map each A id to the B id with identical bytes, or -1 if there is none.

    If several match, such as a letter and its byte-fallback token, the highest id is used.
    """
    b_id_by_bytes = {
        token: token_id for token_id, token in enumerate(b.token_bytes.to_pylist())
    }
    return np.array(
        [b_id_by_bytes.get(token, _NO_TWIN) for token in a.token_bytes.to_pylist()],
        np.int32,
    )


def align_tokens(docs: DataFrame, a: Encoder, b: Encoder) -> Alignment:
    """Align both encodings of each row's ``text``, with a space prepended and no truncation.

    ``pairs`` has each linked ``a_id`` and ``b_id`` with its document frequency, ``n_documents``. ``is_best`` marks the
    most frequent pair for each A id, including ties. ``documents`` has ``doc_id`` and:

    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    - ``n_best``: the number of links with ``is_best``, and ``count_sum``: the sum of ``n_documents`` over all links;
    - ``groups``: the A and B ids of every group in order, formatted as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or does not round-trip through both tokenizers gets zero counts and empty ``groups``.
    Every row is treated as a document, including duplicates and rows with a null id. Extra columns are ignored, and
    empty input returns empty results.
    """
    # Use mapInArrow for every pass. A UDF would start separate Python workers, adding to memory usage.
    doc_id_field = f"doc_id {docs.select('doc_id').dtypes[0][1]}"
    texts = docs.select("doc_id", F.try_validate_utf8("text")).toDF("doc_id", "text")
    encoded = texts.mapInArrow(
        partial(_encode_partition, a, b), f"{doc_id_field}, a binary, b binary"
    )
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()))
    pairs = _count_pairs(encoded, a, b)

    # Ties fall on the same side of the threshold, so the count alone determines whether a pair is broadcast or joined.
    threshold = _broadcast_count_threshold(pairs)
    frequent_pairs = (
        pairs.filter(F.col("n_documents") > threshold)
        .select("pair", "n_documents", "is_best")
        .toArrow()
    )
    broadcast_pairs = share(
        docs.sparkSession,
        [np.array(column) for column in frequent_pairs.sort_by("pair").columns],
    )
    rare_columns = {"rare_best": F.lit(0), "rare_sum": F.lit(0)}
    if threshold:
        rare_links = encoded.mapInArrow(
            partial(_find_rare_links, a, b, broadcast_pairs), "row long, pair long"
        )
        rare_totals = rare_links.join(
            pairs.filter(F.col("n_documents") <= threshold).hint("merge"), "pair"
        ).groupBy("row")
        rare_totals = materialize(
            rare_totals.agg(
                F.count_if("is_best").alias("rare_best"),
                F.sum("n_documents").alias("rare_sum"),
            )
        )
        encoded = join_sparse(encoded, rare_totals, "row", "left")
        rare_columns = {
            name: F.coalesce(name, default) for name, default in rare_columns.items()
        }

    schema = f"{doc_id_field}, {' long, '.join(_FIGURES)} long, groups string"
    documents = encoded.withColumns(rare_columns).mapInArrow(
        partial(_summarise_alignments, a, b, broadcast_pairs), schema
    )
    return Alignment(
        documents,
        pairs.select(
            "a_id", (F.col("pair") % b.size).alias("b_id"), "n_documents", "is_best"
        ),
    )


def _encode_partition(
    a: Encoder, b: Encoder, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text with both tokenizers, validating and yielding the packed ids one slice at a time."""
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    for docs in (
        batch[rows]
        for batch in parts
        for rows in batches.slices(batch["text"], _ENCODED_SLICES * _SLICE_BYTES)
    ):
        prefixed_texts = pc.binary_join_element_wise(
            empty, docs["text"].cast(pa.large_binary()).fill_null(empty), space
        )
        encodings = [(encoder.encode(prefixed_texts), encoder) for encoder in (a, b)]
        pa.default_memory_pool().release_unused()
        for rows in batches.slices(prefixed_texts, _SLICE_BYTES):
            packed = _pack_if_lossless(
                prefixed_texts[rows],
                [(ids[rows], encoder) for ids, encoder in encodings],
            )
            yield pa.record_batch([docs["doc_id"][rows], *packed], ["doc_id", "a", "b"])


def _pack_if_lossless(
    prefixed_texts: pa.Array, encodings: list[tuple[pa.Array, Encoder]]
) -> list[pa.Array]:
    """Pack each tokenizer's ids as binary. A row is empty unless all encodings decode to its space-prefixed text."""
    packed = []
    empty = pa.scalar(b"", pa.large_binary())
    is_lossless = pc.binary_length(prefixed_texts).to_numpy() > 1
    for id_lists, encoder in encodings:
        ids, offsets = (
            id_lists.flatten(),
            id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py(),
        )
        token_bytes = pa.LargeListArray.from_arrays(
            offsets, encoder.token_bytes.take(ids)
        )
        is_lossless &= np.array(
            pc.equal(pc.binary_join(token_bytes, empty), prefixed_texts)
        )
        packed.append(batches.to_binary_array(ids.to_numpy(), offsets))
    return [pc.if_else(is_lossless, ids, empty).cast(pa.binary()) for ids in packed]


def _align_batches(
    parts: Iterator[pa.RecordBatch], a: Encoder, b: Encoder
) -> Iterator[_Links]:
    return (
        _Links(batch[rows], a, b)
        for batch in parts
        for rows in batches.slices(batch["a"], _SLICE_BYTES)
    )


def _count_pairs(encoded: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Return each linked ``pair``, encoded as one integer key, with its ``a_id``, ``n_documents`` and ``is_best``."""
    spark = encoded.sparkSession
    a_to_b = match_identical_tokens(a, b)
    total = F.sum("n_documents").alias("n_documents")
    with staged(
        encoded.select("a", "b").mapInArrow(
            partial(_count_partition_pairs, a, b, a_to_b), _PARTIAL_COUNTS
        )
    ) as partials:
        identical_counts = partials.select(
            F.posexplode("twins").alias("a_id", "n_documents")
        ).filter("n_documents > 0")
        pair_lookup = spark.createDataFrame(
            pa.table(
                {"a_id": range(a.size), "pair": np.arange(a.size) * b.size + a_to_b}
            )
        )
        identical_counts = (
            identical_counts.groupBy("a_id")
            .agg(total)
            .join(pair_lookup, "a_id")
            .select("pair", "n_documents")
        )
        other_counts = (
            partials.select(F.inline(F.arrays_zip("pair", "n_documents")))
            .groupBy("pair")
            .agg(total)
        )
        counts = identical_counts.union(other_counts).withColumn(
            "a_id", F.expr(f"pair DIV {b.size}")
        )
        with staged(counts) as counts:
            with_max = join_lookup(
                counts,
                counts.groupBy("a_id").agg(F.max("n_documents").alias("highest")),
                ["a_id"],
            )
            return materialize(
                with_max.withColumn("is_best", F.expr("n_documents = highest")).drop(
                    "highest"
                )
            )


def _count_partition_pairs(
    a: Encoder, b: Encoder, twins: np.ndarray, parts: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield one row per partition: a dense count vector for identical tokens, and the other pairs with their counts."""
    identical_counts = np.zeros(a.size, np.int64)
    pairs = np.zeros(0, np.int64)
    counts = np.zeros(0, np.int64)
    for links in _align_batches(parts, a, b):
        # Identical tokens can also overlap in larger groups. Use the vector there too, or a document could count twice.
        is_identical = twins[links.a_id] == links.b_id
        identical_counts += np.bincount(
            links.once_per_document(links.a_id, is_identical), minlength=a.size
        )
        batch_pairs, batch_counts = np.unique(
            links.once_per_document(links.pair, ~is_identical), return_counts=True
        )
        pairs, inverse = np.unique(np.append(pairs, batch_pairs), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, batch_counts)).astype(np.int64)
    yield pa.record_batch(
        {"twins": [identical_counts], "pair": [pairs], "n_documents": [counts]}
    )


def _broadcast_count_threshold(pairs: DataFrame) -> int:
    """Return a count exceeded by at most ``SHARED_PAIRS`` pairs: 0 if all pairs fit, else a power of two minus one."""
    n_pairs = 0
    for bit_length, count in sorted(
        pairs.groupBy(F.length(F.bin("n_documents"))).count().collect(), reverse=True
    ):
        if (n_pairs := n_pairs + count) > SHARED_PAIRS:
            return 2**bit_length - 1
    return 0


def _look_up_pairs(
    known: Broadcast, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's count and ``is_best`` flag, or 0 and false for pairs missing from the broadcast."""
    sorted_pairs, counts, is_best = known.value
    encoded = pa.array(pairs).dictionary_encode()
    unique_pairs = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()
    positions = np.searchsorted(sorted_pairs, unique_pairs)
    hits = np.flatnonzero(positions < len(sorted_pairs))
    hits = hits[sorted_pairs[positions[hits]] == unique_pairs[hits]]
    results = np.zeros((2, len(unique_pairs)), np.int64)
    results[:, hits] = counts[positions[hits]], is_best[positions[hits]]
    return results[0].take(inverse), results[1].take(inverse)


def _find_rare_links(
    a: Encoder, b: Encoder, known: Broadcast, parts: Iterator[pa.RecordBatch]
) -> Iterator:
    for links in _align_batches(parts, a, b):
        is_rare = _look_up_pairs(known, links.pair)[0] == 0
        row_ids = links.documents["row"].take(links.document[is_rare])
        yield pa.record_batch({"row": row_ids, "pair": links.pair[is_rare]})


def _build_id_strings(size: int) -> pa.Array:
    """Build four strings per id, one per suffix: id separator, end of A side, end of B side and end of document."""
    ids = pa.array(np.arange(size).repeat(4)).cast(pa.string())
    return pc.binary_join_element_wise(
        ids, pa.array([",", "|", ";", ""]).take(np.tile(np.arange(4), size)), ""
    )


def _summarise_alignments(
    a: Encoder, b: Encoder, known: Broadcast, parts: Iterator[pa.RecordBatch]
) -> Iterator:
    id_strings = _build_id_strings(max(a.size, b.size))
    for links in _align_batches(parts, a, b):
        (counts, is_best), documents = (
            _look_up_pairs(known, links.pair),
            links.documents,
        )
        metrics = [
            np.diff(links.a.bounds),
            np.diff(links.b.bounds),
            links.per_document(links.sides == 3),
            np.diff(links.bounds),
            links.per_document(is_best) + documents["rare_best"].to_numpy(),
            links.per_document(counts) + documents["rare_sum"].to_numpy(),
        ]
        yield pa.record_batch(
            [documents["doc_id"], *metrics, links.groups(id_strings)],
            ["doc_id", *_FIGURES, "groups"],
        )

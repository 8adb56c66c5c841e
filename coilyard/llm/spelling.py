"""Spelling variant detection: map each likely misspelling to a much more frequent word at edit distance one.

Letters are hashed to a reduced alphabet, which keeps a word's full one-edit neighbourhood small regardless of the
original alphabet size (Boytsov, 2011). Neighbourhoods are joined to the reduced vocabulary, and candidates are verified
on the original strings. Only neighbours that pass a Bloom filter of the vocabulary are shuffled. When many words share
a reduced form, they are joined on deletion hashes of the original strings to avoid a cross product on the skewed key.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import positions
from coilyard.llm import batches
from coilyard.llm.frames import null_to_empty
from coilyard.llm.lookups import split_by_bloom_filter
from coilyard.operators.partitioning import join_materialised_lookup, spread
from coilyard.workspace import rematerialize, materialize

# ASCII letters and the upper range of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 6
MIN_COUNT = 5

# Minimum ratio of the preferred form's frequency to the variant's frequency.
FORM_RATIO = 5

N_SYMBOLS = 8

# Maximum number of words sharing a reduced form that a word is compared with directly.
BUCKET_WORDS = 64

# Reduced words are keyed by a polynomial hash modulo 2 ** 64. The base is odd so that shifts are invertible.
_BASE = 0x9E3779B97F4A7C15
_FORWARD = np.uint64(_BASE)
_BACKWARD = np.uint64(pow(_BASE, -1, 2**64))

_GENERATED_BYTES = 2**16


def word_occurrences(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    A null or empty ``text`` produces no rows, long texts are not truncated, and input rows are not deduplicated.
    Extra columns are ignored.
    """
    matches = F.regexp_extract_all(
        null_to_empty("text"), F.lit(f"{LETTER}{{{max(min_length, 1)},}}"), 0
    )
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    word = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(
        ascii_lowercased
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = FORM_RATIO,
) -> DataFrame:
    """Return one row per ``word`` of at least ``min_length`` code points that occurs ``n >= min_count`` times.

    - ``n_near``: the number of these words at Levenshtein distance exactly one, measured in code points;
    - ``form`` and ``form_n``: the most frequent such neighbour and its count, or null unless that count is at least
      ``form_ratio`` times the word's;
    - ``root``: the last word in the chain of forms, or the word itself if it has no form.

    Frequency ties are broken by ascending code-point order. Null and empty words are dropped, there is no maximum word
    length, and extra columns are ignored. Empty input returns an empty result.
    """
    if form_ratio <= 1:
        raise ValueError(
            "form_ratio must exceed 1, or two words could be each other's form"
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Combining the length and count checks in one predicate stops Catalyst from computing every occurrence twice.
    frequent = word_counts.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= max(min_length, 1)
    )
    vocabulary = materialize(
        frequent.withColumn("reduced", F.arrow_udf(_hash_reduced_words, "long")("word"))
    )

    top_neighbour = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other"))
    neighbour_stats = (
        find_one_edit_pairs(vocabulary)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), top_neighbour.alias("best"))
    )
    has_form = -F.col("best.rarity") >= form_ratio * F.col("n")
    word_forms = materialize(
        vocabulary.join(neighbour_stats.hint("merge"), "word", "left").select(
            "word",
            F.when(has_form, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.rarity")).alias("form_n"),
        )
    )
    with_roots = word_forms.join(
        _resolve_chain_roots(word_forms).hint("merge"), "form", "left"
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pair each ``word`` in a materialized vocabulary with every ``other`` one edit away and its count, ``other_n``."""
    bucket_sizes = vocabulary.groupBy("reduced").count()
    members = vocabulary.join(bucket_sizes.hint("merge"), "reduced").withColumnsRenamed(
        {"word": "other", "n": "other_n"}
    )
    is_oversized = F.col("count") > BUCKET_WORDS
    # Represent each oversized bucket in the join by a single placeholder row with a null word.
    targets = (
        members.filter(~is_oversized)
        .unionByName(bucket_sizes.filter(is_oversized), allowMissingColumns=True)
        .drop("count")
    )

    neighbourhoods = spread(vocabulary.select("word")).mapInArrow(
        _with_neighbours, "word string, neighbours array<long>"
    )
    bloom_hits, _ = split_by_bloom_filter(
        neighbourhoods.select("word", F.explode("neighbours").alias("reduced")),
        vocabulary,
        "reduced",
    )
    candidates = bloom_hits.join(targets.hint("merge"), "reduced").drop("reduced")
    is_one_edit = (F.col("word") != F.col("other")) & (
        F.levenshtein("word", "other", 1) == 1
    )
    if bucket_sizes.filter(is_oversized).count() == 0:
        return candidates.filter(is_one_edit)

    candidates = materialize(candidates.filter(F.col("other").isNull() | is_one_edit))
    probe_words = candidates.filter(F.col("other").isNull()).select("word").distinct()
    probe_hashes = probe_words.withColumn(
        "rest", _deletion_hashes("word", shortened=-1, whole=-2)
    )
    target_hashes = members.filter(is_oversized).withColumn(
        "rest", _deletion_hashes("other", shortened=-2, whole=-1)
    )
    oversized_matches = probe_hashes.join(target_hashes.hint("merge"), "rest").filter(
        is_one_edit
    )
    return candidates.dropna(subset="other").union(
        oversized_matches.select(candidates.columns)
    )


def _deletion_hashes(word: str, shortened: int, whole: int) -> Column:
    """Explode a word into join keys: hashes of each single-letter deletion, with and without position, and of the word.

    Two words one edit apart share exactly one key if the ``shortened`` and ``whole`` tags are swapped between them.
    """

    def delete_at(position: Column) -> Column:
        return F.overlay(word, F.lit(""), position + 1, 1)

    indices = positions(F.length(word))
    substitution_keys = F.transform(indices, lambda i: F.xxhash64(delete_at(i), i))
    deletion_keys = F.array_distinct(
        F.transform(indices, lambda i: F.xxhash64(delete_at(i), F.lit(shortened)))
    )
    return F.explode(
        F.concat(
            substitution_keys, deletion_keys, F.array(F.xxhash64(word, F.lit(whole)))
        )
    )


def _resolve_chain_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that has a form itself. Counts grow geometrically, so chains are short."""
    edges = word_forms.dropna(subset="form").select(
        F.col("word").alias("root"), F.col("form").alias("next")
    )
    referenced_forms = word_forms.select(F.col("form").alias("root")).hint("merge")
    edges = materialize(edges.join(referenced_forms, "root", "left_semi"))
    roots = materialize(edges.toDF("form", "root").withColumn("has_moved", F.lit(True)))
    while not roots.filter("has_moved").isEmpty():
        joined = join_materialised_lookup(roots, edges, ["root"], "left")
        updated_columns = F.coalesce("next", "root").alias("root"), F.col(
            "next"
        ).isNotNull().alias("has_moved")
        roots = rematerialize(roots, joined.select("form", *updated_columns))
    return roots.drop("has_moved")


def _symbols_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each word length, yield the row indices and a matrix of 1-based reduced-alphabet symbols."""
    code_points, offsets = batches.to_code_points(batches.to_python_strings(words))
    lengths = np.diff(offsets) - 1
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, (
            1 + code_points[offsets[rows, None] + 1 + np.arange(length)] % N_SYMBOLS
        ).astype(np.uint64)


def _prefix_hashes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's prefix hashes, from the empty prefix to the full word, and the weight of each position."""
    weights = _FORWARD ** np.arange(symbols.shape[1] + 1, dtype=np.uint64)
    return np.pad(symbols * weights[:-1], [(0, 0), (1, 0)]).cumsum(axis=1), weights


def _hash_reduced_words(words: pa.Array) -> pa.Array:
    hashes = np.zeros(len(words), np.uint64)
    for rows, symbols in _symbols_by_length(words):
        hashes[rows] = _prefix_hashes(symbols)[0][:, -1]
    return pa.array(hashes.view(np.int64))


def edit_neighbourhood_hashes(symbols: np.ndarray) -> pa.Array:
    """Return the distinct hashes of every single substitution, deletion or insertion for equal-length reduced words."""
    prefixes, weights = _prefix_hashes(symbols)
    suffixes = prefixes[:, -1:] - prefixes
    weighted_symbols = (
        np.arange(1, N_SYMBOLS + 1, dtype=np.uint64)[:, None, None] * weights
    )
    substitutions = prefixes[:, :-1] + suffixes[:, 1:] + weighted_symbols[:, :, :-1]
    deletions = prefixes[:, :-1] + suffixes[:, 1:] * _BACKWARD
    insertions = prefixes + suffixes * _FORWARD + weighted_symbols
    hashes = np.sort(
        np.hstack([*substitutions, deletions, *insertions]).view(np.int64), axis=1
    )
    is_first = np.pad(
        hashes[:, 1:] != hashes[:, :-1], [(0, 0), (1, 0)], constant_values=True
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_first.sum(axis=1).cumsum()), hashes[is_first]
    )


def _with_neighbours(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (words,) in (batch.columns for batch in parts):
        for chunk in (words[rows] for rows in batches.slices(words, _GENERATED_BYTES)):
            for rows, symbols in _symbols_by_length(chunk):
                yield pa.record_batch(
                    [chunk.take(rows), edit_neighbourhood_hashes(symbols)],
                    ["word", "neighbours"],
                )

"""Exact edit-distance similarity joins between queries (``questions``) and entries, without a cross join.

Each entry is split into ``max_distance + 1`` n-grams, so any match contains at least one of them unchanged and near its
original position (Li et al., 2011). The inverted index is keyed by n-gram, position and entry length, and each query
probes only the compatible keys. A hot key, such as a town name, is split: removing its n-gram from both strings leaves
them within the same distance, so the remainder is indexed recursively under that key. Any remaining hot keys are
salted to distribute them across tasks.
"""

from functools import reduce
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import evaluate_once
from coilyard.operators.partitioning import (
    join_lookup,
    join_materialised_lookup,
    spread,
)
from coilyard.workspace import materialize

# Keys with more entries are split up to MAX_SPLITS times. Each split multiplies their entries by the n-gram count.
KEY_ENTRIES = 128
MAX_SPLITS = 2


def similar_pairs_with_digit_blocking(
    questions: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Run ``similar_pairs`` with blocking, for strings that often differ only in digits, such as street addresses.

    Removing digits never increases the edit distance, so the distinct digit-free stems are matched first and only
    strings with matching stems are compared. Entries with a high-frequency stem are indexed with their digits.
    """
    query_stems = materialize(
        questions.select("text", F.translate("text", digits, "").alias("asked"))
    )
    entry_stems = materialize(
        entries.select("label", F.translate("label", digits, "").alias("stem"))
    )
    stems = materialize(
        entry_stems.groupBy("stem").agg((F.count("*") > KEY_ENTRIES).alias("is_common"))
    )
    stem_pairs = similar_pairs(
        query_stems.select("asked").distinct().toDF("text"),
        stems.selectExpr("stem label"),
        max_distance,
    )
    stem_pairs = materialize(
        join_materialised_lookup(
            stem_pairs.selectExpr("text AS asked", "label AS stem"), stems, ["stem"]
        )
    )
    entry_stems = join_materialised_lookup(entry_stems, stems, ["stem"])

    labels_by_stem = (
        entry_stems.filter("NOT is_common")
        .groupBy("stem")
        .agg(F.collect_list("label").alias("labels"))
    )
    probes = spread(
        join_materialised_lookup(
            query_stems, stem_pairs.filter("NOT is_common"), ["asked"]
        ),
        "text",
    )
    candidates = join_lookup(probes, labels_by_stem, ["stem"]).select(
        "text", F.explode("labels").alias("label")
    )
    pairs = _filter_by_edit_distance(candidates, max_distance)
    if stem_pairs.filter("is_common").isEmpty():
        return pairs
    common_stem_queries = join_lookup(
        query_stems,
        stem_pairs.filter("is_common").select("asked").distinct(),
        ["asked"],
    )
    return pairs.union(
        similar_pairs(
            common_stem_queries, entry_stems.filter("is_common"), max_distance
        )
    )


def similar_pairs(
    questions: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    """Return all pairs of query ``text`` and entry ``label`` with a Levenshtein ``distance`` up to ``max_distance``.

    Input strings must be distinct and non-null.
    """
    if max_distance < 0:
        raise ValueError("a distance cannot be negative")
    query_df = questions.selectExpr(
        "text", "text AS rest", "0L AS key", "int(NULL) AS size"
    )
    entry_df = entries.selectExpr(
        "label", "label AS rest", "0L AS key", "int(NULL) AS size"
    )
    probes, postings = [], []
    for depth in range(MAX_SPLITS + 1):
        entry_df = _explode_ngrams(entry_df, max_distance, may_shift=False)
        block_counts = materialize(
            entry_df.groupBy("key").agg(
                F.ceil(F.count("*") / KEY_ENTRIES).cast("int").alias("n_blocks")
            )
        )
        entry_df = materialize(
            join_materialised_lookup(entry_df, block_counts, ["key"])
        )
        query_df = materialize(
            join_materialised_lookup(
                _explode_ngrams(query_df, max_distance, may_shift=True),
                block_counts,
                ["key"],
            )
        )
        should_split = (F.col("n_blocks") > 1) & (depth < MAX_SPLITS)
        probes.append(
            query_df.filter(~should_split).selectExpr(
                "text", "key", "explode(sequence(0, n_blocks - 1)) AS block"
            )
        )
        postings.append(
            entry_df.filter(~should_split).selectExpr(
                "label", "key", "pmod(hash(label), n_blocks) AS block"
            )
        )
        if block_counts.filter(should_split).isEmpty():
            break
        query_df, entry_df = (
            df.filter(should_split).drop("n_blocks") for df in (query_df, entry_df)
        )

    candidates = join_lookup(
        spread(reduce(DataFrame.union, probes)),
        reduce(DataFrame.union, postings),
        ["key", "block"],
    )
    return _filter_by_edit_distance(candidates, max_distance).distinct()


def _filter_by_edit_distance(candidates: DataFrame, max_distance: int) -> DataFrame:
    scored_pairs = candidates.select(
        "text",
        "label",
        evaluate_once(F.levenshtein("text", "label", max_distance)).alias("distance"),
    )
    return scored_pairs.filter("distance >= 0")


def _explode_ngrams(df: DataFrame, max_distance: int, may_shift: bool) -> DataFrame:
    """Explode ``rest`` into one row per n-gram, with a child ``key``, the remainder and the entry's remaining ``size``.

    If any n-gram is unchanged, there is an unchanged one with no more edits than n-grams on each side of it. This
    bounds how far a query must shift each n-gram in either direction. The shifts also determine the entry's length.
    """
    shift_structs = [
        f"struct({gram_index} AS number, {shift_before} AS before, {shift_after} AS after)"
        for gram_index in range(max_distance + 1)
        for shift_before in range(-gram_index, gram_index + 1)
        for shift_after in range(
            gram_index - max_distance, max_distance - gram_index + 1
        )
        if may_shift or shift_before == shift_after == 0
    ]
    entry_length = F.col("length") - F.col("before") - F.col("after")

    def get_gram_offset(gram_index: Column) -> Column:
        return F.floor(entry_length * gram_index / (max_distance + 1)).cast("int")

    start = get_gram_offset(F.col("number"))
    gram_length = get_gram_offset(F.col("number") + 1) - start
    position = start + F.col("before") + 1
    in_bounds = (
        (entry_length >= 0)
        & (position >= 1)
        & (position + gram_length <= F.col("length") + 1)
    )
    exploded = df.withColumn("length", F.length("rest")).selectExpr(
        "*", f"inline(array({', '.join(shift_structs)}))"
    )
    return exploded.filter(
        in_bounds & (F.coalesce("size", entry_length) == entry_length)
    ).select(
        *df.drop("rest", "key", "size").columns,
        F.overlay("rest", F.lit(""), position, gram_length).alias("rest"),
        F.xxhash64(
            "key", entry_length, "number", F.substring("rest", position, gram_length)
        ).alias("key"),
        (entry_length - gram_length).alias("size"),
    )

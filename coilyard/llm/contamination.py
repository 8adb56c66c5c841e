"""Benchmark decontamination: join passages to benchmark items on rare n-grams and score pairs by local alignment.

A seed is a pair of words that are adjacent or one word apart, in either the item or the document, so it still matches
when every other word is changed. A seed is rare if its words are unlikely to co-occur by chance, given their individual
corpus frequencies. The n-gram's own frequency is not used, because a widely leaked item would make its n-grams look
common and go undetected. As long as the seeds and candidate documents can be broadcast, only seed hits are shuffled.
Otherwise, the n-grams and texts that pass the corresponding Bloom filter are shuffled too.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.records import evaluate_once
from coilyard.llm.frames import deduplicate_by_key, null_to_empty
from coilyard.llm.lookups import join_sparse, split_by_bloom_filter
from coilyard.operators.partitioning import join_materialised_lookup, fits_broadcast
from coilyard.workspace import materialize

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"

# Matching ignores case, punctuation and whitespace. In unspaced scripts, each character counts as a word.
TERM_PATTERN = rf"[a-z0-9]++(?![^\x00-\x7F])|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"

# Allowed distances between the two words of a seed. A single-word item is its own seed, with distance 0.
SEED_GAPS = (1, 2)

# Maximum probability of a random seed hit per corpus word. Seeds in the rarer half of their item are kept regardless.
MAX_SEED_PROBABILITY = 1e-7

# A candidate passage needs MIN_HITS seed hits, or one more if its item has at least MANY_SEEDS seeds. Hits belong to
# the same passage while their consecutive alignment diagonals are at most MAX_DRIFT words apart.
MIN_HITS, MANY_SEEDS = 2, 24
MAX_DRIFT = 32

MATCH, MISMATCH, GAP = 2, -1, -1

# A leak must score at least as high as a verbatim copy of half its item, with that length clamped to 8-13 words.
MIN_SIMILARITY = 0.5
FEWEST_WORDS, ENOUGH_WORDS = 8, 13

_POSITION_BITS = 32


def _terms(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(null_to_empty(text_col)), F.lit(TERM_PATTERN), 0
    )


def _places(df: DataFrame, gaps: Sequence[int], *keep_cols: str) -> DataFrame:
    """Explode ``terms`` to one row per ``place`` and ``gap``, hashing words ``first`` and ``second`` into ``gram``."""
    positions = df.select(
        *keep_cols, "terms", F.posexplode("terms").alias("place", "first")
    )
    positions = positions.withColumn("gap", F.explode(F.lit(list(gaps)))).filter(
        "place + gap < size(terms)"
    )
    second = F.when(F.col("gap") > 0, F.get("terms", F.col("place") + F.col("gap")))
    return (
        positions.withColumn("second", second)
        .withColumn("gram", F.xxhash64("first", "second"))
        .drop("terms")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end positions in the passage.

    Each cell packs its score into the high bits and its alignment's start position into the low bits, so only one
    matrix row is kept in memory. Gaps along a row are computed as a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    match, mismatch, gap = (score << _POSITION_BITS for score in (MATCH, MISMATCH, GAP))
    row = initial_row
    gap_penalties = initial_row * gap
    best = (0, 0, 0)
    for term in item:
        next_row = np.maximum(row + gap, initial_row)
        np.maximum(
            next_row[1:],
            row[:-1] + np.where(passage == term, match, mismatch),
            out=next_row[1:],
        )
        row = np.maximum.accumulate(next_row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _POSITION_BITS)
        if score > best[0]:
            best = score, start, end
    return best


def _align_passages(items: pa.Array, passages: pa.Array) -> pa.Array:
    alignments = [
        smith_waterman(*(terms.values.to_numpy() for terms in pair))
        for pair in zip(items, passages)
    ]
    return pa.array(
        alignments, pa.struct(dict.fromkeys(["score", "start", "end"], pa.int32()))
    )


def _term_counts(corpus: DataFrame, items: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each word ``hash``, using partial aggregation before the shuffle.

    If the benchmark vocabulary can be broadcast, all other words are counted together under a null hash.
    """
    term = F.explode("terms").alias("term")
    item_vocab = materialize(
        items.select(term).select(F.xxhash64("term").alias("hash")).distinct()
    )
    if not fits_broadcast(item_vocab):
        return corpus.select(term).groupBy(F.xxhash64("term").alias("hash")).count()
    joined = corpus.select(term).join(
        F.broadcast(item_vocab), F.xxhash64("term") == F.col("hash"), "left"
    )
    return joined.groupBy("hash").count()


def _select_seed_ngrams(corpus: DataFrame, items: DataFrame) -> DataFrame:
    """Return the rare n-grams of each ``item`` and their ``offset``, excluding any with a word not in the corpus."""
    term_counts = materialize(_term_counts(corpus, items))
    n_terms = term_counts.agg(F.sum("count")).first()[0] or 1

    ngrams = _places(items, (0, *SEED_GAPS), "item", "n_words").filter(
        "gap > 0 OR n_words = 1"
    )
    hashes = F.transform(
        F.array_compact(F.array("first", "second")), lambda term: F.xxhash64(term)
    )
    log_prob = F.sum(F.log(F.col("count") / n_terms).cast("decimal(12, 6)"))
    candidates = (
        join_materialised_lookup(
            ngrams.withColumn("hash", F.explode(hashes)), term_counts, ["hash"]
        )
        .groupBy("gram", "gap", "item", "n_words", F.col("place").alias("offset"))
        .agg(log_prob.alias("log_chance"), F.count("*").alias("n_found"))
        .filter("n_found = least(n_words, 2)")
    )
    with_counts = candidates.join(ngrams.groupBy("gram").count(), "gram")
    with_probs = with_counts.withColumn("chance", F.exp("log_chance") * F.col("count"))
    item_window = Window.partitionBy("item")
    ranked = with_probs.withColumn(
        "rank", F.percent_rank().over(item_window.orderBy("chance"))
    )
    seeds = ranked.filter(
        (F.col("chance") <= MAX_SEED_PROBABILITY) | (F.col("rank") <= 0.5)
    )
    n_seeds = F.count("*").over(item_window)
    required_hits = F.when(n_seeds >= MANY_SEEDS, MIN_HITS + 1).otherwise(
        F.least(n_seeds, F.lit(MIN_HITS))
    )
    return seeds.select(
        "gram", "item", "n_words", "offset", required_hits.alias("needed")
    )


def _find_seed_hits(corpus: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find every seed occurrence in the corpus. A shuffle join salts the hot seeds of widely leaked items."""
    gaps = SEED_GAPS if seeds.filter("n_words = 1").isEmpty() else (0, *SEED_GAPS)
    ngrams = _places(corpus, gaps, "doc_id").select("doc_id", "place", "gram")
    if fits_broadcast(seeds):
        return ngrams.join(F.broadcast(seeds), "gram")
    candidates, _ = split_by_bloom_filter(ngrams, seeds, "gram")
    return join_materialised_lookup(materialize(candidates), seeds, ["gram"])


def _extract_candidate_passages(hits: DataFrame) -> DataFrame:
    """Return each candidate ``doc_id`` with its ``passages``: the word ranges around each cluster of an item's hits."""
    diagonals = hits.groupBy(
        "doc_id", "item", "n_words", "needed", F.expr("place - offset").alias("origin")
    ).count()
    diagonal_window = Window.partitionBy("doc_id", "item").orderBy("origin")
    flagged = diagonals.withColumn(
        "opens", F.col("origin") - F.lag("origin").over(diagonal_window) > MAX_DRIFT
    )
    clusters = flagged.withColumn("cluster", F.count_if("opens").over(diagonal_window))
    start = F.greatest(F.min("origin") - MAX_DRIFT, F.lit(0))
    length = F.max("origin") + F.col("n_words") + MAX_DRIFT - start
    passage = F.struct("item", start.alias("first"), length.alias("length"))
    return (
        clusters.groupBy("doc_id", "item", "n_words", "needed", "cluster")
        .agg(passage.alias("passage"), F.sum("count").alias("n_hits"))
        .filter("n_hits >= needed")
        .groupBy("doc_id")
        .agg(F.collect_list("passage").alias("passages"))
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    corpus = texts.select("doc_id", evaluate_once(_terms("text")).alias("terms"))
    items = benchmark.groupBy(_terms("text").alias("terms")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(
        items.withColumns({"item": F.xxhash64("terms"), "n_words": F.size("terms")})
    )
    candidates = materialize(
        _extract_candidate_passages(
            _find_seed_hits(corpus, materialize(_select_seed_ngrams(corpus, items)))
        )
    )

    def hash_terms(terms: Column | str) -> Column:
        return F.transform(terms, lambda term: F.xxhash64(term))

    passages = (
        join_sparse(texts, candidates, "doc_id")
        .select(
            "doc_id",
            "passages",
            evaluate_once(hash_terms(_terms("text"))).alias("terms"),
        )
        .select("doc_id", "terms", F.inline("passages"))
        .select(
            "doc_id",
            "item",
            "first",
            F.slice("terms", F.col("first") + 1, F.col("length")).alias("passage"),
        )
    )
    pairs = join_materialised_lookup(
        passages, items.withColumn("terms", hash_terms("terms")), ["item"]
    )
    align_udf = F.arrow_udf(_align_passages, "struct<score: int, start: int, end: int>")
    aligned = pairs.select(
        "doc_id",
        "item_id",
        "n_words",
        "first",
        F.inline(F.array(align_udf("terms", "passage"))),
    )
    n_words = F.col("n_words")
    required_words = F.least(
        F.greatest(min_similarity * n_words, F.lit(FEWEST_WORDS)),
        F.lit(ENOUGH_WORDS),
        n_words,
    )
    return aligned.filter(F.col("score") >= MATCH * required_words).select(
        "doc_id",
        "item_id",
        (F.col("score") / (MATCH * n_words)).alias("similarity"),
        (F.col("first") + F.col("start")).alias("start_word"),
        (F.col("first") + F.col("end")).alias("end_word"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """For each ``doc_id``, report whether its ``text`` is ``contaminated`` by the ``text`` of a benchmark item.

    ``leaks`` lists the matches, best first. Each has a ``similarity`` (its alignment score divided by that of a
    verbatim copy), an ``item_id``, and a zero-based word range from ``start_word`` to ``end_word`` (exclusive). The
    top-level ``similarity`` is that of the best match, or 0 if there is none.

    Ties are broken by item id and then position, both descending. Null texts are treated as empty, and long texts are
    not truncated. Items shorter than eight words must match verbatim, items with no words never match, and items with
    identical words are deduplicated under their smallest id. Documents are deduplicated by ``doc_id``, rows with a null
    ``doc_id`` are dropped, and extra columns are ignored. Empty input returns no rows, and an empty benchmark flags no
    documents.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    leak = F.struct("similarity", "item_id", "start_word", "end_word")
    leaks_by_doc = _find_leaks(docs, benchmark, min_similarity).groupBy("doc_id")
    leaks_by_doc = leaks_by_doc.agg(
        F.sort_array(F.collect_set(leak), asc=False).alias("leaks")
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce(F.get("leaks", 0)["similarity"], F.lit(0.0)).alias("similarity"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, keeping all their columns."""
    docs = deduplicate_by_key(docs, "doc_id")
    contaminated_ids = materialize(
        _find_leaks(docs, benchmark, min_similarity).select("doc_id")
    )
    return join_sparse(docs, contaminated_ids, "doc_id", "left_anti")

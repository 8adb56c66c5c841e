"""Quality filtering based on text statistics and the n-gram likelihood ratio of trusted to raw text.

The n-gram features are unigrams, bigrams, and each word's two-character suffix, which detects markup and noise
regardless of the word it is attached to. They are hashed into buckets, over which the trusted documents and the full
corpus each define a multinomial (Xie et al., 2023). Implemented entirely in Spark SQL. Fitting shuffles one row per
bucket per task, and scoring needs no shuffle.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns
from coilyard.functions.records import evaluate_once, positions, make_struct
from coilyard.llm.frames import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_struct_fields,
    words,
)
from coilyard.llm.lookups import join_sparse
from coilyard.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# For up to this many repeated windows, a linear scan is faster than building a hash set.
FEW_REPEATS = 24

BUCKET_BITS = 16
NGRAMS_PER_WORD = 3

# Pseudocount added to each bucket's observed and expected trusted counts, so that sparse buckets stay neutral.
SMOOTHING = 20.0

# Minimum mean log ratio per n-gram to keep a document: n-grams may be up to 1.4 times as likely under the raw model.
MIN_SCORE = -0.35

# Log ratios are quantized to integer multiples of this, so that their sums are exact and reproducible.
RATIO_UNIT = 1e-3


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log ratios of trusted to raw probability, in units of ``RATIO_UNIT``."""

    log_ratios: tuple[int, ...]

    def score(self, tokens: Column, bigram_hashes: Column) -> Column:
        """Return a text's mean log ratio per n-gram from its words and bigram hashes, or 0 if it has no words."""
        lookup = F.from_json(
            F.lit(json.dumps(self.log_ratios, separators=(",", ":"))), "array<int>"
        )

        def sum_log_ratios(word: Column, bigram_hash: Column) -> Column:
            return sum_columns(
                lookup[bucket]
                for bucket in _ngram_buckets(word, bigram_hash, len(self.log_ratios))
            )

        total = _sum(F.zip_with(tokens, bigram_hashes, sum_log_ratios))
        return (
            total * RATIO_UNIT / NGRAMS_PER_WORD / F.greatest(F.size(tokens), F.lit(1))
        )


def _bigram_hash(word: Column, following: Column) -> Column:
    """Hash a word together with the following word, which is null at the end of a text."""
    return F.xxhash64(word, following)


def _ngram_buckets(word: Column, bigram_hash: Column, n_buckets: int) -> list[Column]:
    """Return the case-sensitive hash buckets for a word, its bigram and its suffix."""
    suffix_hash = F.crc32(F.substring(word, -2, 2))
    return [
        hash_value.bitwiseAND(n_buckets - 1)
        for hash_value in (F.hash(word), bigram_hash, suffix_hash)
    ]


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def fit_likelihood_ratios(
    docs: DataFrame, trusted: DataFrame, bucket_bits: int = BUCKET_BITS
) -> LikelihoodRatios:
    """Fit ratios in one pass, counting n-grams in every ``text`` and in those whose ``doc_id`` is in ``trusted``.

    Null texts have no n-grams, rows with a null id count only as raw text, and duplicate trusted ids are ignored.
    Without trusted text, every ratio is 1.
    """
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    )
    flagged = join_sparse(docs.select("doc_id", "text"), trusted_ids, "doc_id", "left")
    tokens = flagged.select(
        "is_trusted", evaluate_once(words("text")).alias("words")
    ).select("*", F.posexplode("words"))
    buckets = _ngram_buckets(
        F.col("col"),
        _bigram_hash(F.col("col"), F.get("words", F.col("pos") + 1)),
        2**bucket_bits,
    )
    ngrams = F.stack(
        F.lit(NGRAMS_PER_WORD), *(bucket.cast("int") for bucket in buckets)
    )
    counts = (
        tokens.select("is_trusted", ngrams.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n_raw"), F.count("is_trusted").alias("n_trusted"))
        .collect()
    )
    trusted_share = sum(row.n_trusted for row in counts) / max(
        1, sum(row.n_raw for row in counts)
    )
    log_ratios = [0] * 2**bucket_bits
    for bucket, n_raw, n_trusted in counts:
        log_ratios[bucket] = round(
            math.log((n_trusted + SMOOTHING) / (n_raw * trusted_share + SMOOTHING))
            / RATIO_UNIT
        )
    return LikelihoodRatios(tuple(log_ratios))


def score_quality(
    docs: DataFrame,
    ratios: LikelihoodRatios,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, a score and filter flags to every row, replacing any columns with the same names.

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once;
    - ``base_failed``: too few words, or too many repeated words;
    - ``score``: the mean log-likelihood ratio per n-gram;
    - ``kept``: not ``base_failed``, and a score of at least ``min_score``.

    Rows are scored independently, so identical texts get the same score and duplicates are preserved. A null text is
    treated as empty: its counts and score are 0 and ``kept`` is false. Empty input gives an empty result.
    """
    full_text = null_to_empty(text)
    lines = F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column, bigram_hashes: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(full_text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
            ),
            "n_repeat_words": _count_repeated_words(bigram_hashes),
        }
        counts = {name: count.cast("long") for name, count in counts.items()}
        return make_struct(**counts, score=ratios.score(tokens, bigram_hashes))

    def score_tokens(tokens: Column) -> Column:
        bigram_hashes = F.zip_with(
            tokens, F.slice(tokens, 2, F.size(tokens)), _bigram_hash
        )
        return let(bigram_hashes, lambda hashes: compute_metrics(tokens, hashes))

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, let(words(text), score_tokens)).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def _count_repeated_words(bigram_hashes: Column) -> Column:
    """Count the words covered by a repeated window, in O(n log n) time regardless of how repetitive the text is.

    Each window's hash combines the 64-bit hashes of two overlapping bigrams. Duplicates are found by sorting. If there
    are many, the hashes are interleaved with their positions and the duplicates are removed with ``array_except``,
    which uses a hash set. Positions no longer preceded by a hash are those of the repeated windows.
    """
    n_windows = F.greatest(F.size(bigram_hashes) - (WINDOW_WORDS - 1), F.lit(0))

    def find_duplicates(sorted_hashes: Column) -> Column:
        return F.filter(
            F.slice(sorted_hashes, 2, n_windows),
            lambda x, prev_index: x == sorted_hashes[prev_index],
        )

    def find_unpaired_positions(remaining: Column) -> Column:
        return F.filter(
            F.slice(remaining, 2, F.size(remaining)),
            lambda x, prev_index: x - 1 == remaining[prev_index],
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(WINDOW_WORDS)),
        )
        return _sum(lengths)

    def count_repeats(windows: Column, duplicates: Column) -> Column:
        scan_starts = F.filter(
            positions(n_windows), lambda pos: F.array_contains(duplicates, windows[pos])
        )
        interleaved = F.flatten(
            F.transform(
                windows, lambda window_hash, pos: F.array(window_hash, pos.cast("long"))
            )
        )
        hash_set_starts = let(
            F.array_except(F.array_prepend(interleaved, -1), duplicates),
            find_unpaired_positions,
        )
        starts = F.when(F.size(duplicates) <= FEW_REPEATS, scan_starts).otherwise(
            hash_set_starts
        )
        return F.when(
            F.size(duplicates) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    left_hashes, right_hashes = (
        F.slice(bigram_hashes, start, n_windows) for start in (1, 2)
    )
    return let(
        F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: left.bitwiseXOR(F.shiftleft(right, 1)),
        ),
        lambda windows: let(
            let(F.sort_array(windows), find_duplicates),
            lambda duplicates: count_repeats(windows, duplicates),
        ),
    )

"""Language identification with support for mixed-language text.

Each word's script limits its candidates to the languages written in that script, which are scored by naive Bayes over
hashed character n-grams. Viterbi decoding with a language-switch penalty then segments the text into spans.
"""

import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.draws import uniform_draw
from coilyard.functions.records import create_local_df
from coilyard.llm import batches
from coilyard.llm.frames import with_struct_fields
from coilyard.operators.partitioning import share

UNDETERMINED = "und"

# Maps the first code point of each Unicode letter range to its script. Each range ends where the next begins.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1D00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3000: "Han",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "Other",
    0x20000: "Han",
}
SCRIPTS = ["no letter", "mark", *dict.fromkeys(SCRIPT_RANGES.values())]

# An encoded letter packs its lowercase code point into the low 21 bits and its script index into the bits above.
CODE_BITS = 21

# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02

NGRAM_ORDERS = 5
BUCKET_BITS = 17
HASH_FACTOR = np.uint32(0x9E3779B1)

# Fraction of each language's n-gram probability mass that is distributed uniformly over all buckets.
SMOOTHING = 0.01

# The switch penalty exceeds the per-word evidence cap, so a mid-text span needs at least four discriminative words.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 8.0
EXCLUDED = -1e4

TRAINING_DOCUMENTS = 20_000
MAX_LANGUAGES = 500

PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, n_letters: long,"
    " spans: array<struct<lang: string, start: int, end: int>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. The last axis of each array indexes ``languages``, sorted by descending frequency.

    ``log_likelihood`` has one row per n-gram bucket, and ``is_candidate`` has one row per script.
    """

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    is_candidate: np.ndarray


def _encode_character(character: str) -> int:
    if unicodedata.category(character).startswith("M"):
        return SCRIPTS.index("mark") << CODE_BITS | ord(character)
    if not character.isalpha():
        return 0
    range_starts = list(SCRIPT_RANGES)
    script = SCRIPT_RANGES[range_starts[bisect_right(range_starts, ord(character)) - 1]]
    return SCRIPTS.index(script) << CODE_BITS | ord(character.lower()[0])


class WordBatch:
    """Dictionary-encoded words of a text batch. A word is a run of same-script letters and their combining marks."""

    def __init__(self, texts: list[str]):
        code_points, self.text_bounds = batches.to_code_points(texts)
        letters = batches.CharacterTable(_encode_character, np.int32)(code_points)
        script = (letters >> CODE_BITS).astype(np.int8)
        marks = np.flatnonzero(script == SCRIPTS.index("mark"))
        script[marks] = script[
            np.maximum.accumulate(
                np.where(np.diff(marks, prepend=-1) > 1, marks - 1, 0)
            )
        ]
        offsets = np.flatnonzero(np.diff(script, prepend=np.int8(-1)))
        is_word = script[offsets[:-1]] > 0
        self.start = offsets[:-1][is_word]
        self.end = offsets[1:][is_word]
        self.per_text = np.diff(np.searchsorted(self.start, self.text_bounds))

        encoded = (
            batches.to_binary_array(letters, offsets)
            .filter(is_word)
            .dictionary_encode()
        )
        self.spelling = encoded.indices.to_numpy()
        vocab_letters, offsets = batches.from_binary_array(
            encoded.dictionary, np.uint32
        )
        self.script = vocab_letters[offsets[:-1]] >> CODE_BITS
        self._spelled = np.insert(vocab_letters, offsets[1:], 0)
        self._bounds = offsets + np.arange(len(offsets))

    def _ngram_buckets(self) -> Iterator[np.ndarray]:
        """For each order, yield the hash buckets of n-grams ending at each letter or terminator of the unique words."""
        hashes = np.zeros_like(self._spelled)
        for order in range(NGRAM_ORDERS):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[self._bounds[:-1]] = order << CODE_BITS
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + self._spelled + 1
            ) * HASH_FACTOR
            yield hashes >> (32 - BUCKET_BITS)

    def counts(self) -> np.ndarray:
        """Return the n-gram count per bucket, followed by the letter count per script."""
        freqs = np.bincount(self.spelling)
        lengths = np.diff(self._bounds)
        weights = np.repeat(freqs, lengths)
        ngrams = sum(
            np.bincount(buckets, weights, 2**BUCKET_BITS)
            for buckets in self._ngram_buckets()
        )
        return np.concatenate(
            [ngrams, np.bincount(self.script, freqs * (lengths - 1), len(SCRIPTS))]
        ).astype(np.int64)

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return the log-likelihood for each unique word and language, relative to the word's best candidate."""
        position_scores = sum(
            model.log_likelihood.take(buckets, axis=0)
            for buckets in self._ngram_buckets()
        )
        is_candidate = model.is_candidate[self.script]
        scores = np.add.reduceat(position_scores, self._bounds[:-1]) / NGRAM_ORDERS
        best_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=scores.min(initial=0)
        )
        scores = np.where(
            is_candidate, np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE), EXCLUDED
        )
        return scores * is_candidate.any(axis=1, keepdims=True)


def viterbi_spans(
    scores: np.ndarray, word_counts: np.ndarray, log_prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Decode each text's best path and return its spans in order as two rows: first word index and language index.

    ``scores`` has one row per word across all texts. Decoding is vectorised across texts, one word per step.
    """
    lengths = word_counts[word_counts > 0]
    text_starts = np.cumsum(lengths) - lengths
    starts_by_length = text_starts[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    path_scores = np.empty_like(scores)
    switched = np.empty(scores.shape, bool)
    state_scores = np.tile(log_prior, (len(lengths), 1))
    for step, n_active in enumerate(active_counts.tolist()):
        word_idx = starts_by_length[:n_active] + step
        state_scores = state_scores[:n_active]
        switched[word_idx] = state_scores < -penalty
        path_scores[word_idx] = state_scores = np.maximum(
            state_scores, -penalty
        ) + scores.take(word_idx, axis=0)
        state_scores -= state_scores.max(axis=1, keepdims=True)

    switched[text_starts] = True
    span_starts = np.maximum.accumulate(
        switched * np.arange(len(scores), dtype=np.int32)[:, None]
    )
    spans = [np.empty((2, 0), np.int64)]
    last_word = text_starts + lengths - 1
    while len(last_word):
        lang_idx = path_scores[last_word].argmax(axis=1)
        first_word = span_starts[last_word, lang_idx]
        spans.append(np.stack([first_word, lang_idx]))
        last_word = first_word[first_word > text_starts] - 1
        text_starts = text_starts[first_word > text_starts]
    spans = np.hstack(spans)
    return spans[:, np.argsort(spans[0])]


def _identify_batch(
    texts: list[str], model: LanguageModel, penalty: float
) -> list[tuple]:
    words = WordBatch(texts)
    word_to_text = np.repeat(np.arange(len(texts)), words.per_text)
    word_lengths = words.end - words.start
    n_letters = np.bincount(word_to_text, word_lengths, len(texts)).astype(np.int64)
    if not model.languages or not len(word_lengths):
        return [(UNDETERMINED, 0.0, count, []) for count in n_letters.tolist()]
    scores = words.scores(model).take(words.spelling, axis=0)
    first_word, span_lang = viterbi_spans(
        scores, words.per_text, model.log_prior, penalty
    )
    text_idx = word_to_text[first_word]
    last_word = np.append(first_word[1:], len(scores)) - 1

    has_known_script = model.is_candidate.any(axis=1)[words.script][words.spelling]
    letters_per_lang, logits = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letters_per_lang,
        (text_idx, span_lang),
        np.add.reduceat(word_lengths * has_known_script, first_word),
    )
    best_lang = letters_per_lang.argmax(axis=1)
    np.add.at(
        logits,
        text_idx,
        np.add.reduceat(scores, first_word)
        * (span_lang == best_lang[text_idx])[:, None],
    )
    logits += model.log_prior
    posterior = np.exp(
        logits[np.arange(len(texts)), best_lang] - np.logaddexp.reduce(logits, axis=1)
    )
    confidence = posterior * letters_per_lang.max(axis=1) / np.maximum(n_letters, 1)

    spans = [[] for _ in texts]
    text_offsets = words.text_bounds[text_idx] + 1
    starts = words.start[first_word] - text_offsets
    ends = words.end[last_word] - text_offsets
    for row, label, start, end in np.column_stack(
        [text_idx, span_lang, starts, ends]
    ).tolist():
        spans[row].append((model.languages[label], start, end))
    predictions = [
        model.languages[label] if count else UNDETERMINED
        for label, count in zip(best_lang, n_letters)
    ]
    return list(zip(predictions, confidence.tolist(), n_letters.tolist(), spans))


def fit_language_model(
    docs_df: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``. Null texts contribute no features.

    Languages with more than ``training_documents`` rows are downsampled to about that many by hashing ``doc_id``.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, because the model is sent to every task.
    """
    sizes = (
        docs_df.filter(F.col("lang").isNotNull())
        .groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
    )
    sizes = sizes.take(MAX_LANGUAGES + 1)
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    rates = [
        (lang, lang_idx, training_documents / size)
        for lang_idx, (lang, size) in enumerate(sizes)
    ]
    rates = F.broadcast(
        create_local_df(
            docs_df.sparkSession, rates, "lang string, language int, rate double"
        )
    )
    train_df = docs_df.select("doc_id", "lang", "text").join(rates, "lang")
    train_df = train_df.filter(
        uniform_draw(0, "language", "doc_id") < F.col("rate")
    ).select("language", "text")
    counts_df = train_df.sortWithinPartitions("language").mapInArrow(
        _count_features, "language int, feature int, n long"
    )
    language, feature, totals = (
        counts_df.groupBy("language", "feature").sum("n").toArrow().columns
    )
    counts = np.zeros((2**BUCKET_BITS + len(SCRIPTS), len(sizes)), np.float32)
    counts[feature.to_numpy(), language.to_numpy()] = totals.to_numpy()

    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [2**BUCKET_BITS])
    )
    return LanguageModel(
        languages=tuple(lang for lang, _ in sizes),
        log_prior=np.log(
            [size / sizes[0]["count"] for _, size in sizes], dtype=np.float32
        ),
        log_likelihood=np.log(
            (1 - SMOOTHING) * ngram_probs + SMOOTHING / 2**BUCKET_BITS
        ),
        is_candidate=script_probs >= MIN_SCRIPT_SHARE,
    )


def _count_features(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate feature counts over texts sorted by language, keeping one language's counts in memory at a time."""
    chunks = (
        (language, batch["text"].filter(pc.equal(batch["language"], language)))
        for batch in labelled
        for language in batch["language"].unique().to_pylist()
    )
    for language, group in groupby(chunks, key=lambda chunk: chunk[0]):
        slices = (
            batches.to_python_strings(texts[rows])
            for _, texts in group
            for rows in batches.slices(texts)
        )
        counts = sum(WordBatch(texts).counts() for texts in slices)
        indices = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(indices, language),
                "feature": indices,
                "n": counts[indices],
            }
        )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    text: str = "text",
) -> DataFrame:
    """Add language predictions for each row's full text, overwriting existing columns with the same names.

    - ``spans``: single-language segments, with zero-based ``start`` and exclusive ``end`` character offsets.
    - ``lang_pred``: the language whose spans contain the most letters. Ties go to the more common language.
    - ``score``: that language's fraction of ``n_letters``, times the probability that its spans are in that language.

    Letters in an unknown script count towards no language, so a text with only such letters gets the most common
    language with score 0. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Rows are classified independently, so duplicates are preserved. Empty input gives an empty result.
    """
    slice_bytes = batches.SLICE_BYTES * 4 // max(4, len(model.languages))
    shared_model = share(docs_df.sparkSession, vars(model))

    def predict_batch(texts: list[str]) -> list[tuple]:
        return _identify_batch(
            texts, LanguageModel(**shared_model.value), switch_penalty
        )

    return with_struct_fields(
        docs_df,
        batches.batched_text_udf(predict_batch, PREDICTION_SCHEMA, slice_bytes)(text),
    )

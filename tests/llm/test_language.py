"""Test language identification on held-out data, and the Viterbi decoder against brute force."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pytest import approx

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, language
from tests.llm.support import documents, collect_sorted
from tests.support import (
    read_rows,
    collect_sorted_tuples,
    get_shared_data_dir,
    write_tables,
)

SAMPLES = {
    "en": "the weather was fine and the children were playing with their friends in the garden behind the house",
    "de": "das wetter war schön und die kinder spielten mit ihren freunden im garten hinter dem haus",
    "ru": "погода была хорошая и дети играли со своими друзьями в саду за домом",
    "hi": "मौसम अच्छा था और बच्चे घर के पीछे बगीचे में खेल रहे थे",
}
LABELLED_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SAMPLES.items(), ("en", None), (None, "unlabelled")]
    return language.fit_language_model(
        create_local_df(
            spark, [(i, *row) for i, row in enumerate(rows)], LABELLED_SCHEMA
        )
    )


def test_classifies_held_out_documents_accurately(spark):
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in read_rows(get_shared_data_dir("sf0.01"), "documents")
    }
    result = jobs.document_languages(spark, get_shared_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in result) == sorted(expected) and all(
        0 <= row.score <= 1 for row in result
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == expected[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_and_sources_do_not_affect_predictions(spark, tmp_path):
    docs = read_rows(get_shared_data_dir("sf0.001"), "documents")
    overrides = {"lang": "xx", "source": "x"}
    corrupted_docs = [
        doc | overrides if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 else doc
        for doc in docs
    ]
    data_dirs = get_shared_data_dir("sf0.001"), write_tables(
        tmp_path, documents=corrupted_docs
    )
    baseline, result = (
        collect_sorted_tuples(jobs.document_languages(spark, data_dir))
        for data_dir in data_dirs
    )
    assert baseline == result


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    word_counts = np.array([6, 0, 1, 7, 3, 7, 0])
    prior = np.array([0, -0.5, -1])
    scores = rng.normal(0, 2, (word_counts.sum(), 3))
    starts, labels = language.viterbi_spans(scores, word_counts, prior, 2.0)
    decoded = np.repeat(labels, np.diff(starts, append=len(scores)))
    boundaries = np.cumsum(word_counts)

    def score_path(emissions: np.ndarray, path) -> float:
        return (
            prior[path[0]]
            + emissions[range(len(emissions)), path].sum()
            - 2.0 * sum(a != b for a, b in pairwise(path))
        )

    for emissions, path in zip(
        np.split(scores, boundaries), np.split(decoded, boundaries)
    ):
        if len(emissions):
            assert score_path(emissions, path) == approx(
                max(
                    score_path(emissions, candidate)
                    for candidate in product(range(3), repeat=len(emissions))
                )
            )


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    parts = [
        ("en", "😀 The children were in the house"),
        ("de", "die Kinder spielten mit ihren Freunden"),
        ("ru", "Ёж"),
    ]
    text = ". ".join(part for _, part in parts)
    (row,) = language.identify_languages(documents(spark, [text]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        (lang, part.strip("😀 ")) for lang, part in parts
    ]
    assert (row.lang_pred, row.score) == ("de", approx(33 / 60))


def test_handles_edge_case_and_long_texts(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 + 3 😀 \0": "und",
        "\u0301\u0301": "und",
        "γειά σου": "en",
        "बच्चे": "hi",
        "the children were kinder with their friends": "en",
        f"{SAMPLES['de']} " * 4000: "de",
    }
    result = collect_sorted(
        language.identify_languages(documents(spark, list(expected)), model).drop(
            "text"
        )
    )
    assert [row.lang_pred for row in result] == list(expected.values())
    assert [row.score for row in result] == approx([0, 0, 0, 0, 0, 1, 1, 1], abs=1e-6)
    assert [len(row.spans) for row in result] == [0, 0, 0, 0, 1, 1, 1, 1]


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(spark, model):
    docs_df = create_local_df(
        spark,
        [(None, "дети", "old", 7)] * 2,
        "doc_id long, text string, score string, start int",
    )
    result_df = language.identify_languages(docs_df, model).select(
        "lang_pred", "score", "start"
    )
    assert collect_sorted_tuples(result_df) == [("ru", 1.0, 7)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = create_local_df(spark, [(1, None, "some words")], LABELLED_SCHEMA)
    result_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert collect_sorted_tuples(
        result_df.select("lang_pred", "score", "n_letters")
    ) == [("und", 0.0, 9)]


def test_word_scores_match_reference_ngram_model(spark):
    samples = {"en": "the cat sat on the mat", "fr": "le chat est sur le mat"}

    def extract_ngrams(word: str) -> list[tuple]:
        positions = product(range(language.NGRAM_ORDERS), range(len(word) + 1))
        return [
            (order, f"{word} "[max(end - order, 0) : end + 1])
            for order, end in positions
        ]

    def reference_scores(word: str) -> np.ndarray:
        train_ngrams = [
            [
                ngram
                for train_word in text.split()
                for ngram in extract_ngrams(train_word)
            ]
            for text in samples.values()
        ]
        frequencies = np.array(
            [
                [ngrams.count(ngram) / len(ngrams) for ngram in extract_ngrams(word)]
                for ngrams in train_ngrams
            ]
        )
        smoothed = (
            1 - language.SMOOTHING
        ) * frequencies + language.SMOOTHING / 2**language.BUCKET_BITS
        scores = np.log(smoothed).sum(axis=1) / language.NGRAM_ORDERS
        return np.maximum(scores - scores.max(), -language.MAX_WORD_EVIDENCE)

    docs_df = create_local_df(
        spark,
        [(0, *sample) for sample in samples.items()],
        "doc_id long, lang string, text string",
    )
    words = ["the", "chat", "mat", "at", "set", "zzz"]
    result = language.WordBatch([" ".join(words).title()]).scores(
        language.fit_language_model(docs_df)
    )
    np.testing.assert_allclose(result, list(map(reference_scores, words)), atol=1e-4)

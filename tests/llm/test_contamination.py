"""Test decontamination on injected benchmark items, and alignment against a reference Smith-Waterman."""

import random
from itertools import product

import numpy as np
import pytest

from coilyard.functions.records import create_local_df
from coilyard.llm import contamination, jobs
from coilyard.operators import partitioning
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tests.support import read_rows, collect_sorted_tuples, get_shared_data_dir

ITEMS_SCHEMA = "item_id long, text string"
UNSPACED_TEXT = "世界上最长的河流流经多少个国家"


def reference_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_smith_waterman_matches_reference():
    rng = np.random.default_rng(2)
    for _ in range(200):
        item, passage = (
            rng.integers(0, 4, rng.integers(0, length_limit))
            for length_limit in (12, 25)
        )
        score, start, end = contamination.smith_waterman(item, passage)
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [partitioning.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_detects_edited_copies_without_false_positives(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", broadcast_bytes)
    item = generate_text(1, 40).split()
    frequent_item = generate_text(2, 40).split()

    def perturb(words: list[str]) -> list[str]:
        return ["changed" if i % 5 == 4 else word for i, word in enumerate(words)]

    positives = [
        item,
        [f"{word.upper()}," for word in item],
        perturb(item),
        item[:12] + item[16:30] + ["some", "words", "put", "in"] + item[30:],
        item[20:] + item[:20],
        *[perturb(frequent_item)] * 20,
        ["Too", "short!"],
        ["zyzzyva"],
        [f"他问{UNSPACED_TEXT}然后就走了"],
    ]
    negatives = [
        item[:6],
        sorted(item),
        ["too", "very", "short"],
        [UNSPACED_TEXT[:5]],
        *[[]] * 30,
    ]
    passages = enumerate(map(" ".join, positives + negatives), 10)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(seed + 500, 30)}"
        for seed, passage in passages
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 60_000)} {' '.join(item)} {generate_text(4, 500)} {' '.join(frequent_item)}",
    ]
    items = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (8, " ".join(frequent_item)),
        (5, "too short"),
        (6, None),
        (None, ""),
    ]
    items += [(3, "Zyzzyva?"), (4, UNSPACED_TEXT)]
    result = collect_sorted(
        contamination.find_contamination(
            documents(spark, texts), create_local_df(spark, items, ITEMS_SCHEMA)
        )
    )

    assert [row.doc_id for row in result if row.contaminated] == [
        *range(len(positives)),
        len(texts) - 1,
    ]
    assert len(result) == len(texts)
    assert all(
        (row.similarity > 0) == bool(row.leaks) == row.contaminated for row in result
    )
    assert [tuple(leak) for row in result[:2] for leak in row.leaks] == [
        (1.0, 7, 30, 70)
    ] * 2
    assert result[2].similarity == (2 * 32 - 7) / 80
    assert {(leak.item_id, leak.start_word) for leak in result[-1].leaks} == {
        (7, 60_000),
        (8, 60_540),
    }


EDITS = {
    "every second word": lambda i, word, rng: "changed" if i % 2 else word,
    "every third word": lambda i, word, rng: "changed" if i % 3 == 2 else word,
    "every third left out": lambda i, word, rng: "" if i % 3 == 2 else word,
    "a word after each": lambda i, word, rng: f"{word} um",
    "three in ten at random": lambda i, word, rng: rng.choice(
        ["changed", "", f"{word} um", *[word] * 7]
    ),
}


def test_recall_against_all_pairs_alignment(spark, record_property):
    rng, vocab = random.Random(6), {}
    items = [generate_text(900 + i, 14 + 3 * i) for i in range(20)]
    copies = [
        (
            edit_type,
            f"{generate_text(i, 40)} {' '.join(edit(*pair, rng) for pair in enumerate(item.split()))} {generate_text(~i, 40)}",
        )
        for i, ((edit_type, edit), item) in enumerate(product(EDITS.items(), items))
    ]

    def encode(text: str) -> np.ndarray:
        return np.array([vocab.setdefault(word, len(vocab)) for word in text.split()])

    def is_leaked(item: np.ndarray, text: str) -> bool:
        return contamination.smith_waterman(item, encode(text))[0] >= 2 * min(
            max(len(item) / 2, 8), 13
        )

    pairs = product(enumerate(copies), enumerate(map(encode, items)))
    expected = {
        (doc_id, item_id): edit_type
        for (doc_id, (edit_type, text)), (item_id, item) in pairs
        if is_leaked(item, text)
    }
    docs_df = documents(spark, [text for _, text in copies])
    benchmark_df = create_local_df(spark, [*enumerate(items)], ITEMS_SCHEMA)
    rows = contamination.find_contamination(docs_df, benchmark_df).collect()
    detected = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    hits_by_type = {
        edit_type: [
            pair in detected
            for pair, pair_type in expected.items()
            if pair_type == edit_type
        ]
        for edit_type in EDITS
    }
    record_property(
        "found",
        {
            edit_type: f"{sum(hits)} of {len(hits)}"
            for edit_type, hits in hits_by_type.items()
        },
    )
    assert detected <= set(expected) and all(
        hits and np.mean(hits) >= 0.9 for hits in hits_by_type.values()
    )


def test_flagged_documents_equal_verbatim_matches_on_shared_dataset(spark):
    data_dir = get_shared_data_dir("sf0.01")
    items = [
        " ".join(item["text"].lower().split())
        for item in read_rows(data_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split())
        for doc in read_rows(data_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = jobs.benchmark_leaks(spark, data_dir).collect()
    assert (
        len(result) == len(texts)
        and {row.doc_id for row in result if row.contaminated} == verbatim_ids != set()
    )


def test_drop_contaminated_deduplicates_clean_rows_and_preserves_columns(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 50)
    rows = [
        (1, f"{clean_text} {item}", 1),
        (2, clean_text, 2),
        (2, clean_text, 2),
        (3, None, 3),
        (None, clean_text, 4),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, item_id int")
    clean_df = contamination.drop_contaminated(
        docs_df, create_local_df(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(clean_df) == [(2, clean_text, 2), (3, None, 3)]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = contamination.find_contamination(
        documents(spark, [generate_text(1, 20)]),
        create_local_df(spark, [], ITEMS_SCHEMA),
    )
    assert collect_sorted_tuples(result_df) == [(0, False, 0.0, [])]

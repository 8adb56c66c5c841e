"""Test token alignment against a byte-level comparison of the tokenizer libraries' own encodings."""

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coilyard.functions.records import create_local_df
from coilyard.llm import encoders, jobs, token_alignment
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import read_rows, collect_sorted_tuples, get_shared_data_dir

TOKENIZER_PATHS = [
    jobs.tokenizer_path(name)
    for name in (jobs.TOKENIZER_FILE, jobs.OTHER_TOKENIZER_FILE)
]
TOKENIZER_EDGE_CASES = [
    "a▁b",
    "<|endoftext|> <s> <unk> <0x41>",
    " lead",
    "trail ",
    "a  b   c\n\n d's",
    "." * 45,
    "中文 ﬁ",
]


def reference_alignment(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    """Align tokens by byte overlap and return per-text metrics and groups, plus document counts per token pair."""
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_b = SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])
    tokenizer_a.encode_special_tokens, alignments = True, []
    for text in texts:
        a_encoding, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ), tokenizer_b.encode(text or "")
        pieces = (
            (
                bytes([int(piece[1:-1], 16)])
                if tokenizer_b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
        )
        indexed_bytes = [
            (index, byte) for index, piece in enumerate(pieces) for byte in piece
        ]
        if bytes(byte for _, byte in indexed_bytes) != f" {text}".encode():
            alignments.append(([], []))
            continue
        index_pairs = zip(
            (index for index, token in enumerate(a_encoding.tokens) for _ in token),
            (index for index, _ in indexed_bytes),
            strict=True,
        )
        links, groups, a_ids = sorted(set(index_pairs)), [], a_encoding.ids
        for (i, j), previous in zip(links, [(-1, -1), *links]):
            groups += [([], [])] * (i > previous[0] and j > previous[1])
            groups[-1][0].extend([a_ids[i]] * (i > previous[0]))
            groups[-1][1].extend([b_ids[j]] * (j > previous[1]))
        alignments.append(([(a_ids[i], b_ids[j]) for i, j in links], groups))

    pair_counts = Counter(pair for links, _ in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in links),
            sum(pair_counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for links, groups in alignments
    ]
    return rows, pair_counts


@pytest.mark.parametrize(
    "shared_pairs", [token_alignment.SHARED_PAIRS, 300], ids=["shared", "joined"]
)
def test_alignment_matches_reference_on_edge_cases(spark, monkeypatch, shared_pairs):
    monkeypatch.setattr(token_alignment, "SHARED_PAIRS", shared_pairs)
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 500)
    monkeypatch.setattr(encoders, "WORDS_AT_ONCE", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        " ".join(TOKENIZER_EDGE_CASES[1:]),
        *(generate_text(seed % 9, 80) for seed in range(12)),
        generate_text(9, 9000),
    ]
    doc_ids = [None, 1, 1, *range(3, len(texts))]
    docs = create_local_df(
        spark, list(zip(doc_ids, texts)), "doc_id long, text string"
    ).withColumn("row", F.lit("mine"))
    actual = token_alignment.align_tokens(
        docs, *(encoders.load_encoder(spark, path) for path in TOKENIZER_PATHS)
    )

    rows, pair_counts = reference_alignment(texts)
    assert Counter(collect_sorted_tuples(actual.documents)) == Counter(
        (doc_id, *row) for doc_id, row in zip(doc_ids, rows)
    )
    assert {row[:2]: row[2] for row in actual.pairs.collect()} == pair_counts and len(
        pair_counts
    ) > 300
    assert rows[len(EDGE_CASE_TEXTS)] == rows[0] == rows[1] == (0, 0, 0, 0, 0, 0, "")


def test_slicing_large_batch_preserves_token_ids(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        *(generate_text(seed, 80) for seed in range(40)),
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoder_pair = [encoders.load_encoder(spark, path) for path in TOKENIZER_PATHS]
    (unsliced,) = token_alignment._encode_partition(*encoder_pair, [batch])
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 500)
    slices = list(token_alignment._encode_partition(*encoder_pair, [batch]))
    assert (
        len(slices) > 20
        and pa.Table.from_batches(slices).to_pylist() == unsliced.to_pylist()
    )


def test_null_and_empty_texts_have_zero_counts(spark):
    docs = create_local_df(spark, [(1, None), (2, "")], "doc_id int, text string")
    actual = token_alignment.align_tokens(
        docs, *(encoders.load_encoder(spark, path) for path in TOKENIZER_PATHS)
    )
    assert collect_sorted_tuples(actual.documents) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2)
    ]


def test_token_alignments_job_matches_reference_metrics_and_digests(spark):
    docs = sorted(
        read_rows(get_shared_data_dir("sf0.001"), "documents"),
        key=lambda doc: doc["doc_id"],
    )
    expected = [
        (
            doc["doc_id"],
            *metrics,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc, (*metrics, groups) in zip(
            docs, reference_alignment([doc["text"] for doc in docs])[0]
        )
    ]
    assert (
        collect_sorted_tuples(
            jobs.token_alignments(spark, get_shared_data_dir("sf0.001"))
        )
        == expected
    )

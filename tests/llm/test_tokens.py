"""Test prefix token counts against tokenizing each prefix independently."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, tokens
from coilyard.llm.byte_pairs import load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, generate_text
from tests.support import (
    read_rows,
    collect_sorted_tuples,
    get_shared_data_dir,
    write_tables,
)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)
VOCABULARY = load_vocabulary(PATH)
FRAGMENTS = [
    *"a re the ing aaaa ==== ' 's 'r 'll 'S 1 23 ! ... é e\u0301 日本 😀 \u0558 <| <|endoftext|>".split(),
    *(" ", "  ", "\n", "\t", "\xa0", "\u3000", "\0", "\x1c", "\x85"),
]


def count(text: str | None) -> int:
    return len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)


def assert_prefix_counts_match(texts: list[str]) -> None:
    for text, table in zip(texts, tokens.prefix_tables(texts, VOCABULARY), strict=True):
        assert table.tolist() == [
            count(text[:end]) for end in range(len(text) + 1)
        ], text


def test_prefix_counts_match_for_batch_of_edge_cases():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(600)]
    assert_prefix_counts_match(
        [*texts, generate_text(1, 200), "a" * 300, "=" * 300, " " * 200 + "x"]
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text(st.characters(codec="utf-8"), max_size=25), min_size=1, max_size=4)
)
def test_prefix_counts_match_for_arbitrary_text(texts):
    assert_prefix_counts_match(texts)


def test_document_token_counts_match_tokenizer(spark, tmp_path):
    texts = [
        doc["text"] for doc in read_rows(get_shared_data_dir("sf0.001"), "documents")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " a" * 512,
        " a" * 513,
        generate_text(1, 100_000),
        "xq" * 20_000,
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    for row, text in zip(
        collect_sorted(jobs.token_counts(spark, data_dir)), texts, strict=True
    ):
        text, prefix_len = text or "", row.chars_within_limit
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            count(text),
            row.n_tokens > 512,
        )
        assert count(text[:prefix_len]) <= 512 and (
            prefix_len == len(text) or count(text[: prefix_len + 1]) > 512
        )


def test_prefix_table_lookups_return_token_count_and_max_length(spark):
    text = "an internationally known word"
    docs = create_local_df(
        spark, [(text, "old")] * 2, "text string, prefix_tokens string"
    )
    queries_df = tokens.with_prefix_tokens(docs, VOCABULARY).withColumn(
        "n", F.explode(F.lit([-1, 0, 2, 9, 99]))
    )
    result_df = queries_df.select(
        "n", tokens.tokens_in_prefix(F.col("n")), tokens.max_prefix_length(F.col("n"))
    )
    assert count("an internati") > count("an internationally") == 2
    assert collect_sorted_tuples(result_df) == sorted(
        [(-1, 0, None), (0, 0, 0), (2, 1, 18), (9, 2, 29), (99, 4, 29)] * 2
    )


def test_stored_counts_support_new_limit_without_texts_or_tokenizer(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 300), generate_text(1, 40_000)]
    data_dir = write_tables(
        tmp_path / "data",
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )
    output_dir = tmp_path / "stored"
    missing_path = str(tmp_path / "absent")
    initial_df = jobs.token_counts(spark, data_dir, output_dir=str(output_dir))
    assert [row.n_tokens for row in collect_sorted(initial_df)] == list(
        map(count, texts)
    )
    reloaded_df = jobs.token_counts(
        spark,
        missing_path,
        tables_dir=str(output_dir),
        tokenizer=missing_path,
        token_limit=7,
    )
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(
        jobs.token_counts(spark, data_dir, token_limit=7)
    )
    n_chars = sum(len(text or "") for text in texts)
    assert (
        sum(file.stat().st_size for file in output_dir.rglob("*.parquet"))
        < 0.6 * n_chars
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

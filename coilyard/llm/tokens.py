"""Token counts for every prefix of a text, supporting truncation and token budget queries without re-encoding.

Truncation changes how the end of a text is split and merged, so adding a character can reduce the token count, and the
full text's token offsets are not sufficient. The prefix table stores the count of each prefix tokenized independently.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers.pre_tokenizers import ByteLevel

from coilyard.llm import batches
from coilyard.llm.byte_pairs import Vocabulary, count_prefix_tokens
from coilyard.llm.frames import columns_except
from coilyard.sources.tables import read_with_schema

PREFIX_TOKENS = "prefix_tokens"

# These options make Parquet store integers with bit-packed delta encoding.
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

# Byte-level tokenizers split text into runs of one character class, and split off these suffixes after an apostrophe.
LETTER, NUMBER, SIGN, SPACE, TEXT_EDGE = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _classify_character(character: str) -> int:
    """Classify a character using the pre-tokenizer itself, since its Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    matches = (
        char_class
        for char_class, sample in samples.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, SPACE)


def _pretokenize(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pre-token offsets and the two cases where a prefix splits differently from the full text.

    These are the spans of whitespace runs whose last character moves to the next pre-token, and the positions of
    two-letter contractions, whose apostrophe is a separate pre-token until the second letter is present.
    """
    is_start = np.append(
        True, (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == TEXT_EDGE)
    )
    run_starts = np.flatnonzero(is_start)
    last_space = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] < SPACE)
    )
    split_points = last_space[~is_start[last_space]]
    split_runs = np.stack(
        [run_starts[np.searchsorted(run_starts, split_points) - 1], split_points + 1]
    )
    is_start[last_space] = True
    is_start[last_space + 1] = code_points[last_space] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    long_contractions = []
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        if len(suffix) == 2:
            long_contractions.append(matches)
    return (
        np.flatnonzero(np.append(is_start, True)),
        split_runs,
        np.concatenate(long_contractions),
    )


def _cumulative_token_counts(pretokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the running token count at each byte of the concatenated pre-tokens, processing each distinct one once."""
    encoded = pretokens.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    data, offsets = batches.from_binary_array(encoded.dictionary.take(order), np.uint8)
    counts = count_prefix_tokens(data, offsets, vocabulary)
    deltas = np.diff(counts, prepend=0).astype(np.int16)
    deltas[offsets[:-1]] = 1
    pretoken_deltas = (
        batches.to_binary_array(deltas, offsets)
        .take(np.argsort(order))
        .take(encoded.indices)
    )
    return np.cumsum(
        batches.from_binary_array(pretoken_deltas, np.int16)[0], dtype=np.int32
    )


def _plain_prefix_tables(
    texts: list[str], vocabulary: Vocabulary, char_table: batches.CharacterTable
) -> list[np.ndarray]:
    """Compute the prefix table of each text, treating special tokens as ordinary text."""
    code_points, text_offsets = batches.to_code_points(texts)
    char_classes = char_table(code_points)
    char_classes[text_offsets] = TEXT_EDGE
    pretoken_offsets, (run_start, run_end), long_contractions = _pretokenize(
        code_points, char_classes
    )
    data = np.frombuffer("\0".join(["", *texts, ""]).encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    counts = _cumulative_token_counts(
        batches.to_binary_array(data, byte_offsets[pretoken_offsets]), vocabulary
    )
    counts = counts[np.append(data[1:] & 0xC0 != 0x80, True)]

    counts[long_contractions + 1] = counts[long_contractions] + 1
    if len(run_start):
        run_byte_spans = byte_offsets[np.stack([run_start, run_end], axis=1)]
        runs = batches.to_binary_array(data, run_byte_spans.ravel())[::2]
        totals = _cumulative_token_counts(runs, vocabulary)[
            np.cumsum(np.diff(run_byte_spans)) - 1
        ]
        counts[run_end - 1] = counts[run_start - 1] + np.diff(totals, prepend=0)
    return [
        counts[start:end] - counts[start]
        for start, end in pairwise(text_offsets.tolist())
    ]


def prefix_tables(
    texts: list[str],
    vocabulary: Vocabulary,
    char_table: batches.CharacterTable | None = None,
) -> list[np.ndarray]:
    """Return the token counts of the first 0, 1, 2, ... characters of each text.

    A complete special token counts as one token, and a partial one as ordinary text. No merge crosses its end.
    """
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        or "(?!)"
    )
    special_spans = [
        [match.span() for match in special_pattern.finditer(text)] for text in texts
    ]
    segments = [
        text[a:b]
        for text, spans in zip(texts, special_spans)
        for a, b in pairwise([0, *(end for _, end in spans), None])
    ]
    segment_tables = iter(
        _plain_prefix_tables(
            segments,
            vocabulary,
            char_table or batches.CharacterTable(_classify_character, np.int8),
        )
    )
    tables = []
    for spans in special_spans:
        chunks, running_total = [], 0
        for start, end in spans:
            chunks.append(next(segment_tables)[:-1] + running_total)
            running_total = chunks[-1][start - end] + 1
        tables.append(
            np.concatenate([*chunks, next(segment_tables) + running_total])
            if spans
            else next(segment_tables)
        )
    return tables


def with_prefix_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``prefix_tokens`` array whose element i (0-based) is the token count of the text's first i characters.

    An existing column of that name is replaced. A null text is treated as empty and gets [0]. Each row is counted
    independently, without truncation or added tokens, so duplicate rows are kept. Empty input returns an empty result.
    """
    docs = docs.select(*columns_except(docs, [PREFIX_TOKENS]))
    passthrough_fields = [
        field for field in docs.schema if keep_text or field.name != text_col
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def add_prefix_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_table = batches.CharacterTable(_classify_character, np.int8)
        for chunk in (
            batch[rows]
            for batch in record_batches
            for rows in batches.slices(batch[text_col])
        ):
            tables = prefix_tables(
                batches.to_python_strings(chunk[text_col]), vocabulary, char_table
            )
            offsets = np.cumsum([0, *map(len, tables)], dtype=np.int32)
            column = pa.ListArray.from_arrays(offsets, np.concatenate(tables))
            yield chunk.select(passthrough_names).append_column(PREFIX_TOKENS, column)

    return docs.mapInArrow(
        add_prefix_counts,
        StructType(
            [*passthrough_fields, StructField(PREFIX_TOKENS, ArrayType(IntegerType()))]
        ),
    )


def store_prefix_tokens(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with ``prefix_tokens`` to a new Parquet directory and read it back.

    Adjacent counts differ little, so delta encoding stores each in a few bits. Any Parquet reader decodes the full
    counts, and the column functions below can query them without the texts or the tokenizer.
    """
    df.write.options(**_DELTA_ENCODING).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def n_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at(PREFIX_TOKENS, -1).cast("long")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    index = F.greatest(F.least(F.lit(n_chars), F.size(PREFIX_TOKENS) - 1), F.lit(0))
    return F.get(PREFIX_TOKENS, index.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null if not even an empty one fits."""
    position_from_end = F.array_position(
        F.reverse(F.transform(PREFIX_TOKENS, lambda count: count <= budget)), True
    )
    return F.size(PREFIX_TOKENS) - F.when(n_tokens() <= budget, 1).when(
        F.lit(budget) >= 0, position_from_end
    )

"""A common interface to pretrained tokenizers: map token ids to bytes and encode space-prefixed text."""

import os
import re
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from coilyard.llm import batches
from coilyard.llm.byte_pairs import PRINTABLE_BYTES
from coilyard.operators.partitioning import share

# SentencePiece's marker for a space.
SPACE_MARK = "▁"

# Maximum words per tokenizer call, since the libraries use about 100x the input size in memory.
WORDS_AT_ONCE = 512


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer, consisting of the underlying library object and the bytes of each token id.

    If ``keeps_words_apart`` is true, no token spans a word and the following space, so text can be split there.
    """

    shared: Broadcast
    size: int
    keeps_words_apart: bool

    @property
    def token_bytes(self) -> pa.Array:
        return self.shared.value[1]

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.size - 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts, each starting with a space, as token ids. Each distinct word is encoded only once.

        No special tokens are added, and special token strings in the input are treated as plain text.
        """
        data, offsets = batches.from_binary_array(texts, np.uint8)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (
            self.keeps_words_apart
            & (data[1:] == ord(" "))
            & _is_visible_ascii(data[:-1])
        )
        is_word_start[offsets[1:] - 1], is_word_start[offsets] = False, True
        starts = np.flatnonzero(is_word_start)
        words = batches.to_binary_array(data, starts).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(starts, offsets)), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks and split the ids by byte offset, or encode word by word if offsets do not align."""
        data, offsets = batches.from_binary_array(words, np.uint8)
        token_lengths = pc.binary_length(self.token_bytes).to_numpy()
        # A space may not be a token boundary after anything other than visible ASCII, such as a trailing newline.
        is_chunk_end = ~(
            self.keeps_words_apart & _is_visible_ascii(data[offsets[1:] - 1])
        )
        is_chunk_end[WORDS_AT_ONCE - 1 :: WORDS_AT_ONCE] = is_chunk_end[-1] = True
        ids, token_counts = [], []
        for chunk_start, chunk_end in pairwise(
            [0, *(1 + np.flatnonzero(is_chunk_end))]
        ):
            word_offsets = offsets[chunk_start : chunk_end + 1]
            chunk_ids = self._ids(data[word_offsets[0] : word_offsets[-1]])
            token_offsets = word_offsets[0] + np.append(
                0, token_lengths[chunk_ids].cumsum()
            )
            split_indices = np.searchsorted(token_offsets, word_offsets)
            is_aligned = (
                token_offsets[-1] == word_offsets[-1]
                and (token_offsets[split_indices] == word_offsets).all()
            )
            parts = (
                [chunk_ids]
                if is_aligned
                else [
                    self._ids(data[start:end]) for start, end in pairwise(word_offsets)
                ]
            )
            token_counts.append(
                np.diff(split_indices) if is_aligned else list(map(len, parts))
            )
            ids += parts
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], *token_counts]).cumsum(), np.concatenate(ids)
        )

    def _ids(self, text_bytes: np.ndarray) -> np.ndarray:
        tokenizer = self.shared.value[0]
        text = text_bytes.tobytes().decode()
        if isinstance(tokenizer, SentencePieceProcessor):
            return np.array(tokenizer.encode(text[1:]), self.id_type)
        # Disable parallelism because each task has one core. Set encode_special_tokens here because pickling drops it.
        os.environ["TOKENIZERS_PARALLELISM"], tokenizer.encode_special_tokens = (
            "false",
            True,
        )
        return np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data >= ord("!")) & (data <= ord("~"))


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    """Load and broadcast a SentencePiece ``.model`` that adds a leading space, or a byte-level tokenizer ``.json``."""
    tokenizer, vocab = (
        _load_sentencepiece(path) if path.endswith(".model") else _load_byte_level(path)
    )
    keeps_words_apart = not any(re.search(rb"[!-~] ", token) for token in vocab)
    return Encoder(
        share(spark, (tokenizer, pa.array(vocab, pa.large_binary()))),
        len(vocab),
        keeps_words_apart,
    )


def _load_byte_level(path: str) -> tuple[Tokenizer, list[bytes]]:
    tokenizer = Tokenizer.from_file(path)
    if not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError(f"{path} is not a byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    placeholders = count(0x100)
    char_to_byte = {
        chr(byte if byte in PRINTABLE_BYTES else next(placeholders)): bytes([byte])
        for byte in range(256)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return tokenizer, [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]


def _load_sentencepiece(path: str) -> tuple[SentencePieceProcessor, list[bytes]]:
    processor = SentencePieceProcessor(model_file=path)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    return processor, [id_to_bytes(token_id) for token_id in range(len(processor))]

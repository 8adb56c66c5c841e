"""Byte-pair encoding (BPE) token counts for every prefix of a piece of text, computed by dynamic programming.

The encoding of a prefix is the encoding of a shorter prefix plus one token, so only the last token of each prefix is
needed. That token starts as the last byte and is extended by merging to the left. Its left neighbour is either the
last token of the preceding prefix or a token on the right spine of that token's merge tree: the lowest-ranked one
that can merge with it before being consumed by another merge.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# Token IDs are assigned to the bytes first, then to the merges by rank. NEVER is the sentinel for "no merge".
N_BYTES = 256
NEVER = 2**30

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Below this many pieces, a scalar loop is faster than the vectorised path.
MIN_VECTORISED_PIECES = 64

HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Each token's merge ``pair``, ``right`` child and byte ``length``, plus a pair hash table and special tokens."""

    pair: np.ndarray
    right: np.ndarray
    length: np.ndarray
    slots: np.ndarray
    special: tuple[str, ...]

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or ``NEVER`` if the pair has no merge rule."""
        pairs = left.astype(np.int64) * NEVER + right
        slot = _initial_probe_slots(pairs, len(self.slots))
        token_ids = self.slots.take(slot)
        collisions = np.flatnonzero(
            (token_ids > 0) & (self.pair.take(token_ids) != pairs)
        )
        while len(collisions):
            slot[collisions] -= 1
            token_ids[collisions] = token = self.slots.take(slot[collisions])
            collisions = collisions[
                (token > 0) & (self.pair.take(token) != pairs[collisions])
            ]
        return np.where(token_ids > 0, token_ids, NEVER)


def _initial_probe_slots(pairs: np.ndarray, n_slots: int) -> np.ndarray:
    """Hash each pair to its initial slot. Linear probing continues downward until a slot holds the pair or 0."""
    return (
        pairs.view(np.uint64) * HASH_FACTOR >> np.uint64(65 - n_slots.bit_length())
    ).view(np.int64)


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in the ``tokenizers`` format. Raise ``ValueError`` for any other kind of tokenizer."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = [byte for byte in range(N_BYTES) if byte not in PRINTABLE_BYTES]
    token_ids = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(unprintable, 256)
    }
    tokens = [(-1, -1, 1)] * N_BYTES
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"each merge of {path} must make a new token of two earlier ones"
            )
        token_ids[left + right] = len(tokens)
        tokens.append(
            (
                token_ids[left] * NEVER + token_ids[right],
                token_ids[right],
                len(left + right),
            )
        )
    pair, right, length = np.array(tokens).T.copy()

    slots = np.zeros(8 << len(tokens).bit_length(), np.int32)
    for token, slot in enumerate(
        _initial_probe_slots(pair[N_BYTES:], len(slots)).tolist(), N_BYTES
    ):
        while slots[slot]:
            slot -= 1
        slots[slot] = token
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    return Vocabulary(
        pair, right.astype(np.int32), length.astype(np.int32), slots, special_tokens
    )


def count_prefix_tokens(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the token count of the prefix ending at each byte, for the pieces delimited by ``offsets``.

    Pieces are processed in lockstep, and adjacent pieces with a common prefix share work, so pass them sorted.
    """
    last_tokens, counts = np.zeros((2, len(data)), np.int32)
    positions = offsets[:-1]
    ends = offsets[1:]
    trie_node = np.zeros(len(offsets) - 1, np.int64)
    depth = 0
    while len(positions) >= MIN_VECTORISED_PIECES:
        is_new_prefix = np.diff(trie_node * N_BYTES + data[positions], prepend=-1) != 0
        trie_node = np.cumsum(is_new_prefix) - 1
        new_positions = positions[is_new_prefix]
        token = _find_last_tokens(
            data[new_positions].astype(np.int32),
            new_positions,
            depth,
            last_tokens,
            vocabulary,
        )
        length = vocabulary.length[token]
        last_tokens[positions], counts[positions] = (
            token[trie_node],
            (np.where(length <= depth, counts[new_positions - length], 0) + 1)[
                trie_node
            ],
        )
        has_next = positions + 1 < ends
        positions = positions[has_next] + 1
        ends = ends[has_next]
        trie_node = trie_node[has_next]
        depth = depth + 1
    _count_remaining_prefixes(
        data, positions, ends, depth, last_tokens, counts, vocabulary
    )
    return counts


def _find_last_tokens(
    tokens: np.ndarray,
    positions: np.ndarray,
    depth: int,
    last_tokens: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Merge leftward from ``positions``, each ``depth`` bytes into its piece, to find the last token of each prefix."""
    active = np.arange(len(positions) if depth else 0)
    while len(active):
        current = tokens[active]
        neighbour = last_tokens.take(
            positions[active] - vocabulary.length.take(current)
        )
        rows, right, rank_limit = active, current, NEVER
        while len(rows):
            merged = vocabulary.merge(neighbour, right)
            mergeable = np.flatnonzero(merged < rank_limit)
            tokens[rows[mergeable]] = merged[mergeable]
            to_descend = np.flatnonzero(neighbour > np.maximum(right, N_BYTES - 1))
            rows = rows[to_descend]
            right = right[to_descend]
            rank_limit = neighbour[to_descend]
            neighbour = vocabulary.right.take(rank_limit)
        extended = tokens[active]
        active = active[
            (extended != current) & (vocabulary.length.take(extended) <= depth)
        ]
    return tokens


def _count_remaining_prefixes(
    data: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
    depth: int,
    last_tokens: np.ndarray,
    counts: np.ndarray,
    vocabulary: Vocabulary,
) -> None:
    """Finish the few longest pieces with a scalar version of the same recurrence, resuming from ``positions``."""
    merges = dict(zip(vocabulary.pair.tolist(), range(len(vocabulary.pair))))
    right = vocabulary.right.tolist()
    length = vocabulary.length.tolist()
    data, last_tokens, counts = map(memoryview, (data, last_tokens, counts))
    for start, stop in zip((positions - depth).tolist(), ends.tolist()):
        for pos in range(start + depth, stop):
            token, extended = -1, data[pos]
            while extended != token:
                token, rank_limit = extended, NEVER
                neighbour = (
                    last_tokens[prev_pos]
                    if (prev_pos := pos - length[token]) >= start
                    else -1
                )
                while neighbour >= 0 and rank_limit > token:
                    if (
                        merged := merges.get(neighbour * NEVER + token, NEVER)
                    ) < rank_limit:
                        extended = merged
                    neighbour, rank_limit = right[neighbour], neighbour
            last_tokens[pos], counts[pos] = token, (
                counts[prev_pos] + 1 if prev_pos >= start else 1
            )

"""License detection by word-level alignment of templates against text, using patience diff.

Each template's cue is its longest required word. Only texts that contain a cue are tokenized. Alignment runs in a
window around each cue, so words only need to be unique within that window and a text can have any number of notices.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from coilyard.llm.batches import batched_text_udf
from coilyard.llm.frames import with_struct_fields
from coilyard.llm.license_texts import TEMPLATES, TERMS, LicenseTemplate

# Terms treated as a single token, even when split by a space or hyphen or directly followed by a version.
COMPOUND_TERM_PATTERN = r"(?i:(?:cc0|non[ -]commercial|share[ -]alike|no[ -]deriv(?:ative works|atives|s))\b|[al]?gpl(?=v[0-9]))"
TOKEN_PATTERN = re.compile(rf"{COMPOUND_TERM_PATTERN}|[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
NUMBER_PLACEHOLDER = "0"
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivativeworks": "noderivatives",
    "noderivs": "noderivatives",
    "sublicence": "sublicense",
}

# Minimum fraction of words that must align, in the template (coverage) and in the matched text span (density).
MIN_COVERAGE = 0.75
MIN_DENSITY = 0.7

# Window padding on each side of the cue: a fraction of the template's length on that side, plus a fixed word count.
SLACK_SHARE, SLACK_WORDS = 0.3, 3

SCAN_RESULT_SCHEMA = (
    "struct<license: string, terms: string, coverage: double, notices: array<struct<"
    "license: string, version: string, terms: string, coverage: double, start: int, end: int>>>"
)


class Notice(NamedTuple):
    license: str
    version: str | None
    terms: str
    coverage: float
    start: int
    end: int


class _Pattern(NamedTuple):
    template: LicenseTemplate
    words: list[str]
    required: set[int]
    cue: int


def _normalise(token: str) -> str:
    word = token.lower().replace(" ", "").replace("-", "")
    return (
        NUMBER_PLACEHOLDER if word[0].isdigit() else CANONICAL_SPELLINGS.get(word, word)
    )


def _compile_template(template: LicenseTemplate) -> _Pattern:
    parts = re.split(r"[][]", template.wording)
    tagged = [
        (_normalise(token), i % 2)
        for i, part in enumerate(parts)
        for token in TOKEN_PATTERN.findall(part)
    ]
    words = [word for word, _ in tagged]
    required = [pos for pos, (_, is_required) in enumerate(tagged) if is_required]
    if not required or template.terms not in TERMS:
        raise ValueError(
            f"the template of {template.license} needs known terms and a word in square brackets"
        )
    return _Pattern(
        template, words, set(required), max(required, key=lambda pos: len(words[pos]))
    )


def longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    tails, chains = [], []
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        tails[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def patience_align(
    words_a: Sequence[str], words_b: Sequence[str]
) -> list[tuple[int, int]]:
    """Align two word sequences with patience diff and return the matching index pairs in increasing order.

    After matching the common prefix, words that occur exactly once on each side become anchors. Their longest
    increasing subsequence is kept, and the process repeats in the gaps between them, where more words may be unique.
    A gap without anchors falls back to matching its common suffix.
    """
    aligned = []
    gaps = [(0, len(words_a), 0, len(words_b))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and words_a[a] == words_b[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        unique_b = _unique_word_positions(words_b, b, b_end)
        anchors = [
            (pos, unique_b[word])
            for word, pos in _unique_word_positions(words_a, a, a_end).items()
            if word in unique_b
        ]
        if anchors := longest_increasing_subsequence(anchors):
            aligned += anchors
            bounds = pairwise([(a - 1, b - 1), *anchors, (a_end, b_end)])
            gaps += [
                (i + 1, i_end, j + 1, j_end)
                for (i, j), (i_end, j_end) in bounds
                if min(i_end - i, j_end - j) > 1
            ]
        elif a < a_end and b < b_end and words_a[a_end - 1] == words_b[b_end - 1]:
            aligned.append((a_end - 1, b_end - 1))
            gaps.append((a, a_end - 1, b, b_end - 1))
    return sorted(aligned)


def _align_at(pattern: _Pattern, words: list[str], cue_pos: int) -> dict[int, int]:
    """Align outward from the cue at ``cue_pos`` and return a mapping from pattern to text word positions."""
    prefix = pattern.words[: pattern.cue][::-1]
    suffix = pattern.words[pattern.cue :]
    lookbehind, lookahead = (
        int(len(side) * (1 + SLACK_SHARE)) + SLACK_WORDS for side in (prefix, suffix)
    )
    left_window = words[max(0, cue_pos - lookbehind) : cue_pos][::-1]
    right_window = words[cue_pos : cue_pos + lookahead]
    if not all(
        pattern.words[pos] in (left_window if pos < pattern.cue else right_window)
        for pos in pattern.required
    ):
        return {}
    left_alignment = {
        pattern.cue - 1 - i: cue_pos - 1 - j
        for i, j in patience_align(prefix, left_window)
    }
    return left_alignment | {
        pattern.cue + i: cue_pos + j for i, j in patience_align(suffix, right_window)
    }


def _find_matches(
    text: str, cue_index: dict[str, list[_Pattern]], min_coverage: float
) -> Iterator[tuple[set[int], Notice]]:
    tokens = list(TOKEN_PATTERN.finditer(text))
    words = [_normalise(token[0]) for token in tokens]
    for cue_pos, word in enumerate(words):
        for pattern in cue_index.get(word, ()):
            aligned = _align_at(pattern, words, cue_pos)
            coverage = len(aligned) / len(pattern.words)
            if coverage < min_coverage or not pattern.required <= aligned.keys():
                continue
            positions = sorted(aligned.values())
            if len(positions) >= MIN_DENSITY * (positions[-1] - positions[0] + 1):
                name, terms, _ = pattern.template
                version = next(
                    (
                        tokens[pos][0]
                        for pos in positions
                        if words[pos] == NUMBER_PLACEHOLDER
                    ),
                    None,
                )
                start = tokens[positions[0]].start()
                end = tokens[positions[-1]].end()
                yield set(positions), Notice(name, version, terms, coverage, start, end)


def _scan_text(
    text: str, cue_index: dict[str, list[_Pattern]], min_coverage: float
) -> tuple:
    matches = sorted(
        _find_matches(text, cue_index, min_coverage),
        key=lambda match: -len(match[0]) * match[1].coverage,
    )
    notices, matched_positions = [], set()
    for positions, notice in matches:
        if 2 * len(positions & matched_positions) < len(positions):
            notices.append(notice)
            matched_positions |= positions
    if not notices:
        return None, None, 0.0, []
    notices.sort(key=lambda notice: notice.start)
    license_grants = [notice for notice in notices if notice.terms != TERMS[-1]]
    strictest = max(
        license_grants or notices,
        key=lambda notice: (TERMS.index(notice.terms), notice.coverage),
    )
    return strictest.license, strictest.terms, strictest.coverage, notices


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    text: str = "text",
) -> DataFrame:
    """Add the license notices found in each row's full text, overwriting existing columns with the same names.

    ``notices`` lists matches in text order, with their template coverage and zero-based ``start`` and exclusive ``end``
    character offsets. When templates match the same words, the one with the highest matched word count times coverage
    is kept, or the first on a tie. ``license``, ``terms`` and ``coverage`` come from the strictest notice. "All rights
    reserved" applies only if no license is granted, since many free licenses begin with that phrase.

    Texts without a notice, including null and empty texts, get null ``license`` and ``terms`` and coverage 0. Rows are
    scanned independently, so duplicates are preserved. Empty input gives an empty result.
    """
    cue_index = defaultdict(list)
    for pattern in map(_compile_template, templates):
        cue_index[pattern.words[pattern.cue]].append(pattern)
    cues = [
        *cue_index,
        *(
            variant
            for variant, canonical in CANONICAL_SPELLINGS.items()
            if canonical in cue_index
        ),
    ]

    def scan_batch(texts: list[str]) -> list[tuple]:
        cue_mask = (any(map(doc.lower().__contains__, cues)) for doc in texts)
        return [
            _scan_text(doc if has_cue else "", cue_index, min_coverage)
            for doc, has_cue in zip(texts, cue_mask)
        ]

    return with_struct_fields(
        docs_df, batched_text_udf(scan_batch, SCAN_RESULT_SCHEMA)(text)
    )

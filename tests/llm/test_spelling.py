"""Test spelling variant grouping against a brute-force comparison of all word pairs."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from coilyard.functions.records import create_local_df
from coilyard.llm import spelling
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_tuples


def reference_letter_runs(text: str | None) -> list[str]:
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit(shorter: str, longer: str) -> bool:
    if len(shorter) > len(longer):
        return is_one_edit(longer, shorter)
    if (
        len(longer) - len(shorter) > 1
        or shorter == longer
        or shorter[0] != longer[0]
        and shorter[-1] != longer[-1]
        and len(longer) > 1
    ):
        return False
    mismatch_index = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        shorter[mismatch_index + (len(shorter) == len(longer)) :]
        == longer[mismatch_index + 1 :]
    )


def reference_groups(
    counts: Counter, min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    freq = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = {
        word: [other for other in freq if is_one_edit(word, other)] for word in freq
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-freq[other], other))
        for word, others in neighbours.items()
        if others
    }
    parent = {
        word: other
        for word, other in top_neighbour.items()
        if freq[other] >= 5 * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(parent[word]) if word in parent else word

    return sorted(
        (
            word,
            parent.get(word),
            find_root(word),
            freq[word],
            len(neighbours[word]),
            freq.get(parent.get(word)),
        )
        for word in freq
    )


def test_spelling_groups_match_reference_on_edge_cases(spark):
    chain = {
        "spellings": 3125,
        "spelling": 625,
        "speling": 125,
        "spelin": 25,
        "spelon": 5,
        "spelan": 4,
    }
    ties = {
        "colour": 5,
        "colouz": 25,
        "coloué": 25,
        "Ecoles": 24,
        "Écoles": 5,
        "écoles": 5,
        "a×b÷cd": 5,
    }
    long_words = {
        "ai" * 1500: 25,
        "ai" * 700 + "ia" + "ai" * 799: 5,
        "ai" * 1499 + "a": 5,
        "oooooo": 5,
        "ooooooo": 5,
    }
    texts = [f"{word}, " * count for word, count in (chain | ties | long_words).items()]
    texts += [*EDGE_CASE_TEXTS, "CoLoUr2colourāx", *[generate_text(1, 1500)] * 5]
    docs = documents(spark, texts).withColumns({"word": F.lit(1), "run": F.lit(2)})
    actual = collect_sorted_tuples(
        spelling.group_spellings(
            spelling.word_occurrences(docs).withColumn("n", F.lit("mine"))
        )
    )

    assert actual == reference_groups(
        Counter(run for text in texts for run in reference_letter_runs(text))
    )
    by_word = {row[0]: row[1:] for row in actual}
    assert by_word["spelon"] == ("spelin", "spellings", 5, 1, 25) and by_word[
        "Écoles"
    ] == (None, "Écoles", 5, 2, None)


def test_finds_all_neighbours_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 8)
    # The first three letters map to the same symbol in the reduced alphabet.
    words = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aiqb𝒳", repeat=length)
    ]
    counts = Counter({word: 1 + i**2 % 11 for i, word in enumerate(words) if i % 4})
    occurrences = create_local_df(
        spark, [(word,) for word in [*counts.elements(), None, ""]], "word string"
    )
    assert collect_sorted_tuples(
        spelling.group_spellings(occurrences, min_length=0, min_count=1)
    ) == reference_groups(counts, 1, 1)


def test_rejects_form_ratio_of_one(spark):
    with pytest.raises(ValueError):
        spelling.group_spellings(
            create_local_df(spark, [], "word string"), form_ratio=1
        )

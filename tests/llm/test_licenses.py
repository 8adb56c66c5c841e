"""Test license scanning on injected notices, and alignment against brute force."""

import random
import re
from itertools import combinations, pairwise

from coilyard.functions.records import create_local_df
from coilyard.llm import jobs, license_texts, licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text
from tests.support import read_rows, collect_sorted_tuples, get_shared_data_dir


def strip_brackets(text: str) -> str:
    return re.sub(r"[][]", "", text)


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for size in [*range(9)] * 10:
        pairs = list(enumerate(rng.sample(range(size), size)))
        subsets = (
            subset
            for length in range(size + 1)
            for subset in combinations(pairs, length)
        )
        increasing = [
            subset
            for subset in subsets
            if all(a[1] < b[1] for a, b in pairwise(subset))
        ]
        result = licenses.longest_increasing_subsequence(pairs)
        assert tuple(result) in increasing and len(result) == len(increasing[-1])


def test_patience_align_finds_anchors_within_gaps():
    left = "x the cat of the dog of moved".split()
    right = "moved y the big cat z of the dog z of".split()
    assert licenses.patience_align(left, right) == [
        (1, 2),
        (2, 4),
        (3, 6),
        (4, 7),
        (5, 8),
        (6, 10),
    ]


def test_alignments_are_strictly_increasing_and_pair_equal_words():
    rng = random.Random(1)
    for _ in range(300):
        left, right = (rng.choices("abcdefgh", k=rng.randint(0, 15)) for _ in range(2))
        pairs = licenses.patience_align(left, right)
        assert all(left[a] == right[b] for a, b in pairs)
        assert all(
            a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(pairs)
        )


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"{generate_text(1, 40)}.\n{strip_brackets(template.wording)}\n{generate_text(2, 40)}"
        for template in licenses.TEMPLATES
    ]
    result = collect_sorted(licenses.scan_licenses(documents(spark, texts)))
    assert [
        (row.license, row.terms, row.coverage, len(row.notices)) for row in result
    ] == [(template.license, template.terms, 1.0, 1) for template in licenses.TEMPLATES]


def test_detects_edited_and_repeated_notices_without_false_positives(spark):
    mit_words = strip_brackets(license_texts.MIT_TEXT).split()
    expected = {
        "\n * ".join(
            "library" if i % 9 == 0 else word.upper()
            for i, word in enumerate(mit_words)
        ): ["MIT"],
        "Licenced under the MIT licence": ["MIT"],
        "under the GNU General Public License v2": ["GPL"],
        "All rights reserved. " * 3: ["All-Rights-Reserved"] * 3,
        f"{generate_text(1, 60_000)} Released under the MIT License.": ["MIT"],
        "She studied at MIT and got a license to drive an Apache": [],
        "all of the table rights were at some time reserved": [],
        "reserved rights all": [],
        " ".join(mit_words[35:55]): [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    result = collect_sorted(
        licenses.scan_licenses(documents(spark, list(expected))).drop("text")
    )
    assert [[notice.license for notice in row.notices] for row in result] == list(
        expected.values()
    )
    assert result[2].notices[0].version == "2" and 0.85 < result[0].coverage < 0.9
    assert tuple(result[-1])[1:] == (None, None, 0.0, [])


def test_detects_common_website_and_source_file_notices(spark):
    expected = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ("LGPL", "2.1"),
        "# SPDX-License-Identifier: CC0-1.0": ("CC0", "1.0"),
        "Licensed under the terms of the MIT license": ("MIT", None),
        "Distributed under the GNU AGPLv3": ("AGPL", "3"),
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": (
            "CC-BY-SA",
            "4.0",
        ),
        "Creative Commons Attribution-Share Alike 3.0 Unported": ("CC-BY-SA", "3.0"),
        "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": (
            "CC-BY-NC",
            "4.0",
        ),
        "a Creative Commons Attribution-Noncommercial-No Derivative Works 2.5 License": (
            "CC-BY-NC-ND",
            "2.5",
        ),
    }
    result = collect_sorted(licenses.scan_licenses(documents(spark, list(expected))))
    assert [
        (notice.license, notice.version) for row in result for notice in row.notices
    ] == list(expected.values())


def test_selects_most_restrictive_grant_and_preserves_duplicate_rows(spark):
    text = "😀 All rights reserved. Released under the MIT License. Figures: licensed under CC BY-NC 4.0."
    docs_df = create_local_df(
        spark, [(None, text, 1)] * 2, "doc_id long, text string, License int"
    )
    first, second = licenses.scan_licenses(docs_df).collect()
    assert first == second and (first.license, first.terms) == (
        "CC-BY-NC",
        "restricted",
    )
    assert [text[notice.start : notice.end] for notice in first.notices] == [
        "All rights reserved",
        "Released under the MIT License",
        "licensed under CC BY-NC 4.0",
    ]


def test_detects_notices_in_shared_dataset(spark):
    phrases = {
        "GNU General Public": "GPL",
        "MIT License": "MIT",
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    docs = read_rows(get_shared_data_dir("sf0.01"), "documents")
    expected = {
        (doc["doc_id"], name)
        for doc in docs
        for phrase, name in phrases.items()
        if phrase in doc["text"]
    }
    result_df = jobs.license_notices(spark, get_shared_data_dir("sf0.01")).selectExpr(
        "doc_id", "explode(notices.license)"
    )
    assert set(collect_sorted_tuples(result_df)) == expected != set()


def test_coverage_matches_longest_common_subsequence_when_template_words_are_unique(
    spark,
):
    rng = random.Random(8)
    template_words = list(dict.fromkeys(generate_text(3, 90).split()))[:40]

    def make_edited_copy() -> list[str]:
        words = [
            part
            for word in template_words
            for part in rng.choice([[], [word, "also"], *[[word]] * 25])
        ]
        words.insert(rng.randrange(len(words)), words.pop(rng.randrange(len(words))))
        return words

    def lcs_length(words: list[str]) -> int:
        row = [0] * (len(words) + 1)
        for template_word in template_words:
            prev_row, row = row, [0]
            for i, word in enumerate(words):
                row.append(
                    prev_row[i] + 1
                    if template_word == word
                    else max(prev_row[i + 1], row[i])
                )
        return row[-1]

    # Two synthetic licenses with identical text; the tie must resolve to the first one listed.
    templates = [
        license_texts.LicenseTemplate(
            name, license_texts.TERMS[0], f"[granted] {' '.join(template_words)}"
        )
        for name in "BA"
    ]
    copies = [make_edited_copy() for _ in range(30)]
    result = collect_sorted(
        licenses.scan_licenses(
            documents(spark, [f"granted {' '.join(words)}" for words in copies]),
            templates,
        )
    )
    assert [(row.license, row.coverage) for row in result] == [
        ("B", (1 + lcs_length(words)) / 41) for words in copies
    ]

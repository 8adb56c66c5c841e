"""Heuristic quality labels for unlabelled pages, based on simple text statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coilyard.llm.frames import let, words
from coilyard.llm.quality import MIN_WORDS, SYMBOL_PATTERN

# Matches scripts, styles, tags, and character references other than &amp;, &lt; and &gt;, which count as symbols.
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&(?!amp;|lt;|gt;)#?\w{1,32};"
)

MAX_SYMBOLS_PER_WORD = 0.1

# Natural text of n words has well over this factor times sqrt(n) distinct words (Heaps' law).
MIN_LEXICAL_DIVERSITY = 2.0


def is_junk(html: Column | str) -> Column:
    """Return whether a page's text is symbol-heavy or repetitive, or null if it is too short to classify."""

    def classify_text(text: Column) -> Column:
        def apply_rules(hashes: Column) -> Column:
            is_symbol_heavy = F.regexp_count(
                text, F.lit(SYMBOL_PATTERN)
            ) > MAX_SYMBOLS_PER_WORD * F.size(hashes)
            is_repetitive = F.size(
                F.array_distinct(hashes)
            ) < MIN_LEXICAL_DIVERSITY * F.sqrt(F.size(hashes))
            return F.when(F.size(hashes) >= MIN_WORDS, is_symbol_heavy | is_repetitive)

        return let(F.transform(words(text), lambda word: F.hash(word)), apply_rules)

    return let(F.regexp_replace(html, MARKUP_PATTERN, " "), classify_text)

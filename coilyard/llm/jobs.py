"""Corpus processing jobs. Each runs one operator with production settings on a full table in a data directory.

Input tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset of documents,
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.llm import (
    capture_index,
    contamination,
    impact_search,
    language,
    licenses,
    main_text,
    mixing,
    quality,
    simhash,
    spelling,
    token_alignment,
    tokens,
    urls,
    warc,
)
from coilyard.llm.byte_pairs import load_vocabulary
from coilyard.llm.encoders import load_encoder
from coilyard.llm.frames import null_to_empty, repartition_if_small
from coilyard.llm.page_labels import is_junk
from coilyard.sources.tables import read_table
from coilyard.workspace import resolve_job_folder, materialize

__all__ = [
    "near_duplicates",
    "quality_verdicts",
    "url_verdicts",
    "document_languages",
    "benchmark_leaks",
    "token_counts",
    "license_notices",
    "source_mix",
    "archive_pages",
    "page_texts",
    "spelling_variants",
    "token_alignments",
    "nearest_embeddings",
]

URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)

# Gambling, adult, pharmacy and ad keywords. A match only labels a URL as bad for training; path templates classify it.
SPAM_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

TOKENIZER_FILE = "byte_bpe_50k.json"
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)
CRAWL_DATE = date(2025, 1, 1)
QUERY_STEP = 50


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not flagged as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents by transitively linking SimHash fingerprints within ``max_distance`` bits."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Flag each document as kept or rejected using count-based heuristics and similarity to trusted documents."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    ratios = quality.fit_likelihood_ratios(docs_df, trusted_documents(spark, data_dir))
    scored_df = quality.score_quality(docs_df, ratios, min_score)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def url_verdicts(
    spark: SparkSession, data_dir: str, reject_purity: float = urls.REJECT_PURITY
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's path templates.

    The templates are trained on the rules, spam keywords in URLs, and whether each page's text is junk or prose.
    """
    pages_df = read_corpus(spark, data_dir, "pages")
    is_spam = F.col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    labelled_df = materialize(
        pages_df.select("page_id", "url", (is_spam | is_junk("html")).alias("is_bad"))
    )
    return urls.classify_urls(
        labelled_df, URL_RULES, F.col("is_bad"), reject_purity
    ).drop("url", "is_bad")


def document_languages(
    spark: SparkSession,
    data_dir: str,
    training_documents: int = language.TRAINING_DOCUMENTS,
) -> DataFrame:
    """Identify the language of each document and its spans, holding out a third of the documents from training."""
    docs_df = read_corpus(spark, data_dir)
    model = language.fit_language_model(
        docs_df.filter(~is_held_out()), training_documents
    )
    predictions_df = language.identify_languages(
        docs_df.select("doc_id", "text"), model
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_leaks(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = contamination.MIN_SIMILARITY,
) -> DataFrame:
    """Report whether and where each document contains an exact or fuzzy match of a benchmark item."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return contamination.find_contamination(
        read_corpus(spark, data_dir), benchmark_df, min_similarity
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    token_limit: int = TOKEN_LIMIT,
    output_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens and the characters that fit within ``token_limit``.

    ``tokenizer`` is the path to a byte-level BPE file and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    Set ``output_dir`` to a new directory to save the token count of every prefix. A later run can pass that directory
    as ``tables_dir`` to reuse the counts without reading the documents or the tokenizer.
    """
    if tables_dir:
        counts_df = spark.read.parquet(f"{tables_dir}/{tokens.PREFIX_TOKENS}")
    else:
        vocabulary = load_vocabulary(tokenizer or tokenizer_path(TOKENIZER_FILE))
        n_bytes = F.octet_length(null_to_empty("text")).cast("long")
        docs_df = read_corpus(spark, data_dir).select(
            "doc_id", n_bytes.alias("n_bytes"), "text"
        )
        counts_df = tokens.with_prefix_tokens(docs_df, vocabulary, keep_text=False)
        if output_dir:
            counts_df = tokens.store_prefix_tokens(
                counts_df, f"{output_dir}/{tokens.PREFIX_TOKENS}"
            )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        tokens.n_tokens().alias("n_tokens"),
        (tokens.n_tokens() > token_limit).alias("over_limit"),
        tokens.max_prefix_length(token_limit).alias("chars_within_limit"),
    )


def license_notices(
    spark: SparkSession, data_dir: str, min_coverage: float = licenses.MIN_COVERAGE
) -> DataFrame:
    """Detect the license notices in each document and determine its usage terms."""
    docs_df = read_corpus(spark, data_dir).select("doc_id", "text")
    return licenses.scan_licenses(docs_df, min_coverage=min_coverage).drop("text")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    block_tokens: int = mixing.BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Mix sources according to their target weights and report the number of words sampled from each document."""
    mix = mixing.mix_sources(
        read_corpus(spark, data_dir),
        SOURCE_WEIGHTS,
        block_tokens=block_tokens,
        seed=seed,
    )
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_date: date = CRAWL_DATE,
) -> DataFrame:
    """Write a crawl's pages to WARC archives in a new directory, then read them back and index the captures."""
    archive_dir = f"{resolve_job_folder(spark, output_dir)}/archives"
    warc.write_archives(
        read_corpus(spark, data_dir, "pages").withColumn(
            "captured_at", F.lit(crawl_date)
        ),
        archive_dir,
    )
    index_df = capture_index.index_captures(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return index_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def page_texts(
    spark: SparkSession,
    data_dir: str,
    training_pages: int = main_text.TRAINING_PAGES,
    training_page_chars: int = main_text.TRAINING_PAGE_CHARS,
    labelled_pages: str | None = None,
) -> DataFrame:
    """Extract the main text of every page, regardless of length.

    The model is trained on up to ``training_pages`` pages of at most ``training_page_chars`` characters each, taken
    from ``labelled_pages`` (html, main_text) if given, or otherwise from pages whose markup identifies the article.
    """
    pages_df = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    limits = training_pages, training_page_chars
    train_df = (
        spark.read.parquet(labelled_pages)
        if labelled_pages
        else main_text.label_by_markup(pages_df, *limits)
    )
    model = main_text.fit_content_model(train_df, *limits)
    extracted_df = main_text.extract_main_text(pages_df, model)
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    min_length: int = spelling.MIN_LENGTH,
    min_count: int = spelling.MIN_COUNT,
) -> DataFrame:
    """Map each likely misspelling in the corpus to a much more frequent word at edit distance 1."""
    occurrences_df = spelling.word_occurrences(read_corpus(spark, data_dir), min_length)
    return spelling.group_spellings(occurrences_df, min_length, min_count)


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and report how common its alignment links are across the corpus.

    The tokenizers default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    encoder_a = load_encoder(spark, tokenizer_a or tokenizer_path(TOKENIZER_FILE))
    encoder_b = load_encoder(spark, tokenizer_b or tokenizer_path(OTHER_TOKENIZER_FILE))
    aligned_df = token_alignment.align_tokens(
        read_corpus(spark, data_dir), encoder_a, encoder_b
    ).documents
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    top: int = impact_search.TOP,
    query_step: int = QUERY_STEP,
) -> DataFrame:
    """Run exact top-k inner product search, excluding self-matches, for each ID divisible by ``query_step``."""
    vectors_df = materialize(
        impact_search.to_integer_vectors(read_table(spark, data_dir, "embeddings"))
    )
    queries_df = vectors_df.filter(F.col("vec_id") % query_step == 0)
    return impact_search.search(impact_search.build_index(vectors_df), queries_df, top)

"""Build a training mix from raw documents: language ID, quality filtering, deduplication, decontamination and mixing.

Each stage takes the previous stage's output and the data folder containing ``labels`` and ``benchmark``. All but the
last return a subset of their input rows with exactly the same columns, regardless of column names. Every stage handles
empty tables, nulls and very long texts; see each stage's docstring for its behaviour.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.llm import contamination, jobs, language, mixing, quality, simhash
from coilyard.llm.frames import columns_except, repartition_if_small
from coilyard.sources.tables import read_table
from coilyard.workspace import release, materialize_with_cleanup

# Minimum fraction of a document that must be in its detected language.
MIN_LANGUAGE_SCORE = 0.5


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct to avoid name collisions with columns added by operators."""
    return repartition_if_small(docs).select(
        F.struct(*columns_except(docs, [])).alias("document")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters or are not mostly in one of the labelled languages.

    If no row has a ``lang`` label to train on, every text with a letter is kept. Duplicate rows get the same result.
    """
    model = language.fit_language_model(
        repartition_if_small(docs).filter(~jobs.is_held_out())
    )
    scored_df = language.identify_languages(
        _wrap_in_struct(docs), model, text="document.text"
    )
    is_known = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("n_letters") > 0
    )
    return scored_df.filter(is_known).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike the trusted set. Duplicate rows get the same result."""
    ratios = quality.fit_likelihood_ratios(
        repartition_if_small(docs), jobs.trusted_documents(spark, sf_dir)
    )
    return (
        quality.score_quality(_wrap_in_struct(docs), ratios, text="document.text")
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Wordless texts form one group; null ids are dropped."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id, and deduplicate by id. Null texts are kept."""
    return contamination.drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document is sampled into the mix, with its ``epoch``, position and words ``taken``.

    ``slot`` and ``slot_offset`` define the training order; these four columns overwrite any with the same names.
    Texts without words and rows with a null id are never sampled, and rows that share an id count as one document.
    """
    return mixing.mix_sources(
        repartition_if_small(docs), jobs.SOURCE_WEIGHTS
    ).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared workspace.

    Each result is deleted once the next is written, so there are never more than two copies of the corpus. A stage's
    intermediate tables, such as fingerprints and seeds, are deleted as soon as it finishes.
    """
    docs = input_docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
        if previous_docs is not input_docs:
            release(previous_docs)
    return docs

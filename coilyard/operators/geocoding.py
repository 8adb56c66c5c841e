"""Match free-text addresses to an address register by edit distance, pruning candidates without losing matches."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import holds, is_finite
from coilyard.functions.records import evaluate_once
from coilyard.operators.partitioning import join_lookup, assign_hash_blocks, spread
from coilyard.operators.similar_text import similar_pairs_with_digit_blocking
from coilyard.workspace import checkpoint, materialize

MATCHES = 5
MAX_DISTANCE = 3
STREETS_PER_PAGE = 128

# Street type abbreviations used in addresses, mapped to their full forms.
ABBREVIATIONS = {"R": "RUE", "AV": "AVENUE", "BD": "BOULEVARD", "CH": "CHEMIN"}
POSTCODE = r"\b[0-9]{5}\b"

_STREET = ["postcode", "street"]


def _decompose_unicode(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def normalise(text: Column | str) -> Column:
    """Normalise text to upper-case alphanumeric words without accents, separated by single spaces.

    Only canonical decomposition (NFD), which Spark lacks, runs in a vectorised Arrow UDF.
    """
    unaccented = F.regexp_replace(
        F.arrow_udf(_decompose_unicode, "string")(text), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(F.upper(unaccented), "[^A-Z0-9]+", " "))


def _extract_last_postcode(text: str) -> Column:
    return F.try_element_at(F.regexp_extract_all(text, F.lit(POSTCODE), 0), F.lit(-1))


def _standardise_address(text: Column | str) -> Column:
    """Remove postcodes from normalised text and expand street type abbreviations."""
    text = F.trim(F.regexp_replace(text, f"{POSTCODE} ?", ""))
    for abbreviation, full_form in ABBREVIATIONS.items():
        text = F.regexp_replace(text, rf"\b{abbreviation}\b", full_form)
    return text


def geocode_ignoring_postcode(
    points: DataFrame,
    register: DataFrame,
    key: str,
    matches: int = MATCHES,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the closest register entries within ``max_distance`` of each point's ``address``, in any postcode.

    Postcodes are excluded from the edit distance. Ties are broken by matching postcode, then by lowest id. Unmatched
    points get rank 0. Texts are deduplicated before comparison, and register entries that share a text are pruned to
    those that can rank among the top matches.
    """
    addresses = points.select(key, evaluate_once(normalise("address")).alias("raw"))
    addresses = materialize(
        addresses.select(
            key,
            _standardise_address("raw").alias("text"),
            _extract_last_postcode("raw").alias("asked"),
        )
    )
    addresses = addresses.fillna("", ["text", "asked"])
    label = _standardise_address(
        normalise(F.concat_ws(" ", "house_no", "street", "town"))
    ).alias("label")
    valid_entries = register.filter(is_finite("lon") & is_finite("lat"))
    entries = materialize(
        valid_entries.select(label, "postcode", "address_id", "lon", "lat")
    )

    def keep_top_matches(
        df: DataFrame,
        group_cols: list[str],
        *order_cols: Column | str,
        rank_fn=F.row_number,
    ) -> DataFrame:
        ranked = df.withColumn(
            "match_rank",
            rank_fn().over(Window.partitionBy(group_cols).orderBy(*order_cols)),
        )
        return ranked.filter(F.col("match_rank") <= matches)

    queries = materialize(
        addresses.filter("text != ''").select("text", "asked").distinct()
    )
    texts = queries.select("text").distinct()
    labels = entries.select("label").distinct()
    pairs = similar_pairs_with_digit_blocking(texts, labels, max_distance)
    nearest_labels = materialize(
        join_lookup(
            queries,
            keep_top_matches(pairs, ["text"], "distance", rank_fn=F.rank).drop(
                "match_rank"
            ),
            ["text"],
        )
    )
    any_postcode_matches = join_lookup(
        nearest_labels, keep_top_matches(entries, ["label"], "address_id"), ["label"]
    )
    entries_by_postcode = keep_top_matches(
        entries, ["label", "postcode"], "address_id"
    ).withColumn("asked", F.col("postcode"))
    candidates = (
        any_postcode_matches.unionByName(
            join_lookup(nearest_labels, entries_by_postcode, ["label", "asked"])
        )
        .drop("match_rank")
        .distinct()
    )
    is_postcode_mismatch = ~holds(
        (F.col("postcode") == F.col("asked")) & (F.col("asked") != "")
    )
    best_matches = keep_top_matches(
        candidates, ["text", "asked"], "distance", is_postcode_mismatch, "address_id"
    )
    matched = join_lookup(addresses, best_matches, ["text", "asked"], "left").fillna(
        {"match_rank": 0}
    )
    return matched.select(
        key, "match_rank", "address_id", "distance", "postcode", "lon", "lat"
    )


def geocode(
    points: DataFrame, register: DataFrame, key: str, matches: int = MATCHES
) -> DataFrame:
    """Return the closest register entries in the postcode of each point's ``address``. Unmatched points get rank 0.

    Each distinct address is compared with one sample entry per street. All entries of a street lie within a known
    ``radius`` of its sample, so the triangle inequality prunes most streets entirely.
    """
    addresses = checkpoint(
        spread(points.select(key, "address"), key).select(
            key, normalise("address").alias("text")
        )
    )
    queries = (
        addresses.select("text")
        .distinct()
        .withColumn("postcode", evaluate_once(_extract_last_postcode("text")))
    )

    valid_entries = register.filter(
        is_finite("lon") & is_finite("lat") & F.col("postcode").isNotNull()
    )
    label = F.concat_ws(" ", "house_no", "street", "postcode", "town").alias("label")
    # A hash collision within a postcode is harmless: it merges two streets into one with a larger radius.
    street_hash = F.xxhash64("street", "town").alias("street")
    raw_entries = valid_entries.select(
        "postcode", street_hash, label, "address_id", "lon", "lat"
    )
    samples = (
        raw_entries.groupBy(*_STREET)
        .agg(F.min("label").alias("sample"))
        .withColumn("sample", normalise("sample"))
    )
    entries = spread(raw_entries.join(samples, _STREET), "address_id").withColumn(
        "label", evaluate_once(normalise("label"))
    )
    entries = checkpoint(entries.withColumn("offset", F.levenshtein("label", "sample")))

    candidate_streets = _find_candidate_streets(
        queries, _build_street_pages(entries, matches), matches
    )
    candidates = candidate_streets.join(entries, _STREET).filter(
        "reach IS NULL OR abs(gap - offset) <= reach"
    )
    best_matches = (
        spread(candidates)
        .withColumn(
            "distance",
            evaluate_once(
                F.expr(
                    "levenshtein(text, label, coalesce(reach, length(text) + length(label)))"
                )
            ),
        )
        .filter("distance >= 0")
        .withColumn(
            "match_rank",
            F.row_number().over(
                Window.partitionBy("text").orderBy("distance", "address_id")
            ),
        )
        .filter(F.col("match_rank") <= matches)
        .select("text", "match_rank", "address_id", "distance", "lon", "lat")
    )
    return (
        addresses.join(best_matches, "text", "left")
        .drop("text")
        .fillna({"match_rank": 0})
    )


def _build_street_pages(entries: DataFrame, matches: int) -> DataFrame:
    """Group each postcode's streets into pages of bounded size.

    Each street has a ``sample``, a ``radius`` and ``enough``, the distance from the sample covering ``matches`` entries.
    """
    offset_counts = entries.groupBy(*_STREET, "sample", "offset").count()
    offsets = F.flatten(
        F.collect_list(
            F.array_repeat("offset", F.least("count", F.lit(matches)).cast("int"))
        )
    )
    streets = offset_counts.groupBy(*_STREET, "sample").agg(
        F.max("offset").alias("radius"),
        F.get(F.sort_array(offsets), matches - 1).alias("enough"),
    )
    paged_streets = assign_hash_blocks(
        checkpoint(streets), ["postcode"], ["street"], STREETS_PER_PAGE
    )
    return paged_streets.groupBy("postcode", "block").agg(
        F.collect_list(F.struct(*streets.columns[1:])).alias("streets")
    )


def _find_candidate_streets(
    queries: DataFrame, pages: DataFrame, matches: int
) -> DataFrame:
    """Find streets that may have an entry within ``reach``, a distance guaranteed to cover ``matches`` entries."""
    sample_distances = F.transform(
        "streets.sample", lambda sample: F.levenshtein("text", sample)
    )
    single_street_bound = F.array_min(
        F.zip_with(
            "gaps",
            "streets.enough",
            lambda distance, top_k_radius: distance + top_k_radius,
        )
    )
    candidate_filter = "reach IS NULL OR gap - radius <= reach"
    page_candidates = (
        spread(queries.join(pages.drop("block"), "postcode"))
        .withColumn("gaps", evaluate_once(sample_distances))
        .withColumn(
            "reach",
            evaluate_once(
                F.least(single_street_bound, F.get(F.sort_array("gaps"), matches - 1))
            ),
        )
        .select("*", F.posexplode("gaps").alias("at", "gap"))
        .selectExpr(
            "text",
            "postcode",
            "reach",
            "gap",
            "streets[at].street AS street",
            "streets[at].radius AS radius",
        )
        .filter(candidate_filter)
    )
    with_global_bound = spread(page_candidates, "text").withColumn(
        "reach", F.min("reach").over(Window.partitionBy("text"))
    )
    return with_global_bound.filter(candidate_filter).select(
        "text", "reach", "gap", *_STREET
    )

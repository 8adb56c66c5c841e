"""Parsers for geographic JSON documents: road geometries, geocoder responses and places keyed by code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import finite, holds, is_finite
from coilyard.functions.records import evaluate_once

OK = "ok"
UNREADABLE = "unreadable"
NOT_A_LINE = "not_a_line"
BAD_COORDINATES = "bad_coordinates"
NO_RESULT = "no_result"

_PROPERTY_TYPES = {
    "label": "string",
    "score": "double",
    "housenumber": "string",
    "street": "string",
    "postcode": "string",
    "city": "string",
}
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_json_object(json_col: str) -> Column:
    """Parse a complete JSON object into a variant; return null for anything else."""
    # The parser stops after the first value, so wrap the input in an outer object to make trailing text an error.
    object_text = F.when(F.col(json_col).rlike(r"\A\s*\{"), F.col(json_col))
    wrapped = F.try_parse_json(F.concat(F.lit('[{"whole":'), object_text, F.lit("}]")))
    return F.try_variant_get(wrapped, "$[0].whole", "variant")


def read_lines(segments: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``geojson``, adding a ``status`` and, for valid geometries, ``parts``: lines of [x, y] positions.

    If ``strict`` is set, the job fails on the first geometry that is not a valid line.
    """
    geom_type = F.try_variant_get("_document", "$.type", "string")
    coords_json = F.to_json(F.try_variant_get("_document", "$.coordinates", "variant"))
    parts_json = F.when(
        geom_type == "LineString", F.format_string("[%s]", coords_json)
    ).when(geom_type == "MultiLineString", coords_json)
    parts = F.col("parts")
    has_valid_coords = F.forall(
        F.flatten(parts),
        lambda xy: (F.size(xy) == 2) & is_finite(xy[0]) & is_finite(xy[1]),
    )
    status = (
        F.when(F.col("_document").isNull(), UNREADABLE)
        .when(~holds(geom_type.isin("LineString", "MultiLineString")), NOT_A_LINE)
        .when(has_valid_coords & (F.size(F.flatten(parts)) >= 2), OK)
        .otherwise(BAD_COORDINATES)
    )
    if strict:
        error_message = F.format_string(
            "segment %s is not a line: %s", "segment_id", status
        )
        status = F.when(status == OK, OK).otherwise(F.raise_error(error_message))
    return (
        segments.withColumn("_document", evaluate_once(parse_json_object("geojson")))
        .withColumn(
            "parts",
            evaluate_once(F.from_json(parts_json, "array<array<array<double>>>")),
        )
        .withColumn("status", evaluate_once(status))
        .withColumn("parts", F.when(F.col("status") == OK, parts))
        .drop("_document")
    )


def explode_vertices(lines: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return one row per vertex of each line, numbered from 1; a rejected geometry yields one row numbered 0."""
    parts = lines.select(
        *keep_cols, "status", F.posexplode_outer("parts").alias("part", "positions")
    )
    vertices = parts.select("*", F.posexplode_outer("positions").alias("vertex", "xy"))
    vertex_exprs = [
        "coalesce(part + 1, 0) AS part_no",
        "coalesce(vertex + 1, 0) AS vertex_no",
        "xy[0] AS x",
        "xy[1] AS y",
    ]
    return vertices.filter("part IS NULL OR vertex IS NOT NULL").selectExpr(
        *keep_cols, "status", *vertex_exprs
    )


def extract_first_features(
    responses: DataFrame, response_col: str, keep_cols: list[str]
) -> DataFrame:
    """Extract the coordinates and properties of the first feature in each stored geocoder response."""
    features = F.try_variant_get(
        parse_json_object(response_col), "$.features", "array<variant>"
    )
    n_features = F.array_size("features")
    first_feature = F.get("features", 0)
    return (
        responses.filter(F.col(response_col).isNotNull())
        .withColumn("features", evaluate_once(features))
        .select(
            *keep_cols,
            F.when(n_features > 0, OK)
            .when(n_features == 0, NO_RESULT)
            .otherwise(UNREADABLE)
            .alias("status"),
            n_features.alias("n_features"),
            F.try_variant_get(
                first_feature, "$.geometry.coordinates[0]", "double"
            ).alias("lon"),
            F.try_variant_get(
                first_feature, "$.geometry.coordinates[1]", "double"
            ).alias("lat"),
            *(
                F.try_variant_get(first_feature, f"$.properties.{name}", dtype).alias(
                    name
                )
                for name, dtype in _PROPERTY_TYPES.items()
            ),
        )
    )


def parse_keyed_places(
    maps: DataFrame, key_col: str, json_col: str, excluded_codes_col: str
) -> DataFrame:
    """Parse ``{code: {capital, lat, long}}`` documents into one row per place, skipping codes in ``excluded_codes_col``.

    ``reason`` is null for a valid place. An unparseable document yields one row with a null ``province``.
    """

    def parse_coordinate(field: str) -> Column:
        text = F.try_variant_get("entry", f"$.{field}", "string")
        return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))

    entries = F.try_variant_get(
        parse_json_object(json_col), "$", "map<string, variant>"
    )
    is_unreadable = F.col("entries").isNull()
    has_invalid_coords = F.col("lat").isNull() | F.col("long").isNull()
    return (
        maps.select(
            key_col, excluded_codes_col, evaluate_once(entries).alias("entries")
        )
        .select(
            key_col,
            excluded_codes_col,
            is_unreadable.alias("unreadable"),
            F.explode_outer("entries").alias("province", "entry"),
        )
        .filter(
            F.col("unreadable")
            | F.col("province").isNotNull()
            & ~holds(F.array_contains(excluded_codes_col, F.col("province")))
        )
        .withColumns({"lat": parse_coordinate("lat"), "long": parse_coordinate("long")})
        .select(
            key_col,
            "province",
            F.try_variant_get("entry", "$.capital", "string").alias("capital"),
            "lat",
            "long",
            F.when(F.col("unreadable"), UNREADABLE)
            .when(has_invalid_coords, BAD_COORDINATES)
            .alias("reason"),
        )
    )

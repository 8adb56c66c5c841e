"""Graph colouring for maps, each stored as a single row with a list of borders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_arrow_udf
from coilyard.kernels.colouring import find_exact_colouring
from coilyard.operators.partitioning import spread

MAP_COLOURS = 4


def colour_maps(
    maps_df: DataFrame, key: str, n_colours: int = MAP_COLOURS
) -> DataFrame:
    """Assign each province a colour, or null if its map needs more colours. Fails if neighbours share a colour."""
    edges_df = spread(maps_df.select(key, "borders"), key).select(
        key, F.inline("borders")
    )
    symmetric_edges_df = edges_df.selectExpr(
        key, "stack(2, province, neighbour, neighbour, province) AS (province, other)"
    )
    adjacency_df = (
        symmetric_edges_df.dropna(subset="province")
        .groupBy(key, "province")
        .agg(F.collect_set(F.nullif("other", "province")).alias("neighbours"))
    )
    colour_udf = make_arrow_udf(partial(_colour_map, n_colours), "map<string, int>")
    coloured_df = (
        adjacency_df.groupBy(key)
        .agg(F.collect_list(F.struct("province", "neighbours")).alias("provinces"))
        .withColumn("colours", colour_udf("provinces.province", "provinces.neighbours"))
        .select(key, "colours", F.inline("provinces"))
    )
    colours = F.col("colours")
    province_colour = colours[F.col("province")]
    has_conflict = F.exists(
        "neighbours", lambda neighbour: colours[neighbour] == province_colour
    )
    return coloured_df.select(
        key,
        "province",
        F.size("neighbours").alias("n_neighbours"),
        colours.isNotNull().alias("colourable"),
        F.when(has_conflict, F.raise_error("two neighbours share a colour"))
        .otherwise(province_colour)
        .alias("colour"),
    )


def _colour_map(
    n_colours: int, provinces: list[str], neighbours: list[list[str]]
) -> dict[str, int] | None:
    return find_exact_colouring(dict(zip(provinces, map(set, neighbours))), n_colours)

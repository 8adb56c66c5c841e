"""Writers for the text files that other plant systems import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.clock import format_compact_time, format_slashed_time
from coilyard.sources.tables import build_overwrite_writer

# Column headers for the prediction CSV format.
CSV_HEADER = ("Date", "python_onnx")


def write_tsv(
    predictions: DataFrame, path: str, partition_by: Sequence[str], whole: bool = True
) -> None:
    """Write non-null predictions as ``yyyyMMdd_HHmmss value`` lines, space-delimited despite the .tsv extension."""
    time = format_compact_time(F.col("ts")).alias("time")
    lines = predictions.dropna(subset="prediction").select(
        *partition_by, time, "prediction"
    )
    build_overwrite_writer(lines, path, partition_by, whole).option(
        "extension", "tsv"
    ).csv(path, sep=" ")


def write_csv(predictions: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write non-null predictions as ``yyyy/MM/dd HH:mm:ss,value`` lines with a header row."""
    time = format_slashed_time(F.col("ts")).alias(CSV_HEADER[0])
    value = F.col("prediction").alias(CSV_HEADER[1])
    lines = predictions.dropna(subset="prediction").select(*partition_by, time, value)
    build_overwrite_writer(lines, path, partition_by).csv(path, header=True)


def write_listing(
    listing: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    column_headers: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write definitions as one sorted, semicolon-delimited file per output partition, each with a header row.

    A single task is enough because the row count scales with the specs, not with the data volume.
    """
    sorted_df = listing.repartition(1).sortWithinPartitions(*sort_cols)
    if column_headers:
        sorted_df = sorted_df.select(
            *partition_by,
            *(F.col(name).alias(header) for name, header in column_headers.items())
        )
    build_overwrite_writer(sorted_df, path, partition_by).csv(
        path,
        sep=";",
        header=True,
        escape='"',
        escapeQuotes=False,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

"""Read and write the Parquet tables used as job inputs and outputs."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import islice
from pathlib import Path
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

COIL_KEYS = ["coil_id", "mill", "ts"]

# Entries that Spark writes to an output folder: data files, markers, checksums and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|_SUCCESS|_temporary|_pending|\..*\.crc|\.spark-staging|\w+="
)
_MAX_NAMES_TO_CHECK = 50

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_WAVES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_coils(
    spark: SparkSession, data_dir: str, columns: Iterable[str] = ()
) -> DataFrame:
    """Read deduplicated coils with their id, mill, timestamp and the requested columns.

    Rows that share a ``coil_id`` are exact duplicates, so ``distinct`` is sufficient. Unlike deduplication by key,
    it remains a hash aggregate and allows predicate pushdown to the scan.
    """
    return (
        read_table(spark, data_dir, "coils")
        .select(*dict.fromkeys([*COIL_KEYS, *columns]))
        .distinct()
    )


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which is preserved even if the table is empty or partitioned."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it has not been written yet."""
    return spark.read.schema(schema).parquet(
        *([path] if list_folder(spark, path, 1) else [])
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at a few tasks per core. By default Spark starts one per path, up to 10,000."""
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    spark.conf.set(
        LISTING_PARALLELISM_KEY,
        min(
            int(original_parallelism),
            LISTING_WAVES * spark.sparkContext.defaultParallelism,
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original_parallelism)


def build_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), whole: bool = True
) -> DataFrameWriter:
    """Build a writer that overwrites the table at ``path``, or only the partitions in ``df`` if ``whole`` is false.

    A full overwrite rejects a folder containing non-Spark files, to prevent data loss from a mistyped path.
    """
    if whole:
        unexpected_names = [
            name
            for name in list_folder(df.sparkSession, path, _MAX_NAMES_TO_CHECK)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} is not an earlier output: it holds {unexpected_names[0]!r}"
            )
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if whole else "dynamic"
    )
    return writer.partitionBy(*partition_by)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    build_overwrite_writer(df, path, partition_by).parquet(path)
    return read_with_schema(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged."""
    build_overwrite_writer(df, path, partition_by, whole=False).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return ``path`` as a local ``Path``, or None if it is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text, such as a report, as one UTF-8 file on any Hadoop file system."""
    file_system, file = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(file)) as stream:
        stream.write(bytearray(text.encode()))


def publish_document(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a text file. If ``path`` already exists, leave it unchanged and return False."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    write_text_file(spark, temp_path, text)
    file_system, file = _resolve_hadoop_path(spark, path)
    is_published = not file_system.exists(file) and file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], file
    )
    if not file_system.exists(file):
        raise OSError(f"{path} could not be published")
    return is_published


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, file = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(file)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, folder = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(folder).getLength()


def list_folder(spark: SparkSession, path: str, limit: int | None = None) -> list[str]:
    """List the names directly inside a folder on any Hadoop file system. A missing folder gives an empty list."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(folder) if file_system.exists(folder) else []
    return [entry.getPath().getName() for entry in islice(entries, limit)]


def to_safe_path_segment(name: str) -> str:
    """Escape a name from the data as a single path segment, preventing hidden file names and path traversal."""
    escaped = quote(name, safe="=").replace(".", "%2E")
    return "%5F" + escaped[1:] if escaped.startswith("_") else escaped or "%"

"""Read and write WARC archives, deduplicating payloads on write.

All I/O uses Spark's built-in reader and writer, so any Hadoop-compatible file system is supported and failed tasks
leave no partial files.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from coilyard.llm.batches import slices
from coilyard.llm.frames import deduplicate_by_key, null_to_empty
from coilyard.llm.lookups import join_sparse
from coilyard.llm.warc_records import (
    RECORD_SCHEMA,
    Capture,
    decode_archive,
    encode_record,
    gzip_member,
)
from coilyard.operators.partitioning import join_lookup
from coilyard.workspace import materialize

# Approximate payload bytes per chunk and maximum chunks per archive. Together they bound the reader's memory use.
CHUNK_BYTES = 2**20
CHUNKS_PER_ARCHIVE = 64

# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. Spark's text writer
# requires a line separator, so each chunk's final byte is stripped and written as the separator instead.
LAST_BYTE = "\0"


def write_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per ``page_id`` to a new directory, from ``url``, ``html`` and ``captured_at`` (UTC).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ID becomes a response record and
    the others become revisit records. Duplicates are found by grouping digests rather than payloads. Null HTML becomes
    an empty payload, a null or empty URL becomes ``about:blank``, and a null timestamp becomes the Unix epoch. Rows
    are deduplicated by ID, rows with a null ID are dropped, and extra columns are ignored. Large pages are never split
    or truncated. Empty input produces a directory with no records.
    """
    captured_at = F.coalesce(
        F.col("captured_at").cast("timestamp_ntz"),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    captures = deduplicate_by_key(pages, "page_id").select(
        "page_id",
        F.struct("page_id", "url", captured_at.alias("captured_at")).alias("capture"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    digests = materialize(
        candidates.select(
            "page_id", "capture", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("n_pages")
    )
    duplicates = join_lookup(
        digests.drop("capture"), groups.where("n_pages > 1").drop("n_pages"), ["digest"]
    )
    revisits = materialize(
        duplicates.where("page_id != original.page_id").select("page_id", "original")
    )
    records = join_sparse(captures, revisits, "page_id", "left").select(
        "capture", "payload", "original"
    )
    chunks = records.mapInArrow(_encode_chunks, "chunk binary").select(
        F.col("chunk").cast("string")
    )
    chunks.write.option("maxRecordsPerFile", CHUNKS_PER_ARCHIVE).text(
        output_dir, compression="none", lineSep=LAST_BYTE
    )


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["payload"], CHUNK_BYTES)
    ):
        chunk = b"".join(
            encode_record(
                Capture(**row["capture"]),
                row["payload"],
                row["original"] and Capture(**row["original"]),
            )
            for row in rows.to_pylist()
        )
        if not chunk.endswith(LAST_BYTE.encode()):
            chunk += gzip_member(b"")
        yield pa.record_batch({"chunk": [chunk[:-1]]})


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read a directory of WARC archives into one row per record, with its ``archive``, ``offset`` and ``length``.

    For responses, ``payload_bytes`` and ``payload_digest`` are computed from the payload, and ``is_intact`` reports
    whether the digest matches the header. Revisits have a null ``payload``, take the full payload's size and digest
    from their headers, and hold the original page ID in ``refers_to``. A corrupt byte range yields a row with only its
    location set and ``is_intact`` false. Files may be uncompressed or contain one gzip member per record. Each task
    holds one file in memory at a time.
    """
    schema = StructType.fromDDL(f"archive string, {RECORD_SCHEMA}")
    schema = schema if with_payloads else StructType(schema.fields[:-1])
    row_type = to_arrow_type(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            archive_path = path.as_py()
            buffer = []
            start_offset = 0
            for record in decode_archive(content.as_py()):
                if record.offset - start_offset > CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, start_offset = [], record.offset
                buffer.append((archive_path, *record)[: row_type.num_fields])
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("path", "content")
        .mapInArrow(decode_batches, schema)
    )

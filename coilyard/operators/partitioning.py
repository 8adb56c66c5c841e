"""Skew-tolerant joins, ranking and pair generation."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BooleanType, NumericType

from coilyard.functions.records import typed_literal
from coilyard.workspace import checkpoint, is_local_mode

# Broadcast size limits for lookup tables and models.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_MODEL_BYTES = 512 * 2**20

# Fixed overhead per row and per field of a broadcast table, excluding variable-length data.
ROW_BYTES, FIELD_BYTES = 24, 8

# Maximum rows from a single group that one task joins, ranks or pairs.
JOIN_BLOCK_ROWS = 200_000
MAX_WINDOW_ROWS = 500_000
PAIR_BLOCK_ROWS = 500

# Only this many of the largest groups count as hot. The rest each hold too small a share of the rows to skew a join.
MAX_HOT_GROUPS = 50_000
STREAM_SALTS = 32


def task_count(spark: SparkSession) -> int:
    """Return the target tasks per stage: the core count, raised to the shuffle partition count on a cluster."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        n_cores
        if is_local_mode(spark)
        else max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(df: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Repartition for compute-heavy work, where size-based partitioning would produce too few tasks.

    Multiple ``waves`` of smaller tasks balance the load when group costs vary widely.
    """
    return df.repartition(waves * task_count(df.sparkSession), *keys)


def ensure_min_partitions(table: DataFrame) -> DataFrame:
    """Repartition a newly read table only if it has fewer partitions than there are cores."""
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= n_cores else spread(table)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its serialised size.

    Also suitable for other objects whose size depends on configuration rather than data volume.
    """
    size_bytes = len(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))
    if size_bytes > MAX_MODEL_BYTES:
        raise ValueError(f"{size_bytes} bytes are too many to send to every task")
    return spark.sparkContext.broadcast(model)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. This scans the table, so materialise it first."""
    variable_length_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in variable_length_cols
    )
    row_size = sum(
        byte_lengths, F.lit(ROW_BYTES + FIELD_BYTES * len(table.columns)).cast("long")
    )
    return (table.agg(F.sum(row_size)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it fits. Larger tables fall back to a shuffle join."""
    return F.broadcast(table) if fits_broadcast(table) else table


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, by: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on the ``by`` keys, using an inner or left join.

    Without join keys, the lookup must have at most one row and is added as literals. Otherwise a small lookup is
    broadcast, and a large one uses a salted join to distribute hot keys across tasks.
    """
    if not by:
        return _add_literal_columns(rows, lookup_df, how)
    return join_materialised_lookup(rows, checkpoint(lookup_df), by, how)


def join_materialised_lookup(
    rows: DataFrame, lookup_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but skip the checkpoint because the keyed lookup is already materialised."""
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(by), how)
    return _salted_join(rows, lookup_df, list(by), how)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, by: list[str], how: str
) -> DataFrame:
    """Join on salted keys, replicating the lookup rows once per salt. Only hot keys get multiple salts.

    Streaming rows cannot be counted in advance, so every key in a stream gets ``STREAM_SALTS`` salts.
    """
    if rows.isStreaming:
        with_salt_counts_df, lookup_df = (
            df.withColumn("_salts", F.lit(STREAM_SALTS)) for df in (rows, lookup_df)
        )
    else:
        hot_keys_df = find_hot_groups(rows, by, JOIN_BLOCK_ROWS).withColumnRenamed(
            "n_blocks", "_salts"
        )
        with_salt_counts_df, lookup_df = (
            df.join(hot_keys_df, by, "left").fillna({"_salts": 1})
            for df in (rows, lookup_df)
        )
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_df = with_salt_counts_df.withColumn(
        "_salt", F.pmod(F.hash(*atomic_cols), "_salts")
    ).drop("_salts")
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df.hint("merge"), [*by, "_salt"], how).drop(
        "_salt"
    )


def find_hot_groups(df: DataFrame, by: Sequence[str], block_rows: int) -> DataFrame:
    """Return ``n_blocks`` for the ``MAX_HOT_GROUPS`` largest groups above ``block_rows``, with a broadcast hint."""
    block_counts_df = df.groupBy(*by).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks")
    )
    return F.broadcast(
        checkpoint(
            block_counts_df.filter("n_blocks > 1")
            .orderBy(F.desc("n_blocks"), *by)
            .limit(MAX_HOT_GROUPS)
        )
    )


def _add_literal_columns(rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    lookup_rows = lookup_df.take(2)
    if len(lookup_rows) > 1:
        raise ValueError("a lookup without keys must have at most one row")
    values = lookup_rows[0] if lookup_rows else [None] * len(lookup_df.columns)
    rows = rows.withColumns(
        {
            field.name: typed_literal(value, field.dataType)
            for field, value in zip(lookup_df.schema, values)
        }
    )
    return rows if lookup_rows or how == "left" else rows.filter(F.lit(False))


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Spark prunes each partition before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(
            *(F.desc_nulls_last(name) for name in order_by)
        )
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a zero-based ``row_no`` within groups of any size. ``order_by`` must be unique within each group.

    Rows are range-partitioned, numbered per partition and offset by the group's row count in preceding partitions.
    A plain window is used instead when the measured ``max_group_size`` is small enough for one task.
    """
    if by and max_group_size is not None and max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)).cast("long")
            - 1,
        )
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*by).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(*keys).count().select(*keys, offset.alias("_before"))
    )
    local_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    numbered_df = partitioned_df.withColumn("row_no", local_row_number - 1).join(
        offsets_df, keys
    )
    return numbered_df.select(
        *df.columns, (F.col("row_no") + F.col("_before")).alias("row_no")
    )


def assign_hash_blocks(
    df: DataFrame, by: Sequence[str], key: Sequence[str], block_rows: int
) -> DataFrame:
    """Hash each group's rows on ``key`` into ``n_blocks`` blocks of roughly ``block_rows`` rows."""
    block_counts_df = df.groupBy(*by).agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks")
    )
    with_block_counts_df = join_lookup(
        df, block_counts_df.filter(F.col("n_blocks") > 1), by, "left"
    ).fillna({"n_blocks": 1})
    return with_block_counts_df.withColumn(
        "block", F.pmod(F.xxhash64(*key), "n_blocks").cast("int")
    )


def generate_unordered_pairs(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Return all unordered row pairs within each group, as structs ``a`` and ``b`` with ``a.key < b.key``.

    Use only when the result is the full distance matrix. For large groups, the upper triangle is split into tiles
    of bounded size, each with its own join key.
    """
    record = F.struct(*(name for name in df.columns if name not in by))
    block = F.col("block")
    last_block = F.col("n_blocks") - 1
    blocked_df = assign_hash_blocks(df, by, [key], PAIR_BLOCK_ROWS)
    left_df = blocked_df.select(
        *by,
        record.alias("p"),
        block.alias("row"),
        F.explode(F.sequence(block, last_block)).alias("col"),
    )
    right_df = blocked_df.select(
        *by,
        record.alias("q"),
        F.explode(F.sequence(F.lit(0), block)).alias("row"),
        block.alias("col"),
    )
    join_keys = [*by, "row", "col"]
    p, q = F.col("p"), F.col("q")
    is_ordered = p[key] < q[key]
    pairs_df = spread(left_df, *join_keys).join(
        spread(right_df, *join_keys).hint("merge"), join_keys
    )
    return pairs_df.filter((F.col("row") < F.col("col")) | is_ordered).select(
        *by,
        F.when(is_ordered, p).otherwise(q).alias("a"),
        F.when(is_ordered, q).otherwise(p).alias("b"),
    )

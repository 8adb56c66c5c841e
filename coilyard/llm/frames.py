"""DataFrame and Column helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.draws import uniform_draw
from coilyard.llm.lookups import join_sparse
from coilyard.operators.partitioning import get_max_row_per_key
from coilyard.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum file split size. Scanning a table with less than this per core leaves cores idle.
MIN_SPLIT_BYTES = 4 * 2**20


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same names. The struct is evaluated once per row."""
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a newly read table across all cores if its files are too small to use them all."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(n_cores) if size_bytes < n_cores * MIN_SPLIT_BYTES else df


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the highest content hash among duplicates.

    Duplicates are detected from the key column alone, so full rows are shuffled only for duplicated keys.
    """
    non_null = df.filter(F.col(key).isNotNull())
    duplicate_keys = materialize(
        non_null.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return non_null
    duplicates = join_sparse(non_null, duplicate_keys, key, "left_semi")
    row = F.struct(*columns_except(df, []))
    duplicates = duplicates.select(
        key, row.alias("row"), F.xxhash64(F.to_json(row)).alias("hash")
    )
    deduplicated = get_max_row_per_key(duplicates, [key], ["hash"]).select("row.*")
    return join_sparse(non_null, duplicate_keys, key, "left_anti").union(deduplicated)


def sample_distinct(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash, so the sample is deterministic across runs."""
    draw = uniform_draw(0, "sample", *df.columns)
    return (
        df.filter(draw * df.count() < 2 * max_rows)
        .distinct()
        .orderBy(draw)
        .limit(max_rows)
    )

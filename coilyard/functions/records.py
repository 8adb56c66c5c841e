"""Helpers for building structs, arrays and DataFrames from Column expressions and Python values."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def make_struct(**fields) -> Column:
    """Build a struct from the given fields, converting Python values to literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct in ``records``."""
    return F.inline(F.array(*records))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def typed_literal(value, data_type: DataType) -> Column:
    """Convert a collected value of any nested type to a literal that Catalyst can constant-fold."""
    return F.expr(_literal_sql(value, data_type)).cast(data_type.simpleString())


def _literal_sql(value, data_type: DataType) -> str:
    if value is None:
        return "NULL"
    if isinstance(data_type, StructType):
        return f"struct({', '.join(_literal_sql(item, field.dataType) for item, field in zip(value, data_type))})"
    if isinstance(data_type, ArrayType):
        return f"array({', '.join(_literal_sql(item, data_type.elementType) for item in value)})"
    if isinstance(data_type, MapType):
        keys_sql = _literal_sql(value.keys(), ArrayType(data_type.keyType))
        return f"map_from_arrays({keys_sql}, {_literal_sql(value.values(), ArrayType(data_type.valueType))})"
    # Hex-encode the value so arbitrary strings need no SQL escaping.
    return f"CAST(string(X'{str(value).encode().hex()}') AS {data_type.simpleString()})"


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union zero or more DataFrames, matching columns by position."""
    return reduce(DataFrame.union, dfs, create_local_df(spark, [], schema))


def positions(count: Column) -> Column:
    """Return the index array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def find(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches ``predicate``, or null if none does."""
    return F.get(F.filter(items, predicate), 0)


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function of plain Python values as a UDF that processes Arrow batches."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*(column.to_pylist() for column in columns))],
            arrow_type,
        )

    udf = F.arrow_udf(process_batch, data_type)
    return lambda *columns: evaluate_once(udf(*columns))

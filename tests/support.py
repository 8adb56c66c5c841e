"""Helpers shared by the tests."""

import os
from dataclasses import replace
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from coilyard.plans import trials
from coilyard.spec import NUMERIC, ModelSpec


def get_shared_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows to Parquet using the shared test schemas and return the folder path. Omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_shared_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-7,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        (f for f in actual.schema if not pa.types.is_nested(f.type)),
        key=lambda f: pa.types.is_floating(f.type),
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def group_rows_by_key(df: DataFrame, key: str) -> dict:
    groups = {}
    for row in df.collect():
        groups.setdefault(row[key], []).append(row)
    return groups


def read_clean_coils(
    data_dir: str, spec: ModelSpec, in_period: bool = True, with_target: bool = True
) -> pd.DataFrame:
    """Read and deduplicate coils with pandas, keeping the rows that are valid for the model spec."""
    coils = (
        pd.read_parquet(f"{data_dir}/coils.parquet")
        .drop_duplicates("coil_id")
        .sort_values("coil_id")
    )
    is_valid = (coils.ts.between(spec.start, spec.end) | (not in_period)) & (
        np.isfinite(coils[spec.target.name]) | (not with_target)
    )
    for factor in spec.factors:
        values = coils[factor.name]
        if factor.kind == NUMERIC:
            is_valid &= values.between(factor.low, factor.high)
        else:
            is_valid &= (
                values.notna() if factor.levels is None else values.isin(factor.levels)
            )
    return coils[is_valid].reset_index(drop=True)


def read_text_lines(folder: Path, pattern: str) -> list[str]:
    return [
        line
        for file in sorted(folder.rglob(pattern))
        for line in file.read_text("utf-8").splitlines()
    ]


def fail_once(monkeypatch, target, attr_name: str, on_call: int) -> None:
    """Simulate a node failure mid-run by patching a callable to raise OSError on call number `on_call`."""
    original, calls = getattr(target, attr_name), []

    def call_or_fail(*args):
        calls.append(None)
        if len(calls) == on_call:
            raise OSError("lost")
        return original(*args)

    monkeypatch.setattr(target, attr_name, call_or_fail)

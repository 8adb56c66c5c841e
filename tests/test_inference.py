"""Test jobs that use external ONNX models against direct ONNX Runtime calls."""

import numpy as np
import onnxruntime
import pandas as pd
import pytest
from pytest import approx

from coilyard.mill import SECOND_STAND
from coilyard.plans import inference, ingestion_sql
from tests.support import (
    assert_same_rows,
    read_clean_coils,
    read_rows,
    collect_sorted_tuples,
    run_sql,
    read_text_lines,
)


@pytest.fixture(scope="module")
def contents(plant) -> dict[str, bytes]:
    return {
        row["spec_name"]: row["onnx_model"]
        for row in read_rows(plant, "model_specs")
        if row["onnx_model"]
    }


@pytest.fixture(scope="module")
def predict(contents):
    sessions = {
        name: onnxruntime.InferenceSession(model_bytes)
        for name, model_bytes in contents.items()
    }

    def run_model(name: str, df: pd.DataFrame) -> pd.Series:
        inputs = (
            df[[arg.name for arg in sessions[name].get_inputs()]]
            .replace([np.inf, -np.inf], np.nan)
            .dropna()
        )
        feed = {
            column: inputs[[column]].to_numpy(
                object if column == "metal" else np.float32
            )
            for column in inputs
        }
        return pd.Series(
            sessions[name].run(None, feed)[0].ravel(), inputs.index, float
        ).reindex(df.index)

    return run_model


def score_with_each_model(df: pd.DataFrame, contents: dict, predict) -> pd.DataFrame:
    formatted_df = df.assign(
        tsv_date=df.ts.dt.strftime("%Y%m%d_%H%M%S"),
        csv_date=df.ts.dt.strftime("%Y/%m/%d %H:%M:%S"),
    )
    return pd.concat(
        formatted_df.assign(spec_name=name, prediction=predict(name, df))
        for name in contents
    )


def assert_exported_scores_match(
    lines: list[str], separator: str, expected: pd.DataFrame
) -> None:
    actual = [
        (timestamp, float(value))
        for timestamp, value in (line.split(separator) for line in lines)
    ]
    assert sorted(actual) == sorted(expected.dropna().itertuples(index=False))


def test_scored_exports_are_written_as_tsv_and_csv(
    spark, plant, tmp_path, contents, predict
):
    for name, model_bytes in contents.items():
        (tmp_path / f"{name}.onnx").write_bytes(model_bytes)
    inference.score_exports_to_files(spark, plant, tmp_path / "out")
    scores_df = inference.score_exports_to_files(
        spark, plant, tmp_path / "out", models_path=str(tmp_path)
    )
    records = (
        run_sql(plant, ingestion_sql.READ_CSV_EXPORTS)
        .to_pandas()
        .query("status == 'ok'")
    )
    assert_same_rows(
        scores_df,
        score_with_each_model(records, contents, predict)[scores_df.columns],
        1e-5,
    )
    for name, rows in scores_df.toPandas().groupby("spec_name"):
        tsv, csv = (
            read_text_lines(tmp_path / "out" / fmt / f"spec_name={name}", f"*.{fmt}")
            for fmt in ("tsv", "csv")
        )
        assert csv[0] == "Date,python_onnx"
        assert_exported_scores_match(tsv, " ", rows[["tsv_date", "prediction"]])
        assert_exported_scores_match(
            [line for line in csv if line != csv[0]],
            ",",
            rows[["csv_date", "prediction"]],
        )


def test_sensitivity_matches_onnx_runtime(spark, plant, predict):
    expected = []
    for mill, rows in read_clean_coils(plant, SECOND_STAND).groupby("mill"):
        baseline = rows[SECOND_STAND.numerics].mean().to_dict() | {"metal": "other"}
        perturbations = {
            col: (col, rows[col].min() + np.ptp(rows[col]) * np.array([0.25, 0.75]))
            for col in SECOND_STAND.numerics
        }
        perturbations |= {
            f"metal={level}": ("metal", ["other", level])
            for level in rows.metal.unique()
        }
        for term, (name, values) in perturbations.items():
            low, high = predict(
                "stand2_boosted", pd.DataFrame(baseline | {name: values})
            )
            expected.append((mill, term, low, high, high - low))
    actual_df = inference.external_model_sensitivity(spark, plant)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns), 1e-5)


def test_input_search_matches_fine_grid_search(spark, plant, tmp_path, predict):
    result_df = inference.search_model_inputs(spark, plant, tmp_path)
    actual = {(row.mill, row.metal): row for row in result_df.collect()}
    groups = read_clean_coils(
        plant, SECOND_STAND, in_period=False, with_target=False
    ).groupby(["mill", "metal"])
    assert actual.keys() == groups.groups.keys()
    for key, rows in groups:
        row, constraints = (
            actual[key],
            "esort_1 + esort_2 <= 32 + 1e-9 and sqrt(esort_1 ** 2 + esort_2 ** 2) <= 24 + 1e-9",
        )
        axes = [
            np.linspace(rows[name].min(), rows[name].max(), 60)
            for name in ("esort_1", "esort_2")
        ]
        grid = (
            pd.MultiIndex.from_product(axes, names=["esort_1", "esort_2"])
            .to_frame(index=False)
            .query(constraints)
        )
        assert row.mean_larg == approx(rows.larg.mean()) and row.feasible == (
            len(grid) > 0
        ) == (row.best_prediction is not None)
        if row.feasible:
            best = pd.DataFrame(
                {"esort_1": [row.best_esort_1], "esort_2": [row.best_esort_2]}
            ).query(constraints)
            assert all(
                axis[0] <= value <= axis[-1] for axis, value in zip(axes, best.iloc[0])
            )
            best_prediction, grid_predictions = (
                predict(
                    "stand2_boosted", df.assign(larg=row.mean_larg, metal=row.metal)
                )
                for df in (best, grid)
            )
            assert (
                approx(best_prediction[0], abs=1e-5)
                == row.best_prediction
                <= grid_predictions.min() + 0.25
            )
    traces = (
        pd.read_parquet(tmp_path / "trace")
        .sort_values("round")
        .groupby(["mill", "metal"])
        .best_so_far
    )
    assert (traces.size() == 30).all() and not (traces.diff() > 0).any()
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        inference.search_model_inputs(spark, plant)
    )

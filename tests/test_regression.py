"""Compare regression fits from aggregated moments with reference fits on the full design matrix."""

import json
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from coilyard.mill import FIRST_STAND, POWER_SPECS
from coilyard.operators import moments
from coilyard.operators.features import polynomial_terms
from coilyard.operators.formulas import display_number
from coilyard.operators.linear import Design, LinearModel, fit_linear
from coilyard.operators.power_law import fit_power_law_offset
from coilyard.operators.profiles import regression_metrics
from coilyard.plans import explanation, regression
from tests.brute_force import evaluate, least_squares, r_squared
from tests.odd_tables import EDGE_CASE_GRADE
from tests.support import (
    assert_same_rows,
    read_clean_coils,
    collect_sorted_tuples,
    read_text_lines,
)

NUMERICS = FIRST_STAND.numerics
LINEAR = polynomial_terms(NUMERICS, 1)
QUADRATIC = polynomial_terms(NUMERICS, 2)


@pytest.fixture(scope="module")
def coils(plant) -> pd.DataFrame:
    return read_clean_coils(plant, FIRST_STAND)


@pytest.fixture(scope="module")
def scaled(coils) -> pd.DataFrame:
    values = coils[NUMERICS].set_axis(list("abc"), axis=1)
    return coils.join((values - values.min()) / (values.max() - values.min()))


def fit_per_mill(coils: pd.DataFrame, terms: list, categorical_cols: list[str]):
    for mill, mill_df in coils.groupby("mill"):
        if fit := least_squares(mill_df, "pf1", terms, categorical_cols):
            yield mill, mill_df, *fit


def assert_rows(actual_df, expected_rows: list[tuple], tolerance: float = 1e-7) -> None:
    assert_same_rows(
        actual_df, pd.DataFrame(expected_rows, columns=actual_df.columns), tolerance
    )


def test_per_mill_fit_with_two_categorical_factors_matches_reference(
    spark, plant, coils, tmp_path
):
    expected, with_crew_df = [], coils.dropna(subset="crew")
    for mill, mill_df, fit, _ in fit_per_mill(with_crew_df, LINEAR, ["metal", "crew"]):
        standardized_df = mill_df.assign(
            **{
                name: (mill_df[name] - mill_df[name].mean()) / mill_df[name].std(ddof=0)
                for name in NUMERICS
            }
        )
        standardized_fit, _ = least_squares(
            standardized_df, "pf1", LINEAR, ["metal", "crew"]
        )
        expected += [
            (mill, term, fit[term], standardized_fit[term], len(mill_df))
            for term in fit
        ]
    assert_rows(regression.fit_linear_per_mill(spark, plant, tmp_path), expected)
    unfitted_mills = set(pd.read_parquet(tmp_path / "mills_without_model").mill)
    assert unfitted_mills and unfitted_mills == set(with_crew_df.mill) - {
        row[0] for row in expected
    }


def test_stand_models_match_reference(spark, plant):
    expected = []
    for spec in POWER_SPECS:
        coils_df = read_clean_coils(plant, spec)
        fit, _ = least_squares(
            coils_df, spec.name, polynomial_terms(spec.numerics, 1), ["metal"]
        )
        expected += [
            (
                spec.name,
                *item,
                len(coils_df),
                r_squared(coils_df[spec.name], evaluate(fit, coils_df)),
            )
            for item in fit.items()
        ]
    assert_rows(regression.fit_stand_models_linear(spark, plant), expected)


def test_coefficient_significance_matches_reference(spark, plant, coils):
    actual = {
        (row.mill, row.term): row
        for row in regression.coefficient_significance(spark, plant).collect()
    }
    for mill, mill_df, fit, std_errors in fit_per_mill(coils, LINEAR, ["metal"]):
        for term in list(fit)[1:]:
            row = actual.pop((mill, term))
            assert (row.coefficient, row.std_error) == approx(
                (fit[term], std_errors[term] or None)
            )
            assert (
                (row.description, row.unit) == (term, "")
                if "=" in term
                else row.unit == "mm"
            )
            if std_errors[term]:
                # Substituting t = sqrt(dof) * tan(angle) makes the Student's t density proportional to a power of cos(angle).
                dof = len(mill_df) - 3 - mill_df.metal.nunique()
                angles = np.linspace(
                    [np.arctan(abs(fit[term] / std_errors[term]) / np.sqrt(dof)), 0],
                    np.pi / 2,
                    20_001,
                )
                tail_area, half_area = np.trapezoid(
                    np.cos(angles) ** (dof - 1), angles, axis=0
                )
                assert row.p_value == approx(
                    tail_area / half_area, rel=1e-4, abs=1e-9
                ) and row.significant == (tail_area / half_area <= 0.05)
    assert not actual


def test_polynomial_fit_matches_reference(spark, plant, scaled):
    fit, _ = least_squares(scaled, "pf1", polynomial_terms("abc", 2), ["metal"])
    r2 = r_squared(scaled.pf1, evaluate(fit, scaled))
    assert_rows(
        regression.fit_polynomial(spark, plant),
        [(term.replace("*", ""), fit[term], len(scaled), r2) for term in fit],
    )


def test_ridge_cross_validation_matches_reference(spark, plant, scaled):
    sorted_df = scaled.sort_values(["ts", "coil_id"])
    x = np.column_stack(
        [
            *(
                sorted_df[list(term)].prod(axis=1)
                for term in polynomial_terms("abc", 2)
            ),
            pd.get_dummies(sorted_df.metal),
        ]
    )
    y = sorted_df.pf1.to_numpy()

    def score_fold(fold: np.ndarray, alpha: float) -> float:
        train_x = np.delete(x, fold, axis=0)
        train_y = np.delete(y, fold)
        centred = train_x - train_x.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ train_y
        )
        return r_squared(
            y[fold], train_y.mean() + (x[fold] - train_x.mean(axis=0)) @ weights
        )

    mean_scores = [
        np.mean(
            [
                score_fold(fold, 0.1 + 0.5 * i)
                for fold in np.array_split(np.arange(len(y)), 5)
            ]
        )
        for i in range(20)
    ]
    expected = [
        (i, 0.1 + 0.5 * i, score, i == np.argmax(mean_scores))
        for i, score in enumerate(mean_scores)
    ]
    assert_rows(regression.ridge_cross_validation(spark, plant), expected, 1e-10)


def test_factor_sensitivity_matches_reference(spark, plant, coils):
    expected = []
    for mill, mill_df, fit, _ in fit_per_mill(coils, QUADRATIC, ["metal"]):
        baseline = mill_df[NUMERICS].mean().to_dict() | {"metal": None}
        perturbations = {
            name: (
                name,
                mill_df[name].min() + np.ptp(mill_df[name]) * np.array([0.25, 0.75]),
            )
            for name in NUMERICS
        }
        perturbations |= {
            f"metal={level}": ("metal", [None, level])
            for level in mill_df.metal.unique()
        }
        predictions = [
            (term, *evaluate(fit, pd.DataFrame(baseline | {name: values})))
            for term, (name, values) in perturbations.items()
        ]
        ranked = sorted(predictions, key=lambda item: (item[1] - item[2], item[0]))
        expected += [
            (mill, term, low, high, high - low, rank)
            for rank, (term, low, high) in enumerate(ranked, 1)
        ]
    assert_rows(regression.factor_sensitivity(spark, plant), expected)


def test_formulas_reproduce_predictions_in_duckdb_and_spark(spark, plant, coils):
    formulas = {
        row.mill: row for row in regression.model_formula(spark, plant).collect()
    }
    for mill, mill_df, fit, _ in fit_per_mill(coils, QUADRATIC, ["metal"]):
        formula_row = formulas.pop(mill)
        test_df = pd.concat([mill_df, mill_df.assign(metal="unseen")])[
            [*NUMERICS, "metal"]
        ]
        duckdb_result = (
            duckdb.from_df(test_df)
            .project(f"{formula_row.formula} AS exact, {formula_row.display} AS shown")
            .df()
        )
        assert formula_row.n_rows == len(mill_df) and duckdb_result.shown.notna().all()
        np.testing.assert_allclose(
            duckdb_result.exact, evaluate(fit, test_df), atol=1e-7
        )
        if EDGE_CASE_GRADE in set(mill_df.metal):
            spark_result = (
                spark.createDataFrame(test_df).selectExpr(formula_row.formula).collect()
            )
            np.testing.assert_allclose(
                np.ravel(spark_result), duckdb_result.exact, atol=1e-9
            )
    assert not formulas


def test_display_number_rounds_by_magnitude(spark):
    expected = {
        5e-7: "0.0000005000",
        5e-6: "0.000005000",
        -0.0123456: "-0.0123",
        0.1: "0.100",
        10.0: "10.00",
        1234.56: "1234.6",
    }
    df = spark.createDataFrame([(value,) for value in expected], "value double")
    assert (
        dict(df.select("value", display_number(F.col("value"))).collect()) == expected
    )


def test_reconciled_contributions_match_reference(spark, plant, coils):
    fit, _ = least_squares(coils, "pf1", LINEAR, ["metal"])
    prediction = evaluate(least_squares(coils, "pf1", QUADRATIC, ["metal"])[0], coils)
    contributions = np.column_stack(
        [
            *(fit[name] * coils[name] for name in NUMERICS),
            ("metal=" + coils.metal).map(fit),
        ]
    )
    contributions -= contributions.mean(axis=0)
    residual = prediction - coils.pf1.mean() - contributions.sum(axis=1)
    adjusted = (
        contributions
        + np.abs(contributions)
        * (residual / np.abs(contributions).sum(axis=1))[:, None]
    )
    expected = zip(
        coils.coil_id,
        prediction,
        np.full(len(coils), coils.pf1.mean()),
        residual,
        *adjusted.T,
    )
    assert_rows(explanation.reconcile_contributions(spark, plant), list(expected))


def test_power_law_offset_exponent_minimizes_sse(spark, plant):
    coils = read_clean_coils(plant, replace(FIRST_STAND, factors=()), with_target=False)
    coils = coils[
        np.isfinite(coils.tonnage + coils.energy)
        & (coils.tonnage > 0)
        & (coils.energy > 0)
    ]
    fits = {
        row.mill: row for row in regression.fit_power_law_offset(spark, plant).collect()
    }
    assert fits.keys() == set(coils.mill)
    for mill, mill_df in coils.groupby("mill"):
        fit, x, y = (
            fits[mill],
            mill_df.tonnage.to_numpy(),
            (mill_df.energy / mill_df.tonnage).to_numpy(),
        )
        assert fit.n_rows == len(mill_df) and (fit.sse is None) == (len(set(x)) < 4)
        if fit.sse is not None:
            candidate_sses = [
                len(y) * y.var() * (1 - np.corrcoef(x**b, y)[0, 1] ** 2)
                for b in [*np.linspace(-5, 5, 200), fit.b + 1e-4, fit.b - 1e-4]
                if abs(b) <= 5
            ]
            assert fit.sse == approx(
                np.square(fit.a * x**fit.b + fit.c - y).sum()
            ) and fit.sse <= min(candidate_sses) * (1 + 1e-10)


@pytest.mark.parametrize("exponent", [-4.2, -1.0, 0.3, 5.0])
def test_power_law_offset_recovers_known_parameters(spark, exponent):
    points_df = spark.range(1, 400).selectExpr(
        "id / 37D AS x", f"2.5 * pow(id / 37D, {exponent}) + 7 AS y"
    )
    assert tuple(fit_power_law_offset(points_df, "x", "y").table.first()) == approx(
        (2.5, exponent, 7), rel=1e-3
    )


def test_model_report_writes_nested_json_per_mill(spark, plant, coils, tmp_path):
    regression.model_report(spark, plant, tmp_path)
    (report,) = map(
        json.loads,
        read_text_lines(tmp_path / "reports" / "model_name=pf1@M00000", "*.json"),
    )
    mill_df = coils[coils.mill == "M00000"]
    assert (
        report["cleaning"]["rows_after"] == len(mill_df)
        and report["cleaning"]["columns"]["larg"]["outliers"] > 0
    )
    assert (
        set(report["scores"]["test"].values()) == {None}
        and pd.Timestamp(report["last_ts"]) == mill_df.ts.max()
    )
    assert report["correlations"]["larg"]["esort_1"] == approx(
        mill_df.larg.corr(mill_df.esort_1)
    )
    assert {entry["level"] for entry in report["domain"]} == {
        None,
        *mill_df.metal,
    } and "Écroui" in report["formula"]


def test_save_each_overwrites_only_matching_groups(spark, tmp_path):
    def fit_grouped_model(slope: int, groups: str):
        df = spark.range(20).selectExpr(
            f"explode(array({groups})) AS line",
            "double(id) AS x",
            f"{slope}D * id AS y",
        )
        return fit_linear(df, Design("y", ["x"]), ["line"])

    fit_grouped_model(2, "'007', '', 'a/b'").save_each(str(tmp_path))
    fit_grouped_model(5, "'007'").save_each(str(tmp_path))
    test_df = spark.createDataFrame(
        [(line, 10.0) for line in ("007", "", "a/b", "new")], "line string, x double"
    )
    predictions = dict(
        LinearModel.load(spark, str(tmp_path))
        .predict(test_df)
        .select("line", "prediction")
        .collect()
    )
    assert predictions == approx({"007": 50, "": 20, "a/b": 20, "new": None})


@pytest.mark.parametrize(
    "z",
    ["0.1D", "3 * x + 0.7", "id % 2 * 0.3"],
    ids=["constant", "collinear", "set_by_level"],
)
def test_rank_deficient_design_requires_least_norm(spark, z):
    df = spark.range(0, 999, 1, 7).selectExpr(
        "string(id % 2) AS kind", "sin(id) AS x", f"{z} AS z", "2 * x + id % 2 AS y"
    )
    design = Design("y", ["x", "z"], ["kind"])
    assert fit_linear(df, design).fitted.isEmpty()
    assert fit_linear(df, design, least_norm=True).fitted.first().r2 == approx(1)


def test_rejects_high_cardinality_categorical_column(spark, monkeypatch):
    monkeypatch.setattr(moments, "MAX_CELLS", 10)
    df = spark.range(50).selectExpr(
        "1 AS line", "string(id) AS kind", "double(id) AS y"
    )
    with pytest.raises(Exception, match="at most 10 combinations"):
        fit_linear(df, Design("y", [], ["kind"]), ["line"]).table.collect()


def test_percentage_errors_are_trimmed(spark):
    scored_df = spark.createDataFrame(
        [(100.0, 110.0), (100.0, 300.0), (0.0, 5.0), (10.0, 20.0)],
        "y double, prediction double",
    )
    assert collect_sorted_tuples(regression_metrics(scored_df, "y").select("mape")) == [
        (55.0,)
    ]

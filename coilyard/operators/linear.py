"""Per-group linear and quadratic least-squares models, stored as a table and scored with Column expressions."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, all_of, holds, finite_or_nan
from coilyard.functions.records import (
    make_arrow_udf,
    make_struct,
    create_local_df,
    explode_records,
)
from coilyard.kernels import least_squares
from coilyard.operators.domain import sensitivity
from coilyard.operators.features import polynomial_terms, term_value
from coilyard.operators.moments import compute_cell_moments
from coilyard.operators.partitioning import join_lookup, spread
from coilyard.sources.tables import list_folder, read_with_schema, overwrite_table
from coilyard.sources.versions import Versions
from coilyard.spec import ModelSpec
from coilyard.workspace import checkpoint

# Schema of one model. All fields after is_fitted are null if the group's coefficients are underdetermined.
MODEL_SCHEMA = """struct<
    target: string, degree: int, numerics: array<string>, categories: array<string>, n_rows: bigint,
    is_fitted: boolean, baseline: double, intercept: double, r2: double, freedom: bigint,
    terms: array<struct<term: string, factors: array<string>, level: string, coefficient: double,
                        std_error: double, mean: double, deviation: double, low: double, high: double,
                        occurrences: bigint>>>"""


@dataclass(frozen=True)
class Design:
    """A model's structure: an intercept, polynomial terms of the numeric features, and one effect per level."""

    target: str
    numerics: Sequence[str]
    categories: Sequence[str] = ()
    degree: int = 1

    @classmethod
    def of(cls, spec: ModelSpec, degree: int = 1) -> "Design":
        return cls(spec.target.name, spec.numerics, spec.categories, degree)

    @property
    def terms(self) -> list[tuple[str, ...]]:
        return polynomial_terms(self.numerics, self.degree)

    @property
    def factors(self) -> list[str]:
        return [*self.numerics, *self.categories]

    def anonymous(self) -> "Design":
        """Return an equivalent design with positional column names."""
        numerics = tuple(f"numeric_{i}" for i in range(len(self.numerics)))
        return Design(
            "target",
            numerics,
            tuple(f"category_{i}" for i in range(len(self.categories))),
            self.degree,
        )

    def values(self) -> list[Column]:
        """Return the numeric term columns followed by the target column."""
        return [*map(term_value, self.terms), F.col(self.target)]


@dataclass(frozen=True)
class LinearModel:
    """A model table with one ``MODEL_SCHEMA`` row per ``by`` group.

    ``bind`` joins the model parameters to the rows to score. Methods that return a Column apply to its output.
    """

    table: DataFrame
    design: Design
    by: Sequence[str] = ()

    @property
    def fitted(self) -> DataFrame:
        return self.table.filter("is_fitted")

    @property
    def unfitted(self) -> DataFrame:
        return self.table.filter("NOT is_fitted").select(*self.by, "target", "n_rows")

    def terms(self) -> DataFrame:
        """Explode the fitted models into one row per group and term, keeping the model-level columns."""
        return self.fitted.select("*", F.inline("terms")).drop("terms")

    def coefficients(self) -> DataFrame:
        return coefficients(self.table, self.by)

    def frozen(self) -> "LinearModel":
        """Return an eagerly checkpointed copy, so that repeated use does not refit the models."""
        return replace(self, table=checkpoint(self.table))

    def save(self, path: str) -> "LinearModel":
        """Overwrite all models at ``path`` and return the saved copy."""
        return replace(self, table=overwrite_table(self.table, path))

    def save_once(self, path: str) -> "LinearModel":
        """Like ``save``, but if ``path`` already holds a completed write, return that without fitting anything."""
        spark = self.table.sparkSession
        if "_SUCCESS" in list_folder(spark, path):
            return replace(self, table=read_with_schema(spark, path, self.table.schema))
        return self.save(path)

    def save_each(self, path: str) -> "LinearModel":
        """Upsert the models as a new version at ``path``. Other groups' models are retained and also returned."""
        saved_df = upsert_models(self.table, path, self.by)
        return replace(
            self, table=saved_df.filter(F.col("target") == self.design.target)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, target: str | None = None
    ) -> "LinearModel":
        """Load saved models (the current version, if versioned), optionally filtered by ``target``."""
        models_df = spark.read.parquet(Versions(spark, path).resolve())
        models_df = models_df.filter(F.col("target") == target) if target else models_df
        designs = (
            models_df.select("target", "numerics", "categories", "degree")
            .distinct()
            .take(2)
        )
        if len(designs) != 1:
            raise ValueError(f"expected models of exactly one design at {path}")
        return cls(
            models_df,
            Design(*designs[0]),
            models_df.columns[: models_df.columns.index("target")],
        )

    def checked(self) -> "LinearModel":
        """Validate that every model in the table matches ``design`` and return ``self``."""
        for row in (
            self.table.select("target", "numerics", "categories", "degree")
            .distinct()
            .take(2)
        ):
            if Design(*row) != self.design:
                raise ValueError(
                    f"expected models of {self.design}, but found {Design(*row)}"
                )
        return self

    def bind(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's parameters. A left join keeps rows without a model, which score null."""
        numeric_terms = F.slice("terms", 1, len(self.design.terms))
        parameters = {param: F.col(param) for param in ("baseline", "intercept")}
        parameters |= {
            param: numeric_terms[param]
            for param in ("coefficient", "mean", "low", "high")
        }
        for i, name in enumerate(self.design.categories):
            levels = _get_level_terms(name)
            parameters[f"effects_{i}"] = F.map_from_arrays(
                levels["level"], levels["coefficient"]
            )
            parameters[f"mean_effect_{i}"] = F.aggregate(
                levels,
                F.lit(0.0),
                lambda acc, level: acc + level.coefficient * level.mean,
            )
        param_cols = (
            value.alias(self._name(param)) for param, value in parameters.items()
        )
        features_df = df.withColumns(
            {f"_number_{name}": finite_or_nan(name) for name in self.design.numerics}
        )
        return join_lookup(
            features_df, self.fitted.select(*self.by, *param_cols), self.by, how
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null for rows with no model or a missing feature."""
        return self.bind(df, "left").select(
            *df.columns, self.prediction().alias("prediction")
        )

    def baseline(self) -> Column:
        """Return the training mean of the target."""
        return self._parameter("baseline")

    def contributions(self) -> dict[str, Column]:
        """Return each term's contribution relative to the baseline, or null where its feature is missing."""
        contributions = {
            "*".join(term): _nan_to_null(
                f"{self._sql('coefficient', i)} * ({_product_sql(term)} - {self._sql('mean', i)})"
            )
            for i, term in enumerate(self.design.terms)
        }
        for i, name in enumerate(self.design.categories):
            contributions[name] = self._effect(i) - self._parameter(f"mean_effect_{i}")
        return contributions

    def prediction(self) -> Column:
        term_exprs = (
            f"{self._sql('coefficient', i)} * {_product_sql(term)}"
            for i, term in enumerate(self.design.terms)
        )
        numeric_sum = _nan_to_null(" + ".join([self._sql("intercept"), *term_exprs]))
        return sum_columns(
            [numeric_sum, *map(self._effect, range(len(self.design.categories)))]
        )

    def slope(self, name: str) -> Column:
        """Return the prediction's partial derivative with respect to a numeric feature, evaluated at each row."""
        derivative_exprs = (
            f"{self._sql('coefficient', i)} * {_product_sql(term[:pos] + term[pos + 1 :])}"
            for i, term in enumerate(self.design.terms)
            for pos, factor in enumerate(term)
            if factor == name
        )
        return _nan_to_null(" + ".join(derivative_exprs))

    def curvature(self, name: str) -> Column:
        """Return the coefficient of a numeric feature's squared term."""
        terms = enumerate(self.design.terms)
        return sum_columns(
            self._parameter("coefficient", i)
            for i, term in terms
            if term == (name, name)
        )

    def in_domain(self) -> Column:
        """Return whether all numeric features are in their training range and all levels were seen. Never null."""
        range_checks = [
            F.col(name).between(self._parameter("low", i), self._parameter("high", i))
            for i, name in enumerate(self.design.numerics)
        ]
        level_checks = [
            self._parameter(f"effects_{i}")[F.col(name)].isNotNull()
            for i, name in enumerate(self.design.categories)
        ]
        return holds(
            all_of([self.baseline().isNotNull(), *range_checks, *level_checks])
        )

    def sensitivity(self) -> DataFrame:
        """Compute the prediction's sensitivity to each numeric feature and level, using only the model table."""
        design, model = self.design, self.frozen()
        scales = make_struct(
            **{name: F.col("terms")[i] for i, name in enumerate(design.numerics)}
        )
        levels_df = (
            model.terms()
            .select(*self.by, F.col("factors")[0].alias("factor"), "level")
            .dropna(subset="level")
        )
        # Appending a character to the last level in sort order guarantees a level that was not seen in training.
        unseen_level = F.concat_ws("", F.array_max("terms.level"), F.lit("?"))
        ranges_df = model.fitted.select(
            *self.by, scales.alias("scales"), unseen_level.alias("neutral_level")
        )
        return sensitivity(
            ranges_df,
            levels_df,
            model.predict,
            design.numerics,
            design.categories,
            self.by,
        )

    def _name(self, param: str) -> str:
        return f"_{self.design.target}_{self.design.degree}_{param}"

    def _sql(self, param: str, term_idx: int | None = None) -> str:
        return f"`{self._name(param)}`" + ("" if term_idx is None else f"[{term_idx}]")

    def _parameter(self, param: str, term_idx: int | None = None) -> Column:
        return F.expr(self._sql(param, term_idx))

    def _effect(self, category_idx: int) -> Column:
        """Return the effect of the row's level: 0 if the level is unseen, null if it is missing."""
        level = F.col(self.design.categories[category_idx])
        return F.when(
            level.isNotNull(),
            F.coalesce(self._parameter(f"effects_{category_idx}")[level], F.lit(0.0)),
        )


def fit_linear(
    df: DataFrame, design: Design, by: Sequence[str] = (), least_norm: bool = False
) -> LinearModel:
    """Fit least squares per group on rows without missing values. Each factor's level effects sum to zero.

    A rank-deficient group is left unfitted, or gets the minimum-norm solution if ``least_norm`` is set.
    """
    solve_udf = make_arrow_udf(partial(_solve_group, design, least_norm), MODEL_SCHEMA)
    models_df = _aggregate_cells(df, design, by).select(
        *by, solve_udf("cells").alias("model")
    )
    return LinearModel(models_df.select(*by, "model.*"), design, by)


def fit_linear_models(
    df: DataFrame, fits: dict[str, tuple[Design, Column]]
) -> DataFrame:
    """Fit each design on the rows matching its condition and return a model table keyed by ``fit_name``.

    Designs with the same structure are batched into one grouped fit. All fits reuse any shuffle that produced ``df``.
    """
    designs = {name: design for name, (design, _) in fits.items()}
    records_by_design = defaultdict(list)
    for name, (design, condition) in fits.items():
        generic_design = design.anonymous()
        columns = dict(
            zip(
                [generic_design.target, *generic_design.factors],
                map(F.col, [design.target, *design.factors]),
            )
        )
        records_by_design[generic_design].append(
            make_struct(fit_name=name, wanted=condition, **columns)
        )

    solve_udf = make_arrow_udf(
        lambda name, cells: _solve_group(designs[name], False, cells), MODEL_SCHEMA
    )
    models_df = create_local_df(
        df.sparkSession, [], f"fit_name string, model {MODEL_SCHEMA}"
    )
    for generic_design, records in records_by_design.items():
        cells = _aggregate_cells(
            df.select(explode_records(records)).filter("wanted"),
            generic_design,
            ["fit_name"],
        )
        models_df = models_df.union(
            cells.select("fit_name", solve_udf("fit_name", "cells"))
        )
    return models_df.select("fit_name", "model.*")


def _aggregate_cells(df: DataFrame, design: Design, by: Sequence[str]) -> DataFrame:
    cleaned_df = df.withColumns(
        {name: finite_or_nan(name) for name in [*design.numerics, design.target]}
    )
    return compute_cell_moments(cleaned_df, design.values(), design.categories, by)


def coefficients(models_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each fitted model's intercept and coefficients, in original units and for standardised features."""
    numeric_terms = F.filter("terms", lambda term: term.level.isNull())
    centred_intercept = F.aggregate(
        numeric_terms,
        F.col("intercept"),
        lambda acc, term: acc + term.coefficient * term.mean,
    )
    intercept = make_struct(
        term="intercept", coefficient=F.col("intercept"), standardized=centred_intercept
    )
    term_coefficients = F.transform(
        "terms",
        lambda term: make_struct(
            term=term.term,
            coefficient=term.coefficient,
            standardized=term.coefficient * F.coalesce(term.deviation, F.lit(1.0)),
        ),
    )
    return models_df.filter("is_fitted").select(
        *by,
        "target",
        F.inline(F.concat(F.array(intercept), term_coefficients)),
        "n_rows",
        "r2",
    )


def with_model_name(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``model_name``: the target and group keys, URL-encoded to form a portable directory name."""
    encoded_keys = (F.url_encode(F.col(key).cast("string")) for key in ["target", *by])
    return df.withColumn("model_name", F.concat_ws("@", *encoded_keys))


def upsert_models(models_df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Upsert models by target and group into a new version, and return all models in that version.

    The version is published atomically, and only after every parameter has been read back and matched exactly, which
    guarantees identical predictions from the saved models. Until then, the previous version remains current.
    """
    spark, models_df = models_df.sparkSession, checkpoint(models_df)

    def write_version(current_path: str | None, output_path: str) -> DataFrame:
        merged_df = models_df
        if current_path:
            existing_df = spark.read.parquet(current_path)
            if existing_df.columns != models_df.columns:
                raise ValueError(f"the models at {path} are not grouped by {list(by)}")
            join_condition = [
                existing_df[key].eqNullSafe(models_df[key]) for key in ["target", *by]
            ]
            merged_df = models_df.union(
                existing_df.join(models_df, join_condition, "left_anti")
            )
        saved_df = overwrite_table(merged_df, output_path)
        if not models_df.subtract(saved_df).isEmpty():
            raise OSError(
                f"the models read back from {output_path} differ from those written"
            )
        return saved_df

    return Versions(spark, path).revise(write_version)[1]


def _product_sql(factors: Sequence[str]) -> str:
    return " * ".join(f"`_number_{name}`" for name in factors) or "1D"


def _nan_to_null(sql_expr: str) -> Column:
    return F.expr(f"nanvl({sql_expr}, NULL)")


def _get_level_terms(category: str) -> Column:
    return F.filter(
        "terms", lambda term: term.level.isNotNull() & (term.factors[0] == category)
    )


def _solve_group(design: Design, least_norm: bool, cells: list[dict]) -> dict:
    factor_levels = least_squares.get_factor_levels(cells)
    moments = least_squares.pool_moments(cells, factor_levels)
    solution = least_squares.solve(
        moments, [len(levels) for levels in factor_levels], least_norm
    )
    model = vars(design) | {"n_rows": moments.n, "is_fitted": solution is not None}
    if solution is None:
        return model

    slopes, std_errors, sse, dof = solution
    std_devs = np.sqrt(np.diag(moments.scatter) / moments.n)
    lows = np.min([cell["lows"] for cell in cells], 0)
    highs = np.max([cell["highs"] for cell in cells], 0)
    terms = [
        {
            "term": "*".join(term),
            "factors": term,
            "deviation": std_dev,
            "low": low,
            "high": high,
        }
        for term, std_dev, low, high in zip(design.terms, std_devs, lows, highs)
    ]
    for name, levels in zip(design.categories, factor_levels):
        terms += [
            {
                "term": f"{name}={level}",
                "factors": [name],
                "level": level,
                "occurrences": round(proportion * moments.n),
            }
            for level, proportion in zip(levels, moments.means[len(terms) :])
        ]
    sst = moments.scatter[-1, -1]
    return model | {
        "baseline": moments.means[-1],
        "intercept": moments.means[-1] - slopes @ moments.means[:-1],
        "r2": 1 - sse / sst if sst > 0 else None,
        "freedom": dof,
        "terms": [
            term | {"coefficient": coefficient, "std_error": std_error, "mean": mean}
            for term, coefficient, std_error, mean in zip(
                terms, slopes, std_errors, moments.means
            )
        ],
    }

"""Decompose an indicator into a baseline, per-factor contributions and a residual, per row and per period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, finite, is_finite
from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.linear import LinearModel
from coilyard.operators.rollups import rollup_by_frequency

# A term is kept if its share of the total absolute contribution exceeds this threshold.
IMPORTANCE_THRESHOLD = 0.005


def contribution_names(factors: Sequence[str]) -> list[str]:
    return [f"contrib_{name}" for name in factors]


def contribution_columns(model: LinearModel) -> dict[str, Column]:
    contributions = model.contributions()
    return dict(zip(contribution_names(list(contributions)), contributions.values()))


def explain_rows(
    df: DataFrame, model: LinearModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Decompose each row's target into a baseline, factor contributions and a residual (``remainder``)."""
    target = model.design.target
    contributions = contribution_columns(model)
    explained = model.bind(df).withColumns(
        {"baseline": F.when(is_finite(target), model.baseline()), **contributions}
    )
    residual = finite(target) - sum_columns(map(F.col, ["baseline", *contributions]))
    return explained.select(
        *passthrough_cols, "baseline", *contributions, residual.alias("remainder")
    )


def score_in_domain(
    df: DataFrame, model: LinearModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Score rows and add an ``in_domain`` flag. Out-of-domain rows get null predictions and contributions."""
    outputs = {"prediction": model.prediction(), **contribution_columns(model)}
    flagged = model.bind(df, "left").withColumn("in_domain", model.in_domain())
    return flagged.select(
        *passthrough_cols,
        "in_domain",
        *(
            F.when(F.col("in_domain"), value).alias(name)
            for name, value in outputs.items()
        ),
    )


def reconcile(df: DataFrame, contribution_cols: Sequence[str]) -> DataFrame:
    """Allocate the ``gap`` (prediction minus baseline and contributions) across the contributions by magnitude."""
    gap = F.col("prediction") - sum_columns(
        map(F.col, ["baseline", *contribution_cols])
    )
    rate = F.coalesce(
        F.try_divide(F.col("gap"), sum_columns(map(F.abs, contribution_cols))),
        F.lit(0.0),
    )
    return df.withColumn("gap", gap).withColumns(
        {name: F.col(name) + rate * F.abs(name) for name in contribution_cols}
    )


def mean_absolute_contributions(train_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``mean_abs`` per group and term on the training data, using counts instead of a scan for categoricals."""
    contributions = model.contributions()
    numeric_terms = ["*".join(term) for term in model.design.terms]
    means = F.map_from_arrays(
        F.lit(numeric_terms),
        F.array(*(F.avg(F.abs(contributions[term])) for term in numeric_terms)),
    )
    aggregated = model.bind(train_df).groupBy(*model.by).agg(means.alias("means"))
    numeric_means = aggregated.select(
        *model.by, F.explode("means").alias("term", "mean_abs")
    ).dropna(subset="mean_abs")
    n = F.col("n_rows").cast("double")
    level_count = F.col("occurrences")
    mean_abs = F.abs("coefficient") * 2 * (level_count * (n - level_count)) / (n * n)
    level_means = (
        model.terms()
        .filter(F.col("level").isNotNull())
        .select(*model.by, "term", mean_abs.alias("mean_abs"))
    )
    return numeric_means.unionByName(level_means)


def compute_feature_importance(
    means: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = IMPORTANCE_THRESHOLD,
) -> DataFrame:
    """Add each term's ``share`` of its model's total ``mean_abs``, a ``kept`` flag and its ``term_rank``."""
    window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide("mean_abs", F.sum("mean_abs").over(window)), F.lit(0.0)
    )
    return means.withColumn("share", share).withColumns(
        {
            "kept": F.col("share") > threshold,
            "term_rank": F.row_number().over(window.orderBy(F.desc("share"), "term")),
        }
    )


def mean_components(
    explained: DataFrame,
    group_cols: Sequence[str],
    factors: Sequence[str],
    frequencies: Sequence[str],
    offset: timedelta,
) -> DataFrame:
    """Average the baseline, contributions and residual, returning one row per group, time bucket and ``component``."""
    columns = dict(
        zip(
            ["baseline", *factors, "remainder"],
            ["baseline", *contribution_names(factors), "remainder"],
        )
    )
    measures = {"n_coils": F.lit(1)} | {name: F.col(name) for name in columns.values()}
    means = (
        make_struct(component=component, value=F.col(name) / F.col("n_coils"))
        for component, name in columns.items()
    )
    sums = rollup_by_frequency(explained, group_cols, measures, frequencies, offset)
    return sums.select(
        *group_cols, "freq", "bucket_start", explode_records(means), "n_coils"
    )


@dataclass(frozen=True)
class MeanExplanation:
    """Explains the mean of a target over a period.

    ``rows`` computes the additive measures listed in ``amounts``, and ``figures`` derives the final metrics from
    their sums over any period. Batch and streaming jobs differ only in how they aggregate.
    """

    model: LinearModel

    @property
    def components(self) -> list[str]:
        return ["baseline", *contribution_names(self.model.design.factors), "remainder"]

    @property
    def amounts(self) -> list[str]:
        return ["n_coils", *self.components]

    def rows(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        return explain_rows(df, self.model, passthrough_cols).withColumn(
            "n_coils", F.lit(1)
        )

    def figures(self) -> list[Column]:
        return [
            F.col("n_coils"),
            *((F.col(name) / F.col("n_coils")).alias(name) for name in self.components),
        ]


@dataclass(frozen=True)
class SpecificConsumptionExplanation:
    """Explains consumption per unit produced over a period, in the same two steps as ``MeanExplanation``.

    Contributions are weighted by production and include only in-domain rows. Out-of-domain consumption is reported
    as a separate component. If ``needs_production`` is set, rows with no production are treated as out of domain.
    """

    model: LinearModel
    production: str
    consumption: str
    needs_production: bool = True

    @property
    def weighted(self) -> list[str]:
        return [f"weighted_{name}" for name in self.model.design.factors]

    @property
    def amounts(self) -> list[str]:
        domain_cols = [
            f"{name}_{suffix}"
            for name in (self.production, self.consumption)
            for suffix in ("in", "out")
        ]
        return ["n_coils", "baseline", *domain_cols, *self.weighted]

    def rows(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        in_domain = F.col("in_domain")
        production = F.col(self.production)
        is_eligible = (production > 0) | (not self.needs_production)
        flagged = self.model.bind(df).withColumn(
            "in_domain", is_eligible & self.model.in_domain()
        )
        measures = {"n_coils": F.lit(1), "baseline": self.model.baseline()}
        measures |= split_by_domain(in_domain, [self.production, self.consumption])
        for name, contribution in zip(
            self.weighted, self.model.contributions().values()
        ):
            measures[name] = F.when(in_domain, production * contribution).otherwise(0.0)
        return flagged.withColumns(measures).select(
            *passthrough_cols, "in_domain", *self.amounts
        )

    def figures(self) -> list[Column]:
        total_production = F.col(f"{self.production}_in") + F.col(
            f"{self.production}_out"
        )
        out_of_domain_consumption = F.col(f"{self.consumption}_out")
        indicator = F.try_divide(
            F.col(f"{self.consumption}_in") + out_of_domain_consumption,
            total_production,
        )
        components = {
            "baseline": F.when(
                total_production != 0, F.col("baseline") / F.col("n_coils")
            )
        }
        for name, weighted_col in zip(
            contribution_names(self.model.design.factors), self.weighted
        ):
            components[name] = F.try_divide(weighted_col, total_production)
        components["out_of_domain"] = F.try_divide(
            out_of_domain_consumption, total_production
        )
        metrics = {
            "indicator": indicator,
            **components,
            "remainder": indicator - sum_columns(components.values()),
        }
        return [value.alias(name) for name, value in metrics.items()]


def split_by_domain(in_domain: Column, columns: Sequence[str]) -> dict[str, Column]:
    """Split each column into ``<column>_in`` and ``<column>_out`` by domain, zeroing non-matching or non-finite values."""
    return {
        f"{name}_{suffix}": F.when(condition & is_finite(name), F.col(name)).otherwise(
            0.0
        )
        for name in columns
        for suffix, condition in (("in", in_domain), ("out", ~in_domain))
    }

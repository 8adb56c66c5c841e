"""Model reports: data cleaning counts, training data profiles and goodness-of-fit metrics."""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coilyard.functions.numeric import finite
from coilyard.functions.records import find, make_struct, explode_records
from coilyard.operators import profiles
from coilyard.operators.cleaning import VALIDATION, clean, compute_cleaning_counts
from coilyard.operators.domain import (
    HIGH_PROBE_FRACTION,
    LOW_PROBE_FRACTION,
    MAX_LISTED_LEVELS,
    compute_sensitivity_from_data,
)
from coilyard.operators.formulas import build_sql_formula
from coilyard.operators.linear import LinearModel
from coilyard.spec import ModelSpec

_SCORE_COLUMNS = {
    "r2": "r2",
    "mean_deviation": "mae",
    "standard_deviation": "std_abs_error",
    "mape": "mape",
}


def build_model_reports(
    df: DataFrame, spec: ModelSpec, model: LinearModel, created_at: datetime
) -> DataFrame:
    """Build one nested report record per fitted group, for a model trained on all clean rows of ``df``."""
    by = list(model.by)
    target = spec.target.name
    train_df = clean(df, spec)

    def collect_map(key: str, value: Column | str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value)))

    cleaning_counts = (
        compute_cleaning_counts(df, [spec], by)
        .groupBy(*by, "rows_before", "rows_after")
        .agg(
            collect_map("column_name", F.struct("missing", "outliers")).alias("columns")
        )
        .select(*by, F.struct("rows_before", "rows_after", "columns").alias("cleaning"))
    )
    summary = make_struct(
        **{name: F.col(f"{name}_value") for name in ("min", "max", "mean", "std")}
    )
    statistics = (
        profiles.numeric_profile(train_df, spec.measures, by)
        .groupBy(*by, "first_ts", "last_ts")
        .agg(collect_map("column_name", summary).alias("statistics"))
    )
    corr_matrix = (
        profiles.correlations(
            train_df, [(a, b) for a in spec.measures for b in spec.measures], by
        )
        .groupBy(*by, "column_a")
        .agg(collect_map("column_b", "r").alias("row"))
        .groupBy(*by)
        .agg(collect_map("column_a", "row").alias("correlations"))
    )
    scores = profiles.regression_metrics(model.predict(train_df), target, by).select(
        *by,
        make_struct(
            **{name: F.col(metric) for name, metric in _SCORE_COLUMNS.items()}
        ).alias("train"),
    )

    def summarise_measure(name: str) -> Column:
        column_stats = F.col("statistics")[name]
        term = find("terms", lambda term: term.term == name)
        return make_struct(
            name=name,
            **{stat: column_stats[stat] for stat in ("min", "max", "mean", "std")},
            corr=F.col("correlations")[target][name],
            influence=term.coefficient
            * (HIGH_PROBE_FRACTION - LOW_PROBE_FRACTION)
            * (term.high - term.low),
        )

    level_terms = F.filter("terms", lambda term: term.level.isNotNull())
    joined = (
        model.fitted.join(cleaning_counts, by)
        .join(statistics, by)
        .join(corr_matrix, by)
        .join(scores, by)
    )
    return joined.select(
        *by,
        F.lit(spec.model_type).alias("model_type"),
        F.lit(created_at.isoformat(timespec="seconds")).alias("created_at"),
        "target",
        "first_ts",
        "last_ts",
        build_sql_formula(model.design).alias("formula"),
        "cleaning",
        make_struct(
            train=F.col("train"),
            test=make_struct(
                **dict.fromkeys(_SCORE_COLUMNS, F.lit(None).cast("double"))
            ),
        ).alias("scores"),
        F.array(*map(summarise_measure, spec.measures)).alias("measures"),
        F.transform(
            level_terms,
            lambda term: make_struct(
                name=term.term, occurrences=term.occurrences, influence=term.coefficient
            ),
        ).alias("levels"),
        "correlations",
        F.transform(
            "terms",
            lambda term: make_struct(
                factor=term.factors[0], min=term.low, max=term.high, level=term.level
            ),
        ).alias("domain"),
    )


def assess_model(
    df: DataFrame, spec: ModelSpec, predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Evaluate a model of any type, returning rows of ``subject``, ``metric`` and ``value``.

    Includes test scores (validation rows), train scores (all other rows), and each factor's correlation and influence.
    """
    target = spec.target.name
    split_label = F.when(F.col("split") == VALIDATION, "test").otherwise("train")
    split_metrics = profiles.regression_metrics(
        predict(df).withColumn("side", split_label), target, ["side"]
    )
    scores = (
        make_struct(
            subject="model",
            metric=F.concat(F.lit(f"{name}_"), "side"),
            value=F.col(metric).cast("double"),
        )
        for name, metric in ({"rows": "n_rows"} | _SCORE_COLUMNS).items()
    )
    metric_dfs = [split_metrics.select(explode_records(scores))]
    if spec.numerics:
        pairs = [(name, target) for name in spec.numerics]
        metric_dfs.append(
            profiles.correlations(df, pairs).select("column_a", F.lit("corr"), "r")
        )
    if spec.categories:
        metric_dfs.append(
            profiles.compute_category_correlations(df, target, spec.categories).select(
                "factor", F.lit("corr"), "r"
            )
        )
    if spec.factors:
        sensitivities = compute_sensitivity_from_data(
            df, predict, spec.numerics, spec.categories
        )
        metric_dfs.append(
            sensitivities.select("term", F.lit("influence"), "sensitivity")
        )
    return reduce(DataFrame.union, metric_dfs)


def compute_feature_correlations(
    df: DataFrame, target: str, numerics: list[str], categories: list[str]
) -> dict:
    """Correlate each feature with the target, using finite values for numerics and the best level for categoricals."""
    finite_df = df.withColumns({name: finite(name) for name in numerics})
    correlations = dict.fromkeys([*numerics, *categories])
    if numerics:
        correlations |= (
            profiles.correlations(finite_df, [(name, target) for name in numerics])
            .select("column_a", "r")
            .collect()
        )
    if categories:
        correlations |= profiles.compute_category_correlations(
            finite_df, target, categories
        ).collect()
    return correlations


def build_level_table(
    clean_df: DataFrame, spec: ModelSpec, assessment: DataFrame
) -> DataFrame:
    """Return each ``factor`` and ``level`` in ``clean_df``, with ``n_rows`` and its assessed ``influence``."""
    influences = assessment.filter("metric = 'influence'").select(
        "subject", F.col("value").alias("influence")
    )
    level_counts = profiles.level_counts(clean_df, spec.categories).withColumn(
        "subject", F.concat_ws("=", "factor", "level")
    )
    return level_counts.join(influences, "subject", "left").drop("subject")


def build_data_section(
    clean_df: DataFrame,
    spec: ModelSpec,
    correlations: dict,
    cleaning_counts: list[Row],
    metrics: dict,
    levels: DataFrame,
) -> dict:
    """Build the data section of a full report from a spec's clean rows.

    Takes the results of ``compute_feature_correlations``, ``compute_cleaning_counts`` for this spec, ``assess_model``
    (keyed by subject and metric), and the stored output of ``build_level_table``. Features the spec does not use
    report only their correlation. Factors with more than ``MAX_LISTED_LEVELS`` levels report the level count and omit
    the list, which remains available in the level table.
    """
    target = spec.target.name
    counts = {row.column_name: row for row in cleaning_counts}
    statistics = {
        row.column_name: row
        for row in profiles.numeric_profile(clean_df, spec.measures).collect()
    }
    n_levels = dict(levels.groupBy("factor").count().collect())
    low_cardinality_factors = [
        name for name, count in n_levels.items() if count <= MAX_LISTED_LEVELS
    ]
    level_rows = sorted(
        levels.filter(F.col("factor").isin(low_cardinality_factors)).collect()
    )
    corr_matrix = profiles.correlations(
        clean_df, list(product(spec.measures, repeat=2))
    ).collect()

    def describe_column(name: str, correlation: float | None) -> dict:
        entry = {"name": name, "corr_coef": correlation, "used": name in spec.columns}
        if name in statistics:
            entry["continous_serie_info"] = {
                **{
                    stat: statistics[name][f"{stat}_value"]
                    for stat in ("min", "max", "mean")
                },
                "standard_deviation": statistics[name].std_value,
                "influence_weight": metrics.get((name, "influence")),
                "missingdata": counts[name].missing,
                "outliers": counts[name].outliers,
            }
        elif name in spec.categories:
            level_entries = [
                {"name": level, "occurrences": count, "influence_weight": influence}
                for factor, level, count, influence in level_rows
                if factor == name
            ]
            entry["discrete_serie_info"] = {
                "level_count": n_levels[name],
                "categorical_variables": level_entries,
            }
        return entry

    return {
        "start_date": statistics[target].first_ts.isoformat(),
        "end_date": statistics[target].last_ts.isoformat(),
        "cleaning_info": {
            "line_count_before": cleaning_counts[0].rows_before,
            "line_count_after": cleaning_counts[0].rows_after,
        },
        "target": describe_column(target, 1.0),
        "features": [describe_column(*feature) for feature in correlations.items()],
        "corr_matrix": {
            a: {row.column_b: row.r for row in sorted(corr_matrix) if row.column_a == a}
            for a in spec.measures
        },
    }


def build_score_section(metrics: dict) -> dict:
    """Extract train and test scores from ``assess_model`` metrics. Test scores are None without a hold-out set."""
    metric_names = (
        f"{name}_{split}" for split in ("train", "test") for name in _SCORE_COLUMNS
    )
    return {metric: metrics.get(("model", metric)) for metric in metric_names}


def extract_report_metrics(reports: DataFrame, by: list[str]) -> DataFrame:
    """Flatten report metrics into rows of ``subject``, ``metric`` and ``value``."""

    def unpivot_struct(
        subject: Column | str, record: Column, metrics: list[str]
    ) -> Column:
        return F.array(
            *(
                make_struct(
                    subject=subject, metric=name, value=record[name].cast("double")
                )
                for name in metrics
            )
        )

    def unpivot_array(column: str, metrics: list[str]) -> Column:
        return F.flatten(
            F.transform(
                column, lambda item: unpivot_struct(item["name"], item, metrics)
            )
        )

    metric_records = F.concat(
        unpivot_struct("model", F.col("cleaning"), ["rows_before", "rows_after"]),
        unpivot_struct("model", F.col("scores.train"), list(_SCORE_COLUMNS)),
        unpivot_array("measures", ["min", "max", "mean", "std", "corr", "influence"]),
        unpivot_array("levels", ["occurrences", "influence"]),
    )
    is_not_target_influence = (F.col("subject") != F.col("target")) | (
        F.col("metric") != "influence"
    )
    return (
        reports.select(*by, "target", F.inline(metric_records))
        .filter(is_not_target_influence)
        .drop("target")
    )

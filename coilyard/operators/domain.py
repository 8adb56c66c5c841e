"""Compute a dataset's operating range, flag out-of-domain rows, and measure model sensitivity across that range."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import all_of, holds
from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.cleaning import is_clean
from coilyard.operators.features import fit_scales
from coilyard.operators.partitioning import join_lookup
from coilyard.operators.profiles import compute_column_ranges, level_counts
from coilyard.spec import NUMERIC, ModelSpec
from coilyard.workspace import checkpoint

# Each numeric is probed at these fractions of its range, with every category held at a level no model has seen.
LOW_PROBE_FRACTION = 0.25
HIGH_PROBE_FRACTION = 0.75
NEUTRAL_LEVEL = "other"

# Maximum levels per factor to list in a formula or report. Beyond this, levels are counted and kept in tables.
MAX_LISTED_LEVELS = 20_000

_OBSERVATION_SCHEMA = "struct<spec_name: string, factors: array<string>, numbers: array<double>, levels: array<string>>"


def flag_domain(
    df: DataFrame,
    training_df: DataFrame,
    numerics: Sequence[str],
    categories: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``in_domain``: true if all numerics are within the group's training range and all levels were seen there."""
    flagged = join_lookup(
        df, compute_column_ranges(training_df, numerics, group_cols), group_cols, "left"
    )
    ranges = F.col("ranges")
    checks = [
        F.col(name).between(ranges[i]["low"], ranges[i]["high"])
        for i, name in enumerate(numerics)
    ]
    for i, name in enumerate(categories):
        seen_levels = (
            training_df.select(*group_cols, name)
            .distinct()
            .withColumn(f"_seen_{i}", F.lit(True))
        )
        flagged = join_lookup(flagged, seen_levels, [*group_cols, name], "left")
        checks.append(F.col(f"_seen_{i}"))
    return flagged.select(*df.columns, holds(all_of(checks)).alias("in_domain"))


def compute_spec_domains(df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Compute each factor's ``low`` and ``high``, or sorted ``levels``, over every spec's clean rows in one scan.

    ``levels`` is null if ``n_levels`` exceeds ``MAX_LISTED_LEVELS``; those levels are counted but never collected.
    """

    def build_observation(spec: ModelSpec) -> Column:
        numbers = (
            F.col(factor.name) if factor.kind == NUMERIC else F.lit(None)
            for factor in spec.factors
        )
        levels = (
            F.lit(None) if factor.kind == NUMERIC else F.col(factor.name)
            for factor in spec.factors
        )
        values = F.struct(
            F.lit(spec.name),
            F.lit([factor.name for factor in spec.factors]),
            F.array(*numbers),
            F.array(*levels),
        )
        return F.when(is_clean(spec), values.cast(_OBSERVATION_SCHEMA))

    observations = df.select(
        F.inline(
            F.array_compact(
                F.array(*map(build_observation, specs)).cast(
                    f"array<{_OBSERVATION_SCHEMA}>"
                )
            )
        )
    )
    values = observations.select(
        "*", F.posexplode("factors").alias("position", "factor")
    )
    factor_keys = ["spec_name", "position", "factor"]
    number = F.expr("numbers[position]")
    level = F.expr("levels[position]")
    level_stats = values.groupBy(*factor_keys, level.alias("level")).agg(
        F.min(number).alias("low"), F.max(number).alias("high")
    )
    level_stats = checkpoint(level_stats)
    domain_aggs = (
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.count("level").alias("n_levels"),
    )
    with_counts = join_lookup(
        level_stats.drop("low", "high"),
        level_stats.groupBy(*factor_keys).agg(*domain_aggs),
        factor_keys,
    )
    is_listed = F.col("n_levels") <= MAX_LISTED_LEVELS
    levels = F.sort_array(F.collect_list(F.when(is_listed, F.col("level"))))
    return with_counts.groupBy(*factor_keys, "low", "high", "n_levels").agg(
        F.when(is_listed, levels).alias("levels")
    )


def compute_sensitivity_from_data(
    training_df: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    numerics: Sequence[str],
    categories: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``sensitivity`` over the ranges and levels found in ``training_df``."""
    ranges = fit_scales(training_df, numerics, group_cols).withColumn(
        "neutral_level", F.lit(NEUTRAL_LEVEL)
    )
    return sensitivity(
        checkpoint(ranges),
        level_counts(training_df, categories, group_cols),
        predict,
        numerics,
        categories,
        group_cols,
    )


def sensitivity(
    ranges: DataFrame,
    levels: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    numerics: Sequence[str],
    categories: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``low`` and ``high`` predictions and their difference per group and term, for any model type.

    ``ranges`` holds each group's ``scales`` and ``neutral_level``; ``levels`` holds each ``factor`` and ``level`` to
    evaluate. The baseline has numerics at their means and categories at the neutral level. Each numeric is varied from
    its low to its high probe, and each level is compared with the baseline.
    """
    neutral = F.col("neutral_level")
    baseline = {
        name: F.col("scales")[name]["mean"] for name in numerics
    } | dict.fromkeys(categories, neutral)

    def interpolate(name: str, fraction: float) -> Column:
        scale = F.col("scales")[name]
        return scale["low"] + fraction * (scale["high"] - scale["low"])

    numeric_probes = [
        make_struct(
            term=name,
            is_high=fraction == HIGH_PROBE_FRACTION,
            **baseline | {name: interpolate(name, fraction)},
        )
        for name in numerics
        for fraction in (LOW_PROBE_FRACTION, HIGH_PROBE_FRACTION)
    ]
    term = F.concat_ws("=", "factor", "level")
    level_overrides = {
        name: F.when(F.col("factor") == name, F.col("level")).otherwise(neutral)
        for name in categories
    }
    categorical_probes = [
        make_struct(term=term, is_high=False, **baseline),
        make_struct(term=term, is_high=True, **baseline | level_overrides),
    ]
    probes = join_lookup(levels, ranges, group_cols).select(
        *group_cols, explode_records(categorical_probes)
    )
    if numeric_probes:
        probes = probes.unionByName(
            ranges.select(*group_cols, explode_records(numeric_probes))
        )

    low, high = (
        F.max(F.when(F.col("is_high") == is_high, F.col("prediction")))
        for is_high in (False, True)
    )
    return (
        predict(probes)
        .groupBy(*group_cols, "term")
        .agg(low.alias("low"), high.alias("high"), (high - low).alias("sensitivity"))
    )

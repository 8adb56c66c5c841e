"""Filter the rows that are valid for model training, and count the rejected ones."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coilyard.functions.clock import timestamp_literal
from coilyard.functions.draws import uniform_draw
from coilyard.functions.numeric import all_of, finite, holds, is_finite
from coilyard.functions.records import typed_literal, make_struct, create_local_df
from coilyard.spec import NUMERIC, Factor, ModelSpec

# Rows are split with this seed: a fraction for validation, then a fraction of the remainder for tuning.
SPLIT_SEED = 42
VALIDATION_FRACTION = 0.33
TUNING_FRACTION = 0.2

TRAIN = "train"
TUNING = "tuning"
VALIDATION = "validation"

_SOUND, _MISSING, _OUTLIER = range(3)
_CHECKS_SCHEMA = "array<struct<first: int, faults: array<int>>>"
_LABELS_SCHEMA = "array<struct<spec_name: string, column_name: string>>"


def conform_to_spec(
    df: DataFrame, spec: ModelSpec, keep_cols: Sequence[str] = ("ts",)
) -> DataFrame:
    """Select ``keep_cols`` and the spec's columns, casting numerics to finite doubles or null and categories to strings."""
    return df.select(
        *(name for name in keep_cols if name not in spec.columns),
        *(finite(F.col(name).try_cast("double")).alias(name) for name in spec.measures),
        *(F.col(name).cast("string") for name in spec.categories),
    )


def in_period(spec: ModelSpec) -> Column:
    return F.col("ts").between(
        timestamp_literal(spec.start), timestamp_literal(spec.end)
    )


def is_present(factor: Factor) -> Column:
    return (
        holds(is_finite(factor.name))
        if factor.kind == NUMERIC
        else F.col(factor.name).isNotNull()
    )


def is_allowed(factor: Factor) -> Column:
    """Check that a factor is present and within its bounds or levels, using predicates that push down to Parquet."""
    value = F.col(factor.name)
    if factor.kind != NUMERIC:
        return (
            value.isNotNull()
            if factor.levels is None
            else value.isin(list(factor.levels))
        )
    meets_lower_bound = value > -math.inf if factor.low is None else value >= factor.low
    meets_upper_bound = (
        value < math.inf if factor.high is None else value <= factor.high
    )
    return meets_lower_bound & meets_upper_bound


def factors_allowed(spec: ModelSpec) -> Column:
    return all_of(is_allowed(factor) for factor in spec.factors)


def is_usable(spec: ModelSpec, check_target_bounds: bool = False) -> Column:
    """Check that a row has allowed factors and a target. Target bounds apply only with ``check_target_bounds``."""
    return factors_allowed(spec) & is_allowed(
        spec.target if check_target_bounds else Factor(spec.target.name)
    )


def is_clean(spec: ModelSpec, check_target_bounds: bool = False) -> Column:
    return in_period(spec) & is_usable(spec, check_target_bounds)


def clean(
    df: DataFrame, spec: ModelSpec, check_target_bounds: bool = False
) -> DataFrame:
    """Return the usable rows within the spec's training period."""
    return df.filter(is_clean(spec, check_target_bounds))


def compute_cleaning_counts(
    df: DataFrame, specs: Sequence[ModelSpec], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows before and after cleaning, and missing values and outliers per column, for all specs in one scan.

    Without ``group_cols``, a spec is included even if its period has no rows.
    """
    checks, labels = [], []
    for spec in specs:
        factors = {
            factor.name: factor for factor in (spec.target, *spec.factors)
        }.values()
        checks.append(
            F.when(
                in_period(spec),
                make_struct(
                    first=len(labels), faults=F.array(*map(_factor_status, factors))
                ),
            )
        )
        labels += [(spec.name, factor.name) for factor in factors]

    # The target comes first. It must be present, but unlike the factors it may be an outlier.
    keep_condition = f"faults[0] != {_MISSING} AND coalesce(array_max(slice(faults, 2, size(faults))), {_SOUND}) = {_SOUND}"
    check_results = (
        df.select(
            *group_cols,
            F.inline(F.array_compact(F.array(*checks).cast(_CHECKS_SCHEMA))),
        )
        .withColumn("kept", F.expr(keep_condition))
        .select(
            *group_cols, "first", "kept", F.posexplode("faults").alias("at", "fault")
        )
        .selectExpr(*group_cols, "first + at AS label_no", "kept", "fault")
    )
    if not group_cols:
        placeholder_rows = [(label_no, None, None) for label_no in range(len(labels))]
        check_results = check_results.union(
            create_local_df(
                df.sparkSession,
                placeholder_rows,
                "label_no int, kept boolean, fault int",
            )
        )
    counts = check_results.groupBy(*group_cols, "label_no").agg(
        F.count("fault").alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
        F.count_if(F.col("fault") == _MISSING).alias("missing"),
        F.count_if(F.col("fault") == _OUTLIER).alias("outliers"),
    )
    label = typed_literal(labels, DataType.fromDDL(_LABELS_SCHEMA))[F.col("label_no")]
    return counts.withColumn("label", label).select(
        *group_cols, "label.*", "rows_before", "rows_after", "missing", "outliers"
    )


def _factor_status(factor: Factor) -> Column:
    return (
        F.when(is_allowed(factor), _SOUND)
        .when(is_present(factor), _OUTLIER)
        .otherwise(_MISSING)
    )


def split_label(key: str, seed: int = SPLIT_SEED, holdout: bool = True) -> Column:
    """Assign ``train``, ``tuning`` or ``validation`` from the key alone, so duplicate rows land in the same split."""
    label = F.when(uniform_draw(seed, TUNING, key) < TUNING_FRACTION, TUNING).otherwise(
        TRAIN
    )
    if not holdout:
        return label
    return F.when(
        uniform_draw(seed, VALIDATION, key) < VALIDATION_FRACTION, VALIDATION
    ).otherwise(label)


def get_latest_records(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    limit: int,
    offset: int = 0,
) -> DataFrame:
    """Return each group's latest ``limit`` distinct rows after skipping ``offset``, with a 1-based ``recency`` rank.

    Each input partition is first reduced to its own latest rows, so only those are shuffled.
    """
    newest_first = [F.desc(name) for name in order_cols]
    local_rank = F.dense_rank().over(
        Window.partitionBy(*group_cols, "_partition").orderBy(*newest_first)
    )
    ranked = df.withColumn("_partition", F.spark_partition_id()).withColumn(
        "recency", local_rank
    )
    candidates = (
        ranked.filter(F.col("recency") <= offset + limit).select(*df.columns).distinct()
    )
    recency = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*newest_first)
    )
    return candidates.withColumn("recency", recency).filter(
        F.col("recency").between(offset + 1, offset + limit)
    )

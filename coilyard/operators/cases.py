"""Shared transformations for the planning jobs, whose tables hold one self-contained case per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import all_of, holds, is_amount
from coilyard.sources.tables import overwrite_table

# Maps each failure reason to the condition that a valid case must satisfy.
Requirements = dict[str, Column]


def all_finite_non_negative(*array_cols: str | Column) -> Column:
    """Check that every element of every array is finite and non-negative."""
    return all_of(F.forall(values, is_amount) for values in array_cols)


def first_failure_reason(requirements: Requirements) -> Column:
    return F.coalesce(
        *(
            F.when(~holds(condition), reason)
            for reason, condition in requirements.items()
        )
    )


def filter_valid_cases(
    cases: DataFrame, key: str, requirements: Requirements, skipped_path: str
) -> DataFrame:
    """Return the valid cases, and write each invalid case's key and first failure reason to ``skipped_path``."""
    reason = first_failure_reason(requirements)
    overwrite_table(
        cases.select(key, reason.alias("reason")).dropna(subset="reason"), skipped_path
    )
    return cases.filter(reason.isNull())


def enumerate_site_combinations(
    cases: DataFrame, alternatives_col: str, max_sites: int
) -> DataFrame:
    """Return one row per combination of up to ``max_sites`` of a case's alternatives, each with a distinct ``site``.

    The ``chosen`` array holds the combination, sorted by site. Combinations are extended one element at a time, so
    they stream through the task and are never all held in memory.
    """
    cases = cases.withColumn("chosen", F.slice(alternatives_col, 1, 0))
    for n_chosen in range(max_sites):
        candidates = f"filter({alternatives_col}, next -> {f'next.site > chosen[{n_chosen - 1}].site' if n_chosen else 'true'})"
        extended = f"IF(size(chosen) = {n_chosen}, transform({candidates}, next -> array_append(chosen, next)), array())"
        cases = cases.withColumn(
            "chosen", F.explode(F.expr(f"concat(array(chosen), {extended})"))
        )
    return cases

"""DuckDB SQL fragments for coils and their linear models, shared by the modelling jobs' reference queries."""

from collections.abc import Iterable, Sequence

THICKNESSES = ["epentr_1", *(f"esort_{stand}" for stand in range(1, 8))]
POWERS = [*(f"pf{stand}" for stand in range(1, 8)), "pftot"]
FIRST_STAND = ["larg", "epentr_1", "esort_1"]

COILS = "(SELECT DISTINCT * FROM coils)"
IN_TRAINING_PERIOD = (
    "ts BETWEEN TIMESTAMP '2024-01-01 09:45:00' AND TIMESTAMP '2024-12-31 09:45:00'"
)

BUCKETS = {
    "Second": "date_trunc('second', ts)",
    "Minute": "date_trunc('minute', ts)",
    "Hour": "date_trunc('hour', ts)",
    "ShiftWork": "time_bucket(INTERVAL 8 HOUR, ts, TIMESTAMP '2000-01-01 05:00:00')",
    "Day": "date_trunc('day', ts - INTERVAL 5 HOUR) + INTERVAL 5 HOUR",
    "Week": "date_trunc('week', ts - INTERVAL 5 HOUR) + INTERVAL 5 HOUR",
    "Month": "date_trunc('month', ts - INTERVAL 5 HOUR) + INTERVAL 5 HOUR",
}


def each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format the template once per item, unpacking tuples, and join the results with ``separator``."""
    return separator.join(
        template.format(*(item if isinstance(item, tuple) else [item]))
        for item in items
    )


def union(template: str, items: Iterable) -> str:
    return each(template, items, "\nUNION ALL ")


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def in_bounds(name: str) -> str:
    """Build a range check. Needs ``isfinite``: DuckDB prunes comparisons using Parquet statistics, which omit NaN."""
    return f"isfinite({name}) AND {name} BETWEEN {'0 AND 1800' if name == 'larg' else '1 AND 35'}"


def valid_coil_predicate(thickness_columns: Sequence[str]) -> str:
    return " AND ".join(
        [*map(in_bounds, ["larg", *thickness_columns]), "metal IS NOT NULL"]
    )


def expand_time_buckets(source: str, frequencies: Sequence[str]) -> str:
    return union(
        f"SELECT *, '{{}}' AS freq, {{}} AS bucket_start FROM {source}",
        [(freq, BUCKETS[freq]) for freq in frequencies],
    )


USABLE_COILS = f"(SELECT * FROM {COILS} WHERE {valid_coil_predicate(FIRST_STAND[1:])} AND isfinite(pf1))"
CLEAN_COILS = f"(SELECT * FROM {USABLE_COILS} WHERE {IN_TRAINING_PERIOD})"
CLEAN_TOTAL_POWER_COILS = f"(SELECT * FROM {COILS} WHERE {valid_coil_predicate(THICKNESSES)} AND isfinite(pftot) AND {IN_TRAINING_PERIOD})"


def _determinant(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    minors = (
        _determinant([row[:i] + row[i + 1 :] for row in matrix[1:]])
        for i in range(len(matrix))
    )
    return (
        "(0"
        + "".join(
            f" {'+-'[i % 2]} {matrix[0][i]} * {minor}" for i, minor in enumerate(minors)
        )
        + ")"
    )


def linear_fit(
    source: str,
    group_key: str,
    target: str = "pf1",
    features: Sequence[str] = FIRST_STAND,
) -> str:
    """Build the ``model`` and ``effects`` CTEs: least squares per ``grp`` by Cramer's rule on grade-centred values."""
    columns = [*features, target]
    gram = [[f"s_{row}_{column}" for column in features] for row in features]
    slope_numerators = [
        (
            _determinant(
                [
                    [
                        f"s_{row}_{target if column == feature else column}"
                        for column in features
                    ]
                    for row in features
                ]
            ),
            feature,
        )
        for feature in features
    ]
    return f"""
training AS (SELECT *, {group_key} AS grp FROM {source}),
centred AS (SELECT *, {each("{0} - avg({0}) OVER (PARTITION BY grp, metal) AS c_{0}", columns)} FROM training),
sums AS (
    SELECT grp, count(*) AS n_rows, avg({target}) AS baseline,
           {each("avg({0}) AS mean_{0}, min({0}) AS low_{0}, max({0}) AS high_{0}", features)},
           {each("sum(c_{0} * c_{1}) AS s_{0}_{1}", [(row, column) for row in features for column in columns])}
    FROM centred GROUP BY grp),
model AS (
    SELECT *, {each("{} / " + _determinant(gram) + " AS slope_{}", slope_numerators)} FROM sums
    WHERE {each("s_{0}_{0} > 1e-15", features, " AND ")}
      AND {_determinant(gram)} > 1e-11 * {each("s_{0}_{0}", features, " * ")}),
offsets AS (
    SELECT grp, metal, count(*) AS occurrences, avg({target} {each("- slope_{0} * {0}", features, " ")}) AS height
    FROM training JOIN model USING (grp) GROUP BY grp, metal),
centres AS (
    SELECT grp, avg(height) AS intercept, sum(occurrences * height) / sum(occurrences) - avg(height) AS mean_effect
    FROM offsets GROUP BY grp),
effects AS (SELECT grp, metal, occurrences, height - intercept AS effect FROM offsets JOIN centres USING (grp))"""


def explained(
    source: str,
    group_key: str,
    features: Sequence[str] = FIRST_STAND,
    join: str = "JOIN",
) -> str:
    """Build the ``explained`` CTE: each row with its contributions, prediction and domain flag from ``linear_fit``."""
    return f"""
explained AS (
    SELECT *, {each(f"slope_{{0}} * ({finite_or_null('{0}')} - mean_{{0}}) AS contrib_{{0}}", features)},
           CASE WHEN metal IS NOT NULL THEN coalesce(effect, 0) - mean_effect END AS contrib_metal,
           baseline + {each("contrib_{}", features, " + ")} + contrib_metal AS prediction,
           coalesce({each("{0} BETWEEN low_{0} AND high_{0}", features, " AND ")} AND effect IS NOT NULL,
           false) AS in_domain
    FROM (SELECT *, {group_key} AS grp FROM {source})
    {join} model USING (grp) {join} centres USING (grp) LEFT JOIN effects USING (grp, metal))"""


def bin_index_expr(expr: str) -> str:
    min_expr = f"min({expr}) OVER ()"
    max_expr = f"max({expr}) OVER ()"
    bin_index = f"floor(20 * ({expr} - {min_expr}) / ({max_expr} - {min_expr}) + 1e-9)"
    return (
        f"CASE WHEN {max_expr} = {min_expr} THEN 0 ELSE least(19, {bin_index}) END::INT"
    )


def pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )

"""DuckDB reference queries for the setpoint checks."""

from coilyard.mill import STANDS, Stand
from coilyard.plans.coils_sql import (
    COILS,
    IN_TRAINING_PERIOD,
    THICKNESSES,
    explained,
    finite_or_null,
    linear_fit,
    valid_coil_predicate,
)


def _stand_slack_query(stand: Stand) -> str:
    entry_thickness = finite_or_null(stand.entry)
    exit_thickness = finite_or_null(stand.exit)
    return f"""SELECT coil_id, {stand.number} AS stand,
        {exit_thickness} - {entry_thickness} * (1 - {stand.greatest_reduction}) AS lower_slack,
        {entry_thickness} * (1 - {stand.least_reduction}) - {exit_thickness} AS upper_slack FROM {COILS}"""


REDUCTION_SLACK = f"""
SELECT *, lower_slack >= -1e-9 AND upper_slack >= -1e-9 AS in_band,
       count(*) FILTER (in_band) OVER (PARTITION BY coil_id) = 7 AS coil_ok
FROM ({" UNION ALL ".join(map(_stand_slack_query, STANDS))})"""


def _stand_load_query(stand: Stand) -> str:
    numeric_cols = ["larg", stand.entry, stand.exit]
    training_sql = (
        f"(SELECT * FROM used WHERE {IN_TRAINING_PERIOD} AND isfinite({stand.power}))"
    )
    return f"""(WITH {linear_fit(training_sql, "0", stand.power, numeric_cols)}, {explained("used", "0", numeric_cols, "LEFT JOIN")}
        SELECT coil_id, {stand.number} AS stand, prediction AS predicted, {stand.power_cap} - prediction AS headroom
        FROM explained)"""


STAND_LOAD_HEADROOM = f"""
WITH used AS MATERIALIZED (SELECT * FROM {COILS} WHERE {valid_coil_predicate(THICKNESSES)})
SELECT *, count(*) FILTER (headroom >= 0) OVER (PARTITION BY coil_id) = 7 AS coil_ok
FROM ({" UNION ALL ".join(map(_stand_load_query, STANDS))})"""

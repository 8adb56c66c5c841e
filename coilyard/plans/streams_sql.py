"""DuckDB reference queries for the streaming jobs' stored output once all input has been processed."""

from coilyard.plans.coils_sql import (
    BUCKETS,
    CLEAN_COILS,
    COILS,
    USABLE_COILS,
    each,
    explained,
    linear_fit,
)
from coilyard.plans.explanation_sql import EXPLAIN_SPECIFIC_ENERGY, FACTORS
from coilyard.plans.ingestion_sql import EXPORT_LINE_CTES, MEASURES

STREAM_EXPORT_INGEST = f"WITH {EXPORT_LINE_CTES} SELECT mill, ts, file_id, line_no, metal, {', '.join(MEASURES)} FROM current_records"

STREAM_SCORE_COILS = f"""
WITH {linear_fit(CLEAN_COILS, "mill")}, {explained(COILS, "mill", join="LEFT JOIN")}
SELECT coil_id, mill, in_domain, CASE WHEN in_domain THEN prediction END AS prediction,
       {each("CASE WHEN in_domain THEN contrib_{0} END AS contrib_{0}", FACTORS)}
FROM explained"""

STREAM_SHIFT_CONTRIBUTIONS = f"""
WITH {linear_fit(CLEAN_COILS, "0")}, {explained(USABLE_COILS, "0")}
SELECT mill, {BUCKETS["ShiftWork"]} AS shift_start, count(*) AS n_coils, min(baseline) AS baseline,
       {each("avg(contrib_{0}) AS contrib_{0}", FACTORS)}, avg(pf1 - prediction) AS remainder
FROM explained GROUP BY ALL"""

STREAM_DAILY_SPECIFIC_ENERGY = f"""
SELECT * EXCLUDE (freq) RENAME (bucket_start AS day_start) FROM ({EXPLAIN_SPECIFIC_ENERGY}) WHERE freq = 'Day'"""

STREAM_CLOSED_SHIFTS = f"""
WITH {linear_fit(CLEAN_COILS, "0")}, {explained(USABLE_COILS, "0")},
timed AS (
    SELECT *, {BUCKETS["ShiftWork"]} AS shift_start, shift_start + INTERVAL 10 HOUR AS deadline,
           ts <= logged_at AND logged_at < deadline AS on_time
    FROM explained)
SELECT mill, shift_start, count(*) FILTER (on_time) AS n_coils, count(*) FILTER (NOT on_time) AS n_late,
       min(baseline) FILTER (on_time) AS baseline, {each("avg(contrib_{0}) FILTER (on_time) AS contrib_{0}", FACTORS)},
       avg(pf1 - prediction) FILTER (on_time) AS remainder
FROM timed WHERE deadline <= (SELECT max(ts) FROM timed WHERE on_time) GROUP BY ALL"""

"""DuckDB reference queries for the ingestion jobs."""

from coilyard.plans.coils_sql import (
    FIRST_STAND,
    IN_TRAINING_PERIOD,
    POWERS,
    THICKNESSES,
    each,
    finite_or_null,
    linear_fit,
    valid_coil_predicate,
    union,
)

MEASURES = ["larg", *THICKNESSES, *POWERS]

_FIELD_TEMPLATE = "fields[list_position(titles, '{0}')]"
_PARSE_NUMBER_TEMPLATE = f"""CASE WHEN status = 'ok' AND regexp_full_match({_FIELD_TEMPLATE}, ' *-?[0-9]+(,[0-9]+)? *')
    THEN replace(trim({_FIELD_TEMPLATE}), ',', '.')::DOUBLE END AS {{0}}"""

EXPORT_LINE_CTES = rf"""
files AS (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS texts FROM coil_exports),
numbered AS (
    SELECT file_id, mill, exported_at, string_split(texts[1], ';') AS titles,
           unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
    FROM files),
timed AS (
    SELECT *, string_split(line, ';') AS fields, {_FIELD_TEMPLATE.format("Date")} AS written,
           CASE WHEN len(fields) = len(titles) AND regexp_full_match(written, '\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(written, '%d/%m/%Y %H:%M:%S') END AS ts,
           CASE WHEN len(fields) != len(titles) THEN 'bad_fields' WHEN ts IS NULL
               THEN 'bad_date' ELSE 'ok' END AS status
    FROM numbered WHERE line_no > 1 AND line != ''),
lines AS (
    SELECT file_id, line_no, mill, status, ts,
           CASE WHEN status = 'ok' THEN nullif({_FIELD_TEMPLATE.format("metal")}, '') END AS metal,
           {each(_PARSE_NUMBER_TEMPLATE, MEASURES)}, exported_at
    FROM timed),
current_records AS (
    SELECT * FROM lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY mill, ts ORDER BY exported_at DESC, file_id DESC, line_no DESC) = 1)"""

READ_CSV_EXPORTS = f"WITH {EXPORT_LINE_CTES} SELECT * EXCLUDE (exported_at) FROM lines"

MERGE_EXPORTS_INTO_COILS = f"""
WITH {EXPORT_LINE_CTES},
current_coils AS (SELECT * FROM coils QUALIFY row_number() OVER (PARTITION BY mill, ts ORDER BY coil_id DESC) = 1)
SELECT mill, ts, CASE WHEN file_id IS NULL THEN 'kept' WHEN coil_id IS NULL
       THEN 'inserted' ELSE 'updated' END AS action,
       coil_id, file_id, CASE WHEN file_id IS NULL THEN c.metal ELSE r.metal END AS metal,
       {each(f"CASE WHEN file_id IS NULL THEN {finite_or_null('c.{0}')} ELSE r.{{0}} END AS {{0}}", MEASURES)},
       {finite_or_null("tonnage")} AS tonnage
FROM current_coils c FULL JOIN current_records r USING (mill, ts)"""

TRAIN_FROM_CSV_EXPORTS = f"""
WITH {EXPORT_LINE_CTES},
{linear_fit(f"(SELECT * FROM lines WHERE {IN_TRAINING_PERIOD} AND {valid_coil_predicate(FIRST_STAND[1:])} AND pf1 IS NOT NULL)", "0")}
SELECT 'intercept' AS term, intercept AS coefficient, n_rows FROM model JOIN centres USING (grp)
UNION ALL {union("SELECT '{0}', slope_{0}, n_rows FROM model", FIRST_STAND)}
UNION ALL SELECT 'metal=' || metal, effect, n_rows FROM model JOIN effects USING (grp)"""

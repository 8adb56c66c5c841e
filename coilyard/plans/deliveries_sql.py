"""Brute-force DuckDB reference queries for the delivery jobs that have a unique correct result."""

from coilyard.plans.coils_sql import each
from coilyard.plans.roads_sql import GRAPH_CTES

_SNAPPED = f"""{GRAPH_CTES},
snapped AS (
    SELECT point_id, route_id, area_id, stop_type, node, pow(x - node[1], 2) + pow(y - node[2], 2) AS square
    FROM delivery_points JOIN nodes USING (area_id) WHERE isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY square, node) = 1)"""

SNAP_DELIVERY_POINTS = f"""
WITH {_SNAPPED}
SELECT point_id, node[1] AS node_x, node[2] AS node_y, sqrt(square) AS distance
FROM delivery_points LEFT JOIN snapped USING (point_id)"""

LABEL_ROAD_NODES = f"""
WITH {_SNAPPED}
SELECT area_id, node[1] AS x, node[2] AS y, coalesce(arg_max(stop_type, point_id), 'interieur') AS node_type,
       max(point_id) AS point_id, count(point_id) AS n_points
FROM nodes LEFT JOIN snapped USING (area_id, node) GROUP BY area_id, node"""

STOP_PAIR_DISTANCES = """
WITH located AS (SELECT * FROM delivery_points WHERE isfinite(x) AND isfinite(y))
SELECT route_id, a.point_id AS point_a, b.point_id AS point_b, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
FROM located a JOIN located b USING (route_id) WHERE a.point_id < b.point_id"""

ROUTE_FEWEST_SEGMENTS = f"""
WITH RECURSIVE {_SNAPPED},
starts AS (SELECT route_id, min(point_id) AS start_id FROM delivery_points WHERE stop_type = 'depart' GROUP BY ALL),
reached (route_id, area_id, node, hops, distance) USING KEY (route_id, area_id, node) AS (
    SELECT route_id, area_id, node, 0, 0::DOUBLE FROM snapped JOIN starts USING (route_id) WHERE point_id = start_id
    UNION ALL
    SELECT * FROM (
        SELECT route_id, area_id, b AS node, hops + 1, min(distance + longueur)
        FROM reached JOIN arcs USING (area_id) WHERE a = reached.node GROUP BY ALL)
    ANTI JOIN recurring.reached USING (route_id, area_id, node))
SELECT route_id, point_id, hops, distance
FROM delivery_points JOIN starts USING (route_id)
LEFT JOIN snapped USING (route_id, area_id, point_id) LEFT JOIN reached USING (route_id, area_id, node)
WHERE point_id != start_id"""

SUBTOUR_CHECK = """
WITH RECURSIVE links AS (
    SELECT a.point_id AS here, b.point_id AS there FROM delivery_points a JOIN delivery_points b USING (route_id)
    WHERE a.next_stop = b.stop_type OR b.next_stop = a.stop_type),
reached AS (
    SELECT route_id, point_id, point_id AS here FROM delivery_points
    UNION SELECT route_id, point_id, there FROM reached JOIN links USING (here)),
pieces AS (SELECT DISTINCT route_id, min(here) AS lowest, count(*)::INT AS size
    FROM reached GROUP BY route_id, point_id),
routes AS (
    SELECT route_id, count(*)::INT AS n_stops, count(DISTINCT stop_type) = count(*)
           AND list_sort(list(stop_type)) IS NOT DISTINCT FROM list_sort(list(next_stop)) AS is_permutation
    FROM delivery_points GROUP BY route_id)
SELECT route_id, n_stops, count(*)::INT AS n_components, min(size) AS smallest_size,
       first(lowest ORDER BY size, lowest) AS smallest_point, count(*) = 1 AND is_permutation AS is_tour
FROM routes JOIN pieces USING (route_id) GROUP BY route_id, n_stops, is_permutation"""

_NORMALISED = "trim(regexp_replace(upper(strip_accents({})), '[^A-Z0-9]+', ' ', 'g'))"

GEOCODE_ADDRESSES = f"""
WITH questions AS (
    SELECT point_id, {_NORMALISED.format("address")} AS question,
           [word FOR word IN string_split(question, ' ') IF regexp_full_match(word, '[0-9]{{5}}')][-1] AS postcode
    FROM delivery_points),
entries AS MATERIALIZED (
    SELECT *, {_NORMALISED.format("concat_ws(' ', house_no, street, postcode, town)")} AS entry
    FROM gazetteer WHERE isfinite(lon) AND isfinite(lat)),
compared AS (SELECT *, levenshtein(question, entry)::INT AS distance FROM questions LEFT JOIN entries USING (postcode))
SELECT point_id, ((address_id IS NOT NULL)::INT * row_number() OVER best)::INT AS match_rank, address_id, distance, lon,
       lat
FROM compared WINDOW best AS (PARTITION BY point_id ORDER BY distance, address_id) QUALIFY match_rank <= 5"""

_SPELLED_OUT = """coalesce(array_to_string([
    CASE word WHEN 'R' THEN 'RUE' WHEN 'AV' THEN 'AVENUE' WHEN 'BD' THEN 'BOULEVARD'
              WHEN 'CH' THEN 'CHEMIN' ELSE word END
    FOR word IN words IF NOT regexp_full_match(word, '[0-9]{5}')], ' '), '')"""

GEOCODE_FREE_TEXT = f"""
WITH questions AS MATERIALIZED (
    SELECT point_id, {_SPELLED_OUT} AS question,
           [word FOR word IN words IF regexp_full_match(word, '[0-9]{{5}}')][-1] AS asked
    FROM (SELECT *, string_split({_NORMALISED.format("address")}, ' ') AS words FROM delivery_points)),
entries AS MATERIALIZED (
    SELECT address_id, postcode, lon, lat, {_SPELLED_OUT} AS entry
    FROM (SELECT *, string_split({_NORMALISED.format("concat_ws(' ', house_no, street, town)")}, ' ') AS words
          FROM gazetteer WHERE isfinite(lon) AND isfinite(lat))),
compared AS MATERIALIZED (
    SELECT point_id, asked, address_id, postcode, lon, lat, levenshtein(question, entry)::INT AS distance
    FROM questions JOIN entries ON length(entry) BETWEEN length(question) - 3 AND length(question) + 3
    WHERE question != ''),
best AS (
    SELECT *, row_number() OVER (
        PARTITION BY point_id ORDER BY distance, (postcode = asked) IS NOT TRUE, address_id)::INT AS match_rank
    FROM compared WHERE distance <= 3 QUALIFY match_rank <= 5)
SELECT point_id, coalesce(match_rank, 0) AS match_rank, address_id, distance, postcode, lon, lat
FROM delivery_points LEFT JOIN best USING (point_id)"""

_PROPERTY = "(first ->> '$.properties.{0}') AS {0}"

GEOCODER_FIRST_FEATURE = f"""
WITH replies AS (
    SELECT point_id, CASE WHEN json_valid(geocoder_reply) THEN geocoder_reply::JSON -> '$.features' END AS features,
           CASE WHEN json_type(features) = 'ARRAY' THEN json_array_length(features)::INT END AS n_features,
           features -> '$[0]' AS first
    FROM delivery_points WHERE geocoder_reply IS NOT NULL)
SELECT point_id, CASE WHEN n_features > 0 THEN 'ok' WHEN n_features = 0
       THEN 'no_result' ELSE 'unreadable' END AS status,
       n_features, (first ->> '$.geometry.coordinates[0]')::DOUBLE AS lon,
       (first ->> '$.geometry.coordinates[1]')::DOUBLE AS lat,
       {_PROPERTY.format("label")}, (first ->> '$.properties.score')::DOUBLE AS score,
       {each(_PROPERTY, ["housenumber", "street", "postcode", "city"])}
FROM replies"""

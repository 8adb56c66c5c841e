"""DuckDB reference queries for the road layer jobs."""

GRAPH_CTES = """
documents AS (SELECT DISTINCT *, CASE WHEN json_valid(geojson) THEN geojson::JSON END AS document FROM road_segments),
lines AS (
    SELECT *, document ->> '$.type' AS kind, (document -> '$.coordinates')::VARCHAR AS written,
           TRY_CAST((CASE WHEN kind = 'LineString' THEN '[' || written || ']' ELSE written END)::JSON AS DOUBLE[][][])
               AS parts,
           flatten(parts) AS positions,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN coalesce(kind, '') NOT IN ('LineString', 'MultiLineString') THEN 'not_a_line'
                WHEN NOT regexp_matches(written, '["nult]') AND len(positions) >= 2
                     AND len([1 FOR xy IN positions IF len(xy) != 2 OR xy[1] + xy[2] IS NULL]) = 0 THEN 'ok'
                ELSE 'bad_coordinates' END AS status
    FROM documents),
edges AS (
    SELECT segment_id, area_id, longueur, least(positions[1], positions[-1]) AS a,
           greatest(positions[1], positions[-1]) AS b
    FROM lines WHERE status = 'ok' AND isfinite(longueur) AND longueur >= 0),
arcs AS (SELECT * FROM edges UNION ALL SELECT segment_id, area_id, longueur, b, a FROM edges),
nodes AS (SELECT area_id, a AS node, count(*)::INT AS degree, min(segment_id) AS first_segment
    FROM arcs GROUP BY ALL)"""

READ_ROAD_GEOMETRIES = f"""
WITH {GRAPH_CTES},
strands AS (SELECT *, generate_subscripts(parts, 1)::INT AS part_no, unnest(parts) AS part
    FROM lines WHERE status = 'ok')
SELECT segment_id, area_id, status, part_no, generate_subscripts(part, 1)::INT AS vertex_no,
       unnest(part)[1] AS x, unnest(part)[2] AS y
FROM strands
UNION ALL SELECT segment_id, area_id, status, 0, 0, NULL, NULL FROM lines WHERE status != 'ok'"""

ROAD_GRAPH_EDGES = f"""
WITH {GRAPH_CTES}
SELECT segment_id, area_id, a[1] AS x_a, a[2] AS y_a, b[1] AS x_b, b[2] AS y_b, longueur, degree_a, degree_b,
       count(*) OVER (PARTITION BY area_id, a, b)::INT AS n_parallel
FROM edges
JOIN (SELECT area_id, node AS a, degree AS degree_a FROM nodes) USING (area_id, a)
JOIN (SELECT area_id, node AS b, degree AS degree_b FROM nodes) USING (area_id, b)"""

ROAD_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTES},
lowest (area_id, node, component_id) USING KEY (area_id, node) AS (
    SELECT area_id, node, first_segment FROM nodes
    UNION ALL
    SELECT arcs.area_id, arcs.b, min(lowest.component_id)
    FROM lowest JOIN arcs ON arcs.area_id = lowest.area_id AND arcs.a = lowest.node
    JOIN recurring.lowest known ON known.area_id = arcs.area_id AND known.node = arcs.b
    WHERE lowest.component_id < known.component_id GROUP BY ALL),
sizes AS (
    SELECT lowest.area_id, component_id, count(DISTINCT node) AS n_nodes, count(segment_id) AS n_segments,
           sum(longueur) AS total_length
    FROM lowest LEFT JOIN edges ON edges.area_id = lowest.area_id AND edges.a = lowest.node GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY n_nodes, component_id) = 1 AS is_smallest,
       count(*) OVER (PARTITION BY area_id) = 1 AS covers_area
FROM sizes"""

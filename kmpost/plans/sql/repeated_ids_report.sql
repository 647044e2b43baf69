-- Ids in two or more rows of a snapshot table, and whether those rows are identical.
SELECT 'points' AS table_name, osm_id, count(*) AS row_count,
       count(DISTINCT (name, railway, ref, list_sort(map_entries(tags)), way)) = 1 AS identical
FROM points GROUP BY osm_id HAVING count(*) >= 2
UNION ALL
SELECT 'rail_lines', osm_id, count(*),
       count(DISTINCT (name, railway, ref, list_sort(map_entries(tags)), way)) = 1
FROM rail_lines GROUP BY osm_id HAVING count(*) >= 2
UNION ALL
SELECT 'stations', osm_id, count(*),
       count(DISTINCT (name, railway, list_sort(map_entries(tags)), route_count, way)) = 1
FROM stations GROUP BY osm_id HAVING count(*) >= 2

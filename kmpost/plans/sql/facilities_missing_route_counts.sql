-- Facilities absent from stations or whose station rows all lack a route count.
WITH f AS (
SELECT DISTINCT ON (osm_id) osm_id, name, railway, ref, tags, way
FROM points
WHERE list_has_any(['station', 'halt', 'tram_stop', 'service_station', 'yard', 'junction', 'spur_junction', 'crossover', 'site'],
                   [railway, tags['disused:railway'], tags['abandoned:railway'], tags['proposed:railway'], tags['razed:railway']])
ORDER BY osm_id
), s AS (
  SELECT osm_id, count(*) AS n, count(route_count) AS known FROM stations GROUP BY osm_id
)
SELECT f.osm_id, f.name, CASE WHEN s.n IS NULL THEN 'absent' ELSE 'null_count' END AS reason
FROM f LEFT JOIN s USING (osm_id)
WHERE s.n IS NULL OR s.known = 0

-- Clusters of located markers with equal line, operator and mileage within 25 units (recursive reachability).
WITH RECURSIVE milestones AS (
WITH positioned AS (
  SELECT DISTINCT ON (osm_id) osm_id, name, railway, ref, tags, way
  FROM points
  WHERE (railway IS NOT NULL OR coalesce(map_contains(tags, 'disused:railway'), false)
         OR coalesce(map_contains(tags, 'abandoned:railway'), false) OR coalesce(map_contains(tags, 'construction:railway'), false)
         OR coalesce(map_contains(tags, 'proposed:railway'), false) OR coalesce(map_contains(tags, 'razed:railway'), false))
    AND (coalesce(map_contains(tags, 'railway:position'), false) OR coalesce(map_contains(tags, 'railway:position:exact'), false))
  ORDER BY osm_id
  ), pieces AS (
    SELECT osm_id, 'railway:position' AS tag, 1 AS precision, string_split(tags['railway:position'], ';') AS parts
    FROM positioned WHERE tags['railway:position'] IS NOT NULL
    UNION ALL
    SELECT osm_id, 'railway:position:exact', 3, string_split(tags['railway:position:exact'], ';')
    FROM positioned WHERE tags['railway:position:exact'] IS NOT NULL
  ), each_piece AS (
    SELECT osm_id, tag, precision, i AS ordinal, parts[i] AS value
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM pieces)
  ), valid AS (
    SELECT osm_id, precision, ordinal, CAST(value AS DOUBLE) AS position FROM each_piece
    WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')
  ), best AS (
    SELECT DISTINCT ON (osm_id) osm_id, position, precision FROM valid ORDER BY osm_id, precision DESC, ordinal
  )
  SELECT b.osm_id, b.position, CAST(b.precision AS SMALLINT) AS precision, p.railway, p.name, p.ref, p.tags, p.way
  FROM best b JOIN positioned p USING (osm_id)
  
), tracks AS (
SELECT osm_id, name, railway, ref, tags, way FROM rail_lines
WHERE railway IN ('rail', 'narrow_gauge', 'subway', 'light_rail', 'tram', 'construction', 'proposed', 'disused', 'abandoned', 'razed')
  AND ref IS NOT NULL AND osm_id > 0 AND tags IS NOT NULL
  AND (NOT map_contains(tags, 'service') OR coalesce(tags['usage'] IN ('industrial', 'military', 'test'), false))
), segs AS (
  SELECT osm_id AS track_id, ref AS route_ref, tags['operator'] AS operator, way[i] AS a, way[i + 1] AS b
  FROM (SELECT *, unnest(range(1, len(way))) AS i FROM tracks)
), hits AS (
  SELECT m.osm_id, s.track_id, s.route_ref, s.operator, m.position, m.railway, m.way
  FROM milestones m JOIN segs s
    ON m.way.x BETWEEN least(s.a.x, s.b.x) AND greatest(s.a.x, s.b.x)
   AND m.way.y BETWEEN least(s.a.y, s.b.y) AND greatest(s.a.y, s.b.y)
  WHERE (s.b.x - s.a.x) * (m.way.y - s.a.y) - (s.b.y - s.a.y) * (m.way.x - s.a.x) = 0
), located AS (
  SELECT osm_id, track_id, min({'r': route_ref, 'o': operator}) AS t, any_value(position) AS position,
         any_value(railway) AS railway, any_value(way) AS way
  FROM hits GROUP BY osm_id, track_id
), nodes AS (
  SELECT DISTINCT osm_id, t.r AS route_ref, t.o AS operator, position, way.x AS x, way.y AS y FROM located
), edges AS (
  SELECT a.osm_id AS src, b.osm_id AS dst, a.route_ref, a.operator, a.position
  FROM nodes a JOIN nodes b
    ON a.route_ref = b.route_ref AND a.operator IS NOT DISTINCT FROM b.operator AND a.position = b.position
   AND a.osm_id <> b.osm_id
  WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 25
), reach(osm_id, route_ref, operator, position, other) AS (
  SELECT osm_id, route_ref, operator, position, osm_id FROM nodes
  UNION
  SELECT r.osm_id, r.route_ref, r.operator, r.position, e.dst
  FROM reach r JOIN edges e
    ON e.src = r.other AND e.route_ref = r.route_ref AND e.operator IS NOT DISTINCT FROM r.operator
   AND e.position = r.position
)
SELECT osm_id, route_ref, operator, position, min(other) AS cluster_id
FROM reach GROUP BY osm_id, route_ref, operator, position

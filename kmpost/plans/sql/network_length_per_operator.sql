-- Total length of usable track per operator.
WITH tracks AS (
SELECT osm_id, name, railway, ref, tags, way FROM rail_lines
WHERE railway IN ('rail', 'narrow_gauge', 'subway', 'light_rail', 'tram', 'construction', 'proposed', 'disused', 'abandoned', 'razed')
  AND ref IS NOT NULL AND osm_id > 0 AND tags IS NOT NULL
  AND (NOT map_contains(tags, 'service') OR coalesce(tags['usage'] IN ('industrial', 'military', 'test'), false))
), segs AS (
  SELECT osm_id, tags['operator'] AS operator, way[i] AS a, way[i + 1] AS b
  FROM (SELECT *, unnest(range(1, len(way))) AS i FROM tracks)
), rows AS (
  SELECT osm_id, tags['operator'] AS operator FROM tracks
)
SELECT r.operator, coalesce(l.length, 0.0) AS length, r.pieces
FROM (SELECT operator, count(DISTINCT osm_id) AS pieces FROM rows GROUP BY operator) r
LEFT JOIN (SELECT operator, sum(sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y))) AS length
           FROM segs GROUP BY operator) l
  ON r.operator IS NOT DISTINCT FROM l.operator

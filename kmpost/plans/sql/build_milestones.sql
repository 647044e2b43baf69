-- One mileage per positioned node: first valid exact piece, else first valid coarse piece.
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

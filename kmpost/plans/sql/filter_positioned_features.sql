-- Nodes with a railway value or lifecycle railway key that carry a mileage tag.
SELECT DISTINCT ON (osm_id) osm_id, name, railway, ref, tags, way
FROM points
WHERE (railway IS NOT NULL OR coalesce(map_contains(tags, 'disused:railway'), false)
       OR coalesce(map_contains(tags, 'abandoned:railway'), false) OR coalesce(map_contains(tags, 'construction:railway'), false)
       OR coalesce(map_contains(tags, 'proposed:railway'), false) OR coalesce(map_contains(tags, 'razed:railway'), false))
  AND (coalesce(map_contains(tags, 'railway:position'), false) OR coalesce(map_contains(tags, 'railway:position:exact'), false))
ORDER BY osm_id

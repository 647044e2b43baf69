-- Codes shared by two or more facility nodes.
WITH codes AS (
WITH f AS (
  SELECT DISTINCT ON (osm_id) * FROM points
  WHERE (list_has_any(['station', 'halt', 'tram_stop', 'service_station', 'yard', 'junction', 'spur_junction', 'crossover', 'site'],
                   [railway, tags['disused:railway'], tags['abandoned:railway'], tags['proposed:railway'], tags['razed:railway']]))
    AND (coalesce(map_contains(tags, 'railway:ref'), false) OR coalesce(map_contains(tags, 'uic_ref'), false))
  ORDER BY osm_id
)
SELECT osm_id, name, tags, railway, tags['station'] AS station, ref,
       tags['railway:ref'] AS railway_ref, tags['uic_ref'] AS uic_ref, way
FROM f
), pairs AS (
  SELECT 'railway_ref' AS code_type, railway_ref AS code, osm_id FROM codes WHERE railway_ref IS NOT NULL
  UNION ALL
  SELECT 'uic_ref', uic_ref, osm_id FROM codes WHERE uic_ref IS NOT NULL
)
SELECT code_type, code, count(DISTINCT osm_id) AS facility_count, list_sort(list(DISTINCT osm_id)) AS osm_ids
FROM pairs GROUP BY code_type, code HAVING count(DISTINCT osm_id) >= 2

-- Map nodes that are railway facilities (kind in railway or in a lifecycle railway tag).
SELECT DISTINCT ON (osm_id) osm_id, name, railway, ref, tags, way
FROM points
WHERE list_has_any(['station', 'halt', 'tram_stop', 'service_station', 'yard', 'junction', 'spur_junction', 'crossover', 'site'],
                   [railway, tags['disused:railway'], tags['abandoned:railway'], tags['proposed:railway'], tags['razed:railway']])
ORDER BY osm_id

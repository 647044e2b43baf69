-- The name search table: explode_names rows plus the tokens of each name.
WITH names AS (
  SELECT e.*, regexp_extract_all(lower(strip_accents(nfc_normalize(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(e.name_value, '([\p{L}\p{N}_])-([\p{L}\p{N}_])', '\1 \2', 'g'),
             'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'þ', 'th'), 'Þ', 'TH'),
             'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D')))), '[\p{L}\p{N}]+') AS terms
  FROM (
WITH f AS (
  SELECT DISTINCT ON (osm_id) * FROM stations
  WHERE tags IS NOT NULL AND (
        list_has_any(['station', 'halt', 'tram_stop', 'service_station', 'yard', 'junction', 'spur_junction', 'crossover', 'site'],
                   [railway, tags['disused:railway'], tags['abandoned:railway'], tags['proposed:railway'], tags['razed:railway']]))
  ORDER BY osm_id
), kv AS (
  SELECT f.*, unnest(map_entries(tags)) AS e FROM f
), entries AS (
  SELECT osm_id, e.key AS name_key, e.value AS name_value, name, railway, route_count, tags, way FROM kv
  WHERE NOT (name IS NOT NULL AND e.key = 'name')
  UNION ALL
  SELECT osm_id, 'name', name, name, railway, route_count, tags, way FROM f WHERE name IS NOT NULL
)
SELECT osm_id, name_key, name_value, name, railway, tags['station'] AS station, tags['ref'] AS ref,
       route_count, tags, way
FROM entries
WHERE name_key IN ('name', 'alt_name', 'short_name', 'long_name', 'official_name', 'old_name')
   OR starts_with(name_key, 'name:') OR starts_with(name_key, 'alt_name:') OR starts_with(name_key, 'short_name:')
   OR starts_with(name_key, 'long_name:') OR starts_with(name_key, 'official_name:') OR starts_with(name_key, 'old_name:')
  ) AS e
)
SELECT osm_id, name_key, name_value, terms, name, railway, station, ref, route_count, tags, way FROM names

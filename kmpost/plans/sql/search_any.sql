-- Combined searches: name, station code and international code branches, each cut, merged by osm_id.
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
),
valid AS (
WITH r AS (
  SELECT DISTINCT ON (request_id) * FROM facility_requests ORDER BY request_id
), g AS (
  SELECT request_id,
         (CASE WHEN q <> '' THEN 1 ELSE 0 END) + (CASE WHEN name <> '' THEN 1 ELSE 0 END)
           + (CASE WHEN ref <> '' THEN 1 ELSE 0 END) + (CASE WHEN uic_ref <> '' THEN 1 ELSE 0 END) AS n_given,
         CASE WHEN q <> '' THEN 'q' WHEN name <> '' THEN 'name' WHEN ref <> '' THEN 'ref'
              WHEN uic_ref <> '' THEN 'uic_ref' END AS mode,
         CASE WHEN q <> '' THEN q WHEN name <> '' THEN name WHEN ref <> '' THEN ref
              WHEN uic_ref <> '' THEN uic_ref END AS term,
         "limit" AS lim_text,
         regexp_full_match("limit", ' *[+-]?[0-9]+ *') AS lim_ok,
         TRY_CAST(trim("limit") AS HUGEINT) AS lim
  FROM r
), e AS (
  SELECT *,
         CASE WHEN n_given > 1 THEN 'multiple_query_args'
              WHEN n_given = 0 THEN 'no_query_arg'
              WHEN lim_text IS NOT NULL AND NOT lim_ok THEN 'limit_not_integer'
              WHEN lim_text IS NOT NULL AND lim > 200 THEN 'limit_too_high'
              WHEN lim_text IS NOT NULL AND lim < 0 THEN 'limit_negative'
              WHEN mode IN ('name', 'q') AND (contains(term, '%') OR contains(term, '_')) THEN 'wildcard_in_query'
         END AS error_type
  FROM g
)
SELECT request_id,
       CASE WHEN error_type IS NULL THEN mode END AS mode,
       CASE WHEN error_type IS NULL THEN term END AS term,
       CASE WHEN error_type IS NULL THEN CAST(coalesce(lim, 20) AS INTEGER) END AS "limit",
       error_type
FROM e
), reqs AS (
  SELECT request_id, mode, term, "limit", regexp_extract_all(lower(strip_accents(nfc_normalize(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(term, '([\p{L}\p{N}_])-([\p{L}\p{N}_])', '\1 \2', 'g'),
             'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'þ', 'th'), 'Þ', 'TH'),
             'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D')))), '[\p{L}\p{N}]+') AS tokens
  FROM valid WHERE error_type IS NULL AND mode IN ('name', 'q')
),
matches AS (
  SELECT DISTINCT r.request_id, n.osm_id, n.name_key
  FROM reqs r JOIN names n
    ON len(r.tokens) > 0
   AND contains(' ' || array_to_string(n.terms, ' ') || ' ', ' ' || array_to_string(r.tokens, ' ') || ' ')
), codes AS (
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
), q AS (
  SELECT * FROM reqs WHERE mode = 'q'
), fac AS (
  SELECT DISTINCT ON (osm_id) osm_id, name, railway, ref, tags, way, route_count FROM names ORDER BY osm_id
), by_name AS (
  SELECT * FROM (
    SELECT q.request_id, q."limit", f.osm_id, f.name, f.railway, f.ref, f.tags, f.way,
           CAST(2 * coalesce(f.route_count, 0) AS INTEGER) AS rank, 0 AS priority,
           row_number() OVER (PARTITION BY q.request_id ORDER BY 2 * coalesce(f.route_count, 0) DESC, f.osm_id) AS pos
    FROM q JOIN (SELECT DISTINCT request_id, osm_id FROM matches) m USING (request_id) JOIN fac f USING (osm_id))
  WHERE pos <= "limit"
), by_ref AS (
  SELECT * FROM (
    SELECT q.request_id, q."limit", c.osm_id, c.name, c.railway, c.ref, c.tags, c.way, CAST(NULL AS INTEGER) AS rank,
           1 AS priority, row_number() OVER (PARTITION BY q.request_id ORDER BY c.osm_id) AS pos
    FROM q JOIN codes c ON c.railway_ref = q.term)
  WHERE pos <= "limit"
), by_uic AS (
  SELECT * FROM (
    SELECT q.request_id, q."limit", c.osm_id, c.name, c.railway, c.ref, c.tags, c.way, CAST(NULL AS INTEGER) AS rank,
           2 AS priority, row_number() OVER (PARTITION BY q.request_id ORDER BY c.osm_id) AS pos
    FROM q JOIN codes c ON c.uic_ref = q.term)
  WHERE pos <= "limit"
), merged AS (
  SELECT DISTINCT ON (request_id, osm_id) * FROM (
    SELECT * FROM by_name UNION ALL SELECT * FROM by_ref UNION ALL SELECT * FROM by_uic)
  ORDER BY request_id, osm_id, priority
), cut AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY osm_id) AS final_pos FROM merged
)
SELECT request_id, CAST(final_pos AS INTEGER) AS result_pos, osm_id, name, railway, ref, tags,
       degrees(atan(sinh(way.y / 6378137.0))) AS latitude, degrees(way.x / 6378137.0) AS longitude, rank
FROM cut WHERE final_pos <= "limit"

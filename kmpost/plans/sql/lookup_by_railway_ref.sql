-- Code lookups (railway_ref): exact text match, osm_id order, cut per request.
WITH valid AS (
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
), hits AS (
  SELECT v.request_id, v."limit", c.*,
         row_number() OVER (PARTITION BY v.request_id ORDER BY c.osm_id) AS pos
  FROM valid v JOIN codes c ON c.railway_ref = v.term
  WHERE v.error_type IS NULL AND v.mode = 'ref'
)
SELECT request_id, CAST(pos AS INTEGER) AS result_pos, osm_id, name, railway, ref, tags,
       degrees(atan(sinh(way.y / 6378137.0))) AS latitude, degrees(way.x / 6378137.0) AS longitude,
       CAST(NULL AS INTEGER) AS rank
FROM hits WHERE pos <= "limit"

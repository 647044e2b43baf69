-- Requests per line number among valid mileage lookups, and whether a usable track carries it.
WITH e AS (
  SELECT request_id, ref, "position" AS position_text, "limit" AS lim_text,
         CASE WHEN ref IS NULL OR "position" IS NULL THEN 'no_query_arg'
              WHEN NOT regexp_full_match("position", ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'position_not_float'
              WHEN "limit" IS NOT NULL AND NOT regexp_full_match("limit", ' *[+-]?[0-9]+ *') THEN 'limit_not_integer'
              WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) > 200 THEN 'limit_too_high'
              WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) < 0 THEN 'limit_negative'
         END AS error_type
  FROM (SELECT DISTINCT ON (request_id) * FROM milestone_requests ORDER BY request_id)
), tracks AS (
SELECT osm_id, name, railway, ref, tags, way FROM rail_lines
WHERE railway IN ('rail', 'narrow_gauge', 'subway', 'light_rail', 'tram', 'construction', 'proposed', 'disused', 'abandoned', 'razed')
  AND ref IS NOT NULL AND osm_id > 0 AND tags IS NOT NULL
  AND (NOT map_contains(tags, 'service') OR coalesce(tags['usage'] IN ('industrial', 'military', 'test'), false))
)
SELECT ref, count(*) AS requests, ref IN (SELECT ref FROM tracks) AS has_track
FROM e WHERE error_type IS NULL GROUP BY ref

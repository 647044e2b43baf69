-- Mileage requests labelled valid (ref, position, limit) or rejected.
WITH e AS (
  SELECT request_id, ref, "position" AS position_text, "limit" AS lim_text,
         CASE WHEN ref IS NULL OR "position" IS NULL THEN 'no_query_arg'
              WHEN NOT regexp_full_match("position", ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'position_not_float'
              WHEN "limit" IS NOT NULL AND NOT regexp_full_match("limit", ' *[+-]?[0-9]+ *') THEN 'limit_not_integer'
              WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) > 200 THEN 'limit_too_high'
              WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) < 0 THEN 'limit_negative'
         END AS error_type
  FROM (SELECT DISTINCT ON (request_id) * FROM milestone_requests ORDER BY request_id)
)
SELECT request_id,
       CASE WHEN error_type IS NULL THEN ref END AS ref,
       CASE WHEN error_type IS NULL THEN CAST(trim(position_text) AS DOUBLE) END AS position,
       CASE WHEN error_type IS NULL THEN CAST(coalesce(TRY_CAST(trim(lim_text) AS HUGEINT), 2) AS INTEGER) END AS "limit",
       error_type
FROM e

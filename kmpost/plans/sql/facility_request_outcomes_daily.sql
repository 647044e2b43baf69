-- Facility searches per UTC day and outcome (mode when accepted, else the error).
WITH v AS (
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
), d AS (
  SELECT DISTINCT ON (request_id) request_id, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM facility_requests ORDER BY request_id
)
SELECT d.day, coalesce(v.mode, v.error_type) AS outcome, count(*) AS requests
FROM v JOIN d USING (request_id) GROUP BY ALL

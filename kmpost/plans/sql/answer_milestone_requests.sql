-- Per mileage request: its error, and how many result rows it gets.
WITH milestones AS (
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
  
), tracks AS (
SELECT osm_id, name, railway, ref, tags, way FROM rail_lines
WHERE railway IN ('rail', 'narrow_gauge', 'subway', 'light_rail', 'tram', 'construction', 'proposed', 'disused', 'abandoned', 'razed')
  AND ref IS NOT NULL AND osm_id > 0 AND tags IS NOT NULL
  AND (NOT map_contains(tags, 'service') OR coalesce(tags['usage'] IN ('industrial', 'military', 'test'), false))
), segs AS (
  SELECT osm_id AS track_id, ref AS route_ref, tags['operator'] AS operator, way[i] AS a, way[i + 1] AS b
  FROM (SELECT *, unnest(range(1, len(way))) AS i FROM tracks)
), hits AS (
  SELECT m.osm_id, s.track_id, s.route_ref, s.operator, m.position, m.railway, m.way
  FROM milestones m JOIN segs s
    ON m.way.x BETWEEN least(s.a.x, s.b.x) AND greatest(s.a.x, s.b.x)
   AND m.way.y BETWEEN least(s.a.y, s.b.y) AND greatest(s.a.y, s.b.y)
  WHERE (s.b.x - s.a.x) * (m.way.y - s.a.y) - (s.b.y - s.a.y) * (m.way.x - s.a.x) = 0
), located AS (
  SELECT osm_id, track_id, min({'r': route_ref, 'o': operator}) AS t, any_value(position) AS position,
         any_value(railway) AS railway, any_value(way) AS way
  FROM hits GROUP BY osm_id, track_id
), reqs AS (
  SELECT request_id, ref, CAST(trim(position_text) AS DOUBLE) AS p,
         CAST(coalesce(TRY_CAST(trim(lim_text) AS HUGEINT), 2) AS INTEGER) AS lim,
         coalesce(CAST(TRY_CAST(trim(position_text) AS DECIMAL(38, 18)) - 10 AS DOUBLE), CAST(trim(position_text) AS DOUBLE) - 10) AS lo,
         coalesce(CAST(TRY_CAST(trim(position_text) AS DECIMAL(38, 18)) + 10 AS DOUBLE), CAST(trim(position_text) AS DOUBLE) + 10) AS hi
  FROM (SELECT request_id, ref, "position" AS position_text, "limit" AS lim_text,
           CASE WHEN ref IS NULL OR "position" IS NULL THEN 'no_query_arg'
                WHEN NOT regexp_full_match("position", ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'position_not_float'
                WHEN "limit" IS NOT NULL AND NOT regexp_full_match("limit", ' *[+-]?[0-9]+ *') THEN 'limit_not_integer'
                WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) > 200 THEN 'limit_too_high'
                WHEN "limit" IS NOT NULL AND TRY_CAST(trim("limit") AS HUGEINT) < 0 THEN 'limit_negative'
           END AS error_type
    FROM (SELECT DISTINCT ON (request_id) * FROM milestone_requests ORDER BY request_id)) WHERE error_type IS NULL
), band AS (
  SELECT r.request_id, r.lim, l.osm_id, l.track_id, l.t.r AS route_ref, l.t.o AS operator, l.position,
         abs(r.p - l.position) AS error, l.railway, l.way
  FROM reqs r JOIN located l ON l.t.r = r.ref AND l.position BETWEEN r.lo AND r.hi
), groups AS (
  SELECT request_id, lim, operator, position, min(osm_id) AS osm_id, any_value(error) AS error, any_value(route_ref) AS route_ref
  FROM band GROUP BY request_id, lim, operator, position
), reps AS (
  SELECT g.*, b.railway, b.way FROM groups g
  JOIN (SELECT DISTINCT ON (osm_id) osm_id, railway, way FROM band ORDER BY osm_id) b USING (osm_id)
), once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, osm_id ORDER BY operator ASC NULLS LAST) AS n FROM reps)
  WHERE n = 1
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY request_id, operator ORDER BY error) AS grouped_rank FROM once
), cut AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY operator ASC NULLS LAST, error, osm_id) AS pos
  FROM ranked WHERE grouped_rank <= lim
), answered AS (
  SELECT request_id, CAST(count(*) AS INTEGER) AS n FROM cut WHERE pos <= lim GROUP BY request_id
), validated AS (
  SELECT request_id, error_type FROM (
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
  )
)
SELECT v.request_id, v.error_type, coalesce(a.n, 0) AS result_count
FROM validated v LEFT JOIN answered a USING (request_id)

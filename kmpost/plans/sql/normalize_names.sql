-- Folded text and tokens of the q (or else name) term of each request that has one.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, CASE WHEN q <> '' THEN q ELSE name END AS term
  FROM facility_requests WHERE q <> '' OR name <> '' ORDER BY request_id
), n AS (
  SELECT request_id, term,
         strip_accents(nfc_normalize(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(term, '([\p{L}\p{N}_])-([\p{L}\p{N}_])', '\1 \2', 'g'),
             'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE'), 'þ', 'th'), 'Þ', 'TH'),
             'ø', 'o'), 'Ø', 'O'), 'ł', 'l'), 'Ł', 'L'), 'đ', 'd'), 'Đ', 'D'))) AS normalized
  FROM r
)
SELECT request_id, term, normalized, regexp_extract_all(lower(normalized), '[\p{L}\p{N}]+') AS tokens FROM n

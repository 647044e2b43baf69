-- Edits that arrived after a higher version of the same node had already arrived.
WITH e AS (SELECT DISTINCT ON (edit_id) * FROM point_edits ORDER BY edit_id)
SELECT a.edit_id, a.osm_id, a.version,
       CAST(floor((epoch_us(a.received_at) - epoch_us(a.changed_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM e a
WHERE EXISTS (SELECT 1 FROM e b WHERE b.osm_id = a.osm_id AND b.version > a.version AND b.received_at < a.received_at)

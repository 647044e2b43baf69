-- Current node state: the highest-version edit per node decides; deletes remove the node.
WITH e AS (
  SELECT DISTINCT ON (osm_id) * FROM point_edits ORDER BY osm_id, version DESC, edit_id DESC
), p AS (
  SELECT DISTINCT ON (osm_id) * FROM points ORDER BY osm_id
)
SELECT osm_id, name, railway, ref, tags, way FROM p WHERE osm_id NOT IN (SELECT osm_id FROM e)
UNION ALL
SELECT osm_id, name, railway, ref, tags, way FROM e WHERE action <> 'delete'

-- WGS84 longitude and latitude of every node.
SELECT DISTINCT ON (osm_id) osm_id, degrees(way.x / 6378137.0) AS longitude,
       degrees(atan(sinh(way.y / 6378137.0))) AS latitude
FROM points ORDER BY osm_id

"""Which track pieces can carry a mileage, one row for each rule."""

from kmpost import schemas
from kmpost.operators.milestones import filter_tracks

KEPT = [(1, "rail", "100", {}), (2, "tram", "1", {"operator": "A"}), (3, "razed", "", {"usage": "main"}),
        (4, "rail", "100", {"service": "spur", "usage": "industrial"}), (4, "rail", "100", {"service": "yard", "usage": "test"}),
        (5, "construction", "100", {"service": None, "usage": "military"})]
DROPPED = [(6, "platform", "100", {}), (7, None, "100", {}), (8, "rail", None, {}), (-9, "rail", "100", {}), (0, "rail", "100", {}),
           (10, "rail", "100", None), (11, "rail", "100", {"service": "siding"}), (12, "rail", "100", {"service": "yard", "usage": "tourism"}),
           (13, "rail", "100", {"service": None}), (14, "Rail", "100", {}), (15, "rail", "100", {"service": "spur", "usage": None})]


def test_tracks_by_kind_line_and_service(spark):
    rows = [(i, "n", kind, ref, tags, [(0.0, 1.0)]) for i, kind, ref, tags in KEPT + DROPPED]
    found = filter_tracks(spark.createDataFrame(rows, schemas.RAIL_LINES))
    assert found.columns == schemas.RAIL_LINES.names
    assert [(r["osm_id"], r["railway"], r["ref"], r["tags"]) for r in found.orderBy("osm_id", "tags.usage").collect()] == KEPT

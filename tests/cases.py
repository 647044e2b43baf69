"""Small hand-built map and request tables with their worked-out answers."""

from kmpost import schemas

# Web Mercator location used for every facility (longitude 8.4020518, latitude 48.9936164).
HERE = (935312.13, 6273778.30)

# (osm_id, name, railway, tags, route_count)
FACILITIES = [
    (1, "Nordheim Hauptbahnhof", "station", {"railway:ref": "NH", "uic_ref": "8000001"}, 88),
    (2, "Nordheim-Süd", "halt", {}, 10),
    (3, "Marktstraße", "tram_stop", {"official_name": "Nordheim Marktstraße"}, 30),
    (4, "Talheim (Oberland)", "station", {"short_name": "Talheim (Oberl)", "uic_name": "Decoy"}, None),
    (5, "Nordheim West", None, {"disused:railway": "halt"}, None),
    (6, "Nordheim Ost", None, {"construction:railway": "station"}, 5),
    (7, "Nordheim Signal", "signal", {}, 9),
    (8, "X1", "yard", {"railway:ref": "X1", "uic_ref": "X1"}, 0),
]


def facility_tables(spark):
    way = {"x": HERE[0], "y": HERE[1]}
    stations = spark.createDataFrame([(i, n, r, t, c, way) for i, n, r, t, c in FACILITIES], schemas.STATIONS)
    points = spark.createDataFrame([(i, n, r, None, t, way) for i, n, r, t, c in FACILITIES], schemas.POINTS)
    return points, stations


def facility_requests(spark, rows):
    """rows: (request_id, q, name, ref, uic_ref, limit)"""
    full = [(rid, None, q, name, ref, uic, lim) for rid, q, name, ref, uic, lim in rows]
    return spark.createDataFrame(full, schemas.FACILITY_REQUESTS)


LINES = [
    (101, [(0, 0), (1000, 0)], {"operator": "A"}),
    (102, [(1000, 0), (2000, 0)], {"operator": "A"}),
    (103, [(0, 10), (2000, 10)], {"operator": "A"}),
    (104, [(0, 5000), (1000, 6000)], {"operator": "B"}),
    (105, [(0, 100), (2000, 100)], {"operator": "A", "service": "siding"}),
]

# (osm_id, location, coarse, exact)
MARKERS = [
    (11, (0, 0), "9.0", None),
    (12, (1000, 0), "10.0", None),
    (13, (1000, 10), "10.0", None),
    (14, (2000, 0), "11.0", "11.25"),
    (15, (500, 5500), "9.5", None),
    (16, (500, 5600), "9.6", None),
    (17, (500, 100), "9.5", None),
    (18, (1500, 0), "12", None),
    (19, (200, 0), "-0.5;40.0", "mi:3.2"),
]


def milestone_tables(spark):
    lines = spark.createDataFrame(
        [(i, None, "rail", "100", t, [{"x": float(x), "y": float(y)} for x, y in way]) for i, way, t in LINES],
        schemas.RAIL_LINES)
    rows = []
    for i, (x, y), coarse, exact in MARKERS:
        tags = {"railway:position": coarse}
        if exact is not None:
            tags["railway:position:exact"] = exact
        rows.append((i, None, "milestone", None, tags, {"x": float(x), "y": float(y)}))
    return spark.createDataFrame(rows, schemas.POINTS), lines


def milestone_requests(spark, rows):
    """rows: (request_id, ref, position, limit)"""
    return spark.createDataFrame([(rid, None, ref, pos, lim) for rid, ref, pos, lim in rows],
                                 schemas.MILESTONE_REQUESTS)

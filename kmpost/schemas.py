"""Declared schemas of the input tables and the fixed vocabularies of the map data."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
TAGS = T.MapType(T.StringType(), T.StringType())

POINTS = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("railway", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("way", POINT),
])

RAIL_LINES = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("railway", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("way", T.ArrayType(POINT)),
])

STATIONS = T.StructType([
    T.StructField("osm_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("railway", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("route_count", T.IntegerType()),
    T.StructField("way", POINT),
])

POINT_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("osm_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("railway", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("tags", TAGS),
    T.StructField("way", POINT),
])

STATIONS_EDITS = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("osm_id", T.LongType()),
    T.StructField("route_count", T.IntegerType()),
    T.StructField("counted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

FACILITY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("q", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ref", T.StringType()),
    T.StructField("uic_ref", T.StringType()),
    T.StructField("limit", T.StringType()),
])

MILESTONE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("ref", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("limit", T.StringType()),
])

INPUT_SCHEMAS = {
    "points": POINTS,
    "rail_lines": RAIL_LINES,
    "stations": STATIONS,
    "point_edits": POINT_EDITS,
    "stations_edits": STATIONS_EDITS,
    "facility_requests": FACILITY_REQUESTS,
    "milestone_requests": MILESTONE_REQUESTS,
}

# Column lists of the answers, in output order.
FACILITY_RESULT_COLUMNS = ["request_id", "result_pos", "osm_id", "name", "railway", "ref", "tags",
                           "latitude", "longitude", "rank"]
MILESTONE_RESULT_COLUMNS = ["request_id", "result_pos", "osm_id", "railway", "position", "longitude",
                            "latitude", "ref", "operator"]

# Values of `railway` (or of a lifecycle `<prefix>:railway` tag) that make a node a facility.
FACILITY_KINDS = ["station", "halt", "tram_stop", "service_station", "yard", "junction",
                  "spur_junction", "crossover", "site"]
# Lifecycle prefixes whose `<prefix>:railway` value can make a node a facility.
FACILITY_LIFECYCLE_PREFIXES = ["disused", "abandoned", "proposed", "razed"]
# Lifecycle prefixes whose `<prefix>:railway` key marks a node that may carry a mileage.
MILESTONE_LIFECYCLE_PREFIXES = ["disused", "abandoned", "construction", "proposed", "razed"]
# Tag keys that hold a searchable name, alone or followed by ':' and a suffix.
NAME_KEYS = ["name", "alt_name", "short_name", "long_name", "official_name", "old_name"]
# `station` tag values of urban stations, weighted like tram stops when ranking.
URBAN_STATION_KINDS = ["light_rail", "monorail", "subway"]
# `railway` values of track pieces that can carry a line mileage.
TRACK_KINDS = ["rail", "narrow_gauge", "subway", "light_rail", "tram", "construction", "proposed",
               "disused", "abandoned", "razed"]
# `usage` values that keep a service track (one with a `service` tag) usable.
SERVICE_TRACK_USAGES = ["industrial", "military", "test"]
# Mileage tags: coarse (precision 1) and exact (precision 3).
POSITION_TAG = "railway:position"
EXACT_POSITION_TAG = "railway:position:exact"

# Request defaults and bounds.
FACILITY_DEFAULT_LIMIT = 20
MILESTONE_DEFAULT_LIMIT = 2
MAX_LIMIT = 200
# Half width of the mileage band searched around a requested kilometre.
MILEAGE_BAND_KM = 10
# Earth radius of the Web Mercator projection, in metres.
EARTH_RADIUS_M = 6378137.0

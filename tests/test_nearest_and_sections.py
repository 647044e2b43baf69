"""Nearest markers and sections of lines against plain comparisons."""

import math
from collections import defaultdict

import pytest

from kmpost.operators import nearest
from kmpost.plans import facility, milestone
from tests.conftest import data_dir


def far(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_facilities_get_their_nearest_marker(spark, scale):
    folder = data_dir(scale)
    located = milestone.MilestoneTables.from_folder(spark, folder).located.collect()
    places = {r["osm_id"]: (r["x"], r["y"]) for r in located}
    lines = defaultdict(set)
    for r in located:
        lines[r["osm_id"]].add((r["route_ref"], r["operator"], r["position"]))
    expected = {}
    for r in facility.filter_facilities(spark, folder).collect():
        if None not in (r["way"]["x"], r["way"]["y"]):
            apart, marker = min((far(r["way"], place), i) for i, place in places.items())
            for line in lines[marker]:
                expected[r["osm_id"], line[0], line[1]] = (r["name"], marker, line[2], apart)
    rows = milestone.locate_facilities_on_lines(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {(r["osm_id"], r["route_ref"], r["operator"]): (r["name"], r["marker_id"], r["position"], r["distance"])
            for r in rows} == expected


def test_nearest_targets_anywhere(spark):
    places = [(0.0, 0.0), (5e4, -3e5), (1e9, 1e9), (-2e30, 7.0), (100.0, 100.0), (100.0, 100.0), (None, 1.0), (float("nan"), 1.0),
              (1023.9, 0.0), (2048.0, 2048.0)]
    targets = [(7, 100.0, 100.0), (3, 100.0, 100.0), (5, -1000.0, 0.0), (4, 1000.0, 0.0), (9, 3e5, 3e5), (8, -1e8, 1e3), (1, None, 0.0)]
    found = nearest.nearest_targets(spark, spark.createDataFrame(places, "px double, py double"),
                                    spark.createDataFrame(targets, "id long, x double, y double")).collect()
    expected = {p: min((far(p, (x, y)), i) for i, x, y in targets if x is not None)
                for p in places if None not in p and p[0] == p[0]}
    assert {(r["px"], r["py"]): (r["distance"], r["id"]) for r in found} == expected and len(found) == len(expected)
    none = spark.createDataFrame([], "id long, x double, y double")
    assert nearest.nearest_targets(spark, spark.createDataFrame(places, "px double, py double"), none).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sections_are_connected_pieces(spark, scale):
    folder = data_dir(scale)
    tracks, located = milestone.filter_tracks(spark, folder).collect(), milestone.join_points_on_tracks(spark, folder).collect()
    holders, length, label = defaultdict(set), defaultdict(float), {}
    for r in tracks:
        piece = (r["ref"], r["osm_id"])
        label[piece] = piece
        length[piece] += sum(far(a, b) for a, b in zip(r["way"], r["way"][1:]) if None not in (*a, *b))
        for v in r["way"]:
            if None not in v:
                holders[r["ref"], v["x"], v["y"]].add(piece)

    def root(piece):
        while label[piece] != piece:
            piece = label[piece]
        return piece

    for pieces in holders.values():
        first, *others = pieces
        for other in others:
            a, b = sorted((root(first), root(other)))
            label[b] = a
    markers, sections = defaultdict(dict), defaultdict(list)
    for r in located:
        markers[root((r["route_ref"], r["track_id"]))][r["osm_id"]] = r["position"]
    for piece in label:
        sections[root(piece)].append(piece)
    rows = {(r["route_ref"], r["section_id"]): r for r in milestone.split_lines_into_sections(spark, folder).collect()}
    assert rows.keys() == sections.keys()
    for key, pieces in sections.items():
        found, r = markers.get(key, {}), rows[key]
        assert r["length"] == pytest.approx(sum(length[p] for p in pieces), rel=1e-9)
        assert (r["pieces"], r["markers"], r["min_position"], r["max_position"]) == (
            len(pieces), len(found), min(found.values(), default=None), max(found.values(), default=None))

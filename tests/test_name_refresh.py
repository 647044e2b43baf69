"""Refreshed name tables against stations edited row by row."""

from collections import defaultdict

import pytest

from kmpost import schemas
from kmpost.operators.facilities import build_facility_names
from kmpost.plans import names
from kmpost.sources import read_point_edits, read_points, read_stations, read_stations_edits
from tests.conftest import data_dir
from tests.frames import norm, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_matches_edits_one_by_one(spark, tmp_path, scale):
    folder = data_dir(scale)
    stations = {r["osm_id"]: r.asDict() for r in read_stations(spark, folder).collect()}
    points = {r["osm_id"]: r.asDict() for r in read_points(spark, folder).collect()}
    for edit in sorted(read_point_edits(spark, folder).collect(), key=lambda e: (e["version"], e["edit_id"])):
        osm_id = edit["osm_id"]
        if edit["action"] == "delete":
            points.pop(osm_id, None)
        else:
            points[osm_id] = edit.asDict()
    edited = {r["osm_id"] for r in read_point_edits(spark, folder).collect()}
    new = {i: row for i, row in stations.items() if i not in edited}
    new |= {i: {**points[i], "route_count": stations.get(i, {}).get("route_count")} for i in edited if i in points}
    for count in sorted(read_stations_edits(spark, folder).collect(), key=lambda c: (c["counted_at"], c["change_id"])):
        row = new.get(count["osm_id"]) or points.get(count["osm_id"])
        if row:
            new[count["osm_id"]] = {**row, "route_count": count["route_count"]}
    columns = schemas.STATIONS.fieldNames()
    plain = build_facility_names(spark.createDataFrame([tuple(r[c] for c in columns) for r in new.values()], schemas.STATIONS))
    rows = names.refresh_name_search(spark, folder, f"{tmp_path}/new").collect()
    assert spark_rows(spark.read.parquet(f"{tmp_path}/new/facility_names").select(plain.columns)) == spark_rows(plain)

    def by_facility(table):
        found = defaultdict(set)
        for r in table.collect():
            found[r["osm_id"]].add((norm(r), 2 * (r["route_count"] or 0)))
        return found

    before, after = by_facility(build_facility_names(read_stations(spark, folder))), by_facility(plain)
    rank = lambda side, i: max(r for _, r in side[i]) if i in side else None
    expected = {(i, "insert" if i not in before else "delete" if i not in after else "update", rank(before, i), rank(after, i))
                for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0
    again = names.refresh_name_search(spark, folder, f"{tmp_path}/again", prepared=f"{tmp_path}/new")
    assert again.count() == 0

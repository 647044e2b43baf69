"""Nearest neighbours without a distance limit, by rings of cells that widen only where nothing was found.

Each round looks for neighbours of the places still unanswered in cells four times as large. Before any
target is compared, the cells of a finer grid are: one target of each occupied cell bounds the distance
from above, and only cells that can hold a nearer one are searched. A place far from everything therefore
meets a few cells of targets, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kmpost.functions.geo import segment_length
from kmpost.session import checkpoint_root

FIRST_REACH = 1024.0
WIDER = 4.0
FINE = 4
#: After this many rounds (a reach beyond the size of the earth) the reach covers all coordinates at once.
ROUNDS = 9
LAST_CELL = 1e15
#: Bounds give way by this part, so that rounding never leaves out a cell.
SLACK = 1e-9


def _finite(x: Column, y: Column) -> Column:
    return F.coalesce((F.abs(x) < F.lit(float("inf"))) & (F.abs(y) < F.lit(float("inf"))), F.lit(False))


def _cell(at: Column, size: float) -> Column:
    """Cell number of a coordinate; everything far out shares an end cell."""
    return F.floor(F.least(F.greatest(at / size, F.lit(-LAST_CELL)), F.lit(LAST_CELL)))


def _outside(at: Column, cell: Column, size: float) -> Column:
    """Distance along one axis from a coordinate to a cell; end cells have no far side."""
    return F.when(F.abs(cell) >= LAST_CELL, F.lit(0.0)).otherwise(
        F.greatest(cell * size - at, at - (cell + 1) * size, F.lit(0.0)))


def _round(places: DataFrame, targets: DataFrame, reach: float) -> DataFrame:
    """(px, py, distance, id, x, y) of the nearest target of each place that has one within ``reach``."""
    size = reach / FINE
    fine = [_cell(F.col(c), size) for c in ("x", "y")]
    cells = (targets.groupBy(fine[0].alias("fx"), fine[1].alias("fy")).agg(F.min(F.struct("id", "x", "y")).alias("one"))
             .withColumns({"cx": F.floor(F.col("fx") / FINE), "cy": F.floor(F.col("fy") / FINE)}))

    def home(at: Column) -> Column:
        return F.floor(_cell(at, size) / FINE)

    near = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = (places.withColumn("cx", F.explode(F.transform(near, lambda i: home(F.col("px")) + i)))
              .withColumn("cy", F.explode(F.transform(near, lambda i: home(F.col("py")) + i))))
    to_one = segment_length(F.col("px"), F.col("py"), F.col("one.x"), F.col("one.y"))
    outside = [_outside(F.col("px"), F.col("fx"), size), _outside(F.col("py"), F.col("fy"), size)]
    met = probes.join(cells, ["cx", "cy"]).select(
        "px", "py", "fx", "fy", to_one.alias("bound"), F.sqrt(outside[0] * outside[0] + outside[1] * outside[1]).alias("least"))
    # At most 144 cells surround a place, so a row holds them.
    held = met.groupBy("px", "py").agg(F.min("bound").alias("bound"), F.collect_list(F.struct("fx", "fy", "least")).alias("cells"))
    within = held.filter(F.col("bound") <= reach)
    chosen = within.select("px", "py", F.inline(F.filter(
        "cells", lambda c: c["least"] <= F.col("bound") * (1 + SLACK) + size * SLACK)))
    pairs = chosen.join(targets.withColumns({"fx": fine[0], "fy": fine[1]}), ["fx", "fy"])
    distance = segment_length(F.col("px"), F.col("py"), F.col("x"), F.col("y"))
    best = pairs.groupBy("px", "py").agg(F.min(F.struct(distance.alias("distance"), "id")).alias("best"))
    return best.select("px", "py", "best.*")


def nearest_targets(spark: SparkSession, places: DataFrame, targets: DataFrame) -> DataFrame:
    """(px, py, distance, id): for each place (px, py) the target (id, x, y) at the smallest Euclidean distance.

    Equal distances go to the smallest id. Places and targets with a missing or infinite coordinate take no
    part. Every other place is answered as long as any target exists. Repeated places give one row.
    """
    checkpoint_root(spark)
    # Targets at one location differ only by id, so the smallest stands for all.
    targets = (targets.filter(_finite(F.col("x"), F.col("y"))).groupBy("x", "y").agg(F.min("id").alias("id")).checkpoint())
    left = places.filter(_finite(F.col("px"), F.col("py"))).select("px", "py").distinct().checkpoint()
    extent = targets.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0]
    found = []
    reach, number = FIRST_REACH, 0
    while extent is not None and not left.isEmpty():
        if number == ROUNDS:
            farthest = left.agg(F.max(F.greatest(F.abs("px"), F.abs("py")))).first()[0]
            reach = max(reach, 4 * extent, 4 * farthest)
        answered = _round(left, targets, reach).checkpoint()
        found.append(answered)
        left = left.join(answered.select("px", "py"), ["px", "py"], "left_anti").checkpoint()
        reach, number = reach * WIDER, number + 1
    result = spark.createDataFrame([], "px double, py double, distance double, id bigint")
    for answered in found:
        result = result.unionByName(answered)
    return result


def facilities_on_lines(spark: SparkSession, facilities: DataFrame, located: DataFrame) -> DataFrame:
    """Line and kilometre of each facility, taken from its nearest located marker.

    Returns (osm_id, name, route_ref, operator, marker_id, position, distance): one row for each line and operator
    whose tracks the marker lies on. ``located`` holds the markers on tracks.
    """
    at = facilities.select("osm_id", "name", F.col("way.x").alias("px"), F.col("way.y").alias("py"))
    nearest = nearest_targets(spark, at, located.select(F.col("osm_id").alias("id"), "x", "y"))
    lines = located.select(F.col("osm_id").alias("id"), "route_ref", "operator", "position").distinct()
    return at.join(nearest, ["px", "py"]).join(lines, "id").select(
        "osm_id", "name", "route_ref", "operator", F.col("id").alias("marker_id"), "position", "distance")

"""Spatial joins of points with track shapes, as equi-joins on grid cells.

A range-only join (point inside a box) would be planned as a nested loop. Instead, both sides
are placed in the cells of a grid, join on (level, cell x, cell y), and the exact test runs only
on pairs that share a cell. Cells follow a segment along its line, so all tracks of a real map lie
on the finest level; coarser ones serve shapes far longer than any track. Whole bounding boxes fill
an area, and each goes on the level whose cells are about an eighth of its size. Cell numbers
are clamped for coordinates far off any map; the exact test still decides there.

Markers are located on runs of neighbouring segments, which take far less room in a shuffle than a row for
each segment with the track's names. A cell gets only the part of a run that touches it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmpost.functions.geo import cross_product, level_for_extent

CELL_M = 512.0
LAST_CELL = 1e15
#: Cells must be larger than this part of a coordinate, so that rounding never crosses a whole cell.
PRECISION = 1e-13


class Grid(NamedTuple):
    """Levels of cells, each ``ratio`` times larger; a shape may span ``span`` cells of its level."""

    ratio: int
    levels: int
    span: int
    cell: float = CELL_M


SEGMENT_GRID = Grid(ratio=1024, levels=6, span=1024)
BOX_GRID = Grid(ratio=8, levels=18, span=8)
#: Segments as long as the whole map still lie on the finest level.
RUN_GRID = Grid(ratio=1024, levels=6, span=65536, cell=2048.0)
RUN_SEGMENTS = 8


def _finite(*cols: Column) -> Column:
    test = F.lit(True)
    for c in cols:
        test = test & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return test


def _cell_size(level: Column, grid: Grid) -> Column:
    return F.lit(grid.cell) * F.pow(F.lit(float(grid.ratio)), level.cast("double"))


def _cell(value: Column, level: Column, grid: Grid) -> Column:
    """Cell number on a level; on the last level everything far out shares an end cell."""
    last = F.when(level == grid.levels - 1, F.lit(1.0)).otherwise(F.lit(LAST_CELL))
    return F.floor(F.least(F.greatest(value / _cell_size(level, grid), -last), last))


def _with_level(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Keep finite shapes (min_x, max_x, min_y, max_y) and add their ``extent`` and ``level``."""
    sides = [F.col(c) for c in ("min_x", "max_x", "min_y", "max_y")]
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    needed = F.greatest(extent / grid.span, *[F.abs(c) * PRECISION for c in sides])
    return shapes.filter(_finite(*sides)).withColumn("extent", extent).withColumn(
        "level", level_for_extent(needed, grid.cell, grid.ratio, grid.levels))


def _in_cells(shapes: DataFrame, grid: Grid, x: tuple[Column, Column], y: tuple[Column, Column]) -> DataFrame:
    """One row for each cell that the ranges ``x`` and ``y`` touch, with a small margin."""
    margin = _cell_size(F.col("level"), grid) / 1024
    ranges = {c: F.sequence(_cell(low - margin, F.col("level"), grid), _cell(high + margin, F.col("level"), grid))
              for c, (low, high) in (("cx", x), ("cy", y))}
    return shapes.withColumn("cx", F.explode(ranges["cx"])).withColumn("cy", F.explode(ranges["cy"]))


def boxes_on_grid(boxes: DataFrame) -> DataFrame:
    """Cover each box (min_x, max_x, min_y, max_y) with cells; adds ``level``, ``cx``, ``cy``."""
    return _in_cells(_with_level(boxes, BOX_GRID), BOX_GRID, (F.col("min_x"), F.col("max_x")),
                     (F.col("min_y"), F.col("max_y")))


def segments_on_grid(segments: DataFrame, grid: Grid = SEGMENT_GRID) -> DataFrame:
    """Cover each segment (ax, ay, bx, by and its box) with the cells along its line.

    A segment is cut into pieces no longer than a cell. A cell that two pieces touch appears twice. Other shapes
    may be given too if their box is no larger than a cell.
    """
    leveled = _with_level(segments, grid)
    count = F.ceil(F.col("extent") / _cell_size(F.col("level"), grid))
    count = F.least(F.greatest(count, F.lit(1)), F.lit(grid.span)).cast("int")
    pieces = leveled.withColumn("pieces", count).withColumn("piece", F.explode(F.sequence(F.lit(0), count - 1)))

    def side(axis: str) -> tuple[Column, Column]:
        ends = [F.col(f"a{axis}") * (1 - at) + F.col(f"b{axis}") * at for at in (F.col("piece") / F.col("pieces"),
                                                                                 (F.col("piece") + 1) / F.col("pieces"))]
        whole = F.col("pieces") == 1
        return (F.when(whole, F.col(f"min_{axis}")).otherwise(F.least(*ends)),
                F.when(whole, F.col(f"max_{axis}")).otherwise(F.greatest(*ends)))

    return _in_cells(pieces, grid, side("x"), side("y"))


def points_on_grid(points: DataFrame, grid: Grid, top: Column | None = None) -> DataFrame:
    """Place each point (x, y) in its cell on every level, or on those up to ``top``."""
    top = F.lit(grid.levels - 1) if top is None else top
    placed = points.filter(_finite(F.col("x"), F.col("y"))).withColumn("top", top).withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.col("top")))).drop("top")
    return (placed.withColumn("cx", _cell(F.col("x"), F.col("level"), grid))
            .withColumn("cy", _cell(F.col("y"), F.col("level"), grid)))


def track_boxes(tracks: DataFrame) -> DataFrame:
    """(track_id, min_x, max_x, min_y, max_y) of each track row."""
    xs = F.transform("way", lambda p: p["x"])
    ys = F.transform("way", lambda p: p["y"])
    return tracks.select(F.col("osm_id").alias("track_id"),
                         F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                         F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


def join_bounding_boxes(milestones: DataFrame, tracks: DataFrame) -> DataFrame:
    """(osm_id, track_id) for each milestone inside the bounding box of some row of the track, edges included."""
    cells = boxes_on_grid(track_boxes(tracks))
    pts = points_on_grid(milestones.select("osm_id", F.col("way.x").alias("x"), F.col("way.y").alias("y")), BOX_GRID)
    pairs = pts.join(cells, ["level", "cx", "cy"]).filter(
        F.col("x").between(F.col("min_x"), F.col("max_x")) & F.col("y").between(F.col("min_y"), F.col("max_y")))
    return pairs.select("osm_id", "track_id").dropDuplicates()


def track_segments(tracks: DataFrame) -> DataFrame:
    """One row per segment of each track row, with its end points and bounding box."""
    n_segments = F.greatest(F.size("way") - 1, F.lit(0))
    segs = F.transform(F.slice("way", 1, n_segments),
                       lambda a, i: F.struct(a["x"].alias("ax"), a["y"].alias("ay"),
                                             F.element_at("way", i + 2)["x"].alias("bx"),
                                             F.element_at("way", i + 2)["y"].alias("by")))
    exploded = tracks.select(F.col("osm_id").alias("track_id"), F.col("ref").alias("route_ref"),
                             F.try_element_at("tags", F.lit("operator")).alias("operator"),
                             F.inline(segs))
    return exploded.select("*", F.least("ax", "bx").alias("min_x"), F.greatest("ax", "bx").alias("max_x"),
                           F.least("ay", "by").alias("min_y"), F.greatest("ay", "by").alias("max_y"))


def points_on_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Each point (x, y) with every segment (ax, ay, bx, by and its box) that it lies on exactly.

    A segment that runs along the edge of two cells may give a pair twice.
    """
    on_segment = (F.col("x").between(F.col("min_x"), F.col("max_x"))
                  & F.col("y").between(F.col("min_y"), F.col("max_y"))
                  & (cross_product(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), F.col("x"), F.col("y")) == 0))
    return points_on_grid(points, SEGMENT_GRID).join(segments_on_grid(segments), ["level", "cx", "cy"]).filter(on_segment)


def way_runs(ways: DataFrame) -> DataFrame:
    """Runs of neighbouring segments of each ``way``, with its other columns, the number ``from`` of their first vertex, the
    coordinates ``xs`` and ``ys`` of their vertices, their first and last vertex and bounding box. Where a run is larger than
    a cell, each segment is one."""
    def box(run: str) -> list[Column]:
        return [of(f"{run}.{axis}").alias(f"{name}_{axis}") for axis in ("x", "y") for name, of in (("min", F.array_min), ("max", F.array_max))]

    starts = F.sequence(F.lit(1), F.size("way") - 1, F.lit(RUN_SEGMENTS))
    names = [c for c in ways.columns if c != "way"]
    runs = ways.filter(F.size("way") > 1).select(*names, F.inline(F.transform(
        starts, lambda i: F.struct(i.alias("from"), F.slice("way", i, RUN_SEGMENTS + 1).alias("run"))))).select(*names, "from", "run", *box("run"))
    sides = [F.col(c) for c in ("min_x", "max_x", "min_y", "max_y")]
    fits = _finite(*sides) & (F.greatest(sides[1] - sides[0], sides[3] - sides[2]) <= RUN_GRID.cell)
    whole = F.array(F.struct("from", "run"))
    segments = F.transform(F.sequence(F.lit(1), F.size("run") - 1), lambda i: F.struct(
        (F.col("from") + i - 1).alias("from"), F.slice("run", i, 2).alias("run")))
    cut = runs.select(*names, F.inline(F.when(fits, whole).otherwise(segments)))
    ends = [F.element_at(f"run.{axis}", at).alias(f"{end}{axis}") for end, at in (("a", 1), ("b", -1)) for axis in ("x", "y")]
    return cut.select(*names, "from", F.col("run.x").alias("xs"), F.col("run.y").alias("ys"), *ends, *box("run"))


def track_ways(tracks: DataFrame) -> DataFrame:
    """The way of each track row, with its number, line and operator."""
    return tracks.select(F.col("osm_id").alias("track_id"), F.col("ref").alias("route_ref"),
                         F.try_element_at("tags", F.lit("operator")).alias("operator"), "way")


def track_runs(tracks: DataFrame) -> DataFrame:
    """The runs of each track row, with its number, line and operator."""
    return way_runs(track_ways(tracks))


def lies_on_segment(i: Column) -> Column:
    """Whether the point (x, y) lies exactly on segment ``i`` of the run (xs, ys), counted from 1."""
    x, y = F.col("x"), F.col("y")
    ax, bx, ay, by = (F.element_at(c, at) for c in ("xs", "ys") for at in (i, i + 1))
    return (x.between(F.least(ax, bx), F.greatest(ax, bx)) & y.between(F.least(ay, by), F.greatest(ay, by))
            & (cross_product(ax, ay, bx, by, x, y) == 0))


def top_level(ways: DataFrame, grid: Grid) -> Column:
    """The coarsest level that any part of a ``way`` may need, as a subquery; the coarsest of all if a coordinate is not finite."""
    ends = [F.abs(of(f"way.{axis}")) for axis in ("x", "y") for of in (F.array_min, F.array_max)]
    reach = ways.select(F.max(F.greatest(*ends)).alias("reach"))
    needed = F.greatest(F.col("reach") / grid.span * 2, F.col("reach") * PRECISION)
    level = F.when(_finite(needed), level_for_extent(needed, grid.cell, grid.ratio, grid.levels)).otherwise(grid.levels - 1)
    return reach.select(level.alias("level")).scalar()


def _parts_in_cells(placed: DataFrame) -> DataFrame:
    """Leaves of each run in a cell the part from the first to the last segment whose box touches the cell, with its box."""
    size = F.lit(RUN_GRID.cell)
    edges = {f"{end}_{axis}": (F.col(f"c{axis}") + more) * size + size / 1024 * sign
             for axis in ("x", "y") for end, more, sign in (("low", 0, -1), ("high", 1, 1))}

    def within(axis: str, low: Column, high: Column) -> Column:
        return (low <= F.col(f"high_{axis}")) & (high >= F.col(f"low_{axis}"))

    def touches(i: Column) -> Column:
        (ax, bx), (ay, by) = ([F.element_at(c, at) for at in (i, i + 1)] for c in ("xs", "ys"))
        return within("x", F.least(ax, bx), F.greatest(ax, bx)) & within("y", F.least(ay, by), F.greatest(ay, by))

    inside = reduce(lambda a, b: a & b, [(F.col(f"min_{axis}") >= F.col(f"low_{axis}")) & (F.col(f"max_{axis}") <= F.col(f"high_{axis}"))
                                         for axis in ("x", "y")])
    last = F.size("xs") - 1
    # Cells of coarser levels hold single segments far off any map.
    whole = (F.col("level") > 0) | (last == 1) | inside
    parts = placed.withColumns(edges).withColumn(
        "part", F.when(whole, F.array(F.lit(1), last)).otherwise(F.filter(F.sequence(F.lit(1), last), touches))).filter(F.size("part") > 0)
    first, count = F.try_element_at("part", F.lit(1)), F.try_element_at("part", F.lit(-1)) - F.try_element_at("part", F.lit(1)) + 2
    return parts.withColumns({"from": F.col("from") + first - 1, "xs": F.slice("xs", first, count), "ys": F.slice("ys", first, count)}).withColumns(
        {f"{end}_{axis}": of(f"{axis}s") for axis in ("x", "y") for end, of in (("min", F.array_min), ("max", F.array_max))}).drop(*edges, "part")


def points_on_ways(points: DataFrame, ways: DataFrame) -> DataFrame:
    """Each point (x, y) with every part of a ``way`` that it lies on exactly, as in ``way_runs``; some pairs may come twice."""
    placed = _parts_in_cells(segments_on_grid(way_runs(ways), RUN_GRID)).drop("ax", "ay", "bx", "by", "extent", "pieces", "piece")
    in_box = F.col("x").between(F.col("min_x"), F.col("max_x")) & F.col("y").between(F.col("min_y"), F.col("max_y"))
    return points_on_grid(points, RUN_GRID, top_level(ways, RUN_GRID)).join(placed, ["level", "cx", "cy"]).filter(
        in_box & F.exists(F.sequence(F.lit(1), F.size("xs") - 1), lies_on_segment))


def locate_on_tracks(milestones: DataFrame, tracks: DataFrame) -> DataFrame:
    """Milestones lying exactly on track segments, end points included, with no tolerance.

    One row per milestone and track id: (osm_id, track_id, route_ref, operator, position,
    railway, x, y). Rows of one track that disagree on line or operator keep the smallest.
    """
    points = milestones.select("osm_id", "position", "railway", F.col("way.x").alias("x"), F.col("way.y").alias("y"))
    hits = points_on_ways(points, track_ways(tracks))
    return (hits.groupBy("osm_id", "track_id")
            .agg(F.min(F.struct("route_ref", "operator")).alias("_t"),
                 F.first("position").alias("position"), F.first("railway").alias("railway"),
                 F.first("x").alias("x"), F.first("y").alias("y"))
            .select("osm_id", "track_id", F.col("_t.route_ref").alias("route_ref"),
                    F.col("_t.operator").alias("operator"), "position", "railway", "x", "y"))


def join_points_on_tracks(milestones: DataFrame, tracks: DataFrame) -> DataFrame:
    """(osm_id, track_id, route_ref, operator, position) of milestones lying on tracks."""
    return locate_on_tracks(milestones, tracks).select("osm_id", "track_id", "route_ref", "operator", "position")

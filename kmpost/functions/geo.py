"""Planar geometry and the Web Mercator inverse projection as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kmpost.schemas import EARTH_RADIUS_M


def longitude(x: Column) -> Column:
    """Longitude in degrees of a Web Mercator x in metres."""
    return F.degrees(x / F.lit(EARTH_RADIUS_M))


def latitude(y: Column) -> Column:
    """Latitude in degrees of a Web Mercator y in metres."""
    return F.degrees(F.atan(F.sinh(y / F.lit(EARTH_RADIUS_M))))


def cross_product(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """z component of (b - a) x (p - a); exactly 0 when p lies on the line through a and b."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def segment_length(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))


def path_length(way: Column) -> Column:
    """Sum of the Euclidean lengths between consecutive vertices; segments with a missing coordinate add nothing."""
    ends = F.arrays_zip(F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(0))).alias("a"),
                        F.slice(way, 2, F.greatest(F.size(way) - 1, F.lit(0))).alias("b"))
    return F.aggregate(ends, F.lit(0.0), lambda total, s: total + F.coalesce(
        segment_length(s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]), F.lit(0.0)))


def level_for_extent(extent: Column, base: float, ratio: int, levels: int) -> Column:
    """Smallest grid level whose cell size is at least ``extent``, capped at the top level."""
    raw = F.ceil(F.log(F.greatest(extent, F.lit(base)) / F.lit(base)) / F.lit(math.log(ratio)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(levels - 1)).cast("int")

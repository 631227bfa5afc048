"""Constructed geometries: circles, links and lettering, built as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoloom.functions import geometry as G


def point_buffer(cx: Column, cy: Column, radius: float, quad_segs: int = 16) -> Column:
    """Polygon approximating the disc of ``radius`` round (cx, cy): 4 * quad_segs segments, vertices on
    the circle, counter-clockwise, closed exactly."""
    n = 4 * quad_segs
    step = 2 * math.pi / n
    ring = F.transform(F.sequence(F.lit(0), F.lit(n)), lambda k: G.pt(
        cx + F.lit(radius) * F.cos((k % n) * F.lit(step)), cy + F.lit(radius) * F.sin((k % n) * F.lit(step))))
    return G.make_geom("POLYGON", F.array(F.array(ring)))

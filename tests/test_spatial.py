"""Spatial jobs against brute force (independent WKT reading, numpy over all pairs) and laws."""

import math
import os
import re

import numpy as np
import pytest

from geoloom.plans import basins, overlay, rivers
from helpers import duck


def polygons_of(wkt):
    """MULTIPOLYGON text to a list of polygons (lists of (n, 2) rings), read independently."""
    out = []
    for poly in re.findall(r"\(\((.*?)\)\)", wkt.replace("((( ", "((").replace("(((", "((")):
        rings = []
        for ring in poly.split("),("):
            pts = [tuple(map(float, p.split())) for p in ring.strip("()").split(",")]
            rings.append(np.array(pts))
        out.append(rings)
    return out


def lines_of(wkt):
    body = wkt[wkt.index("(") + 1:wkt.rindex(")")]
    return [np.array([tuple(map(float, p.split())) for p in part.strip("() ").split(",")])
            for part in re.split(r"\)\s*,\s*\(", body)]


def on_boundary(x, y, ring):
    a, b = ring[:-1], ring[1:]
    cross = (b[:, 0] - a[:, 0]) * (y - a[:, 1]) - (b[:, 1] - a[:, 1]) * (x - a[:, 0])
    within = (x >= np.minimum(a[:, 0], b[:, 0])) & (x <= np.maximum(a[:, 0], b[:, 0])) & \
             (y >= np.minimum(a[:, 1], b[:, 1])) & (y <= np.maximum(a[:, 1], b[:, 1]))
    return bool(np.any((cross == 0) & within))


def inside(x, y, rings):
    c = 0
    for r in rings:
        if on_boundary(x, y, r):
            return True
        a, b = r[:-1], r[1:]
        cond = (a[:, 1] > y) != (b[:, 1] > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / (b[:, 1] - a[:, 1]) + a[:, 0]
        c += int(np.count_nonzero(cond & (x < xi)))
    return c % 2 == 1


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_place_basin_tag_brute_force(spark, folder):
    got = {r.geonameid: r.hybas_id for r in basins.place_basin_tag(spark, folder).collect()}
    b = duck(folder, "SELECT hybas_id, shape_wkt FROM basins WHERE level = 4 ORDER BY hybas_id")
    polys = [(h, polygons_of(w)) for h, w in zip(b.hybas_id, b.shape_wkt)]
    p = duck(folder, "SELECT DISTINCT geonameid, lon, lat FROM gazetteer")
    for gid, x, y in list(zip(p.geonameid, p.lon, p.lat))[::7]:
        want = next((h for h, ps in polys if any(inside(x, y, rings) for rings in ps)), None)
        assert got[gid] == want, gid


def test_nearest_river_within_one_degree(spark, folder):
    got = {r.gbifid: (r.hyriv_id, r.distance) for r in rivers.occurrence_nearest_river(spark, folder).collect()}
    rv = duck(folder, "SELECT hyriv_id, shape_wkt FROM rivers ORDER BY hyriv_id")
    segs = []
    for h, w in zip(rv.hyriv_id, rv.shape_wkt):
        for ln in lines_of(w):
            for a, b in zip(ln[:-1], ln[1:]):
                segs.append((h, a[0], a[1], b[0], b[1]))
    s = np.array([t[1:] for t in segs])
    ids = np.array([t[0] for t in segs])
    sample = list(got.items())[::25]
    recs = duck(folder, "SELECT gbifid, decimallongitude x, decimallatitude y FROM occurrences").drop_duplicates("gbifid")
    pos = dict(zip(recs.gbifid, zip(recs.x, recs.y)))
    for gid, (hid, dist) in sample:
        x, y = pos[gid]
        dx, dy = s[:, 2] - s[:, 0], s[:, 3] - s[:, 1]
        l2 = dx * dx + dy * dy
        t = np.clip(np.where(l2 > 0, ((x - s[:, 0]) * dx + (y - s[:, 1]) * dy) / np.where(l2 > 0, l2, 1), 0), 0, 1)
        d = np.hypot(x - (s[:, 0] + t * dx), y - (s[:, 1] + t * dy))
        best = d.min()
        if best > 1:
            assert hid is None
        else:
            assert dist == pytest.approx(best, abs=1e-12)
            assert hid == ids[d <= best].min()


def test_level_overlay_law(spark, folder):
    area = {r.hybas_id: r.area for r in basins.basin_densify(spark, folder).collect()}
    pieces = {}
    for r in overlay.basin_level_overlay(spark, folder).collect():
        pieces[r.hybas_id_6] = pieces.get(r.hybas_id_6, 0.0) + r.area
    for h, a in pieces.items():
        assert a <= area[h] * (1 + 1e-9)


def test_split_faces_cover_zone(spark, folder):
    faces = {}
    for r in overlay.split_extent_by_roads(spark, folder).collect():
        faces[r.zone_osm_id] = faces.get(r.zone_osm_id, 0.0) + r.area
    zones = {r.osm_id: r.zone_area for r in overlay.zones_minus_buildings(spark, folder).collect()}
    for z, a in faces.items():
        assert a == pytest.approx(zones[z], rel=1e-6)

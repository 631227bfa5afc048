"""Totals along links, terrain aspects and value bands against plain loops."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from geoloom.operators.tree import path_totals
from geoloom.plans import raster, rivers


def walked(links):
    """(last, steps, n, amount) of each row by walking its path."""
    n, amount, ends = dict.fromkeys(links, 0), dict.fromkeys(links, 0.0), {}
    for start, (_, own) in links.items():
        path, at = {}, start
        while at not in path:
            path[at] = len(path)
            if links[at][0] not in links:
                break
            at = links[at][0]
        ends[start] = (at, path[at]) if links[at][0] not in links else (None, None)
        for k in path:
            n[k] += 1
            amount[k] += own
    return {k: (*ends[k], n[k], round(amount[k], 6)) for k in links}


def random_links(seed, size, loops):
    rng = random.Random(seed)
    return {k: (rng.choice([rng.randrange(size + 3), None]) if loops else (rng.randrange(k) if k and rng.random() < 0.95 else None), rng.random())
            for k in range(size)}


@pytest.mark.parametrize("links", [
    random_links(1, 300, True), random_links(2, 300, False), {k: (k + 1, 1.0) for k in range(1500)},
    {k: ((k + 1) % 7 if k < 7 else k - 1, 0.5) for k in range(60)}, {5: (5, 1.0), 6: (5, 2.0)}, {}])
def test_path_totals(spark, links):
    rows = spark.createDataFrame([(k, to, a) for k, (to, a) in links.items()], "id long, to long, amount double")
    got = {r.id: (r.last, r.steps, r.n, round(r.amount, 6)) for r in path_totals(rows).collect()}
    assert got == walked(links)


def test_drainage_law(spark, small):
    rows = rivers.river_drainage_tree(spark, small)
    outlets = rows.where("outlet_id = hyriv_id").agg(F.sum("n_up")).first()[0]
    assert outlets == rows.where("outlet_id IS NOT NULL").count()


def test_aspects_equal_a_plain_loop(spark, small):
    value = {(r.px, r.py): r.value for r in raster.pixels(spark, small)[0].collect()}
    rows = raster.terrain_aspect(spark, small).collect()
    known = 0
    for r in rows:
        a, b, c, d, e, f, g, h, i = (value.get((r.px + x, r.py + y)) for y in (-1, 0, 1) for x in (-1, 0, 1))
        if None in (a, b, c, d, e, f, g, h, i):
            assert r.value is None
            continue
        east, south = c + 2 * f + i - a - 2 * d - g, g + 2 * h + i - a - 2 * b - c
        if east == south == 0:
            assert r.value is None
        else:
            known += 1
            assert math.isclose(r.value, math.degrees(math.atan2(-east, south)) % 360, abs_tol=1e-9)
    assert known > 100 and len({(r.px, r.py) for r in rows}) == len(rows)


def test_eastward_slope_faces_west(spark, tmp_path):
    folder = os.fspath(tmp_path)
    tiles = [(i, "t", 3.0 * (i % 2), 6.0 - 3.0 * (i // 2), 1.0, -1.0, 3, 3, 4326, -9, [10 * (3 * (i % 2) + k % 3) for k in range(9)]) for i in range(4)]
    spark.createDataFrame(tiles, "rid long, filename string, upperleft_x double, upperleft_y double, scale_x double, scale_y double, "
                          "width int, height int, srid int, nodata int, pixels array<int>").write.parquet(f"{folder}/dem_tiles.parquet")
    got = {(r.px, r.py): r.value for r in raster.terrain_aspect(spark, folder).collect()}
    assert got == {(x, y): 270.0 if 0 < x < 5 and 0 < y < 5 else None for x in range(6) for y in range(6)}

"""Clustering and medians checked against brute force on the test tables."""

import numpy as np
import pandas as pd
import pytest
from geoloom.operators.median import weiszfeld
from geoloom.plans import clusters, occurrences, gazetteer
from helpers import duck


def _components(ids, xs, ys, eps, active=None):
    n = len(ids)
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for i in range(n):
        d = np.hypot(xs[i + 1:] - xs[i], ys[i + 1:] - ys[i])
        for j in np.nonzero(d <= eps)[0] + i + 1:
            if active is None or (active[i] and active[j]):
                ra, rb = find(i), find(j)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    best = {}
    for i in range(n):
        r = find(i)
        best[r] = min(best.get(r, ids[i]), ids[i])
    return {ids[i]: best[find(i)] for i in range(n)}


def test_distance_clusters_match_brute_force(spark, medium):
    recs = occurrences.valid_records(spark, medium).select("gbifid", "lon", "lat").toPandas()
    recs = recs.sort_values("gbifid").reset_index(drop=True)
    want = _components(recs.gbifid.tolist(), recs.lon.to_numpy(), recs.lat.to_numpy(), 1.0)
    got = {r.gbifid: r.cluster_id for r in clusters.occurrence_distance_clusters(spark, medium).collect()}
    assert got == want


def test_density_clusters_match_brute_force(spark, medium):
    got = {r.geonameid: (r.is_core, r.cluster_id) for r in clusters.place_density_clusters(spark, medium).collect()}
    p = gazetteer.place_layer(gazetteer.read_table(spark, medium, "gazetteer"),
                              gazetteer.read_table(spark, medium, "feature_codes")).toPandas()
    want = {}
    for _, g in p.groupby(p.fcode_name.fillna("\0null"), dropna=False):
        g = g.sort_values("geonameid").reset_index(drop=True)
        xs, ys, ids = g.x.to_numpy(), g.y.to_numpy(), g.geonameid.tolist()
        core = [bool((np.hypot(xs - xs[i], ys - ys[i]) <= 2.0).sum() >= 2) for i in range(len(ids))]
        comp = _components(ids, xs, ys, 2.0, core)
        for i, k in enumerate(ids):
            want[k] = (core[i], comp[k] if core[i] else None)
    assert got == want


def test_weiszfeld_square_centre():
    xs = np.array([0.0, 2.0, 2.0, 0.0, 1.0])
    ys = np.array([0.0, 0.0, 2.0, 2.0, 1.0])
    mx, my = weiszfeld(xs, ys)
    assert abs(mx - 1) < 1e-9 and abs(my - 1) < 1e-9


def test_medians_minimise_distance_sum(spark, medium):
    got = clusters.featurecode_geometric_medians(spark, medium).toPandas()
    pts = duck(medium, "SELECT DISTINCT geonameid, featurecode, lon, lat FROM gazetteer")
    for _, r in got.iterrows():
        g = pts[pts.featurecode == r.featurecode] if r.featurecode is not None else pts[pts.featurecode.isna()]
        assert len(g) == r.n

        def s(x, y):
            return np.hypot(g.lon - x, g.lat - y).sum()
        base = s(r.mx, r.my)
        for dx, dy in [(1e-4, 0), (-1e-4, 0), (0, 1e-4), (0, -1e-4)]:
            assert base <= s(r.mx + dx, r.my + dy) * (1 + 1e-6) + 1e-9


def _density(ids, xs, ys, eps, m):
    near = np.hypot(xs[:, None] - xs[None], ys[:, None] - ys[None]) <= eps
    core = near.sum(axis=1) >= m
    comp = _components(ids, xs, ys, eps, core)
    touched = [[comp[ids[j]] for j in np.nonzero(near[i] & core)[0]] for i in range(len(ids))]
    return {k: (bool(core[i]), comp[k] if core[i] else min(touched[i], default=None)) for i, k in enumerate(ids)}

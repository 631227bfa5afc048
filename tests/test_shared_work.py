"""Shapes are decoded once and in many tasks, and segments are compared only with those near them."""

import time

import numpy as np
import pytest

from geoloom.functions import planar as P
from geoloom.plans import overlay, rivers, streetmap


def filters(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]


def test_filters_on_features_do_not_decode_text_again(spark, small):
    assert not any("regexp_replace(trim(geom_wkt" in f for f in filters(overlay.valid_buildings(spark, small)))


def test_few_bytes_of_features_are_decoded_in_many_tasks(spark, small):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert streetmap.roads(spark, small).select("osm_id", "g").rdd.getNumPartitions() == n


def test_few_bytes_of_rivers_are_decoded_in_many_tasks(spark, small):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rivers.rivers(spark, small).select("hyriv_id", "g").rdd.getNumPartitions() == n


def test_union_of_many_lines_takes_no_time_by_pairs():
    n = 6000
    x = np.arange(n, dtype=float)
    lines = [np.array([(a, 0.0), (a + 0.5, 1.0), (a + 0.9, 0.0)]) for a in x]
    start = time.monotonic()
    pieces, networks = P.line_union(lines)
    assert time.monotonic() - start < 3
    assert (len(pieces), networks) == (2 * n, n)


def test_length_near_a_long_outline_is_measured_at_once():
    angle = np.linspace(0, 2 * np.pi, 2001)
    ring = 100 * np.column_stack([np.cos(angle), np.sin(angle)])
    ring[-1] = ring[0]
    line = np.column_stack([np.linspace(-150, 150, 101), np.zeros(101)])
    start = time.monotonic()
    assert P.line_length_within(line, [[ring]], 10.0) == pytest.approx(220.0, abs=0.01)
    assert time.monotonic() - start < 2


def test_crowded_capsules_cover_what_they_did_one_by_one():
    rng = np.random.default_rng(3)
    a = rng.random((60, 2))
    b, r = a + rng.normal(size=(60, 2)) * 0.05, rng.choice([0.03, 0.055], 60)
    box = np.array([[0.2, 0.2], [0.8, 0.2], [0.8, 0.8], [0.2, 0.8], [0.2, 0.2]])
    plain = P.region_pieces([*(P.capsule(*c) for c in zip(a, b, r)), [box]], lambda m: m[:-1].any(axis=0) & m[-1])
    split = []
    whole = P.split_segments
    with pytest.MonkeyPatch.context() as m:
        m.setattr(P, "split_segments", lambda s, tol: split.append(len(s)) or whole(s, tol))
        got = P.united_capsules(a, b, r, box)
    assert P.pieces_area(got) == pytest.approx(P.pieces_area(plain), rel=1e-9)
    assert split[0] < 60 * 64 / 3

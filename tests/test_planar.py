"""Polygon kernel: closed-form areas and validity on hand-made shapes."""

import numpy as np
import pytest

from geoloom.functions import planar as P


def sq(x0, y0, x1, y1):
    return [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=float)]


def test_overlapping_squares():
    a, b = sq(0, 0, 2, 2), sq(1, 1, 3, 3)
    assert P.region_area([a, b], lambda m: m[0] & m[1]) == pytest.approx(1)
    assert P.region_area([a, b], lambda m: m[0] | m[1]) == pytest.approx(7)
    assert P.region_area([a, b], lambda m: m[0] & ~m[1]) == pytest.approx(3)


def test_squares_sharing_an_edge():
    a, b = sq(0, 0, 1, 1), sq(1, 0, 2, 1)
    assert P.region_area([a, b], lambda m: m[0] & m[1]) == 0
    assert P.region_area([a, b], lambda m: m[0] | m[1]) == pytest.approx(2)
    assert len(P.region_pieces([a, b], lambda m: m[0] | m[1])) == 6


def test_hole_and_clockwise_rings():
    shell = np.array([[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]], dtype=float)  # clockwise
    hole = np.array([[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]], dtype=float)
    assert P.even_odd_area([shell, hole]) == pytest.approx(15)
    assert P.intersection_area([[shell, hole]], [sq(0, 0, 2, 2)]) == pytest.approx(3)


def test_bow_tie():
    bow = [np.array([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]], dtype=float)]
    assert not P.is_valid_polygon(bow)
    assert P.even_odd_area(bow) == pytest.approx(2)
    assert P.is_valid_polygon(sq(0, 0, 1, 1))


def test_validity_rules():
    unclosed = [np.array([[0, 0], [1, 0], [1, 1], [0, 1]], dtype=float)]
    assert not P.is_valid_polygon(unclosed)
    outside_hole = sq(0, 0, 1, 1) + sq(2, 2, 3, 3)
    assert not P.is_valid_polygon(outside_hole)
    assert P.is_valid_polygon(sq(0, 0, 4, 4) + sq(1, 1, 2, 2))
    assert not P.is_valid_multipolygon([sq(0, 0, 2, 2), sq(1, 1, 3, 3)])
    assert not P.is_valid_multipolygon([sq(0, 0, 1, 1), sq(1, 0, 2, 1)])
    assert P.is_valid_multipolygon([sq(0, 0, 1, 1), sq(1, 1, 2, 2)])


def test_line_clip():
    line = np.array([[-1, 0.5], [3, 0.5]], dtype=float)
    ln, runs = P.clip_line_length(line, [sq(0, 0, 1, 1), sq(2, 0, 3, 1)])
    assert ln == pytest.approx(2) and runs == 2
    edge = np.array([[0, 0], [1, 0]], dtype=float)
    assert P.clip_line_length(edge, [sq(0, 0, 1, 1)]) == (pytest.approx(1), 1)

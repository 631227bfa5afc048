"""Lines inside grown polygons: closed-form lengths."""

import math

import numpy as np
import pytest

from geoloom.functions import planar as P


def sq(x0, y0, x1, y1):
    return [np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=float)]


def test_line_through_grown_square():
    line = np.array([[-10.0, 5.0], [20.0, 5.0]])
    assert P.line_length_within(line, [sq(0, 0, 10, 10)], 1.0) == pytest.approx(12.0)


def test_line_past_a_corner():
    # passes the corner (10, 10) at distance 0.5 along y = 10.5 + x - 10 ... use a horizontal line above the square
    line = np.array([[-10.0, 10.5], [20.0, 10.5]])
    got = P.line_length_within(line, [sq(0, 0, 10, 10)], 1.0)
    half = math.sqrt(1 - 0.25)
    assert got == pytest.approx(10 + 2 * half)


def test_line_far_away():
    line = np.array([[-10.0, 50.0], [20.0, 50.0]])
    assert P.line_length_within(line, [sq(0, 0, 10, 10)], 1.0) == 0.0


def united_area(*lines):
    return P.region_area([P.capsule(*np.array(line), 1.0, 64) for line in lines], lambda m: m.any(axis=0))


def test_buffer_of_segment():
    import numpy as np
    from geoloom.functions import planar as P
    a = united_area([[0.0, 0.0], [10.0, 0.0]])
    assert a == pytest.approx(20 + math.pi, rel=1e-3)
    two = united_area([[0.0, 0.0], [10.0, 0.0]], [[0.0, 0.5], [10.0, 0.5]])
    # union of two discs 0.5 apart swept along the segment: strip 10 x 2.5 plus one disc union
    lens = 2 * math.acos(0.25) - 0.25 * math.sqrt(3.75)
    assert two == pytest.approx(25 + 2 * math.pi - lens, rel=1e-3)

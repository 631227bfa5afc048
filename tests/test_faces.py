"""Face tracing on hand-made line sets."""

import numpy as np
import pytest

from geoloom.functions.faces import bounded_faces


def test_three_by_three_lines_give_four_blocks():
    segs = []
    for k in (0.0, 1.0, 2.0):
        segs.append([-0.5, k, 2.5, k])
        segs.append([k, -0.5, k, 2.5])
    got = bounded_faces(np.array(segs))
    assert len(got) == 4
    assert sorted(round(a, 9) for a, _, _ in got) == [1.0] * 4
    assert all(n == 4 for _, n, _ in got)


def test_island_is_excluded():
    outer = [[0, 0, 10, 0], [10, 0, 10, 10], [10, 10, 0, 10], [0, 10, 0, 0]]
    inner = [[4, 4, 6, 4], [6, 4, 6, 6], [6, 6, 4, 6], [4, 6, 4, 4]]
    got = sorted(a for a, _, _ in bounded_faces(np.array(outer + inner, dtype=float)))
    assert got == pytest.approx([4.0, 96.0])


def square(x, y, side):
    c = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return [[*a, *b] for a, b in zip(c, c[1:])]

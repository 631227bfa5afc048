"""Square cells of a grid that a shape meets or holds, for whole blocks of cells at a time.

A shape is given as its parts, each a list of rings of {x, y}; cells as arrays over the columns and rows of a block."""

from __future__ import annotations

import numpy as np


def sides_of(part: list) -> np.ndarray:
    """Sides (ax, ay, bx, by) of all rings of a part; a single point is a side without length."""
    rings = [np.array([(v["x"], v["y"]) for v in ring], float) for ring in part if ring]
    return np.vstack([np.zeros((0, 4)), *[np.hstack([r[:-1], r[1:]] if len(r) > 1 else [r, r]) for r in rings]])


def _odd(sides: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Points (y, x) with an odd number of sides to their right."""
    out = np.zeros((len(y), len(x)), bool)
    ax, ay, bx, by = (sides[:, k][:, None] for k in range(4))
    passed = (ay > y) != (by > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        at = (bx - ax) * (y - ay) / (by - ay) + ax
    for row in np.flatnonzero(passed.any(axis=0)):
        right = np.sort(at[passed[:, row], row])
        out[row] = (len(right) - np.searchsorted(right, x, side="right")) % 2 == 1
    return out


def points_held(parts: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which of the points (y, x) lie in or on a polygon."""
    held = np.zeros((len(y), len(x)), bool)
    for part in parts:
        sides = sides_of(part)
        held |= _odd(sides, x, y)
        for ax, ay, bx, by in sides:
            i = np.flatnonzero((x >= min(ax, bx)) & (x <= max(ax, bx)))
            j = np.flatnonzero((y >= min(ay, by)) & (y <= max(ay, by)))
            if len(i) and len(j):
                held[np.ix_(j, i)] |= (bx - ax) * (y[j] - ay)[:, None] - (by - ay) * (x[i] - ax) == 0
    return held


def _within(a: np.ndarray, d: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From where to where along each side, from 0 to 1, it lies between ``low`` and ``high``; 1 to 0 if nowhere."""
    a, d = a[:, None], d[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = (a - low) / -d, (high - a) / d
    first, last = np.maximum(np.where(d > 0, t, u), 0.0), np.minimum(np.where(d > 0, u, t), 1.0)
    level = (a >= low) & (a <= high)
    return np.where(d == 0, np.where(level, 0.0, 1.0), first), np.where(d == 0, np.where(level, 1.0, 0.0), last)


def squares_met(parts: list, filled: bool, x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> np.ndarray:
    """Which closed squares, by row and column, a line or (``filled``) a polygon meets."""
    met = np.zeros((len(y0), len(x0)), bool)
    for part in parts:
        sides = sides_of(part)
        if filled:  # a square that no side meets lies in the polygon if its centre does
            met |= _odd(sides, (x0 + x1) / 2, (y0 + y1) / 2)
        low, high = np.minimum(sides[:, :2], sides[:, 2:]), np.maximum(sides[:, :2], sides[:, 2:])
        near = sides[(low[:, 0] <= x1.max()) & (high[:, 0] >= x0.min()) & (low[:, 1] <= y1.max()) & (high[:, 1] >= y0.min())]
        across, along = (_within(near[:, k], near[:, k + 2] - near[:, k], a, b) for k, a, b in ((0, x0, x1), (1, y0, y1)))
        for i0, i1, j0, j1 in zip(*across, *along):
            i, j = np.flatnonzero(i0 <= i1), np.flatnonzero(j0 <= j1)
            if len(i) and len(j):
                met[np.ix_(j, i)] |= np.maximum(i0[i], j0[j][:, None]) <= np.minimum(i1[i], j1[j][:, None])
    return met


def spread(cells: np.ndarray, steps: list[tuple[int, int]], join: np.ufunc) -> np.ndarray:
    """Each cell joined with those that are one of the steps away."""
    out = cells.copy()
    h, w = cells.shape
    for i, j in steps:
        to, of = ((slice(max(b, 0), h + min(b, 0)), slice(max(a, 0), w + min(a, 0))) for a, b in ((i, j), (-i, -j)))
        out[to] = join(out[to], cells[of])
    return out

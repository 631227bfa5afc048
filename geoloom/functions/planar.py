"""Planar polygon kernel for the Arrow-batch steps: boolean-region areas, validity and clipping.

A region built from polygons (intersection, union, difference, even-odd repair) is measured
through its boundary (Green's theorem): every input edge is split wherever any other edge meets
it, each piece is classified by evaluating the region just left and just right of its midpoint,
and pieces with the region on exactly one side are kept, oriented with the region on their left.
Coincident pieces of two inputs collapse to one. The area is then half the sum of the pieces'
cross products, so no ring tracing is needed and shared edges, holes and self-crossings are
handled by the same rule.

Polygons here are lists of rings; a ring is an ``(n, 2)`` float array, closed (first == last).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np

Polygon = list  # list of (n, 2) arrays: shell first, then holes


def to_polygons(xs, ys) -> list[Polygon]:
    """Nested x / y arrays (parts -> rings -> vertices) to a list of polygons."""
    out = []
    for px, py in zip(xs, ys):
        out.append([np.column_stack([np.asarray(rx, dtype=float), np.asarray(ry, dtype=float)])
                    for rx, ry in zip(px, py)])
    return out


def _segments(polys: Sequence[Polygon]):
    segs, owner = [], []
    for k, poly in enumerate(polys):
        for r in poly:
            if len(r) >= 2:
                segs.append(np.column_stack([r[:-1], r[1:]]))
                owner.append(np.full(len(r) - 1, k))
    if not segs:
        return np.zeros((0, 4)), np.zeros(0, dtype=int)
    s = np.vstack(segs)
    o = np.concatenate(owner)
    keep = (s[:, 0] != s[:, 2]) | (s[:, 1] != s[:, 3])
    return s[keep], o[keep]


def _scale(s: np.ndarray) -> float:
    if len(s) == 0:
        return 1.0
    ext = max(np.ptp(s[:, [0, 2]]), np.ptp(s[:, [1, 3]]))
    mag = max(np.abs(s).max(), 1.0)
    return max(ext, mag * 1e-9, 1e-12)


def split_points(s: np.ndarray, i: int, tol: float) -> np.ndarray:
    """Sorted parameters in [0, 1] where other segments meet segment i (crossings, touches and
    the ends of collinear overlaps), including 0 and 1."""
    ax, ay, bx, by = s[i]
    dx, dy = bx - ax, by - ay
    ex, ey = s[:, 2] - s[:, 0], s[:, 3] - s[:, 1]
    wx, wy = s[:, 0] - ax, s[:, 1] - ay
    den = dx * ey - dy * ex
    ln = np.hypot(dx, dy)
    ts = [0.0, 1.0]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (wx * ey - wy * ex) / den
        u = (wx * dy - wy * dx) / den
    ok = (np.abs(den) > tol * ln * np.hypot(ex, ey)) & (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
    ts.extend(t[ok].tolist())
    # collinear neighbours: add the projections of their end points
    col = (np.abs(den) <= tol * ln * np.hypot(ex, ey)) & (np.abs(wx * dy - wy * dx) <= tol * ln * (np.hypot(wx, wy) + ln))
    if col.any():
        l2 = dx * dx + dy * dy
        for qx, qy in ((s[col, 0], s[col, 1]), (s[col, 2], s[col, 3])):
            ts.extend((((qx - ax) * dx + (qy - ay) * dy) / l2).tolist())
    t = np.clip(np.array(ts), 0.0, 1.0)
    t = np.unique(t)
    # merge parameters closer than the tolerance
    keep = np.concatenate([[True], np.diff(t) > 1e-12])
    t = t[keep]
    t[-1] = 1.0
    return t


def meeting_boxes(low: np.ndarray, high: np.ndarray, slack: float = 0.0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), each once, of different boxes at most ``slack`` apart, in blocks of bounded size.

    Boxes are sorted along one axis and compared only with those that begin before they end."""
    n = len(low)
    sorts = []
    for axis in (0, 1):
        order = np.argsort(low[:, axis], kind="stable")
        until = np.searchsorted(low[order, axis], high[order, axis] + slack, side="right")
        sorts.append((int(until.sum()), axis, order, np.maximum(until - np.arange(n) - 1, 0)))
    _, axis, order, counts = min(sorts, key=lambda c: c[0])
    ends, other = np.cumsum(counts), 1 - axis
    first = 0
    while first < n:
        done = ends[first] - counts[first]
        last = max(first + 1, int(np.searchsorted(ends, done + (1 << 20), side="right")))
        i = np.repeat(np.arange(first, last), counts[first:last])
        j = i + 1 + np.arange(len(i)) - (ends[i] - counts[i] - done)
        i, j = order[i], order[j]
        near = (low[i, other] <= high[j, other] + slack) & (low[j, other] <= high[i, other] + slack)
        yield i[near], j[near]
        first = last


def split_segments(s: np.ndarray, tol: float) -> np.ndarray:
    """All segments cut where others meet them, as ``split_points`` does for one; only pairs whose boxes meet are compared."""
    low, high = np.minimum(s[:, :2], s[:, 2:]), np.maximum(s[:, :2], s[:, 2:])
    slack = _scale(s) * 1e-9
    n = len(s)
    of, at = [np.arange(n), np.arange(n)], [np.zeros(n), np.ones(n)]
    for a, b in meeting_boxes(low, high, slack):
        i, j = np.concatenate([a, b]), np.concatenate([b, a])
        d, e, w = s[i, 2:] - s[i, :2], s[j, 2:] - s[j, :2], s[j, :2] - s[i, :2]
        den, across = d[:, 0] * e[:, 1] - d[:, 1] * e[:, 0], w[:, 0] * d[:, 1] - w[:, 1] * d[:, 0]
        length = np.hypot(d[:, 0], d[:, 1])
        level = np.abs(den) <= tol * length * np.hypot(e[:, 0], e[:, 1])
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = (w[:, 0] * e[:, 1] - w[:, 1] * e[:, 0]) / den, across / den
        meet = ~level & (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
        of.append(i[meet])
        at.append(t[meet])
        level &= np.abs(across) <= tol * length * (np.hypot(w[:, 0], w[:, 1]) + length)
        for ends in (s[j[level], :2], s[j[level], 2:]):
            of.append(i[level])
            at.append(((ends - s[i[level], :2]) * d[level]).sum(axis=1) / length[level] ** 2)
    of, at = np.concatenate(of), np.clip(np.concatenate(at), 0.0, 1.0)
    order = np.lexsort((at, of))
    of, at = of[order], at[order]
    kept = np.concatenate(([True], (of[1:] != of[:-1]) | (np.diff(at) > 1e-12)))
    of, at = of[kept], at[kept]
    last = np.append(of[1:] != of[:-1], True)
    at[last] = 1.0
    places = s[of, :2] + (s[of, 2:] - s[of, :2]) * at[:, None]
    return np.hstack([places[:-1], places[1:]])[~last[:-1]]


def parity(px: np.ndarray, py: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Even-odd inside test of points against a set of segments (all rings of one polygon)."""
    if len(s) == 0:
        return np.zeros(len(px), dtype=bool)
    ax, ay, bx, by = (s[:, k][None, :] for k in range(4))
    X, Y = px[:, None], py[:, None]
    cond = (ay > Y) != (by > Y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = (bx - ax) * (Y - ay) / (by - ay) + ax
    return (np.count_nonzero(cond & (X < xint), axis=1) % 2) == 1


def region_pieces(polys: Sequence[Polygon], f: Callable[[np.ndarray], np.ndarray],
                  within: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Boundary pieces (x1, y1, x2, y2) of the region ``f(membership)``, region on the left.

    ``membership`` is a boolean array (n_polygons, n_points); each polygon's interior is its
    even-odd parity over its own rings. ``within(segments, owner)`` tells which segments may bound the region, if
    that is known beforehand."""
    s, owner = _segments(polys)
    if len(s) == 0:
        return np.zeros((0, 4))
    scale = _scale(s)
    p = split_segments(s if within is None else s[within(s, owner)], 1e-12)
    p = p[(p[:, 0] != p[:, 2]) | (p[:, 1] != p[:, 3])]
    mx, my = (p[:, 0] + p[:, 2]) / 2, (p[:, 1] + p[:, 3]) / 2
    dx, dy = p[:, 2] - p[:, 0], p[:, 3] - p[:, 1]
    ln = np.hypot(dx, dy)
    eps = scale * 1e-7
    nx, ny = -dy / ln * eps, dx / ln * eps
    lx, ly, rx, ry = mx + nx, my + ny, mx - nx, my - ny
    k = len(polys)
    mem_l = np.zeros((k, len(p)), dtype=bool)
    mem_r = np.zeros((k, len(p)), dtype=bool)
    for j in range(k):
        sj = s[owner == j]
        if len(sj):
            # all but the points in the polygon's box are outside of it
            x0, y0 = np.minimum(sj[:, :2], sj[:, 2:]).min(axis=0) - 2 * eps
            x1, y1 = np.maximum(sj[:, :2], sj[:, 2:]).max(axis=0) + 2 * eps
            near = np.flatnonzero((mx >= x0) & (mx <= x1) & (my >= y0) & (my <= y1))
            mem_l[j, near] = parity(lx[near], ly[near], sj)
            mem_r[j, near] = parity(rx[near], ry[near], sj)
    fl, fr = f(mem_l), f(mem_r)
    keep = fl != fr
    out = p[keep]
    flip = fr[keep]
    out[flip] = out[flip][:, [2, 3, 0, 1]]
    if len(out) == 0:
        return out
    q = np.round(out / (scale * 1e-9)).astype(np.int64)
    _, first = np.unique(q, axis=0, return_index=True)
    return out[np.sort(first)]


def pieces_area(p: np.ndarray) -> float:
    """Area inside closed boundary pieces; the same from any origin, so one nearby keeps the digits."""
    if len(p) == 0:
        return 0.0
    p = p - np.tile(p[0, :2], 2)
    return float(0.5 * np.sum(p[:, 0] * p[:, 3] - p[:, 2] * p[:, 1]))


def region_area(polys: Sequence[Polygon], f: Callable[[np.ndarray], np.ndarray]) -> float:
    return pieces_area(region_pieces(polys, f))


def even_odd_area(poly: Polygon) -> float:
    """Area of the points enclosed an odd number of times by the polygon's rings."""
    return region_area([poly], lambda m: m[0])


def on_segment(px: float, py: float, s: np.ndarray) -> bool:
    """Point lies on the closed segment (exact orientation test)."""
    ax, ay, bx, by = s
    if (bx - ax) * (py - ay) - (by - ay) * (px - ax) != 0:
        return False
    return min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _segments_meet(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of segments (x1, y1, x2, y2): whether they meet at all, overlap along a positive length, or
    cross away from their ends."""
    d1, d2, w = a[:, 2:] - a[:, :2], b[:, 2:] - b[:, :2], b[:, :2] - a[:, :2]
    den, across = d1[:, 0] * d2[:, 1] - d1[:, 1] * d2[:, 0], w[:, 0] * d1[:, 1] - w[:, 1] * d1[:, 0]
    l2 = (d1 * d1).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = (w[:, 0] * d2[:, 1] - w[:, 1] * d2[:, 0]) / den, across / den
        t0, t1 = (w * d1).sum(axis=1) / l2, ((b[:, 2:] - a[:, :2]) * d1).sum(axis=1) / l2
    low, high = np.maximum(0.0, np.minimum(t0, t1)), np.minimum(1.0, np.maximum(t0, t1))
    level = (den == 0) & (across == 0)
    same = (l2 == 0) & (w == 0).all(axis=1)
    meet = (den != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1) | level & np.where(l2 == 0, same, low <= high)
    return meet, level & (l2 > 0) & (high > low), (den != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)


def _box_pairs(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs i < j of segments, at least all whose boxes meet."""
    if len(s) <= 32:
        return np.triu_indices(len(s), 1)
    pairs = [(np.minimum(i, j), np.maximum(i, j)) for i, j in meeting_boxes(
        np.minimum(s[:, :2], s[:, 2:]), np.maximum(s[:, :2], s[:, 2:]), _scale(s) * 1e-9)]
    return (np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])) if pairs else (np.zeros(0, int),) * 2


def is_valid_polygon(poly: Polygon) -> bool:
    """OGC validity of one polygon: closed rings of >= 4 vertices, no ring touching or crossing
    itself, rings not crossing each other or sharing a stretch, holes inside the shell."""
    for r in poly:
        if len(r) < 4 or not np.array_equal(r[0], r[-1]):
            return False
    segs = [np.column_stack([r[:-1], r[1:]]) for r in poly]
    sizes = [len(s) for s in segs]
    every, ring = np.vstack(segs), np.repeat(np.arange(len(segs)), sizes)
    place, size = np.concatenate([np.arange(n) for n in sizes]), np.repeat(sizes, sizes)
    i, j = _box_pairs(every)
    meet, overlap, crossing = _segments_meet(every[i], every[j])
    own = ring[i] == ring[j]
    # neighbours in a ring share a vertex and nothing else
    beside = own & ((place[j] == place[i] + 1) | (place[i] == 0) & (place[j] == size[i] - 1))
    if np.any(overlap | own & meet & ~beside | ~own & crossing):
        return False
    shell = segs[0]
    for h in poly[1:]:
        pts = h[:-1]
        inside = parity(pts[:, 0], pts[:, 1], shell)
        on = np.array([any(on_segment(p[0], p[1], s) for s in shell) for p in pts])
        if np.any(~inside & ~on):
            return False
    return True


def is_valid_multipolygon(polys: Sequence[Polygon]) -> bool:
    """Every part valid, and parts neither overlapping nor sharing a stretch of boundary."""
    if not all(is_valid_polygon(p) for p in polys):
        return False
    for a in range(len(polys)):
        for b in range(a + 1, len(polys)):
            s = np.vstack([np.column_stack([r[:-1], r[1:]]) for r in (polys[a][0], polys[b][0])])
            i, j = _box_pairs(s)
            if _segments_meet(s[i], s[j])[1].any():
                return False
            if region_area([polys[a], polys[b]], lambda m: m[0] & m[1]) > 0:
                return False
    return True


def intersection_area(a: Sequence[Polygon], b: Sequence[Polygon]) -> float:
    """Area of (union of parts of a) intersected with (union of parts of b)."""
    n = len(a)
    return region_area(list(a) + list(b), lambda m: m[:n].any(axis=0) & m[n:].any(axis=0))


def clip_line_length(line: np.ndarray, polys: Sequence[Polygon]) -> tuple[float, int]:
    """Length of a polyline inside the closed region of ``polys`` (holes excluded), and the
    number of separate inside pieces."""
    s, _ = _segments(polys)
    total, runs, inside_prev = 0.0, 0, False
    for i in range(len(line) - 1):
        a, b = line[i], line[i + 1]
        if np.array_equal(a, b):
            continue
        seg = np.array([[a[0], a[1], b[0], b[1]]])
        t = split_points(np.vstack([seg, s]), 0, 1e-12)
        x = a[0] + (b[0] - a[0]) * t
        y = a[1] + (b[1] - a[1]) * t
        mx, my = (x[:-1] + x[1:]) / 2, (y[:-1] + y[1:]) / 2
        inside = np.zeros(len(mx), dtype=bool)
        for poly in polys:
            ps, _ = _segments([poly])
            inside |= parity(mx, my, ps)
        # pieces lying along the boundary count as inside the closed region
        for j in range(len(mx)):
            if not inside[j]:
                inside[j] = any(on_segment(mx[j], my[j], q) for q in s)
        lens = np.hypot(np.diff(x), np.diff(y))
        for ins, ln in zip(inside, lens):
            if ln == 0:
                continue
            if ins:
                total += ln
                if not inside_prev:
                    runs += 1
            inside_prev = bool(ins)
    return total, runs


def _near_intervals(a: np.ndarray, d: np.ndarray, e: np.ndarray, r: float) -> tuple[np.ndarray, np.ndarray]:
    """From where to where along each line a + t d it lies within ``r`` of each segment of ``e``; inf to -inf if nowhere."""
    low, high = np.full((len(a), len(e)), np.inf), np.full((len(a), len(e)), -np.inf)
    square = (d * d).sum(axis=1)[:, None]
    for c in (e[:, :2], e[:, 2:]):
        f = a[:, None] - c
        half, rest = (f * d[:, None]).sum(axis=2), (f * f).sum(axis=2) - r * r
        disc = half * half - square * rest
        root = np.sqrt(np.maximum(disc, 0.0))
        low = np.where(disc >= 0, np.minimum(low, (-half - root) / square), low)
        high = np.where(disc >= 0, np.maximum(high, (-half + root) / square), high)
    length = np.hypot(*(e[:, 2:] - e[:, :2]).T)
    u = (e[:, 2:] - e[:, :2]) / length[:, None]
    first, last = np.full(low.shape, -np.inf), np.full(low.shape, np.inf)
    # beside the segment: between its ends, and at most r to either side
    for along, least, most in ((u, 0.0, length), (np.column_stack([-u[:, 1], u[:, 0]]), -r, r)):
        at, step = ((a[:, None] - e[:, :2]) * along).sum(axis=2), d @ along.T
        with np.errstate(divide="ignore", invalid="ignore"):
            t, v = (least - at) / step, (most - at) / step
        out = (at < least) | (at > most)
        first = np.maximum(first, np.where(step == 0, np.where(out, np.inf, -np.inf), np.minimum(t, v)))
        last = np.minimum(last, np.where(step == 0, np.where(out, -np.inf, np.inf), np.maximum(t, v)))
    beside = first <= last
    return np.where(beside, np.minimum(low, first), low), np.where(beside, np.maximum(high, last), high)


def line_length_within(line: np.ndarray, polys: Sequence[Polygon], r: float) -> float:
    """Length of a polyline inside the region grown by r (round corners): points inside the
    polygons or within distance r of their boundary."""
    e, owner = _segments(polys)
    line = np.asarray(line, float)
    a, d = line[:-1], line[1:] - line[:-1]
    a, d = a[(d != 0).any(axis=1)], d[(d != 0).any(axis=1)]
    if not len(a) or not len(e):
        return 0.0
    low, high = _near_intervals(a, d, e, r)
    # between two places where it meets an outline, the line is inside or outside as a whole
    g, w = e[:, 2:] - e[:, :2], e[:, :2] - a[:, None]
    den = d[:, :1] * g[:, 1] - d[:, 1:] * g[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = (w[:, :, 0] * g[:, 1] - w[:, :, 1] * g[:, 0]) / den, (w[:, :, 0] * d[:, 1:] - w[:, :, 1] * d[:, :1]) / den
    cuts = np.where((den != 0) & (t > 0) & (t < 1) & (u >= -1e-12) & (u <= 1 + 1e-12), t, 1.0)
    cuts = np.sort(np.column_stack([np.zeros(len(a)), cuts, np.ones(len(a))]), axis=1)
    k, m = np.nonzero(cuts[:, 1:] > cuts[:, :-1])
    start, end = cuts[k, m], cuts[k, m + 1]
    middle = a[k] + d[k] * ((start + end) / 2)[:, None]
    inside = np.zeros(len(k), bool)
    for o in np.unique(owner):
        inside |= parity(middle[:, 0], middle[:, 1], e[owner == o])
    low, high = np.clip(low, 0.0, 1.0), np.clip(high, 0.0, 1.0)
    i, j = np.nonzero(high > low)
    # the union of each segment's stretches; those of segment k are moved to k * 2, so none meets another's
    of = np.concatenate([i, k[inside]])
    low, high = np.concatenate([low[i, j], start[inside]]), np.concatenate([high[i, j], end[inside]])
    order = np.lexsort((low, of))
    of, low, high = of[order], low[order], high[order]
    reached = np.maximum.accumulate(high + 2 * of)
    before = np.concatenate([[0.0], reached[:-1]]) - 2 * of
    return float((np.maximum(high - np.maximum(low, before), 0.0) * np.hypot(d[of, 0], d[of, 1])).sum())


def convex_hull(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Convex hull vertices (counter-clockwise, open) by the monotone chain."""
    pts = sorted(set(zip(map(float, xs), map(float, ys))))
    if len(pts) <= 2:
        return np.array(pts, dtype=float).reshape(-1, 2)

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1], dtype=float)


def hull_area(h: np.ndarray) -> float:
    if len(h) < 3:
        return 0.0
    h = h - h[0]
    return float(abs(np.dot(h[:, 0], np.roll(h[:, 1], -1)) - np.dot(np.roll(h[:, 0], -1), h[:, 1])) / 2.0)


def _touch(a: np.ndarray, b: np.ndarray, tol: float) -> np.ndarray:
    """Whether each segment of ``b`` touches, crosses or overlaps that of ``a`` (closed)."""
    d, e, w = a[:, 2:] - a[:, :2], b[:, 2:] - b[:, :2], b[:, :2] - a[:, :2]
    den, across = d[:, 0] * e[:, 1] - d[:, 1] * e[:, 0], w[:, 0] * d[:, 1] - w[:, 1] * d[:, 0]
    ln, l2 = np.hypot(d[:, 0], d[:, 1]), (d * d).sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        t, u = (w[:, 0] * e[:, 1] - w[:, 1] * e[:, 0]) / den, across / den
        t0, t1 = (w * d).sum(axis=1) / l2, ((b[:, 2:] - a[:, :2]) * d).sum(axis=1) / l2
    par = np.abs(den) <= tol * ln * np.hypot(e[:, 0], e[:, 1])
    crossing = ~par & (t >= -1e-12) & (t <= 1 + 1e-12) & (u >= -1e-12) & (u <= 1 + 1e-12)
    level = par & (np.abs(across) <= tol * ln * (np.hypot(w[:, 0], w[:, 1]) + ln))
    return crossing | level & (np.maximum(t0, t1) >= -1e-12) & (np.minimum(t0, t1) <= 1 + 1e-12)


def meets(s: np.ndarray, i: int, tol: float = 1e-12) -> np.ndarray:
    """Boolean array: which segments of ``s`` touch, cross or overlap segment i (closed)."""
    return _touch(s[i:i + 1], s, tol)


def line_union(lines: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
    """Pieces (x1, y1, x2, y2) of the union of polylines, overlaps once, and the number of connected
    networks (lines sharing any point are connected)."""
    segs, owner = [], []
    for k, ln in enumerate(lines):
        if len(ln) >= 2:
            segs.append(np.column_stack([ln[:-1], ln[1:]]))
            owner.append(np.full(len(ln) - 1, k))
    n = len(lines)
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    if not segs:
        return np.zeros((0, 4)), n
    s = np.vstack(segs)
    o = np.concatenate(owner)
    for i, j in meeting_boxes(np.minimum(s[:, :2], s[:, 2:]), np.maximum(s[:, :2], s[:, 2:]), _scale(s) * 1e-9):
        apart = o[i] != o[j]
        i, j = i[apart], j[apart]
        hit = _touch(s[i], s[j], 1e-12) | _touch(s[j], s[i], 1e-12)
        for a, b in np.unique(np.column_stack([o[i[hit]], o[j[hit]]]), axis=0).tolist():
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    s = s[(s[:, 0] != s[:, 2]) | (s[:, 1] != s[:, 3])]
    p = np.zeros((0, 4))
    if len(s):
        p = split_segments(s, 1e-12)
        p = p[(p[:, 0] != p[:, 2]) | (p[:, 1] != p[:, 3])]
        # undirected: put the smaller end point first, then drop repeats
        swap = (p[:, 0] > p[:, 2]) | ((p[:, 0] == p[:, 2]) & (p[:, 1] > p[:, 3]))
        p[swap] = p[swap][:, [2, 3, 0, 1]]
        scale = _scale(p)
        q = np.round(p / (scale * 1e-9)).astype(np.int64)
        _, first = np.unique(q, axis=0, return_index=True)
        p = p[first]
    return p, len({find(k) for k in range(n)})


def capsule(a: np.ndarray, b: np.ndarray, r: float, quad_segs: int = 16) -> Polygon:
    """Closed counter-clockwise polygon of the points within r of segment a-b (round caps).

    Cap vertices stand at fixed angles, so the caps of segments that share an end coincide exactly."""
    n = 4 * quad_segs
    angle = 2 * math.pi * np.arange(n) / n
    arc = r * np.column_stack([np.cos(angle), np.sin(angle)])
    d = b - a
    # the sides run between the two vertices whose range of normals holds the segment's own
    ends = np.column_stack([np.cos(angle + o) * d[0] + np.sin(angle + o) * d[1] > 0 for o in (-math.pi / n, math.pi / n)])
    ring = (np.where(ends[:, :, None], b, a) + arc[:, None, :]).reshape(-1, 2)
    ring = ring[np.any(ring != np.roll(ring, 1, axis=0), axis=1)]
    return [np.vstack([ring, ring[:1]])]


def united_capsules(a: np.ndarray, b: np.ndarray, r: np.ndarray, box: np.ndarray) -> np.ndarray:
    """Boundary pieces, as of ``region_pieces``, of what the capsules round segments a-b cover of a box (a closed ring).

    Where many capsules overlap, most of their outlines lie deep in another one. Those are left out before any are cut."""
    n = len(a)
    deep = r * (math.cos(math.pi / 64) - 1e-6)  # a capsule's polygon holds all that is so near to its segment
    low, high = box.min(axis=0) - 1e-9, box.max(axis=0) + 1e-9

    def apart(p: np.ndarray, k: int) -> np.ndarray:
        d, w = b[k] - a[k], p - a[k]
        t = np.clip(w @ d / max(float(d @ d), 1e-300), 0.0, 1.0)
        return np.hypot(*(w - t[:, None] * d).T)

    def outline(s: np.ndarray, owner: np.ndarray) -> np.ndarray:
        near = np.all((np.minimum(s[:, :2], s[:, 2:]) <= high) & (np.maximum(s[:, :2], s[:, 2:]) >= low), axis=1)
        left = np.flatnonzero(near & (owner < n))
        for k in range(n):
            left = left[(owner[left] == k) | (apart(s[left, :2], k) >= deep[k]) | (apart(s[left, 2:], k) >= deep[k])]
        return np.concatenate([left, np.flatnonzero(owner == n)])
    return region_pieces([*(capsule(*c) for c in zip(a, b, r)), [box]], lambda m: m[:-1].any(axis=0) & m[-1], outline)

"""Planar arrangement of line segments: noding and face tracing, for Arrow-batch steps.

Segments are split wherever they meet (``planar.split_points``), end points are merged on a fine
lattice, free-ended edges are pruned repeatedly (they enclose nothing), and faces are traced by
always turning to the first neighbour clockwise from the edge we arrived on, which keeps the face
on the left. Bounded faces come out counter-clockwise (positive area); the outer boundary of each
connected piece comes out clockwise.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from geoloom.functions import planar as P
from geoloom.functions.rings import inside


def node(segs: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Vertices and undirected edges of the noded arrangement."""
    if len(segs) == 0:
        return np.zeros((0, 2)), []
    scale = P._scale(segs)
    q = scale * 1e-9
    key_of: dict[tuple[int, int], int] = {}
    pts: list[tuple[float, float]] = []

    def vid(x: float, y: float) -> int:
        k = (round(x / q), round(y / q))
        if k not in key_of:
            key_of[k] = len(pts)
            pts.append((x, y))
        return key_of[k]
    edges = set()
    for i in range(len(segs)):
        t = P.split_points(segs, i, 1e-12)
        ax, ay, bx, by = segs[i]
        xs, ys = ax + (bx - ax) * t, ay + (by - ay) * t
        ids = [vid(x, y) for x, y in zip(xs, ys)]
        for a, b in zip(ids[:-1], ids[1:]):
            if a != b:
                edges.add((min(a, b), max(a, b)))
    return np.array(pts, dtype=float), sorted(edges)


def prune_dangles(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    stack = [v for v in adj if len(adj[v]) == 1]
    while stack:
        v = stack.pop()
        if len(adj[v]) != 1:
            continue
        (w,) = adj[v]
        adj[v].discard(w)
        adj[w].discard(v)
        if len(adj[w]) == 1:
            stack.append(w)
    return sorted({(min(a, b), max(a, b)) for a in adj for b in adj[a]})


def faces(pts: np.ndarray, edges: list[tuple[int, int]]) -> list[list[int]]:
    """Vertex cycles of every face of the arrangement (each directed edge used once)."""
    out_edges = defaultdict(list)
    for a, b in edges:
        out_edges[a].append(b)
        out_edges[b].append(a)
    order = {}
    for v, nb in out_edges.items():
        ang = sorted(nb, key=lambda w: math.atan2(pts[w][1] - pts[v][1], pts[w][0] - pts[v][0]))
        order[v] = ang
    pos = {v: {w: k for k, w in enumerate(nb)} for v, nb in order.items()}
    used = set()
    cycles = []
    for a, b in edges:
        for start in ((a, b), (b, a)):
            if start in used:
                continue
            cyc = []
            u, v = start
            while (u, v) not in used:
                used.add((u, v))
                cyc.append(u)
                nb = order[v]
                k = pos[v][u]
                w = nb[(k - 1) % len(nb)]  # first neighbour clockwise from u
                u, v = v, w
            cycles.append(cyc)
    return cycles


def cycle_area(pts: np.ndarray, cyc: list[int]) -> float:
    p = pts[cyc]
    return 0.5 * float(np.dot(p[:, 0], np.roll(p[:, 1], -1)) - np.dot(np.roll(p[:, 0], -1), p[:, 1]))


def bounded_faces(segs: np.ndarray) -> list[tuple[float, int, np.ndarray]]:
    """(area with enclosed islands removed, edges on the outer ring, ring vertices) per bounded face.

    An edge with the same face on both sides separates nothing and is left out. The outline of a piece
    of the network is taken off the smallest face round it only, so islands in islands count once."""
    pts, edges = node(segs)
    edges = prune_dangles(edges)
    side = {e: k for k, c in enumerate(faces(pts, edges)) for e in zip(c, c[1:] + c[:1])}
    edges = prune_dangles([(a, b) for a, b in edges if side[a, b] != side[b, a]])
    if not edges:
        return []
    cycles = [(cycle_area(pts, c), c) for c in faces(pts, edges)]
    blocks = sorted(((a, np.vstack([pts[c], pts[c[:1]]]), c) for a, c in cycles if a > 0), key=lambda b: b[0])
    holes = [0.0] * len(blocks)
    for area, c in cycles:
        if area < 0:
            around = next((k for k, (a, ring, own) in enumerate(blocks)
                           if a > -area and set(own).isdisjoint(c) and inside(pts[c[0]], ring)), None)
            if around is not None:
                holes[around] -= area
    return [(a - hole, len(own), ring) for (a, ring, own), hole in zip(blocks, holes)]

"""Outlines of raster values within polygons, tile by tile.

Within a tile, the outline of a band of values consists of the polygon's outline where that runs through
pixels of the band, and of pixel sides inside the polygon that have the band on one side only. Sides on the
border of a tile are given for the tile's own pixels; where the next tile continues the band, it gives the
same side in the other direction, and the two cancel when pieces are put together.
"""

from __future__ import annotations

import numpy as np

NOTHING = np.iinfo(np.int64).min


def _outline_in_pixels(s: np.ndarray, xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Outline segments cut at the pixel sides, and the column and row of the pixel to the left of each piece."""
    low, high = np.minimum(s[:, :2], s[:, 2:]), np.maximum(s[:, :2], s[:, 2:])
    s = s[(low[:, 0] <= xs[-1]) & (high[:, 0] >= xs[0]) & (low[:, 1] <= ys[-1]) & (high[:, 1] >= ys[0])]
    if not len(s):
        return np.zeros((0, 4)), np.zeros(0, int), np.zeros(0, int)
    a, d = s[:, :2], s[:, 2:] - s[:, :2]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.hstack([(xs - a[:, :1]) / d[:, :1], (ys - a[:, 1:]) / d[:, 1:]])
    t = np.sort(np.where((t > 0) & (t < 1), t, 1.0), axis=1)
    t = np.hstack([np.zeros((len(s), 1)), t, np.ones((len(s), 1))])
    k, j = np.nonzero(np.diff(t, axis=1) > 0)
    start, end = t[k, j][:, None], t[k, j + 1][:, None]
    pieces = np.hstack([a[k] + d[k] * start, np.where(end == 1, s[k, 2:], a[k] + d[k] * end)])
    along = pieces[:, 2:] - pieces[:, :2]
    left = np.column_stack([-along[:, 1], along[:, 0]]) / np.maximum(np.linalg.norm(along, axis=1), 1e-300)[:, None]
    at = (pieces[:, :2] + pieces[:, 2:]) / 2 + left * 1e-9 * max(xs[-1] - xs[0], np.abs(s).max())
    return pieces, np.searchsorted(xs, at[:, 0], "right") - 1, np.searchsorted(ys, at[:, 1], "right") - 1


def _side_pieces(s: np.ndarray, places: np.ndarray, at: float) -> tuple[np.ndarray, np.ndarray]:
    """The line y = ``at`` cut at ``places`` and where it meets the outline: the pieces [from, to] that have the
    polygon on both sides."""
    ax, ay, bx, by = s.T
    cuts = []
    for above in ((ay > at) != (by > at), (ay >= at) != (by >= at)):
        k = np.flatnonzero(above)
        cuts.append(np.sort(ax[k] + (bx[k] - ax[k]) * ((at - ay[k]) / (by[k] - ay[k]))))
    ends = np.unique(np.concatenate([places, *cuts]))
    ends = ends[(ends >= places[0]) & (ends <= places[-1])]
    middle = (ends[:-1] + ends[1:]) / 2
    inside = np.logical_and(*[np.searchsorted(c, middle) % 2 == 1 for c in cuts])
    return ends[:-1][inside], ends[1:][inside]


def band_pieces(outline: np.ndarray, xs: np.ndarray, ys: np.ndarray, bands: np.ndarray) -> dict[int, np.ndarray]:
    """For each band, the directed pieces (x1, y1, x2, y2) round its pixels within a polygon, band on the left.

    ``outline``: the polygon's segments, polygon on the left. ``xs`` and ``ys``: rising places of the pixel sides.
    ``bands[row, column]``: the band of each pixel, rows from the south, or ``NOTHING``."""
    found, of = [], []

    def add(pieces: np.ndarray, band: np.ndarray) -> None:
        found.append(pieces[band != NOTHING])
        of.append(band[band != NOTHING])

    framed = np.pad(bands, 1, constant_values=NOTHING)
    pieces, column, row = _outline_in_pixels(outline, xs, ys)
    add(pieces, framed[np.clip(row + 1, 0, len(ys)), np.clip(column + 1, 0, len(xs))])
    turned = outline[:, [1, 0, 3, 2]]
    for segments, places, lines, table, swap in ((outline, xs, ys, framed, False), (turned, ys, xs, framed.T, True)):
        for k, at in enumerate(lines):
            start, end = _side_pieces(segments, places, at)
            if not len(start):
                continue
            cell = np.searchsorted(places, (start + end) / 2, "right")
            below, above, level = table[k][cell], table[k + 1][cell], np.full(len(start), at)
            differ = below != above
            # the band above a side runs along it to the right, the one below to the left; upright sides are mirrored
            ahead, back = np.column_stack([start, level, end, level]), np.column_stack([end, level, start, level])
            for pieces, band in (((ahead, above), (back, below)) if not swap else ((back[:, [1, 0, 3, 2]], above), (ahead[:, [1, 0, 3, 2]], below))):
                add(pieces[differ], band[differ])
    pieces, of = np.vstack(found), np.concatenate(of)
    return {int(b): pieces[of == b] for b in np.unique(of)}

"""Suffix arrays by induced sorting, with numpy steps over whole buckets.

Suffixes that are smaller than their right neighbour and follow one that is larger are sorted first,
by recursion over the pieces between them. All others follow: walking the sorted suffixes upwards, and
then downwards, each one queues the suffix that begins one place to its left under its first symbol.
A queue is filled in final order, so it is read once, as one array.
"""

from __future__ import annotations

import numpy as np


def _ascending(x: np.ndarray) -> np.ndarray:
    """For each place, whether its suffix is smaller than the next one. The last symbol is the least."""
    n = len(x)
    out = np.zeros(n, dtype=bool)
    out[-1] = True
    step = np.sign(x[1:].astype(np.int64) - x[:-1]).astype(np.int8)
    after = np.where(step != 0, np.arange(n - 1, dtype=np.int32), n - 1)
    after = np.minimum.accumulate(after[::-1])[::-1]  # the next place where neighbours differ
    out[:-1] = step[np.minimum(after, n - 2)] > 0
    return out


def _queue(queues: list[list[np.ndarray]], x: np.ndarray, places: np.ndarray) -> None:
    if not len(places):
        return
    symbol = x[places]
    order = np.argsort(symbol, kind="stable")
    symbol, places = symbol[order], places[order]
    cuts = np.flatnonzero(symbol[1:] != symbol[:-1]) + 1
    for part, s in zip(np.split(places, cuts), symbol[np.concatenate(([0], cuts))].tolist()):
        queues[s].append(part)


def _induce(x: np.ndarray, symbols: int, up: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted ``seeds``."""
    none = np.zeros(0, np.int32)
    seeded: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _queue(seeded, x, seeds)
    falling: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    rising: list[list[np.ndarray]] = [[] for _ in range(symbols)]

    def left_of(batch: np.ndarray, kind: bool) -> np.ndarray:
        before = batch[batch > 0] - 1
        return before[up[before] == kind]

    def drain(queues: list[list[np.ndarray]], s: int, kind: bool) -> np.ndarray:
        """Reads queue ``s``, which may grow while it is read."""
        done, batch = [], np.concatenate(queues[s]) if queues[s] else none
        while len(batch):
            done.append(batch)
            before = left_of(batch, kind)
            same = x[before] == s
            if not same.all():
                _queue(queues, x, before[~same])
            batch = before[same]
        return np.concatenate(done) if done else none

    down_part = []
    for s in range(symbols):
        down_part.append(drain(falling, s, False))
        falling[s] = []
        if seeded[s]:
            _queue(falling, x, left_of(np.concatenate(seeded[s]), False))
    rising[int(x[-1])].append(np.array([len(x) - 1], np.int32))
    out: list[np.ndarray] = []
    for s in range(symbols - 1, -1, -1):
        own = drain(rising, s, True)
        rising[s] = []
        out += [own, down_part[s][::-1]]
        _queue(rising, x, left_of(down_part[s][::-1], True))
    return np.concatenate(out)[::-1]


def _by_doubling(x: np.ndarray, depth: int) -> np.ndarray:
    """Suffix order by sorting ranks of doubled length; for sequences with very many symbols."""
    rank, width, n = x.astype(np.int64), 1, len(x)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        width *= 2
        if fresh[-1] == n - 1 or width >= min(n, depth):
            return order.astype(np.int32)


def suffix_order(x: np.ndarray, symbols: int, depth: int | None = None, most_symbols: int = 4096) -> np.ndarray:
    """Places of the suffixes of ``x`` in ascending order of their first ``depth`` symbols (None: all).

    ``x`` holds integers below ``symbols``; its last one must be the only 0."""
    depth = len(x) if depth is None else depth
    if symbols > most_symbols:
        return _by_doubling(x, depth)
    up = _ascending(x)
    seeds = (np.flatnonzero(up[1:] & ~up[:-1]) + 1).astype(np.int32)
    if len(seeds) < 2:
        return _induce(x, symbols, up, seeds)
    # one pass from unsorted seeds sorts the pieces between them; equal pieces get equal names
    order = _induce(x, symbols, up, seeds)
    is_seed = np.zeros(len(x), dtype=bool)
    is_seed[seeds] = True
    sorted_seeds = order[is_seed[order]]
    end = np.append(seeds[1:], len(x) - 1)
    length = np.zeros(len(x), np.int32)
    length[seeds] = end - seeds + 1
    a, b = sorted_seeds[:-1], sorted_seeds[1:]
    same = length[a] == length[b]
    todo, step = np.flatnonzero(same), 0
    while len(todo):
        todo = todo[step < length[a[todo]]]
        differ = x[a[todo] + step] != x[b[todo] + step]
        same[todo[differ]] = False
        todo, step = todo[~differ], step + 1
    names = np.concatenate(([0], np.cumsum(~same)))
    if names[-1] == len(seeds) - 1:
        return _induce(x, symbols, up, sorted_seeds)
    name = np.zeros(len(x), np.int32)
    name[sorted_seeds] = names
    # two seeds are never neighbours, so half as many names reach as far
    return _induce(x, symbols, up, seeds[suffix_order(name[seeds], int(names[-1]) + 1, depth // 2 + 1, most_symbols)])

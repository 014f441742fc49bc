"""Plain, slow brute-force implementations written from the definitions, for the tests."""

import itertools
import math
from fractions import Fraction

import numpy as np


def greedy_ward(points: dict[int, np.ndarray]) -> list[tuple[int, int, float, int]]:
    """Merge the pair with least Ward distance (ties: smaller (left, right)); keep the smaller id.

    Squared Ward distances are computed in exact rational arithmetic, so exact ties
    (repeated points, grid data) are decided by the ids and not by rounding.
    """
    members = {i: [[Fraction(float(c)) for c in v]] for i, v in points.items()}

    def centroid(rows):
        n = len(rows)
        return [sum(col) / n for col in zip(*rows)]

    merges = []
    cents = {i: centroid(rows) for i, rows in members.items()}
    while len(members) > 1:
        best = None
        for a, b in itertools.combinations(sorted(members), 2):
            na, nb = len(members[a]), len(members[b])
            ca, cb = cents[a], cents[b]
            w = Fraction(2 * na * nb, na + nb) * sum((x - y) ** 2 for x, y in zip(ca, cb))
            if best is None or (w, a, b) < best:
                best = (w, a, b)
        w, a, b = best
        members[a] = members[a] + members.pop(b)
        cents.pop(b)
        cents[a] = centroid(members[a])
        merges.append((a, b, math.sqrt(float(w)), len(members[a])))
    return merges


def canonical(merges, places=6):
    return sorted((int(l), int(r), round(float(h), places), int(s)) for l, r, h, s in merges)

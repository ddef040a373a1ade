"""Comparing the values that many nearby places have at one time, inside a task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

from vindkast.operators.spatial import EARTH_RADIUS_KM

DISTANCES_AT_ONCE = 2_000_000


def distances_km(places: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Great-circle distance of every place (a row of degrees north and east) to every other."""
    (p1, l1), (p2, l2) = np.radians(places.T)[:, :, None], np.radians(others.T)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


class Neighbourhood:
    """Which of some places lie within ``max_km`` of each other.

    Places go into the same cubes as in ``spatial.within_distance``. Distances are taken for a
    block of places at a time and never kept, so memory grows with the places and not with
    their pairs.
    """

    def __init__(self, sites: pd.Series, lat: pd.Series, lon: pd.Series, max_km: float):
        self.site = pd.factorize(sites)[0]
        p, l = np.radians(lat.to_numpy(float)), np.radians(lon.to_numpy(float))
        self.xyz = np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)])
        self.chord = 2.0 * math.sin(max_km / (2.0 * EARTH_RADIUS_KM))
        known = np.flatnonzero(np.isfinite(self.xyz).all(axis=0))
        cubes = pd.DataFrame(np.floor(self.xyz[:, known] / self.chord).T.astype("int64"))
        self.cubes = {cube: known[at] for cube, at in cubes.groupby([0, 1, 2]).indices.items()}

    def blocks(self, of: np.ndarray, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the places marked in ``of``: some of them, the places marked in ``among`` around
        them, and a table that tells which of these are neighbours (other sites within reach)."""
        wanted = {cube: at[of[at]] for cube, at in self.cubes.items()}
        others = {cube: at[among[at]] for cube, at in self.cubes.items()}
        for (x, y, z), rows in wanted.items():
            beside = itertools.product((x - 1, x, x + 1), (y - 1, y, y + 1), (z - 1, z, z + 1))
            around = np.concatenate([others[cube] for cube in beside if cube in others])
            size = max(1, DISTANCES_AT_ONCE // max(1, len(around)))
            for start in range(0, len(rows) if len(around) else 0, size):
                some = rows[start : start + size]
                squared = sum((axis[some, None] - axis[around]) ** 2 for axis in self.xyz)
                yield some, around, (squared <= self.chord**2) & (self.site[some, None] != self.site[around])


def median_of_marked(values: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``marked``, how many ``values`` it marks and their median (NaN for none)."""
    order = np.argsort(values)
    ranks = np.cumsum(marked[:, order], axis=1, dtype="int32")
    n = ranks[:, -1]
    low, high = (values[order[(ranks >= k[:, None]).argmax(axis=1)]] for k in ((n + 1) // 2, n // 2 + 1))
    return n, np.where(n > 0, (low + high) / 2, np.nan)

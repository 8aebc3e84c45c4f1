"""Subjets: the clusters inside a jet, found by merging the nearest two again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SUBJETS = "subjet int, pt double, etarel double, phirel double, constituents array<int>"


def clustered(pt: np.ndarray, eta: np.ndarray, phi: np.ndarray, radius: float) -> list[tuple[float, float, float, list[int]]]:
    """``(pt, eta, phi, members)`` of the clusters left when no two are less than ``radius``
    apart. A merged cluster takes the place of its first member, so of equally near pairs
    the one with the lowest first member is merged. Each cluster knows the nearest one
    after it, so a merge compares few pairs anew and needs little memory."""
    pt, eta, phi = (np.array(a, np.float64) for a in (pt, eta, phi))
    n = len(pt)
    members = [[i] for i in range(n)]
    nearest, distance = np.full(n, -1), np.full(n, np.inf)

    def search(i: int) -> None:
        apart = np.sqrt((eta[i + 1 :] - eta[i]) ** 2 + (phi[i + 1 :] - phi[i]) ** 2)
        nearest[i], distance[i] = (i + 1 + apart.argmin(), apart.min()) if len(apart) else (-1, np.inf)

    for i in range(n):
        search(i)
    while n and distance.min() < radius:
        i = int(distance.argmin())
        j = int(nearest[i])
        total = pt[i] + pt[j]
        eta[i], phi[i] = (pt[i] * eta[i] + pt[j] * eta[j]) / total, (pt[i] * phi[i] + pt[j] * phi[j]) / total
        pt[i] = total
        members[i] += members[j]
        eta[j], distance[j], nearest[j], members[j] = np.inf, np.inf, -1, []  # infinitely far from all
        search(i)
        before = np.arange(j)
        for k in before[(nearest[:j] == j) | ((nearest[:j] == i) & (before < i))]:
            search(int(k))
        apart = np.sqrt((eta[:i] - eta[i]) ** 2 + (phi[:i] - phi[i]) ** 2)
        closer = np.flatnonzero((apart < distance[:i]) | ((apart == distance[:i]) & (i < nearest[:i])))
        nearest[closer], distance[closer] = i, apart[closer]
    left = [i for i in range(n) if members[i]]
    left.sort(key=lambda i: (-pt[i], i))
    return [(float(pt[i]), float(eta[i]), float(phi[i]), sorted(members[i])) for i in left]


def cluster_subjets(jets: DataFrame, pt: str, eta: str, phi: str, keep: list[str], radius: float = 0.2) -> DataFrame:
    """A row for each subjet of every jet in ``jets``: the columns ``keep``, ``subjet`` (its
    number, by descending pt), ``pt``, the position as the mean weighted by pt, and the
    stored indices of its ``constituents``. Expects lists of one length without nulls, and
    momenta above 0. Jets without constituents give no rows."""
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in jets.select(*keep).schema)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows, subjets = [], []
                for row, lists in enumerate(zip(*(part[c] for c in (pt, eta, phi)))):
                    of_one = clustered(*(c.values.to_numpy(zero_copy_only=False) for c in lists), radius)
                    rows += [row] * len(of_one)
                    subjets += [(i, *s) for i, s in enumerate(of_one)]
                columns = zip(*subjets) if subjets else [[]] * 5
                types = (pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(pa.array(rows, pa.int64())) for c in keep), *(pa.array(c, t) for c, t in zip(columns, types))],
                    [*keep, "subjet", "pt", "etarel", "phirel", "constituents"],
                )

    return jets.select(*keep, pt, eta, phi).mapInArrow(found, f"{kept}, {SUBJETS}")

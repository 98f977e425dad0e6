"""The highest-scoring rows of many groups, gathered tile by tile in a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BestRows:
    """The first ``k`` rows of each group: higher scores first, ties by smaller id.

    ``bar`` holds the score that a further row of each group must reach. It
    starts at the given floor and rises once the group has ``k`` rows.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.bar = k, floors.astype(np.float64)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows; groups are indexes into ``bar``."""
        if not len(group):
            return
        group, score, ids = (np.concatenate(x).astype(np.int64) for x in
                             ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        last, keep = rank == self.k - 1, rank < self.k
        self.bar[group[last]] = np.maximum(self.bar[group[last]], score[last])
        self.group, self.score, self.id = group[keep], score[keep], ids[keep]


def blocks(rows: DataFrame, key: str, at_once: int) -> Iterator[list]:
    """Collect ``rows`` in blocks of about ``at_once`` rows; rows of one ``key`` come together."""
    count = -(-rows.count() // at_once)
    for i in range(count):
        yield rows.filter(F.pmod(F.xxhash64(key), F.lit(count)) == i).collect()

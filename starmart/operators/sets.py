"""Set operations over many DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name of every frame, combined as a balanced tree.

    Each ``unionByName`` analyses the plan it builds, so a left-deep chain of n
    frames analyses O(n^2) nodes while a balanced tree analyses O(n log n). The
    rows, and the single stage Spark plans for the union, are the same.
    """
    level = list(frames)
    if not level:
        raise ValueError("union_all needs at least one DataFrame")
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]

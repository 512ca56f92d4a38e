"""The most similar items by the users they share: cosine similarity, exact for every item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

#: Numbers in the users' lists that one task holds at a time, 4 bytes each.
HELD = 1 << 25

RESULT = "item bigint, similar_rank bigint, similar_item bigint, shared bigint, similarity double"


def similar_items(pairs: DataFrame, user: str, item: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """The ``k`` items most similar to each item: ``item``, ``similar_rank``, ``similar_item``, ``shared`` and ``similarity``.

    ``pairs`` says which user had which item; repeated rows count once. Similarity is the number of shared users over the
    square root of both items' numbers of users. Items with fewer than ``min_shared`` shared users are left out. Ties go to
    the smaller item, and equal similarities are told from close ones exactly.

    Pairs of items are never shuffled. Items are dealt into blocks of neighbours, and each user's list of items goes once to
    every block that holds one of them. Blocks are as large as the lists of their items' users allow, at most HELD numbers, so
    that a list goes to few of them. An item whose users' lists are longer than that is a block of its own, and is counted as
    the lists come. The item ids and their numbers of users (16 bytes an item) go to every task: the catalogue has to be
    small beside the pairs.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    lists = pairs.groupBy(user).agg(F.collect_set(F.col(item).cast("bigint")).alias("items")).select("items").checkpoint()
    users = lists.select(F.explode("items").alias("item"), F.size("items").alias("size"))
    users = users.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("numbers")).toArrow()
    order = np.argsort(users["item"].to_numpy())
    ids, n, numbers = (users[c].to_numpy()[order] for c in ("item", "n", "numbers"))
    tasks = pairs.sparkSession.sparkContext.defaultParallelism
    first = _blocks(numbers, min(HELD, -(-int(numbers.sum()) // tasks)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                blocks, held = [], []
                for items in batch["items"].slice(at, 1024):
                    mine = np.sort(np.searchsorted(ids, items.values.to_numpy())).astype(np.int32)
                    packed = _pack(mine)
                    for block in np.unique(np.searchsorted(first, mine, "right") - 1):
                        blocks.append(block)
                        held.append(packed)
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(held, pa.binary())], ["block", "items"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, shared = None, [], None

        def found() -> pa.RecordBatch:
            a, b = first[block], first[block + 1]
            counts = [(a, np.flatnonzero(shared), shared[shared > 0])] if b - a == 1 else _shared_users(held, a, b)
            return _most_similar(counts, ids, n, k, min_shared)

        for batch in batches:
            for at, items in zip(batch["block"].to_pylist(), batch["items"].to_pylist(), strict=True):
                if at != block:
                    if block is not None:
                        yield found()
                    block, held = at, []
                    shared = np.zeros(len(ids), np.int32) if first[at + 1] - first[at] == 1 else None
                if shared is None:
                    held.append(_unpack(items))
                else:
                    shared[_unpack(items)] += 1
        if block is not None:
            yield found()

    dealt = lists.where(F.size("items") > 1).mapInArrow(deal, "block int, items binary")
    return dealt.repartition(max(1, len(first) - 1), "block").sortWithinPartitions("block").mapInArrow(count, RESULT)


def _blocks(numbers: np.ndarray, most: int) -> np.ndarray:
    """The first item of each block, and the number of items; the ``numbers`` of a block with several items sum to at most ``most``."""
    total = np.concatenate(([0], np.cumsum(numbers)))
    first = [0]
    while first[-1] < len(numbers):
        first.append(max(first[-1] + 1, int(np.searchsorted(total, total[first[-1]] + most, "right")) - 1))
    return np.array(first)


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as steps from one to the next, all low bytes first, which Spark's shuffle compresses well."""
    return np.diff(numbers, prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.int32)
    return np.cumsum(steps[:, 0], dtype=np.int32)


def _shared_users(lists: list[np.ndarray], a: int, b: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each item from ``a`` to ``b`` with all items of its users, and how many of these users have each."""
    own = [x[np.searchsorted(x, a) : np.searchsorted(x, b)] for x in lists]
    user = np.repeat(np.arange(len(lists)), [len(x) for x in own])
    own = np.concatenate(own)
    order = np.argsort(own, kind="stable")
    own, user = own[order], user[order]
    edges = np.append(np.flatnonzero(np.diff(own, prepend=-1)), len(own))
    for at, until in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield int(own[at]), *np.unique(np.concatenate([lists[u] for u in user[at:until].tolist()]), return_counts=True)


def _most_similar(
    shared: Iterable[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray, n: np.ndarray, k: int, min_shared: int
) -> pa.RecordBatch:
    """The most similar items of each item, given the users it shares with others."""
    found = []
    for item, others, counts in shared:
        enough = (counts >= min_shared) & (others != item)
        others, counts = others[enough], counts[enough]
        if len(others) > k:  # doubles leave out only what is clearly less similar
            rough = counts * (counts / n[others])
            near = rough >= np.partition(rough, -k)[-k] * (1 - 1e-9)
            others, counts = others[near], counts[near]
        exact = sorted(zip(others.tolist(), counts.tolist(), strict=True), key=lambda x: (-Fraction(x[1] ** 2, int(n[x[0]])), x[0]))[:k]
        for rank, (o, c) in enumerate(exact, start=1):
            found.append((int(ids[item]), rank, int(ids[o]), c, float(c / np.sqrt(float(n[o]) * float(n[item])))))
    columns = list(zip(*found, strict=True)) or [[]] * 5
    kinds = [pa.int64()] * 4 + [pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [c.split()[0] for c in RESULT.split(", ")])

"""Similar DVDs against a count of every pair."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.operators import similarity
from starmart.plans import jobs

from tests.conftest import data_dir


def _plain(pairs, k=10, least=2):
    items, users = defaultdict(set), defaultdict(set)
    for user, item in pairs:
        items[user].add(item)
        users[item].add(user)
    shared = Counter(pair for held in items.values() for pair in combinations(sorted(held), 2))
    similar = defaultdict(list)
    for (a, b), c in shared.items():
        if c >= least:
            square = Fraction(c * c, len(users[a]) * len(users[b]))
            similar[a].append((-square, b, c))
            similar[b].append((-square, a, c))
    return {(a, rank): (b, c, math.sqrt(-s)) for a, found in similar.items() for rank, (s, b, c) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_dvds_match_a_count_of_every_pair(spark, folder):
    rentals = pq.read_table(f"{data_dir(folder)}/rental.parquet").to_pylist()
    want = _plain((r["memberid"], r["dvdid"]) for r in rentals)
    got = {(r.dvdid, r.similar_rank): tuple(r)[2:] for r in jobs.similar_dvds(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    for at, (dvd, shared, value) in want.items():
        assert got[at][:2] == (dvd, shared) and abs(got[at][2] - value) < 1e-12


def test_items_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "HELD", 600)  # three or four of the 30 items to a block, and some alone
    pairs = [(u, i) for u in range(40) for i in range(30) if (u * 7 + i * i) % 5 < 2]
    found = similarity.similar_items(spark.createDataFrame(pairs, "u int, i int"), "u", "i", 4, 3)
    got = {(r.item, r.similar_rank): (r.similar_item, r.shared) for r in found.collect()}
    assert got == {at: r[:2] for at, r in _plain(pairs, 4, 3).items()}
    assert similarity.similar_items(spark.createDataFrame([], "u int, i int"), "u", "i").collect() == []


def test_lists_go_to_few_blocks():
    numbers = np.full(3_000_000, 1000)  # a large catalogue: its items' users have 3e9 items in all
    first = similarity._blocks(numbers, similarity.HELD)
    assert first[0] == 0 and first[-1] == len(numbers) and len(first) - 1 <= 2 * numbers.sum() / similarity.HELD
    assert max(np.add.reduceat(numbers, first[:-1])) <= similarity.HELD
    assert similarity._blocks(np.array([5, 900, 1, 2]), 10).tolist() == [0, 1, 2, 4]  # the popular one is alone
    items = np.array([0, 3, 70_000, 2_999_999], np.int32)
    assert similarity._unpack(similarity._pack(items)).tolist() == items.tolist()

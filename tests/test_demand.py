"""Smoothed demand against a plain loop over every calendar month."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starmart.plans import jobs

from tests.conftest import data_dir


def _near(a, b):
    return a == b if a is None or b is None else abs(a - b) <= 1e-9 * max(1, abs(b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_against_demand_matches_a_loop_over_months(spark, folder):
    rentals = {r["rentalid"]: r for r in pq.read_table(f"{data_dir(folder)}/rental.parquet").to_pylist()}
    months, days = defaultdict(lambda: defaultdict(int)), defaultdict(list)
    for r in rentals.values():
        asked, shipped, back = (r[c] for c in ("rentalrequestdate", "rentalshippeddate", "rentalreturneddate"))
        if asked is not None and asked < dt.datetime(2023, 8, 1):
            months[r["dvdid"]][asked.year, asked.month] += 1
            if shipped and back and back >= shipped:
                days[r["dvdid"]].append((back - shipped).total_seconds() / 86400)
    got = {r.dvdid: tuple(r)[1:] for r in jobs.stock_against_demand(spark, data_dir(folder)).collect()}
    dvds = pq.read_table(f"{data_dir(folder)}/dvd.parquet").to_pylist()
    assert len(got) == len(dvds)
    for d in dvds:
        expected, out, needed = 0.0, None, 0.0
        if rented := months.get(d["dvdid"]):
            (year, month), size, chance = min(rented), None, 1.0
            while (year, month) < (2023, 8):
                n = rented.get((year, month), 0)
                if size is None:
                    size = n
                elif n:
                    size, chance = size + 0.1 * (n - size), chance + 0.1 * (1 - chance)
                else:
                    chance *= 0.9
                year, month = (year, month + 1) if month < 12 else (year + 1, 1)
            expected = size * chance
            out = sum(days[d["dvdid"]]) / len(days[d["dvdid"]]) if days[d["dvdid"]] else None
            needed = None if out is None else expected * out / 30
        owned = (d["dvdquantityonhand"], d["dvdquantityonrent"])
        surplus = None if None in (*owned, needed) else sum(owned) - needed
        assert all(map(_near, got[d["dvdid"]], (expected, out, needed, surplus))), (d, got[d["dvdid"]])

"""Queued DVDs ship as if entries were served one by one."""

from __future__ import annotations

import pytest

from starmart.plans import dispatch, jobs, staging

from tests.conftest import data_dir


def _one_by_one(entries, places, copies):
    """Serve sorted entries in a loop."""
    shipped = set()
    for e in sorted(entries, key=lambda e: [(e[c] is None, e[c]) if e[c] is not None else (True, 0) for c in dispatch.SERVING_ORDER]):
        if (e.memberid, e.dvdid) not in shipped and places.get(e.memberid, 0) > 0 and copies.get(e.dvdid, 0) > 0:
            shipped.add((e.memberid, e.dvdid))
            places[e.memberid] -= 1
            copies[e.dvdid] -= 1
    return shipped


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_queue_ships_as_served_one_by_one(spark, folder):
    root = data_dir(folder)
    current = staging.current_members(jobs.history(spark, root))
    free = dispatch.free_places(current, jobs.src(spark, root, "membership"), jobs.src(spark, root, "rental"))
    copies = {r.dvdid: r.dvdquantityonhand or 0 for r in jobs.src(spark, root, "dvd").collect()}
    want = _one_by_one(jobs.src(spark, root, "rentalqueue").collect(), {r.memberid: r.places for r in free.collect()}, copies)
    got = [(r.memberid, r.dvdid) for r in jobs.queue_dispatch(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_members_turned_away_ask_for_their_next_dvd(spark):
    queue = spark.createDataFrame(
        [(1, 10, None, 1), (2, 10, None, 1), (2, 10, None, 9), (2, 11, None, 2), (3, 11, None, 3), (3, 12, None, 4), (4, 12, None, 5), (None, 12, None, 0), (5, 13, None, None)],
        "memberid bigint, dvdid bigint, dateaddedinqueue timestamp_ntz, dvdqueueposition bigint",
    )
    places = spark.createDataFrame([(m, 1) for m in range(1, 6)], "memberid bigint, places bigint")
    dvd = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, None)], "dvdid bigint, dvdquantityonhand bigint")
    entries = dispatch.queue_entries(queue)
    shipped = dispatch.shipped_entries(entries, places, dvd)
    assert {(r.memberid, r.dvdid) for r in shipped.collect()} == {(1, 10), (2, 11), (3, 12)}
    assert {(r.memberid, r.dvdid) for r in dispatch.waiting_entries(entries, shipped).collect()} == {(2, 10), (3, 11), (4, 12), (None, 12), (5, 13)}

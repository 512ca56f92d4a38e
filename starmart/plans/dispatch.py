"""Shipping of queued DVDs within members' plans and the copies on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.star import global_row_number, rank_within
from starmart.session import ensure_checkpoint_dir

QUEUE_COLUMNS = ["memberid", "dvdid", "dateaddedinqueue", "dvdqueueposition"]

# Entries are served in this order over all members, NULLs last.
SERVING_ORDER = ["dvdqueueposition", "dateaddedinqueue", "memberid", "dvdid"]


def free_places(current_members: DataFrame, membership: DataFrame, rental: DataFrame) -> DataFrame:
    """DVDs that each member may still take home: ``memberid``, ``places``, always above zero.

    That is the number the plan allows at a time, less the rentals not yet returned.
    """
    out = rental.filter(F.col("rentalreturneddate").isNull()).dropDuplicates(["rentalid"])
    out = out.groupBy("memberid").agg(F.count(F.lit(1)).alias("_out"))
    plans = current_members.select("memberid", "membershipid").join(membership.select("membershipid", "dvdattime"), "membershipid")
    places = F.col("dvdattime") - F.coalesce("_out", F.lit(0))
    return plans.join(out, "memberid", "left").select("memberid", places.alias("places")).filter("places > 0")


def queue_entries(queue: DataFrame) -> DataFrame:
    """The queue with each member's first entry for a DVD alone."""
    place = [x for c in ("dvdqueueposition", "dateaddedinqueue") for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = queue.groupBy("memberid", "dvdid").agg(F.min(F.struct(*place)).alias("_first"))
    return first.select("memberid", "dvdid", "_first.dateaddedinqueue", "_first.dvdqueueposition")


def shipped_entries(entries: DataFrame, places: DataFrame, dvd: DataFrame) -> DataFrame:
    """The ``entries`` that ship when all are served one by one in serving order.

    An entry ships if its member still has a free place and its DVD a copy on
    hand; it uses up one of each. Served one by one, that would be a single task.
    Here every member asks for their first DVDs, as many as they have places. A DVD
    that is asked for more often than it has copies turns away all entries after
    the one that gets its last copy, and those members ask for their next ones,
    until none is turned away. An entry turned away is never wanted back, since a
    DVD's last copy only moves to earlier entries, so both ways end in the same rows.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    copies = dvd.filter("dvdquantityonhand > 0").select("dvdid", F.col("dvdquantityonhand").alias("copies")).dropDuplicates(["dvdid"])
    served = entries.join(places, "memberid").join(copies, "dvdid")
    waiting = global_row_number(served, [F.col(c).asc_nulls_last() for c in SERVING_ORDER], "_turn").checkpoint()
    own_queue = Window.partitionBy("memberid").orderBy("_turn")  # no longer than the catalogue
    while True:
        asked = waiting.withColumn("_own", F.row_number().over(own_queue)).filter("_own <= places")
        # Only DVDs that are short of copies are ranked; each of them turns away at least one entry.
        short = asked.groupBy("dvdid").agg(F.count(F.lit(1)).alias("_asked"), F.max("copies").alias("_copies")).filter("_asked > _copies")
        short = short.select("dvdid").checkpoint()
        if short.isEmpty():
            return asked.select(*QUEUE_COLUMNS)
        ranked = rank_within(asked.join(short, "dvdid", "left_semi").select("dvdid", "copies", "_turn"), "dvdid", [F.col("_turn")], "_place")
        last_copy = ranked.filter("_place = copies").select("dvdid", F.col("_turn").alias("_last"))
        waiting = waiting.join(last_copy, "dvdid", "left").filter("_last IS NULL OR _turn <= _last").drop("_last").checkpoint()


def waiting_entries(entries: DataFrame, shipped: DataFrame) -> DataFrame:
    """The ``entries`` that did not ship: the remaining queue."""
    return entries.join(shipped.select("memberid", "dvdid"), ["memberid", "dvdid"], "left_anti").select(*QUEUE_COLUMNS)

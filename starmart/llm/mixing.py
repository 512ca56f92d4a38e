"""Mix sources to target weights over training time: a curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import checkpointed
from starmart.llm.text import row_key, word_array

#: Hash ranges that each source is cut into, so that one source's running sum is many tasks' work.
RANGES = 1024


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``weight``, ``target``.

    ``sizes`` has one row per source. Sources in code point order, null last,
    take the ``weights`` in turn. All targets together are ``share`` times all
    sizes. A target stops at ``most`` times its source's size, and what is over
    goes to the other sources by weight, until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights) + 1)
    cap = most * F.col("source_size")
    # With sources in order of cap to weight, one is capped if the level that is left at its turn reaches its cap.
    order = Window.orderBy((cap / F.col("weight")), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = F.first(F.when(F.col("own_level") * F.col("weight") < cap, F.col("own_level")), ignorenulls=True).over(whole)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("own_level", left / F.sum("weight").over(after))
        .withColumn("level", level)
        .select("source", "source_size", "weight", F.coalesce(F.least(cap, F.col("level") * F.col("weight")), cap).alias("target"))
    )


def _time(taken: Column, start: Column, end: Column) -> Column:
    """When a source has given the share ``taken`` of its words, if its weight runs in a line from start to end."""
    curve = (F.sqrt(start * start + (end * end - start * start) * taken) - start) / (end - start)
    return F.when(F.abs(end - start) < 1e-9, taken).otherwise(curve)


def curriculum(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: int = 2,
    tilt: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Where in training each document is read, sorted by its first position.

    One row per document: ``row`` (its key), ``doc_id``, ``size`` in words,
    ``source``, ``source_size``, ``target``, ``taken`` and ``positions``, the
    training times from 0 to 1 at which it is read, empty if the mix leaves it
    out. A source's weight runs from ``1 + tilt`` to ``1 - tilt`` times its mean
    where the weight is above the middle of all weights, and the other way
    round elsewhere, so heavy sources come early. A source's documents are read in
    the order of their hashes, again from the first one in a further pass, up
    to ``most`` passes. A document's place in that order of words, set against
    the source's integrated weight, gives its time. Documents without words are
    never taken. Reruns give the same mix.
    """
    sized = checkpointed(
        docs.select(
            row_key(F.col(doc_id), F.col(text), F.col(source)).alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.size(word_array(F.col(text))).cast("bigint").alias("size"),
            F.col(source).alias("source"),
        ).withColumn("range", F.pmod(F.col("row"), F.lit(RANGES)).cast("int"))
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("r")
    ranges = ranges.join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.source", "range", "before", "source_size", "weight", "target")

    inside = Window.partitionBy("source", "range").orderBy("row", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("until", F.sum("size").over(inside)).alias("d")
    middle = F.col("before") + F.col("until") - F.col("size") / 2
    heavy = F.col("weight") > (max(weights) + min(weights)) / 2
    start, end = F.when(heavy, 1 + tilt).otherwise(1 - tilt), F.when(heavy, 1 - tilt).otherwise(1 + tilt)
    passes = F.array(*(F.lit(n) for n in range(most)))
    reads = F.filter(
        F.transform(passes, lambda n: (n * F.col("source_size") + middle) / F.nullif("target", F.lit(0.0))),  # 0: a source without words
        lambda part: (part < 1) & (F.col("size") > 0),
    )
    return (
        placed.join(ranges.alias("s"), F.expr("d.source <=> s.source AND d.range = s.range"))
        .select("row", "doc_id", "size", "d.source", "source_size", "target", F.transform(reads, lambda part: _time(part, start, end)).alias("positions"))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "row")
    )


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2) -> DataFrame:
    """The documents in training order, with all their columns: one row for each time a document is read."""
    plan = curriculum(docs, weights, share, most).where("taken > 0").dropDuplicates(["row"])
    reads = plan.select("row", F.explode("positions").alias("position"))
    packed = docs.select(row_key(F.col("doc_id"), F.col("text"), F.col("source")).alias("row"), F.struct(*docs.columns).alias("document"))
    return packed.join(reads, "row").orderBy("position", "row").select("document.*")

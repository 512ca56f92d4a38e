"""Exact search for the largest inner products, by buckets of vector length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import checkpointed

#: Vectors that one bucket holds on average; a task holds one bucket at a time.
BUCKET = 8192
#: Local cosine threshold from which one coordinate excludes enough vectors to look at the rest one by one.
COORDINATE_FROM = 0.8


def integer_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``vec_id``, ``v`` (the components as whole numbers, rounded down) and ``norm``.

    Rows without an id, and vectors that are null or hold a null or a component
    that isn't finite, are left out.
    """
    x = F.transform(F.col(embedding), lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where(F.col(vec_id).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("bigint")).alias("v")
    )
    squares = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    return whole.withColumn("norm", F.sqrt(squares))


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of one query without itself, ties to the smaller id."""
    other = ids != own
    if not other.all():
        scores, ids = scores[other], ids[other]
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class _Bucket:
    """The vectors of one length bucket, longest first, with each coordinate's order."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, norm: np.ndarray):
        order = np.argsort(-norm, kind="stable")
        self.ids, self.v, self.norm = ids[order], v[order], norm[order]
        self.direction = self.v / np.maximum(self.norm, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, q: np.ndarray, norm: float, least: float) -> np.ndarray | slice:
        """Vectors whose product with q may reach ``least``."""
        if least <= 0 or not norm:
            return slice(None)
        long_enough = int(np.searchsorted(-self.norm, -least / norm * (1 - 1e-9), "right"))
        cosine = least / (norm * self.norm[0]) * (1 - 1e-9) if self.norm[0] else 2.0
        if cosine > 1:
            return slice(0, 0)
        if cosine < COORDINATE_FROM:
            return slice(0, long_enough)
        f = int(np.abs(q).argmax())
        if f not in self.sorted:
            order = np.argsort(self.direction[:, f])
            self.sorted[f] = self.direction[order, f], order
        values, order = self.sorted[f]
        at = q[f] / norm
        spread = np.sqrt((1 - at * at) * (1 - cosine * cosine)) + 1e-9
        low = -1.0 if at <= -cosine else at * cosine - spread
        high = 1.0 if at >= cosine else at * cosine + spread
        found = order[np.searchsorted(values, low - 1e-9) : np.searchsorted(values, high + 1e-9, "right")]
        return found[found < long_enough]

    def search(self, ids: np.ndarray, q: np.ndarray, norm: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        for at in range(0, len(ids), 256):
            part = slice(at, at + 256)
            allowed = [self.candidates(*x) for x in zip(q[part], norm[part], least[part], strict=True)]
            whole = [i for i, a in enumerate(allowed) if isinstance(a, slice) and a != slice(0, 0)]
            until = max((len(self.ids) if allowed[i].stop is None else allowed[i].stop for i in whole), default=0)
            products = dict(zip(whole, q[part][whole] @ self.v[:until].T, strict=True)) if until else {}
            for i, a in enumerate(allowed):
                own = int(ids[at + i])
                scores, found = _best(*((products[i], self.ids[:until]) if i in products else (self.v[a] @ q[at + i], self.ids[a])), own, k)
                for score, vec_id in zip(scores.tolist(), found.tolist(), strict=True):
                    yield own, vec_id, int(score)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best of each query in each bucket it is sent to: ``query_id``, ``vec_id``, ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, bucket = None, [], None
        for batch in batches:
            columns = {c: batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "query", "vec_id", "norm", "least")}
            v = batch["v"]
            matrix = v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), -1).astype(np.float64)
            turns = np.flatnonzero(np.diff(columns["bucket"]) | np.diff(columns["query"].astype(np.int8))) + 1
            found: list[tuple[int, int, int]] = []
            for a, b in zip([0, *turns], [*turns, len(v)], strict=True):
                if columns["bucket"][a] != number:
                    number, parts, bucket = columns["bucket"][a], [], None
                if not columns["query"][a]:
                    parts.append((columns["vec_id"][a:b], matrix[a:b], columns["norm"][a:b]))
                elif parts or bucket:
                    if bucket is None:
                        bucket, parts = _Bucket(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
                    found += bucket.search(columns["vec_id"][a:b], matrix[a:b], columns["norm"][a:b], columns["least"][a:b], k)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], [], []))], ["query_id", "vec_id", "score"])

    # A bucket with many queries is copied, so that every task gets about BUCKET queries at most.
    copies = queries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BUCKET).cast("int").alias("copies"))
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    held = vectors.join(copies, "bucket").select("bucket", copy, F.lit(False).alias("query"), "vec_id", "norm", F.lit(0.0).alias("least"), "v")
    asked = queries.join(copies, "bucket").withColumn("copy", F.pmod(F.xxhash64("vec_id"), F.col("copies")).cast("int"))
    both = held.unionByName(asked.select("bucket", "copy", F.lit(True).alias("query"), "vec_id", "norm", "least", "v"))
    both = both.withColumn("bucket", F.xxhash64("bucket", "copy")).drop("copy")
    # Each bucket's vectors come before its queries, which then pass by batch after batch.
    return both.repartition("bucket").sortWithinPartitions("bucket", "query").mapInArrow(run, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` comes from ``integer_vectors``, with unique ids; ``is_query`` is an
    SQL condition on ``vec_id``. A query is no candidate for itself; ties go to the
    smaller id; queries with fewer than k candidates get them all. Components that
    a shorter vector lacks count as 0, so an empty vector has the product 0 with all.

    Vectors are range-partitioned by norm into buckets. Every query first meets
    the bucket of the longest vectors, whose k-th best score is a floor. It then
    visits only buckets long enough to reach that floor. There, the floor sets a
    local cosine threshold: a high one looks up vectors by the query's largest
    coordinate, a low one takes those that are long enough. Products decide.
    """
    count, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    missing = F.array_repeat(F.lit(0).cast("bigint"), max(1, width) - F.size("v"))
    vectors = vectors.withColumn("v", F.concat("v", missing))
    buckets = max(1, -(-count // BUCKET))
    placed = vectors.repartitionByRange(buckets, F.col("norm").desc(), "vec_id").withColumn("bucket", F.spark_partition_id())
    placed = checkpointed(placed)
    longest = placed.groupBy("bucket").agg(F.max("norm").alias("norm")).orderBy("bucket").collect()  # a row for each BUCKET vectors
    if not longest:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries = placed.where(is_query).drop("bucket")
    top = longest[0]["bucket"]
    first = checkpointed(_ranked(_search(placed.where(F.col("bucket") == top), queries.withColumns({"bucket": F.lit(top), "least": F.lit(0.0)}), k), k))
    floor = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    others = F.array(*(F.struct(F.lit(r["bucket"]).alias("bucket"), F.lit(r["norm"]).alias("longest")) for r in longest[1:]))
    found = first.drop("rank")
    if len(longest) > 1:
        sent = (
            queries.join(floor, "vec_id", "left")
            .fillna(0.0, ["least"])
            .withColumn("to", F.explode(F.filter(others, lambda b: (F.col("least") <= 0) | (b["longest"] * F.col("norm") * (1 + 1e-9) >= F.col("least")))))
            .select("vec_id", "norm", "v", "least", "to.bucket")
        )
        found = found.unionByName(_search(placed.where(F.col("bucket") != top), sent, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")

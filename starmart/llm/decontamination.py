"""Find benchmark items inside documents: size-partitioned MinHash containment search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import lower_ascii, row_key, word_array

#: Shingle hashes of benchmark items that may be broadcast: 8 bytes each, 128 MB in all.
BROADCAST_SHINGLES = 1 << 24


def _starts(words: Column, n: int) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1)))


def _shingle(words: Column, start: Column, n: int) -> Column:
    return F.xxhash64(F.slice(words, start, n))


def benchmark_sketches(benchmark: DataFrame, shingle_words: int, containment: float, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The MinHash sketch of each item, one row per sketch value, beside all of the item's shingles.

    Items are partitioned by the binary magnitude of their shingle count. All
    items of a partition get a sketch of the same length: so many of their
    smallest hashes that a document holding the wanted share of the largest
    item's shingles must hold one of them. No true match is missed.
    """
    words = word_array(lower_ascii(F.col(text)))
    shingles = F.array_sort(F.array_distinct(F.transform(_starts(F.col("words"), shingle_words), lambda i: _shingle(F.col("words"), i, shingle_words))))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    length = (largest - F.ceil(F.lit(containment) * largest) + 1).cast("int")
    return (
        benchmark.select(F.col(item_id).alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.least(F.size("words"), F.lit(shingle_words)).alias("length"), shingles.alias("shingles"))
        .select("item_id", "length", "shingles", F.explode(F.slice("shingles", F.lit(1), length)).alias("h"))
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.75,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``row``, ``doc_id``, ``item_id``, ``containment``.

    A match holds at least ``containment`` of the item's distinct shingles of
    ``shingle_words`` words, A to Z lower-cased. An item of fewer words is one
    shingle of its own length, and matches documents with all its words in a
    row. Null and blank texts and items match nothing.

    Sketches go to every task if they are small. Otherwise only hashes meet in a
    shuffle, and texts are compared for the pairs that share one.
    """
    sketches = benchmark_sketches(benchmark, shingle_words, containment).dropDuplicates()
    size, short = sketches.agg(F.sum(F.size("shingles") + 4), F.collect_set(F.when(F.col("length") < shingle_words, F.col("length")))).first()
    words = F.col("words")

    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        row_key(F.col(doc_id), F.col(text)).alias("row"),
        word_array(lower_ascii(F.col(text))).alias("words"),
    ).where(F.size("words") > 0)

    def hashed(n: int) -> DataFrame:
        """The hash of every run of n words."""
        runs = texts.select("doc_id", "row", "words", F.explode(_starts(words, n)).alias("i"))
        return runs.select("doc_id", "row", "words", _shingle(words, F.col("i"), n).alias("h"))

    small = (size or 0) <= BROADCAST_SHINGLES
    long = sketches.where(F.col("length") == shingle_words)
    if small:
        pairs = hashed(shingle_words).join(F.broadcast(long), "h")
    else:
        items = long.withColumn("item", F.xxhash64("item_id", "shingles"))
        meeting = hashed(shingle_words).select("row", "h").join(items.select("h", "item"), "h").select("row", "item").distinct()
        pairs = meeting.join(texts.dropDuplicates(["row"]), "row").join(items.drop("h").dropDuplicates(["item"]), "item")
    shingles = F.transform(_starts(words, shingle_words), lambda i: _shingle(words, i, shingle_words))
    held = F.size(F.array_intersect("shingles", shingles)) / F.size("shingles")
    found = [pairs.select("row", "doc_id", "item_id", held.alias("containment"))]
    for n in sorted(short):  # the one shingle that a short item has decides
        items = sketches.where(F.col("length") == n).select("h", "item_id")
        runs = hashed(n).select("row", "doc_id", "h").join(F.broadcast(items) if small else items, "h")
        found.append(runs.select("row", "doc_id", "item_id", F.lit(1.0).alias("containment")))
    return (
        reduce(DataFrame.unionAll, found)
        .groupBy("row", "doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))  # an aggregate keeps the exact check out of the join's own condition
        .where(F.col("containment") >= containment)
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = benchmark_matches(docs, benchmark, doc_id=doc_id, text=text).select("row").distinct()
    packed = docs.select(row_key(F.col(doc_id), F.col(text)).alias("row"), F.struct(*docs.columns).alias("document"))
    return packed.join(found, "row", "left_anti").select("document.*")

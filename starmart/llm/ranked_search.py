"""The best documents for each query text, by the words they share.

Every task keeps its documents as a tree. A document's vector holds only words that
some query has, the most frequent word of the corpus first, so documents share the
start of their paths. For a part of the tree, the highest count of each word and the
smallest length bound every score inside it. The search goes depth first and leaves
out, for each query, the parts whose bound can't reach that query's best scores so far.

A word is a run of ASCII letters, ASCII digits and any non-ASCII characters; A to Z
are lower-cased. With N documents that have words, their mean length L / N, and df
documents holding a word, the word weighs floor(1000 * ln((2 N + 2) / (2 df + 1))), and
adds weight * (10^9 tf div (1000 tf + 8 m)) to a document of n words that has it tf times,
where m = 10 + (90 n N) div L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tables import checkpointed, corpus_counts
from starmart.llm.text import Words, hash_words, lower_ascii, split_words, steps

NO_TERM = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Queries, and words of queries, that one pass over the documents looks for. More queries take more passes.
QUERIES, QUERY_TERMS = 256, 1 << 14

#: Entries of document vectors that one tree holds, and documents that are scored together at its ends.
TREE_ENTRIES, LEAF = 1 << 22, 32

_IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_TERM_BYTES = np.where(_IN_TERM, np.arange(256), 32).astype(np.uint8)
_PAIR = np.dtype([("term", "<i4"), ("tf", "<i4")])
_LAST_ID = np.iinfo(np.int64).max


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query; equal scores go to the smaller ``doc_id``.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``. ``docs`` has an integer ``doc_id`` and ``text``,
    ``queries`` has ``query_id`` and ``text``; other columns are ignored. Each word of a query counts once, and rows
    with the same ``query_id`` are one query. Null, empty and wordless texts match nothing. A repeated document row is
    a document of its own.

    The texts are read once for every QUERIES queries. Beside one text, a task holds one tree, whatever the corpus size.
    """
    terms = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(f"([^{NO_TERM}]+)"), F.lit(1))
    items = queries.select(F.col(query_id).alias("query"), F.explode(F.array_distinct(terms)).alias("term"))
    items = items.groupBy("query").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    n, pairs = items.agg(F.count(F.lit(1)), F.sum(F.size("terms"))).first()
    passes = max(1, -(-n // QUERIES), -(-(pairs or 0) // QUERY_TERMS))
    part = F.pmod(F.xxhash64("query"), F.lit(passes))
    found = reduce(DataFrame.unionAll, [_one_pass(docs, items.where(part == i), k) for i in range(passes)])
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of every task for some queries."""
    spark, rows = docs.sparkSession, items.orderBy("query").collect()
    terms = sorted({t for row in rows for t in row.terms})
    keys = hash_words(_terms(pa.array(terms, pa.string())))
    order = np.argsort(keys)
    keys, number = keys[order], {terms[j]: i for i, j in enumerate(order)}
    asked = np.array([(number[t], i) for i, row in enumerate(rows) for t in row.terms], np.int32).reshape(-1, 2)

    vectors = checkpointed(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_vectors_of(keys), "doc_id bigint, size bigint, entries binary")
    )
    counts = corpus_counts(vectors, len(keys) + 2, _count)
    df, with_terms, words = counts[:-2], int(counts[-2]), int(counts[-1])
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * int(c) + 1))) for c in df], np.int64)
    frequent = np.argsort(-df, kind="stable")  # from the place in a path to the word
    place = np.empty(len(df), np.int32)
    place[frequent] = np.arange(len(df), dtype=np.int32)
    asked[:, 0] = place[asked[:, 0]]
    weight = weight[frequent]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = np.zeros((len(weight), len(rows)))
        holds[asked[:, 0], asked[:, 1]] = 1
        best = _Best(len(rows), k)
        for ids, sizes, starts, entries in _trees(batches):
            lengths = 10 + 90 * sizes * with_terms // max(words, 1)
            _search(_Tree(ids, lengths, starts, place[entries["term"]], entries["tf"]), weight, holds, best)
        query, slot = np.nonzero(best.scores > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(best.ids[query, slot]), pa.array(best.scores[query, slot])], ["number", "doc_id", "score"]
        )

    names = T.StructType([T.StructField("number", T.IntegerType()), items.schema["query"]])
    names = spark.createDataFrame([(i, row["query"]) for i, row in enumerate(rows)], names)
    found = vectors.where(F.length("entries") > 0).mapInArrow(search, "number int, doc_id bigint, score bigint")
    return found.join(F.broadcast(names), "number").select("query", "doc_id", "score")  # QUERIES names or so


def _terms(texts: pa.Array) -> Words:
    """The lower-cased words of every text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(_TERM_BYTES[np.frombuffer(data or b"", np.uint8)])
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, data], offset=texts.offset), lower=True)


def _vectors_of(keys: np.ndarray):
    """A task that keeps of each text its number of words, and how often it has each word of ``keys``."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = _terms(batch["text"])
            sizes = np.diff(words.first)
            hashes = hash_words(words)
            term = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[term] == hashes if len(keys) else np.zeros(len(hashes), bool)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            found, tf = np.unique(row[known] * max(len(keys), 1) + term[known], return_counts=True)
            entries = np.empty(len(found), _PAIR)
            entries["term"], entries["tf"] = found % max(len(keys), 1), tf
            ends = np.searchsorted(found, np.arange(batch.num_rows + 1) * max(len(keys), 1)) * _PAIR.itemsize
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), packed], ["doc_id", "size", "entries"])

    return vectors


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some vectors, and where each vector starts."""
    starts = np.concatenate(([0], np.cumsum(pc.binary_length(batch["entries"]).to_numpy(zero_copy_only=False)))) // _PAIR.itemsize
    return np.frombuffer(b"".join(batch["entries"].to_pylist()), _PAIR), starts.astype(np.int64)


def _count(table: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add up the documents holding each word, the documents with words, and all words."""
    sizes = batch["size"].to_numpy()
    table[:-2] += np.bincount(_entries(batch)[0]["term"], minlength=len(table) - 2)
    table[-2:] += (np.count_nonzero(sizes), sizes.sum())


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors of many batches, joined until they fill a tree."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TREE_ENTRIES * _PAIR.itemsize:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    batch = pa.Table.from_batches(held).combine_chunks().to_batches()
    parts = [_entries(b) for b in batch]
    at = np.cumsum([0, *(len(e) for e, _ in parts)])
    starts = np.concatenate([s[:-1] + a for (_, s), a in zip(parts, at, strict=False)] + [at[-1:]])
    columns = [np.concatenate([b[c].to_numpy() for b in batch]) for c in ("doc_id", "size")]
    return *columns, starts, np.concatenate([e for e, _ in parts])


class _Tree:
    """Documents in the order of their paths, so that every part of the tree is a range of them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        row = np.repeat(np.arange(len(ids)), np.diff(starts))
        along = np.lexsort((terms, row))  # each document's most frequent word first
        terms, tf = terms[along], tf[along]
        raw = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda d: raw[4 * starts[d] : 4 * starts[d + 1]]), np.int64)
        sizes = np.diff(starts)[order]
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        entry = np.repeat(starts[order] - self.starts[:-1], sizes) + np.arange(len(terms))
        self.ids, self.lengths, self.terms, self.tf = ids[order], lengths[order], terms[entry], tf[entry].astype(np.int64)

    def path(self, doc: int) -> np.ndarray:
        return self.terms[self.starts[doc] : self.starts[doc + 1]]

    def parts(self, low: int, high: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """Cut a range where paths part; neighbours with few documents stay together."""
        first, last = self.path(low), self.path(high - 1)
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:shared] != last[depth:shared])
        depth = depth + int(differ[0]) if len(differ) else shared
        longer = low + int(np.searchsorted(np.diff(self.starts[low : high + 1]) > depth, True)) if len(last) > depth else high
        cuts = [low]
        if longer < high:  # documents whose path ends here come first
            step = self.terms[self.starts[longer:high] + depth]
            cuts += [longer] * (longer > low) + (longer + 1 + np.flatnonzero(step[1:] != step[:-1])).tolist()
        else:
            cuts += range(low + LEAF, high, LEAF)  # copies
        cuts.append(high)
        at = 0
        while at < len(cuts) - 1:
            to = at + 1
            while to < len(cuts) - 1 and cuts[to + 1] - cuts[at] <= LEAF:
                to += 1
            yield cuts[at], cuts[to], depth
            at = to


class _Best:
    """The best documents of each query so far, the worst of them last."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), _LAST_ID)

    def beaten(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether a document of such a score and id would be among the best."""
        worst = self.scores[queries, -1]
        return (scores > worst) | ((scores == worst) & (scores > 0) & (ids < self.ids[queries, -1]))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of some documents, one row for each query."""
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=-1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


def _gain(weight: np.ndarray, tf: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))


def _search(tree: _Tree, weight: np.ndarray, holds: np.ndarray, best: _Best) -> None:
    """Search a tree for all queries at once; each query leaves the parts that are of no use to it.

    Sums of gains stay below 2 ** 53, so doubles add them exactly.
    """
    todo = [(0, len(tree.ids), 0, np.arange(holds.shape[1]))]
    most = np.zeros(len(weight), np.int64)
    while todo:
        low, high, depth, queries = todo.pop()
        a, b = tree.starts[low], tree.starts[high]
        terms, tf = tree.terms[a:b], tree.tf[a:b]
        np.maximum.at(most, terms, tf)
        inside = np.unique(terms) if b - a < len(most) else np.flatnonzero(most)
        gains = _gain(weight[inside], most[inside], tree.lengths[low:high].min())
        most[inside] = 0
        bound = (gains.astype(np.float64) @ holds[np.ix_(inside, queries)]).astype(np.int64)
        queries = queries[best.beaten(queries, bound, tree.ids[low:high].min())]
        if not len(queries):
            continue
        if high - low > LEAF:
            todo += [(*part, queries) for part in tree.parts(low, high, depth)][::-1]
            continue
        gains = _gain(weight[terms], tf, np.repeat(tree.lengths[low:high], np.diff(tree.starts[low : high + 1])))
        each = gains.astype(np.float64)[:, None] * holds[np.ix_(terms, queries)]
        scores = np.add.reduceat(each, tree.starts[low:high] - a, axis=0).astype(np.int64).T
        ids = tree.ids[low:high]
        useful = best.beaten(queries[:, None], scores, ids[None, :]).any(axis=1)
        if useful.any():
            best.add(queries[useful], scores[useful], ids)

"""Groups of near-duplicate documents: an exact similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.signature_tree import maybe_similar_sets, similar_sets, sketch
from starmart.llm.tables import corpus_counts, filter_of, may_hold, stored
from starmart.llm.text import Words, hash_runs, hash_words, mix, row_key, split_words, steps

#: Hashed counters of how many texts hold a shingle.
_COUNTERS = 1 << 24
#: Sets that one tree holds; larger groups are joined block by block.
BLOCK = 4096
#: Each size class of sets is so many times the one before.
_CLASS = 1.2
_BYTES = 5  # of each shingle hash that groups are compared by
#: Odd factors that order the shingles in ways of their own; each two of them give one band.
_ORDERS = np.random.default_rng(5).integers(1, 2**63, 10, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; a text of fewer words is one shingle, a text without words has none."""
    hashes = hash_words(words)
    runs = hash_runs(hashes, length)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        elif b > a:
            yield hash_runs(hashes[a:b], b - a)
        else:
            yield runs[:0]


def _set_key(shingles: np.ndarray) -> int:
    """One number for the whole set: its size class in the high bits, then a hash of its content."""
    whole = np.bitwise_xor.reduce(mix(shingles), keepdims=True) + shingles.sum(keepdims=True)
    return int(np.log(len(shingles)) / np.log(_CLASS)) << 56 | int(mix(whole)[0] >> np.uint64(8))


def _prefix(shingles: np.ndarray, rarity: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest shingles of a set: two sets that are similar enough have one of these in common."""
    key = rarity[(shingles & np.uint64(_COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(48) | shingles >> np.uint64(16)
    length = len(key) - int(np.ceil(similarity * len(key) - 1e-9)) + 1
    return np.sort(key)[:length]


def _bands(shingles: np.ndarray) -> np.ndarray:
    """Five hashes of a set; sets with three quarters of their shingles in common nearly always share one, others rarely."""
    least = np.array([(shingles * factor).min() for factor in _ORDERS])
    return mix(least[::2] * _ORDERS[0] + least[1::2] + np.arange(len(least) // 2, dtype=np.uint64))


def _without_covered(members: DataFrame) -> DataFrame:
    """Leave out groups whose members all belong to one other group as well: that of their first member's smallest group."""
    parents = members.where("group != set").groupBy("set").agg(F.min("group").alias("parent")).withColumnRenamed("set", "group")
    there = members.select(F.col("group").alias("parent"), "set", F.lit(True).alias("there"))
    covered = (
        members.join(parents, "group")
        .join(there, ["parent", "set"], "left")
        .groupBy("group")
        .agg(F.count_if(F.col("there").isNull()).alias("missing"))
        .where("missing = 0")
    )
    return stored(members.join(covered, "group", "left_anti"))


def _by_group(members: DataFrame, contents: DataFrame) -> DataFrame:
    """The members of each group with their ``contents``, one group after the other within a partition, smallest set first.

    Groups of over BLOCK sets are cut into blocks, and each pair of blocks is a group of its own.
    """
    blocks = members.groupBy("group").count().select("group", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    placed = members.join(blocks, "group").select("set", F.explode(pairs).alias("pair"), "group").select("set", F.xxhash64("group", "pair").alias("name"))
    return placed.join(contents, "set").repartition("name").sortWithinPartitions("name", "set")


def _linked_within(grouped: DataFrame, column: str, find: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Link each set of a group to the one that ``find`` names: ``a``, ``b``; sets linked to themselves are left out.

    ``find`` gets the bytes in ``column`` of all sets of one group and returns a position for each.
    """

    def links(held: list[int], packed: list[np.ndarray]) -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        return [(held[i], held[j]) for i, j in enumerate(find(packed).tolist()) if i != j]

    def table(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, packed = None, [], []
        for batch in batches:
            found: list[tuple[int, int]] = []
            for name, member, content in zip(batch["name"].to_pylist(), batch["set"].to_pylist(), batch[column], strict=True):
                if name != group:
                    found += links(held, packed)
                    group, held, packed = name, [], []
                held.append(member)
                packed.append(np.frombuffer(content.as_buffer(), np.uint8))
            yield table(found)
        yield table(links(held, packed))

    return grouped.mapInArrow(join, "a long, b long")


def _parted(members: DataFrame, sketches: DataFrame, find: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Part each group into those that ``find`` links by their ``sketch``: ``group``, ``set``.

    Each new group is named by its smallest set. A group that covers another then
    has the smaller name, so no two groups can each be left out for the other.
    """
    linked = _linked_within(_by_group(members, sketches), "sketch", find)
    return linked.select(F.col("b").alias("group"), F.explode(F.array("a", "b")).alias("set")).distinct()


def _likely_clusters(sets: DataFrame, sketches: DataFrame, find: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Join sets that share one of their ``bands`` and that ``find`` links by their ``sketch``: ``set``, ``cluster``.

    A cluster is named by its smallest set, which has no row of its own.
    """
    banded = sets.select("set", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("set").alias("group"), F.count("*").alias("sets")).where("sets > 1").select("band", "group")
    members = stored(banded.join(met, "band").select("group", "set").distinct())
    clusters = connected_components(_linked_within(_by_group(members, sketches), "sketch", find))
    return clusters.select(F.col("node").alias("set"), F.col("component").alias("cluster"))


def near_duplicate_groups(docs: DataFrame, length: int = 5, similarity: float = 0.75, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``row``, ``doc_id``, ``n_shingles``, ``component_id``.

    Documents are linked if the Jaccard similarity of their sets of ``length``-word
    shingles, A to Z lower-cased, reaches ``similarity``. ``component_id`` is
    the smallest id that links lead to. Texts without words are linked to none.

    Documents with equal sets count as one set. Most copies meet early, by a few
    hashes of their sets, and form clusters. Two similar sets also share one of
    their rarest shingles, so sets that share one meet in a group, named by its
    smallest member, unless they are in one cluster already or their sizes are too
    far apart. A signature tree over small bitmaps of the sets parts those that cannot
    be similar, such as texts that share a passage alone. A second tree over the
    whole sets of each cluster and group then finds the links.
    """
    rows = docs.select(row_key(F.col(doc_id), F.col(text)).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in steps([batch]):
            sets = list(_shingle_sets(split_words(part["text"], lower=True), length))
            if sets:
                np.add.at(table, (np.concatenate(sets) & np.uint64(_COUNTERS - 1)).astype(np.int64), 1)

    rarity = corpus_counts(rows.select("text"), _COUNTERS, add)
    rarity //= int(rarity.mean()) // 2**12 + 1
    rarity = np.minimum(rarity, 2**16 - 1, out=rarity).astype(np.uint16)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in steps(batches):
            found, sizes, prefixes, bands, sketches = [], [], [], [], []
            for row, shingles in zip(part["row"].to_pylist(), _shingle_sets(split_words(part["text"], lower=True), length), strict=True):
                key = _set_key(shingles) if len(shingles) else row
                new = len(shingles) and key not in seen
                prefixes.append(_prefix(shingles, rarity, similarity) if new else shingles[:0])
                bands.append(_bands(shingles).view(np.int64) if new else None)
                sketches.append(len(shingles).to_bytes(8, "little") + sketch(shingles) if new else None)
                found.append(key)
                sizes.append(len(shingles))
                if len(seen) < 1_000_000:
                    seen.add(key)
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(prefixes).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part["row"], part["doc_id"], pa.array(found, pa.int64()), pa.array(sizes, pa.int64()), lists, pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["row", "doc_id", "set", "n_shingles", "keys", "bands", "sketch"],
            )

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b[x].to_numpy() for x in ("key", "set", "cluster")] for b in batches if b.num_rows]  # three numbers for each row of a shuffle partition
        if not parts:
            return
        key, member, cluster = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((member, key))
        key, member, cluster = key[order], member[order], cluster[order]
        apart = (member[1:] >> 56) - (member[:-1] >> 56) > np.log(1 / similarity) / np.log(_CLASS) + 1  # too different in size
        at = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | apart)))
        sizes = np.diff(np.append(at, len(key)))
        first = np.repeat(member[at], sizes)
        more = np.repeat(np.maximum.reduceat(cluster, at) != np.minimum.reduceat(cluster, at), sizes)  # a cluster's own sets meet in any case
        pairs = np.unique(np.stack([first[more], member[more]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["group", "set"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    sets = stored(rows.mapInArrow(keys, f"row long, doc_id {kind}, set long, n_shingles long, keys array<long>, bands array<long>, sketch binary"))
    distinct = sets.where("sketch is not null").select("set", "keys", "bands", "sketch").dropDuplicates(["set"])
    sketches = distinct.select("set", "sketch")

    def maybe_linked(packed: list[np.ndarray]) -> np.ndarray:
        words = [np.frombuffer(p.tobytes(), np.uint64) for p in packed]  # the size of the set, then its bitmap
        return maybe_similar_sets([w[1:] for w in words], np.array([int(w[0]) for w in words]), similarity)

    clusters = _likely_clusters(distinct, sketches, maybe_linked)
    keyed = distinct.select("set", "keys").join(clusters, "set", "left").select("set", F.coalesce("cluster", "set").alias("cluster"), F.explode("keys").alias("key"))
    shared = keyed.repartition("key").mapInArrow(groups, "group long, set long")
    across = _parted(_without_covered(stored(shared.distinct())), sketches, maybe_linked)
    within = clusters.select(F.col("cluster").alias("group"), F.explode(F.array("set", "cluster")).alias("set"))
    members = _without_covered(stored(within.unionByName(across).distinct()))
    wanted = filter_of(members, "set")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in steps(batches):
            found, packed = [], []
            for shingles in _shingle_sets(split_words(part["text"], lower=True), length):
                if len(shingles) and (key := _set_key(shingles)) not in seen and may_hold(wanted, np.array([key])).all():
                    found.append(key)
                    packed.append(shingles.view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes())
                    if len(seen) < 1_000_000:
                        seen.add(key)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(packed, pa.binary())], ["set", "shingles"])

    def linked(packed: list[np.ndarray]) -> np.ndarray:
        tokens = np.zeros((sum(map(len, packed)) // _BYTES, 8), np.uint8)
        tokens[:, :_BYTES] = np.concatenate(packed).reshape(-1, _BYTES)
        return similar_sets(tokens.view(np.uint64).reshape(-1), np.array([len(p) // _BYTES for p in packed]), similarity)

    texts = rows.select("text").mapInArrow(contents, "set long, shingles binary").dropDuplicates(["set"])
    links = _linked_within(_by_group(members, texts), "shingles", linked)
    grouped = connected_components(links)

    named = sets.drop("keys", "bands", "sketch").join(grouped.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component").select("row", "doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, length: int = 5, similarity: float = 0.75) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Documents without words stay, and so do those without an id that are in no
    group with one. Of rows that repeat whole, one stays.
    """
    groups = near_duplicate_groups(docs, length, similarity)
    kept = groups.where("n_shingles = 0 or doc_id <=> component_id").select("row").distinct()
    packed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.struct(*docs.columns).alias("document"))
    return packed.join(kept, "row").dropDuplicates(["row"]).select("document.*")

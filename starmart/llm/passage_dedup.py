"""Remove passages that repeat anywhere, by parsing documents into factors of an indexed corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import filter_of, may_hold
from starmart.llm.text import Words, hash_runs, hash_words, row_key, split_words, steps

#: Words of the short runs whose smallest hash stands for a window.
SEED = 8
_MOST = 32  # windows in one row of the index


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    have = 1
    while have * 2 <= length:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (length - have)], values[length - have :]) if length > have else values


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` words within one text: first word, hash, seed, and all seeds of the texts."""
    hashes = hash_words(words)
    seeds = hash_runs(hashes, SEED)
    if len(hashes) < length:
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, np.uint64), seeds
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
    return start, hash_runs(hashes, length)[start], _smallest(seeds, length - SEED + 1)[start], seeds


def _repeated_here(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether it occurs again among them, and whether it stands here for the first time."""
    _, first, which, n = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(values), bool)
    new[first] = True
    return n[which] > 1, new


def repeated_seeds(docs: DataFrame, length: int) -> np.ndarray:
    """A filter of the seeds that occur twice or more in all texts; equal windows have equal seeds."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            _, _, seed, every = _windows(split_words(part["text"]), length)
            values, n = np.unique(every, return_counts=True)
            seed = np.unique(seed)
            more = np.minimum(n[np.searchsorted(values, seed)], 2) if len(seed) else n[:0]
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(more.astype(np.int32))], ["seed", "n"])

    counted = docs.select("text").mapInArrow(seeds, "seed long, n int").groupBy("seed").agg(F.sum("n").alias("n"))
    return filter_of(counted.where("n > 1"), "seed")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` words whose words also start elsewhere: ``row``, ``first`` word, and ``mask``, a bit for each of 32 windows.

    ``docs`` has the columns ``row`` (its key) and ``text``. The index holds
    windows under their seed, neighbours with one seed in one row; only windows
    with a repeated seed enter it. Of windows that are equal within a task's
    step one is enough there, so a passage that a third of all documents share
    doesn't gather in one place.
    """
    seeds = repeated_seeds(docs, length)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            words = split_words(part["text"])
            start, window, seed, _ = _windows(words, length)
            keep = may_hold(seeds, seed)
            start, window, seed = start[keep], window[keep], seed[keep]
            if not len(start):
                continue
            again, new = _repeated_here(window)
            # Neighbours with one seed make a row, cut after 32 windows.
            turn = np.ones(len(start), bool)
            turn[1:] = (np.diff(start) != 1) | (seed[1:] != seed[:-1])
            place = np.arange(len(start)) - np.flatnonzero(turn)[np.cumsum(turn) - 1]
            turn |= place % _MOST == 0
            at = np.flatnonzero(turn)
            place %= _MOST
            known = np.add.reduceat(np.where(again, np.int64(1) << place, 0), at)
            asks = np.logical_or.reduceat(new, at)
            text = np.searchsorted(words.first, start[at], "right") - 1
            row = part["row"].to_numpy()[text]
            sizes = np.diff(np.append(at, len(start)))
            lists = np.concatenate(([0], np.cumsum(np.where(asks, sizes, 0)))).astype(np.int32)
            hashes = window[np.repeat(asks, sizes)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(asks, seed[at].view(np.int64), row)),
                    pa.array(row),
                    pa.array((start[at] - words.first[text]).astype(np.int32)),
                    pa.array(known),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(hashes)),
                ],
                ["seed", "row", "first", "mask", "windows"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            seed = batch["seed"].to_numpy()
            cut = int(np.searchsorted(seed, seed[-1])) if len(seed) else 0  # the last seed may go on in the next batch
            if cut:
                yield compared([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compared(waiting)

    def compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        lists = rows["windows"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        window = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        known = rows["mask"].to_numpy()
        _, which = np.unique(window, return_inverse=True)
        uses = np.bincount(which, 1 + (known[row] >> place & 1)) if len(window) else np.zeros(0)
        mask = known.copy()
        np.bitwise_or.at(mask, row, np.where(uses[which] > 1, np.int64(1) << place, 0) if len(window) else np.zeros(0, np.int64))
        some = mask != 0
        return pa.RecordBatch.from_arrays([pa.array(rows[c].to_numpy()[some]) for c in ("row", "first")] + [pa.array(mask[some])], ["row", "first", "mask"])

    indexed = docs.mapInArrow(index, "seed long, row long, first int, mask long, windows array<long>")
    return indexed.repartition("seed").sortWithinPartitions("seed").mapInArrow(compare, "row long, first int, mask long")


def drop_repeated_passages(docs: DataFrame, length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words of repeated windows: ``doc_id``, ``text``, ``n_words``, ``n_removed``, ``factors``.

    A window is ``length`` consecutive words of one document. It is repeated if
    its words also start anywhere else, in this document or another, all judged
    on the texts as they come. Each document is parsed from its start: a factor
    runs for as long as every window in it is found in the index, so it ends
    where the next word no longer continues any known window, and there the
    next factor may begin. ``factors`` holds their first word and their length.
    What is left is joined by single spaces. A null text has no words.
    """
    rows = docs.select(row_key(F.col(doc_id), F.col(text)).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = repeated_windows(rows.select("row", "text"), length).groupBy("row").agg(F.collect_set(F.struct("first", "mask")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            words = split_words(part["text"])
            data = words.data.tobytes()
            texts, removed, factors = [], [], []
            for i, marks in enumerate(part["found"].to_pylist()):
                starts, ends = (x[words.first[i] : words.first[i + 1]] for x in (words.starts, words.ends))
                change = np.zeros(len(starts) + 1, np.int64)
                for mark in marks or ():
                    at = mark["first"] + np.flatnonzero(mark["mask"] >> np.arange(_MOST) & 1)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0]))))
                texts.append(b" ".join([data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)]))
                removed.append(int(gone.sum()))
                factors.append([{"first": int(a), "words": int(b - a)} for a, b in edges.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(removed, pa.int64()),
                    pa.array(factors, pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))),
                ],
                ["doc_id", "text", "n_words", "n_removed", "factors"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, n_words long, n_removed long, factors array<struct<first: int, words: int>>"
    return rows.join(found, "row", "left").select("doc_id", "text", "found").mapInArrow(cut, schema)

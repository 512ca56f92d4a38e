"""Toxicity scores: a bidirectional gated recurrent network with attention pooling, in NumPy.

The network reads windows of words. Each word enters by what is known of the
word itself and of its letters: how much likelier the documents that hold them
are toxic. A document's score comes from its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import corpus_counts
from starmart.llm.text import Words, hash_words, split_words, steps, trigram_codes

_WORD_BITS, _LETTER_BITS = 18, 16
WINDOW, STRIDE = 32, 16
UNITS = 6
#: Documents at the usual rate of toxicity that each word's statistics begin with.
PRIOR = 5
#: Labelled documents that fit the network at most. Word and letter statistics come from all of them.
FIT_DOCUMENTS = 6000


class Evidence(NamedTuple):
    """Log odds that a document is toxic, against the usual odds, for each hashed word and trigram it holds."""

    words: np.ndarray
    letters: np.ndarray


class ToxicityModel(NamedTuple):
    evidence: Evidence
    network: dict[str, np.ndarray]
    scale: float
    offset: float


def _word_codes(words: Words) -> np.ndarray:
    return (hash_words(words) >> np.uint64(64 - _WORD_BITS)).astype(np.int64)


def _log_odds(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How much likelier a document with the word is toxic, drawn to 0 by PRIOR documents at the usual rate.

    counts and documents: of clean and toxic documents, those with the word and all.
    """
    usual = documents / documents.sum()
    seen = counts + PRIOR * usual[:, None]
    return np.log(seen[1] / seen[0] * usual[0] / usual[1]).astype(np.float32)


def learn_evidence(labelled: DataFrame) -> Evidence | None:
    """Word and trigram statistics of all labelled documents; columns ``text`` and ``toxic``. None if they don't hold both labels."""
    letters, words = (1 << _LETTER_BITS) + 1, 1 << _WORD_BITS
    tables = np.cumsum([0, 2 * words, 2 * letters, 2])

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in steps([batch]):
            found = split_words(part["text"], lower=True)
            toxic = part["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for codes, offsets, width, at in (
                (_word_codes(found), found.first, words, tables[0]),
                (trigram_codes(found, _LETTER_BITS), found.texts, letters, tables[1]),
            ):
                text, code = np.divmod(np.unique(np.repeat(np.arange(len(toxic)), np.diff(offsets)) * width + codes), width)
                table[at : at + 2 * width] += np.bincount(toxic[text] * width + code, minlength=2 * width)
            table[tables[2] :] += np.bincount(toxic, minlength=2)

    counts = corpus_counts(labelled.select("text", "toxic"), int(tables[-1]), add)
    by_word, by_letter, documents = (counts[a:b].reshape(2, -1) for a, b in zip(tables, tables[1:], strict=False))
    if not documents.all():
        return None
    return Evidence(_log_odds(by_word, documents[:, 0]), _log_odds(by_letter, documents[:, 0]) * (np.arange(letters) < letters - 1))


def window_inputs(words: Words, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of the texts, as (window, word, input), and the first window of each text.

    A window has WINDOW words and the next one begins STRIDE words later; the
    last is filled up with zeros. A text without words has one window of zeros.
    """
    counts = np.diff(words.first)
    inputs = np.zeros((len(words.starts) + 1, 3), np.float32)
    if len(words.starts):
        letters = evidence.letters[trigram_codes(words, _LETTER_BITS)]
        inputs[:-1, 0] = evidence.words[_word_codes(words)]
        inputs[:-1, 1] = np.maximum.reduceat(letters, words.starts)
        inputs[:-1, 2] = np.add.reduceat(letters, words.starts) / (words.ends - words.starts)
    windows = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    first = np.concatenate(([0], np.cumsum(windows)))
    text = np.repeat(np.arange(len(counts)), windows)
    start = words.first[text] + (np.arange(first[-1]) - first[text]) * STRIDE
    at = start[:, None] + np.arange(WINDOW)
    at = np.where(at < words.first[text + 1][:, None], at, len(words.starts))
    return inputs[at], first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, net: dict[str, np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
    """States of one direction after each word, as (word, window, unit)."""
    steps_ = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
    h = np.zeros((len(x), UNITS), np.float32)
    states = np.empty((x.shape[1], len(x), UNITS), np.float32)
    for t in steps_:
        given = x[:, t] @ net["w" + side] + net["b" + side]
        gates = _sigmoid(given[:, : 2 * UNITS] + h @ net["u" + side][:, : 2 * UNITS])
        z, r = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(given[:, 2 * UNITS :] + (r * h) @ net["u" + side][:, 2 * UNITS :])
        if keep is not None:
            keep.append((t, h, z, r, new))
        h = h + z * (new - h)
        states[t] = h
    return states


def network_logits(x: np.ndarray, net: dict[str, np.ndarray], keep: dict | None = None) -> np.ndarray:
    """The network's output for each window, before the logistic function."""
    kept = ([], []) if keep is not None else (None, None)
    states = np.concatenate([_read(x, net, "f", kept[0]), _read(x, net, "r", kept[1])], 2)
    attention = states @ net["a"]
    attention = np.exp(attention - attention.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("tn,tnk->nk", attention, states)
    if keep is not None:
        keep |= {"f": kept[0], "r": kept[1], "states": states, "attention": attention, "pooled": pooled}
    return pooled @ net["o"] + net["c"][0]


def _gradients(x: np.ndarray, y: np.ndarray, net: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    kept: dict = {}
    error = (_sigmoid(network_logits(x, net, kept)) - y) / len(y)
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    grad["o"], grad["c"][0] = kept["pooled"].T @ error, error.sum()
    pooled = error[:, None] * net["o"]
    states, attention = kept["states"], kept["attention"]
    match = np.einsum("tnk,nk->tn", states, pooled)
    weight = attention * (match - (attention * match).sum(0))
    grad["a"] = np.einsum("tn,tnk->k", weight, states)
    outer = attention[:, :, None] * pooled + weight[:, :, None] * net["a"]
    for side, part in (("f", outer[:, :, :UNITS]), ("r", outer[:, :, UNITS:])):
        u, carried = net["u" + side], 0.0
        for t, h, z, r, new in reversed(kept[side]):
            dh = part[t] + carried
            dnew = dh * z * (1 - new * new)
            back = dnew @ u[:, 2 * UNITS :].T
            dz, dr = dh * (new - h) * z * (1 - z), back * h * r * (1 - r)
            gates = np.concatenate([dz, dr], 1)
            grad["w" + side] += x[:, t].T @ np.concatenate([gates, dnew], 1)
            grad["b" + side] += np.concatenate([gates, dnew], 1).sum(0)
            grad["u" + side][:, : 2 * UNITS] += h.T @ gates
            grad["u" + side][:, 2 * UNITS :] += (r * h).T @ dnew
            carried = dh * (1 - z) + back * r + gates @ u[:, : 2 * UNITS].T
    return grad


def fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 400, batch: int = 256) -> dict[str, np.ndarray]:
    """Fit the network to labelled windows with the Adam method, both labels equally often."""
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = {"a": draw(2 * UNITS), "o": draw(2 * UNITS), "c": np.zeros(1, np.float32)}
    for side in "fr":
        net |= {"w" + side: draw(x.shape[2], 3 * UNITS), "u" + side: draw(UNITS, 3 * UNITS), "b" + side: np.zeros(3 * UNITS, np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    groups = [np.flatnonzero(y == label) for label in (0, 1)]
    for n in range(1, rounds + 1):
        pick = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        for k, g in _gradients(x[pick], y[pick], net).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net[k] = (net[k] - 0.02 * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel | None:
    """Learn from ``docs`` that have a label (``doc_id``, ``toxic``); None if they don't hold both labels.

    Word and letter statistics come from all of them. The network is fitted to
    about FIT_DOCUMENTS of each label at most, drawn by a hash of the id: from
    each the window with the strongest word, and from clean ones also their first
    window. A toxic document needs only one toxic window.

    Texts are shuffled once, for the statistics. Those that fit the network are found by their few labels.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    evidence = learn_evidence(docs.join(labels.hint("merge"), "doc_id"))
    if evidence is None:
        return None
    count = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, FIT_DOCUMENTS / count[1]).otherwise(FIT_DOCUMENTS / count[0])
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20))
    drawn = docs.join(F.broadcast(drawn), "doc_id")  # about 2 * FIT_DOCUMENTS labels

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            x, first = window_inputs(split_words(part["text"], lower=True), evidence)
            peak = x[:, :, 0].max(1)
            rows, labels = [], []
            for i, label in enumerate(part["toxic"].to_pylist()):
                best = first[i] + int(peak[first[i] : first[i + 1]].argmax())
                rows += [x[best].tobytes()] + [x[first[i]].tobytes()] * (label == 0)
                labels += [label] * (2 - label)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.int32())], ["x", "y"])

    windows = drawn.select("text", "toxic").mapInArrow(strongest, "x binary, y int").toArrow()
    x = np.frombuffer(b"".join(windows["x"].to_pylist()), np.float32).reshape(-1, WINDOW, 3)
    y = windows["y"].to_numpy().astype(np.float32)
    if len(set(y.tolist())) < 2:
        return None
    order = np.lexsort((x[:, 0, 0], x[:, :, 0].sum(1), y))  # rows arrive in any order, and reruns shall agree
    x, y = x[order], y[order]
    net = fit_network(x, y)
    # The best threshold between the two labels, and a slope that keeps scores apart.
    logits = network_logits(x, net)
    cuts = np.quantile(logits, np.linspace(0.001, 0.999, 999))
    good = [((logits > c) == (y == 1)).mean() for c in cuts]
    best = cuts[np.flatnonzero(good == np.max(good))]
    return ToxicityModel(evidence, net, 1.0, float((best[0] + best[-1]) / 2))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A score from 0 to 1 for every document: that of its most toxic window, over all windows of the whole text.

    Null and blank texts get the score of a window without words. Without a
    model, where the labels were all alike, every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            if model is None:
                scores = np.zeros(part.num_rows)
            else:
                x, first = window_inputs(split_words(part["text"], lower=True), model.evidence)
                logits = np.concatenate([network_logits(x[i : i + 4096], model.network) for i in range(0, len(x), 4096)])
                scores = _sigmoid(model.scale * (np.maximum.reduceat(logits, first[:-1]).astype(float) - model.offset))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")

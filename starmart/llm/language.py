"""Language identification: each document as a mixture of languages, found by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.tables import corpus_counts
from starmart.llm.text import Words, split_words, steps, trigram_codes

UNKNOWN = "und"
_BITS = 16
_ROUNDS = 12
#: Log-likelihood that one more language must add for each unit of log(words).
PENALTY = 3.0


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # of each trigram code in each language; zero for white space


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram likelihoods of each language, from all labelled texts."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    place = {x: i for i, x in enumerate(languages)}
    width = (1 << _BITS) + 1

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in steps([batch]):
            words = split_words(part["text"], lower=True)
            which = np.array([place[x] for x in part["lang"].to_pylist()], np.int64)
            codes = trigram_codes(words, _BITS) + np.repeat(which, np.diff(words.texts)) * width
            table += np.bincount(codes, minlength=len(table))

    if not languages:
        return LanguageModel([], np.zeros((width, 0), np.float32))
    counts = corpus_counts(labelled, width * len(languages), add).reshape(len(languages), width)[:, :-1] + 0.5
    found = np.log(counts / counts.sum(1, keepdims=True)).T
    return LanguageModel(languages, np.vstack([found, np.zeros(len(languages))]).astype(np.float32))


def _mixtures(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, from its words' likelihoods, with some languages allowed."""
    counts = np.diff(first)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(_ROUNDS):
        joint = likelihood * np.repeat(shares, counts, 0)
        whole = np.maximum(joint.sum(1), 1e-30)
        shares = np.add.reduceat(joint / whole[:, None], first[:-1]) / counts[:, None]
    whole = np.maximum((likelihood * np.repeat(shares, counts, 0)).sum(1), 1e-30)
    return shares, np.add.reduceat(np.log(whole), first[:-1])


def language_shares(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each text's words by language: of the chosen set of languages, and of all languages.

    Each word comes from one language, with the likelihood of its trigrams. The
    set is the strongest language, or the strongest two and so on: the one with
    the largest log-likelihood, less PENALTY times log(words) for each
    language. A text without words has no share in any.
    """
    chosen = np.zeros((len(words.first) - 1, len(model.languages)))
    free = chosen.copy()
    full = np.flatnonzero(np.diff(words.first))
    if not len(full) or not model.languages:
        return chosen, free
    per_word = np.add.reduceat(model.log_likelihood[trigram_codes(words, _BITS)], words.starts)
    per_word -= per_word.max(1, keepdims=True)
    likelihood = np.exp(per_word)
    first = np.append(words.first[full], words.first[-1])
    counts = np.diff(first)
    price = PENALTY * np.log(1 + counts)

    alone = np.add.reduceat(per_word, first[:-1])
    best = alone.max(1) - price
    chosen[full, alone.argmax(1)] = 1
    free[full], limit = _mixtures(likelihood, first, np.ones(alone.shape))
    mixed = np.flatnonzero(limit - 2 * price > best)  # no smaller set is likelier than all languages together
    rank = np.argsort(np.argsort(-free[full], 1, kind="stable"), 1)
    rows = np.isin(np.arange(len(full)), mixed).repeat(counts)
    inner = np.concatenate(([0], np.cumsum(counts[mixed])))
    for k in range(2, len(model.languages) + 1 if len(mixed) else 0):
        shares, score = _mixtures(likelihood[rows], inner, (rank[mixed] < k).astype(float))
        score -= price[mixed] * k
        better = score > best[mixed]
        chosen[full[mixed[better]]], best[mixed[better]] = shares[better], score[better]
    return chosen, free


def identify_languages(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The language of every document: the columns ``keep``, ``lang_pred``, ``score`` and ``languages``, the shares of the chosen set.

    ``lang_pred`` is the language with the largest share, the first in order on
    a tie; ``und`` with score 0 if the text is null or has no letter, or if the
    model knows no language. ``score`` is its share with all languages allowed.
    """
    names = model.languages

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, "_text"):
            chosen, free = language_shares(split_words(part["_text"], lower=True), model)
            letters = part["_letters"].to_numpy(zero_copy_only=False)
            known = (chosen.sum(1) > 0) & letters if names else np.zeros(len(letters), bool)
            best = chosen.argmax(1) if names else np.zeros(len(letters), int)
            shares = [[{"lang": names[j], "share": float(row[j])} for j in np.flatnonzero(row)] if k else [] for row, k in zip(chosen, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part[c] for c in keep),
                    pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                    pa.array([float(free[i, b]) if k else 0.0 for i, (b, k) in enumerate(zip(best, known, strict=True))], pa.float64()),
                    pa.array(shares, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
                ],
                [*keep, "lang_pred", "score", "languages"],
            )

    rows = docs.select(*keep, F.col(text).alias("_text"), has_letters(F.col(text)).alias("_letters"))
    found = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(found)])
    return rows.mapInArrow(identify, schema)

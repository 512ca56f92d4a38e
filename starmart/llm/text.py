"""Words of whole texts: as Spark columns, and as NumPy arrays inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Lower-casing touches A to Z only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Text bytes that one step of an Arrow task holds as arrays; one longer text is a step of its own.
STEP_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8, so few factors of two divide _BASE - 1
_SEGMENT = 1 << 14


def lower_ascii(text: Column) -> Column:
    """The text with A to Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def word_array(text: Column) -> Column:
    """All words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's content: rerun or recomputed rows keep it, and equal rows share it."""
    return F.xxhash64(*columns)


class Words(NamedTuple):
    """The words of some texts, as flat arrays."""

    data: np.ndarray  # all bytes of the texts, one text after the other
    texts: np.ndarray  # offset of each text in data, and the end
    starts: np.ndarray  # offset of each word in data
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            until = np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")
            until = max(at + 1, int(until))
            yield batch.slice(at, until - at)
            at = until


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; a null text has none."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[:-1][np.diff(at) > 0]  # a word ends with its text
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, at, starts, ends, np.searchsorted(starts, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_powers.kept[0]):
        inverse = pow(_BASE, -1, 2**64)
        _powers.kept = tuple(
            np.concatenate(([np.uint64(1)], np.cumprod(np.full(max(n, 2 * _SEGMENT) - 1, b, np.uint64)))) for b in (_BASE, inverse)
        )
    return _powers.kept


_powers.kept = (np.zeros(0, np.uint64),) * 2


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    out = np.empty(len(words.starts), np.uint64)
    i = 0
    while i < len(out):
        j = max(i + 1, int(np.searchsorted(words.starts, words.starts[i] + _SEGMENT)))
        a, b = words.starts[i], words.ends[j - 1]
        power, inverse = _powers(int(b - a) + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[words.data[a:b]] * power[: b - a], out=total[1:])
        start, end = words.starts[i:j] - a, words.ends[i:j] - a
        out[i:j] = (total[end] - total[start]) * inverse[start]
        i = j
    return mix(out)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values: entry i covers i to i + length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=total[1:])
    return mix((total[length:] - total[:n]) * inverse[:n])


def trigram_codes(words: Words, bits: int = 16) -> np.ndarray:
    """For each byte, a code of it and its neighbours within the text; white space has the code 2 ** bits."""
    data = np.where(_IS_SPACE[words.data], np.uint8(32), words.data)
    before, after = np.roll(data, 1), np.roll(data, -1)
    edges = words.texts[:-1][np.diff(words.texts) > 0]
    before[edges] = 32
    after[np.append(edges[1:], len(data))[: len(edges)] - 1] = 32
    code = (before.astype(np.uint32) << np.uint32(16)) | (data.astype(np.uint32) << np.uint32(8)) | after
    code = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64)
    code[data == 32] = 1 << bits
    return code

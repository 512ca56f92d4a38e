"""Language-model scores of whole texts, by logistic mixing of hashed-context bit predictors.

A text is a row of words and one end. It is coded bit by bit:

* Each word seen at least twice in training has a Huffman code. Any other word is
  coded as an escape, and then by its bytes, which have Huffman codes too.
* Several contexts predict each bit: for words, the words before, the kind of text
  that the words so far point to, and what the text itself has used; for bytes, the
  bytes and the word before. A hashed table of all training texts holds how often
  the next bit was 0 and 1 in each context.
* The predictions are mixed in the logistic domain. The weights are learned from all
  training texts, and go on adapting along each text that is scored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import corpus_counts, stored
from starmart.llm.text import Words, hash_words, mix, row_key, split_words, steps

#: The end of a text counts as a word with this hash.
_END_HASH = 1
#: Bytes are counted beside the words, byte 0 with this hash and so on.
_BYTE_HASH = 2
#: Contexts in the hashed table; the text's own use of words is one more.
ORDERS = 5
_INPUTS = ORDERS + 1
_SLOT_BITS = 23
#: Bits are mixed with weights of their own by whether they spell a word, and by the number of contexts seen.
_GATES = 2 * (_INPUTS + 1)
#: Bits of a text after which its weights are adapted again.
BLOCK = 256
#: Bytes of a long text that are coded at a time.
PIECE = 1 << 18
#: Bytes of short texts that are coded at a time: their arrays of bits stay in the processor's cache.
FEW = 1 << 16
#: How firmly a text's weights hold to those of the corpus.
_PRIOR = 50.0
#: The most frequent words, which every task holds, at 25 bytes and 4 for each kind; all others are joined.
COMMON_WORDS = 1 << 20
#: Kinds of text that are told apart at most: the most frequent ones, and one for all others.
KINDS = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a code whose counts lie side by side in the table, so that they are read together.
_GROUP = 4
#: For a group of some bits, by width and value: the place of each bit in the group's tree, and above these four bits the bit itself.
_STEPS = np.array(
    [
        (1 << depth | value >> width - depth | (value >> width - depth - 1 & 1) << _GROUP) if depth < width and value < 1 << width else 0
        for width in range(_GROUP + 1)
        for value in range(1 << _GROUP)
        for depth in range(_GROUP)
    ],
    np.uint8,
)
_pair = np.arange(1 << 16)
_STRETCHED = np.log(((_pair >> 8) + 0.4) / ((_pair & 255) + 0.4)).astype(np.float32)  # of a count of ones and one of zeros, a byte each


class Vocabulary(NamedTuple):
    """The most frequent words, by hash."""

    h: np.ndarray
    uses: np.ndarray  # in training
    code: np.ndarray  # that of the escape for words that are spelled
    length: np.ndarray  # bits of the code
    spelled: np.ndarray
    by_kind: np.ndarray  # log of how much likelier the word is in each kind of text
    escape: tuple[int, int]  # code and length
    of_byte: tuple[np.ndarray, np.ndarray]  # the codes of all bytes and their lengths


class Bits(NamedTuple):
    """The coded bits of some texts, one text after the other."""

    bit: np.ndarray
    slots: np.ndarray  # by context and bit
    own: np.ndarray  # a key for what the text itself has used in the same place
    spelled: np.ndarray
    first: np.ndarray  # index of each text's first bit, and the number of bits


class Earlier:
    """What the next piece of a long text needs to know of the pieces before it."""

    def __init__(self, kinds: int) -> None:
        self.words = np.full(2, 2, np.uint64)  # the last two
        self.kinds = np.zeros(kinds)  # how much likelier they all are in each kind of text
        self.keys = np.zeros(0, np.uint64)  # what the text has used, in order, with its zeros and ones
        self.used = np.zeros((0, 2), np.uint8)
        self.weights = np.zeros((1, _INPUTS), np.float32)
        self.bend = np.full((1, _INPUTS), _PRIOR, np.float32)
        self.total = np.zeros(1)


def huffman_codes(uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each symbol and its length in bits."""
    count = len(uses)
    order = np.argsort(uses, kind="stable")
    weight = array("q", uses[order].astype(np.int64).tobytes())
    above = array("q", bytes(8 * (2 * count - 1)))  # twice the node above, and the side
    leaf, joined = 0, count
    for node in range(count, 2 * count - 1):
        total = 0
        for side in (0, 1):  # the two lightest nodes: both rows are in order of weight
            if joined == node or leaf < count and weight[leaf] <= weight[joined]:
                lightest, leaf = leaf, leaf + 1
            else:
                lightest, joined = joined, joined + 1
            above[lightest] = 2 * node + side
            total += weight[lightest]
        weight.append(total)
    code, length = array("Q", bytes(8 * len(above))), array("q", bytes(8 * len(above)))
    for node in range(len(above) - 2, -1, -1):
        parent, side = divmod(above[node], 2)
        code[node], length[node] = code[parent] << 1 | side, length[parent] + 1
    codes, lengths = np.empty(count, np.uint64), np.empty(count, np.int64)
    codes[order], lengths[order] = code[:count], length[:count]
    return codes, lengths


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of each text's words and end, each text's first token, and the token of each word."""
    texts = np.arange(len(words.first))
    token = np.arange(len(words.starts)) + np.repeat(texts[:-1], np.diff(words.first))
    h = np.full(len(words.starts) + len(texts) - 1, _END_HASH, np.uint64)
    h[token] = hash_words(words)
    return h, words.first + texts, token


def _find(h: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The place of each hash in the vocabulary, and whether it is there."""
    h = h.view(np.int64)
    at = np.minimum(np.searchsorted(vocabulary.h, h), len(vocabulary.h) - 1)
    return at, vocabulary.h[at] == h


def _likeliest_kind(at: np.ndarray, hit: np.ndarray, first: np.ndarray, vocabulary: Vocabulary, earlier: Earlier | None) -> np.ndarray:
    """For each token, the kind of text that the tokens before it point to."""
    total = np.zeros((len(at) + 1, vocabulary.by_kind.shape[1]))
    np.cumsum(np.where(hit[:, None], vocabulary.by_kind[at], 0), axis=0, out=total[1:])
    if earlier:
        total += earlier.kinds
        earlier.kinds = total[-1].copy()
        return total[:-1].argmax(1).astype(np.uint64)
    return (total[:-1] - np.repeat(total[first[:-1]], np.diff(first), 0)).argmax(1).astype(np.uint64)


def _spelling(words: Words, which: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some words, each followed by a space, with their contexts, and each word's number of bytes."""
    sizes = words.ends[which] - words.starts[which] + 1
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(words.starts[which], sizes) + place
    last = place == np.repeat(sizes - 1, sizes)
    data = np.where(last, 32, words.data[np.minimum(at, len(words.data) - 1)])
    contexts = np.empty((ORDERS, len(data)), np.uint64)
    history = np.zeros(len(data), np.uint64)
    for order in range(ORDERS - 1):
        history |= np.where(place > order, words.data[np.maximum(at - order - 1, 0)], 0).astype(np.uint64) << np.uint64(8 * order)
        contexts[order] = history + np.uint64(order + 1 << 40)
    contexts[-1] = history + np.repeat(before, sizes)
    return data, mix(contexts), sizes


def coded_bits(words: Words, vocabulary: Vocabulary, earlier: Earlier | None = None, ends: bool = True) -> Bits:
    """Code the texts, and look up the contexts of each bit.

    With ``earlier``, the words go on with one text, which ends here if ``ends`` holds.
    """
    h, first, token = _tokens(words)
    if not ends:
        h, first = h[:-1], np.array([0, len(h) - 1])
    at, hit = _find(h, vocabulary)
    back = [np.full(len(h), 2, np.uint64), np.full(len(h), 2, np.uint64)]  # the words before; 2 where the text begins
    place = np.arange(len(h)) - np.repeat(first[:-1], np.diff(first))
    for k, before in enumerate(back, 1):
        before[k:] = np.where(place[k:] >= k, h[:-k], 2)
        if earlier:
            before[:k] = earlier.words[-k:][: len(h)]
    of_word = np.stack([np.zeros(len(h), np.uint64), _likeliest_kind(at, hit, first, vocabulary, earlier) + np.uint64(3), back[0], back[0] * _ODD + back[1], back[1]])
    of_word = mix(of_word + (np.arange(ORDERS, dtype=np.uint64) << np.uint64(50))[:, None])

    if earlier:
        earlier.words = np.concatenate((earlier.words, h))[-2:]

    # A symbol is a word or the escape; the bytes of a spelled word follow as symbols of their own.
    spelled = ~hit | vocabulary.spelled[at]
    which = np.flatnonzero(spelled[token])
    data, of_byte, sizes = _spelling(words, which, back[0][token[which]])
    symbols = np.ones(len(h), np.int64)
    symbols[token[which]] += sizes
    start = np.concatenate(([0], np.cumsum(symbols)))
    is_byte = np.ones(start[-1], bool)
    is_byte[start[:-1]] = False
    code, length = np.empty(start[-1], np.uint64), np.empty(start[-1], np.int64)
    code[~is_byte], length[~is_byte] = np.where(spelled, vocabulary.escape[0], vocabulary.code[at]), np.where(spelled, vocabulary.escape[1], vocabulary.length[at])
    code[is_byte], length[is_byte] = vocabulary.of_byte[0].take(data), vocabulary.of_byte[1].take(data)
    contexts = np.empty((ORDERS, start[-1]), np.uint64)
    contexts[:, ~is_byte], contexts[:, is_byte] = of_word, of_byte

    # Each group of bits has a place in the table for each context; its bits differ in the last digits of the slot.
    groups = -(-length // _GROUP)
    symbol = np.repeat(np.arange(len(length)), groups)
    left = (length + _GROUP * (np.cumsum(groups) - groups))[symbol] - _GROUP * np.arange(len(symbol))  # bits of the symbol from this group on
    width = np.minimum(left, _GROUP)
    code = (code | np.uint64(1) << length.astype(np.uint64))[symbol]
    node = (code >> left.astype(np.uint64)) * _ODD
    value = (code >> (left - width).astype(np.uint64)).astype(np.int64) & (1 << width) - 1
    offset = np.concatenate(([0], np.cumsum(width)))
    group = np.repeat(np.arange(len(width)), width)
    step = _STEPS.take((((width << _GROUP) + value) * _GROUP - offset[:-1]).take(group) + np.arange(offset[-1]))
    bit, step = step >> np.uint8(_GROUP), step & np.uint8((1 << _GROUP) - 1)
    slots, last = np.empty((ORDERS, len(bit)), np.int32), step.astype(np.int32)
    for k in range(ORDERS):
        place = ((contexts[k].take(symbol) ^ node) * _ODD >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
        np.bitwise_xor(place.take(group), last, out=slots[k])
    first_group = np.concatenate(([0], np.cumsum(groups)))[start[first]]
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first_group))
    own = ((np.where(is_byte, contexts[3], np.uint64(0)).take(symbol) ^ node) + text * np.uint64(0xD6E8FEB86659FD93)) * _ODD
    own = own.take(group) ^ step.astype(np.uint64) << np.uint64(64 - _GROUP)
    return Bits(bit, slots, own, is_byte.take(symbol).take(group), offset[first_group])


def coded_pieces(words: Words, vocabulary: Vocabulary) -> Iterator[tuple[Bits, Earlier | None]]:
    """Code the texts at once, or one long text piece by piece, so that memory depends on PIECE and on the longest word.

    Each piece but the last holds whole blocks of bits, so a text's weights adapt as if it were coded at once.
    """
    if len(words.first) != 2 or words.texts[-1] <= PIECE:
        yield coded_bits(words, vocabulary), None
        return
    earlier = Earlier(vocabulary.by_kind.shape[1])
    left, at, count = None, 0, len(words.starts)
    while True:
        until = max(at + 1, int(np.searchsorted(words.ends, words.starts[at] + PIECE, "right"))) if at < count else count
        piece = words._replace(starts=words.starts[at:until], ends=words.ends[at:until], first=np.array([0, until - at]))
        bits = coded_bits(piece, vocabulary, earlier, until == count)
        if left:
            bits = Bits(*(np.concatenate((a, b), -1) for a, b in zip(left[:4], bits[:4], strict=True)), bits.first)
        whole = len(bits.bit) if until == count else len(bits.bit) // BLOCK * BLOCK
        left = Bits(*(x[..., whole:].copy() for x in bits[:4]), bits.first)
        if whole:
            yield Bits(*(x[..., :whole] for x in bits[:4]), np.array([0, whole])), earlier
        if until == count:
            return
        at = until


def coded_texts(texts: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[slice, Bits, Earlier | None]]:
    """Code the column ``text`` a few texts at a time, long ones in pieces; the slice tells which rows."""
    row = 0
    for few in steps([texts], most=FEW):
        for bits, earlier in coded_pieces(split_words(few["text"], lower=True), vocabulary):
            yield slice(row, row + few.num_rows), bits, earlier
        row += few.num_rows


def _used_before(key: np.ndarray, bit: np.ndarray, earlier: Earlier | None) -> np.ndarray:
    """Log odds of each bit by the earlier bits with the same key."""
    width = np.uint64(max(24 if earlier else 1, len(key).bit_length()) + 1)  # pieces of one text keep the same bits of a key
    both = key >> width << width
    both |= np.arange(0, 2 * len(key), 2, dtype=np.uint64)
    both |= bit
    both.sort()
    one = (both & np.uint64(1)).astype(np.int32)
    order = (both & (np.uint64(1) << width) - np.uint64(1)).view(np.int64) >> 1
    both >>= width
    heads = np.flatnonzero(np.concatenate(([len(key) > 0], both[1:] != both[:-1])))
    sizes = np.diff(heads, append=len(key))
    n1 = np.cumsum(one, dtype=np.int32) - one
    n0 = np.arange(len(key), dtype=np.int32) - n1
    n1 -= np.repeat(n1[heads], sizes)
    n0 -= np.repeat(n0[heads], sizes)
    if earlier:
        keys, group = both[heads], np.repeat(np.arange(len(heads)), sizes)
        place = np.searchsorted(earlier.keys, keys)
        known = place < len(earlier.keys)
        known[known] = earlier.keys[place[known]] == keys[known]
        used = np.zeros((len(keys), 2), np.int64)
        used[known] = earlier.used[place[known]]
        n0, n1 = n0 + used[group, 0], n1 + used[group, 1]
        last = heads + sizes - 1
        used = np.minimum(np.stack([n0[last] + 1 - one[last], n1[last] + one[last]], 1), 255).astype(np.uint8)
        earlier.used[place[known]] = used[known]
        earlier.keys = np.insert(earlier.keys, place[~known], keys[~known])
        earlier.used = np.insert(earlier.used, place[~known], used[~known], 0)
    np.minimum(n1, 255, out=n1)
    n1 <<= 8
    n1 |= np.minimum(n0, 255, out=n0)
    out = np.empty(len(key), np.float32)
    out[order] = _STRETCHED.take(n1)
    return out


def _inputs(bits: Bits, counts: np.ndarray, earlier: Earlier | None, without_itself: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The predictions for each bit, a row for each context, and its gate; a training bit can be left out of the counts that predict it."""
    x = np.empty((_INPUTS, len(bits.bit)), np.float32)
    itself = np.where(bits.bit == 1, np.uint16(256), np.uint16(1)) if without_itself else np.uint16(0)
    gate = bits.spelled * np.uint8(_INPUTS + 1)
    for k in range(ORDERS):
        x[k] = _STRETCHED.take(counts.take(bits.slots[k]) - itself)
    x[ORDERS] = _used_before(bits.own, bits.bit, earlier)
    for known in x:
        gate += (known != 0).view(np.uint8)
    return x, gate


def _learn(weights: np.ndarray, bend: np.ndarray, coded: Iterator[tuple[slice, Bits, Earlier | None]], counts: np.ndarray) -> None:
    """Move the weights of each gate by one Newton step; ``bend`` holds the second derivatives of all steps so far."""
    pull = np.zeros_like(weights)
    for _, bits, earlier in coded:
        x, gate = _inputs(bits, counts, earlier, without_itself=True)
        order = np.argsort(gate, kind="stable")
        x, bit = x.take(order, 1), bits.bit.take(order)
        edges = np.concatenate(([0], np.cumsum(np.bincount(gate, minlength=_GATES)))).tolist()
        for g in range(_GATES):
            mine = slice(edges[g], edges[g + 1])
            here = x[:, mine]
            p = 1 / (1 + np.exp(-np.clip(weights[g].astype(np.float32) @ here, -30, 30)))
            bend[g] += here * (p * (1 - p)) @ here.T
            pull[g] += here @ (bit[mine] - p)
    weights += np.linalg.solve(bend, pull[:, :, None])[:, :, 0]


def log10_of_texts(bits: Bits, counts: np.ndarray, weights: np.ndarray, earlier: Earlier | None = None) -> np.ndarray:
    """Log10 probability of each text so far, by weights that are adapted after every BLOCK bits of it."""
    return _adapted(*_blocks(bits, counts, weights, earlier), earlier)


def _blocks(bits: Bits, counts: np.ndarray, weights: np.ndarray, earlier: Earlier | None) -> tuple[np.ndarray, np.ndarray]:
    """The predictions for each bit, and their sum by the weights of the corpus, in blocks; and each text's number of blocks.

    Positive values speak for the bit that came. The rest of a text's last block is certain, and teaches nothing.
    """
    x, gate = _inputs(bits, counts, earlier)
    sign = bits.bit * np.float32(2) - np.float32(1)
    x *= sign
    rows = np.zeros((_INPUTS + 1, len(sign) + BLOCK), np.float32)
    rows[:-1, : len(sign)] = x
    weights = weights.astype(np.float32)
    for at in range(0, len(sign), 4096):  # few enough that the sums by all gates stay in the processor's cache
        sums, own = weights @ x[:, at : at + 4096], gate[at : at + 4096].astype(np.intp)
        rows[-1, at : at + len(own)] = sums.ravel().take(own * len(own) + np.arange(len(own)))

    sizes = np.diff(bits.first)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    start = np.repeat(bits.first[:-1] - (ends - blocks) * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
    found = np.lib.stride_tricks.sliding_window_view(rows, BLOCK, 1).transpose(1, 0, 2)[start]
    for end, size in zip(ends.tolist(), sizes.tolist(), strict=True):
        if size % BLOCK:
            found[end - 1, :, size % BLOCK :] = 0
            found[end - 1, -1, size % BLOCK :] = 100
    return found, blocks


def _adapted(x: np.ndarray, blocks: np.ndarray, earlier: Earlier | None) -> np.ndarray:
    """As ``log10_of_texts``, given the blocks: the texts go side by side, a block of each at a time, those with most blocks first."""
    order = np.argsort(-blocks, kind="stable")
    first, active = (np.cumsum(blocks) - blocks)[order], len(blocks) - np.cumsum(np.bincount(blocks))[:-1]
    own, bend, total = np.zeros((len(blocks), _INPUTS), np.float32), np.full((len(blocks), _INPUTS), _PRIOR, np.float32), np.zeros(len(blocks))
    if earlier:
        own, bend, total = earlier.weights, earlier.bend, earlier.total
    for turn, texts in enumerate(active.tolist()):
        here = x[first[:texts] + turn]
        known, mine = here[:, :-1], own[:texts]
        odds = here[:, -1] + (mine[:, None] @ known)[:, 0]
        odds = np.exp(-np.maximum(odds, -30))
        total[order[:texts]] -= np.log1p(odds).sum(1)
        miss = odds / (1 + odds)
        pull = (known @ miss[:, :, None])[:, :, 0]
        miss -= miss * miss
        known *= known
        bend[:texts] += _INPUTS * (known @ miss[:, :, None])[:, :, 0]
        mine += pull / bend[:texts]
    return total / np.log(10)


def _score(texts: pa.RecordBatch, vocabulary: Vocabulary, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log10 probability of each text; short ones adapt their weights side by side."""
    found, rows, held = np.zeros(texts.num_rows), [], []
    for here, bits, earlier in coded_texts(texts, vocabulary):
        if earlier:
            found[here] = log10_of_texts(bits, counts, weights, earlier)
        else:
            rows.append(np.arange(here.start, here.stop))
            held.append(_blocks(bits, counts, weights, None))
    if held:
        found[np.concatenate(rows)] = _adapted(*(np.concatenate(part) for part in zip(*held, strict=True)), None)
    return found


def count_words(docs: DataFrame, kind: Column, kinds: int, text: str = "text") -> DataFrame:
    """Every distinct word of all texts, by hash, with its uses in each kind of training text.

    ``kind`` is a number below ``kinds``, or -1 for texts that nothing is learned
    from. Columns: ``h``, ``n0`` and so on by kind, and their sum ``n``. The 256 bytes
    have rows of their own, from ``_BYTE_HASH`` on.
    """
    names = [f"n{k}" for k in range(kinds)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, uses = [], []
        letters = np.zeros((256, kinds + 1), np.int64)

        def counted() -> pa.RecordBatch:
            hashes, which = np.unique(np.concatenate(words), return_inverse=True)
            n = np.bincount(which * (kinds + 1) + np.concatenate(uses), minlength=len(hashes) * (kinds + 1)).reshape(-1, kinds + 1)
            hashes, n = np.append(hashes, np.arange(256, dtype=np.uint64) + np.uint64(_BYTE_HASH)), np.vstack((n, letters))
            letters[:] = 0
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *map(pa.array, n[:, :kinds].T)], ["h", *names])

        for part in steps(batches):
            found = split_words(part["text"], lower=True)
            h, first, _ = _tokens(found)
            kind = part["kind"].to_numpy() % (kinds + 1)  # -1 comes last
            words.append(h)
            uses.append(np.repeat(kind, np.diff(first)).astype(np.int64))
            for k in np.unique(kind):
                letters[:, k] += np.bincount(found.data[np.repeat(kind == k, np.diff(found.texts))], minlength=256)
            if len(words) >= 16:
                yield counted()
                words.clear()
                uses.clear()
        if words:
            yield counted()

    rows = docs.select(F.col(text).alias("text"), kind.cast("int").alias("kind"))
    rows = rows.mapInArrow(count, ", ".join(["h long", *(f"{x} long" for x in names)]))
    return rows.groupBy("h").agg(*(F.sum(x).alias(x) for x in names)).withColumn("n", sum((F.col(x) for x in names), F.lit(0)))


def _vocabulary(common: pa.Table, names: list[str], n: int, letters: np.ndarray | None = None) -> Vocabulary:
    """Codes for the words used at least twice, for the end of a text, and for all bytes, by their uses in ``letters``."""
    h, uses = common["h"].to_numpy(), common["n"].to_numpy()
    by_kind = np.stack([common[x].to_numpy() for x in names], 1)
    if _END_HASH not in h:
        h, uses, by_kind = np.append(h, _END_HASH), np.append(uses, 0), np.vstack([by_kind, np.zeros(len(names), np.int64)])
    order = np.argsort(h)
    h, uses, by_kind = h[order], uses[order], by_kind[order]
    spelled = (uses < 2) & (h != _END_HASH)
    codes, lengths = huffman_codes(np.append(np.maximum(uses[~spelled], 1), max(1, n - int(uses[~spelled].sum()))))
    code, length = np.full(len(h), codes[-1]), np.full(len(h), lengths[-1])
    code[~spelled], length[~spelled] = codes[:-1], lengths[:-1]
    share = np.maximum(by_kind.sum(0) / max(1, by_kind.sum()), 1e-12)
    likelier = np.log((by_kind / share + 0.5) / (uses[:, None] + 0.5)).astype(np.float32)
    letters = np.zeros(256, np.int64) if letters is None else letters
    of_byte = huffman_codes(np.maximum(letters, 1 + letters.sum() // 4096))  # so that no byte has a very long code
    return Vocabulary(h, uses, code, length.astype(np.uint8), spelled, likelier, (int(codes[-1]), int(lengths[-1])), of_byte)


def learn_contexts(texts: DataFrame, words: Broadcast[Vocabulary]) -> tuple[Broadcast[np.ndarray], np.ndarray]:
    """Learn from the column ``text`` of all rows: the counts of each context slot, a byte each for ones and zeros, and the weights.

    The vocabulary and the counts are sent to each machine once, for all jobs that use them.
    """

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for part in steps([batch]):
            for _, bits, _ in coded_texts(part, words.value):
                for slots in bits.slots:
                    np.add.at(table, slots * np.int64(2) + bits.bit, 1)

    found = corpus_counts(texts, 2 << _SLOT_BITS, add).reshape(-1, 2)
    counts = np.empty(len(found), np.uint16)
    for at in range(0, len(found), 1 << 16):
        some = found[at : at + (1 << 16)]
        some = -(-some * 255 // np.maximum(some.max(1, keepdims=True), 255))  # rounded up, so that a bit seen once stays seen
        counts[at : at + (1 << 16)] = some[:, 1] << 8 | some[:, 0]
    del found
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bend = np.full((_GATES, _INPUTS), 0.3), np.tile(np.eye(_INPUTS), (_GATES, 1, 1))
        for part in steps(batches):
            _learn(weights, bend, coded_texts(part, words.value), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (weights, bend)], ["weights", "bend"])

    # The tasks' weights count by how sharply their texts determine them.
    pull, bend = np.zeros((_GATES, _INPUTS)), np.tile(1e-6 * np.eye(_INPUTS), (_GATES, 1, 1))
    for row in texts.mapInArrow(learn, "weights binary, bend binary").collect():
        own = np.frombuffer(row.bend).reshape(bend.shape)
        bend += own
        pull += np.einsum("gij,gj->gi", own, np.frombuffer(row.weights).reshape(pull.shape))
    return shared, np.linalg.solve(bend, pull[:, :, None])[:, :, 0]


def score_texts(docs: DataFrame, learn: Column, kind: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text, under the model and under plain word frequencies.

    Words are lower-cased from A to Z; a null text has none, and each text has
    one end, which counts as a token. The model learns from documents where
    ``learn`` holds; ``kind`` names a column that tells kinds of training texts
    apart, such as the language, and is never read for a score. Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (the sum of
    log10((c + 1) / (N + V + 1)) over tokens seen c times, N: all training
    tokens, V: distinct ones), ``score`` and ``bits_per_byte``.

    A long text is coded in pieces, so it needs little more memory than its words do;
    a single word of many megabytes is coded whole, at about 1 KB a byte.

    Each task counts its distinct words before Spark adds them up. The most
    frequent words go to every task; the counts of each document's other words
    are joined from the table of all words.
    """
    held = docs.where(learn).groupBy(kind).count().orderBy(F.desc("count"), kind).limit(KINDS - 1).collect() if kind else []
    number = F.lit(len(held))
    for k, row in enumerate(held):
        number = F.when(F.col(kind).eqNullSafe(row[0]), k).otherwise(number)
    names = [f"n{k}" for k in range(len(held) + 1)]
    counted = stored(count_words(docs, F.when(learn, number).otherwise(-1), len(names), text))
    is_byte = F.col("h").between(_BYTE_HASH, _BYTE_HASH + 255)
    known, letters = counted.where(~is_byte), np.zeros(256, np.int64)
    for row in counted.where(is_byte).collect():
        letters[row.h - _BYTE_HASH] = row.n
    total = known.where("n > 0").agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n, v = total.n or 0, total.v
    sizes = known.groupBy(F.floor(8 * F.log2(F.col("n") + 1)).alias("size")).count().orderBy(F.desc("size")).collect()  # a few hundred rows
    fits = np.cumsum([r["count"] for r in sizes]) <= COMMON_WORDS
    least = min((r["size"] for r, fit in zip(sizes, fits, strict=True) if fit), default=1 << 30)
    is_common = (F.floor(8 * F.log2(F.col("n") + 1)) >= least) | (F.col("h") == _END_HASH)
    common = docs.sparkSession.sparkContext.broadcast(_vocabulary(known.where(is_common).toArrow(), names, n, letters))
    counts, weights = learn_contexts(docs.where(learn).select(F.col(text).alias("text")), common)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = common.value
        for part in steps(batches):
            words = split_words(part["text"], lower=True)
            h, first, _ = _tokens(words)
            at, hit = _find(h, vocabulary)
            uses = np.where(hit, vocabulary.uses[at], 0)
            base = np.where(hit, np.log10((uses + 1) / (n + v + 1)), 0.0)
            text_of = np.repeat(np.arange(part.num_rows), np.diff(first))
            rare_h, rare_text = h.view(np.int64)[~hit], text_of[~hit]
            order = np.lexsort((rare_h, rare_text))
            rare_h, rare_text = rare_h[order], rare_text[order]
            new = np.flatnonzero(np.concatenate(([True], (rare_h[1:] != rare_h[:-1]) | (rare_text[1:] != rare_text[:-1])))[: len(rare_h)])
            pairs = pa.StructArray.from_arrays([pa.array(rare_h[new], pa.int64()), pa.array(np.diff(np.append(new, len(rare_h))), pa.int64())], ["h", "times"])
            lists = np.searchsorted(rare_text[new], np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part["row"],
                    part["doc_id"],
                    part["bytes"],
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(np.add.reduceat(uses > 0, first[:-1], dtype=np.int64)),
                    pa.array(np.add.reduceat(base, first[:-1])),
                    pa.array(_score(part, vocabulary, counts.value, weights)),
                    pa.ListArray.from_arrays(pa.array(lists), pairs),
                ],
                ["row", "doc_id", "bytes", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    rows = docs.select(
        row_key(F.col(doc_id), F.col(text)).alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("bytes"),
        F.col(text).alias("text"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, bytes long, n_tokens long, n_known long, base_score double, score double, rare array<struct<h: long, times: long>>"
    scored = stored(rows.mapInArrow(score, schema))
    common.destroy()
    counts.destroy()
    rare = (
        scored.dropDuplicates(["row"])
        .select("row", F.explode("rare").alias("w"))
        .select("row", "w.h", "w.times")
        .join(known.where(~is_common), "h")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10((F.col("n") + 1) / F.lit(float(n + v + 1)))).alias("more_base"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base").alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )

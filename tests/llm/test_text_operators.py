"""Operators on training text, held against plain Python on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    passage_dedup,
    scoring,
    sharding,
    signature_tree,
    tables,
    toxicity,
    vector_search,
)

from starmart.llm.text import hash_words, split_words
from starmart.session import new_work_dir
from starmart.sources.tables import TableStore

DDL = "doc_id bigint, text string, lang string, source string, row string, h bigint"  # the last two clash with names the operators use


def _texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    base = [word() for _ in range(120)]
    out: list[str | None] = [None, "", " \t\n ", "One", "one", "a b c", "12 345 !?", "É é\xa0x", "x\n\n X \nx"]
    out += [" ".join(word() for _ in range(rng.randint(5, 90))) for _ in range(30)]
    out += [" ".join(base), " ".join(base), " ".join(base[:60] + ["zzz"] + base[61:]), " ".join(w.upper() for w in base)]
    out += [f"{' '.join(word() for _ in range(30))}\nShared  line \n{passage} {word()}" for _ in range(12)]
    return [*out, " ".join([*base, *base]), " ".join(word() for _ in range(60_000))]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2], None if i % 7 == 0 else f"s{i % 4}", "r", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DDL).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DDL)


def _words(text: str | None, lower: bool = True) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def _shingles(text: str | None) -> set:
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_lines_of_many_documents_go(docs, nothing):
    keys = [[x.encode().strip().lower() for x in (t or "").split("\n")] for t in TEXTS]
    held = Counter(k for line in keys for k in set(line) - {b""})
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, 10).collect()}
    for i, text in enumerate(TEXTS):
        kept = [x for x, k in zip((text or "").split("\n"), keys[i], strict=True) if held[k] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(keys[i]), len(keys[i]) - len(kept))
    assert line_dedup.drop_repeated_lines(nothing, 10).count() == 0


def test_repeated_passages_go(docs, nothing):
    words = [_words(t, lower=False) for t in TEXTS]
    uses = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(docs, 35).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 34) if uses[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (kept, len(w), len(gone))
        assert sum(f.words for f in got[i].factors) == len(gone)
    assert passage_dedup.drop_repeated_passages(nothing, 35).count() == 0


def test_near_duplicate_groups_equal_all_pairs(docs, nothing):
    sets = [_shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_sets_that_meet_in_several_groups_still_meet(spark):
    rng = random.Random(5)
    groups = {g: rng.sample(range(40), 6) + [50, 51] for g in range(100, 160)}  # 50 and 51 meet in every group
    rows = [(g, s) for g, held in groups.items() for s in held]
    rng.shuffle(rows)
    members = spark.createDataFrame(rows, "group long, set long").repartition(7)
    sketches = spark.createDataFrame([(s, b"x") for s in sorted(range(52), reverse=True)], "set long, sketch binary")
    parted = near_duplicates._parted(members, sketches, lambda packed: np.zeros(len(packed), int))
    named: dict[int, set[int]] = {}
    for r in parted.collect():
        named.setdefault(r.group, set()).add(r.set)
    assert all(name == min(held) for name, held in named.items())
    left: dict[int, set[int]] = {}
    for r in near_duplicates._without_covered(parted).collect():
        left.setdefault(r.group, set()).add(r.set)
    assert all(any(set(held) <= other for other in left.values()) for held in groups.values())


def test_signature_tree_finds_every_chain():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40))) for _ in range(150)] + [np.arange(n, n + 20) for n in range(0, 30, 2)]
    found = signature_tree.similar_sets(np.concatenate(sets).astype(np.uint64), np.array([len(s) for s in sets]), 0.75)
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both >= 0.75 * (len(a) + len(sets[j]) - both) - 1e-9 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert found.tolist() == group


def test_benchmark_items_are_found(docs, nothing, spark, monkeypatch):
    long = TEXTS[-1].split()
    items = [(1, " ".join(long[500:540])), (2, " ".join([*long[9:49], "new"])), (3, "one"), (4, None), (5, " "), (6, " ".join(reversed(long[:30])))]
    items += [(7, " ".join(long[700:703]).upper()), (8, f"{long[5]} zzz")]  # shorter than a shingle
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = lambda t: b" " + b" ".join(_words(t)) + b" "
    short = lambda x, t: 0 < len(_words(x)) < 5 and whole(x) in whole(t)
    want = {(i, j) for i, t in enumerate(TEXTS) for j, x in items if short(x, t) or (s := _shingles(x)) and len(s & _shingles(t)) >= 0.75 * len(s)}
    got = decontamination.benchmark_matches(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and {1, 2, 3, 7} <= {j for _, j in want}
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    assert sorted(decontamination.benchmark_matches(docs, benchmark).collect()) == sorted(got.collect())
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS) - len({i for i, _ in want})
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_its_targets(docs, nothing):
    plan = mixing.curriculum(docs, [5, 2, 1]).collect()
    size = {i: len(_words(t)) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in plan} == size
    targets = {r.source: r.target for r in plan}
    assert math.isclose(sum(targets.values()), 1.5 * sum(size.values()), rel_tol=1e-9)
    for source, target in targets.items():
        mine = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in mine) - target) <= max(r["size"] for r in mine)
        assert all(r.taken == r["size"] * len(r.positions) <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in mine)
    assert mixing.mixed_documents(docs, [5, 2, 1]).count() == sum(len(r.positions) for r in plan)
    assert mixing.curriculum(nothing, [5, 2, 1]).count() == 0
    wordless = docs.withColumn("text", F.when(F.col("source") == "s1", F.lit(" ")).otherwise(F.col("text")))
    assert {(r.target, r.taken, len(r.positions)) for r in mixing.curriculum(wordless, [5, 2, 1]).where("source = 's1'").collect()} == {(0, 0, 0)}


def test_shards_are_gapless_and_rebalancing_moves_little(docs, nothing):
    store = lambda: TableStore(docs.sparkSession, new_work_dir(docs.sparkSession, "shards"))
    kept = store()
    got = sharding.with_shards(docs, 3, kept).collect()
    for shard in range(3):
        mine = sorted(r.slot for r in got if r.shard == shard)
        assert mine == list(range(len(mine)))
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS))) and sharding.with_shards(nothing, 3, store()).count() == 0
    again = sharding.with_shards(docs, 3, kept).collect()
    grown = {r.doc_id: r for r in sharding.with_shards(docs, 4, kept).collect()}
    assert {r.map_version for r in got} == {r.map_version for r in again} == {2} and sorted(got) == sorted(again)
    assert {r.map_version for r in grown.values()} == {3} and {r.shard for r in grown.values()} == {0, 1, 2, 3}
    assert sum(r.shard != grown[r.doc_id].shard for r in got) < len(got) / 2
    assert sharding.stored_slot_map(kept)[0] == 3
    sizes = {slot: 1 + slot % 50 for slot in range(sharding.SLOTS)}
    before = sharding.rebalanced(sharding.first_slot_map(40), sizes, 40)
    after = sharding.rebalanced(before, sizes, 41)
    totals = [sum(sizes[s] for s, shard in after.items() if shard == k) for k in range(41)]
    assert max(totals) - min(totals) <= 50 and sum(before[s] != after[s] for s in sizes) < sharding.SLOTS / 10


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 1 + i % 5, 6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (450, [0.0] * 6)]
    rows += [(500, []), (501, []), (502, [3.0, -1.0]), (550, [2.0] * 9)]  # missing components count as 0
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    old, vector_search.BUCKET = vector_search.BUCKET, 64
    try:
        got = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.exact_top_k(vectors, "vec_id % 50 = 0").collect()}
    finally:
        vector_search.BUCKET = old
    whole = {i: np.floor(np.array([*v, *[0.0] * 9])[:9] * 256) for i, v in rows if i not in range(400, 404)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want and vector_search.exact_top_k(vectors.limit(0), "vec_id % 50 = 0").count() == 0


def test_scores_rest_on_exact_counts(docs, nothing):
    learn = F.col("doc_id") % 3 != 0
    uses = Counter(w for i, t in enumerate(TEXTS) if i % 3 for w in [*_words(t), None])
    n, v = sum(uses.values()), len(uses)
    old, scoring.COMMON_WORDS = scoring.COMMON_WORDS, 50
    try:
        got = {r.doc_id: r for r in scoring.score_texts(docs, learn, kind="lang").collect()}
    finally:
        scoring.COMMON_WORDS = old
    for i, text in enumerate(TEXTS):
        tokens = [*_words(text), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(uses[t] > 0 for t in tokens), n)
        assert math.isclose(got[i].base_score, sum(math.log10((uses[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
        assert got[i].score < 0
    assert scoring.score_texts(nothing, learn).count() == 0


def test_languages_and_toxicity_on_held_out_texts(spark, nothing):
    rng = random.Random(8)
    parts = {"aa": "ka mo ti ru".split(), "bb": "sch ung ein ber".split()}
    rows = []
    for i in range(400):
        lang = "ab"[i % 2] * 2
        words = ["".join(rng.choices(parts[lang], k=2)) for _ in range(rng.randint(20, 120))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Vile", "nasty!"])  # made-up insults
        rows.append((i, " ".join(words), lang, int(i % 5 == 0)))
    texts = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 3!", None, None)], "doc_id bigint, text string, lang string, toxic int")
    known = texts.where("doc_id < 300")
    found = {r.doc_id: r for r in language.identify_languages(texts, language.learn_languages(known)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows) and found[900].lang_pred == found[901].lang_pred == "und"
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(texts, toxicity.learn_toxicity(known, known)).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, _, toxic in rows[300:]]) >= 0.95 and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.learn_toxicity(texts.limit(0), texts) is None
    assert {r.lang_pred for r in language.identify_languages(texts, language.learn_languages(texts.limit(0))).collect()} == {"und"}


def test_word_hashes_do_not_depend_on_their_place():

    texts = pa.array(["ab cd", None, "x" * 40_000 + " ab", "cd"])
    h = hash_words(split_words(texts))
    assert h[0] == h[3] and h[1] == h[4] and len(set(h.tolist())) == 3
    assert hashlib.sha256(h.tobytes()).hexdigest() == hashlib.sha256(hash_words(split_words(texts)).tobytes()).hexdigest()


def test_bitmaps_of_sets_miss_no_link():
    rng = np.random.default_rng(3)
    sets = []
    for n in (1, 5, 40, 63, 64, 65, 90, 127, 128, 129, 500):  # sizes on both sides of a change of width
        tokens = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
        sets += [tokens[:n], tokens[: n + n // 4], tokens[n // 8 : n], tokens[n:], np.concatenate((tokens[: n // 2], rng.integers(0, 2**63, n - n // 2, dtype=np.uint64)))]
    sizes = np.array([max(1, len(s)) for s in sets])
    sets = [s if len(s) else np.array([1], np.uint64) for s in sets]
    maybe = signature_tree.maybe_similar_sets([np.frombuffer(signature_tree.sketch(s), np.uint64) for s in sets], sizes, 0.75)
    surely = signature_tree.similar_sets(np.concatenate(sets), sizes, 0.75)
    assert (maybe == maybe[surely]).all()
    assert len(set(maybe.tolist())) > len(set(surely.tolist())) * 0.8  # and few are kept together in vain


def test_word_order_counts_for_scores(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("klmnopqr", k=4)) for _ in range(60)]
    after = {w: rng.sample(words, 2) for w in words}

    def text() -> list[str]:
        out = [rng.choice(words)]
        while len(out) < 80:
            out.append(rng.choice(after[out[-1]]))
        return out

    rows = [(i, " ".join(text())) for i in range(300)]
    for i in range(300, 340):
        held = text()
        rows += [(i, " ".join(held)), (i + 1000, " ".join(rng.sample(held, len(held))))]
    got = {r.doc_id: r for r in scoring.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 300).collect()}
    for i in range(300, 340):
        assert got[i].score > 0.6 * got[i + 1000].score and math.isclose(got[i].base_score, got[i + 1000].base_score)
    assert sum(got[i].score for i in range(300, 340)) > -0.6 * 40 * 80  # a choice of two words is 0.3


def test_long_texts_score_the_same_in_pieces(monkeypatch):
    """Words known and new, cut at many places, and a word longer than a piece."""
    rng = np.random.default_rng(3)
    known = [f"word{k}" for k in range(40)]
    text = " ".join(str(rng.choice(known)) if rng.random() < 0.7 else f"new{rng.integers(300)}" for _ in range(3000)) + " " + "ab" * 900 + " word1"
    words = split_words(pa.array([text]))
    hashes = np.sort(hash_words(split_words(pa.array([" ".join(known)]))).view(np.int64))
    table = pa.table({"h": hashes, "n0": np.arange(40) + 2, "n1": np.arange(40)[::-1] + 2, "n": np.full(40, 43)})
    vocabulary = scoring._vocabulary(table, ["n0", "n1"], 2000)
    counts = rng.integers(0, 1 << 12, 1 << scoring._SLOT_BITS).astype(np.uint16)
    weights = np.full((scoring._GATES, scoring._INPUTS), 0.2)

    whole = scoring.log10_of_texts(scoring.coded_bits(words, vocabulary), counts, weights)
    monkeypatch.setattr(scoring, "PIECE", 700)
    pieces = list(scoring.coded_pieces(words, vocabulary))
    assert len(pieces) > 20
    assert np.array_equal(np.concatenate([bits.slots for bits, _ in pieces], 1), scoring.coded_bits(words, vocabulary).slots)
    for bits, earlier in scoring.coded_pieces(words, vocabulary):
        found = scoring.log10_of_texts(bits, counts, weights, earlier)
    assert found == pytest.approx(whole, rel=1e-4)


def test_stored_counts_take_little_room(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("h"), *(F.lit(0).cast("long").alias(f"n{k}") for k in range(9)))
    kept = tables.stored(rows)
    folder = kept.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert sum(f.stat().st_size for f in Path(folder).iterdir()) < 15 * 100_000  # the hashes alone take 8 bytes a row
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 100_000


def test_short_and_long_texts_score_as_if_coded_alone(monkeypatch):
    rng = np.random.default_rng(3)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}" for i in rng.integers(0, 90, n)) for n in (5, 900, 0, 40, 300, 7)]})
    h = np.unique(hash_words(split_words(texts["text"])))
    uses = rng.integers(1, 50, len(h))
    table = pa.table({"h": h.view(np.int64), "n0": uses, "n": uses})
    vocabulary = scoring._vocabulary(table, ["n0"], int(uses.sum()))
    counts = rng.integers(0, 1 << 12, 1 << scoring._SLOT_BITS).astype(np.uint16)
    weights = np.full((scoring._GATES, scoring._INPUTS), 0.2)
    alone = [scoring.log10_of_texts(scoring.coded_bits(split_words(texts["text"].slice(i, 1)), vocabulary), counts, weights)[0] for i in range(6)]
    monkeypatch.setattr(scoring, "FEW", 400)
    monkeypatch.setattr(scoring, "PIECE", 1500)
    assert np.allclose(scoring._score(texts, vocabulary, counts, weights), alone, rtol=1e-4)


def test_letters_take_few_bits():
    """Frequent letters have short codes, and any other byte can still be spelled."""
    letters = np.bincount(np.frombuffer(b"a tea set at ease" * 500, np.uint8), minlength=256)
    vocabulary = scoring._vocabulary(pa.table({"h": pa.array([], pa.int64()), "n0": pa.array([], pa.int64()), "n": pa.array([], pa.int64())}), ["n0"], 0, letters)
    size = lambda text: len(scoring.coded_bits(split_words(pa.array([text])), vocabulary).bit)
    assert size("tea " * 50) < 50 * 4 * 4 and size("é\U0001f600") > 6 * 8
    code, length = vocabulary.of_byte
    assert sum(2.0 ** -length) == 1 and len(set(zip(code.tolist(), length.tolist(), strict=True))) == 256

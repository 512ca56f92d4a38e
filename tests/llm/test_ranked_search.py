"""Ranked search held against plain scoring of every document, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from starmart.llm.ranked_search import best_documents

TERM = re.compile(r"[a-z0-9\u0080-\U0010ffff]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _plain(docs, queries, k):
    counts = [(i, Counter(TERM.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, words = len(counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for query, text in queries:
        scores = []
        for i, c in counts:
            length, score = 10 + 90 * sum(c.values()) * n // words, 0
            for term in set(TERM.findall((text or "").translate(ASCII_LOWER))) & c.keys():
                df = sum(term in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * length))
            scores.append((-score, i))
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=str)


def _found(spark, docs, queries, k, parts=1):
    docs = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, score string").repartition(parts)
    queries = spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, doc_id int")
    return sorted(map(tuple, best_documents(docs, queries, k).collect()), key=str)


def test_best_documents_match_plain_scoring(spark):
    rng = random.Random(2)
    words = [f"W{i}é"[: rng.randint(2, 4)] for i in range(90)]
    some = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(90)], k=n))
    docs = [(i, some(rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 - i, "common W1 w2, w2") for i in range(200)]  # copies: equal scores go to the smaller ids
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, some(30_000)), (5, "repeated id w3")]
    queries = [(i, some(rng.randint(1, 25))) for i in range(30)] + [(50, None), (51, "?!"), (52, "unseen"), (None, "w1 W2"), (53, "w2 common")]
    for parts in (1, 5):
        assert _found(spark, docs, queries, 10, parts) == _plain(docs, queries, 10)


def test_many_queries_take_several_passes(spark):
    docs = [(i, f"a{i % 7} b{i % 11} c") for i in range(60)]
    queries = [(i, f"a{i % 9} b{i % 13}") for i in range(600)]
    assert _found(spark, docs, queries, 3) == _plain(docs, queries, 3)


def test_nothing_to_search(spark):
    assert _found(spark, [], [(1, "a")], 10) == []
    assert _found(spark, [(1, "a")], [], 10) == []

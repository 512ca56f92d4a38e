"""Formatting and repair of conversations, on messages made up for these tests."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from starmart.llm import chat_format, conversation_repair

MESSAGES = "tree bigint, message bigint, answers bigint, role string, text string, score double, leaf string, branch int"


def _formatted(spark, rows, **options):
    messages = spark.createDataFrame([(*r, "x", 9) for r in rows], MESSAGES)  # the last two clash with names the operator uses
    best = chat_format.best_conversations(messages, **options).withColumn("formatted", F.array_join("segments.text", ""))
    best = best.withColumn("messages", chat_format.read_messages(F.col("formatted")))
    return {(r.tree, r.branch): r for r in best.collect()}


def test_branches_are_ranked_by_mean_score(spark):
    #   1 - 2 - 4        and a second tree whose first message answers one that is missing
    #     \ 3 - 5 - 6
    rows = [
        (7, 1, None, "user", "q", None), (7, 2, 1, "assistant", "low", 1.0), (7, 3, 1, "assistant", "high", 2.0),
        (7, 4, 2, "user", None, None), (7, 5, 3, None, "more", None), (7, 6, 5, "assistant", "end", 1.0),
        (8, 3, 99, "user", "alone", None), (9, 1, 2, "user", "circle", None), (9, 2, 1, "user", "circle", None), (9, 3, 2, "user", "below", None),
    ]
    found = _formatted(spark, rows, branches=2)
    assert set(found) == {(7, 1), (7, 2), (8, 1)}
    assert [m.text for m in found[7, 1].messages] == ["q", "high", "more", "end"]
    assert [(m.role, m.text) for m in found[7, 2].messages] == [("user", "q"), ("assistant", "low"), ("user", "")]
    assert (found[7, 1].score, found[7, 2].score, found[8, 1].score) == (1.5, 1.0, None)
    assert found[7, 1].last_message == 6
    assert [s.text for s in found[7, 1].segments if s.learn] == ["high", "end"]
    assert set(_formatted(spark, rows)) == {(7, 1), (8, 1)}
    assert _formatted(spark, []) == {}


def test_a_long_chain_of_replies_stays_whole(spark):
    found = _formatted(spark, [(1, i, i - 1 if i else None, "user", str(i), None) for i in range(70)])
    assert [m.text for m in found[1, 1].messages] == [str(i) for i in range(70)]


def test_control_strings_are_escaped_and_come_back(spark):
    rng = random.Random(5)
    bits = [*chat_format.CONTROL, "<", "|", "\\", "[", "INST]", "/s>", "S", "ü", "\n", "<|end|>", "<|role|>"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat_format.escape(F.col("text")).alias("safe"))
    for row in df.withColumn("back", chat_format.unescape(F.col("safe"))).collect():
        assert row.back == row.text
        assert not any(c in row.safe for c in chat_format.CONTROL)


def test_flat_conversations_follow_their_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "system", "a"), (1, 1, "user", "b"), (1, 2, "user", "c"), (2, 0, "user", None)]
    replies = chat_format.replies_in_order(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got = sorted((r.tree, r.message, r.answers, r.text) for r in replies.collect() if r.tree == 1)
    assert [r[3] for r in got] == ["a", "b", "c", "c"]
    assert [r[1:3] for r in got] == [(1, None), (2, 1), (3, 2), (4, 3)]


FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def _cheapest(messages):
    """Search by cost and letters over every edit of a conversation."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, i, at = heapq.heappop(heap)
        if i == len(messages) and at in (0, 3):
            return cost, audit
        if (i, at) in done:
            continue
        done.add((i, at))
        for role in FOLLOWS[at].keys() & {"u", "a"}:
            heapq.heappush(heap, (cost + 5, audit + "I", i, FOLLOWS[at][role]))
        if i < len(messages):
            letter, fault = messages[i]
            more = 5 * (fault == "truncated")
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, at))
            if fault not in ("blank", "duplicate"):
                if letter in FOLLOWS[at]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, FOLLOWS[at][letter]))
                for role in FOLLOWS[at].keys() & {"u", "a"}:
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, FOLLOWS[at][role]))
    raise AssertionError("no repair")


def test_the_cheapest_repair_is_found():
    rng = random.Random(9)
    for _ in range(3000):
        faults = rng.choices(["", "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=rng.randint(0, 12))
        messages = [(rng.choice("suuaa "), fault) for fault in faults]
        assert conversation_repair.cheapest_repair(messages) == _cheapest(messages), messages


def test_a_very_long_conversation_is_repaired():
    cost, audit = conversation_repair.cheapest_repair([("u", ""), ("a", "")] * 50_000 + [("u", "")])
    assert (cost, len(audit), audit.count("D")) == (2, 100_001, 1)


def test_repaired_messages_and_faults(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Hello!"), (1, 4, "user", "So"), (1, 4, "user", "Hi."), (1, None, None, None),
        (2, None, "system", "\t"), (3, 5, "system", "Be kind."),
    ]
    told = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, cost int")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(told).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 4)
    assert (one.cost, one.audit) == (7, "DKRDD")
    assert [(m.role, m.text) for m in one.repaired] == [("user", "Hi."), ("assistant", "Hello!")]
    assert (found[2].gaps, found[2].cost, found[2].audit, found[2].repaired) == (0, 2, "D", [])
    assert (found[3].cost, found[3].audit) == (2, "D")
    assert conversation_repair.repair_conversations(told.limit(0)).collect() == []

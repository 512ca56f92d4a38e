"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A conversation should be: maybe a system message, then one or more pairs of a user and an
assistant message. It may also be empty. A generalised LR parser reads the messages. Before
each it may insert missing ones, and it keeps the message, gives it another role or deletes
it. All repairs are followed at once on stacks that share their lower parts. Where two
stacks have the same top, the rest of the conversation treats both alike, so only
the cheaper repair goes on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Tables of the parser for  conversation: empty | pairs | s pairs;  pairs: u a | pairs u a.
# A state is named for what the stack holds above the bottom; P stands for pairs that are complete.
_SHIFT = {
    ("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("P", "u"): "Pu", ("sP", "u"): "Pu", ("u", "a"): "ua", ("Pu", "a"): "Pua",
}
_REDUCE = {"ua": 2, "Pua": 3}  # how many symbols become one P
_GOTO = {"": "P", "s": "sP"}
_ACCEPT = {"", "P", "sP"}
_ROLES = {"s": "system", "u": "user", "a": "assistant"}
_ALIKE = {"sP": "P"}  # tops with the same future

RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the cheapest repair and the repaired messages.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Messages follow ``turn``,
    null turns first; those of one turn are ordered by role and text. Null roles and texts count as one space.

    A message is ``blank``, or else a ``duplicate`` of an earlier one (role and text), or else ``truncated`` if it doesn't end
    in ``.``, ``!`` or ``?``. ``gaps`` counts missing turns, and ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit in order: K keeps a message, R gives it the role of a user or assistant, D deletes
    it and I inserts an empty one. They cost 0, 1, 2 and 5; blank and duplicate messages must go, and a truncated one that
    stays costs 5 more. Of equally cheap repairs, the one whose letters come first in ASCII order is taken.

    Rows are shuffled by conversation and sorted on disk where needed. A task holds one conversation at a time.
    """
    told = conversations.select(
        "conv_id", F.col("turn").cast("bigint"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    told = told.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = told.schema["conv_id"].dataType.simpleString()
    return told.mapInArrow(_repair_all, f"conv_id {kind}, {RESULT}")


def repaired_text(repaired: Column) -> Column:
    """Repaired messages as lines of ``role:text``."""
    return F.array_join(F.transform(repaired, lambda m: F.concat(m.role, F.lit(":"), m.text)), "\n")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns), strict=True)


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, names = None, ["conv_id", *(c.split()[0] for c in RESULT.split(", ")[:8])]
    text = pa.struct([("role", pa.string()), ("text", pa.string())])
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.list_(text)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)

    def known(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for b in source:
            kind = b.schema.field("conv_id").type
            yield b

    for conv_id, rows in groupby(_rows(known(batches)), key=lambda r: r[0]):
        result = repair([r[1:] for r in rows])
        held.append((conv_id, *result))
        size += sum(len(m["text"]) for m in result[-1])
        if len(held) >= 1024 or size >= 1 << 22:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def repair(messages: list[tuple[int | None, str, str]]) -> tuple:
    """The columns of RESULT for one conversation, given as (turn, role, text) in order."""
    turns = {turn for turn, _, _ in messages if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    letters = [role[:1] for _, role, _ in messages]
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(letters, letters[1:], strict=False)))
    faults, seen = [], set()
    for _, role, text in messages:
        end = text.rstrip(WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))

    cost, audit = cheapest_repair(list(zip(letters, faults, strict=True)))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, _edited(messages, audit)


def _push(stack: tuple, letter: str) -> tuple | None:
    """The stack after a role, with complete pairs reduced; None if the role can't come here. A stack is (top, the rest)."""
    top = _SHIFT.get((stack[0], letter))
    if top is None:
        return None
    stack = (top, stack)
    if top in _REDUCE:
        for _ in range(_REDUCE[top]):
            stack = stack[1]
        stack = (_GOTO[stack[0]], stack)
    return stack


def _with_inserts(stack: tuple) -> Iterator[tuple[int, str, tuple]]:
    """The stack itself, and the stacks that inserting users and assistants leads to: (cost, letters, stack)."""
    cost, letters, met = 0, "", set()
    while stack is not None and stack[0] not in met:
        met.add(stack[0])
        yield cost, letters, stack
        stack = _push(stack, "u") or _push(stack, "a")
        cost, letters = cost + INSERT, letters + "I"


def cheapest_repair(messages: list[tuple[str, str]]) -> tuple[int, str]:
    """The cost and edits of the cheapest repair of messages given as (first letter of the role, fault).

    Repairs that have read equally many messages, each ending with the edit of the last, are never the start of one another.
    So their order by letters never changes later, and a number can stand for it.
    """
    # For each top: cost, place among the edits of all tops in ASCII order, edits so far (linked), stack.
    tops = {"": (0, 0, None, ("", None))}
    for letter, fault in messages:
        stays = TRUNCATED if fault == "truncated" else 0
        found: dict[str, tuple] = {}
        for cost, place, edits, stack in tops.values():
            for extra, inserted, before in _with_inserts(stack):
                options = [(DELETE, "D", before)]
                if fault not in ("blank", "duplicate"):
                    options += [(KEEP + stays, "K", _push(before, letter))]
                    options += [(REROLE + stays, "R", _push(before, role)) for role in "ua"]
                for price, edit, after in options:
                    if after is not None:
                        way = (cost + extra + price, place, inserted + edit)
                        top = _ALIKE.get(after[0], after[0])
                        if top not in found or way < found[top][:3]:
                            found[top] = (*way, edits, after)
        order = sorted(found, key=lambda top: found[top][1:3])
        tops = {
            top: (found[top][0], place, (found[top][3], found[top][2]), found[top][4]) for place, top in enumerate(order)
        }
    ends = [
        (cost + extra, place, inserted, edits)
        for cost, place, edits, stack in tops.values()
        for extra, inserted, after in _with_inserts(stack)
        if after[0] in _ACCEPT
    ]
    cost, _, inserted, edits = min(ends, key=lambda end: end[:3])
    letters = [inserted]
    while edits is not None:
        edits, last = edits
        letters.append(last)
    return cost, "".join(reversed(letters))


def _edited(messages: list[tuple[int | None, str, str]], audit: str) -> list[dict[str, str]]:
    """The messages after the edits of a repair."""
    out, stack, rest = [], ("", None), iter(messages)
    for edit in audit:
        _, role, text = next(rest) if edit != "I" else (None, "", "")
        if edit == "D":
            continue
        letter = role[:1] if edit == "K" else "u" if _push(stack, "u") else "a"
        stack = _push(stack, letter)
        out.append({"role": role if edit == "K" else _ROLES[letter], "text": text})
    return out

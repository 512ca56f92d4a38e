"""Reply trees written out as conversations for training.

Messages answer other messages, so they form trees. Each way from a first message to
one without replies is a conversation. The best of each tree are written in one
template, with control strings inside texts escaped, and with the parts to learn marked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import checkpointed

#: The template: <|role|>ROLE<|text|>TEXT<|end|> for each message, with nothing between messages.
ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

#: Strings that tokenizers or templates read as control tokens. "<|" begins all tokens of that form.
CONTROL = ["<|", "<s>", "</s>", "<pad>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

_REST = "|".join(f"\\Q{c[1:]}\\E" for c in CONTROL)


def escape(text: Column) -> Column:
    """The text with a backslash after the first character of each control string; one that has some gets one more."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_REST})", "$1$2")


def read_messages(formatted: Column) -> Column:
    """The messages of a formatted conversation, as an array of (role, text)."""
    messages = F.split(formatted, rf"\Q{ROLE}\E")
    messages = F.slice(messages, F.lit(2), F.size(messages))
    parts = F.transform(messages, lambda m: F.split(m, rf"\Q{TEXT}\E|\Q{END}\E"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees: each message answers the one before.

    Messages follow ``turn``, null turns first. Those of one turn are ordered by role, the start of their text, and a hash of
    it, so that ids and links are found without shuffling whole texts.
    """
    told = conversations.select(F.col("conv_id").alias("tree"), "turn", "role", "text")
    order = Window.partitionBy("tree").orderBy("turn", "role", F.substring("text", 1, 64), F.xxhash64("text"))
    told = told.withColumn("message", F.row_number().over(order))
    answers = F.when(F.col("message") > 1, F.col("message") - 1)
    return told.select("tree", "message", answers.alias("answers"), "role", "text", F.lit(None).cast("double").alias("score"))


def best_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """The ``branches`` conversations of each tree with the highest mean score, in the template.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``answers`` (a message of the tree; null starts one),
    ``role``, ``text`` and ``score``. Returns ``tree``, ``branch`` (from 1), ``last_message``, ``score``, and ``segments``:
    an array of (text, learn) that joined give the formatted conversation. Only texts of the role ``learn`` are to learn.

    Null roles and texts count as empty, null scores are left out of the mean, and equal means go to the smaller last
    message. A message whose ``answers`` doesn't exist starts a conversation. Messages that answer each other in a circle
    have no first one and are in no conversation. Texts are shuffled once, by tree: a tree's messages stream through one
    task, sorted on disk where needed, and only a single conversation has to fit in memory.
    """
    ways = _ways(messages.select("tree", "message", "answers", "score"))
    scores = ways.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc_nulls_last("mean"), "leaf"))
    chosen = scores.withColumn("branch", rank).where(F.col("branch") <= branches)
    chosen = ways.drop("score").join(chosen, ["tree", "leaf"])

    # Texts and chosen ways are laid side by side, which keeps their partitioning by tree, and each way takes its text from there.
    texts = messages.select("tree", "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    told = texts.unionByName(chosen.repartition("tree"), allowMissingColumns=True)
    of_message = Window.partitionBy("tree", "message")
    told = told.withColumns({c: F.max(c).over(of_message) for c in ("role", "text")}).where("branch IS NOT NULL")
    parts = F.array(
        F.struct(F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("learn")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == learn).alias("learn")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")),
    )
    told = told.groupBy("tree", "branch").agg(
        F.max("leaf").alias("last_message"),
        F.max("mean").alias("score"),
        F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), parts.alias("parts")))).alias("messages"),
    )
    return told.withColumn("segments", F.flatten("messages.parts")).drop("messages")


def _ways(messages: DataFrame) -> DataFrame:
    """All messages on the way to each message without replies, with their distance ``above`` it.

    Each step joins the links with themselves and so doubles their reach: 20 steps do for a million messages in a row.
    """
    ids = checkpointed(messages)
    first = ids.select("tree", F.col("message").alias("up"))
    links = ids.select("tree", "message", F.col("answers").alias("up")).join(first, ["tree", "up"]).select("tree", "message", "up")
    leaves = ids.join(links.select("tree", F.col("up").alias("message")), ["tree", "message"], "left_anti")
    reach, most = [checkpointed(links)], 1 + math.log2(max(1, ids.count()))
    while not reach[-1].isEmpty() and len(reach) <= most:
        on = reach[-1].select("tree", F.col("message").alias("up"), F.col("up").alias("further"))
        reach.append(checkpointed(reach[-1].join(on, ["tree", "up"]).select("tree", "message", F.col("further").alias("up"))))
    endless = reach.pop().select("tree", "message")  # empty, but for messages in or below a circle

    ways = leaves.join(endless, ["tree", "message"], "left_anti")
    ways = ways.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("bigint").alias("above"))
    for i, link in enumerate(reach):
        further = ways.join(link, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), F.col("above") + 2**i)
        ways = checkpointed(ways.unionAll(further))
    return ways.join(ids.select("tree", "message", "score"), ["tree", "message"])

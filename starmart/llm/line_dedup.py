"""Drop lines that many documents repeat, by range-partitioned line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import checkpointed
from starmart.llm.text import WHITE_SPACE, lower_ascii, row_key


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def repeated_line_bitmaps(docs: DataFrame, min_documents: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with lines to drop: its row key, their number, and where they stand.

    Lines are compared without white space at their ends and without the case
    of A to Z; blank lines are never dropped. A line found in at least
    ``min_documents`` documents is dropped wherever it stands. Rows that repeat
    a document whole (id and text) count as that one document.

    Line hashes are range-partitioned with the document behind the hash, so one
    line held by a third of all documents spreads over many tasks, and are
    sorted by document and position; each document's first occurrence of a line
    is then counted once. ``dropped`` is a bitmap of line positions that keeps
    only the 64-bit words holding a dropped line: word number to bits.
    """
    split = docs.select(row_key(F.col(doc_id), F.col(text)).alias("row"), F.posexplode(_lines(text)).alias("pos", "line"))
    key = lower_ascii(F.btrim("line", F.lit(WHITE_SPACE)))
    lines = checkpointed(
        split.select("row", "pos", key.alias("key"))
        .where("key != ''")
        .select("row", "pos", F.xxhash64("key").alias("h"), F.hash("key").alias("g"))
    )
    # Range partitions keep a document's copies of a line together, so the window sorts each where it is and streams it.
    in_document = F.row_number().over(Window.partitionBy("h", "g", "row").orderBy("pos"))
    firsts = lines.repartitionByRange("h", "g", "row").withColumn("nth", in_document).where("nth = 1")
    frequent = firsts.groupBy("h", "g").count().where(F.col("count") >= min_documents).select("h", "g")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("pos") % 64)
    return (
        lines.join(frequent, ["h", "g"])
        .groupBy("row", F.floor(F.col("pos") / 64).cast("int").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("row")
        .agg(
            F.sum(F.bit_count("bits")).alias("n_dropped"),
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"),
        )
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, kept text, line count before dropping and number of dropped lines.

    A null text counts as one empty line. Kept lines stay as they were, joined
    by line feeds; the kept text is empty where every line goes.
    """
    bitmaps = repeated_line_bitmaps(docs, min_documents, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(F.col(doc_id), F.col(text)).alias("row"))

    def kept(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(at / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(bits, (at % 64).cast("int")) == 0

    text_kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(_lines("text"), kept), "\n")
    )
    return rows.join(bitmaps, "row", "left").select(
        "doc_id",
        text_kept.alias("text"),
        F.size(_lines("text")).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )

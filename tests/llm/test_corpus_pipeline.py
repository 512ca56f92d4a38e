"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline
from starmart.session import new_work_dir

DDL = "doc_id bigint, text string, lang string"


def test_documents_of_an_unlabelled_corpus_stay(spark):
    rows = [(1, "some clean text", None), (2, "\u0434\u0430", None), (3, None, None), (4, "12 3!", None), (5, "", None)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DDL), "")
    assert sorted(tuple(r) for r in kept.collect()) == rows[:2]


def test_missing_languages_are_filled_in(spark):
    rows = [(1, "ka mo ti ru ka mo", "aa"), (2, "sch ung ein ber sch", "bb"), (3, "ka mo ti", None), (4, "12 3!", "aa"), (5, None, "bb")]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DDL), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "aa", 2: "bb", 3: "aa"}


def test_the_whole_pipeline_keeps_clean_documents_and_columns(spark):
    rng = random.Random(8)
    words = {"aa": "ka mo ti ru la ne so pi".split(), "bb": "sch ung ein ber ver keit auf zu".split()}
    prose = lambda lang, n: " ".join("".join(rng.choices(words[lang], k=2)) for _ in range(n))
    item = prose("aa", 12)
    rows = [(i, prose(lang, 60), lang, lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, rows[3][1], "bb", "bb"), (101, rows[3][1] + " x", "bb", "bb"), (102, f"{prose('aa', 30)} {item} {prose('aa', 9)}", "aa", "aa"), (103, "12", "aa", "aa"), (104, None, None, None)]
    # The last columns clash with names that the operators use.
    clash = ["score", "languages", "lang_pred", "_row", "_position", "row", "document", "position", "set"]
    ddl = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{c} string" for c in clash)
    folder = new_work_dir(spark, "pipeline_input")
    spark.createDataFrame([(*r, *[f"{r[0]} {c}" for c in clash]) for r in rows], ddl).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    out = corpus_pipeline.run(spark, folder)
    assert out.columns[: 4 + len(clash)] == ["doc_id", "text", "lang", "source", *clash]
    got = out.collect()
    texts = {r[0]: r[1] for r in rows}
    assert {r.doc_id for r in got} <= set(range(60)) and len({r.doc_id for r in got}) > 50
    assert all(r.text == texts[r.doc_id] and r["set"] == f"{r.doc_id} set" and r._row == f"{r.doc_id} _row" for r in got)
    total = sum(len(texts[i].split()) for i in range(60))
    assert abs(sum(len(r.text.split()) for r in got) - 1.5 * total) < 0.05 * total

"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language, line_dedup, mixing, near_duplicates, passage_dedup, ranked_search, scoring, sharding, toxicity, vector_search
from starmart.session import new_work_dir
from starmart.sources.tables import TableStore


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(modulus: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents hold, as digests of the kept text."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to 150 % of their words, sources weighing 5, 2 and 1 in turn."""
    return mixing.curriculum(_table(spark, folder, "documents"), weights=[5, 2, 1], share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of nearly equal bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    docs = docs.withColumn("text_crc32", F.coalesce("text_crc32", F.lit(0)).cast("bigint"))
    return sharding.with_shards(docs, 40, TableStore(spark, new_work_dir(spark, "shards"))).select(
        "doc_id",
        F.col("shard_bytes").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out(4, 2)))
    return language.identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out(5, 0)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all other vectors."""
    return vector_search.exact_top_k(vector_search.integer_vectors(_table(spark, folder, "embeddings")), "vec_id % 50 = 0", k=5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document, learned from six sevenths of them."""
    scores = scoring.score_texts(_table(spark, folder, "documents"), learn=~held_out(7, 2), kind="lang")
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 35 or more words that also stand elsewhere, as digests of the kept text."""
    kept = passage_dedup.drop_repeated_passages(_table(spark, folder, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, three quarters in common."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), length=5, similarity=0.75)
    return groups.select("doc_id", "n_shingles", "component_id")


def best_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)

"""From raw documents to sharded training text, one stage after the other.

Each stage takes the session, the documents that the one before it kept, and the
folder of input tables. Its result is written as Parquet and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language, mixing, near_duplicates, sharding
from starmart.session import new_work_dir
from starmart.sources.tables import TableStore


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and fill in the language where none is given.

    If no document has a language, there is none to learn from, and all stay without one.
    """
    packed = docs.where(language.has_letters(F.col("text"))).select(F.struct(*docs.columns).alias("document"), "text")
    found = language.identify_languages(packed, language.learn_languages(docs), keep=["document"])
    lang = F.coalesce("document.lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return found.withColumn("document", F.col("document").withField("lang", lang)).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.one_of_each_group(docs, length=5, similarity=0.75)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into training order, each as often as the mix of sources reads it."""
    return mixing.mixed_documents(docs, weights=[5, 2, 1], share=1.5, most=2)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to 40 shards of nearly equal bytes."""
    return sharding.with_shards(docs, 40, TableStore(spark, new_work_dir(spark, "shards")))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each result stays in a new folder below the shared checkpoint folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything that its predecessor kept. All but the last
return the columns of ``documents``; ``run`` writes every stage's result as Parquet and reads it again for the
next one, so that a lost executor costs one stage at most. Stages set how many rows Python workers of the session
get at once, as documents are long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import compression, packing, repeats, simhash, toxicity
from reviewlens.sources.sinks import fresh_dir, write_parquet
from reviewlens.sources.tables import table_path


#: Rows that a Python worker gets at once: whole documents are long.
ROWS_AT_ONCE = 1000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the compression classifier rejects."""
    _small_batches(spark)
    model = compression.fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(compression.quality_score(F.col("text"), model) >= compression.ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are toxic by the threshold of their language."""
    _small_batches(spark)
    net = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity.toxicity_score(F.col("text"), net) < toxicity.toxicity_threshold(F.col("lang"), net))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    _small_batches(spark)
    return simhash.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of over 50 words that occur more than once, and drops documents of which nothing is left."""
    _small_batches(spark)
    return repeats.shortened(docs, words=51)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training."""
    _small_batches(spark)
    return packing.pack_texts(docs, F.col("text")).withColumnRenamed("example", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, data_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs

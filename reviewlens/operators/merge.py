"""Upserts into current-state Parquet tables without a transactional format.

A merge appends the rows of its batch, so it writes in proportion to the batch
and never rewrites the table. Readers pick the winning row per key from all
that was appended. The pick is a max over an order: merging is idempotent, and
any split of a log into batches gives the same table. ``compact_latest``, run
on a schedule between merges, writes the winners as a new generation of the
table, from which readers and merges go on; older generations are left for
their owner to delete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.operators.current import pick_per_key
from reviewlens.sources.files import path_exists


def _generation(spark: SparkSession, target: str) -> int:
    """The newest generation that was written completely."""
    n = 0
    while path_exists(spark, f"{target}/generation-{n + 1}/_SUCCESS"):
        n += 1
    return n


def _appended(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    path = f"{target}/generation-{_generation(spark, target)}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> None:
    """Upsert ``batch`` into the table at ``target``: per key the greatest ``order`` wins."""
    pick_per_key(batch, keys, order).write.mode("append").parquet(f"{target}/generation-{_generation(spark, target)}")


def read_latest(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The current table at ``target``, empty before the first merge."""
    return pick_per_key(_appended(spark, target, schema), keys, order)


def compact_latest(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str], order: Sequence[Column | str]) -> None:
    """Write the current rows as a new generation, so that reads need not pick among old rows again."""
    current = read_latest(spark, target, schema, keys, order)
    current.write.mode("overwrite").parquet(f"{target}/generation-{_generation(spark, target) + 1}")


def merge_distinct(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Add the distinct rows of ``batch`` to the set stored at ``target``."""
    batch.distinct().write.mode("append").parquet(f"{target}/generation-{_generation(spark, target)}")


def read_distinct(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return _appended(spark, target, schema).distinct()

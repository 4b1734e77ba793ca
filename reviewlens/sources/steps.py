"""Jobs of several steps that go on where they stopped."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.files import matching, path_exists


class Steps:
    """The results of a run's steps, stored below ``location``.

    A run that is started again at the same location reads the steps that it completed and does the others. What a
    stopped step left behind stays unused in a folder of its own.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location.rstrip("/")

    def once(self, name: str, result: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
        """The stored result of the step ``name``, computed if it isn't there yet."""
        done = matching(self._spark, f"{self._location}/{name}/*/_SUCCESS")
        if not done:
            path = f"{self._location}/{name}/{uuid.uuid4().hex}"
            result().write.partitionBy(*partition_by).parquet(path)
            return self._spark.read.parquet(path)
        return self._spark.read.parquet(done[0].removesuffix("/_SUCCESS"))


def append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Appends those ``rows`` to the Parquet table at ``path`` whose ``key`` is not in it, so that repeating adds nothing."""
    if path_exists(rows.sparkSession, path):
        there = rows.sparkSession.read.schema(rows.schema).parquet(path)
        same = F.col("new.key").eqNullSafe(F.col("old.key"))
        new = rows.select(F.struct("*").alias("row"), F.col(key).alias("key")).alias("new")
        rows = new.join(there.select(F.col(key).alias("key")).alias("old"), same, "left_anti").select("row.*")
        if rows.isEmpty():
            return
    rows.write.mode("append").parquet(path)

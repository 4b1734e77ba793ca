"""Where results are written, and how lineage is cut.

Scratch data and default table locations live under the shared folder the
cluster names in ``spark.checkpoint.dir`` (read from the session, never a
machine-local temporary folder). Every run takes a fresh sub-folder, so runs
never overwrite each other's files and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/reviewlens/{label}-{uuid.uuid4().hex}"


def run_dir(spark: SparkSession, label: str, parent: str | None) -> str:
    """A new location for one run's outputs, below ``parent`` if it is given."""
    return f"{parent.rstrip('/')}/run-{uuid.uuid4().hex}" if parent else fresh_dir(spark, label)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``; a new database gets its own fresh location.

    A fresh location keeps a new session from colliding with table folders an
    earlier session left behind in a shared warehouse.
    """
    if spark.catalog.databaseExists(database):
        return
    where = location or f"{fresh_dir(spark, 'warehouse')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def replace_table(df: DataFrame, table: str, stored: bool = False) -> DataFrame:
    """Replace a catalog table with ``df`` and read it back.

    Unless it only reads ``stored`` files, ``df`` is computed and stored first, so
    that a failure in it leaves the old table as it was. The overwrite itself is not atomic on plain Parquet;
    readers that need isolation should read a fresh location per run.
    """
    rows = df if stored else write_parquet(df, fresh_dir(df.sparkSession, "table"))
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading the written files."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before a result feeds several branches, so model calls upstream are
    not repeated per branch, and so a lost executor does not recompute them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Readers for the review, inference and evaluation tables.

Tables are Parquet datasets named ``<name>.parquet`` under a data folder (a
single file or a directory of part files). Readers declare the schema: the
footer of every new file is checked first, so a file whose columns or types differ from
the declaration raises instead of yielding NULL columns, and the scan is then
planned with the declared schema so Catalyst can prune columns and push
filters into the Parquet reader.

Logs may go on in a second folder, ``logs_dir``, where the data folder is read-only: rows
that jobs append to ``<logs_dir>/<name>`` count as rows of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources import schemas
from reviewlens.sources.columns import check_files, check_schema
from reviewlens.sources.files import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if any file's columns differ."""
    table = spark.read.schema(schema).parquet(path)
    if len(table.inputFiles()) > 1:
        check_files(spark, path, schema)
    else:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return read_parquet_declared(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_log(spark: SparkSession, data_dir: str, name: str, logs_dir: str | None = None) -> DataFrame:
    """A table with the rows that were appended to it in ``logs_dir``."""
    table, more = read_table(spark, data_dir, name), log_path(logs_dir, name) if logs_dir else None
    if more and path_exists(spark, more):
        return table.unionByName(spark.read.schema(table.schema).parquet(more))
    return table


def log_path(logs_dir: str, name: str) -> str:
    return f"{logs_dir.rstrip('/')}/{name}"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def insight_log(spark: SparkSession, data_dir: str, logs_dir: str | None = None) -> DataFrame:
    return read_log(spark, data_dir, "insight_log", logs_dir)


def golden_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "golden_set")


def eval_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_outputs")


def judge_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judge_verdicts")


def trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trace_spans")


def prompt_log(spark: SparkSession, data_dir: str, logs_dir: str | None = None) -> DataFrame:
    return read_log(spark, data_dir, "prompt_log", logs_dir)


def alias_log(spark: SparkSession, data_dir: str, logs_dir: str | None = None) -> DataFrame:
    return read_log(spark, data_dir, "alias_log", logs_dir)


def few_shot_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "few_shot_examples")


def judges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judges")

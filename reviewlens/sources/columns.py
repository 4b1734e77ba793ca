"""Checks that every file of a table has the declared columns, and remembers which files it has checked."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import sinks
from reviewlens.sources.files import path_exists

#: Files that the driver opens at the same time, where only Spark can open them.
AT_ONCE = 16
_FILE = ["path", "length", "modificationTime"]


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _strip(dt: T.DataType) -> T.DataType:
    """Data type without nullability flags, for comparing declarations."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip(dt.keyType), _strip(dt.valueType))
    return dt


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has exactly the declared columns."""
    got = {f.name: _strip(f.dataType) for f in actual.fields}
    want = {f.name: _strip(f.dataType) for f in declared.fields}
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        retyped = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise SchemaMismatch(
            f"{what}: columns differ from the declared schema "
            f"(missing={missing}, unexpected={extra}, retyped={retyped})"
        )


def _stored_columns(path: str) -> str | None:
    """A file's columns as Spark would name them; None where this task has no access to the file's store."""
    from pyarrow import fs, parquet
    from pyspark.sql.pandas.types import from_arrow_schema

    try:
        store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
        with store.open_input_file(name) as file:
            arrow = parquet.ParquetFile(file).schema_arrow
    except (OSError, ValueError, NotImplementedError, ImportError):
        return None
    own = (arrow.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata")
    return own.decode() if own else from_arrow_schema(arrow, prefer_timestamp_ntz=True).json()


def _with_columns(files: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_stored_columns(p) for p in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*_FILE, "columns"])

    return files.mapInArrow(read, T.StructType([*files.schema.fields, T.StructField("columns", T.StringType())]))


def check_files(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` if any Parquet file at ``path`` lacks a declared column or has another one.

    Files are opened in tasks, and only those that are new or changed since they were last checked against the same
    declaration; the list of checked files is kept below the session's shared folder.
    """
    files = spark.read.format("binaryFile").load(path).select(*_FILE)
    try:
        name = hashlib.md5(f"{path}\n{declared.json()}".encode(), usedforsecurity=False).hexdigest()
        known = f"{sinks.checkpoint_root(spark)}/reviewlens/checked-files/{name}"
    except sinks.NoSharedFolder:
        known = None
    if known and path_exists(spark, known):
        files = files.join(spark.read.schema(files.schema).parquet(known), _FILE, "left_anti")
        if files.isEmpty():
            return
    found = _with_columns(files)
    if known:
        found = sinks.write_parquet(found, sinks.fresh_dir(spark, "file-columns"))
    for row in found.where("columns IS NOT NULL").groupBy("columns").agg(F.min("path").alias("path")).collect():
        check_schema(T.StructType.fromJson(json.loads(row["columns"])), declared, row["path"])
    closed = [row["path"] for row in found.where("columns IS NULL").select("path").collect()]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for file, columns in zip(closed, pool.map(lambda f: spark.read.parquet(f).schema, closed), strict=True):
            check_schema(columns, declared, file)
    if known:
        sinks.append_parquet(found.select(*_FILE), known)

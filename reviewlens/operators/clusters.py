"""Clusters of reviews whose texts are copies or extensions of one another.

Two normalised texts are linked when they are equal, or when one is a prefix
of the other and the shorter has at least ``min_prefix`` code points;
clusters are the connected components of these links.

No pairs are ever enumerated. Equal texts collapse in an aggregation first.
For prefix links, every text's component is identified by its *root*: the
shortest text in the set (of at least ``min_prefix`` code points) that is a
prefix of it. In sorted order the texts starting with a root form one
contiguous block, so a single ordered scan assigns roots. The scan runs in
parallel over range partitions; the only state that crosses a partition
boundary is the root open at its end, combined on the driver from one
summary row per partition (first text, last text, local end root).
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import sinks

_KEY, _ROOT = "key", "root"


def _scan(keys, min_prefix: int, root: str | None):
    """Roots for sorted keys, starting with the open root ``root``."""
    roots = []
    for key in keys:
        if root is not None and key.startswith(root):
            roots.append(root)
            continue
        root = key if len(key) >= min_prefix else None
        roots.append(key)
    return roots, root


def _summaries(sorted_keys: DataFrame, min_prefix: int) -> list[tuple]:
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("first", T.StringType()),
            T.StructField("last", T.StringType()),
            T.StructField("end_root", T.StringType()),
        ]
    )

    def summarise(batches):
        first = last = root = None
        for pdf in batches:
            keys = pdf[_KEY].tolist()
            if keys:
                _, root = _scan(keys, min_prefix, root)
                first, last = keys[0] if first is None else first, keys[-1]
        if first is not None:
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last], "end_root": [root]})

    # One row per non-empty partition.
    return sorted(tuple(r) for r in sorted_keys.select(_KEY).mapInPandas(summarise, schema).collect())


def _incoming_roots(summaries: list[tuple]) -> dict[int, str]:
    incoming: dict[int, str] = {}
    state = None
    for part, first, last, end_root in summaries:
        carried = state if state is not None and first.startswith(state) else None
        if carried is not None:
            incoming[part] = carried
        state = carried if carried is not None and last.startswith(carried) else end_root
    return incoming


def prefix_roots(keys: DataFrame, min_prefix: int = 40) -> DataFrame:
    """Root of every distinct key in ``keys`` (a one-column DataFrame named ``key``)."""
    ranged = sinks.materialize(keys.repartitionByRange(_KEY).sortWithinPartitions(_KEY))
    incoming = _incoming_roots(_summaries(ranged, min_prefix))
    schema = T.StructType([T.StructField(_KEY, T.StringType()), T.StructField(_ROOT, T.StringType())])

    def assign(batches):
        part = TaskContext.get().partitionId()
        root = incoming.get(part)
        for pdf in batches:
            keys_list = pdf[_KEY].tolist()
            roots, root = _scan(keys_list, min_prefix, root)
            yield pd.DataFrame({_KEY: keys_list, _ROOT: roots})

    return ranged.select(_KEY).mapInPandas(assign, schema)


def near_duplicate_clusters(texts: DataFrame, id_col: str, key_col: str, min_prefix: int = 40) -> DataFrame:
    """``id_col``, ``cluster_id`` and ``cluster_size`` for every text in a cluster of two or more.

    ``texts`` has one row per id with its normalised text in ``key_col``.
    """
    keyed = texts.select(F.col(id_col).alias("id"), F.col(key_col).alias(_KEY))
    distinct = keyed.groupBy(_KEY).agg(F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n"))
    distinct = sinks.materialize(distinct)
    roots = prefix_roots(distinct.select(_KEY), min_prefix)
    per_key = distinct.join(roots, _KEY)
    clusters = per_key.groupBy(_ROOT).agg(F.min("min_id").alias("cluster_id"), F.sum("n").alias("cluster_size"))
    key_cluster = per_key.join(clusters, _ROOT).where(F.col("cluster_size") >= 2).select(
        F.sha2(F.col(_KEY), 256).alias("kh"), "cluster_id", "cluster_size"
    )
    members = keyed.select("id", F.sha2(F.col(_KEY), 256).alias("kh"))
    return members.join(key_cluster, "kh").select(
        F.col("id").alias(id_col), "cluster_id", F.col("cluster_size").cast("long").alias("cluster_size")
    )

"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``edges`` (``a``, ``b``).

    Nodes are of one orderable type; links to itself or to NULL say nothing about a node. Each turn
    links all larger neighbours of a node, then all smaller ones, to the smallest neighbour, until only stars
    are left. Every turn is written to the shared checkpoint folder, and no neighbourhood is ever gathered.
    """
    links = materialize(_downward(edges))
    before = None
    while (now := _checksum(links)) != before:
        before = now
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
        larger = _downward(larger)
        smaller = _to_smallest(larger)
        links = materialize(
            _downward(
                smaller.select(F.col("b").alias("a"), F.col("smallest").alias("b")).union(
                    smaller.select("a", F.col("smallest").alias("b"))
                )
            )
        )
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from a larger node ``a`` to a smaller node ``b``."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    return links.join(smallest, "a")


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

"""Exact nearest vectors by inner product, for a set of queries against all rows.

Queries and vectors are dealt into tiles of bounded size. Each pair of tiles is one matrix product, of which only
the best rows per query are kept; the lists of one query are then merged as a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import table_path

QUERY_TILE, VECTOR_TILE = 4096, 16384
#: Elements of a product that are held at a time.
PRODUCT = 1 << 21
#: Lists that are merged into one at each level of the tree.
FAN_IN = 32
_MATCHES = "query_row bigint, query_id bigint, shard bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components that a shorter vector lacks are zero."""
    array = vectors.combine_chunks()
    lengths = array.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(array), width))
    out[np.arange(width) < lengths[:, None]] = array.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its position, and positions and scores of the ``k`` best vectors, ties to the smaller id."""
    width = max((len(v) for t in (queries, vectors) for v in t["v"]), default=0)
    a, b = _matrix(queries["v"], width), _matrix(vectors["v"], width)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 2**53:  # doubles would round
        a, b = a.astype(np.int64), b.astype(np.int64)
    own, rows = queries["row"].to_numpy(), vectors["row"].to_numpy()
    step = max(1, PRODUCT // len(b))
    for at in range(0, len(a), step):
        for i, scores in enumerate((a[at : at + step] @ b.T).astype(np.int64), at):
            places = np.flatnonzero(rows != own[i])
            if len(places) > k:
                least = np.partition(scores[places], len(places) - k)[-k]
                places = places[scores[places] >= least]
            places = places[np.argsort(-scores[places], kind="stable")[:k]]  # vectors come in order of id
            yield i, places, scores[places]


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    Components become ``floor(scale * x)``, so that scores are exact integers. Every row but the query's own is a
    candidate, also rows with the same id. Vectors that are NULL or hold NULL, infinite or undefined components
    take no part. Scores must fit into 64 bits.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    rows = vectors.where(usable).select(
        F.col(key).cast("bigint").alias("id"), scaled.alias("v"), is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")
    )
    size = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    shards, tiles = (max(1, -(-n // tile)) for n, tile in ((size["all"], VECTOR_TILE), (size["queries"], QUERY_TILE)))
    spread = F.xxhash64("row")
    asked = rows.where("is_query").select("id", "v", "row", F.pmod(spread, F.lit(tiles)).cast("int").alias("tile"), _each(shards).alias("shard"))
    # Named anew: both sides of a cogroup must not share columns.
    stored = rows.select(*(F.col(c).alias(c) for c in ("id", "v", "row")), F.pmod(spread, F.lit(shards)).cast("int").alias("shard"), _each(tiles).alias("tile"))

    def multiply(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "shard", "vec_id", "score"]
        if not len(queries) or not len(candidates):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        candidates = candidates.sort_by("id")
        found = list(_best(queries, candidates, k))
        query = np.repeat([i for i, _, _ in found], [len(p) for _, p, _ in found]).astype(np.int64)
        place = np.concatenate([p for _, p, _ in found])
        columns = [
            queries["row"].take(pa.array(query)),
            queries["id"].take(pa.array(query)),
            pa.array(np.full(len(query), candidates["shard"][0].as_py(), np.int64)),
            candidates["id"].take(pa.array(place)),
            pa.array(np.concatenate([s for _, _, s in found])),
        ]
        return pa.table(columns, names)

    matches = asked.groupBy("tile", "shard").cogroup(stored.groupBy("tile", "shard")).applyInArrow(multiply, _MATCHES)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    while True:
        shards = -(-shards // FAN_IN)
        merged = matches.groupBy("query_row", "query_id", F.expr(f"shard div {FAN_IN}").alias("shard")).agg(best.alias("best"))
        ranked = merged.select("query_row", "query_id", "shard", F.posexplode("best").alias("place", "m"))
        if shards == 1:
            return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "m.vec_id", (-F.col("m.below")).alias("score"))
        matches = ranked.select("query_row", "query_id", "shard", "m.vec_id", (-F.col("m.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_matches(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)), 5)

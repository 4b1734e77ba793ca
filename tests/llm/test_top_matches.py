import math
import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import topk


def _plain(rows, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, (i, v) in enumerate(usable):
        if i % 10 == 0:
            others = sorted((-sum(x * y for x, y in zip(v, w)), j) for b, (j, w) in enumerate(usable) if b != a)
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(others[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [16384, 40])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(topk, "VECTOR_TILE", tile)
    monkeypatch.setattr(topk, "QUERY_TILE", tile)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    draw = random.Random(6)
    rows = [(i, [draw.choice([-1.0, -0.3, 0.0, 0.7]) for _ in range(6)]) for i in range(300)]
    rows += [(10, [1.0] * 6), (10, [1.0] * 6), (900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (910, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("row", F.lit(1))
    asked = F.col("vec_id") % 10 == 0
    found = topk.top_matches(vectors, asked, 5).collect()
    as_floats = [(r.vec_id, r.embedding) for r in vectors.collect()]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == _plain(as_floats, 5)
    assert topk.top_matches(vectors.where("vec_id = 10").limit(1), asked, 5).count() == 0
    assert topk.top_matches(vectors.where("false"), asked, 5).count() == 0

"""Condensing texts under a prompt limit. All texts are made up for the tests."""

import zlib

import pytest
from pyspark.sql import functions as F
from reviewlens.plans.briefs import franchise_feedback_brief
from reviewlens.plans.monitoring import feedback_digest

TEMPLATE = "Say it in one line:\n{{review}}"


def _texts(spark):
    many = spark.range(20_000).selectExpr("IF(id % 10 = 0, NULL, 1L) AS shop", "CAST(1000000 + id AS string) AS text")
    few = spark.createDataFrame([(2, "5 6"), (3, None), (3, "7"), (4, " ".join(map(str, range(100_000, 130_000))))], "shop long, text string")
    return many.union(few)


def test_briefs_cover_the_whole_digest(spark, sf001):
    digest = {r.franchiseID: (r.n, r.s) for r in feedback_digest(spark, sf001).groupBy("franchiseID").agg(F.sum("cnt").alias("n"), F.count("*").alias("s")).collect()}
    briefs = franchise_feedback_brief(spark, sf001, token_limit=64).collect()
    assert {r.franchiseID: (r.n_feedback, r.n_summaries) for r in briefs} == digest
    assert all(r.brief and "\n" not in r.brief and r.max_prompt_tokens <= 64 for r in briefs)

"""Releasing prompts: the logs that a release leaves, whatever stops it, and what a release report counts."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import prompts as P
from reviewlens.plans import release
from reviewlens.plans.evaluation import golden
from reviewlens.sources import tables

NAME = "bakery.review_insights"


class _Stopped(Exception):
    pass


def _logs(spark, data, logs):
    prompts = tables.prompt_log(spark, data, logs).orderBy("seq").select("seq", "name", "template").collect()
    aliases = tables.alias_log(spark, data, logs).orderBy("seq").select("seq", "name", "alias", "version").collect()
    return [tuple(r) for r in prompts], [tuple(r) for r in aliases]


def test_a_template_without_a_single_placeholder_writes_nothing(spark, sf0001, tmp_path):
    with pytest.raises(P.PromptError):
        release.prompt_release_cycle(spark, sf0001, few_shot_version=5, logs_dir=f"{tmp_path}/logs")
    assert not os.path.exists(f"{tmp_path}/logs")


def test_answers_belong_to_the_release_in_force(spark, sf001):
    log = spark.read.parquet(f"{sf001}/insight_log.parquet").where(F.col("prompt_name") == NAME)
    rows = log.distinct().select("review_id", "prompt_version", "error", "insight", F.unix_micros("processed_at").alias("at")).collect()
    releases = tables.alias_log(spark, sf001).where(f"name = '{NAME}' AND alias = 'production'").select("seq", "version", F.unix_micros("set_at").alias("at")).collect()
    want = {r.seq: Counter() for r in releases}
    for row in rows:
        live = max((r for r in releases if r["at"] <= row["at"]), key=lambda r: r.seq, default=None)
        if live and live.version == row.prompt_version:
            want[live.seq].update(calls=1, failed=row.error is not None)
    found = {r.seq: r for r in release.production_release_report(spark, sf001).collect()}
    assert {k: (r.calls, r.failed) for k, r in found.items()} == {k: (c["calls"], c["failed"]) for k, c in want.items()}
    assert sum(c["calls"] for c in want.values()) > 1_000

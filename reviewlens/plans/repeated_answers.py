"""What a second look at stored answers gives: how stable they are, what can be saved, what another prompt says."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions import jsoncols as J
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import HashInsightModel, ModelBackend, RequestOptions
from reviewlens.operators.current import current_insights
from reviewlens.operators.inference import ai_query
from reviewlens.operators.insights import parse_strict, with_reason
from reviewlens.operators.monitoring import topic_jaccard
from reviewlens.plans.extraction import append_spans
from reviewlens.plans.monitoring import DEFAULT_PROMPT
from reviewlens.plans.traces import trace_integrity
from reviewlens.sources import sinks, tables


def _topic_set(topics: str) -> Column:
    return F.array_sort(F.array_distinct(topics))


def insight_stability_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint, how often the second answer to the same prompt differs from the first.

    A prompt is a distinct model, prompt version and review text, whatever review it came from. An answer that
    becomes usable or stops being usable counts as ``rescued`` or ``spoiled``, other differences in sentiment or
    topics as ``result_changed``.
    """
    prompt = ["model", "prompt_name", "prompt_version", "text"]
    order = ["processed_at", "attempt", "review_id", "insight"]
    log = tables.insight_log(spark, data_dir).where(F.col("review").isNotNull() & F.col("insight").isNotNull())
    answers = log.withColumn("text", F.sha2("review", 256)).drop("review").distinct()
    place = F.row_number().over(Window.partitionBy(*prompt).orderBy(*order))
    two = answers.withColumn("place", place).where("place <= 2")
    read = parse_strict(with_reason(two, "insight"), "insight", object_required=True)
    answer = F.struct("insight", F.col("reason").isNull().alias("usable"), F.struct("sentiment", _topic_set("topics")).alias("result"))
    pairs = read.groupBy(*prompt).agg(F.max(F.when(F.col("place") == 1, answer)).alias("a"), F.max(F.when(F.col("place") == 2, answer)).alias("b"))
    both = F.col("a.usable") & F.col("b.usable")
    counts = pairs.groupBy("model").agg(
        F.count("*").alias("prompts"),
        F.count("b").alias("repeated"),
        F.count_if(F.col("a.insight") != F.col("b.insight")).alias("text_changed"),
        F.count_if(both & (F.col("a.result") != F.col("b.result"))).alias("result_changed"),
        F.count_if(~F.col("a.usable") & F.col("b.usable")).alias("rescued"),
        F.count_if(F.col("a.usable") & ~F.col("b.usable")).alias("spoiled"),
    )
    changed = F.col("result_changed") + F.col("rescued") + F.col("spoiled")
    return counts.withColumn("changed_pct", F.try_divide(100.0 * changed, "repeated"))


def _objects(text: str) -> list[str]:
    """Strictly valid JSON objects in a text, from the left, none within another."""

    def unique(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def refuse(name: str) -> None:
        raise ValueError(name)

    decoder, found, at = json.JSONDecoder(object_pairs_hook=unique, parse_constant=refuse), [], text.find("{")
    while at >= 0:
        try:
            _, end = decoder.raw_decode(text, at)
            found.append(text[at:end])
        except (ValueError, RecursionError):
            end = at + 1
        at = text.find("{", end)
    return found


@F.arrow_udf(T.ArrayType(T.StringType()))
def _objects_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([None if t is None else _objects(t) for t in texts.to_pylist()], pa.list_(pa.string()))


def insight_salvage(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Insights inside stored answers that fail only for what stands around them, such as fences or a greeting.

    An answer with several different insights is not decided upon. What was saved goes to the ``clean`` table of the
    run, the rest to ``quarantine``; no model is called.
    """
    columns = ("review_id", "prompt_version", "insight", "attempt", "processed_at")
    checked = with_reason(current_insights(tables.insight_log(spark, data_dir).select(*columns)), "insight")
    failed = checked.where(F.col("reason").isNotNull() & (F.col("reason") != "call_failed")).select("review_id", "prompt_version", "insight", "reason")
    objects = failed.select("review_id", "prompt_version", "reason", F.explode_outer(_objects_in(F.col("insight"))).alias("object"))
    fitting = with_reason(objects, "object", "misfit")
    fits = F.when(F.col("object").isNotNull() & F.col("misfit").isNull(), F.col("object"))
    one = fitting.groupBy("review_id", "prompt_version", "reason").agg(F.min(fits).alias("least"), F.max(fits).alias("most"))
    salvaged = one.select("review_id", "prompt_version", "reason", F.when(F.col("least") == F.col("most"), F.col("least")).alias("salvaged"))
    parsed = parse_strict(salvaged, "salvaged").drop("parse_error")
    target = sinks.run_dir(spark, "salvage", output_dir)
    stored = sinks.write_parquet(parsed, f"{target}/all")
    stored.where("salvaged IS NOT NULL").write.parquet(f"{target}/clean")
    stored.where("salvaged IS NULL").write.parquet(f"{target}/quarantine")
    return stored


def trace_replay_evaluation(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    alias: str = "staging",
    run_name: str = "trace_replay",
    trace_dir: str | None = None,
) -> DataFrame:
    """What the staging prompt answers to the reviews of stored production traces, beside what was answered then.

    Only traces with a root that holds the review can be replayed. The new calls are traced under ``run_name``.
    """
    ref = P.resolve_alias(tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir), name, alias)
    inputs = J.strict_json(F.col("inputs"))
    roots = tables.trace_spans(spark, data_dir).where(F.col("parent_id").isNull() & F.col("run_name").isNull()).select(
        "trace_id", "review_id", "prompt_version", F.col("outputs").alias("stored_insight"), J.string_field(inputs["value"], "$.review").alias("review")
    )
    roots = roots.where(F.col("review").isNotNull()).dropDuplicates(["trace_id"])
    usable = trace_integrity(spark, data_dir).where("pairable").select("trace_id")
    requests = roots.join(usable, "trace_id", "left_semi").withColumn("prompt", P.render_review(ref.template, F.col("review")))
    answered = ai_query(requests, "prompt", backend, response="insight", error="error", usage=True)
    stored = sinks.write_parquet(answered, sinks.fresh_dir(spark, "replay"))
    calls = stored.withColumn("prompt_version", F.lit(ref.version))
    append_spans(calls, f"{run_name}-{uuid.uuid4().hex}", RequestOptions(), trace_dir or sinks.fresh_dir(spark, "traces"), run_name, key="trace_id")
    sides = stored
    for side, text in (("a", "stored_insight"), ("b", "insight")):
        read = parse_strict(sides, text)
        sides = read.select(*sides.columns, F.col("sentiment").alias(f"sentiment_{side}"), F.col("topics").alias(f"topics_{side}"))
    return sides.select(
        "trace_id",
        "review_id",
        "prompt_version",
        F.lit(ref.version).cast("int").alias("candidate_version"),
        "stored_insight",
        "insight",
        (F.col("sentiment_a") == F.col("sentiment_b")).alias("same_sentiment"),
        topic_jaccard("topics_a", "topics_b").alias("topic_jaccard"),
    )

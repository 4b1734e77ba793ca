"""Reports over stored traces of model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import jsoncols as J
from reviewlens.functions.timecols import millis_between
from reviewlens.operators.monitoring import with_percentiles
from reviewlens.sources import tables


def trace_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, errors, tokens and latency per model, prompt version and evaluation run."""
    spans = (
        tables.trace_spans(spark, data_dir)
        .where(F.col("span_type") == "LLM")
        .dropDuplicates(["trace_id", "span_id"])
        .withColumn("ms", millis_between(F.col("start_time"), F.col("end_time")))
    )
    groups = ["model", "prompt_version", "run_name"]
    usage = spans.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("status") == "ERROR", 1)).alias("errors"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
    )
    return with_percentiles(usage, spans, groups, "ms", {"p50_ms": 0.5, "p95_ms": 0.95})


def trace_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: roots, orphans, duplicate rows, unfinished spans, and whether it can be paired.

    Parent lookups are an equi-join on (trace_id, span id) against the
    distinct span keys, then one aggregation per trace; duplicate span rows
    are copies, so distinct counts over span ids ignore them.
    """
    parsed = J.strict_json(F.col("inputs"))
    has_review = F.coalesce(
        parsed["valid"] & J.is_object(parsed["value"]) & F.try_variant_get(parsed["value"], "$.review", "variant").isNotNull(),
        F.lit(False),
    )
    # Requests are reduced to a flag before anything is shuffled.
    spans = tables.trace_spans(spark, data_dir).select(
        "trace_id", "span_id", "parent_id", "span_type", "end_time", F.when(F.isnull("parent_id"), has_review).alias("has_review")
    )
    parents = spans.select(F.col("trace_id").alias("p_trace"), F.col("span_id").alias("p_span")).distinct()
    linked = spans.join(
        parents, (spans["trace_id"] == parents["p_trace"]) & (spans["parent_id"] == parents["p_span"]), "left"
    )
    orphan = F.col("parent_id").isNotNull() & F.col("p_span").isNull()
    root = F.col("parent_id").isNull()
    per_trace = linked.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("span_id").alias("n_spans"),
        F.countDistinct(F.when(root, F.col("span_id"))).alias("n_roots"),
        F.countDistinct(F.when(orphan, F.col("span_id"))).alias("orphans"),
        F.countDistinct(F.when(F.col("end_time").isNull(), F.col("span_id"))).alias("unfinished"),
        F.max(F.when(root, F.struct((F.col("span_type") == "CHAIN").alias("chain"), F.col("has_review").alias("review")))).alias(
            "root"
        ),
    )
    pairable = (F.col("n_roots") == 1) & F.coalesce(F.col("root.chain") & F.col("root.review"), F.lit(False))
    return per_trace.select(
        "trace_id",
        "n_spans",
        (F.col("rows") - F.col("n_spans")).alias("dup_rows"),
        "n_roots",
        "orphans",
        "unfinished",
        pairable.alias("pairable"),
    )

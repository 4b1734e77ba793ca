"""Declared schemas of the tables the library reads and writes.

Every reader in :mod:`reviewlens.sources.tables` applies one of these instead
of inferring a schema, so a file whose columns drift fails loudly rather than
silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("new_id", T.LongType()),
        T.StructField("franchiseID", T.LongType()),
        T.StructField("review_date", T.TimestampType()),
        T.StructField("review", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

INSIGHT_LOG = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("franchiseID", T.LongType()),
        T.StructField("review_date", T.TimestampType()),
        T.StructField("review", T.StringType()),
        T.StructField("prompt_name", T.StringType()),
        T.StructField("prompt_version", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("insight", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

GOLDEN_SET = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("review", T.StringType()),
        T.StructField("expected_sentiment", T.StringType()),
        T.StructField("expected_topics", T.ArrayType(T.StringType())),
        T.StructField("dataset", T.StringType()),
        T.StructField("labeler", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

EVAL_OUTPUTS = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("prompt_version", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("evaluated_at", T.TimestampType()),
    ]
)

JUDGE_VERDICTS = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("judge", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("rationale", T.StringType()),
        T.StructField("judge_model", T.StringType()),
        T.StructField("judged_at", T.TimestampType()),
    ]
)

TRACE_SPANS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("span_type", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("prompt_version", T.IntegerType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("review_id", T.LongType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("outputs", T.StringType()),
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
    ]
)

PROMPT_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("template", T.StringType()),
        T.StructField("commit_message", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

ALIAS_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)

FEW_SHOT_EXAMPLES = T.StructType(
    [
        T.StructField("prompt_name", T.StringType()),
        T.StructField("ord", T.IntegerType()),
        T.StructField("review", T.StringType()),
        T.StructField("output", T.StringType()),
    ]
)

JUDGES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("instructions", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("verdicts", T.ArrayType(T.StringType())),
    ]
)

TABLES: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "insight_log": INSIGHT_LOG,
    "golden_set": GOLDEN_SET,
    "eval_outputs": EVAL_OUTPUTS,
    "judge_verdicts": JUDGE_VERDICTS,
    "trace_spans": TRACE_SPANS,
    "prompt_log": PROMPT_LOG,
    "alias_log": ALIAS_LOG,
    "few_shot_examples": FEW_SHOT_EXAMPLES,
    "judges": JUDGES,
}

# The parsed form of a model answer, as requested by the extraction prompt.
INSIGHT = T.StructType(
    [
        T.StructField("sentiment", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField(
            "actionable_feedback",
            T.StructType(
                [
                    T.StructField("has_feedback", T.BooleanType()),
                    T.StructField("summary", T.StringType()),
                ]
            ),
        ),
    ]
)

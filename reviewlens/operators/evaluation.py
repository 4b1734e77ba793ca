"""Judging predictions and summarising verdicts.

Rule judges are Column expressions over a prediction's raw text and its
golden labels, so they run inside whole-stage code generation with no
Python. Model judges render each judge's instructions per prediction and go
through ``ai_query``. Verdicts are kept long (one row per run, record and
judge) so every summary is a plain aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import jsoncols as J
from reviewlens.functions.labels import normalise_sentiment, normalise_topics, vocabulary
from reviewlens.functions.text import strip_white_space
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import ModelBackend
from reviewlens.operators.inference import ai_query

SENTIMENT_JUDGE = "sentiment_correctness"
SCHEMA_JUDGE = "schema_compliance"
TOPICS_JUDGE = "topics_relevance"
RULE_JUDGES = (SENTIMENT_JUDGE, SCHEMA_JUDGE, TOPICS_JUDGE)

PASS, FAIL = "pass", "fail"


def _strict(output: Column, parsed: Column | None) -> tuple[Column, Column]:
    parsed = J.strict_json(output) if parsed is None else parsed
    value = parsed["value"]
    return value, F.coalesce(parsed["valid"] & J.is_object(value), F.lit(False))


def sentiment_verdict(output: Column, expected_sentiment: Column, parsed: Column | None = None) -> Column:
    """pass when the predicted sentiment (trimmed, lower-cased) equals the normalised label.

    NULL when the call failed or the label is unusable; unparseable output fails.
    """
    value, is_obj = _strict(output, parsed)
    predicted = F.lower(strip_white_space(F.when(is_obj, J.string_field(value, "$.sentiment"))))
    expected = normalise_sentiment(expected_sentiment)
    verdict = F.when(F.coalesce(predicted == expected, F.lit(False)), F.lit(PASS)).otherwise(F.lit(FAIL))
    return F.when(output.isNotNull() & expected.isNotNull(), verdict)


def schema_verdict(output: Column, parsed: Column | None = None) -> Column:
    """pass when the output is a valid insight object with correctly typed fields."""
    reason = J.insight_shape_reason(output, J.strict_json(output) if parsed is None else parsed)
    return F.when(output.isNotNull(), F.when(reason.isNull(), F.lit(PASS)).otherwise(F.lit(FAIL)))


def topics_verdict(output: Column, expected_topics: Column, parsed: Column | None = None) -> Column:
    """Rule form of topic relevance: overlap with the labels, and nothing outside the vocabulary."""
    value, is_obj = _strict(output, parsed)
    predicted = F.when(is_obj, J.string_array_field(value, "$.topics"))
    expected = normalise_topics(expected_topics)
    in_vocab = F.forall(predicted, lambda t: F.array_contains(vocabulary(), t))
    good = F.coalesce(F.arrays_overlap(predicted, expected) & in_vocab, F.lit(False))
    return F.when(output.isNotNull() & (F.size(expected) > 0), F.when(good, F.lit(PASS)).otherwise(F.lit(FAIL)))


def rule_verdicts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long verdict table of the three rule judges.

    ``predictions`` has ``keys``, ``output``, ``expected_sentiment`` and
    ``expected_topics``; the result has ``keys``, ``judge`` and ``verdict``.
    """
    # The answer is parsed once for all judges.
    rows = J.with_strict_json(predictions, "output", "__json")
    parsed = F.struct(F.col("__json_valid").alias("valid"), F.col("__json").alias("value"))
    output = F.col("output")
    by_judge = {
        SENTIMENT_JUDGE: sentiment_verdict(output, F.col("expected_sentiment"), parsed),
        SCHEMA_JUDGE: schema_verdict(output, parsed),
        TOPICS_JUDGE: topics_verdict(output, F.col("expected_topics"), parsed),
    }
    verdicts = F.array(*[F.struct(F.lit(judge).alias("judge"), verdict.alias("verdict")) for judge, verdict in by_judge.items()])
    return rows.select(*keys, F.inline(verdicts))


def judge_prompt_values(review: Column, output: Column, sentiment: Column, topics: Column) -> dict[str, Column]:
    """Values for judge instructions: the request, the raw answer and the stored labels as JSON."""
    return {
        "inputs": J.compact_json(F.struct(review.alias("review"))),
        "outputs": output,
        "expectations": J.compact_json(F.struct(sentiment.alias("sentiment"), topics.alias("topics"))),
    }


def model_verdicts(
    predictions: DataFrame,
    keys: Sequence[str],
    judges: DataFrame,
    backend: ModelBackend,
    *,
    max_in_flight: int = 1,
) -> DataFrame:
    """Ask a model judge about every prediction, one call per prediction and judge.

    ``predictions`` has ``keys``, ``review``, ``output``, ``expected_sentiment``
    and ``expected_topics``; ``judges`` has ``name``, ``instructions`` with
    ``{{ inputs }}``, ``{{ outputs }}`` and ``{{ expectations }}``, ``model`` and
    ``verdicts``. Each judge asks its own model. NULL output makes no call;
    answers outside the judge's allowed verdicts become NULL.
    """
    values = judge_prompt_values(F.col("review"), F.col("output"), F.col("expected_sentiment"), F.col("expected_topics"))
    asked = judges.select(F.col("name").alias("judge"), "instructions", F.col("model").alias("judge_model"), F.col("verdicts").alias("allowed"))
    # Every judge sees every prediction, so each prediction has a row per judge.
    requests = predictions.crossJoin(asked).select(
        *keys,
        "judge",
        "judge_model",
        "allowed",
        F.when(F.col("output").isNotNull(), P.render_column(F.col("instructions"), values)).alias("judge_prompt"),
    )
    answered = ai_query(
        requests,
        "judge_prompt",
        backend,
        choices="allowed",
        model="judge_model",
        response="answer",
        error="judge_error",
        max_in_flight=max_in_flight,
    )
    verdict = F.when(F.array_contains(F.col("allowed"), F.col("answer")), F.col("answer"))
    return answered.select(*keys, "judge", verdict.alias("verdict"))


def pass_rates(verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: rows, non-NULL verdicts, exact ``pass`` verdicts and their share."""
    counts = verdicts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count("verdict").alias("n_scored"),
        F.count(F.when(F.col("verdict") == F.lit(PASS), 1)).alias("n_pass"),
    )
    return counts.withColumn("pass_rate", rate(F.col("n_pass"), F.col("n_scored")))


def rate(n_pass: Column, n_scored: Column) -> Column:
    """n_pass / n_scored, 0.0 when nothing was scored."""
    return F.coalesce(F.try_divide(n_pass.cast("double"), n_scored.cast("double")), F.lit(0.0)).cast("double")


def normalised_stored_verdict(verdict: Column) -> Column:
    """Stored model verdict trimmed, lower-cased, with one trailing full stop removed."""
    return F.regexp_replace(F.lower(strip_white_space(verdict)), r"\.$", "")

"""One line per shop from all the feedback that the model found in its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import prompts as P
from reviewlens.operators.backends import FrequentWordsModel, ModelBackend
from reviewlens.operators.condense import condense
from reviewlens.plans.monitoring import feedback_digest
from reviewlens.sources import sinks, tables

SUMMARY_PROMPT = "bakery.feedback_summary"


def franchise_feedback_brief(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = FrequentWordsModel(),
    name: str = SUMMARY_PROMPT,
    alias: str = "production",
    token_limit: int = 4096,
) -> DataFrame:
    """Per shop, the model's one-line brief of all its feedback, however much there is.

    Feedback that does not fit into one prompt is condensed in parts and the parts again. ``max_prompt_tokens`` is
    the largest prompt sent for the shop. The same feedback gives the same brief.
    """
    ref = P.resolve_alias(tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir), name, alias)
    digest = sinks.write_parquet(feedback_digest(spark, data_dir).select("franchiseID", "summary", "cnt"), sinks.fresh_dir(spark, "feedback"))
    briefs = condense(digest, "franchiseID", "summary", ref.template, backend, token_limit)
    sizes = digest.groupBy("franchiseID").agg(F.sum("cnt").alias("n_feedback"), F.count("*").alias("n_summaries"))
    same = F.col("s.franchiseID").eqNullSafe(F.col("b.franchiseID"))
    return sizes.alias("s").join(briefs.alias("b"), same).select("s.*", "brief", "max_prompt_tokens")

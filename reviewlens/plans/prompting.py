"""Prompt registry and prompt building jobs over a data folder.

Each job reads the registry logs and the review deliveries of ``data_dir``
and returns one DataFrame. Templates are resolved once per run on the driver
(one small registry lookup) and bound into the plan as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import jsoncols as J
from reviewlens.functions.text import code_points, estimated_tokens
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import RequestOptions
from reviewlens.operators.current import latest_reviews
from reviewlens.sources import tables

DEFAULT_PROMPT = "bakery.review_insights"


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per review id, with ``review_id`` naming ``new_id``."""
    latest = latest_reviews(tables.reviews(spark, data_dir))
    return latest.withColumnRenamed("new_id", "review_id")


def prompt_registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registration of the prompt log with its version number and placeholder count."""
    return P.prompt_versions(tables.prompt_log(spark, data_dir))


def prompt_template_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lint every registered template: review slots, other variables, unchanged re-registrations."""
    return P.lint_templates(P.prompt_versions(tables.prompt_log(spark, data_dir)))


def resolve_prompt_alias(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Every (name, alias) with its current version and template, optionally as of a time."""
    cutoff = F.lit(as_of).cast("timestamp") if as_of is not None else None
    return P.resolve_aliases(tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir), cutoff)


def prompt_render(spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, version: int = 1) -> DataFrame:
    """Render one registered template for every current review by literal substitution."""
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    return current_reviews(spark, data_dir).select(
        "review_id", F.lit(version).cast("int").alias("prompt_version"), P.render_review(ref.template, F.col("review")).alias("prompt")
    )


def prompt_concat(spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, version: int = 1) -> DataFrame:
    """Prompts as prefix + review + suffix around a template's single placeholder."""
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    prefix, suffix = P.split_single_placeholder(ref.template)
    return current_reviews(spark, data_dir).select(
        "review_id",
        F.lit(version).cast("int").alias("prompt_version"),
        P.concat_prompt(prefix, F.col("review"), suffix).alias("prompt"),
    )


def prompt_few_shot(spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, version: int = 2) -> DataFrame:
    """Prompts with the ordered worked examples inserted ahead of the review."""
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    examples = P.few_shot_examples(tables.few_shot_examples(spark, data_dir), name)
    return current_reviews(spark, data_dir).select(
        "review_id", P.render_few_shot(ref.template, examples, F.col("review")).alias("prompt")
    )


def chat_request(prompt: F.Column, options: RequestOptions = RequestOptions()) -> F.Column:
    """Chat-completion request document for a prompt; NULL prompt gives NULL."""
    doc = F.struct(
        F.lit(options.model).alias("model"),
        F.array(F.struct(F.lit("user").alias("role"), prompt.alias("content"))).alias("messages"),
        F.lit(float(options.temperature)).alias("temperature"),
        F.struct(F.lit("json_object").alias("type")).alias("response_format"),
    )
    return F.when(prompt.isNotNull(), J.compact_json(doc))


def chat_requests(
    spark: SparkSession, data_dir: str, model: str = "llm-large-instruct", name: str = DEFAULT_PROMPT, version: int = 1
) -> DataFrame:
    """One chat-completion request per current review, as compact JSON text."""
    rendered = prompt_render(spark, data_dir, name, version)
    return rendered.select("review_id", chat_request(F.col("prompt"), RequestOptions(model=model)).alias("request"))


def context_budget_check(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, version: int = 1, limit: int = 4096
) -> DataFrame:
    """Estimated prompt tokens per review and whether they exceed the context budget."""
    rendered = prompt_render(spark, data_dir, name, version)
    return rendered.select(
        "review_id",
        code_points(F.col("prompt")).alias("prompt_chars"),
        estimated_tokens(F.col("prompt")).alias("est_tokens"),
        (estimated_tokens(F.col("prompt")) > F.lit(limit)).alias("over_limit"),
    )

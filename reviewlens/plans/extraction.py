"""Insight extraction jobs: batch, cached, multi-alias, incremental and retries.

Each job renders prompts from the registry, calls the model through
``ai_query`` once per needed prompt, stores the raw answer before parsing
(so a parser change never costs another call) and parses it strictly.
``backend`` defaults to the offline hash model so every job runs without a
network; pass a :class:`~reviewlens.operators.backends.ChatCompletionsBackend`
to use a hosted model.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import jsoncols as J
from reviewlens.functions.text import estimated_tokens
from reviewlens.functions.timecols import millis_between
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import HashInsightModel, ModelBackend, RequestOptions
from reviewlens.operators.current import pick_per_key
from reviewlens.operators.inference import ai_query, register_ai_query
from reviewlens.operators.insights import parse_lenient, parse_strict
from reviewlens.operators.monitoring import tenths_half_up
from reviewlens.plans.prompting import DEFAULT_PROMPT, chat_request, current_reviews
from reviewlens.sources import schemas, sinks, tables
from reviewlens.sources.steps import Steps, append_missing

PRODUCTION = "production"
REVIEW_COLUMNS = ("review_id", "franchiseID", "review_date", "review")


def answer_reviews(
    reviews: DataFrame,
    template: str,
    version: int,
    backend: ModelBackend,
    *,
    options: RequestOptions = RequestOptions(),
    usage: bool = False,
    keep_prompt: bool = False,
    max_in_flight: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Render ``template`` for each review and add the raw model answer as ``insight``; columns in ``keep`` stay."""
    rows = reviews.select(
        *REVIEW_COLUMNS,
        *keep,
        F.lit(version).cast("int").alias("prompt_version"),
        P.render_review(template, F.col("review")).alias("prompt"),
    )
    answered = ai_query(rows, "prompt", backend, options=options, response="insight", error="error", usage=usage, max_in_flight=max_in_flight)
    return answered if keep_prompt else answered.drop("prompt")


def _stored(answers: DataFrame) -> DataFrame:
    """Model answers, paid for once and read from storage from then on."""
    return sinks.write_parquet(answers, sinks.fresh_dir(answers.sparkSession, "answers"))


def ai_query_job(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    version: int = 1,
    max_in_flight: int = 1,
) -> DataFrame:
    """Raw model answer per current review for one prompt version (one call per non-NULL prompt).

    Answers are stored before they are returned, so using them again costs no call.
    """
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    answered = answer_reviews(current_reviews(spark, data_dir), ref.template, version, backend, max_in_flight=max_in_flight)
    return _stored(answered.select("review_id", F.col("insight").alias("response"), "error"))


def extract_insights_table(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    version: int = 1,
    output_dir: str | None = None,
    max_in_flight: int = 1,
) -> DataFrame:
    """Extract insights from every current review, store the raw answers, then parse and store them.

    Each run takes a new folder below ``output_dir`` (default: the shared
    checkpoint folder), with the raw answers and their errors in ``raw`` and
    the insights table in ``insights``, which the returned DataFrame reads.
    """
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    raw = answer_reviews(current_reviews(spark, data_dir), ref.template, version, backend, max_in_flight=max_in_flight)
    target = sinks.run_dir(spark, "insights", output_dir)
    parsed = parse_strict(sinks.write_parquet(raw, f"{target}/raw"), "insight", object_required=True)
    columns = (*REVIEW_COLUMNS, "prompt_version", "insight", "sentiment", "topics", "has_feedback", "summary", "parse_error")
    return sinks.write_parquet(parsed.select(*columns), f"{target}/insights")


def batch_insights_refresh(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    alias: str = PRODUCTION,
    database: str = "bakery",
    table: str = "review_insights",
    logs_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Scheduled full refresh of the insights table with the production prompt.

    Resolves the alias once, requires exactly one review placeholder, creates
    the database if missing, replaces the table and reads it back. Running it
    again on the same inputs gives the same table; with the ``run_dir`` of a
    stopped run, answers that were stored are not asked for again.
    """
    ref = P.resolve_alias(tables.alias_log(spark, data_dir, logs_dir), tables.prompt_log(spark, data_dir, logs_dir), name, alias)
    steps = Steps(spark, run_dir or sinks.fresh_dir(spark, "refresh"))
    return refresh_insights(spark, data_dir, ref, backend, f"`{database}`.`{table}`", steps)


def refresh_insights(spark: SparkSession, data_dir: str, ref: P.PromptRef, backend: ModelBackend, table: str, steps: Steps) -> DataFrame:
    """Answers every current review with ``ref`` and replaces ``table`` by the stored answers."""
    prefix, suffix = P.split_single_placeholder(ref.template)

    def answers() -> DataFrame:
        rows = current_reviews(spark, data_dir).select(
            *REVIEW_COLUMNS,
            F.lit(ref.version).cast("int").alias("prompt_version"),
            P.concat_prompt(prefix, F.col("review"), suffix).alias("prompt"),
        )
        answered = ai_query(rows, "prompt", backend, response="insight", error="error")
        return answered.select(*REVIEW_COLUMNS, "prompt_version", "insight", "error")

    sinks.ensure_database(spark, table.partition(".")[0].strip("`"))
    stored = sinks.replace_table(steps.once("answers", answers), table, stored=True)
    return stored.select(*REVIEW_COLUMNS, "prompt_version", "insight")


def sql_insights_report(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    alias: str = PRODUCTION,
    model: str = RequestOptions().model,
    database: str = "bakery",
    table: str = "sql_review_insights",
) -> DataFrame:
    """Fill the insights table by a SQL statement that calls the model, then report from that table.

    One row per sentiment with its share in percent, and one per topic with
    its mentions. The report makes no call and reads no other table.
    """
    ref = P.resolve_alias(tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir), name, alias)
    prefix, suffix = P.split_single_placeholder(ref.template)
    register_ai_query(spark, backend)
    prompts = current_reviews(spark, data_dir).select(*REVIEW_COLUMNS, P.concat_prompt(prefix, F.col("review"), suffix).alias("prompt"))
    sinks.ensure_database(spark, database)
    target, answers = f"`{database}`.`{table}`", f"`{database}`.`{table}_{uuid.uuid4().hex}`"
    columns = "review_id BIGINT, franchiseID BIGINT, review_date TIMESTAMP, review STRING, prompt_version INT, insight STRING"
    for name_ in (target, answers):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name_} ({columns}) USING parquet")
    # The answers have a table of their own first, so that a failed call leaves the insights as they were.
    spark.sql(
        f"""INSERT INTO {answers}
            SELECT review_id, franchiseID, review_date, review, :version, ai_query(:model, prompt) FROM {{prompts}}""",
        args={"version": ref.version, "model": model},
        prompts=prompts,
    )
    spark.sql(f"INSERT OVERWRITE {target} SELECT * FROM {answers}")
    spark.sql(f"DROP TABLE {answers}")
    insights = parse_lenient(spark.table(target), "insight")
    counts = insights.groupBy("sentiment").agg(F.count("*").alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    sentiments = counts.select(F.lit("sentiment").alias("metric"), F.col("sentiment").alias("label"), "cnt", tenths_half_up(F.col("cnt"), total).alias("pct"))
    topics = insights.select(F.explode("topics").alias("label")).groupBy("label").agg(F.count("*").alias("cnt"))
    return sentiments.union(topics.select(F.lit("topic"), "label", "cnt", F.lit(None).cast("double")))


def cached_inference_by_prompt(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    version: int = 1,
) -> DataFrame:
    """Extract insights paying once per distinct prompt; identical reviews share one call.

    Prompts are grouped by their hash (partial aggregation collapses a flood
    of identical texts before the shuffle), answered once each and stored.
    Answers are joined back to the reviews by that hash; adaptive execution
    splits the partition of a text with very many copies.
    """
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    rows = current_reviews(spark, data_dir).select(
        "review_id", P.render_review(ref.template, F.col("review")).alias("prompt")
    )
    key = F.coalesce(F.sha2("prompt", 256), F.lit(""))
    distinct = rows.groupBy(key.alias("key")).agg(F.first("prompt").alias("prompt"), F.count("*").alias("shared_by"))
    answered = _stored(ai_query(distinct, "prompt", backend, response="insight", error="error").drop("prompt"))
    parsed = parse_strict(answered, "insight", object_required=True).select("key", "insight", "parse_error", "shared_by")
    joined = rows.withColumn("key", key).join(parsed, "key")
    return joined.select("review_id", "prompt", "insight", "parse_error", "shared_by")


def extract_with_alias(
    spark: SparkSession,
    data_dir: str,
    aliases: Sequence[str] = (PRODUCTION, "staging"),
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
) -> DataFrame:
    """Extract with several aliases in one pass; aliases sharing a version share the call."""
    alias_log, prompt_log = tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir)
    refs = {a: P.resolve_alias(alias_log, prompt_log, name, a) for a in aliases}
    by_version: dict[int, P.PromptRef] = {r.version: r for r in refs.values()}
    reviews = current_reviews(spark, data_dir)
    per_version = F.array(
        *[
            F.struct(F.lit(v).cast("int").alias("prompt_version"), P.render_review(r.template, F.col("review")).alias("prompt"))
            for v, r in sorted(by_version.items())
        ]
    )
    rows = reviews.select("review_id", F.inline(per_version))
    answered = _stored(ai_query(rows, "prompt", backend, response="insight", error="error").drop("prompt"))
    parsed = parse_strict(answered, "insight", object_required=True)
    alias_map = F.create_map(
        *[
            x
            for v in sorted(by_version)
            for x in (F.lit(v), F.array(*[F.lit(a) for a in aliases if refs[a].version == v]))
        ]
    )
    return parsed.select(
        "review_id",
        F.explode(F.element_at(alias_map, F.col("prompt_version"))).alias("alias"),
        "prompt_version",
        "insight",
        "sentiment",
        "topics",
        "has_feedback",
        "summary",
        "parse_error",
    )


def append_spans(answered: DataFrame, run: str, options: RequestOptions, target: str, run_name: str | None = None, key: str = "review_id") -> None:
    """Appends a root and a model-call span to the trace table at ``target`` for every row of ``answered``.

    Trace ids begin with ``run``; ``key`` and the prompt version tell the calls of a run apart.
    """
    trace = F.concat(F.lit(f"{run}-"), F.substring(F.sha2(F.concat_ws(":", key, "prompt_version"), 256), 1, 32))
    root_id, call_id = (F.substring(F.sha2(F.concat(trace, F.lit(part)), 256), 1, 16) for part in (":root", ":call"))
    started = F.current_timestamp()
    ended = F.timestamp_micros(F.unix_micros(started) + F.round(F.col("latency_ms") * 1000).cast("long"))
    shared = {
        "trace_id": trace,
        "start_time": started,
        "end_time": ended,
        "status": F.when(F.col("error").isNull(), "OK").otherwise("ERROR"),
        "prompt_version": F.col("prompt_version"),
        "review_id": F.col("review_id"),
        "run_name": F.lit(run_name),
        "outputs": F.col("insight"),
    }
    root = shared | {
        "span_id": root_id,
        "name": F.lit("extract_insight"),
        "span_type": F.lit("CHAIN"),
        "inputs": J.compact_json(F.struct(F.col("review").alias("review"))),
    }
    call = shared | {
        "span_id": call_id,
        "parent_id": root_id,
        "name": F.lit("model_call"),
        "span_type": F.lit("LLM"),
        "model": F.lit(options.model),
        "inputs": chat_request(F.col("prompt"), options),
        "prompt_tokens": F.col("prompt_tokens"),
        "completion_tokens": F.col("completion_tokens"),
    }
    columns = schemas.TRACE_SPANS.fields
    both = [F.struct(*(span.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns)) for span in (root, call)]
    sinks.append_parquet(answered.select(F.inline(F.array(*both))), target)


def trace_spans(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    version: int = 1,
    trace_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract insights and record two spans per model call, appended to a trace table.

    The root span (``CHAIN``) holds the review as ``{"review": ...}`` so a
    request can be paired across prompt versions; the child (``LLM``) holds
    the chat request with the rendered prompt, token estimates and latency.
    Spans are appended to ``trace_dir`` in the layout of the trace table; those
    of this run are returned.
    """
    options = RequestOptions()
    run = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    ref = P.resolve_version(tables.prompt_log(spark, data_dir), name, version)
    reviews = current_reviews(spark, data_dir).where(F.col("review").isNotNull())
    answered = answer_reviews(reviews, ref.template, version, backend, options=options, usage=True, keep_prompt=True)
    target = trace_dir or sinks.fresh_dir(spark, "traces")
    append_spans(answered, run, options, target)
    written = spark.read.schema(schemas.TRACE_SPANS).parquet(target).where(F.startswith("trace_id", F.lit(f"{run}-")))
    latency = F.when(F.col("span_type") == "LLM", millis_between(F.col("start_time"), F.col("end_time")))
    return written.select(
        "review_id",
        "span_type",
        "trace_id",
        "span_id",
        "parent_id",
        "inputs",
        "outputs",
        "prompt_tokens",
        "completion_tokens",
        latency.cast("double").alias("latency_ms"),
    )


def pending_reviews(reviews: DataFrame, insight_log: DataFrame, version: int) -> DataFrame:
    """Current reviews with text and no successful answer for ``version`` yet."""
    done = insight_log.where((F.col("prompt_version") == version) & F.col("error").isNull()).select(
        F.col("review_id").alias("done_id")
    )
    todo = reviews.where(F.col("review").isNotNull())
    return todo.join(done, todo["review_id"] == done["done_id"], "left_anti")


def log_rows(answered: DataFrame, name: str, attempt: int, run_at: dt.datetime, *more: str) -> DataFrame:
    """Answers in the layout of the inference log, and the columns ``more``."""
    return answered.select(
        *REVIEW_COLUMNS,
        F.lit(name).alias("prompt_name"),
        "prompt_version",
        F.lit(RequestOptions().model).alias("model"),
        F.lit(attempt).cast("int").alias("attempt"),
        "insight",
        "error",
        "prompt_tokens",
        "completion_tokens",
        "latency_ms",
        F.lit(run_at).cast("timestamp").alias("processed_at"),
        *more,
    )


def daily_incremental_insights(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    alias: str = PRODUCTION,
    log_dir: str | None = None,
) -> DataFrame:
    """Answer only reviews not yet successfully processed with the production version.

    New answers are appended to ``log_dir`` (default: a fresh folder) in
    the insight log layout; the rows of this run are returned. Running again
    after the append finds nothing pending and makes no call.
    """
    ref = P.resolve_alias(tables.alias_log(spark, data_dir), tables.prompt_log(spark, data_dir), name, alias)
    log = tables.insight_log(spark, data_dir)
    target = log_dir or sinks.fresh_dir(spark, "insight-log")
    if log_dir is not None:
        try:
            log = log.unionByName(spark.read.schema(log.schema).parquet(log_dir))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    pending = pending_reviews(current_reviews(spark, data_dir), log, ref.version)
    answered = answer_reviews(pending, ref.template, ref.version, backend, usage=True)
    run_at = dt.datetime.now(dt.timezone.utc)
    out = log_rows(answered, name, 1, run_at)
    sinks.append_parquet(out, target)
    written = spark.read.schema(out.schema).parquet(target).where(F.col("processed_at") == F.lit(run_at).cast("timestamp"))
    return written.select(*REVIEW_COLUMNS, "prompt_version", "attempt", "insight", "error", "processed_at")


def stale_answers(reviews: DataFrame, insight_log: DataFrame, version: int) -> DataFrame:
    """``reviews`` whose text is not the one that was last answered, with that answer as ``previous_insight``.

    Texts are compared by digest first: only the log rows of reviews that were answered with some other text are
    looked at in full. Reviews without text or without a successful answer are not stale.
    """
    answered = insight_log.where((F.col("prompt_version") == version) & F.col("error").isNull()).select(
        F.col("review_id").alias("id"), "processed_at", "attempt", F.col("review").alias("answered_text"), F.col("insight").alias("previous_insight")
    )
    digest = F.coalesce(F.sha2("answered_text", 256), F.lit(""))
    digests = answered.select("id", digest.alias("d")).groupBy("id").agg(F.min("d").alias("first"), F.max("d").alias("last"))
    current = F.sha2("review", 256)
    changed = reviews.where(F.col("review").isNotNull()).join(digests, F.col("review_id") == F.col("id"))
    changed = changed.where((F.col("first") != current) | (F.col("last") != current)).select(*reviews.columns)
    order = ["processed_at", "attempt", "answered_text", "previous_insight"]
    last = pick_per_key(answered.join(changed.select(F.col("review_id").alias("id")), "id", "left_semi"), ["id"], order)
    stale = changed.join(last, F.col("review_id") == F.col("id")).where(~F.col("review").eqNullSafe(F.col("answered_text")))
    return stale.select(*reviews.columns, "previous_insight")


def corrected_review_refresh(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    alias: str = PRODUCTION,
    logs_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Answers reviews again whose text was corrected after the production prompt had answered them.

    New answers are appended to the inference log in ``logs_dir``, so that a second run finds nothing to do. No other
    review costs a call; started again with the ``run_dir`` of a stopped run, the job repeats no stored call.
    """
    logs = logs_dir or sinks.fresh_dir(spark, "logs")
    ref = P.resolve_alias(tables.alias_log(spark, data_dir, logs), tables.prompt_log(spark, data_dir, logs), name, alias)
    steps = Steps(spark, run_dir or sinks.fresh_dir(spark, "corrections"))
    stale = steps.once("stale", lambda: stale_answers(current_reviews(spark, data_dir), tables.insight_log(spark, data_dir, logs), ref.version))

    def answers() -> DataFrame:
        answered = answer_reviews(stale, ref.template, ref.version, backend, usage=True, keep=("previous_insight",))
        return log_rows(answered, name, 1, dt.datetime.now(dt.timezone.utc), "previous_insight")

    stored = steps.once("answers", answers)
    append_missing(stored.drop("previous_insight"), tables.log_path(logs, "insight_log"), "processed_at")
    return stored.select(*REVIEW_COLUMNS, "prompt_version", "previous_insight", "insight")


def _versions_case(templates: dict[int, str], review: F.Column, version: F.Column) -> F.Column:
    expr = None
    for v, template in sorted(templates.items()):
        rendered = P.render_review_only(template, review)
        expr = F.when(version == v, rendered) if expr is None else expr.when(version == v, rendered)
    return expr if expr is not None else F.lit(None).cast("string")


def retry_failed_requests(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    max_rounds: int = 3,
    context_limit: int = 4096,
    log_dir: str | None = None,
) -> DataFrame:
    """Re-run inference for (review, version) pairs whose every attempt failed.

    Prompts over the context budget are not retried (``context_length_exceeded``,
    no call). The others get up to ``max_rounds`` rounds; a pair's retries
    end with a non-empty answer or an error that retrying cannot fix. Each
    round's answers are appended to ``log_dir`` in the layout of the inference
    log.
    """
    log = tables.insight_log(spark, data_dir)
    versions = P.prompt_versions(tables.prompt_log(spark, data_dir)).where(F.col("name") == name)
    templates = {int(r["version"]): r["template"] for r in versions.select("version", "template").collect()}
    key = ["review_id", "prompt_version"]
    failed = log.groupBy(*key).agg(
        F.max(F.struct("processed_at", "attempt", "review", "franchiseID", "review_date")).alias("last"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("ok"),
    )
    pairs = failed.where(F.col("ok") == 0).select(*key, "last.review", "last.franchiseID", "last.review_date")
    pairs = pairs.withColumn("prompt", _versions_case(templates, F.col("review"), F.col("prompt_version")))
    too_long = F.coalesce(estimated_tokens(F.col("prompt")) > F.lit(context_limit), F.lit(False))
    target = sinks.fresh_dir(spark, "retries")
    pairs = sinks.write_parquet(pairs.withColumn("too_long", too_long), f"{target}/pairs")
    todo, rounds = pairs.where(~F.col("too_long") & F.col("prompt").isNotNull()), []
    for round_no in range(1, max_rounds + 1):
        answered = ai_query(todo, "prompt", backend, response="insight", error="error", usage=True, max_attempts=1)
        answered = sinks.write_parquet(answered, f"{target}/round-{round_no}")
        sinks.append_parquet(log_rows(answered, name, round_no, dt.datetime.now(dt.timezone.utc)), log_dir or f"{target}/log")
        rounds.append(answered.select(*key, F.lit(round_no).alias("round"), "insight", "error"))
        empty = F.coalesce(F.length("insight") == 0, F.lit(True))
        todo = answered.where(empty & F.coalesce("retryable", F.lit(True))).select(*pairs.columns)
        if todo.isEmpty():
            break
    final = reduce(DataFrame.union, rounds).groupBy(*key).agg(F.max(F.struct("round", "insight", "error")).alias("r"))
    return pairs.join(final, key, "left").select(
        *key,
        F.when(F.col("too_long"), F.lit(0)).otherwise(F.col("r.round")).cast("int").alias("rounds"),
        F.when(~F.col("too_long"), F.col("r.insight")).alias("insight"),
        F.when(F.col("too_long"), F.lit("context_length_exceeded")).otherwise(F.col("r.error")).alias("error"),
    )


def pending_cost_estimate(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, context_limit: int = 4096
) -> DataFrame:
    """Pending reviews and estimated prompt tokens per renderable prompt version.

    The prompt length is the template length minus the placeholder plus the
    review length, so no prompt is materialised to estimate its size.
    """
    versions = P.prompt_versions(tables.prompt_log(spark, data_dir)).where(F.col("name") == name)
    lint = P.lint_templates(versions).where(
        (F.col("review_slots") == 1) & (F.size("other_vars") == 0)
    ).select("version")
    usable = versions.join(lint, "version").where(F.col("placeholders") == 1)
    # Prompt length without the placeholder, per version; read as registry configuration.
    fixed = {
        int(r["version"]): len(r["template"]) - len(next(p for p in P.REVIEW_PLACEHOLDERS if p in r["template"]))
        for r in usable.select("version", "template").collect()
    }
    spec = spark.createDataFrame(
        [(v, n) for v, n in sorted(fixed.items())], "prompt_version int, fixed_chars long"
    )
    # Reviews are counted by length, so that versions multiply a short table and not the reviews.
    reviews = current_reviews(spark, data_dir).where(F.col("review").isNotNull())
    reviews = reviews.select("review_id", F.length("review").cast("long").alias("chars"))
    done = tables.insight_log(spark, data_dir).where(F.col("error").isNull()).select("review_id", "prompt_version").distinct()
    answered = done.join(reviews, "review_id").groupBy("prompt_version", "chars").agg(F.count("*").alias("done"))
    pending = reviews.groupBy("chars").agg(F.count("*").alias("all")).crossJoin(spec).join(answered, ["prompt_version", "chars"], "left")
    n = F.col("all") - F.coalesce("done", F.lit(0))
    tokens = F.ceil((F.col("fixed_chars") + F.col("chars")) / F.lit(4)).cast("long")
    per_version = pending.groupBy("prompt_version").agg(
        F.sum(n).alias("pending"),
        F.sum(n * tokens).alias("est_prompt_tokens"),
        F.sum(F.when(tokens > context_limit, n)).alias("over_limit"),
    )
    return spec.join(per_version, "prompt_version", "left").select(
        "prompt_version",
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
        F.coalesce("est_prompt_tokens", F.lit(0)).cast("long").alias("est_prompt_tokens"),
        F.coalesce("over_limit", F.lit(0)).cast("long").alias("over_limit"),
    )

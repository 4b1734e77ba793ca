"""Releasing a prompt: register, evaluate, promote if it is better, refresh; and how releases did live."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import evaluation as E
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import HashInsightModel, ModelBackend
from reviewlens.operators.insights import parse_strict, with_reason
from reviewlens.operators.logs import distinct_rows
from reviewlens.plans.evaluation import DEFAULT_PROMPT, golden, golden_predictions, judged_predictions, run_of
from reviewlens.plans.extraction import PRODUCTION, refresh_insights
from reviewlens.sources import schemas, sinks, tables
from reviewlens.sources.steps import Steps, append_missing

STAGING = "staging"
_PLAN = T.StructType([T.StructField("prompt", schemas.PROMPT_LOG), T.StructField("staging", schemas.ALIAS_LOG), T.StructField("base", T.IntegerType())])


def prompt_release_cycle(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    few_shot_version: int = 2,
    min_scored: int = 30,
    database: str = "bakery",
    table: str = "review_insights",
    logs_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Registers the few-shot prompt with its examples, and lets it take over production if it is better.

    Production and the candidate answer all golden records. The candidate is promoted if no judge's pass rate falls,
    one rises, and each judge scored at least ``min_scored`` candidate answers and no fewer than of production's. The
    insights table is then refreshed with whatever prompt is in production. New log entries go to ``logs_dir``.

    Each step is stored in ``run_dir`` before the next begins, log entries with the numbers and times that they will
    have. Started again with the same folders after a stop, the job repeats no completed step and no log entry.
    """
    logs = logs_dir or sinks.fresh_dir(spark, "logs")
    steps = Steps(spark, run_dir or sinks.fresh_dir(spark, "release"))
    paths = {log: tables.log_path(logs, log) for log in ("prompt_log", "alias_log")}

    def plan() -> DataFrame:
        prompt_log, alias_log = tables.prompt_log(spark, data_dir, logs), tables.alias_log(spark, data_dir, logs)
        examples = P.few_shot_examples(tables.few_shot_examples(spark, data_dir), name)
        template = P.fill_examples(P.resolve_version(prompt_log, name, few_shot_version).template, examples)
        P.split_single_placeholder(template)
        base = P.resolve_alias(alias_log, prompt_log, name, PRODUCTION).version
        version = prompt_log.where(F.col("name") == name).count() + 1
        now = dt.datetime.now(dt.timezone.utc)
        prompt = (P.next_seq(prompt_log), name, template, f"version {few_shot_version} with its examples", now)
        return spark.createDataFrame([(prompt, (P.next_seq(alias_log), name, STAGING, version, now), base)], _PLAN)

    planned = steps.once("plan", plan)
    append_missing(planned.select("prompt.*"), paths["prompt_log"], "seq")
    append_missing(planned.select("staging.*"), paths["alias_log"], "seq")
    row = planned.select("base", F.col("staging.version").alias("candidate")).first()
    base, candidate = row["base"], row["candidate"]

    prompt_log = tables.prompt_log(spark, data_dir, logs)
    prompts = {v: P.resolve_version(prompt_log, name, v) for v in (base, candidate)}
    predictions = steps.once("predictions", lambda: golden_predictions(golden(spark, data_dir), prompts.values(), backend))
    verdicts = steps.once("verdicts", lambda: judged_predictions(predictions), partition_by=["run_name"])

    def decide() -> DataFrame:
        rates = E.pass_rates(verdicts, ["run_name", "judge"])
        sides = [
            rates.where(F.col("run_name") == run_of(v)).select("judge", F.col("pass_rate").alias(f"{side}_rate"), F.col("n_scored").alias(side))
            for side, v in (("base", base), ("candidate", candidate))
        ]
        both = sides[0].join(sides[1], "judge")
        whole = Window.partitionBy()  # a row for each judge
        better = F.max(F.col("candidate_rate") > F.col("base_rate")).over(whole)
        sound = (F.col("candidate_rate") >= F.col("base_rate")) & (F.col("candidate") >= F.greatest("base", F.lit(min_scored)))
        now = F.struct(F.lit(P.next_seq(tables.alias_log(spark, data_dir, logs))).cast("long").alias("seq"), F.current_timestamp().alias("set_at"))
        return both.select("judge", "base_rate", "candidate_rate", (better & F.min(sound).over(whole)).alias("promoted"), now.alias("entry"))

    decision = steps.once("decision", decide)
    entry = decision.where("promoted").limit(1).select(
        "entry.seq", F.lit(name).alias("name"), F.lit(PRODUCTION).alias("alias"), F.lit(candidate).cast("int").alias("version"), "entry.set_at"
    )
    promoted = not entry.isEmpty()
    if promoted:
        append_missing(entry, paths["alias_log"], "seq")
    production = candidate if promoted else base
    refresh_insights(spark, data_dir, prompts[production], backend, f"`{database}`.`{table}`", steps)
    versions = {"base_version": base, "candidate_version": candidate, "production_version": production}
    return decision.withColumns({c: F.lit(v).cast("int") for c, v in versions.items()}).select(
        "judge", "base_version", "candidate_version", "base_rate", "candidate_rate", "promoted", "production_version"
    )


def production_release_report(spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, logs_dir: str | None = None) -> DataFrame:
    """How the live answers of each release to production did: failed, unusable and negative ones.

    An answer belongs to the release that was in force when it was given, and counts if it was made with the
    released version; a release without answers has a row too. Repeated log rows count once.
    """
    releases = tables.alias_log(spark, data_dir, logs_dir).where((F.col("name") == name) & (F.col("alias") == PRODUCTION))
    releases = releases.select("seq", "version", "set_at")
    # Aliases are moved by hand, so that a release is looked up in an expression with one case for each.
    cases = [
        F.when(F.unix_micros("processed_at") >= r["at"], F.struct(F.lit(r["seq"]).alias("seq"), F.lit(r["version"]).alias("version")))
        for r in releases.select("seq", "version", F.unix_micros("set_at").alias("at")).orderBy(F.desc("seq")).collect()
    ]
    in_force = F.coalesce(*cases, F.lit(None).cast("struct<seq: bigint, version: int>"))
    answers = tables.insight_log(spark, data_dir, logs_dir).where(F.col("prompt_name") == name).withColumn("release", in_force)
    live = answers.where(F.col("release.version") == F.col("prompt_version"))
    live = distinct_rows(parse_strict(with_reason(live, "insight"), "insight", object_required=True))
    failed = F.col("error").isNotNull()
    usable = ~failed & F.col("reason").isNull()
    counts = live.groupBy(F.col("release.seq").alias("seq")).agg(
        F.count("*").alias("calls"),
        F.count_if(failed).alias("failed"),
        F.count_if(~failed & F.col("reason").isNotNull()).alias("unusable"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & (F.col("sentiment") == "negative")).alias("negative"),
    )
    rows = releases.join(counts, "seq", "left").na.fill(0, ["calls", "failed", "unusable", "usable", "negative"])
    return rows.select(
        "seq",
        "version",
        "set_at",
        "calls",
        "failed",
        "unusable",
        F.try_divide(100.0 * F.col("unusable"), F.col("calls") - F.col("failed")).alias("unusable_pct"),
        F.try_divide(100.0 * F.col("negative"), F.col("usable")).alias("negative_pct"),
    )

"""Evaluation jobs: golden-set preparation, judging, pass rates and promotion.

Predictions are the stored evaluation outputs (latest row per run and
record); golden records are one row per ``record_id``. Verdict summaries
count every stored verdict row as it is, unless a job says otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.labels import SENTIMENTS, TOPICS, clean_label, normalise_sentiment, normalise_topics
from reviewlens.functions.text import text_key
from reviewlens.operators import evaluation as E
from reviewlens.operators import prompts as P
from reviewlens.operators.backends import HashInsightModel, HashJudgeModel, ModelBackend
from reviewlens.operators.current import golden_records, latest_predictions, latest_verdicts
from reviewlens.operators.inference import ai_query
from reviewlens.operators.insights import parse_strict
from reviewlens.operators.monitoring import with_percentiles
from reviewlens.sources import sinks, tables
from reviewlens.sources.steps import Steps

DEFAULT_PROMPT = "bakery.review_insights"
BASE_RUN, CANDIDATE_RUN = "eval_v1", "eval_v2"
# Verdict columns the summaries read; the free-text rationale is never shuffled.
VERDICT_COLUMNS = ("run_name", "record_id", "judge", "verdict", "judged_at")


def golden(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Golden records, with only ``columns`` besides their id if any are named."""
    rows = tables.golden_set(spark, data_dir)
    return golden_records(rows.select("record_id", "added_at", *columns) if columns else rows)


def latest_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model text of the latest prediction per run and record."""
    rows = tables.eval_outputs(spark, data_dir).select("run_name", "record_id", "evaluated_at", "output")
    return latest_predictions(rows).drop("evaluated_at")


def predictions_with_labels(
    spark: SparkSession, data_dir: str, how: str = "left", labels: Sequence[str] = ("review", "expected_sentiment", "expected_topics")
) -> DataFrame:
    """Latest prediction per run and record with the columns ``labels`` of its golden record."""
    return latest_outputs(spark, data_dir).join(golden(spark, data_dir, *labels).drop("added_at"), "record_id", how)


def golden_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per id with normalised labels, flagging records that cannot be scored."""
    g = golden(spark, data_dir)
    sentiment = normalise_sentiment(F.col("expected_sentiment"))
    topics = normalise_topics(F.col("expected_topics"))
    return g.select(
        "record_id",
        "review",
        sentiment.alias("expected_sentiment"),
        topics.alias("expected_topics"),
        "dataset",
        (sentiment.isNotNull() & F.coalesce(F.size(topics) > 0, F.lit(False))).alias("usable"),
    )


def eval_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden rows nested into inputs and expectations, with the record count on every row."""
    g = golden(spark, data_dir)
    n_records = g.count()
    return g.select(
        "record_id",
        F.struct(F.col("review").alias("review")).alias("inputs"),
        F.struct(F.col("expected_sentiment").alias("sentiment"), F.col("expected_topics").alias("topics")).alias(
            "expectations"
        ),
        F.lit(n_records).cast("long").alias("n_records"),
    )


def judge_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule judge: predicted sentiment equals the expected label."""
    p = predictions_with_labels(spark, data_dir, labels=["expected_sentiment"])
    return p.select("run_name", "record_id", E.sentiment_verdict(F.col("output"), F.col("expected_sentiment")).alias("verdict"))


def judge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule judge: the prediction is a valid insight object with correctly typed fields."""
    p = latest_outputs(spark, data_dir)
    return p.select("run_name", "record_id", E.schema_verdict(F.col("output")).alias("verdict"))


def judge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule judge: predicted topics overlap the labels and stay in the vocabulary."""
    p = predictions_with_labels(spark, data_dir, labels=["expected_topics"])
    return p.select("run_name", "record_id", E.topics_verdict(F.col("output"), F.col("expected_topics")).alias("verdict"))


def pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per evaluation run and configured judge, with the counts behind it.

    Every configured judge gets a row for every run, even with no verdicts.
    """
    verdicts = tables.judge_verdicts(spark, data_dir)
    counts = E.pass_rates(verdicts, ["run_name", "judge"])
    judges = tables.judges(spark, data_dir).select(F.col("name").alias("judge")).distinct()
    grid = verdicts.select("run_name").distinct().crossJoin(judges)
    out = grid.join(counts, ["run_name", "judge"], "left")
    return out.select(
        "run_name",
        "judge",
        F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"),
        F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
        F.coalesce("n_pass", F.lit(0)).cast("long").alias("n_pass"),
        F.coalesce("pass_rate", F.lit(0.0)).alias("pass_rate"),
    )


def _two_run_counts(verdicts: DataFrame, base: str, candidate: str) -> DataFrame:
    side = F.when(F.col("run_name") == base, "b").when(F.col("run_name") == candidate, "c")
    both = verdicts.where(F.col("run_name").isin(base, candidate)).withColumn("side", side)
    return both.groupBy("judge").agg(
        F.count(F.when((F.col("side") == "b") & F.col("verdict").isNotNull(), 1)).alias("base_scored"),
        F.count(F.when((F.col("side") == "b") & (F.col("verdict") == "pass"), 1)).alias("base_pass"),
        F.count(F.when((F.col("side") == "c") & F.col("verdict").isNotNull(), 1)).alias("candidate_scored"),
        F.count(F.when((F.col("side") == "c") & (F.col("verdict") == "pass"), 1)).alias("candidate_pass"),
    )


def compare_runs(spark: SparkSession, data_dir: str, base: str = BASE_RUN, candidate: str = CANDIDATE_RUN) -> DataFrame:
    """Two runs' pass rates side by side for each configured judge, with the difference."""
    counts = _two_run_counts(tables.judge_verdicts(spark, data_dir), base, candidate)
    judges = tables.judges(spark, data_dir).select(F.col("name").alias("judge")).distinct()
    out = judges.join(counts, "judge", "left").na.fill(0, ["base_scored", "base_pass", "candidate_scored", "candidate_pass"])
    base_rate = E.rate(F.col("base_pass"), F.col("base_scored"))
    cand_rate = E.rate(F.col("candidate_pass"), F.col("candidate_scored"))
    return out.select(
        "judge",
        base_rate.alias("base_rate"),
        cand_rate.alias("candidate_rate"),
        (cand_rate - base_rate).alias("diff"),
        F.col("base_scored").cast("long").alias("base_scored"),
        F.col("candidate_scored").cast("long").alias("candidate_scored"),
    )


def pair_runs(spark: SparkSession, data_dir: str, base: str = BASE_RUN, candidate: str = CANDIDATE_RUN) -> DataFrame:
    """Line up each (record, judge) across two runs and classify the change.

    One aggregation keyed by (record_id, judge) puts both sides next to each
    other. The request hash is the SHA-256 of the golden review, so pairing
    does not depend on the prompt version.
    """
    verdicts = tables.judge_verdicts(spark, data_dir).where(F.col("run_name").isin(base, candidate))
    latest = latest_verdicts(verdicts.select(*VERDICT_COLUMNS))
    sides = latest.groupBy("record_id", "judge").agg(
        F.max(F.when(F.col("run_name") == base, F.struct(F.col("verdict")))).alias("b"),
        F.max(F.when(F.col("run_name") == candidate, F.struct(F.col("verdict")))).alias("c"),
    )
    reviews = golden(spark, data_dir).select("record_id", F.sha2(F.col("review"), 256).alias("request_hash"))
    paired = sides.join(reviews, "record_id", "left")
    bv, cv = F.col("b.verdict"), F.col("c.verdict")
    outcome = (
        F.when(bv.isNull() | cv.isNull(), F.lit("unpaired"))
        .when((cv == "pass") & (bv != "pass"), F.lit("improved"))
        .when((bv == "pass") & (cv != "pass"), F.lit("regressed"))
        .otherwise(F.lit("unchanged"))
    )
    return paired.select(
        "record_id", "judge", "request_hash", bv.alias("base_verdict"), cv.alias("candidate_verdict"), outcome.alias("outcome")
    )


def judge_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often stored model verdicts agree with the rule judges on the same predictions."""
    labelled = predictions_with_labels(spark, data_dir, labels=["expected_sentiment", "expected_topics"])
    rules = E.rule_verdicts(labelled, ["run_name", "record_id"]).withColumnRenamed(
        "verdict", "rule"
    )
    stored = latest_verdicts(tables.judge_verdicts(spark, data_dir).select(*VERDICT_COLUMNS)).select(
        "run_name", "record_id", "judge", E.normalised_stored_verdict(F.col("verdict")).alias("stored")
    )
    both = rules.join(stored, ["run_name", "record_id", "judge"], "full")
    same = F.col("rule") == F.col("stored")
    agg = both.groupBy("run_name", "judge").agg(F.count(same).alias("n_compared"), F.count_if(same).alias("n_agree"))
    return agg.withColumn("agreement", F.try_divide("n_agree", "n_compared"))


def verdict_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts outside each judge's allowed answers, which pass rates count as failures."""
    verdicts = tables.judge_verdicts(spark, data_dir)
    domains = tables.judges(spark, data_dir).select(F.col("name").alias("judge"), F.col("verdicts").alias("allowed"))
    # Counted first: what is joined has a row per distinct verdict, however many there are of each.
    checked = verdicts.groupBy("run_name", "judge", "verdict").agg(F.count("*").alias("cnt")).join(domains, "judge", "left")
    out_of_domain = ~F.coalesce(F.array_contains(F.col("allowed"), F.col("verdict")), F.lit(False))
    return checked.where(out_of_domain).select("run_name", "judge", "verdict", "cnt")


def sentiment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected versus predicted sentiment counts per run (labels as written by the model)."""
    p = predictions_with_labels(spark, data_dir, how="inner", labels=["expected_sentiment"])
    parsed = parse_strict(p, "output", object_required=True)
    return parsed.groupBy(
        "run_name", normalise_sentiment(F.col("expected_sentiment")).alias("expected"), F.col("sentiment").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def topic_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and topic: true and false positives, misses, precision and recall."""
    p = predictions_with_labels(spark, data_dir, labels=["expected_topics"])
    parsed = parse_strict(p, "output", object_required=True)
    scored = parsed.select(
        "run_name",
        F.array_distinct("topics").alias("pred"),
        normalise_topics(F.col("expected_topics")).alias("exp"),
    ).where(F.col("pred").isNotNull() & F.col("exp").isNotNull() & (F.size("exp") > 0))
    aggs = []
    for i, t in enumerate(TOPICS):
        inp, inx = F.array_contains("pred", t), F.array_contains("exp", t)
        aggs += [
            F.count(F.when(inp & inx, 1)).alias(f"tp{i}"),
            F.count(F.when(inp & ~inx, 1)).alias(f"fp{i}"),
            F.count(F.when(~inp & inx, 1)).alias(f"fn{i}"),
        ]
    per_run = scored.groupBy("run_name").agg(*aggs)
    long = per_run.select(
        "run_name",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("topic"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn")
                    )
                    for i, t in enumerate(TOPICS)
                ]
            )
        ),
    )
    return long.select(
        "run_name",
        "topic",
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def golden_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts labelled more than once, and whether their labels disagree."""
    g = golden(spark, data_dir)
    topic_set = F.array_sort(F.array_distinct(F.transform("expected_topics", clean_label)))
    keyed = g.select(
        text_key(F.col("review")).alias("text_key"),
        "record_id",
        clean_label(F.col("expected_sentiment")).alias("s"),
        topic_set.alias("t"),
    )
    groups = keyed.groupBy("text_key").agg(
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct("s").alias("n_sentiments"),
        F.countDistinct("t").alias("n_topic_sets"),
    )
    return groups.where(F.col("n_records") >= 2).select(
        "text_key",
        "n_records",
        "n_sentiments",
        "n_topic_sets",
        ((F.col("n_sentiments") > 1) | (F.col("n_topic_sets") > 1)).alias("conflict"),
    )


def golden_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance per golden-set slice: records per sentiment and per topic."""
    g = golden(spark, data_dir, "dataset", "expected_sentiment", "expected_topics")
    cleaned = clean_label(F.col("expected_sentiment"))
    sentiment = F.when(cleaned.isin(*SENTIMENTS), cleaned).when(cleaned.isNotNull(), F.lit("invalid"))
    per_record = g.select(
        "dataset",
        sentiment.alias("sentiment"),
        F.coalesce(normalise_topics(F.col("expected_topics")), F.array().cast("array<string>")).alias("topics"),
    )
    sizes = per_record.groupBy("dataset").agg(F.count(F.lit(1)).alias("records"))
    sentiments = per_record.groupBy("dataset", F.col("sentiment").alias("label")).agg(F.count(F.lit(1)).alias("cnt"))
    topics = (
        per_record.select("dataset", F.explode("topics").alias("label"))
        .groupBy("dataset", "label")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    both = sentiments.withColumn("kind", F.lit("sentiment")).unionByName(topics.withColumn("kind", F.lit("topic")))
    return both.join(sizes, "dataset").select(
        "dataset", "kind", "label", "cnt", (F.col("cnt") / F.col("records")).alias("share")
    )


def eval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: golden records missing, failed, repeated, and unknown record ids."""
    golden_ids = tables.golden_set(spark, data_dir).select("record_id").distinct().withColumn("is_golden", F.lit(True))
    n_golden = golden_ids.count()
    per_record = tables.eval_outputs(spark, data_dir).groupBy("run_name", "record_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.struct("evaluated_at", "output")).alias("last")
    )
    marked = per_record.join(golden_ids, "record_id", "left")
    g = F.coalesce(F.col("is_golden"), F.lit(False))
    per_run = marked.groupBy("run_name").agg(
        F.count(F.when(g, 1)).alias("present"),
        F.count(F.when(g & F.col("last.output").isNull(), 1)).alias("failed"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("repeated"),
        F.count(F.when(~g, 1)).alias("unknown"),
    )
    return per_run.select(
        "run_name",
        F.lit(n_golden).cast("long").alias("n_golden"),
        (F.lit(n_golden) - F.col("present")).cast("long").alias("missing"),
        "failed",
        "repeated",
        "unknown",
    )


def pass_rate_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per run, judge and golden-set slice."""
    slices = golden(spark, data_dir, "dataset").select("record_id", "dataset")
    verdicts = tables.judge_verdicts(spark, data_dir).select("run_name", "record_id", "judge", "verdict").join(slices, "record_id", "left")
    return E.pass_rates(verdicts, ["run_name", "judge", "dataset"]).select(
        "run_name", "judge", "dataset", "n_scored", "n_pass", "pass_rate"
    )


def eval_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction latency (mean and nearest-rank percentiles) and failures per run."""
    rows = tables.eval_outputs(spark, data_dir)
    counts = rows.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("output").isNull(), 1)).alias("failed"),
        F.avg("latency_ms").alias("mean_ms"),
    )
    return with_percentiles(counts, rows, ["run_name"], "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95})


def llm_judge(
    spark: SparkSession,
    data_dir: str,
    backend: ModelBackend = HashJudgeModel(),
    judge_names: Sequence[str] | None = None,
    max_in_flight: int = 1,
) -> DataFrame:
    """Model-graded verdicts for every prediction and configured judge, stored before they are returned."""
    judges = tables.judges(spark, data_dir)
    if judge_names is not None:
        judges = judges.where(F.col("name").isin(*judge_names))
    p = predictions_with_labels(spark, data_dir)
    verdicts = E.model_verdicts(p, ["run_name", "record_id"], judges, backend, max_in_flight=max_in_flight)
    return sinks.write_parquet(verdicts, sinks.fresh_dir(spark, "verdicts"))


def topics_relevance_model_judge(
    spark: SparkSession, data_dir: str, backend: ModelBackend = HashJudgeModel()
) -> DataFrame:
    """Topic relevance judged by a model: plainly unrelated or missing topics fail."""
    out = llm_judge(spark, data_dir, backend, [E.TOPICS_JUDGE])
    return out.select("run_name", "record_id", "verdict")


def golden_predictions(records: DataFrame, prompts: Iterable[P.PromptRef], backend: ModelBackend) -> DataFrame:
    """The model's answer to every golden record with each prompt; runs are named after the prompt version."""
    per_version = F.array(
        *[
            F.struct(
                F.lit(run_of(r.version)).alias("run_name"),
                F.lit(r.version).cast("int").alias("prompt_version"),
                P.render_review(r.template, F.col("review")).alias("prompt"),
            )
            for r in sorted(prompts, key=lambda r: r.version)
        ]
    )
    requests = records.select("record_id", "expected_sentiment", "expected_topics", F.inline(per_version))
    return ai_query(requests, "prompt", backend, response="output", error="error").drop("prompt")


def run_of(version: int) -> str:
    return f"eval_v{version}"


def judged_predictions(predictions: DataFrame) -> DataFrame:
    """A verdict of each rule judge on every stored prediction."""
    verdicts = E.rule_verdicts(predictions, ["run_name", "record_id", "prompt_version", "output"])
    return verdicts.select("run_name", "record_id", "prompt_version", "judge", F.col("output").alias("prediction"), "verdict")


def evaluate_prompt_aliases(
    spark: SparkSession,
    data_dir: str,
    aliases: Sequence[str] = ("production", "staging"),
    backend: ModelBackend = HashInsightModel(),
    name: str = DEFAULT_PROMPT,
    output_dir: str | None = None,
    logs_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Predict every golden record with each alias's prompt, judge, and store verdicts by run.

    Aliases resolve once; versions shared by two aliases are predicted once.
    Predictions are written before judging, so judges never re-run the
    model, and verdicts are written partitioned by run. Each run takes a new
    folder below ``output_dir``; one started again with the ``run_dir`` of a
    stopped run goes on where that stopped.
    """
    alias_log, prompt_log = tables.alias_log(spark, data_dir, logs_dir), tables.prompt_log(spark, data_dir, logs_dir)
    refs = {r.version: r for r in (P.resolve_alias(alias_log, prompt_log, name, a) for a in aliases)}
    steps = Steps(spark, run_dir or sinks.run_dir(spark, "evaluation", output_dir))
    predictions = steps.once("predictions", lambda: golden_predictions(golden(spark, data_dir), refs.values(), backend))
    stored = steps.once("verdicts", lambda: judged_predictions(predictions), partition_by=["run_name"])
    return stored.select("run_name", "record_id", "prompt_version", "judge", "prediction", "verdict")


def promote_prompt_version(
    spark: SparkSession,
    data_dir: str,
    base: str = BASE_RUN,
    candidate: str = CANDIDATE_RUN,
    name: str = DEFAULT_PROMPT,
    min_scored: int = 30,
    logs_dir: str | None = None,
) -> DataFrame:
    """Decide from stored verdicts whether the candidate beats the base, and move production if so.

    Promotion needs no judge worse, at least one better, no judge with fewer
    scored verdicts than the base, and at least ``min_scored`` scored
    candidate verdicts per judge. Only then is a production alias row
    appended to the alias log in ``logs_dir`` (default: a fresh folder), from
    where other jobs read it on; otherwise nothing is written.
    """
    counts = _two_run_counts(tables.judge_verdicts(spark, data_dir), base, candidate)
    b_rate = E.rate(F.col("base_pass"), F.col("base_scored"))
    c_rate = E.rate(F.col("candidate_pass"), F.col("candidate_scored"))
    version = (
        tables.eval_outputs(spark, data_dir)
        .where(F.col("run_name") == candidate)
        .agg(F.max("prompt_version").alias("candidate_version"))
    )
    decision = counts.agg(
        F.count(F.when(c_rate > b_rate, 1)).cast("int").alias("n_better"),
        F.count(F.when(c_rate < b_rate, 1)).cast("int").alias("n_worse"),
        F.min("candidate_scored").alias("min_scored"),
        F.coalesce(F.bool_and(F.col("candidate_scored") >= F.col("base_scored")), F.lit(False)).alias("no_loss"),
    )
    row = decision.collect()[0]
    cand_version = version.collect()[0]["candidate_version"]
    promote = bool(
        row["n_worse"] == 0
        and row["n_better"] >= 1
        and row["no_loss"]
        and row["min_scored"] is not None
        and row["min_scored"] >= min_scored
    )
    if promote and cand_version is not None:
        target = tables.log_path(logs_dir or sinks.fresh_dir(spark, "logs"), "alias_log")
        P.set_alias(tables.alias_log(spark, data_dir, logs_dir), target, name, "production", int(cand_version))
    return spark.createDataFrame(
        [
            (
                base,
                candidate,
                None if cand_version is None else int(cand_version),
                int(row["n_better"]),
                int(row["n_worse"]),
                None if row["min_scored"] is None else int(row["min_scored"]),
                promote,
            )
        ],
        "base_run string, candidate_run string, candidate_version int, n_better int, n_worse int, min_scored long, promote boolean",
    )


def eval_run_significance(spark: SparkSession, data_dir: str, base: str = BASE_RUN, candidate: str = CANDIDATE_RUN) -> DataFrame:
    """Per judge, a paired sign test of the candidate run against the base run.

    ``p_improved`` is the probability of at least so many improvements if
    either run were equally likely to be better on each record that changed.
    """
    verdicts = tables.judge_verdicts(spark, data_dir).select(*VERDICT_COLUMNS).where(F.col("run_name").isin(base, candidate))
    latest = latest_verdicts(verdicts)

    def passes(run: str) -> F.Column:
        return F.max(F.when(F.col("run_name") == run, F.col("verdict") == E.PASS))

    pairs = latest.groupBy("judge", "record_id").agg(passes(base).alias("b"), passes(candidate).alias("c"))
    counts = pairs.groupBy("judge").agg(
        F.count(F.col("b") == F.col("c")).alias("n_pairs"),
        F.count_if(~F.col("b") & F.col("c")).alias("improved"),
        F.count_if(F.col("b") & ~F.col("c")).alias("regressed"),
    )
    return counts.select(
        "*",
        _at_least(F.col("improved"), F.col("regressed")).alias("p_improved"),
        _at_least(F.col("regressed"), F.col("improved")).alias("p_regressed"),
    )


@F.arrow_udf(T.DoubleType())
def _at_least(heads: pa.Array, tails: pa.Array) -> pa.Array:
    """Probability of at least ``heads`` heads in ``heads + tails`` tosses of a fair coin."""

    def tail(k: int, n: int) -> float:
        if 2 * k <= n:  # by symmetry, summing the smaller side
            return 1.0 if k == 0 else 1.0 - tail(n - k + 1, n)
        term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
        total = 0.0
        while term > total * 1e-18 and k <= n:
            total += term
            term *= (n - k) / (k + 1)
            k += 1
        return min(1.0, total)

    return pa.array([tail(h, h + t) for h, t in zip(heads.to_pylist(), tails.to_pylist(), strict=True)], pa.float64())

"""Monitoring jobs over the inference log.

"Current insights" are one row per (review_id, prompt_version): the latest
processed answer, then the highest attempt. Monitoring reads answers
leniently, as dashboards do; validation reports read them strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import SENTIMENTS
from reviewlens.functions.text import collapse_white_space, text_key
from reviewlens.functions.timecols import utc_date, utc_month
from reviewlens.operators import monitoring as M
from reviewlens.operators.current import current_insights
from reviewlens.operators.insights import is_valid_object, parse_lenient, parse_strict, with_reason
from reviewlens.operators.logs import distinct_rows, with_day
from reviewlens.sources import tables

DEFAULT_PROMPT = "bakery.review_insights"


CURRENT_KEY = ("review_id", "prompt_version", "processed_at", "attempt")


def current_answers(
    spark: SparkSession, data_dir: str, version: int | None = None, columns: tuple[str, ...] | None = None, logs_dir: str | None = None
) -> DataFrame:
    """Current row per (review_id, prompt_version), optionally for one version.

    The version filter is applied before the aggregation so it reaches the
    Parquet scan, and ``columns`` (besides key and order) are selected before
    it, so the scan reads only what the report uses.
    """
    log = tables.insight_log(spark, data_dir, logs_dir)
    if version is not None:
        log = log.where(F.col("prompt_version") == version)
    if columns is not None:
        log = log.select(*CURRENT_KEY, *[c for c in columns if c not in CURRENT_KEY])
    return current_insights(log)


def lenient_current(
    spark: SparkSession, data_dir: str, version: int | None = None, columns: tuple[str, ...] = (), logs_dir: str | None = None
) -> DataFrame:
    return parse_lenient(current_answers(spark, data_dir, version, ("insight", *columns), logs_dir), "insight")


def insight_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answers read leniently into flat typed columns."""
    return lenient_current(spark, data_dir).select(
        "review_id", "prompt_version", "sentiment", "topics", "has_feedback", "summary"
    )


def insight_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answers parsed strictly: exactly one JSON value, fields only when typed right."""
    parsed = parse_strict(current_answers(spark, data_dir, columns=("insight",)), "insight")
    return parsed.select("review_id", "prompt_version", "sentiment", "topics", "has_feedback", "summary", "parse_error")


def sentiment_share(spark: SparkSession, data_dir: str, version: int = 1, logs_dir: str | None = None) -> DataFrame:
    """Count and percentage of current insights per sentiment label, largest first."""
    return M.label_share(lenient_current(spark, data_dir, version, logs_dir=logs_dir).select("sentiment"), "sentiment")


def topic_distribution(spark: SparkSession, data_dir: str, version: int = 1, logs_dir: str | None = None) -> DataFrame:
    """Topic mentions across current insights of one version, largest first."""
    counts = M.mention_counts(lenient_current(spark, data_dir, version, logs_dir=logs_dir), "topics")
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_first("topic"))


def metric_drift(
    spark: SparkSession, data_dir: str, version: int = 1, threshold: float = 10.0, days: int = 7
) -> DataFrame:
    """Daily negative, parse-failure and topic shares against the previous week."""
    current = lenient_current(spark, data_dir, version, ("review_date",)).where(F.col("review_date").isNotNull())
    rows = current.select(
        utc_date(F.col("review_date")).alias("day"),
        "sentiment",
        "topics",
        (~is_valid_object("insight")).alias("parse_failed"),
    )
    return M.daily_metric_drift(rows, threshold, days)


def franchise_sentiment_scorecard(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Per franchise: current insights by sentiment and the negative share."""
    current = lenient_current(spark, data_dir, version, ("franchiseID",))
    s = F.col("sentiment")
    counts = current.groupBy("franchiseID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(s == "positive", 1)).alias("positive"),
        F.count(F.when(s == "negative", 1)).alias("negative"),
        F.count(F.when(s == "neutral", 1)).alias("neutral"),
    )
    return counts.select(
        "franchiseID",
        "n",
        "positive",
        "negative",
        "neutral",
        (F.col("n") - F.col("positive") - F.col("negative") - F.col("neutral")).alias("other"),
        M.percent(F.col("negative"), F.col("n")).alias("negative_pct"),
    )


def franchise_topic_counts(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Topic mentions per franchise, and how many distinct reviews mention each topic."""
    mentions = lenient_current(spark, data_dir, version, ("franchiseID",)).select(
        "franchiseID", "review_id", F.explode("topics").alias("topic")
    )
    return mentions.groupBy("franchiseID", "topic").agg(
        F.count(F.lit(1)).alias("cnt"), F.countDistinct("review_id").alias("reviews")
    )


def sentiment_trend_monthly(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Monthly sentiment counts and shares per franchise."""
    current = lenient_current(spark, data_dir, version, ("franchiseID", "review_date")).select(
        "franchiseID", utc_month(F.col("review_date")).alias("month"), "sentiment"
    )
    counts = current.groupBy("franchiseID", "month", "sentiment").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("franchiseID", "month"))
    return counts.select("franchiseID", "month", "sentiment", "cnt", M.percent(F.col("cnt"), total).alias("pct"))


def feedback_digest(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """Actionable feedback per franchise and summary text, with how often and how recently."""
    current = lenient_current(spark, data_dir, version, ("franchiseID", "review_date"))
    summary = collapse_white_space(F.col("summary"))
    with_feedback = current.where(F.col("has_feedback") & (summary != F.lit(""))).select(
        "franchiseID", summary.alias("summary"), "review_date"
    )
    return with_feedback.groupBy("franchiseID", "summary").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("review_date").alias("last_seen")
    )


def franchise_negative_alerts(
    spark: SparkSession, data_dir: str, version: int = 1, min_rows: int = 20, threshold: float = 10.0, days: int = 7
) -> DataFrame:
    """Shop-days whose negative share jumps against the shop's own previous week."""
    current = lenient_current(spark, data_dir, version, ("franchiseID", "review_date")).where(
        F.col("review_date").isNotNull() & F.col("franchiseID").isNotNull()
    )
    daily = current.groupBy("franchiseID", utc_date(F.col("review_date")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sentiment") == "negative", 1)).alias("neg")
    )
    scored = daily.select(
        "franchiseID",
        "day",
        "n",
        M.percent(F.col("neg"), F.col("n")).alias("share"),
        M.pooled_trailing_baseline(daily, ["franchiseID"], "neg", "n", days).alias("baseline"),
    )
    return scored.where(
        (F.col("n") >= min_rows) & F.col("baseline").isNotNull() & (F.col("share") - F.col("baseline") > threshold)
    )


def version_agreement(spark: SparkSession, data_dir: str, a: int = 1, b: int = 2) -> DataFrame:
    """Shadow comparison of two prompt versions on reviews answered by both.

    One aggregation keyed by review picks the current answer of each version
    side by side, so no join between the two versions is needed.
    """
    log = tables.insight_log(spark, data_dir).where(F.col("prompt_version").isin(a, b))

    def pick(v: int) -> F.Column:
        return F.max(F.when(F.col("prompt_version") == v, F.struct("processed_at", "attempt", "insight")))

    sides = log.groupBy("review_id").agg(pick(a).alias("A"), pick(b).alias("B")).where(
        F.col("A").isNotNull() & F.col("B").isNotNull()
    )
    sides = sides.select("review_id", F.col("A.insight").alias("ia"), F.col("B.insight").alias("ib"))
    pa = parse_strict(sides, "ia").select(
        "review_id", "ib", F.col("sentiment").alias("sentiment_a"), F.col("topics").alias("topics_a")
    )
    pb = parse_strict(pa, "ib").select(
        "review_id", "sentiment_a", F.col("sentiment").alias("sentiment_b"), "topics_a", F.col("topics").alias("topics_b")
    )
    same = F.when(
        F.col("sentiment_a").isNotNull() & F.col("sentiment_b").isNotNull(), F.col("sentiment_a") == F.col("sentiment_b")
    )
    return pb.select("review_id", "sentiment_a", "sentiment_b", same.alias("same_sentiment"), M.topic_jaccard("topics_a", "topics_b").alias("topic_jaccard"))


def insights_as_served(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_PROMPT, alias: str = "production"
) -> DataFrame:
    """For each current insight, the production version at the time it was produced.

    The alias history becomes validity intervals, listed by day; each insight
    finds the one interval of its day that holds its time.
    """
    aliases = tables.alias_log(spark, data_dir).where((F.col("name") == name) & (F.col("alias") == alias))
    points = aliases.groupBy("set_at").agg(F.max(F.struct("seq", "version")).alias("m"))
    upto = Window.orderBy("set_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = points.select(
        F.col("set_at").alias("valid_from"),
        F.lead("set_at").over(Window.orderBy("set_at")).alias("valid_to"),
        F.max("m").over(upto)["version"].alias("production_version"),
    )
    current = current_answers(spark, data_dir, columns=()).select("review_id", "prompt_version", "processed_at")
    # One row per day that an interval touches makes the range join an equi-join.
    last = F.coalesce("valid_to", F.greatest("valid_from", current.select(F.max("processed_at")).scalar()))
    intervals = intervals.withColumn("day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date(last))))
    hit = (
        (F.to_date("processed_at") == F.col("day"))
        & (F.col("processed_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("processed_at") < F.col("valid_to")))
    )
    served = current.join(intervals, hit, "left")
    return served.select(
        "review_id",
        "prompt_version",
        "processed_at",
        F.col("production_version").cast("int").alias("production_version"),
        (F.col("prompt_version") == F.col("production_version")).alias("served"),
    )


def inference_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failed calls by endpoint, prompt version and error, with their share of calls."""
    rows = with_day(distinct_rows(tables.insight_log(spark, data_dir)))
    counts = rows.groupBy("day", "model", "prompt_version", "error").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("day", "model", "prompt_version"))
    return counts.select("day", "model", "prompt_version", "error", "cnt", (F.col("cnt") / total).alias("share")).where(
        F.col("error").isNotNull()
    )


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily schema failures of model answers by endpoint, prompt version and reason."""
    log = with_reason(tables.insight_log(spark, data_dir), "insight")
    log = log.withColumn("reason", F.coalesce(F.col("reason"), F.lit("ok")))
    rows = with_day(distinct_rows(log))
    counts = rows.groupBy("day", "model", "prompt_version", "reason").agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy("day", "model", "prompt_version"))
    return counts.select("day", "model", "prompt_version", "reason", "cnt", (F.col("cnt") / total).alias("share"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How requests ended each day: first try, after retries, or failed, per endpoint."""
    rows = with_day(distinct_rows(tables.insight_log(spark, data_dir)))
    ok = F.col("error").isNull()
    requests = rows.groupBy("review_id", "prompt_version", "day").agg(
        F.max(F.when((F.col("attempt") == 1) & ok, 1)).alias("first_ok"),
        F.max(F.when(ok, 1)).alias("any_ok"),
        F.min(F.struct((-F.col("attempt")).alias("neg_attempt"), F.col("model"))).alias("last"),
        F.count(F.lit(1)).alias("calls"),
    )
    outcome = (
        F.when(F.col("first_ok") == 1, F.lit("first_try"))
        .when(F.col("any_ok") == 1, F.lit("after_retry"))
        .otherwise(F.lit("failed"))
    )
    return (
        requests.select("day", F.col("last.model").alias("model"), outcome.alias("outcome"), "calls")
        .groupBy("day", "model", "outcome")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("calls").alias("calls"))
    )


def token_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls, failures, tokens and mean latency per endpoint and prompt version."""
    rows = with_day(distinct_rows(tables.insight_log(spark, data_dir)))
    return rows.groupBy("day", "model", "prompt_version").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily latency percentiles per endpoint over every logged call.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so a hot endpoint-day costs no more memory than a small one.
    """
    rows = with_day(tables.insight_log(spark, data_dir).select("processed_at", "model", "latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("day", "model").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "model", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def extraction_cost_by_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model calls and tokens per franchise and month, with the franchise's share of the month's tokens.

    Every logged call counts, failed ones included; a row appended twice counts once.
    """
    calls = distinct_rows(tables.insight_log(spark, data_dir))
    costs = calls.groupBy("franchiseID", utc_month(F.col("processed_at")).alias("month")).agg(
        F.count("*").alias("calls"), F.sum("prompt_tokens").alias("prompt_tokens"), F.sum("completion_tokens").alias("completion_tokens")
    )
    tokens = F.coalesce("prompt_tokens", F.lit(0)) + F.coalesce("completion_tokens", F.lit(0))
    return costs.withColumn("token_share", F.try_divide(tokens, F.sum(tokens).over(Window.partitionBy("month"))))


def golden_label_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts that the model judged differently from run to run and that no golden record covers.

    Texts are compared without regard to letter case, white space and Unicode composition.
    """
    answers = parse_strict(tables.insight_log(spark, data_dir), "insight", object_required=True).where(F.col("sentiment").isin(*SENTIMENTS))
    texts = distinct_rows(answers.withColumn("text", text_key(F.col("review"), drop_zero_width=False)).drop("topics"))
    counts = texts.where("text <> ''").groupBy("text").agg(
        F.min("review_id").alias("review_id"), *[F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]
    )
    different = sum(((F.col(s) > 0).cast("int") for s in SENTIMENTS), F.lit(0))
    known = tables.golden_set(spark, data_dir).select(text_key(F.col("review"), drop_zero_width=False).alias("text")).distinct()
    return counts.where(different > 1).join(known, "text", "left_anti").select("text", "review_id", "positive", "negative", "neutral")

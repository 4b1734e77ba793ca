"""Jobs over review deliveries: scanning, validation, current state and text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import is_blank, text_key
from reviewlens.functions.timecols import utc_date, utc_midnight, utc_month
from reviewlens.operators import merge as MG
from reviewlens.operators.clusters import near_duplicate_clusters
from reviewlens.operators.current import latest_reviews
from reviewlens.sources import schemas, sinks, tables

REVIEW_ORDER = ("ingested_at", "review")
DELIVERIES = T.StructType([T.StructField("new_id", T.LongType()), T.StructField("delivery", T.LongType())])


def review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery as stored, read with the declared schema, ``new_id`` named ``review_id``."""
    return tables.reviews(spark, data_dir).select(
        F.col("new_id").alias("review_id"), "franchiseID", "review_date", "review", "ingested_at"
    )


def review_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` current reviews with the smallest ids: a deterministic preview or inference cap.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n plus a final
    merge, so the cap is applied before anything downstream (such as a model
    call) sees the rows.
    """
    latest = latest_reviews(tables.reviews(spark, data_dir))
    return latest.orderBy("new_id").limit(n).select(
        F.col("new_id").alias("review_id"), "franchiseID", "review_date", "review"
    )


def validate_deliveries(reviews: DataFrame) -> DataFrame:
    """Distinct deliveries with their copy count, a status and a late flag."""
    cols = [f.name for f in schemas.REVIEWS.fields]
    distinct = reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    status = (
        F.when(F.col("review").isNull(), F.lit("null_review"))
        .when(is_blank(F.col("review")), F.lit("blank_review"))
        .when(F.col("franchiseID").isNull(), F.lit("missing_franchise"))
        .when(F.col("review_date").isNull(), F.lit("missing_date"))
        .otherwise(F.lit("ok"))
    )
    seven_days_us = 7 * 86_400_000_000
    late = F.col("review_date").isNotNull() & (
        F.unix_micros("ingested_at") - F.unix_micros("review_date") > F.lit(seven_days_us)
    )
    return distinct.select(*cols, "copies", status.alias("status"), late.alias("late"))


def review_ingest_validate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate deliveries: usable rows go to the clean table, the rest to quarantine with a reason."""
    checked = sinks.materialize(validate_deliveries(tables.reviews(spark, data_dir)))
    target = sinks.run_dir(spark, "review-ingest", output_dir)
    checked.where(F.col("status") == "ok").write.parquet(f"{target}/clean")
    checked.where(F.col("status") != "ok").write.parquet(f"{target}/quarantine")
    return checked


def reviews_current_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert deliveries into the current reviews table; the latest delivery per id wins.

    ``deliveries`` counts the distinct delivery rows ever merged for an id,
    whose hashes are kept in a companion set so re-sent copies are not counted twice.
    """
    where = target or sinks.fresh_dir(spark, "reviews-current")
    merge_reviews(spark, where, tables.reviews(spark, data_dir))
    return read_current_reviews(spark, where, with_deliveries=True)


def merge_reviews(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one batch of deliveries into the current reviews table at ``target``."""
    delivered = batch.select("new_id", F.xxhash64(*schemas.REVIEWS.names).alias("delivery"))
    MG.merge_distinct(spark, f"{target}/deliveries", delivered)
    MG.merge_latest(spark, f"{target}/current", batch, ["new_id"], list(REVIEW_ORDER))


def read_current_reviews(spark: SparkSession, target: str, with_deliveries: bool = False) -> DataFrame:
    current = MG.read_latest(spark, f"{target}/current", schemas.REVIEWS, ["new_id"], list(REVIEW_ORDER))
    if not with_deliveries:
        return current
    deliveries = MG.read_distinct(spark, f"{target}/deliveries", DELIVERIES).groupBy("new_id").agg(F.count("*").alias("deliveries"))
    return current.join(deliveries, "new_id", "left")


def compact_current_reviews(spark: SparkSession, target: str) -> None:
    """Schedule this between merges, so that readers have fewer old deliveries to pass over."""
    MG.compact_latest(spark, f"{target}/current", schemas.REVIEWS, ["new_id"], list(REVIEW_ORDER))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each day's review count changes when late deliveries arrive."""
    latest = latest_reviews(tables.reviews(spark, data_dir)).where(F.col("review_date").isNotNull())
    day = utc_date(F.col("review_date"))
    on_time = F.col("ingested_at") < utc_midnight(F.date_add(day, 2))
    daily = latest.groupBy(day.alias("day")).agg(
        F.count(F.when(on_time, 1)).alias("on_time"), F.count(F.when(~on_time, 1)).alias("late")
    )
    total = F.col("on_time") + F.col("late")
    return daily.select("day", "on_time", "late", total.alias("total"), (F.col("late") / total).alias("late_share"))


def approx_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct review texts per franchise and month (case and spacing ignored).

    Texts are told apart by a 64-bit hash. Copies collapse before the shuffle,
    and counting their hashes is exact also for small groups, where a sketch
    that misses one text is off by more than a few percent.
    """
    latest = latest_reviews(tables.reviews(spark, data_dir)).where(F.col("review").isNotNull())
    keyed = latest.select(
        "franchiseID",
        utc_month(F.col("review_date")).alias("month"),
        text_key(F.col("review"), drop_zero_width=False).alias("k"),
    )
    texts = keyed.groupBy("franchiseID", "month", F.xxhash64("k")).agg(F.count("*").alias("n"))
    return texts.groupBy("franchiseID", "month").agg(F.sum("n").alias("n_reviews"), F.count("*").alias("distinct_texts"))


def near_duplicate_review_clusters(spark: SparkSession, data_dir: str, min_prefix: int = 40) -> DataFrame:
    """Reviews whose normalised texts are copies or extensions of one another, by cluster."""
    latest = latest_reviews(tables.reviews(spark, data_dir)).where(
        F.col("review").isNotNull() & ~is_blank(F.col("review"))
    )
    keyed = latest.select("new_id", text_key(F.col("review")).alias("text_key"))
    return near_duplicate_clusters(keyed, "new_id", "text_key", min_prefix)


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Latin, Japanese and other reviews per franchise and month.

    Characters that all scripts share, such as digits, punctuation and emoji, do not count.
    """
    latest = latest_reviews(tables.reviews(spark, data_dir)).where(F.col("review").isNotNull())

    def letters(pattern: str) -> F.Column:
        return F.regexp_count("review", F.lit(pattern))

    latin, own = letters(r"\p{IsLatin}"), letters(r"[^\p{IsCommon}\p{IsInherited}]")
    script = (
        F.when(F.col("review").rlike(r"[\p{IsHiragana}\p{IsKatakana}\p{IsHan}]"), "japanese")
        .when((latin > 0) & (2 * latin >= own), "latin")
        .otherwise("other")
    )
    counts = latest.groupBy("franchiseID", utc_month(F.col("review_date")).alias("month"), script.alias("script")).agg(F.count("*").alias("cnt"))
    return counts.withColumn("pct", 100 * F.col("cnt") / F.sum("cnt").over(Window.partitionBy("franchiseID", "month")))

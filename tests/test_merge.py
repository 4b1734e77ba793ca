"""Upserts: batches in time order give the same table as one merge; repeats change nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from reviewlens.plans import reviews
from reviewlens.sources import tables
from tests.frames import rows_of_spark


def test_review_merge_counts_distinct_deliveries(spark, sf0001, scratch_dir):
    deliveries = tables.reviews(spark, sf0001)
    cut = deliveries.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(ingested_at))").collect()[0][0]
    once = reviews.reviews_current_merge(spark, sf0001, f"{scratch_dir}/once")
    target = f"{scratch_dir}/split"
    reviews.merge_reviews(spark, target, deliveries.where(F.unix_micros("ingested_at") <= cut))
    reviews.merge_reviews(spark, target, deliveries.where(F.unix_micros("ingested_at") > cut))
    reviews.merge_reviews(spark, target, deliveries)
    split = reviews.read_current_reviews(spark, target, with_deliveries=True)
    assert rows_of_spark(once) == rows_of_spark(split.select(*once.columns))


def test_a_small_batch_writes_little_and_compaction_changes_nothing(spark, sf0001, scratch_dir):
    deliveries = tables.reviews(spark, sf0001)
    reviews.merge_reviews(spark, scratch_dir, deliveries)

    def stored() -> int:
        return sum(p.stat().st_size for p in Path(scratch_dir).rglob("*.parquet"))

    before = stored()
    batch = deliveries.limit(1).withColumn("review", F.lit("corrected")).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp"))
    reviews.merge_reviews(spark, scratch_dir, batch)
    assert stored() - before < before / 10
    merged = rows_of_spark(reviews.read_current_reviews(spark, scratch_dir, with_deliveries=True))
    assert sum("corrected" in map(str, row) for row in merged) == 1
    reviews.compact_current_reviews(spark, scratch_dir)
    assert rows_of_spark(reviews.read_current_reviews(spark, scratch_dir, with_deliveries=True)) == merged
    reviews.merge_reviews(spark, scratch_dir, deliveries)
    assert rows_of_spark(reviews.read_current_reviews(spark, scratch_dir, with_deliveries=True)) == merged

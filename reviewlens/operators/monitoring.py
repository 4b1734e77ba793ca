"""Monitoring aggregates over current insights.

All reports aggregate first and only then apply windows, so the windows run
over a few rows per group (days, sentiment labels) and never over raw rows.
Ratios that must round half up are computed in integers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import TOPICS
from reviewlens.sources.sinks import materialize


def tenths_half_up(numerator: Column, denominator: Column) -> Column:
    """``round(100 * num / den, 1)`` with exact half-up rounding, as a double."""
    tenths = F.floor((F.lit(2000) * numerator + denominator) / (F.lit(2) * denominator))
    return (tenths / F.lit(10.0)).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    return (F.lit(100.0) * numerator / denominator).cast("double")


def label_share(df: DataFrame, label: str) -> DataFrame:
    """Count and one-decimal percentage per label value (NULL is a group), largest first."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return counts.select(label, "cnt", tenths_half_up(F.col("cnt"), total).alias("pct")).orderBy(
        F.desc("cnt"), F.asc_nulls_first(label)
    )


def mention_counts(df: DataFrame, topics: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mentions per topic: every list element counts, NULL and empty lists add nothing."""
    mentions = df.select(*keys, F.explode(topics).alias("topic"))
    return mentions.groupBy(*keys, "topic").agg(F.count(F.lit(1)).alias("cnt"))


def topic_jaccard(a: str, b: str) -> Column:
    """Common share of two topic lists as sets; NULL if a list is NULL or both are empty."""
    one, other = F.array_distinct(a), F.array_distinct(b)
    union = F.size(F.array_union(one, other))
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (union > 0), F.size(F.array_intersect(one, other)) / union).cast("double")


def pooled_trailing_baseline(
    daily: DataFrame, partition: Sequence[str], num: str, den: str, days: int = 7
) -> Column:
    """100 * sum(num) / sum(den) over the ``days`` days before each day (NULL without rows)."""
    w = Window.partitionBy(*partition).orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    pooled_den = F.sum(den).over(w)
    return F.when(pooled_den > 0, percent(F.sum(num).over(w), pooled_den))


#: Daily metrics: their name, and whether falls are flagged as well as rises.
METRICS = (("negative_share", False), ("parse_failure_share", False), *((f"topic_share:{t}", True) for t in TOPICS))


def metric_flags(sentiment: Column, topics: Column, parse_failed: Column) -> list[Column]:
    """Whether an answer counts towards each of METRICS."""
    found = (sentiment == F.lit("negative"), parse_failed, *(F.array_contains(topics, t) for t in TOPICS))
    return [F.coalesce(flag, F.lit(False)) for flag in found]


def daily_metric_drift(current: DataFrame, threshold: float = 10.0, days: int = 7) -> DataFrame:
    """Daily metric values against their pooled trailing baseline, with flags.

    ``current`` has ``day``, ``sentiment``, ``topics`` and ``parse_failed``.
    Negative and parse-failure shares flag rises only; topic shares flag
    moves either way.
    """
    flags = metric_flags(F.col("sentiment"), F.col("topics"), F.col("parse_failed"))
    daily = current.groupBy("day").agg(F.count("*").alias("rows"), *[F.count_if(flag).alias(f"n{i}") for i, flag in enumerate(flags)])
    return drift_of_totals(daily, threshold, days)


def drift_of_totals(daily: DataFrame, threshold: float = 10.0, days: int = 7) -> DataFrame:
    """The same from totals by ``day``: ``rows``, and ``n0`` to ``n5`` for METRICS."""
    counted = [
        F.struct(F.lit(name).alias("metric"), F.col(f"n{i}").alias("num"), F.lit(both).alias("both_ways")) for i, (name, both) in enumerate(METRICS)
    ]
    long = daily.select("day", "rows", F.inline(F.array(*counted)))
    baseline = pooled_trailing_baseline(long, ["metric"], "num", "rows", days)
    scored = long.select("day", "metric", "both_ways", percent(F.col("num"), F.col("rows")).alias("value"), baseline.alias("baseline"))
    move = F.col("value") - F.col("baseline")
    flagged = F.coalesce(F.when(F.col("both_ways"), F.abs(move) > threshold).otherwise(move > threshold), F.lit(False))
    return scored.select("day", "metric", "value", "baseline", flagged.alias("flagged"))


#: Values of a group that a task may order; of larger groups it orders a range.
ORDERED = 1 << 20
#: Ranges that a range is counted in to narrow it down.
RANGES = 1024


def with_percentiles(summary: DataFrame, rows: DataFrame, groups: list[str], value: str, percentiles: dict[str, float]) -> DataFrame:
    """``summary`` (one row per ``groups``) with nearest-rank percentiles of ``value``, NULL without values.

    Values are counted by range until the range that holds a percentile is small, however large its group is. Only
    the values within it are then put in order.
    """
    values = rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("value")).alias("v")
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), _rank("size", q).alias("rank")) for name, q in percentiles.items()])
    sizes = values.groupBy(*groups).agg(F.count("*").alias("size"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranges = materialize(sizes.select(*groups, "low", "high", "size", F.inline(ranks)))
    keys = [*groups, "name"]

    def within() -> DataFrame:
        same = [F.col(f"v.{g}").eqNullSafe(F.col(f"r.{g}")) for g in groups]
        return values.join(ranges.alias("r"), [*same, F.col("value").between(F.col("low"), F.col("high"))]).select("v.*", "name", "rank", "low", "high")

    def upto(order: str) -> F.Column:
        return F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    while not ranges.where((F.col("size") > ORDERED) & (F.col("low") < F.col("high"))).isEmpty():
        part = F.floor((F.col("value") - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)) * RANGES)
        counts = within().groupBy(*keys, "rank", F.coalesce(part, F.lit(0)).alias("part")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        holds = (F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))
        narrower = counts.withColumn("upto", upto("part")).where(holds)
        rank = F.col("rank") - F.col("upto") + F.col("n")
        ranges = materialize(narrower.select(*groups, "low", "high", F.col("n").alias("size"), "name", rank.alias("rank")))
    counts = within().groupBy(*keys, "rank", "value").agg(F.count("*").alias("n")).withColumn("upto", upto("value"))
    found = counts.where(F.col("upto") >= F.col("rank")).groupBy(*groups).agg(
        *[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percentiles]
    )
    same = [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
    return summary.alias("a").join(found.alias("b"), same, "left").select("a.*", *percentiles)


def _rank(size: str, q: float) -> Column:
    """Place of the smallest value that at least the share ``q`` of all values does not exceed, from 1."""
    return F.expr(f"({size} * {round(q * 10_000)} + 9999) div 10000")

"""Pick the current row per key from append-only tables.

Review deliveries, inference attempts and evaluation predictions are all
appended; readers want one row per key. Each helper here is a single
``groupBy(key).agg(max(struct(order..., rest...)))``: a declarative
aggregate, so Spark combines map-side before the shuffle (exact duplicate
rows and retries collapse early) and no key's rows are ever gathered into a
list. Struct comparison orders NULL below any value, which is the
"NULL lowest" tie rule the tables need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (or smallest).

    Remaining ties are broken by the other columns, so the choice is
    deterministic and independent of partitioning. Output columns keep the
    input order.
    """
    others = [c for c in df.columns if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    # Each column is packed once; long texts would otherwise be shuffled twice.
    packed = F.struct(
        *[F.col(o) if isinstance(o, str) else o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in others],
    )
    agg = F.min(packed) if smallest else F.max(packed)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Latest delivery per ``new_id``: greatest ``ingested_at``, then greatest ``review``."""
    return pick_per_key(reviews, ["new_id"], ["ingested_at", "review"])


def earliest_reviews(reviews: DataFrame) -> DataFrame:
    """First delivery per ``new_id``: smallest ``ingested_at``, then smallest ``review``."""
    return pick_per_key(reviews, ["new_id"], ["ingested_at", "review"], smallest=True)


def current_insights(insight_log: DataFrame) -> DataFrame:
    """Current answer per (review_id, prompt_version): greatest processed_at, then attempt."""
    return pick_per_key(insight_log, ["review_id", "prompt_version"], ["processed_at", "attempt"])


def golden_records(golden_set: DataFrame) -> DataFrame:
    """One golden record per ``record_id`` (repeated rows of an id are copies)."""
    return pick_per_key(golden_set, ["record_id"], ["added_at"])


def latest_predictions(eval_outputs: DataFrame) -> DataFrame:
    """One prediction per (run_name, record_id): the latest ``evaluated_at``."""
    return pick_per_key(eval_outputs, ["run_name", "record_id"], ["evaluated_at"])


def latest_verdicts(judge_verdicts: DataFrame) -> DataFrame:
    """One verdict per (run_name, record_id, judge).

    Greatest ``judged_at``; ties go to the smallest verdict, NULL last.
    """
    return pick_per_key(
        judge_verdicts,
        ["run_name", "record_id", "judge"],
        [-F.unix_micros("judged_at"), F.col("verdict").isNull(), "verdict"],
        smallest=True,
    )

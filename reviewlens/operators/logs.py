"""Helpers for reports over the append-only inference log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.timecols import utc_date

# Free-text columns of the log; duplicate detection compares their digests.
LONG_TEXT = ("review", "insight")


def distinct_rows(df: DataFrame, long_text: Sequence[str] = LONG_TEXT) -> DataFrame:
    """Collapse exact duplicate rows (a run appended twice counts once).

    Long text columns are replaced by their SHA-256 digests before the
    deduplicating shuffle, so the shuffle moves 64 hex characters instead of
    reviews of up to tens of thousands of characters. Derive anything needed
    from the text before calling this.
    """
    digests = [c for c in long_text if c in df.columns]
    keyed = df.select(
        *[F.col(c) for c in df.columns if c not in digests],
        *[F.sha2(F.col(c), 256).alias(f"{c}_sha256") for c in digests],
    )
    return keyed.dropDuplicates()


def with_day(df: DataFrame, ts: str = "processed_at", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_date(F.col(ts)))

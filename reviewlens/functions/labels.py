"""Label vocabulary of the insight schema and normalisation of labelled data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_white_space

# Sentiment labels the extraction prompt allows.
SENTIMENTS = ("positive", "negative", "neutral")
# Topic vocabulary, in the canonical order used for sorted topic lists.
TOPICS = ("product_quality", "service", "price", "atmosphere")


def clean_label(value: Column) -> Column:
    """Trimmed, lower-cased label text."""
    return F.lower(strip_white_space(value))


def normalise_sentiment(value: Column) -> Column:
    """Trimmed, lower-cased sentiment, or NULL when outside the three labels."""
    cleaned = clean_label(value)
    return F.when(cleaned.isin(*SENTIMENTS), cleaned)


def normalise_topics(topics: Column) -> Column:
    """Known topics of a label list, deduplicated, in vocabulary order.

    NULL stays NULL; a list with no known topic becomes an empty list.
    """
    cleaned = F.transform(topics, clean_label)
    vocab = F.array(*[F.lit(t) for t in TOPICS])
    kept = F.filter(vocab, lambda t: F.coalesce(F.array_contains(cleaned, t), F.lit(False)))
    return F.when(topics.isNotNull(), kept)


def vocabulary() -> Column:
    return F.array(*[F.lit(t) for t in TOPICS])

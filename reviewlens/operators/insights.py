"""Reading stored model answers: strict and lenient parsing, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import jsoncols as J
from reviewlens.sources.schemas import INSIGHT

INSIGHT_FIELDS = ("sentiment", "topics", "has_feedback", "summary")


def parse_strict(df: DataFrame, text: str, *, object_required: bool = False) -> DataFrame:
    """Add typed insight fields and ``parse_error`` from strictly parsed ``text``.

    A field is taken only when the text is exactly one JSON value, that value
    is an object, and the field has the JSON type the schema asks for.
    ``parse_error`` is NULL for NULL text; otherwise it is true when the
    text is not strictly valid JSON or, with ``object_required``, when the
    valid value is not an object.
    """
    parsed = J.with_strict_json(df, text, "__json")
    value = F.col("__json")
    valid = F.col("__json_valid")
    usable = valid & J.is_object(value)
    fields = J.strict_insight_fields(value)
    bad = ~usable if object_required else ~valid
    out = parsed.select(
        *df.columns,
        *[F.when(usable, c).alias(name) for name, c in fields.items()],
        F.when(F.col(text).isNotNull(), bad).alias("parse_error"),
    )
    return out


def parse_lenient(df: DataFrame, text: str) -> DataFrame:
    """Add insight fields read leniently, as monitoring dashboards read them."""
    # With an option, Spark reads all fields even where one is used: what is left of a cut-off text depends on them.
    parsed = df.withColumn("__insight", F.from_json(F.col(text), INSIGHT, {"mode": "PERMISSIVE"}))
    return parsed.select(*df.columns, *[c.alias(name) for name, c in J.lenient_insight_fields(F.col(text), F.col("__insight")).items()])


def with_reason(df: DataFrame, text: str, reason: str = "reason") -> DataFrame:
    """Add the first schema problem of each answer (NULL when it is a valid insight)."""
    parsed = J.with_strict_json(df, text, "__json")
    checked = F.struct(F.col("__json_valid").alias("valid"), F.col("__json").alias("value"))
    return parsed.select(*df.columns, J.insight_shape_reason(F.col(text), checked).alias(reason))


def is_valid_object(text: str) -> F.Column:
    """True when ``text`` is one strictly valid JSON object."""
    parsed = J.strict_json(F.col(text))
    return F.coalesce(parsed["valid"] & J.is_object(parsed["value"]), F.lit(False))

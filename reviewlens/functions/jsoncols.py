"""JSON handling for model answers, entirely as JVM expressions.

Two readers, because the two ways model text is consumed need different
guarantees:

* **Strict** (:func:`strict_json`): the text, after surrounding white space,
  must be exactly one RFC 8259 value with no duplicate keys. Spark's
  ``try_parse_json`` rejects single quotes, NaN, leading zeros, raw control
  characters and duplicate keys, but accepts trailing text. Parsing the text
  as the first element of a two-element array ``[<text>,"<end marker>"]`` and
  requiring exactly that marker as the second and last element closes the
  trailing-text gap. Field types are then checked on the parsed value itself,
  so ``"true"`` is not a boolean and ``1`` is not a string.
* **Lenient** (:func:`lenient_insight_fields`): ``from_json`` as monitoring reads
  stored answers: a leading object is used even when text follows, single
  quotes are accepted, scalars become their text where a string is expected,
  and other mismatches null only the affected field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.labels import SENTIMENTS


def _wrapped(text: Column) -> Column:
    # The end marker is the text's own checksum, which the text cannot hold.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def strict_json(text: Column) -> Column:
    """``struct<valid boolean, value variant>`` for a text column.

    ``valid`` is NULL for NULL text, else whether the text is strictly one
    JSON value; ``value`` is the parsed value when valid, else NULL.
    """
    wrapped = _wrapped(text)
    ends_right = (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    valid = F.when(text.isNotNull(), F.coalesce(ends_right, F.lit(False)))
    value = F.when(valid, F.try_variant_get(wrapped, "$[0]", "variant"))
    return F.struct(valid.alias("valid"), value.alias("value"))


def with_strict_json(df, text: str, name: str):
    """Add ``<name>_valid`` and ``<name>`` (the parsed variant) for column ``text``.

    The parse is a separate projection referenced several times, so Catalyst
    keeps it as one evaluation per row instead of inlining it into every
    field extraction.
    """
    wrapped = f"{name}__wrapped"
    step = df.withColumn(wrapped, _wrapped(F.col(text)))
    w = F.col(wrapped)
    ends_right = (F.try_variant_get(w, "$[1]", "string") == F.md5(F.col(text))) & F.try_variant_get(
        w, "$[2]", "variant"
    ).isNull()
    valid = F.when(F.col(text).isNotNull(), F.coalesce(ends_right, F.lit(False)))
    step = step.withColumn(f"{name}_valid", valid)
    step = step.withColumn(name, F.when(F.col(f"{name}_valid"), F.try_variant_get(w, "$[0]", "variant")))
    return step.drop(wrapped)


def variant_type(value: Column, path: str = "$") -> Column:
    """Type name of the JSON value at ``path`` (``STRING``, ``OBJECT<...>``, ``VOID`` for null)."""
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def is_object(value: Column, path: str = "$") -> Column:
    return F.coalesce(F.startswith(variant_type(value, path), F.lit("OBJECT<")), F.lit(False))


def string_field(value: Column, path: str) -> Column:
    """The string at ``path`` only when it is a JSON string, else NULL."""
    return F.when(variant_type(value, path) == F.lit("STRING"), F.try_variant_get(value, path, "string"))


def boolean_field(value: Column, path: str) -> Column:
    """The boolean at ``path`` only when it is a JSON boolean, else NULL."""
    return F.when(variant_type(value, path) == F.lit("BOOLEAN"), F.try_variant_get(value, path, "boolean"))


def is_string_array(value: Column, path: str) -> Column:
    """True when the value at ``path`` is an array whose elements are all strings."""
    elements = F.try_variant_get(value, path, "array<variant>")
    all_strings = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e) == F.lit("STRING"), F.lit(False)))
    return F.coalesce(all_strings, F.lit(False))


def string_array_field(value: Column, path: str) -> Column:
    """The array at ``path`` only when every element is a JSON string, else NULL."""
    return F.when(is_string_array(value, path), F.try_variant_get(value, path, "array<string>"))


def strict_insight_fields(value: Column) -> dict[str, Column]:
    """Typed insight fields of a strictly parsed value (NULL where the type differs)."""
    return {
        "sentiment": string_field(value, "$.sentiment"),
        "topics": string_array_field(value, "$.topics"),
        "has_feedback": boolean_field(value, "$.actionable_feedback.has_feedback"),
        "summary": string_field(value, "$.actionable_feedback.summary"),
    }


def insight_shape_reason(text: Column, parsed: Column) -> Column:
    """First schema problem of a model answer, or NULL when it is a valid insight.

    ``parsed`` is :func:`strict_json` of ``text``. Reasons, in order:
    ``call_failed``, ``invalid_json``, ``not_object``, ``bad_sentiment``,
    ``bad_topics``, ``bad_feedback``.
    """
    value = parsed["value"]
    sentiment = string_field(value, "$.sentiment")
    feedback_ok = (
        is_object(value, "$.actionable_feedback")
        & (variant_type(value, "$.actionable_feedback.has_feedback") == F.lit("BOOLEAN"))
        & (variant_type(value, "$.actionable_feedback.summary") == F.lit("STRING"))
    )
    return (
        F.when(text.isNull(), F.lit("call_failed"))
        .when(~parsed["valid"], F.lit("invalid_json"))
        .when(~is_object(value), F.lit("not_object"))
        .when(~F.coalesce(sentiment.isin(*SENTIMENTS), F.lit(False)), F.lit("bad_sentiment"))
        .when(~is_string_array(value, "$.topics"), F.lit("bad_topics"))
        .when(~F.coalesce(feedback_ok, F.lit(False)), F.lit("bad_feedback"))
    )


def lenient_insight_fields(text: Column, read: Column) -> dict[str, Column]:
    """Insight fields of ``read``, which is ``from_json`` of ``text``.

    ``from_json`` writes an object or array that stands where a string is
    expected as its JSON text; here the field is NULL then. The text is read
    again for its types only where a value looks like one.
    """
    typed = F.from_json(text, "sentiment variant, topics array<variant>, actionable_feedback struct<summary: variant>")

    def looks_nested(value: Column) -> Column:
        return F.coalesce(value.rlike(r"^[\[{]"), F.lit(False))

    def nested(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)<"), F.lit(False))

    def text_field(value: Column, variant: Column) -> Column:
        return F.when(looks_nested(value), F.when(~nested(variant), value)).otherwise(value)

    topics = read["topics"]
    return {
        "sentiment": text_field(read["sentiment"], typed["sentiment"]),
        "topics": F.when(F.coalesce(F.exists(topics, looks_nested), F.lit(False)), F.when(~F.exists(typed["topics"], nested), topics)).otherwise(topics),
        "has_feedback": read["actionable_feedback"]["has_feedback"],
        "summary": text_field(read["actionable_feedback"]["summary"], typed["actionable_feedback"]["summary"]),
    }


def _short_escapes_to_unicode(json_text: Column) -> Column:
    # Jackson writes backspace and form feed as \b and \f; the request format
    # spells every control character other than \n, \r and \t as \u00XX.
    # Only unescaped backslashes (an even run before them) start an escape.
    out = F.regexp_replace(json_text, r"(?<!\\)((?:\\\\)*)\\b", r"$1\\u0008")
    return F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\f", r"$1\\u000c")


def compact_json(value: Column) -> Column:
    """Compact JSON text of a struct, array or map, writing NULL fields as ``null``.

    Strings keep non-ASCII characters as they are and escape only quote,
    backslash and control characters.
    """
    return _short_escapes_to_unicode(F.to_json(value, {"ignoreNullFields": "false"}))


def json_string_literal(text: Column) -> Column:
    """A string column as a JSON string literal (with quotes); NULL gives ``null``."""
    as_array = compact_json(F.array(text))
    return F.substring(as_array, F.lit(2), F.length(as_array) - F.lit(2))


def canonical_insight_json(sentiment: Column, topics: Column, has_feedback: Column, summary: Column) -> Column:
    """Canonical text of an insight: fixed key order, explicit nulls, nested feedback."""
    return compact_json(
        F.struct(
            sentiment.alias("sentiment"),
            topics.alias("topics"),
            F.struct(has_feedback.alias("has_feedback"), summary.alias("summary")).alias("actionable_feedback"),
        )
    )

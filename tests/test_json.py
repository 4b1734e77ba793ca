"""Strict and lenient reading of model answers."""

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.jsoncols import compact_json
from reviewlens.operators.insights import parse_lenient, parse_strict, with_reason

OK = '{"sentiment":"positive","topics":["price"],"actionable_feedback":{"has_feedback":true,"summary":"x"}}'

STRICT_CASES = [
    (OK, False, "positive", ["price"], True, "x", None),
    ("  " + OK + "\n", False, "positive", ["price"], True, "x", None),
    ("```json\n" + OK + "\n```", True, None, None, None, None, "invalid_json"),
    ("Here you go: " + OK, True, None, None, None, None, "invalid_json"),
    (OK + " thanks", True, None, None, None, None, "invalid_json"),
    (OK[:20], True, None, None, None, None, "invalid_json"),
    ("[" + OK + "]", False, None, None, None, None, "not_object"),
    (OK + OK, True, None, None, None, None, "invalid_json"),
    ('{"sentiment":"positive","sentiment":"negative"}', True, None, None, None, None, "invalid_json"),
    ("{'sentiment':'negative'}", True, None, None, None, None, "invalid_json"),
    ('{"sentiment":1,"topics":[1,null]}', False, None, None, None, None, "bad_sentiment"),
    ('{"sentiment":"positive","topics":"price"}', False, "positive", None, None, None, "bad_topics"),
    ('{"sentiment":"positive","topics":["a",null]}', False, "positive", None, None, None, "bad_topics"),
    (
        '{"sentiment":"neutral","topics":[],"actionable_feedback":{"has_feedback":"true","summary":""}}',
        False, "neutral", [], None, "", "bad_feedback",
    ),
    ('{"Sentiment":"negative"}', False, None, None, None, None, "bad_sentiment"),
    ('{"sentiment":"Positive","topics":[],"actionable_feedback":{"has_feedback":false,"summary":""}}',
     False, "Positive", [], False, "", "bad_sentiment"),
    ("", True, None, None, None, None, "invalid_json"),
    ("NaN", True, None, None, None, None, "invalid_json"),
    (None, None, None, None, None, None, "call_failed"),
]


@pytest.mark.parametrize("case", STRICT_CASES, ids=[repr(c[0])[:30] for c in STRICT_CASES])
def test_strict_parse_and_reason(spark, case):
    text, error, sentiment, topics, has_feedback, summary, reason = case
    df = spark.createDataFrame([(text,)], "insight string")
    row = parse_strict(df, "insight").collect()[0]
    assert row["parse_error"] is error
    assert (row["sentiment"], row["topics"], row["has_feedback"], row["summary"]) == (sentiment, topics, has_feedback, summary)
    assert with_reason(df, "insight").collect()[0]["reason"] == reason


def test_object_required_marks_valid_non_objects(spark):
    df = spark.createDataFrame([("[1]",), (OK,), (None,)], "insight string")
    got = [r["parse_error"] for r in parse_strict(df, "insight", object_required=True).collect()]
    assert got == [True, False, None]


def test_lenient_read_matches_dashboard_semantics(spark):
    rows = [
        (OK + " trailing",),
        ("{'sentiment':'negative'}",),
        ('{"sentiment":1,"topics":[1,null]}',),
        ('{"sentiment":"positive","topics":"price"}',),
        ("[" + OK + "]",),
        ('{"Sentiment":"negative"}',),
    ]
    df = spark.createDataFrame(rows, "insight string")
    got = [(r["sentiment"], r["topics"]) for r in parse_lenient(df, "insight").collect()]
    assert got == [
        ("positive", ["price"]),
        ("negative", None),
        ("1", ["1", None]),
        ("positive", None),
        (None, None),
        (None, None),
    ]


def test_compact_json_keeps_non_ascii_and_escapes_controls(spark):
    # Made-up text for the test: Japanese, quotes, a backslash and control characters.
    text = 'パン "good" \\ tab\there\nform\x0cfeed\x08back'
    df = spark.createDataFrame([(text,)], "t string")
    out = df.select(compact_json(F.struct(F.col("t").alias("review"))).alias("j")).collect()[0]["j"]
    assert out == '{"review":"パン \\"good\\" \\\\ tab\\there\\nform\\u000cfeed\\u0008back"}'

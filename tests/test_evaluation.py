"""Rule judges, pass rates and monitoring arithmetic on small hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from reviewlens.operators import evaluation as E
from reviewlens.operators import monitoring as M

GOOD = '{"sentiment":"%s","topics":%s,"actionable_feedback":{"has_feedback":false,"summary":""}}'


def test_topic_rule(spark):
    rows = [
        (GOOD % ("positive", '["price","service"]'), ["price"]),
        (GOOD % ("positive", '["service"]'), ["price"]),
        (GOOD % ("positive", '["price","parking"]'), ["price"]),
        (GOOD % ("positive", '["price"]'), [" Price ", "parking"]),
        (GOOD % ("positive", '["price"]'), ["parking"]),
        (None, ["price"]),
        ("not json", ["price"]),
    ]
    df = spark.createDataFrame(rows, "output string, expected array<string>")
    got = [r[0] for r in df.select(E.topics_verdict(F.col("output"), F.col("expected"))).collect()]
    assert got == ["pass", "fail", "fail", "pass", None, None, "fail"]


def test_sentiment_rule(spark):
    rows = [
        (GOOD % ("Positive ", "[]"), " positive"),
        (GOOD % ("negative", "[]"), "positive"),
        (GOOD % ("positive", "[]"), "mixed"),
        ("```json", "positive"),
        (None, "positive"),
    ]
    df = spark.createDataFrame(rows, "output string, expected string")
    got = [r[0] for r in df.select(E.sentiment_verdict(F.col("output"), F.col("expected"))).collect()]
    assert got == ["pass", "fail", None, "fail", None]


def test_pass_rate_counts(spark):
    rows = [("a", "pass"), ("a", "fail"), ("a", None), ("a", "pass"), ("b", None), ("c", "PASS"), ("c", " pass")]
    df = spark.createDataFrame(rows, "judge string, verdict string")
    got = {r["judge"]: (r["n_total"], r["n_scored"], r["n_pass"], r["pass_rate"]) for r in E.pass_rates(df, ["judge"]).collect()}
    assert got["a"] == (4, 3, 2, 2 / 3)
    assert got["b"] == (1, 0, 0, 0.0)
    assert got["c"] == (2, 2, 0, 0.0)


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 5 + [("c",)] * 5, "s string")
    got = [(r["s"], r["cnt"], r["pct"]) for r in M.label_share(df, "s").collect()]
    assert got == [("a", 6, 37.5), ("b", 5, 31.3), ("c", 5, 31.3)]
    halves = spark.createDataFrame([("x",)] * 1 + [("y",)] * 7, "s string")
    assert {r["s"]: r["pct"] for r in M.label_share(halves, "s").collect()} == {"x": 12.5, "y": 87.5}


def test_topic_mentions(spark):
    df = spark.createDataFrame([(["price", "price"],), ([],), (None,), (["Price", None],)], "topics array<string>")
    got = {r["topic"]: r["cnt"] for r in M.mention_counts(df, "topics").collect()}
    assert got == {"price": 2, "Price": 1, None: 1}


def _drift_rows(last_day_negative: int):
    rows = []
    start = dt.date(2024, 1, 1)
    for d in range(7):
        for i in range(10):
            rows.append((start + dt.timedelta(days=d), "negative" if i < 2 else "positive", ["price"], False))
    for i in range(100):
        rows.append((start + dt.timedelta(days=7), "negative" if i < last_day_negative else "positive", ["price"], False))
    return rows


def test_drift_flags_rises_over_ten_points(spark):
    schema = "day date, sentiment string, topics array<string>, parse_failed boolean"
    for negative, flagged in [(30, False), (31, True)]:
        out = M.daily_metric_drift(spark.createDataFrame(_drift_rows(negative), schema))
        last = out.where((F.col("metric") == "negative_share") & (F.col("day") == dt.date(2024, 1, 8))).collect()[0]
        assert last["baseline"] == 20.0
        assert last["flagged"] is flagged
    first = out.where(F.col("day") == dt.date(2024, 1, 1)).collect()
    assert all(r["baseline"] is None and r["flagged"] is False for r in first)

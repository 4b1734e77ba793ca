"""Jobs that call a model or write tables: what they keep, store, repeat and report."""

import datetime as dt
import math
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.jsoncols import strict_json
from reviewlens.functions.text import is_blank
from reviewlens.operators import monitoring as monitoring_operators
from reviewlens.operators import prompts as P
from reviewlens.operators.evaluation import model_verdicts
from reviewlens.operators.insights import parse_lenient
from reviewlens.operators.monitoring import with_percentiles
from reviewlens.plans import evaluation, extraction, monitoring, reviews
from reviewlens.sources import columns, schemas, sinks, tables
from reviewlens.sources.columns import SchemaMismatch


@pytest.fixture()
def calls(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture()
def shop(spark, sf0001, tmp_path):
    """A data folder with few made-up reviews and the prompts of the test tables."""

    def build(texts, **more):
        day = dt.datetime(2024, 1, 1)
        rows = [(i + 1, 7, day, t, day + dt.timedelta(days=1)) for i, t in enumerate(texts)]
        made = {"reviews": spark.createDataFrame(rows, schemas.REVIEWS)} | more
        for name in ("prompt_log", "alias_log", "insight_log", "judges", "eval_outputs", "golden_set", "judge_verdicts"):
            df = made.get(name, spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")))
            df.limit(0 if name == "insight_log" and name not in made else 1 << 30).write.parquet(str(tmp_path / f"{name}.parquet"))
        made["reviews"].write.parquet(str(tmp_path / "reviews.parquet"))
        return str(tmp_path)

    return build


def test_failed_refresh_leaves_the_table(spark):
    sinks.ensure_database(spark, "kept")
    sinks.replace_table(spark.range(3), "kept.numbers")
    broken = spark.range(3).select(F.raise_error(F.lit("model is down")).cast("long").alias("id"))
    with pytest.raises(Exception, match="model is down"):
        sinks.replace_table(broken, "kept.numbers")
    assert spark.table("kept.numbers").count() == 3


def test_a_file_without_a_column_is_refused(spark, shop):
    data = shop(["one"])
    tables.reviews(spark, data).drop("review").write.mode("append").parquet(f"{data}/reviews.parquet")
    with pytest.raises(SchemaMismatch):
        tables.reviews(spark, data)


def test_long_blank_texts(spark):
    df = spark.createDataFrame([(" " * 20_000,), ("​ \n",), ("",), (" a",), (None,)], "t string")
    assert [r[0] for r in df.select(is_blank(F.col("t"))).collect()] == [True, True, True, False, None]


def test_lenient_reader_drops_nested_values_only_where_text_is_expected(spark):
    texts = [
        '{"sentiment":{"a":1},"topics":["a",{"b":2}],"actionable_feedback":{"summary":[1],"has_feedback":true}}',
        '{"sentiment":"{x}","topics":["[y",3,null]} tail',
    ]
    found = parse_lenient(spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1), "t").drop("t").collect()
    assert [tuple(r) for r in found] == [(None, None, True, None), ("{x}", ["[y", "3", None], None, None)]


def test_strict_reader_refuses_text_after_any_marker(spark):
    texts = ['{"a":1}', '{"a":1}] x', '{"a":1},"reviewlens:end-of-value"] x']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_json(F.col("t"))["valid"]).collect()] == [True, False, False]


def test_many_examples(spark):
    examples = spark.createDataFrame([("p", i, f"review {i}", "{}") for i in range(1001)], schemas.FEW_SHOT_EXAMPLES)
    assert [r for r, _ in P.few_shot_examples(examples, "p")] == [f"review {i}" for i in range(1001)]


def test_traces_are_appended_in_the_trace_tables_layout(spark, shop, tmp_path):
    data = shop(["good bread", "bad cake", None])
    for _ in range(2):
        spans = extraction.trace_spans(spark, data, trace_dir=f"{data}/trace_spans.parquet")
        assert spans.count() == 4
        assert spans.where("span_type = 'LLM' AND latency_ms BETWEEN 10 AND 265").count() == 2
    assert tables.trace_spans(spark, data).count() == 8


def test_a_prompt_goes_from_registration_to_production_and_back(spark, shop):
    data = shop([f"review {i}" for i in range(5)])
    for turn in range(2):
        name = "bakery.review_insights"
        template = f"Turn {turn}: {{{{review}}}}"
        version = P.register_prompt(tables.prompt_log(spark, data), f"{data}/prompt_log.parquet", name, template, "shorter")
        P.set_alias(tables.alias_log(spark, data), f"{data}/alias_log.parquet", name, "staging", version)
        ref = P.resolve_alias(tables.alias_log(spark, data), tables.prompt_log(spark, data), name, "staging")
        assert (ref.version, ref.template) == (version, template)
        verdicts = evaluation.evaluate_prompt_aliases(spark, data, output_dir=f"{data}/evaluation")
        assert verdicts.where(F.col("prompt_version") == version).count() > 0
        P.set_alias(tables.alias_log(spark, data), f"{data}/alias_log.parquet", name, "production", version)
        report = extraction.sql_insights_report(spark, data)
        assert report.where("metric = 'sentiment'").agg(F.sum("cnt")).first()[0] == 5
        answered = extraction.daily_incremental_insights(spark, data, log_dir=f"{data}/insight_log.parquet")
        assert answered.count() == 5  # a new version has answered nothing yet
        share = monitoring.sentiment_share(spark, data, version=version)
        assert share.agg(F.sum("cnt")).first()[0] == 5


def test_agreement_has_a_row_without_comparable_pairs(spark, shop, sf0001):
    verdicts = spark.read.parquet(os.path.join(sf0001, "judge_verdicts.parquet")).withColumn("verdict", F.lit(None).cast("string"))
    found = evaluation.judge_rule_agreement(spark, shop(["x"], judge_verdicts=verdicts)).collect()
    assert found and all(r.n_compared == 0 and r.agreement is None for r in found)


def test_distinct_texts_are_exact(spark, shop):
    data = shop([f"Text {i % 10}  a" for i in range(30)])
    assert [(r.n_reviews, r.distinct_texts) for r in reviews.approx_distinct_texts(spark, data).collect()] == [(30, 10)]


@pytest.mark.parametrize("ordered", [1 << 20, 3])
def test_percentiles_are_nearest_rank(spark, monkeypatch, ordered):
    monkeypatch.setattr(monitoring_operators, "ORDERED", ordered)
    rows = [(g, float(v)) for g, n in (("a", 60), (None, 7), ("one", 1)) for v in range(n)] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = with_percentiles(df.groupBy("g").agg(F.count("*").alias("n")), df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()
    assert {r.g: (r.p50, r.p95) for r in found} == {"a": (29.0, 56.0), None: (3.0, 6.0), "one": (0.0, 0.0), "none": (None, None)}


def test_percentiles_of_a_skewed_group_narrow_down(spark, monkeypatch):
    monkeypatch.setattr(monitoring_operators, "ORDERED", 50)
    monkeypatch.setattr(monitoring_operators, "RANGES", 4)
    df = spark.range(5_000).selectExpr("IF(id % 3 = 0, 'a', NULL) AS g", "IF(id % 2 = 0, 7.25, pow(1.003, id)) AS v")
    shares = {"low": 0.05, "p50": 0.5, "p95": 0.95, "top": 1.0}
    found = with_percentiles(df.groupBy("g").agg(F.count("*").alias("n")), df, ["g"], "v", shares).collect()
    for row in found:
        values = sorted(r.v for r in df.where(F.col("g").eqNullSafe(row.g)).collect())
        assert [row[name] for name in shares] == [values[math.ceil(len(values) * q) - 1] for q in shares.values()]


def test_sign_test(spark, shop):
    day = dt.datetime(2024, 1, 1)
    sides = [("pass", "fail")] * 3 + [("fail", "pass")] * 12 + [("pass", "pass"), (None, "pass")]
    rows = [(run, i, "j", v, "", "m", day) for i, pair in enumerate(sides) for run, v in zip(("eval_v1", "eval_v2"), pair, strict=True)]
    verdicts = spark.createDataFrame(rows + rows[:4], schemas.JUDGE_VERDICTS)
    row = evaluation.eval_run_significance(spark, shop(["x"], judge_verdicts=verdicts)).first()
    assert (row.n_pairs, row.improved, row.regressed) == (16, 12, 3)
    for p, least in ((row.p_improved, 12), (row.p_regressed, 3)):
        assert p == pytest.approx(float(Fraction(sum(math.comb(15, k) for k in range(least, 16)), 2**15)))


def test_scripts_ignore_shared_characters(spark, shop):
    data = shop(["Très bon 10/10 \U0001f35e", "パンが good", "очень good", "123 !", "Добрый bread bread"])
    found = {r.script: r.cnt for r in reviews.review_language_mix(spark, data).collect()}
    assert found == {"latin": 2, "japanese": 1, "other": 2}


def test_label_queue_leaves_out_known_texts(spark, shop, sf0001):
    day = dt.datetime(2024, 1, 1)

    def row(i, text, sentiment):
        return (i, 7, day, text, "p", 1, "m", 1, f'{{"sentiment":"{sentiment}"}}', None, 1, 1, 1.0, day)

    log = [row(1, "Odd  bread", "positive"), row(2, "odd bread ", "negative"), row(2, "odd bread ", "negative")]
    log += [row(3, "Known", "positive"), row(4, "known", "neutral"), row(5, "clear", "positive"), row(6, "clear", "mixed")]
    golden = spark.createDataFrame([(1, "KNOWN ", "positive", ["price"], "core", "l", day)], schemas.GOLDEN_SET)
    data = shop(["x"], insight_log=spark.createDataFrame(log, schemas.INSIGHT_LOG), golden_set=golden)
    assert [tuple(r) for r in monitoring.golden_label_queue(spark, data).collect()] == [("odd bread", 1, 1, 1, 0)]


def test_files_are_checked_once(spark, shop, monkeypatch):
    data = shop([f"review {i}" for i in range(40)])
    tables.reviews(spark, data).repartition(30).write.mode("append").parquet(f"{data}/reviews.parquet")
    assert tables.reviews(spark, data).count() == 80
    with monkeypatch.context() as patch:
        patch.setattr(columns, "_with_columns", lambda files: pytest.fail("opened files again"))
        assert tables.reviews(spark, data).count() == 80
    # Where tasks cannot open files, Spark reads their columns.
    tables.reviews(spark, data).limit(1).write.mode("append").parquet(f"{data}/reviews.parquet")
    monkeypatch.setattr(columns, "_stored_columns", lambda path: None)
    assert tables.reviews(spark, data).count() == 81
    tables.reviews(spark, data).limit(1).withColumn("review", F.lit(1)).write.mode("append").parquet(f"{data}/reviews.parquet")
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="review"):
            tables.reviews(spark, data)

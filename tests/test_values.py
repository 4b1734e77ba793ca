"""Jobs return what a plain reading of the tables gives, row by row in Python."""

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from reviewlens.plans import evaluation, extraction, monitoring, prompting, reviews, traces
from reviewlens.sources import tables

NAME = "bakery.review_insights"
SENTIMENTS = ("positive", "negative", "neutral")
TOPICS = ("product_quality", "service", "price", "atmosphere")
UTC = dt.timezone.utc


def _low(*values):
    """Sorts NULL before everything else."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def _strict(text):
    """(whether the text is one JSON value without repeated keys, the value)."""

    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    def refuse(_):
        raise ValueError

    try:
        return True, json.loads(text, object_pairs_hook=unique, parse_constant=refuse)
    except (ValueError, TypeError):
        return False, None


def _fields(text):
    valid, value = _strict(text)
    value = value if valid and isinstance(value, dict) else {}
    feedback = value.get("actionable_feedback") if isinstance(value.get("actionable_feedback"), dict) else {}
    sentiment, topics = value.get("sentiment"), value.get("topics")
    has, summary = feedback.get("has_feedback"), feedback.get("summary")
    return (
        sentiment if isinstance(sentiment, str) else None,
        topics if isinstance(topics, list) and all(isinstance(t, str) for t in topics) else None,
        has if isinstance(has, bool) else None,
        summary if isinstance(summary, str) else None,
    )


def _reason(text):
    if text is None:
        return "call_failed"
    valid, value = _strict(text)
    sentiment, topics, has, summary = _fields(text)
    checks = (
        ("invalid_json", valid),
        ("not_object", isinstance(value, dict)),
        ("bad_sentiment", sentiment in SENTIMENTS),
        ("bad_topics", topics is not None),
        ("bad_feedback", has is not None and summary is not None),
    )
    return next((reason for reason, good in checks if not good), None)


class World:
    def __init__(self, folder):
        names = ("reviews", "insight_log", "golden_set", "eval_outputs", "judge_verdicts", "trace_spans", "prompt_log", "alias_log")
        for name in names:
            setattr(self, name, pq.read_table(f"{folder}/{name}.parquet").to_pylist())
        self.latest = {}
        for r in self.reviews:
            order = _low(r["ingested_at"], r["review"], r["franchiseID"], r["review_date"])
            if r["new_id"] not in self.latest or order > self.latest[r["new_id"]][0]:
                self.latest[r["new_id"]] = order, r
        self.latest = {k: r for k, (_, r) in self.latest.items()}
        self.current = {}
        for r in self.insight_log:
            key = r["review_id"], r["prompt_version"]
            order = r["processed_at"], r["attempt"]
            if key not in self.current or order > self.current[key][0]:
                self.current[key] = order, r
        self.current = {k: r for k, (_, r) in self.current.items()}
        self.golden = {r["record_id"]: r for r in self.golden_set}
        self.predictions = {}
        for r in sorted(self.eval_outputs, key=lambda r: r["evaluated_at"]):
            self.predictions[r["run_name"], r["record_id"]] = r["output"]
        self.log = list({json.dumps(r, default=str, sort_keys=True): r for r in self.insight_log}.values())
        self.templates = [r["template"] for r in sorted(self.prompt_log, key=lambda r: r["seq"]) if r["name"] == NAME]

    def production(self, at=None):
        rows = [r for r in self.alias_log if (r["name"], r["alias"]) == (NAME, "production") and (at is None or r["set_at"] <= at)]
        return max(rows, key=lambda r: r["seq"])["version"] if rows else None

    def prompt(self, version, review):
        return None if review is None else re.sub(r"\{\{ ?review ?\}\}", lambda _: review, self.templates[version - 1])


@pytest.fixture(scope="module")
def world(sf001):
    return World(sf001)


def _label(value):
    cleaned = None if value is None else value.strip().lower()
    return cleaned


def _topics(values):
    return None if values is None else {_label(v) for v in values} & set(TOPICS)


def test_evaluation_records(spark, sf001, world):
    found = {r.record_id: r for r in evaluation.eval_records(spark, sf001).collect()}
    assert found.keys() == world.golden.keys()
    for key, r in found.items():
        g = world.golden[key]
        assert (r.inputs.review, r.expectations.sentiment, r.expectations.topics, r.n_records) == (
            g["review"], g["expected_sentiment"], g["expected_topics"], len(world.golden)
        )


def test_chat_requests_hold_the_prompt(spark, sf001, world):
    found = {r.review_id: r.request for r in prompting.chat_requests(spark, sf001).collect()}
    assert found.keys() == world.latest.keys()
    for key, request in found.items():
        prompt = world.prompt(1, world.latest[key]["review"])
        if prompt is None:
            assert request is None
            continue
        message = {"role": "user", "content": prompt}
        want = {"model": "llm-large-instruct", "messages": [message], "temperature": 0.0, "response_format": {"type": "json_object"}}
        assert json.loads(request) == want
        assert list(json.loads(request)) == list(want)


def test_trace_integrity(spark, sf001, world):
    by_trace = defaultdict(list)
    for span in world.trace_spans:
        by_trace[span["trace_id"]].append(span)
    found = {r.trace_id: tuple(r)[1:] for r in traces.trace_integrity(spark, sf001).collect()}
    want = {}
    for trace, rows in by_trace.items():
        spans = {s["span_id"]: s for s in rows}
        roots = [s for s in spans.values() if s["parent_id"] is None]
        orphans = sum(s["parent_id"] is not None and s["parent_id"] not in spans for s in spans.values())
        inputs = _strict(roots[0]["inputs"])[1] if len(roots) == 1 else None
        pairable = isinstance(inputs, dict) and "review" in inputs and roots[0]["span_type"] == "CHAIN"
        want[trace] = len(spans), len(rows) - len(spans), len(roots), orphans, sum(s["end_time"] is None for s in spans.values()), pairable
    assert found == want


def test_failures_by_day(spark, sf001, world):
    counts = Counter((r["processed_at"].date(), r["model"], r["prompt_version"], _reason(r["insight"]) or "ok") for r in world.log)
    groups = Counter()
    for key, n in counts.items():
        groups[key[:3]] += n
    found = {tuple(r)[:4]: (r.cnt, r.share) for r in monitoring.parse_failure_report(spark, sf001).collect()}
    assert found == {k: (n, pytest.approx(n / groups[k[:3]])) for k, n in counts.items()}


def test_versions_compared(spark, sf001, world):
    want = {}
    for (key, version), row in world.current.items():
        if version == 1 and (key, 2) in world.current:
            a, b = (_fields(r["insight"]) for r in (row, world.current[key, 2]))
            same = None if None in (a[0], b[0]) else a[0] == b[0]
            union = None if None in (a[1], b[1]) else set(a[1]) | set(b[1])
            want[key] = a[0], b[0], same, len(set(a[1]) & set(b[1])) / len(union) if union else None
    assert {r.review_id: tuple(r)[1:] for r in monitoring.version_agreement(spark, sf001).collect()} == want


def test_versions_in_production_when_answers_were_given(spark, sf001, world):
    found = {(r.review_id, r.prompt_version): (r.production_version, r.served) for r in monitoring.insights_as_served(spark, sf001).collect()}
    want = {}
    for key, r in world.current.items():
        live = world.production(r["processed_at"])
        want[key] = live, None if live is None else live == key[1]
    assert found == want


def test_predictions_against_labels(spark, sf001, world):
    confusion, topics = Counter(), Counter()
    for (run, key), output in world.predictions.items():
        if key not in world.golden:
            continue
        sentiment, predicted, _, _ = _fields(output)
        expected = _label(world.golden[key]["expected_sentiment"])
        confusion[run, expected if expected in SENTIMENTS else None, sentiment] += 1
        wanted = _topics(world.golden[key]["expected_topics"])
        if predicted is not None and wanted:
            topics.update((run, t, (t in predicted, t in wanted)) for t in TOPICS)
    assert {tuple(r)[:3]: r.cnt for r in evaluation.sentiment_confusion(spark, sf001).collect()} == confusion
    for r in evaluation.topic_precision_recall(spark, sf001).collect():
        tp, fp, fn = (topics[r.run_name, r.topic, k] for k in ((True, True), (True, False), (False, True)))
        assert (r.tp, r.fp, r.fn) == (tp, fp, fn)
        assert (r.precision, r.recall) == (pytest.approx(tp / (tp + fp)), pytest.approx(tp / (tp + fn)))


def test_texts_labelled_twice(spark, sf001, world):
    groups = defaultdict(list)
    for g in world.golden.values():
        text = unicodedata.normalize("NFC", g["review"]).replace("​", "")
        groups[" ".join(text.split()).lower()].append(g)
    want = {}
    for key, rows in groups.items():
        if len(rows) > 1:
            sentiments = {_label(r["expected_sentiment"]) for r in rows} - {None}
            sets = {frozenset(map(_label, r["expected_topics"])) for r in rows if r["expected_topics"] is not None}
            want[key] = len(rows), len(sentiments), len(sets), len(sentiments) > 1 or len(sets) > 1
    assert {r.text_key: tuple(r)[1:] for r in evaluation.golden_label_conflicts(spark, sf001).collect()} == want
    assert any(w[-1] for w in want.values())


def test_reports_by_franchise(spark, sf001, world):
    read = {r.review_id: r for r in monitoring.insight_parse(spark, sf001).where("prompt_version = 1").collect()}
    by_shop, months, topics, mentioned, days, feedback = (defaultdict(Counter) for _ in range(6))
    for (key, version), row in world.current.items():
        if version != 1:
            continue
        r, shop, date = read[key], row["franchiseID"], row["review_date"]
        by_shop[shop][r.sentiment] += 1
        months[shop, None if date is None else date.date().replace(day=1)][r.sentiment] += 1
        topics[shop].update(r.topics or ())
        mentioned[shop].update(set(r.topics or ()))
        if date is not None and shop is not None:
            days[shop, date.date()].update(n=1, neg=r.sentiment == "negative")
        if r.has_feedback and (r.summary or "").split():
            feedback[shop][" ".join(r.summary.split())] += 1
    for r in monitoring.franchise_sentiment_scorecard(spark, sf001).collect():
        c = by_shop.pop(r.franchiseID)
        known = tuple(c[s] for s in SENTIMENTS)
        assert (r.n, r.positive, r.negative, r.neutral, r.other) == (c.total(), *known, c.total() - sum(known))
        assert r.negative_pct == pytest.approx(100 * c["negative"] / c.total())
    assert not by_shop
    found = {(r.franchiseID, r.month, r.sentiment): (r.cnt, r.pct) for r in monitoring.sentiment_trend_monthly(spark, sf001).collect()}
    assert found == {(*k, s): (n, pytest.approx(100 * n / c.total())) for k, c in months.items() for s, n in c.items()}
    found = {(r.franchiseID, r.topic): (r.cnt, r.reviews) for r in monitoring.franchise_topic_counts(spark, sf001).collect()}
    assert found == {(shop, t): (n, mentioned[shop][t]) for shop, c in topics.items() for t, n in c.items()}
    found = {(r.franchiseID, r.summary): r.cnt for r in monitoring.feedback_digest(spark, sf001).collect()}
    assert found == {(shop, s): n for shop, c in feedback.items() for s, n in c.items()}
    want = {}
    for (shop, day), c in days.items():
        week = sum((days.get((shop, day - dt.timedelta(days=k)), Counter()) for k in range(1, 8)), Counter())
        share = 100 * c["neg"] / c["n"]
        if c["n"] >= 20 and week["n"] and share - 100 * week["neg"] / week["n"] > 10:
            want[shop, day] = c["n"], pytest.approx(share), pytest.approx(100 * week["neg"] / week["n"])
    assert {(r.franchiseID, r.day): (r.n, r.share, r.baseline) for r in monitoring.franchise_negative_alerts(spark, sf001).collect()} == want


def test_promotion_is_decided_by_rates_and_read_on(spark, sf001, world, tmp_path):
    scored, passed = Counter(), Counter()
    for v in world.judge_verdicts:
        scored[v["run_name"], v["judge"]] += v["verdict"] is not None
        passed[v["run_name"], v["judge"]] += v["verdict"] == "pass"
    logs, version = str(tmp_path / "logs"), world.production()
    for base, candidate in (("eval_v1", "eval_v2"), ("eval_v2", "eval_v1"), ("eval_v3", "eval_v2"), ("eval_v3", "eval_v1")):
        judges = {j for run, j in scored if run in (base, candidate)}
        rates = [tuple(passed[run, j] / scored[run, j] if scored[run, j] else 0.0 for run in (base, candidate)) for j in judges]
        better, worse = sum(c > b for b, c in rates), sum(c < b for b, c in rates)
        least = min(scored[candidate, j] for j in judges)
        promote = not worse and better > 0 and least >= 30 and all(scored[candidate, j] >= scored[base, j] for j in judges)
        r = evaluation.promote_prompt_version(spark, sf001, base, candidate, logs_dir=logs).first()
        assert (r.n_better, r.n_worse, r.min_scored, r.promote) == (better, worse, least, promote)
        version = int(candidate[-1]) if promote else version
        current = {(a.name, a.alias): a.version for a in tables.alias_log(spark, sf001, logs).orderBy("seq").collect()}
        assert current[NAME, "production"] == version


def test_cost_of_pending_reviews(spark, sf001, world):
    done = {(r["review_id"], r["prompt_version"]) for r in world.insight_log if r["error"] is None}
    want = {}
    for version, template in enumerate(world.templates, 1):
        names = re.findall(r"\{\{ *(\w+) *\}\}", template)
        if names != ["review"]:
            continue
        sizes = [math.ceil(len(world.prompt(version, r["review"])) / 4) for k, r in world.latest.items() if r["review"] is not None and (k, version) not in done]
        want[version] = len(sizes), sum(sizes), sum(s > 4096 for s in sizes)
    assert {r.prompt_version: tuple(r)[1:] for r in extraction.pending_cost_estimate(spark, sf001).collect()} == want


def test_approximate_quantiles_are_near_the_exact_ones(spark, sf001, world):
    groups = defaultdict(list)
    for r in world.insight_log:
        groups[r["processed_at"].date(), r["model"]].append(r["latency_ms"])
    rows = monitoring.latency_quantiles_approx(spark, sf001).collect()
    assert {(r.day, r.model): r.n for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        values = sorted(groups[r.day, r.model])
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert min(abs(i - math.ceil(q * r.n)) for i in ranks) <= 0.01 * r.n


def test_templates_linted(spark, sf001, world):
    want, seen = {}, defaultdict(list)
    for r in sorted(world.prompt_log, key=lambda r: r["seq"]):
        names = re.findall(r"\{\{ *([A-Za-z0-9_]+) *\}\}", r["template"])
        others = sorted(set(names) - {"review"})
        earlier = seen[r["name"]]
        same = earlier.index(r["template"]) + 1 if r["template"] in earlier else None
        earlier.append(r["template"])
        want[r["name"], len(earlier)] = names.count("review"), others, same, "review" in names and not others
    assert {(r.name, r.version): tuple(r)[2:] for r in prompting.prompt_template_lint(spark, sf001).collect()} == want


def test_deliveries_validated(spark, sf001, world):
    def status(r):
        if r["review"] is None:
            return "null_review"
        if not r["review"].replace("​", "").strip():
            return "blank_review"
        return "missing_franchise" if r["franchiseID"] is None else "missing_date" if r["review_date"] is None else "ok"

    def key(r):
        return r["new_id"], r["franchiseID"], r["review"], str(r["review_date"])[:19], str(r["ingested_at"])[:19]

    copies = Counter(map(key, world.reviews))
    want = {
        key(r): (copies[key(r)], status(r), r["review_date"] is not None and r["ingested_at"] - r["review_date"] > dt.timedelta(days=7))
        for r in world.reviews
    }
    checked = reviews.review_ingest_validate(spark, sf001).selectExpr("* EXCEPT (review_date, ingested_at)", "CAST(review_date AS STRING)", "CAST(ingested_at AS STRING)")
    found = {key(r.asDict() | {"review_date": r.review_date}): (r.copies, r.status, r.late) for r in checked.collect()}
    assert found == want

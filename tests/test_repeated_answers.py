"""Second answers, answers saved from what surrounds them, and replayed traces. All answers are made up for the tests."""

import datetime as dt
from reviewlens.plans import repeated_answers as jobs
from reviewlens.plans.traces import trace_usage
from reviewlens.sources import schemas

DAY = dt.datetime(2024, 5, 1)


def _insight(sentiment="positive", topics='"price"'):
    return f'{{"sentiment":"{sentiment}","topics":[{topics}],"actionable_feedback":{{"has_feedback":false,"summary":""}}}}'


def _save(spark, folder, rows):
    log = [(i, 7, DAY, text, "p", 1, model, attempt, answer, None, 1, 1, 1.0, DAY + dt.timedelta(hours=hour)) for i, text, model, attempt, answer, hour in rows]
    spark.createDataFrame(log, schemas.INSIGHT_LOG).write.parquet(f"{folder}/insight_log.parquet")
    return str(folder)


def test_second_answers(spark, tmp_path):
    good, broken = _insight(), "{"
    data = _save(spark, tmp_path, [
        (1, "same", "m", 1, good, 1), (1, "same", "m", 1, good, 1), (2, "same", "m", 1, good, 2), (2, "same", "m", 1, broken, 3),
        (3, "order", "m", 1, _insight(topics='"price","service"'), 1), (3, "order", "m", 2, _insight(topics='"service","price"'), 1),
        (4, "other", "m", 1, good, 1), (4, "other", "m", 1, _insight("negative"), 2),
        (5, "rescued", "m", 1, broken, 1), (5, "rescued", "m", 1, good, 2), (6, "spoiled", "m", 1, good, 1), (6, "spoiled", "m", 1, broken, 2),
        (7, "once", "m", 1, good, 1), (8, "once", "n", 1, good, 1), (9, None, "n", 1, good, 1),
    ])
    found = {r.model: tuple(r)[1:] for r in jobs.insight_stability_by_attempt(spark, data).collect()}
    assert found == {"m": (6, 5, 4, 1, 1, 1, 60.0), "n": (1, 0, 0, 0, 0, 0, None)}


def test_insights_saved_from_what_surrounds_them(spark, tmp_path):
    good = _insight("neutral", '"é {x}"')
    answers = {
        f"```json\n{good}\n```": good,
        f"Sure! {{here}} it is: [{good}] {good}": good,
        f'{{"answer": {good}}}': None,  # one object, of another shape
        f"{good} {_insight()}": None,
        good.replace('"', "'"): None,
        good[:-1]: None,
        _insight("mixed"): None,
        "x {" + good: good,
        "{" * 5_000: None,
        "": None,
    }
    data = _save(spark, tmp_path, [(i, "t", "m", 1, a, 1) for i, a in enumerate(answers)] + [(99, "t", "m", 1, good, 1), (98, "t", "m", 1, None, 1)])
    rows = {r.review_id: r for r in jobs.insight_salvage(spark, data, output_dir=f"{tmp_path}/out").collect()}
    assert {k: r.salvaged for k, r in rows.items()} == dict(enumerate(answers.values()))
    assert (rows[0].reason, rows[0].sentiment, rows[0].topics, rows[0].has_feedback, rows[0].summary) == ("invalid_json", "neutral", ["é {x}"], False, "")
    assert spark.read.parquet(f"{tmp_path}/out/*/clean").count() == 3

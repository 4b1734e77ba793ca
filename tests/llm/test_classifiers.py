import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import toxicity
from reviewlens.llm.compression import document_quality, fit_quality, quality_score
from reviewlens.llm.toxicity import document_toxicity, fit_toxicity, toxicity_score, toxicity_threshold

# Invented words; "vexl" stands for an insult, whose forms share their beginning.
SYLLABLES = "ka lo mi ren tu sa bel dor".split()


def _prose(draw, n):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(900):
        quality, toxic = int(i % 3 > 0), int(i % 5 == 0)
        words = _prose(draw, draw.randint(30, 120)).split()
        if toxic:
            words[draw.randrange(len(words))] = "vexl" + draw.choice(SYLLABLES)
        if not quality:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words), "xx"))
        labels.append((i, quality, toxic))
    return spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("job", "label"), [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_unseen_texts_are_classified(spark, save_tables, corpus, job, label):
    docs, labels = corpus
    found = job(spark, save_tables(documents=docs, labels=labels)).join(labels.select("doc_id", F.col(label).alias("truth")), "doc_id")
    unseen = found.where("held_out").select(F.avg((F.col("predicted") == F.col("truth")).cast("int")), F.count("*")).first()
    assert unseen[1] > 100 and unseen[0] > 0.95
    assert found.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_odd_texts_have_scores(corpus, odd_docs, no_docs):
    quality, toxicity = fit_quality(*corpus), fit_toxicity(*corpus)
    scores = odd_docs.select(
        "doc_id",
        quality_score(F.col("text"), quality).alias("q"),
        toxicity_score(F.col("text"), toxicity).alias("t"),
        toxicity_threshold(F.col("lang"), toxicity).alias("limit"),
    ).collect()
    assert len(scores) == odd_docs.count()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 and 0.5 <= r.limit < 1 for r in scores)
    by_id = {r.doc_id: r for r in scores}
    assert by_id[3].q == by_id[4].q and by_id[3].t == by_id[4].t  # NULL is empty text
    assert no_docs.select(quality_score(F.col("text"), quality), toxicity_score(F.col("text"), toxicity)).count() == 0


def test_without_labels_every_text_scores_alike(corpus, odd_docs):
    nothing = corpus[1].where("false")
    assert odd_docs.select(quality_score(F.col("text"), fit_quality(odd_docs, nothing)).alias("s")).distinct().count() == 1
    assert odd_docs.select(toxicity_score(F.col("text"), fit_toxicity(odd_docs, nothing)).alias("s")).distinct().count() == 1


def test_quality_scores_do_not_depend_on_the_sample(spark):
    # Made-up texts that say nothing about their label: six of seven are good, so that is the score.
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["red", "green", "blue", "grey", "pink", "black"], k=60)) for _ in range(2100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 > 0)) for i in range(len(texts))], "doc_id long, quality int")
    for per_class in (200, 4500):
        assert abs(fit_quality(docs, labels, per_class=per_class).score(texts).mean() - 6 / 7) < 0.08


def test_every_labelled_text_trains_the_toxicity_network(corpus, monkeypatch):
    docs, labels = corpus
    seen = {}

    def start(counts, sizes):
        seen["sizes"] = sizes
        return untrained(counts, sizes)

    untrained = toxicity.ToxicityNetwork.untrained
    monkeypatch.setattr(toxicity.ToxicityNetwork, "untrained", start)
    monkeypatch.setattr(toxicity, "SHARE", 2500)  # several copies are trained and averaged
    # Made up: each text of the corpus occurs 8 times under different ids.
    often = [df.crossJoin(df.sparkSession.range(8)).withColumn("doc_id", F.col("doc_id") * 8 + F.col("id")).drop("id") for df in (docs, labels)]
    net = fit_toxicity(*often)
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    left = {r.toxic: r["count"] for r in often[1].where(~calibrating).groupBy("toxic").count().collect()}
    assert seen["sizes"] == (left[0], left[1]) and left[0] > 4500
    right = docs.join(labels, "doc_id").select((toxicity_score(F.col("text"), net) >= 0.7).cast("int").eqNullSafe(F.col("toxic")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.95


def test_partitions_add_up_to_one_array(spark):
    texts = spark.createDataFrame([(f"word {i}", i % 2) for i in range(40)], "text string, y int").repartition(7)

    def count(examples):
        return np.arange(100, dtype=np.float32) * sum(len(labels) for _, labels in examples)

    pieces = toxicity.sums_by_piece(texts, count).collect()
    assert sum(piece.size for _, piece in pieces) == 100  # all that the driver gets, however many partitions
    assert np.concatenate([piece for _, piece in sorted(pieces, key=lambda p: p[0])]).tolist() == [40.0 * i for i in range(100)]

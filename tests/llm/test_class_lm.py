import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import class_lm


def test_exchange_finds_words_that_stand_in_the_same_places():
    draw = np.random.default_rng(1)
    kind = np.concatenate([[0], 1 + np.arange(30) % 3])
    pairs = np.zeros((31, 31), np.float32)
    last = 0
    for _ in range(20_000):  # kinds follow each other in a circle
        now = int(draw.choice(np.flatnonzero(kind == kind[last] % 3 + 1)))
        pairs[last, now] += 1
        last = now
    found = class_lm.exchange(pairs, classes=3)
    assert len({(a, b) for a, b in zip(kind, found, strict=True)}) == 4


@pytest.mark.parametrize("common", [1 << 18, 5])
def test_base_score_and_gain(spark, odd_docs, monkeypatch, common):
    monkeypatch.setattr(class_lm, "COMMON", common)
    draw = random.Random(2)
    languages = [[f"{a}{i}" for i in range(40)] for a in ("ab", "zu")]
    texts = [" ".join(draw.choices(draw.choice(languages), k=50)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    learned = docs.where("doc_id % 2 = 0").select(F.coalesce("text", F.lit("")).alias("text"))
    model, counts = class_lm.fit(learned)
    rows = class_lm.score(docs, F.col("text"), model, counts).collect()

    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    seen = Counter(t for r in learned.collect() for t in tokens(r.text))
    size = math.log10(sum(seen.values()) + 0.1 * (len(seen) + 1))
    assert len(rows) == docs.count()
    for r in rows:
        words = tokens(r.doc.text)
        assert r.n_tokens == len(words) and r.n_known == sum(w in seen for w in words)
        assert r.base_score == pytest.approx(sum(math.log10(seen[w] + 0.1) - size for w in words), abs=1e-6 * len(words))
    unseen = [r for r in rows if r.doc.doc_id and r.doc.doc_id % 2 and r.n_tokens == 51]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)  # classes tell the languages apart


def test_nothing_to_learn_from_or_to_score(odd_docs, no_docs):
    model, counts = class_lm.fit(no_docs.select("text"))
    assert class_lm.score(odd_docs, F.col("text"), model, counts).where("n_known = 0").count() == odd_docs.count()
    assert class_lm.score(no_docs, F.col("text"), model, counts).count() == 0

import random
from collections import Counter

import corpus_pipeline
import pytest

from reviewlens.llm.repeats import remove_repeats, shortened


def _plain(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = {i + k for i in range(len(t) - length + 1) if starts[t[i : i + length]] > 1 for k in range(length)}
        kept.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return kept


@pytest.fixture(scope="module")
def shared(spark):
    """Made-up texts that share passages of various lengths, also with themselves."""
    draw = random.Random(8)

    def letters(n):
        return "".join(draw.choices("abcdefgh é", k=n))

    passages = [letters(n) for n in (399, 400, 401, 650, 1500)]
    texts = []
    for _ in range(60):
        p = draw.choice(passages)
        a, b = sorted(draw.choices(range(len(p)), k=2))
        texts.append(letters(draw.randint(0, 300)) + draw.choice([p, p[a:b], p[:b], p[a:]]) + letters(draw.randint(0, 300)))
    texts += ["abc" * 300, "x" * 401, "x" * 400, texts[0], texts[0], letters(900), "", None]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_removed_bytes_equal_brute_force(shared):
    rows = sorted(shared.collect())
    expected = _plain([(r.text or "").encode() for r in rows], 400)
    found = {r.doc.doc_id: r for r in remove_repeats(shared).collect()}
    assert len(found) == len(rows)
    for row, kept in zip(rows, expected, strict=True):
        assert bytes(found[row.doc_id].cut.kept) == kept
        assert found[row.doc_id].cut.n_removed == len((row.text or "").encode()) - len(kept)


def test_shortened_documents_keep_their_columns(shared, odd_docs, no_docs):
    short = shortened(shared)
    assert short.dtypes == shared.dtypes
    assert short.where("text IS NULL OR text = ''").count() == 2  # as they came; emptied ones are gone
    whole = shortened(odd_docs)
    assert whole.dtypes == odd_docs.dtypes
    assert sorted(map(str, whole.collect())) == sorted(map(str, odd_docs.collect()))
    assert shortened(no_docs).count() == 0


def test_pipeline_cuts_passages_of_over_50_words(spark):
    # Made-up texts: each passage stands in two documents that share nothing else.
    draw = random.Random(4)

    def words(n, size):
        return ["".join(draw.choices("abcdefghijklmnop", k=size)) for _ in range(n)]

    passages = {"51 short": words(51, 3), "50 long": words(50, 12), "51 long": words(51, 12)}
    for name, first, n in (("51 Chinese signs", 0x4E00, 9000), ("51 Thai signs", 0x0E01, 46), ("51 Khmer signs", 0x1780, 35)):
        passages[name] = [chr(first + draw.randrange(n)) for _ in range(51)]
    rows, expected = [], []
    for name, passage in passages.items():
        for n in (3, 70):
            before, after = words(n, 6), words(40, 5)
            rows.append((len(rows), " ".join(before + ["".join(passage) if "signs" in name else " ".join(passage)] + after)))
            expected.append(before + ([] if name.startswith("51") else passage) + after)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert found == dict(enumerate(expected))

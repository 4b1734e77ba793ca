import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from reviewlens.llm.pieces import PieceEncoder, PieceModel, piece_ids, text_of_pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path, model):
    """The library's own unigram encoder with the same pieces and scores."""
    file = proto.ModelProto()
    with open(path, "rb") as f:
        file.ParseFromString(f.read())
    file.trainer_spec.model_type = 1
    for i, score in zip(model.ids.tolist(), model.scores.tolist(), strict=True):
        file.pieces[i].score = score
    return SentencePieceProcessor(model_proto=file.SerializeToString())


def test_paths_are_as_good_as_the_librarys(model, library):
    draw = random.Random(2)
    parts = [*"abcdetionsh .,é漢字ß\n\t\0😀", "the ", "ing", "   "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)] + [""]
    score = dict(zip(model.ids.tolist(), model.scores.tolist(), strict=True))
    different = 0
    for text, packed in zip(texts, PieceEncoder(model).encode(texts), strict=True):
        ours, theirs = np.frombuffer(packed, np.int32).tolist(), library.encode(text)
        assert model.decode(ours) == text
        if ours != theirs:  # pieces with equal sums may differ by rounding
            different += 1
            assert sum(score.get(i, 0) for i in ours) == pytest.approx(sum(score.get(i, 0) for i in theirs), abs=1e-3)
    assert different < 10


def test_columns_restore_whole_texts(odd_docs, no_docs, model):
    coded = odd_docs.select("text", piece_ids(F.col("text"), model).alias("ids"))
    for row in coded.select("text", "ids", text_of_pieces(F.col("ids"), model).alias("back")).collect():
        assert row.back == (row.text or "")
        assert bool(row.ids) == bool(row.text)
    assert no_docs.select(piece_ids(F.col("text"), model)).count() == 0

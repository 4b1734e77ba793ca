import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.packing import Limits, pack, pack_texts
from reviewlens.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    draw = random.Random(1)
    parts = [*"ab1!' \t\n\r\x1c\x85 é漢", "'ll", "  ", "<|endoftext|>"]
    assert np.frombuffer(encoder.encode("a<|endoftext|> b"), np.uint32).tolist().count(50256) == 1
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "\t" * 1_000_000, "a \n" * 300_000, "é" * 1_000_000], ids=["spaces", "tabs", "lines", "letters"])
def test_very_long_runs_are_encoded_alike(tokenizer, text):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_very_short_texts_fill_sequences_too(spark):
    texts = spark.range(0, 6_000, 1, 1).selectExpr("id AS doc_id", "'a' AS text")
    sizes = {r.sequence_id: r.n for r in pack_texts(texts, F.col("text")).groupBy("sequence_id").agg(F.sum(F.expr("octet_length(input_ids) div 4")).alias("n")).collect()}
    assert sum(sizes.values()) == 12_000
    assert all(n == 2048 or n & (n - 1) == 0 for n in sizes.values())


def test_packed_texts_come_back_whole(odd_docs, tokenizer):
    rows = pack_texts(odd_docs, F.col("text")).collect()
    sequences, examples = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.input_ids) // 4))
        examples.setdefault((r.example, r.example_tokens), []).append((r.start, bytes(r.input_ids)))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048 and (at == 2048 or at & (at - 1) == 0)  # no padding
    for row in odd_docs.select("doc_id", "text").distinct().collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        found = b"".join(x for _, x in sorted(set(examples[row.doc_id, len(ids)])))
        assert np.frombuffer(found, np.uint32).tolist() == ids


def test_every_limit_holds_for_instruction_examples(spark):
    draw = random.Random(3)
    rows = []
    for k in range(700):
        n = draw.choice([3, 40, 90, 250])
        mask = bytes(int(i >= n // 3) for i in range(n))
        rows.append((k, np.full(n, k, np.uint32).tobytes(), mask))
    examples = spark.createDataFrame(rows, "conv string, ids binary, mask binary")
    packed = pack(examples, "conv", "ids", "mask", Limits(tokens=200, segments=4, loss_tokens=100)).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for parts in by_sequence.values():
        assert sum(len(r.input_ids) // 4 for r in parts) <= 200
        assert len(parts) <= 4
        assert sum(sum(r.loss_mask) for r in parts) <= 100
    assert sum(len(r.input_ids) for r in packed) == sum(len(ids) for _, ids, _ in rows)
    assert all(r.start == 0 for r in packed if r.example_tokens < 100)  # only examples over a limit are cut


def test_no_rows(no_docs):
    assert pack_texts(no_docs, F.col("text")).count() == 0

"""Text probability under a class-based bigram model.

Exchange clustering moves words between classes as long as that makes the corpus likelier. The probability of a
word is that of its class after the class before, times that of the word within its class. Clustering works on a
bounded number of units: the most frequent words by themselves, all others together with those that begin alike.
The counts of all words stay distributed; only scoring rarer words needs a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.labelled import in_fold
from reviewlens.llm.slices import slices
from reviewlens.llm.wordhash import WordHasher
from reviewlens.sources.sinks import fresh_dir, write_parquet
from reviewlens.sources.tables import table_path

#: Units of clustering: words on their own, and groups of words with the same first bytes.
FREQUENT, GROUPS = 1023, 1024
BEGINNING_BYTES = 3
CLASSES = 64
SWEEPS = 6
#: Words whose counts every task knows; the others' counts are joined.
COMMON = 1 << 18
#: Added to the counts of words and of class pairs.
SMOOTHING = 0.1
#: Stands for the end of a text, before the first word too.
END = 0


def _tokens(hasher: WordHasher, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (hashes) and groups of all texts, each closed by END, and the position of every END."""
    hashes, counts = hasher(texts)
    ends = np.cumsum(counts + 1) - 1
    inside = np.ones(len(hashes) + len(texts), bool)
    inside[ends] = False
    words, groups = np.full(len(inside), END, np.int64), np.zeros(len(inside), np.int64)
    words[inside] = hashes[:, 0].view(np.int64)
    groups[inside] = (hashes[:, 1] % np.uint64(GROUPS)).astype(np.int64)
    return words, groups, ends


@dataclass
class _Units:
    """The unit of a word: 0 for END, then the frequent words, then the groups."""

    frequent: np.ndarray  # sorted hashes

    def __call__(self, words: np.ndarray, groups: np.ndarray) -> np.ndarray:
        unit = 1 + FREQUENT + groups
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            unit = np.where(self.frequent[at] == words, 1 + at, unit)
        return np.where(words == END, 0, unit)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``unit_group`` and ``n`` over the column ``text``; END counts once a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BEGINNING_BYTES, between_spaces=True)
        for part in slices(batches):
            words, groups, _ = _tokens(hasher, part.column(0).to_pylist())
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(groups[first]), pa.array(n)], ["word", "unit_group", "n"])

    counted = texts.select("text").mapInArrow(run, "word bigint, unit_group bigint, n bigint")
    return counted.groupBy("word", "unit_group").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, units: _Units) -> np.ndarray:
    """How often each unit follows each other one: a matrix of fixed size."""
    size = 1 + FREQUENT + GROUPS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(BEGINNING_BYTES, between_spaces=True)
        counts = np.zeros(size * size, np.int32)
        for part in slices(batches):
            words, groups, _ = _tokens(hasher, part.column(0).to_pylist())
            unit = units(words, groups)
            pairs, n = np.unique(np.concatenate([[0], unit[:-1]]) * size + unit, return_counts=True)
            counts[pairs] += n.astype(np.int32)
        pairs = np.flatnonzero(counts)
        for at in range(0, len(pairs), 100_000):
            some = pairs[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some].astype(np.int64))], ["pair", "n"])

    found = texts.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size, np.float32)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size, size)


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit. Unit 0 keeps class 0 for itself; the others move to the class that fits best."""

    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-9))

    n = len(pairs)
    member = np.concatenate([[0], 1 + np.arange(n - 1) % classes])
    one_hot = np.eye(classes + 1)[member]
    table = one_hot.T @ pairs @ one_hot
    used = pairs.sum(axis=0) + pairs.sum(axis=1)
    busiest = [int(u) for u in np.argsort(-used, kind="stable") if u and used[u]]
    for _ in range(sweeps):
        moved = 0
        for u in busiest:
            old, self_pairs = member[u], float(pairs[u, u])
            after = np.bincount(member, pairs[u], classes + 1)
            before = np.bincount(member, pairs[:, u], classes + 1)
            after[old] -= self_pairs
            before[old] -= self_pairs
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_pairs
            diagonal = np.diagonal(table)
            rows, columns = h(table + after) - h(table), h(table + before[:, None]) - h(table)
            gain = rows.sum(axis=1) + columns.sum(axis=0) - np.diagonal(rows) - np.diagonal(columns)
            gain += h(diagonal + after + before + self_pairs) - h(diagonal)
            for total, more in ((table.sum(axis=1), after.sum()), (table.sum(axis=0), before.sum())):
                gain -= h(total + more + self_pairs) - h(total)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += self_pairs
            member[u] = new
            moved += new != old
        if not moved:
            break
    return member


@dataclass
class ClassModel:
    """What fits into every task: classes, their transitions and sizes, and the counts of common words."""

    units: _Units
    member: np.ndarray
    transitions: np.ndarray  # log10 of a class after another
    sizes: np.ndarray  # log10 of what a count in a class is divided by
    common: np.ndarray
    common_counts: np.ndarray
    tokens: int
    words: int

    def base_size(self) -> float:
        return float(np.log10(self.tokens + SMOOTHING * (self.words + 1)))


def _least_common(counts: DataFrame) -> int:
    """The smallest count that at most COMMON words reach, from a table of the words by order of magnitude."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect()
    least, words = 1 << 62, 0
    for size in sizes:
        words += size["words"]
        if words > COMMON:
            break
        least = size["n"]
    return least


def fit(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the column ``text``, and the counts of all words (``word``, ``n``)."""
    spark = texts.sparkSession
    counts = write_parquet(count_words(texts), fresh_dir(spark, "word-counts"))
    common = counts.where(F.col("n") >= _least_common(counts)).select("word", "n").toArrow()
    by_count = np.lexsort((common["word"].to_numpy(), -common["n"].to_numpy()))
    common_words, common_counts = common["word"].to_numpy()[by_count], common["n"].to_numpy()[by_count]
    units = _Units(np.sort(common_words[common_words != END][:FREQUENT]))
    pairs = count_pairs(texts, units)
    member = exchange(pairs)
    one_hot = np.eye(CLASSES + 1)[member]
    table = one_hot.T @ pairs @ one_hot + SMOOTHING
    transitions = np.log10(table / table.sum(axis=1, keepdims=True))

    # Tokens and distinct words by unit: a table of fixed size.
    frequent = F.broadcast(
        spark.createDataFrame(pa.table({"word": units.frequent, "own": np.arange(1, len(units.frequent) + 1)})) if len(units.frequent)
        else spark.createDataFrame([], "word bigint, own bigint")
    )
    unit = F.when(F.col("word") == END, 0).otherwise(F.coalesce("own", F.col("unit_group") + 1 + FREQUENT))
    by_unit = counts.join(frequent, "word", "left").groupBy(unit.alias("unit")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    n, v = (np.bincount(member[by_unit["unit"].to_numpy()], by_unit[c].to_numpy(), CLASSES + 1) for c in ("n", "v"))
    sizes = np.log10(n + SMOOTHING * (v + 1))
    sizes[0] = np.log10(n[0] + SMOOTHING) if n[0] else 0.0  # END is the only word of its class
    order = np.argsort(common_words)
    model = ClassModel(units, member, transitions, sizes, common_words[order], common_counts[order], int(n.sum()), int(v.sum()))
    return model, counts


def score(docs: DataFrame, text: Column, model: ClassModel, counts: DataFrame) -> DataFrame:
    """``doc`` (the row as it was), ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 of probabilities).

    ``base_score`` is that of single words without classes. A NULL text counts as empty: it is one END.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(text.cast("string"), F.lit("")).alias("text"), F.struct("*").alias("doc"))
    smoothing, base_size = SMOOTHING, model.base_size()

    @F.arrow_udf("n_tokens bigint, n_known bigint, words double, context double, rare array<struct<word: bigint, n: bigint>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(BEGINNING_BYTES, between_spaces=True)
        for texts in slices(batches):
            yield one_slice(hasher, texts.to_pylist())

    pair = pa.struct([("word", pa.int64()), ("n", pa.int64())])
    out_type = pa.struct(
        [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("words", pa.float64()), ("context", pa.float64()), ("rare", pa.list_(pair))]
    )

    def one_slice(hasher: WordHasher, texts: list[str]) -> pa.Array:
        words, groups, ends = _tokens(hasher, texts)
        starts = np.concatenate([[0], ends[:-1] + 1])
        of_text = np.repeat(np.arange(len(texts)), ends + 1 - starts)
        classes = model.member[model.units(words, groups)]
        context = model.transitions[np.concatenate([[0], classes[:-1]]), classes] - model.sizes[classes]
        known = np.zeros(len(words), np.int64)
        if len(model.common):
            at = np.minimum(np.searchsorted(model.common, words), len(model.common) - 1)
            known = np.where(model.common[at] == words, model.common_counts[at], 0)
        is_rare = known == 0
        own = np.where(is_rare, 0.0, np.log10(known + smoothing))
        rare = np.stack([of_text[is_rare], words[is_rare]])
        (owner, word), n = np.unique(rare, axis=1, return_counts=True) if rare.size else (rare, np.zeros(0, np.int64))
        offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])
        columns = [
            pa.array(ends + 1 - starts),
            pa.array(np.bincount(of_text, ~is_rare, len(texts)).astype(np.int64)),
            pa.array(np.add.reduceat(own, starts)),
            pa.array(np.add.reduceat(context, starts)),
            pa.ListArray.from_arrays(pa.array(offsets), pairs),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(out_type))

    # Stored with a number for each row, so that rare words find their way back whatever the keys are.
    first = rows.select("doc", run("text").alias("s"), F.monotonically_increasing_id().alias("row"))
    first = write_parquet(first, fresh_dir(spark, "scored-texts"))
    rare = first.select("row", F.explode("s.rare").alias("r")).select("row", "r.*")
    found = rare.join(counts.select("word", F.col("n").alias("c")), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + smoothing)).alias("more_words"),
    )
    words = F.col("s.words") + F.coalesce("more_words", F.lit(0.0))
    return first.join(found, "row", "left").select(
        "doc",
        "s.n_tokens",
        (F.col("s.n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (words - F.col("s.n_tokens") * base_size).alias("base_score"),
        (words + F.col("s.context")).alias("score"),
    )


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document; a tenth of them is left out of the model."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    model, counts = fit(docs.where(~held_out).select(F.coalesce("text", F.lit("")).alias("text")))
    scored = score(docs, F.col("text"), model, counts)
    return scored.select(
        "doc.doc_id",
        in_fold(F.col("doc.doc_id"), 10, 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )

"""Toxic texts, found by a small convolutional network.

Every word is the pair of two hashed embeddings, one for the word and one for its beginning, which inflected
forms share. Filters over one, two and three words slide over the whole text, the strongest answer of each
filter is kept, and a logistic layer turns these answers into a score. The score depends on the text alone;
the score from which a text counts as toxic is calibrated for each language.

The network learns from every labelled text. In each round, tasks train copies of it on their share of the texts,
and what the copies changed is averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reviewlens.llm.labelled import all_labelled_texts, in_fold
from reviewlens.llm.slices import slices
from reviewlens.llm.wordhash import WordHasher
from reviewlens.sources.tables import table_path

#: About as many texts train one copy of the network.
SHARE = 8192
ROUNDS = 6
BATCH = 64
#: Threshold of the plain prediction, and of languages with too few labelled texts to calibrate.
TOXIC = 0.7
WIDTHS = (1, 2, 3)
FILTERS = 12
WORD_BUCKETS, BEGINNING_BUCKETS, SIZE = 1 << 16, 1 << 14, 8
BEGINNING_BYTES = 4
#: What the copies changed is added up in so many pieces.
PIECES = 16
#: Positions over which filters run at a time.
STEP = 1 << 16
#: From these scores one is chosen for each language.
CANDIDATES = np.linspace(0.5, 0.95, 46)


@dataclass
class _Words:
    """Embedding rows of several texts; a blank row (0) stands before each text and two after it."""

    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _look_up(hasher: WordHasher, texts: list[str]) -> _Words:
    hashes, counts = hasher(texts)
    end = np.cumsum(counts + 3) - 2
    start = end - counts - 1
    rows = np.zeros((int((counts + 3).sum()), 2), np.int32)
    inside = np.ones(len(rows), bool)
    inside[np.concatenate([start, end, end + 1])] = False
    rows[inside] = 1 + hashes % np.array([WORD_BUCKETS - 1, BEGINNING_BUCKETS - 1], np.uint64)
    return _Words(rows, start, end)


@dataclass
class ToxicityNetwork:
    """``prior`` is the score of every text while one of the classes has no examples."""

    prior: float | None = 0.5
    words: np.ndarray | None = None
    beginnings: np.ndarray | None = None
    filters: list[np.ndarray] = field(default_factory=list)  # by width: (width, embedding, filter)
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seen: np.ndarray, sizes: tuple[int, int], seed: int = 7) -> ToxicityNetwork:
        """Random weights, but the first number of an embedding says how much oftener toxic texts have the word.

        ``seen`` is made by ``texts_with_words``; ``sizes`` are the numbers of other and toxic texts.
        """
        random = np.random.default_rng(seed)
        net, tables = cls(None), []
        for counts in np.split(seen.reshape(2, -1), [WORD_BUCKETS], axis=1):
            table = random.normal(0, 0.1, (counts.shape[1], SIZE))
            share = (counts + 0.5) / (np.array(sizes)[:, None] + 1)
            table[:, 0] = np.where(counts.sum(axis=0) > 1, np.log(share[1] / share[0]) / 2, 0)
            table[0] = 0
            tables.append(table.astype(np.float32))
        net.words, net.beginnings = tables
        net.filters = [random.normal(0, 0.2, (w, 2 * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        net.filters[0][0, [0, SIZE], 0] = 1
        net.weights = random.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
        net.weights[0] = 1
        net.bias = np.full(1, -1, np.float32)
        return net

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.words, self.beginnings, *self.filters, self.weights, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters])

    def add(self, change: np.ndarray) -> None:
        for p, c in zip(self.parameters, np.split(change, np.cumsum([p.size for p in self.parameters])[:-1]), strict=True):
            p += c.reshape(p.shape)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.words[rows[:, 0]], self.beginnings[rows[:, 1]]], axis=1)

    def train(self, examples: Iterator[tuple[list[str], np.ndarray]], weights: tuple[float, float]) -> None:
        """One pass over texts and labels; ``weights`` are those of other and toxic texts."""
        hasher = WordHasher(BEGINNING_BYTES)
        gradients = [np.zeros_like(p) for p in self.parameters]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters]
        step = 0
        for texts, labels in examples:
            words = _look_up(hasher, texts)
            for at in range(0, len(texts), BATCH):
                batch = range(at, min(at + BATCH, len(texts)))
                for i in batch:
                    self._backward(words.rows[words.start[i] : words.end[i] + 2], labels[i], weights[labels[i]] / len(batch), gradients)
                step += 1
                for p, g, (m, v) in zip(self.parameters, gradients, moments, strict=True):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
                    g[:] = 0
                self.words[0] = self.beginnings[0] = 0

    def _backward(self, rows: np.ndarray, label: float, weight: float, gradients: list[np.ndarray]) -> None:
        x = self._embed(rows)
        best, answers = [], []
        for w, kernel in zip(WIDTHS, self.filters, strict=True):
            out = sum(x[o : len(x) - 2 + o] @ kernel[o] for o in range(w))
            best.append(out.argmax(axis=0))
            answers.append(out.max(axis=0))
        pooled = np.concatenate(answers)
        error = weight * (_logistic(np.maximum(pooled, 0) @ self.weights + self.bias) - label)
        gradients[-1] += error
        gradients[-2] += error * np.maximum(pooled, 0)
        back = (error * self.weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
        for k, (w, kernel) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            for o in range(w):
                at = best[k] + o
                gradients[2 + k][o] += (x[at] * back[k][:, None]).T
                into = kernel[o].T * back[k][:, None]
                np.add.at(gradients[0], rows[at, 0], into[:, :SIZE])
                np.add.at(gradients[1], rows[at, 1], into[:, SIZE:])

    def score(self, texts: list[str], hasher: WordHasher | None = None) -> np.ndarray:
        if self.prior is not None or not texts:
            return np.full(len(texts), self.prior or 0.0)
        words = _look_up(hasher or WordHasher(BEGINNING_BYTES), texts)
        pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)  # answers below zero count as zero
        for at in range(0, len(words.rows) - 2, STEP):
            x = self._embed(words.rows[at : at + STEP + 2])
            n = len(x) - 2
            out = np.concatenate(
                [sum(x[o : n + o] @ kernel[o] for o in range(w)) for w, kernel in zip(WIDTHS, self.filters, strict=True)], axis=1
            )
            first, last = np.searchsorted(words.end, at, side="right"), np.searchsorted(words.start, at + n)
            if first == last:
                continue
            borders = np.stack([words.start[first:last], words.end[first:last]], axis=1).ravel() - at
            borders = np.clip(borders, 0, n)
            best = np.maximum.reduceat(np.concatenate([out, np.zeros_like(out[:1])]), borders)[::2]
            pooled[first:last] = np.maximum(pooled[first:last], best)
        return _logistic((pooled @ self.weights).astype(np.float64) + self.bias)


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def texts_with_words(examples: Iterator[tuple[list[str], np.ndarray]]) -> np.ndarray:
    """By label and embedding, in how many texts a word or beginning stands."""
    hasher, seen = WordHasher(BEGINNING_BYTES), np.zeros((2, WORD_BUCKETS + BEGINNING_BUCKETS), np.float32)
    for texts, labels in examples:
        words = _look_up(hasher, texts)
        for start, end, label in zip(words.start, words.end, labels, strict=True):
            rows = words.rows[start:end]
            seen[label, np.unique(rows + np.array([0, WORD_BUCKETS]))] += 1
    return seen


def sums_by_piece(shares: DataFrame, work: Callable[[Iterator[tuple[list[str], np.ndarray]]], np.ndarray]) -> RDD:
    """The sum of the arrays that ``work`` makes of the texts and labels in each partition, as PIECES numbered pieces.

    Each piece is added up in a task of its own, so no task and not the driver gets more than one whole array.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = ((part["text"].to_pylist(), part["y"].to_numpy()) for part in slices(batches))
        for k, piece in enumerate(np.array_split(work(examples).ravel(), PIECES)):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([k], pa.int32()), "made": pa.array([piece.tobytes()], pa.binary())})

    made = shares.select("text", "y").mapInArrow(run, "piece int, made binary").rdd
    return made.map(lambda row: (row[0], np.frombuffer(row[1], np.float32))).reduceByKey(np.add, PIECES)


def _sum_over(shares: DataFrame, work: Callable[[Iterator[tuple[list[str], np.ndarray]]], np.ndarray]) -> np.ndarray:
    pieces = dict(sums_by_piece(shares, work).collect())
    return np.concatenate([pieces[k] for k in range(PIECES)])


def _train_together(net: ToxicityNetwork, shares: DataFrame, weights: tuple[float, float]) -> None:
    """One round: every number changes by the mean over those copies in which it changed."""

    def change(examples: Iterator[tuple[list[str], np.ndarray]]) -> np.ndarray:
        trained = copy.deepcopy(net)
        trained.train(examples, weights)
        difference = trained.flat() - net.flat()
        return np.concatenate([difference, difference != 0]).astype(np.float32)

    total, copies = np.split(_sum_over(shares, change), 2)
    net.add(total / np.maximum(copies, 1))


def _thresholds(scored: DataFrame, least: int = 20) -> dict[str, float]:
    """By language, the threshold with the fewest errors, each class weighing the same; at least 0.5."""
    reached = F.size(F.filter(F.lit(CANDIDATES.tolist()), lambda c: c <= F.col("score")))
    counts: dict[str, np.ndarray] = {}
    for r in scored.where("found_in IS NOT NULL").groupBy("found_in", "y", reached.alias("reached")).agg(F.count("*").alias("n")).collect():
        counts.setdefault(r.found_in, np.zeros((2, len(CANDIDATES) + 1)))[r.y, r.reached] = r.n
    found = {}
    for language, n in counts.items():
        if n.sum(axis=1).min() < least:
            continue
        below = np.cumsum(n, axis=1)[:, :-1] / n.sum(axis=1, keepdims=True)
        errors = 1 - below[0] + below[1]
        best = CANDIDATES[np.isclose(errors, errors.min())]
        found[language] = float(best[np.abs(best - TOXIC).argmin()])
    return found


def toxicity_score(text: Column, net: ToxicityNetwork) -> Column:
    """Between 0 and 1, higher for text like the toxic examples; NULL counts as empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(BEGINNING_BYTES)
        for texts in slices(batches):
            yield pa.array(net.score(texts.to_pylist(), hasher), pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))


def toxicity_threshold(language: Column, net: ToxicityNetwork) -> Column:
    """The score from which a text in this language counts as toxic."""
    threshold = F.lit(TOXIC)
    for name, value in sorted(net.thresholds.items()):
        threshold = F.when(language == name, value).otherwise(threshold)
    return threshold


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> ToxicityNetwork:
    """Fits on all labelled texts; ``learn`` restricts the labels. A fifth of them calibrates the thresholds."""
    parts = 1 + labels.count() // SHARE
    texts = all_labelled_texts(docs, labels, "toxic", F.lit(True) if learn is None else learn, "lang", parts)
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(5)) == 0
    # In the order of a hash, so that classes and sources are mixed.
    shares = texts.select("*", calibrates.alias("calibrates"), F.xxhash64("id", F.lit("order")).alias("place"))
    shares = shares.sortWithinPartitions("place", "id").persist(StorageLevel.DISK_ONLY)
    try:
        training = shares.where("NOT calibrates")
        sizes = _class_sizes(training)
        if min(sizes) == 0:
            training = shares
            sizes = _class_sizes(training)
        if min(sizes) == 0:
            return ToxicityNetwork(prior=(sizes[1] + 1) / (sum(sizes) + 2))
        net = ToxicityNetwork.untrained(_sum_over(training, texts_with_words), sizes)
        weights = tuple(0.5 * sum(sizes) / n for n in sizes)
        for _ in range(ROUNDS):
            _train_together(net, training, weights)
        net.thresholds = _thresholds(shares.where("calibrates").select("found_in", "y", toxicity_score(F.col("text"), net).alias("score")))
        return net
    finally:
        shares.unpersist()


def _class_sizes(texts: DataFrame) -> tuple[int, int]:
    n = {r.y: r["count"] for r in texts.groupBy("y").count().collect()}
    return n.get(0, 0), n.get(1, 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays unseen to measure accuracy."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), 3, 1)
    net = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")), ~held_out)
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score(F.col("text"), net).alias("score"),
        toxicity_threshold(F.col("lang"), net).alias("threshold"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("toxic"),
    )

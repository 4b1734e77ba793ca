"""Text quality from compressed sizes.

Two Zstandard dictionaries are built, one from good and one from bad labelled text. A text that the good
dictionary compresses better than the bad one reads like the good texts. The normalised difference of both
sizes, with the compression ratio and the length, gives the score through a calibration curve fitted on
labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.labelled import in_fold, label_counts, labelled_texts
from reviewlens.llm.slices import slices
from reviewlens.sources.tables import table_path

#: Texts are compressed in blocks, so that the dictionary matters as much at the end of a long text.
BLOCK = 1024
DICTIONARY_BYTES = 1 << 16
#: Labelled texts of each class that the classifier is fitted on; a third build the dictionaries.
PER_CLASS = 4500
#: A text is accepted from this score on.
ACCEPT = 0.7


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]


def _dictionary(texts: list[str]) -> bytes:
    import zstandard

    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: all of it serves
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@dataclass
class CompressionClassifier:
    """``prior`` is the score of every text while one of the classes has no examples."""

    good: bytes = b""
    bad: bytes = b""
    prior: float | None = 0.5
    knots: list[np.ndarray] = field(default_factory=list)
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], counts: dict[int, int]) -> CompressionClassifier:
        """``counts`` of both labels where the texts were drawn from: scores are as likely as the labels are there."""
        good, bad = ([t for t, y in zip(texts, labels, strict=True) if y == k] for k in (1, 0))
        if min(len(good), len(bad)) < 2:
            return cls(prior=(len(good) + 1) / (len(texts) + 2))
        first = [max(1, len(x) // 3) for x in (good, bad)]
        model = cls(_dictionary(good[: first[0]]), _dictionary(bad[: first[1]]), None)
        good, bad = good[first[0] :], bad[first[1] :]
        sizes = model.sizes(good + bad)
        model.knots = [np.unique(np.quantile(x, (0.05, 0.15, 0.3, 0.5, 0.7, 0.9))) for x in sizes.T]
        curve = model._curve(sizes)
        model.mean, model.scale = curve.mean(axis=0), curve.std(axis=0) + 1e-9
        x = np.column_stack([np.ones(len(curve)), (curve - model.mean) / model.scale])
        y = np.repeat([1.0, 0.0], [len(good), len(bad)])
        drawn = np.where(y == 1, counts[1] / len(good), counts[0] / len(bad))
        drawn /= drawn.mean()
        shrink = 0.01 * np.sqrt(len(y)) * np.eye(x.shape[1])
        w = np.zeros(x.shape[1])
        for _ in range(30):  # Newton's method for logistic regression
            p = _logistic(x @ w)
            slope = drawn * np.maximum(p * (1 - p), 1e-4)
            w += np.linalg.solve((x * slope[:, None]).T @ x + shrink, x.T @ (drawn * (y - p)) - shrink @ w)
        model.weights = w
        return model

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Per text: normalised size difference, compression ratio, logarithm of the length."""
        import zstandard

        # Made once for each batch: compressors cannot be shipped to executors.
        good, bad = (zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d)) for d in (self.good, self.bad))
        rows = []
        for text in texts:
            blocks = _blocks(text)
            a = sum(len(good.compress(b)) for b in blocks)
            b = sum(len(bad.compress(b)) for b in blocks)
            n = sum(map(len, blocks))
            rows.append(((b - a) / (a + b), a / (n + 20), np.log1p(n)))
        return np.array(rows, np.float64).reshape(-1, 3)

    def _curve(self, sizes: np.ndarray) -> np.ndarray:
        bends = [np.maximum(0, sizes[:, [j]] - k) for j, k in enumerate(self.knots)]
        return np.column_stack([sizes, *bends])

    def score(self, texts: list[str]) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(texts), self.prior)
        x = (self._curve(self.sizes(texts)) - self.mean) / self.scale
        return _logistic(self.weights[0] + x @ self.weights[1:])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def quality_score(text: Column, model: CompressionClassifier) -> Column:
    """Between 0 and 1, higher for text like the good examples; NULL counts as empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, per_class: int = PER_CLASS) -> CompressionClassifier:
    """Fits on at most about ``per_class`` labelled texts of each class; ``learn`` restricts the labels."""
    learn = F.lit(True) if learn is None else learn
    texts, quality, _ = labelled_texts(docs, labels, "quality", per_class, learn)
    return CompressionClassifier.fit(texts, quality, label_counts(labels, "quality", learn))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels stays unseen to measure accuracy."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

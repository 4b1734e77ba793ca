"""Keeps texts that read like trusted ones, in Spark expressions only.

Words and word pairs are hashed into buckets. Over these, one multinomial distribution is estimated from trusted
texts and one from the whole corpus; a text's score is the mean log-likelihood ratio of its n-grams. Texts fail
beforehand if they are very short or repeat themselves. Every document is judged by the same fixed threshold;
nothing is drawn at random.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import table_path

BUCKETS = 1 << 15
#: Share of each distribution that is spread evenly over all buckets, so that none is empty.
EVEN = 0.01
#: A text may score this many standard deviations below the mean of the trusted texts.
TOLERANCE = 4.0
WINDOW = 5  # words: a pair, the pair two words later, and one more
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+"), "")


def _joined(hashes: Column, following: Column, distance: int) -> Column:
    """Hashes of longer runs: each of ``hashes`` with the one of ``following`` that stands ``distance`` later."""
    later = F.slice(following, distance + 1, F.greatest(F.size(following) - distance, F.lit(0)))
    return F.zip_with(F.slice(hashes, 1, F.size(later)), later, lambda a, b: F.xxhash64(a, b))


def with_ngrams(rows: DataFrame) -> DataFrame:
    """Adds ``singles`` and ``pairs``, hashes of all words and word pairs of the column ``words``."""
    hashed = rows.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("singles"))
    return hashed.select("*", _joined(F.col("singles"), F.col("singles"), 1).alias("pairs"))


def _bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class ImportanceModel:
    ratios: tuple[float, ...]  # by bucket, log of target over corpus probability
    threshold: float = -math.inf

    def score(self) -> Column:
        """Mean log-likelihood ratio of the columns ``singles`` and ``pairs``; 0 without words."""
        ratios = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        ngrams = F.concat("singles", "pairs")
        total = F.aggregate(ngrams, F.lit(0.0), lambda done, x: done + F.get(ratios, _bucket(x)))
        return total / F.greatest(F.size(ngrams), F.lit(1))


def _bucket_counts(texts: DataFrame) -> dict[int, int]:
    """Occurrences by bucket: one number a bucket, however many texts."""
    ngrams = with_ngrams(texts.select(_words(F.col("text")).alias("words")))
    buckets = ngrams.select(F.explode(F.concat("singles", "pairs")).alias("x")).groupBy(_bucket(F.col("x")).alias("bucket"))
    return {r.bucket: r.n for r in buckets.agg(F.count("*").alias("n")).collect()}


def texts_of(docs: DataFrame, ids: DataFrame, part: Column) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that ``ids`` names and ``part``, a condition on ``doc_id``, holds for.

    Only texts of that part move, and once. Both sides are dealt by id at any size, so the cost follows the input.
    """
    return docs.where(part).select("doc_id", "text").join(ids.where(part).hint("shuffle_hash"), "doc_id", "left_semi")


def fit_importance(docs: DataFrame, trusted: DataFrame) -> ImportanceModel:
    """``trusted`` holds the ``doc_id`` of trusted documents, all of which are used.

    Without any, every ratio is 0 and every text passes.
    """
    ids = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    # Every fifth trusted text stays out of the distribution and tells how unseen ones score.
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(5)) == 0
    target = _bucket_counts(texts_of(docs, ids, ~unseen))
    if not target:
        return ImportanceModel((0.0,) * BUCKETS)
    corpus = _bucket_counts(docs)

    def logs(counts: dict[int, int]) -> list[float]:
        total = sum(counts.values())
        return [math.log((1 - EVEN) * counts.get(b, 0) / total + EVEN / BUCKETS) for b in range(BUCKETS)]

    ratios = tuple(round(t - c, 6) for t, c in zip(logs(target), logs(corpus), strict=True))
    model = ImportanceModel(ratios)
    words = texts_of(docs, ids, unseen).select(_words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
    usual = with_ngrams(words).select(model.score().alias("s")).agg(F.avg("s").alias("mean"), F.stddev_pop("s").alias("spread")).first()
    if usual["mean"] is None:
        return model
    return ImportanceModel(ratios, usual["mean"] - TOLERANCE * usual["spread"])


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (the row as it was), its n-grams (``singles``, ``pairs``) and counts that quality rules use.

    ``n_repeat_words`` are words within runs of five words that the text holds more than once. NULL counts as
    empty text.
    """
    raw = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(raw, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        _words(raw).alias("words"),
        F.regexp_count(raw, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )
    rows = with_ngrams(rows)
    rows = rows.select("*", _joined(F.col("pairs"), F.col("pairs"), 2).alias("fours"))
    rows = rows.select("*", _joined(F.col("fours"), F.col("singles"), WINDOW - 1).alias("windows"))
    in_order = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.from_json(F.lit("[]"), "array<struct<h: bigint, i: int>>"))
    rows = rows.select("doc", "words", "singles", "pairs", "n_symbols", "n_dup_lines", in_order.alias("sorted"))

    def same(i: Column, j: Column) -> Column:
        return F.coalesce(F.get("sorted", i)["h"] == F.get("sorted", j)["h"], F.lit(False))

    repeated = F.array_sort(F.transform(F.filter("sorted", lambda w, i: same(i, i - 1) | same(i, i + 1)), lambda w: w["i"]))
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, i: F.struct((i + WINDOW).alias("end"), (done["n"] + i + WINDOW - F.greatest(done["end"], i)).alias("n")),
        lambda done: done["n"],
    )
    return rows.select(
        "doc",
        "singles",
        "pairs",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        covered.alias("n_repeat_words"),
    )


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    trusted = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    model = fit_importance(docs, trusted)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    rows = text_statistics(docs).select("doc.doc_id", *(F.col(c).cast("bigint") for c in counts), model.score().alias("score"))
    return rows.select("doc_id", *counts, failed.alias("base_failed"), (~failed & (F.col("score") >= model.threshold)).alias("kept"), "score")

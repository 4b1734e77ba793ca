"""Removes passages that occur more than once in a corpus, byte for byte.

The suffixes of all texts are compared by bucket refinement, down to ``length`` bytes. A first bucket holds the
suffixes that pass through the same q-gram. It is refined by what stands at their later offsets: for a range of
neighbouring suffixes, the bytes that all of them share, then the bytes that any of them covers. If the shared
bytes occur once, no suffix of the range repeats; if all covered bytes occur again, every one does. Only ranges
in between are split and refined further, within the bucket they have reached. Buckets are told apart by hashes
instead of ranks, so that Spark can refine them in a shuffle wherever the texts lie, and none is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.slices import slices
from reviewlens.sources.sinks import fresh_dir, write_parquet
from reviewlens.sources.tables import table_path

LENGTH = 400
#: Bytes of the first buckets' q-grams: each passage of LENGTH bytes is filed under one that it holds.
GRAM = 100
#: Suffixes in a range, from one refinement to the next.
STEPS = (16, 1)
#: Bytes of a text that are hashed at a time.
BLOCK = 1 << 17
_RANGES = "key binary, bucket bigint, cover bigint, start bigint, suffixes bigint, shift bigint"
#: Bytes that stand for a word where passages are measured in words.
CODE = 4
_BASE = 0x9E3779B97F4A7C15 | 1


class _Hashes:
    """Hashes of all substrings of a text, from running sums modulo 2^64."""

    def __init__(self) -> None:
        self._up, self._down = self._powers(_BASE), self._powers(pow(_BASE, -1, 1 << 64))
        self._values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    @staticmethod
    def _powers(base: int) -> np.ndarray:
        out = np.full(BLOCK + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def load(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def words(self, data: np.ndarray, at_once: int = 1 << 14) -> Iterator[bytes]:
        """Codes of all words, some thousand at a time."""
        starts, ends = _word_bounds(data)
        for at in range(0, len(starts), at_once):
            start, end = starts[at : at + at_once], ends[at : at + at_once]
            size = end - start
            first = np.cumsum(size) - size
            within = np.arange(size.sum()) - np.repeat(first, size)
            letters = self._values[data[within + np.repeat(start, size)]] * self._up[within % BLOCK]
            yield (self.mixed(np.add.reduceat(letters, first)) >> np.uint64(64 - 8 * CODE)).astype("<u4").tobytes()

    @staticmethod
    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _first_ranges(data: np.ndarray, hashes: _Hashes, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(bucket, cover, start, suffixes, shift) of the suffixes filed under the same q-gram.

    A suffix is filed under the q-gram with the smallest hash among those in its first ``length`` bytes, the
    leftmost if several are equal; so equal passages are filed alike wherever they stand.
    """
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, BLOCK - length + 1):
        block = data[at : at + BLOCK]
        hashes.load(block)
        places = np.arange(len(block) - gram + 1)
        grams = hashes(places, places + gram)
        order = (grams & ~np.uint64(BLOCK - 1)) | places.astype(np.uint64)
        suffixes = len(order) - width + 1
        tiles = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max)
        tiles[: len(order)] = order
        tiles = tiles.reshape(-1, width)
        before = np.minimum.accumulate(tiles, axis=1).ravel()
        after = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(after[:suffixes], before[width - 1 : width - 1 + suffixes])
        start = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
        end = np.append(start[1:], suffixes)
        place = (smallest[start] & np.uint64(BLOCK - 1)).astype(np.int64)
        yield grams[place], hashes(start, end - 1 + length), at + start, end - start, start - place


def _split_range(
    data: np.ndarray, hashes: _Hashes, length: int, step: int, bucket: int, start: int, suffixes: int, shift: int
) -> tuple[np.ndarray, ...]:
    """The range in parts of ``step`` suffixes, cut at the same distances from the q-gram in every text."""
    hashes.load(data[start : start + suffixes + length - 1])
    edges = np.arange(shift // step * step, shift + suffixes, step)
    first, last = np.maximum(edges, shift) - shift, np.minimum(edges + step, shift + suffixes) - shift
    shared = hashes(np.maximum(edges + step - 1 - shift, 0), np.minimum(edges - shift + length, suffixes + length - 1))
    place = (edges + (1 << 20)).astype(np.uint64)
    refined = hashes.mixed(np.uint64(bucket & 0xFFFFFFFFFFFFFFFF) + hashes.mixed(shared + place * np.uint64(_BASE)))
    return refined, hashes(first, last - 1 + length), start + first, last - first, shift + first


def _batch(key: list[bytes], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c).astype(np.uint64).view(np.int64) for c in zip(*parts, strict=True)]
    keys = pa.array(key, pa.binary()).take(pa.array(np.repeat(np.arange(len(key)), [len(p[0]) for p in parts])))
    return pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], ["key", "bucket", "cover", "start", "suffixes", "shift"])


def _in_batches(found: Iterator[tuple[bytes, tuple[np.ndarray, ...]]], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    keys, parts, size = [], [], 0
    for key, part in found:
        keys.append(key)
        parts.append(part)
        size += len(part[0])
        if size >= rows:
            yield _batch(keys, parts)
            keys, parts, size = [], [], 0
    if keys:
        yield _batch(keys, parts)


def _bytes(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8)


def _compared(ranges: DataFrame) -> DataFrame:
    """Ranges whose bucket holds others too. ``again``: all bytes that the range covers occur elsewhere.

    ``split``: to be refined, because only a part may occur elsewhere. One of several equal ranges stands by for
    the others in that.
    """
    place = F.xxhash64("key", "start")
    covers = ranges.groupBy("bucket", "cover").agg(F.count("*").alias("n"), F.min(place).alias("one"))
    shared = covers.groupBy("bucket").agg(F.sum("n").alias("all"), F.min("n").alias("least")).where("all > 1")
    sizes = covers.join(shared, "bucket").select("bucket", "cover", "n", "one", "least")
    return ranges.join(sizes, ["bucket", "cover"]).select(
        *ranges.columns, (F.col("n") > 1).alias("again"), ((F.col("least") == 1) & (F.col("one") == place)).alias("split")
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``key`` and ``spans`` (array of start and end) of all bytes in repeated passages of ``length`` bytes.

    ``texts`` has the columns ``key``, the same for equal texts only, and ``data`` (binary).
    """
    spark = texts.sparkSession

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        yield from _in_batches(
            (key.as_py(), part)
            for batch in slices(batches)
            for key, data in zip(*batch.columns, strict=True)
            for part in _first_ranges(_bytes(data), hashes, length, gram)
        )

    def refine(step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = _Hashes()
            yield from _in_batches(
                (key.as_py(), _split_range(_bytes(data), hashes, length, step, **r))
                for batch in slices(batches)
                for key, data, open_ranges in zip(*batch.columns, strict=True)
                for r in open_ranges.as_py()
            )

        return run

    def save(df: DataFrame, label: str) -> DataFrame:
        return write_parquet(df, fresh_dir(spark, label))

    long_enough = texts.where(F.octet_length("data") >= length).select("key", "data")
    compared = save(_compared(save(long_enough.mapInArrow(first, _RANGES), "ranges")), "buckets")
    spans = [compared.where("again")]
    # Copies of a text go before it is sent anywhere; only texts with ranges to refine are kept at hand.
    at_hand = long_enough.groupBy("key").agg(F.first("data").alias("data"))
    for step in STEPS:
        unsettled = compared.where("split").groupBy("key").agg(F.collect_set(F.struct("bucket", "start", "suffixes", "shift")).alias("open"))
        parts = at_hand.join(unsettled, "key").select("key", "data", "open")
        if step != STEPS[-1]:
            parts = save(parts, "open-texts")
            at_hand = parts.select("key", "data")
        compared = save(_compared(save(parts.mapInArrow(refine(step), _RANGES), "ranges")), "buckets")
        spans.append(compared.where("again"))
    found = spans[0]
    for more in spans[1:]:
        found = found.union(more)
    span = F.struct("start", (F.col("start") + F.col("suffixes") + (length - 1)).alias("end"))
    return found.groupBy("key").agg(F.collect_set(span).alias("spans"))


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words: what stands between white space, and each character of scripts without spaces."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    alone = (data >= 0xE3) & (data <= 0xE9)  # first bytes of the characters from U+3000 to U+9FFF
    lead, second = data[:-1], data[1:]
    alone[:-1] |= (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)  # Thai, Lao
    alone[:-1] |= (lead == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second >= 0x9E) & (second <= 0x9F))  # Burmese, Khmer
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | alone[1:]
    begins[3:] |= alone[:-3] & inside[3:]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_codes(data: Column) -> Column:
    """Texts with a hash of CODE bytes for each word, so that passages of equally many words are equally long."""

    @F.arrow_udf("binary")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _Hashes()
        for texts in slices(batches):
            yield pa.array([b"".join(hashes.words(_bytes(text))) for text in texts], pa.binary())

    return codes(data)


def without_spans(data: Column, spans: Column, whole_characters: bool = False, of_codes: bool = False) -> Column:
    """``kept`` (the bytes outside all spans), ``n_removed`` and ``n_spans`` (removed runs).

    With ``whole_characters``, parts of UTF-8 characters that a span leaves over are not kept either. With
    ``of_codes``, spans are places in the text's word codes.
    """

    # Said to be nondeterministic, or a filter on its result would cut every text a second time.
    @F.arrow_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in slices(batches):
            kept, removed, runs = [], [], []
            for text, found in zip(texts, lists, strict=True):
                text = text.as_py()
                parts, at, n = [], 0, 0
                places = sorted((x["start"], x["end"]) for x in found.as_py() or ())
                if of_codes and places:
                    start, end = _word_bounds(np.frombuffer(text, np.uint8))
                    places = [(int(start[-(-a // CODE)]), int(end[b // CODE - 1])) for a, b in places]
                for s in places:
                    if s[0] > at or not n:
                        n += 1
                        parts.append(text[at : s[0]])
                    at = max(at, s[1])
                parts.append(text[at:])
                kept.append(b"".join(parts))
                removed.append(len(text) - len(kept[-1]))
                if whole_characters and removed[-1]:
                    kept[-1] = kept[-1].decode("utf-8", "ignore").encode()
                runs.append(n)
            columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])

    return cut.asNondeterministic()(data, spans)


def remove_repeats(
    docs: DataFrame, text: str = "text", length: int = LENGTH, whole_characters: bool = False, words: int | None = None
) -> DataFrame:
    """``doc`` (the row as it was), ``data`` (its text as bytes) and ``cut``: what is left without repeats.

    Every byte of a passage of ``length`` bytes that also starts anywhere else goes, in all places. A NULL text
    counts as empty. Rows are never dropped. With ``words``, passages of so many words go instead, however long.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = docs.select(F.struct("*").alias("doc"), data.alias("data"))
    keyed = keyed.withColumn("key", F.unhex(F.substring(F.md5("data"), 1, 24)))
    units = keyed.select("key", (word_codes(F.col("data")) if words else F.col("data")).alias("data"))
    spans = repeated_spans(units, words * CODE, words) if words else repeated_spans(units, length)
    cut = without_spans(F.col("data"), F.col("spans"), whole_characters, of_codes=bool(words))
    return keyed.join(spans, "key", "left").select("doc", "data", cut.alias("cut"))


def shortened(docs: DataFrame, text: str = "text", size: str = "n_chars", length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` without repeated passages; the column ``size``, if there is one, is the text's new length.

    Documents of which only white space is left are dropped; those without repeats stay as they are.
    """
    rows = remove_repeats(docs, text, length, whole_characters=True, words=words)
    changed = F.col("cut.n_removed") > 0
    rows = rows.select("doc", changed.alias("changed"), F.when(changed, F.col("cut.kept").cast("string")).otherwise(F.col("doc")[text]).alias("new"))
    rows = rows.where(~F.col("changed") | F.col("new").rlike(r"\S"))
    values = {text: F.col("new"), size: F.when(F.col("changed"), F.length("new")).otherwise(F.col("doc")[size]) if size in docs.columns else None}
    return rows.select(*(values.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes that the corpus repeats.

    ``kept_text`` is valid text: parts of characters that a passage left over become U+FFFD.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc.doc_id",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("cut.kept").cast("string")).alias("kept_text"),
    )

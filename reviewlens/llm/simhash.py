"""Near-duplicate texts by SimHash fingerprints.

Fingerprints are compared bit-sliced: the group's fingerprints are stored as 64 bit planes, one machine word
holds one bit of 64 of them, and bitwise counters with carry-save adders update 64 distances at a time. A word
whose 64 distances have all passed the radius is abandoned. Fingerprints meet only where they can match: within
``d`` differing bits, at least two of ``d + 2`` blocks of bits are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.slices import slices
from reviewlens.sources.sinks import materialize
from reviewlens.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Fingerprints of one tile; larger groups are compared tile by tile, each pair of tiles in a group of its own.
TILE = 2048
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_text(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over runs of ``words`` words, A-Z in lower case; 0 for a text without words."""
    import xxhash

    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(0, len(tokens) - words)
    spans = zip(starts[: last + 1].tolist(), (ends[min(words, len(tokens)) - 1 :] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's bits as a (signed) bigint; NULL counts as empty text."""

    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            found = np.array([fingerprint_text(t.as_py(), words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64), pa.int64())

    return run(F.coalesce(text.cast("string"), F.lit("")))


def within_radius(prints: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix: row i, bit j is set if fingerprints i and j differ in at most ``radius`` bits."""
    n = len(prints)
    words = -(-n // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = prints
    # planes[b, w]: bit b of fingerprints 64 w to 64 w + 63.
    bits = (padded[None, :] >> np.arange(64, dtype=np.uint64)[:, None]).astype(np.uint8) & 1
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    own = np.where((prints[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1), _ALL, np.uint64(0))
    row, word = (x.ravel() for x in np.indices((n, words)))
    digits = (radius + 1).bit_length()
    counts = np.zeros((digits, len(row)), np.uint64)
    over = np.zeros(len(row), np.uint64)
    for b in range(0, 64, 2):
        x, y = planes[b, word] ^ own[b, row], planes[b + 1, word] ^ own[b + 1, row]
        both = x ^ y  # carry-save adder: two planes and the lowest digit give a new digit and one carry
        carry = (x & y) | (both & counts[0])
        counts[0] ^= both
        for k in range(1, digits):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        over |= carry
        if b % 8 == 6:
            open_ = (over | _above(counts, radius)) != _ALL
            if not open_.all():
                row, word, over, counts = row[open_], word[open_], over[open_], counts[:, open_]
    found = np.zeros((n, words), np.uint64)
    found[row, word] = ~(over | _above(counts, radius))
    if n % 64:
        found[:, -1] &= np.uint64((1 << (n % 64)) - 1)
    return found


def _above(counts: np.ndarray, radius: int) -> np.ndarray:
    """Where a number written in bit planes (lowest first) is larger than ``radius``."""
    above, equal = np.zeros_like(counts[0]), np.full_like(counts[0], _ALL)
    for k in reversed(range(len(counts))):
        if radius >> k & 1:
            equal &= counts[k]
        else:
            above |= equal & counts[k]
            equal &= ~counts[k]
    return above


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of indexes that connect exactly what links within ``radius`` connect; fewer than ``len(prints)``."""
    if len(prints) == 2:
        return [(1, 0)] if int(prints[0] ^ prints[1]).bit_count() <= radius else []
    near = within_radius(prints, radius)
    left = np.full(near.shape[1], _ALL)
    if len(prints) % 64:
        left[-1] = np.uint64((1 << (len(prints) % 64)) - 1)
    links, todo = [], []
    for first in range(len(prints)):
        if not int(left[first // 64]) >> (first % 64) & 1:
            continue
        todo.append(first)
        left[first // 64] &= ~np.uint64(1 << (first % 64))
        while todo:
            new = near[i := todo.pop()] & left
            if new.any():
                left &= ~new
                reached = np.flatnonzero(np.unpackbits(new.view(np.uint8), bitorder="little"))
                links += [(int(j), i) for j in reached]
                todo += reached.tolist()
    return links


def _block_keys(distance: int) -> Column:
    """Keys that two fingerprints within ``distance`` share at least one of."""
    borders = np.linspace(0, 64, distance + 3).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:], strict=False)]
    pairs = [np.uint64(x | y).astype(np.int64).item() for x, y in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(k).alias("k"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(pairs)])


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``print`` and ``root`` for each distinct fingerprint (column ``print``) that has a neighbour."""
    keyed = prints.select("print", F.explode(_block_keys(distance)).alias("key")).select("print", "key.*")
    groups = keyed.groupBy("k", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    # A group of one tile is compared as it is; otherwise every pair of tiles meets in a group of its own.
    own = F.pmod(F.xxhash64("print"), tiles)
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), tiles - 1), lambda t: (t != own) | (tiles == 1))
    dealt = (
        keyed.join(groups, ["k", "bits"])
        .select("k", "bits", "print", own.alias("own"), F.explode(others).alias("other"))
        .select("k", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print")
    )
    group = ["k", "bits", "i", "j"]
    sorted_groups = dealt.repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, rest = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)

        def link(keys: np.ndarray, values: np.ndarray, to: int) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:to] != keys[: to - 1]).any(axis=1)]))
            found = [
                (values[a + i], values[a + j])
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), to], strict=True)
                for i, j in spanning_links(values[a:b], distance)
            ]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:4], axis=1).astype(np.int64)])
            rest = np.concatenate([rest, columns[4].astype(np.int64).view(np.uint64)])
            same_as_last = (keys == keys[-1:]).all(axis=1)
            to = int(same_as_last.argmax())  # the last group may go on in the next batch
            if to:
                yield link(keys, rest, to)
                keys, rest = keys[to:], rest[to:]
        if len(rest):
            yield link(keys, rest, len(rest))

    links = sorted_groups.mapInArrow(compare, "a bigint, b bigint")
    return connected_components(links).select(F.col("node").alias("print"), "root")


def _rooted(docs: DataFrame, key: str, text: str, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Every document's ``id`` and ``print``; every fingerprint's smallest id (``first``) and group (``root``)."""
    rows = materialize(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("print")))
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first")))
    roots = link_fingerprints(prints, distance)
    return rows, materialize(prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``id``, ``print``, ``component``.

    ``component`` is the smallest id that links lead to, the document's own included. Texts without words all
    have fingerprint 0 and are linked like others; rows with a NULL id take part and count for no smallest id.
    """
    rows, rooted = _rooted(docs, key, text, words, distance)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(smallest, "root").select("print", "component"), "print")


def one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    A NULL id is the largest. Of rows with the same id, one with the fingerprint that was chosen stays.
    """
    rows, rooted = _rooted(docs, key, text, words, distance)
    best = F.min(F.struct(F.isnull("first").alias("missing"), F.col("first").alias("id"), "print")).alias("best")
    chosen = materialize(rooted.groupBy("root").agg(best).select("best.id", "best.print"))
    unclear = materialize(rows.groupBy("id").agg(F.count("*").alias("n")).where("id IS NULL OR n > 1").select("id"))
    same_id = F.col("d.id").eqNullSafe(F.col("u.id"))
    marked = docs.select(F.struct("*").alias("doc"), F.col(key).alias("id"))
    # An id says which row stays unless it is repeated; only then are fingerprints needed again.
    if unclear.isEmpty():
        return marked.join(chosen.select("id"), "id", "left_semi").select("doc.*")
    clear = chosen.alias("d").join(unclear.alias("u"), same_id, "left_anti").select("id")
    kept = marked.join(clear, "id", "left_semi").select("doc")
    repeated = marked.alias("d").join(unclear.alias("u"), same_id, "left_semi").withColumn("print", fingerprint(F.col("doc")[text], words))
    copies = repeated.groupBy("id", "print").agg(F.first("doc").alias("doc"))
    same_row = same_id & (F.col("d.print") == F.col("u.print"))
    return kept.union(copies.alias("d").join(chosen.alias("u"), same_row, "left_semi").select("doc")).select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )

"""Fingerprints of texts that tell how much of one text another one holds, whatever their lengths.

A fingerprint keeps every shingle hash below a fixed fraction of all hashes. It therefore grows with its text,
the union of two fingerprints is that of both texts, and the share of common hashes estimates the share of common
shingles even between a page and a book.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.slices import slices
from reviewlens.llm.wordhash import WordHasher

SHINGLE_WORDS = 5
#: One of so many shingle hashes is kept.
SCALE = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def sketch_texts(texts: list[str], hasher: WordHasher, words: int = SHINGLE_WORDS, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (63 bits) of all texts, ascending in each, and how many each text has."""
    found, counts = hasher(texts)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner))
    # A text with fewer words is one shingle.
    begins = (place + words <= ends[owner]) | (place == (ends - counts)[owner])
    place, owner = place[begins], owner[begins]
    shingles = np.zeros(len(place), np.uint64)
    for k in range(words):
        there = place + k < ends[owner]
        word = found[np.where(there, place + k, 0), 0] if len(place) else shingles
        shingles = _mixed(shingles * _STEP + np.where(there, word, np.uint64(0)) + np.uint64(k))
    shingles >>= np.uint64(1)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
    new = first | np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(owner)]
    # The smallest hash stays in any case, so that no text with words is without a fingerprint.
    kept = new & (first | (shingles < np.uint64((1 << 63) // scale)))
    return shingles[kept].view(np.int64), np.bincount(owner[kept], minlength=len(texts))


def sketch(text: Column, words: int = SHINGLE_WORDS, scale: int = SCALE) -> Column:
    """The text's fingerprint: ascending hashes of its shingles of ``words`` words, one in ``scale`` of them.

    Words stand between ASCII white space, A-Z in lower case. Texts without words, and NULL, have an empty one.
    """

    @F.arrow_udf("array<bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(1, between_spaces=True)
        for texts in slices(batches):
            hashes, counts = sketch_texts(texts.to_pylist(), hasher, words, scale)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(hashes))

    return run(F.coalesce(text.cast("string"), F.lit("")))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together."""
    return F.array_sort(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """Share of the shorter text's shingles that the longer one holds too; two empty fingerprints are alike."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.when(smaller > 0, smaller)
    return F.coalesce(shared, (F.size(a) == F.size(b)).cast("double"))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as one string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")

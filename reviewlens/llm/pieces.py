"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces whose log scores have the largest sum. All pieces that start anywhere in a batch of
words are found at once in a double-array trie, and the best path (Viterbi) is followed for all words together.
Characters that no piece covers become byte pieces. Blanks are written as a marker character, which decoding
turns back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.slices import slices
from reviewlens.sources.tables import table_path

DEFAULT_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose pieces a task remembers.
REMEMBERED = 200_000
_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


@dataclass
class DoubleArrayTrie:
    """Children of state ``s`` by byte ``b`` stand at ``base[s] + b`` if ``check`` there says ``s``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # number of the key that ends here, or -1
    depth: int

    @classmethod
    def build(cls, keys: list[bytes]) -> DoubleArrayTrie:
        order = sorted(range(len(keys)), key=keys.__getitem__)
        size = 2 * sum(map(len, keys)) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        free = 1
        todo = [(0, 0, len(order), 0)]
        while todo:
            state, first, last, depth = todo.pop()
            while first < last and len(keys[order[first]]) == depth:
                value[state] = order[first]
                first += 1
            if first == last:
                continue
            starts = [i for i in range(first, last) if i == first or keys[order[i]][depth] != keys[order[i - 1]][depth]]
            children = [keys[order[i]][depth] for i in starts]
            free = taken.index(0, free)
            at = max(free, children[0] + 1)
            while any(taken[at - children[0] + c] for c in children):
                at = taken.index(0, at + 1)
            base[state] = at - children[0]
            for c, start, end in zip(children, starts, [*starts[1:], last], strict=True):
                child = int(base[state]) + c
                taken[child], check[child] = 1, state
                todo.append((child, start, end, depth + 1))
        used = len(taken.rstrip(b"\0")) + 256
        return cls(base[:used], check[:used], value[:used], max(map(len, keys), default=0))

    def matches(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, key) of every key that begins at one of ``starts`` and ends by its limit."""
        at, state, found = starts, np.zeros(len(starts), np.int64), []
        for depth in range(self.depth):
            going = at + depth < limits
            at, state, limits = at[going], state[going], limits[going]
            if not len(at):
                break
            child = self.base[state].astype(np.int64) + data[at + depth]
            there = self.check[child] == state
            at, state, limits = at[there], child[there], limits[there]
            ends = self.value[state] >= 0
            found.append((at[ends], at[ends] + depth + 1, self.value[state[ends]]))
        return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


@dataclass
class PieceModel:
    pieces: list[bytes]  # what each id decodes to, with blanks instead of markers
    trie: DoubleArrayTrie
    ids: np.ndarray  # id of each key of the trie
    scores: np.ndarray  # log score of each key
    byte_ids: np.ndarray  # id of each byte

    @classmethod
    def from_pieces(cls, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int]) -> PieceModel:
        """``special`` ids (control and unknown) decode to nothing and never come from a text."""
        usable = [i for i in range(len(pieces)) if i not in special and i not in set(byte_ids)]
        if any(MARKER in pieces[i].lstrip(MARKER) for i in usable):
            raise ValueError("a piece has a blank after its first letter; words could not be encoded one by one")
        decoded = [b"" if i in special else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(byte_ids):
            decoded[i] = bytes([byte])
        return cls(
            decoded,
            DoubleArrayTrie.build([pieces[i].encode() for i in usable]),
            np.array(usable, np.int32),
            np.array([scores[i] for i in usable], np.float32),
            np.array(byte_ids, np.int32),
        )

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Reads a SentencePiece model file with byte pieces.

        A file of merge ranks has no probabilities; by Zipf's law they are taken as inverse to the rank.
        """
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        pieces, scores = [file.id_to_piece(i) for i in ids], [file.get_score(i) for i in ids]
        if min(scores) < -1000:
            scores = [float(-np.log(1.0 - s)) for s in scores]
        byte_ids = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls.from_pieces(pieces, scores, byte_ids, {i for i in ids if file.is_control(i) or file.is_unknown(i) or file.is_unused(i)})

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words hold markers instead of blanks."""
        encoded = [w.encode("utf-8", "replace") for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        ends = np.cumsum([len(w) for w in encoded])
        begins = np.concatenate([[0], ends[:-1]])
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        next_character = np.append(characters[1:], len(data))
        limits = np.repeat(ends, np.diff(np.append(np.searchsorted(characters, begins), len(characters))))
        start, end, key = self.trie.matches(data, characters, limits)
        # Characters that are no piece themselves may stand alone at a price.
        following = np.zeros(len(data) + 1, np.int64)
        following[characters] = next_character
        single = np.zeros(len(data), bool)
        single[start[end == following[start]]] = True
        alone = ~single[characters]
        start, end = np.concatenate([start, characters[alone]]), np.concatenate([end, next_character[alone]])
        key = np.concatenate([key, np.full(alone.sum(), -1)])
        worst = np.float32(self.scores.min(initial=0) - UNKNOWN_PENALTY)
        score = np.where(key >= 0, self.scores[key] if len(self.scores) else worst, worst).astype(np.float32)

        # One step for each distance from the start of a word: every edge that ends there, in all words.
        word_of = np.searchsorted(ends, end, side="left")
        distance = end - begins[word_of]
        order = np.lexsort((start, end, distance))
        start, end, key, score, distance = (x[order] for x in (start, end, key, score, distance))
        best = np.zeros(len(data) + 1, np.float32)
        from_, piece = np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int64)
        is_begin = np.zeros(len(data) + 1, bool)
        is_begin[begins] = True
        steps = np.flatnonzero(np.concatenate([[True], distance[1:] != distance[:-1], [True]])) if len(distance) else []
        for a, b in zip(steps, steps[1:], strict=False):
            total = np.where(is_begin[start[a:b]], np.float32(0), best[start[a:b]]) + score[a:b]
            groups = np.flatnonzero(np.concatenate([[True], end[a + 1 : b] != end[a : b - 1]]))
            top = np.maximum.reduceat(total, groups)
            winners = np.flatnonzero(total == np.repeat(top, np.diff(np.append(groups, b - a))))
            _, first = np.unique(end[a + winners], return_index=True)  # the longest piece, if several are equal
            chosen = a + winners[first]
            best[end[chosen]], from_[end[chosen]], piece[end[chosen]] = top, start[chosen], key[chosen]

        # Back from all ends together.
        found, at, word = [], ends.copy(), np.arange(len(words))
        open_ = at > begins
        at, word = at[open_], word[open_]
        while len(at):
            found.append((word, at, from_[at], piece[at]))
            at = from_[at]
            open_ = at > begins[word]
            at, word = at[open_], word[open_]
        if not found:
            return [np.zeros(0, np.int32) for _ in words]
        word, stop, start, key = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(stop)
        word, stop, start, key = word[order], stop[order], start[order], key[order]
        lengths = np.where(key >= 0, 1, stop - start)
        position = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.int32)
        ids[position[key >= 0]] = self.ids[key[key >= 0]]
        for k in np.flatnonzero(key < 0):
            ids[position[k] : position[k] + lengths[k]] = self.byte_ids[data[start[k] : stop[k]]]
        return np.split(ids, np.cumsum(np.bincount(word, lengths, len(words)).astype(np.int64))[:-1])

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.pieces[i] for i in ids]).decode("utf-8", "replace")[1:]


class PieceEncoder:
    """Encodes texts word by word, each distinct word once as long as it is remembered."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        known = self._known
        words = [_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = list({w for text in words for w in text if w not in known})
        for word, ids in zip(new, self._model.encode_words(new) if new else [], strict=True):
            known[word] = ids.tobytes()
        return [b"".join([known[w] for w in text]) for text in words]


def piece_ids(text: Column, model: PieceModel) -> Column:
    """The ids of a text's pieces (array<int>); a NULL or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in slices(batches):
            packed = encoder.encode(texts.to_pylist())
            offsets = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def text_of_pieces(ids: Column, model: PieceModel) -> Column:
    """The text that piece ids stand for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in slices(batches):
            yield pa.array([model.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())

    return decode(ids)


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    model = PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), piece_ids(F.col("text"), model).alias("piece_ids"))
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").alias("n_pieces"),
        (text_of_pieces(F.col("piece_ids"), model) == F.col("text")).alias("restored"),
    )

"""Packs token sequences of uneven length into training sequences of one length.

Vector bin packing: every sequence has three limits at once (tokens, segments and tokens that bear loss).
The next segment is the one whose demands, weighted by what is left of each limit, have the largest dot
product; it prefers segments that use up what the sequence has most of.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reviewlens.llm.slices import slices
from reviewlens.llm.tokens import DEFAULT_FILE, END_ID, TextEncoder
from reviewlens.sources.tables import table_path

#: Tokens in a training sequence.
SEQUENCE = 2048
#: Segments that wait in a task for a place, at most; sequences are closed as more arrive.
WAITING = 4096


@dataclass(frozen=True)
class Limits:
    tokens: int = SEQUENCE
    segments: int = 256
    loss_tokens: int = SEQUENCE


#: Texts may be as short as their end token, so their number needs no limit of its own.
TEXT_LIMITS = Limits(segments=SEQUENCE)


@dataclass
class _Segment:
    example: object
    start: int
    ids: bytes
    loss: bytes | None  # one byte a token; None: every token bears loss

    def __len__(self) -> int:
        return len(self.ids) // 4

    def loss_tokens(self) -> int:
        return len(self) if self.loss is None else len(self.loss) - self.loss.count(0)

    def cut(self, at: int) -> tuple[_Segment, _Segment]:
        loss = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return (
            _Segment(self.example, self.start, self.ids[: 4 * at], loss[0]),
            _Segment(self.example, self.start + at, self.ids[4 * at :], loss[1]),
        )

    def longest_within(self, tokens: int, loss_tokens: int) -> int:
        """How many leading tokens fit."""
        if self.loss is None:
            return min(len(self), tokens, loss_tokens)
        bears = np.frombuffer(self.loss, np.uint8) != 0
        return min(len(self), tokens, int(np.searchsorted(np.cumsum(bears), loss_tokens, side="right")))


class Packer:
    """Packs a stream of examples; keeps at most ``WAITING`` segments and the sequence being filled."""

    def __init__(self, limits: Limits, cut: bool, first_id: int = 0):
        self._limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self._cut, self._next_id = cut, first_id
        self._segments: list[_Segment] = []
        self._demands = np.zeros((0, 3))

    def add(self, segments: Iterable[_Segment]) -> Iterator[tuple[_Segment, int, int]]:
        """Takes segments in; yields (segment, sequence, offset) of the sequences closed to make room."""
        tokens, _, loss = (int(x) for x in self._limits)
        for segment in segments:
            while len(segment) > tokens or segment.loss_tokens() > loss:
                head, segment = segment.cut(max(1, segment.longest_within(tokens, loss)))
                if len(head) == tokens:
                    yield head, self._take_id(), 0
                else:
                    self._segments.append(head)
            if len(segment):
                self._segments.append(segment)
            if len(self._segments) >= WAITING:
                yield from self._close(WAITING // 2)

    def finish(self) -> Iterator[tuple[_Segment, int, int]]:
        yield from self._close(0)

    def _take_id(self) -> int:
        self._next_id += 1
        return self._next_id - 1

    def _close(self, keep: int) -> Iterator[tuple[_Segment, int, int]]:
        waiting = self._segments
        demands = np.array([(len(s), 1, s.loss_tokens()) for s in waiting], np.float64).reshape(-1, 3)
        alive = np.ones(len(waiting), bool)
        left = len(waiting)
        weights = demands.mean(axis=0) / self._limits**2 if left else None
        while left > keep:
            room, sequence, offset = self._limits.copy(), self._take_id(), 0
            if self._cut:
                # The last tokens of a task fill sequences of a power of two, which need no padding.
                rest = int(demands[alive, 0].sum())
                if rest < room[0]:
                    room[0] = 1 << (rest.bit_length() - 1)
            while left and room.min() > 0:
                fits = alive & (demands <= room).all(axis=1)
                if fits.any():
                    k = int(np.where(fits, demands @ (weights * room), -1.0).argmax())
                    segment = waiting[k]
                    alive[k] = False
                    left -= 1
                elif self._cut:
                    k = int(np.where(alive, demands[:, 0], -1.0).argmax())
                    at = waiting[k].longest_within(int(room[0]), int(room[2]))
                    if not 0 < at < len(waiting[k]):
                        break
                    segment, waiting[k] = waiting[k].cut(at)
                    demands[k] = len(waiting[k]), 1, waiting[k].loss_tokens()
                else:
                    break
                yield segment, sequence, offset
                offset += len(segment)
                room -= (len(segment), 1, segment.loss_tokens())
        self._segments = [s for s, there in zip(waiting, alive, strict=True) if there]


def pack(examples: DataFrame, example: str, ids: str, loss: str | None = None, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """One row per segment: ``example``, ``start``, ``input_ids``, ``loss_mask``, ``example_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds packed little-endian 32-bit token ids, ``loss`` one byte per token (0: no loss; NULL or no
    column: all tokens bear loss). With ``cut``, segments are cut to fill sequences exactly; without it, only
    examples over a limit are cut. Examples without tokens have no segment; equal or repeated examples are
    packed once each; a NULL ``example`` stays NULL. Each task packs the rows it reads, so nothing is
    shuffled; ``sequence_id`` is unique over all tasks.
    """
    chosen = examples.select(
        F.col(example).alias("example"),
        F.col(ids).cast("binary").alias("ids"),
        (F.lit(None) if loss is None else F.col(loss)).cast("binary").alias("loss"),
    )
    return _packed(chosen, limits, cut, None)


def _packed(examples: DataFrame, limits: Limits, cut: bool, encoder: Callable[[], TextEncoder] | None) -> DataFrame:
    """``examples`` has the columns example, ids and loss; with an ``encoder``, example and text."""
    schema = (
        f"example {examples.schema['example'].dataType.simpleString()}, start long, input_ids binary, loss_mask binary,"
        " example_tokens long, sequence_id long, offset long"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = encoder and encoder().encode
        end = END_ID.to_bytes(4, "little")
        for batch in slices(batches):
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                yield (row[0], encode(row[1]) + end, None) if encode else row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut, TaskContext.get().partitionId() << 36)
        segments = (_Segment((key, len(ids) // 4), 0, ids, loss) for key, ids, loss in read(batches) if ids)
        yield from _rows(chain(packer.add(segments), packer.finish()), kind)

    kind = to_arrow_type(examples.schema["example"].dataType)
    return examples.mapInArrow(run, schema)


def _rows(placed: Iterator[tuple[_Segment, int, int]], kind: pa.DataType, size: int = 1024) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        types = (kind, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ("example", "start", "input_ids", "loss_mask", "example_tokens", "sequence_id", "offset")
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], list(names))

    for segment, sequence, offset in placed:
        key, tokens = segment.example
        rows.append((key, segment.start, segment.ids, segment.loss, tokens, sequence, offset))
        if len(rows) >= size:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack_texts(docs: DataFrame, text: Column, key: str = "doc_id", limits: Limits = TEXT_LIMITS, tokenizer: str | None = None) -> DataFrame:
    """Segments of whole texts, each closed by an end token; every token bears loss."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    examples = docs.select(F.col(key).alias("example"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    return _packed(examples, limits, True, partial(TextEncoder, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each segment's ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_texts(docs, F.col("text")).select(
        F.col("example").alias("doc_id"),
        "start",
        F.expr("octet_length(input_ids) div 4").alias("length"),
        F.crc32("input_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )

"""What conversations share from their first turn on, as a prefix tree.

Conversations are sorted by their turns, so that those that begin alike stand together, and dealt to tasks in
ranges. A task takes them in shards of bounded size. A shard's tree is written as balanced parentheses; blocks
that know their smallest excess find where a node closes, so that sums over a subtree are differences of running
sums. Only nodes on the border of two shards are in both: they are marked, and merged by adding up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.ranges import in_ranges
from reviewlens.sources.sinks import fresh_dir, write_parquet

#: Turns and conversations in a shard, together. A longer conversation is a shard of its own.
SHARD = 1 << 17
#: Parentheses in a block.
BLOCK = 64
#: Bytes that stand for a turn.
DIGEST = 16
_NONE = np.iinfo(np.int64).max
_NODES = (
    "shard bigint, path binary, above binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,"
    " n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary, ends_sha256 string"
)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (array of digest and number of words) from one row per turn.

    Turns follow the column ``turn``, NULL first, then role and the first 32 characters of the text. A NULL role
    or text counts as empty. A repeated row is a turn of its own. Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.left(text, F.lit(32)).alias("beginning"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    grouped = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns"))


def _scan(values: np.ndarray, start: np.ndarray, end: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """First place from ``start`` on, before ``end``, whose value is at most ``goal``; -1 if there is none."""
    found, at = np.full(len(start), -1), start.copy()
    todo = np.flatnonzero(at < end)
    while len(todo):
        hit = values[at[todo]] <= goal[todo]
        found[todo[hit]] = at[todo[hit]]
        todo = todo[~hit]
        at[todo] += 1
        todo = todo[at[todo] < end[todo]]
    return found


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses at ``opens`` close; ``excess`` is the running sum of +1 and -1."""
    goal = excess[opens] - 1
    values = np.full(-(-len(excess) // BLOCK) * BLOCK, _NONE)
    values[: len(excess)] = excess
    lowest = [values.reshape(-1, BLOCK).min(axis=1)]
    while len(lowest[-1]) > 1:
        pairs = np.append(lowest[-1], _NONE) if len(lowest[-1]) % 2 else lowest[-1]
        lowest.append(pairs.reshape(-1, 2).min(axis=1))
    found = _scan(values, opens + 1, (opens // BLOCK + 1) * BLOCK, goal)
    todo = np.flatnonzero(found < 0)
    at, goal = opens[todo] // BLOCK, goal[todo]
    place, level = np.full(len(todo), -1), np.zeros(len(todo), np.int64)
    for k, low in enumerate(lowest[:-1]):  # up, until the blocks to the right go low enough
        right = np.minimum(at + 1, len(low) - 1)
        hit = (place < 0) & (at % 2 == 0) & (right > at) & (low[right] <= goal)
        place[hit], level[hit] = right[hit], k
        at //= 2
    for k in range(len(lowest) - 1, 0, -1):  # and down again to the first such block
        down = np.flatnonzero(level >= k)
        left = 2 * place[down]
        place[down] = np.where(lowest[k - 1][left] <= goal[down], left, left + 1)
    found[todo] = _scan(values, place * BLOCK, (place + 1) * BLOCK, goal)
    return found


def _smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest value of each range, from minima over spans of powers of two."""
    level = np.frexp((end - start).astype(np.float64))[1] - 1
    out, low = np.empty(len(start), np.int64), values
    for k in range(int(level.max()) + 1):
        here = level == k
        out[here] = np.minimum(low[start[here]], low[end[here] - (1 << k)])
        low = np.minimum(low[: -(1 << k)], low[1 << k :]) if len(low) > 1 << k else low
    return out


def _common(a: bytes, b: bytes) -> int:
    """Turns that two conversations have in common from the start."""
    n = min(len(a), len(b)) // DIGEST
    same = (np.frombuffer(a, "V16", n) == np.frombuffer(b, "V16", n)) if n else np.zeros(0, bool)
    return n if same.all() else int(same.argmin())


@dataclass
class _Shard:
    """Some conversations in order, and the one after them if there is one."""

    number: int
    ids: np.ndarray
    paths: list[bytes]
    words: list[np.ndarray]
    following: bytes | None

    def nodes(self) -> pa.RecordBatch:
        sizes = np.array([len(p) // DIGEST for p in self.paths])
        common = np.array([0, *(_common(a, b) for a, b in zip(self.paths, self.paths[1:], strict=False))])
        new = sizes - common
        last = np.cumsum(new)  # the node at which each conversation ends; node 0 is the root
        count = int(last[-1]) + 1
        depth = np.concatenate([[0], np.arange(1, count) - np.repeat(last - new - common, new)])
        words = np.concatenate([[0], *(w[c:] for w, c in zip(self.words, common, strict=True))]).astype(np.int64)

        # A node opens after as many parentheses as there are nodes before it, and those of them that are closed.
        opens = 2 * np.arange(count) - depth
        steps = np.full(2 * count, -1)
        steps[opens] = 1
        excess = np.cumsum(steps)
        closes = find_close(excess, opens)
        node = np.arange(count)
        end = (closes + 1 + excess[closes]) // 2  # nodes opened until then

        # Nodes that go on in the next shard are counted there, and here only for their conversations.
        goes_on = np.zeros(count, bool)
        if self.following is not None:
            shared = _common(self.paths[-1], self.following)
            on_last_path = np.zeros(int(depth.max()) + 1, np.int64)
            np.maximum.at(on_last_path, depth, node)
            goes_on[on_last_path[: shared + 1]] = True
        is_open = goes_on.copy()
        is_open[: sizes[0] + 1] = True  # these may have begun in an earlier shard

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[end] - total[node]

        ending = np.bincount(last, minlength=count)
        convs = below(ending)
        leaf = np.zeros(2 * count + 1, np.int64)
        leaf[opens + 1] = (steps[opens + 1] == -1) & ~goes_on
        leaves = np.cumsum(leaf)
        by_depth = np.sort(depth * count + node)
        parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + node) - 1] % count
        parent[0] = 0
        first = np.full(count, _NONE)
        np.minimum.at(first, last, self.ids)
        conv_id = _smallest(first, node, end)

        names = self._names(sizes[0], on_last_path[: shared + 1] if self.following is not None else node[:0])
        path = [names.get(k) for k in np.flatnonzero(is_open).tolist()]
        slot = np.cumsum(is_open) - 1
        known = pa.array(path, pa.binary())
        ends, digests = self._ends(ending, is_open)
        root = node == 0
        columns = [
            pa.array(np.full(count, self.number)),
            known.take(pa.array(slot, mask=~is_open)),
            known.take(pa.array(slot[parent], mask=root | ~is_open[parent])),
            pa.array(conv_id),
            pa.array(depth),
            pa.array(conv_id[parent], mask=root),
            pa.array(convs),
            pa.array(np.bincount(parent[1:], ~goes_on[1:], count).astype(np.int64)),
            pa.array(leaves[closes] - leaves[opens]),
            pa.array(below(convs * words) - below(np.where(goes_on, 0, words))),
            pa.array(ends, pa.binary()),
            pa.array(digests, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _NODES.split(", ")])

    def _names(self, first_size: int, on_last_path: np.ndarray) -> dict[int, bytes]:
        """What border nodes are called in every shard: a digest of the turns that lead to them."""
        out = {}
        for path, places in ((self.paths[0], range(first_size + 1)), (self.paths[-1], on_last_path.tolist())):
            digest = hashlib.md5(usedforsecurity=False)
            for k, place in enumerate(places):
                digest.update(path[(k - 1) * DIGEST : k * DIGEST] if k else b"")
                out[place] = digest.digest()
        return out

    def _ends(self, ending: np.ndarray, is_open: np.ndarray) -> tuple[list[bytes | None], list[str | None]]:
        """Conversations that end at each node: their ids for border nodes, the ids' digest for others."""
        ends: list[bytes | None] = [None] * len(ending)
        digests: list[str | None] = [None if o else _EMPTY for o in is_open.tolist()]
        at = 0
        for k in np.flatnonzero(ending).tolist():
            ids = ",".join(map(str, self.ids[at : at + ending[k]].tolist())).encode()
            at += int(ending[k])
            if is_open[k]:
                ends[k] = ids
            else:
                digests[k] = hashlib.sha256(ids).hexdigest()
        return ends, digests


_EMPTY = hashlib.sha256().hexdigest()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, paths, words, size, number = [], [], [], 0, None
    for batch in batches:
        for range_, ahead, key, path, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if number is None:
                number = range_ << 32
            if paths and (ahead or size >= SHARD):
                yield _Shard(number, np.array(ids), paths, words, path).nodes()
                ids, paths, words, size, number = [], [], [], 0, number + 1
            if ahead:
                continue
            ids.append(key)
            paths.append(path)
            words.append(np.array(counts, np.int64))
            size += len(counts) + 1
    if paths:
        yield _Shard(number, np.array(ids), paths, words, None).nodes()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each path, which come in order and in parts."""
    path, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    for batch in batches:
        for new, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if new == path:
                digest.update(b"," + ids)
                continue
            if path is not None:
                yield row()
            path, digest = new, hashlib.sha256(ids)
    if path is not None:
        yield row()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of conversations (``conv_id``, ``turns`` as by ``conversation_turns``).

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``, its number of turns;
    the root has none. ``n_convs``, ``n_children`` and ``n_leaves`` count conversations, children and the
    childless nodes in its subtree. ``saved_tokens`` adds up, over its subtree, the words that need not be read
    again: those of each node's last turn, for every conversation but one. ``ends_sha256`` is the digest of the ids
    of all conversations that end there, ascending. Without conversations there is no node.
    """
    spark = conversations.sparkSession
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    stored = write_parquet(conversations.select("conv_id", path.alias("path"), F.col("turns.words").alias("words")), fresh_dir(spark, "paths"))
    ordered = in_ranges(stored, "path", "conv_id").sortWithinPartitions("ahead", "path", "conv_id")
    nodes = ordered.select("range", "ahead", "conv_id", "path", "words").mapInArrow(_shards, _NODES)
    nodes = write_parquet(nodes, fresh_dir(spark, "nodes"))

    border = nodes.where("path IS NOT NULL")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = border.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"), *sums)
    ends = border.where("ends IS NOT NULL").select("path", "ends", "shard").repartition("path").sortWithinPartitions("path", "shard")
    ends = ends.select("path", "ends").mapInArrow(_digests, "path binary, ends_sha256 string")
    names = merged.select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    spine = merged.join(ends, "path", "left").join(names, "above", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), *counts, F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    )
    # Looked up by shard, as half of all nodes may be children of one border node.
    by_shard = border.select("shard", F.col("path").alias("above")).join(names, "above")
    inner = nodes.where("path IS NULL").join(by_shard, ["shard", "above"], "left").select(
        "conv_id", "depth", F.coalesce("parent", "parent_conv_id").alias("parent_conv_id"), *counts, "ends_sha256"
    )
    return spine.union(inner)

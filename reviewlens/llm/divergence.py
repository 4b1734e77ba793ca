"""How the words of each source differ from those of other sources in the same language.

Each task counts terms in memory until its block is full, and gives the block out sorted by term. Spark deals the
blocks' terms to shards by hash and merges the sorted runs; a pass over each shard adds up equal terms. Sources are
compared by sums over all terms. Most terms are missing in most sources, so the sums start from what they would be
without any term; counts present in one source, then in both, correct them as they stream by.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.wordhash import text_parts
from reviewlens.sources.sinks import fresh_dir, write_parquet
from reviewlens.sources.tables import table_path

#: Counters that fill a block.
BLOCK = 1 << 19
#: Pairs of sources that are compared at a time.
PAIRS = 1 << 20
#: Documents of a language that must hold a term.
LEAST_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Shares are whole numbers of so many parts.
PARTS = 10**9
# Letters A to Z in lower case, and all characters beyond ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_RUN = "lang binary, source binary, term binary, n bigint, docs bigint"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each term by language and source, in sorted runs; the term '' stands for the source itself."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    size = 0

    def run() -> Iterator[pa.RecordBatch]:
        langs, sources, terms, ns, held = [], [], [], [], []
        for (lang, source), found in counts.items():
            langs += [lang] * len(found)
            sources += [source] * len(found)
            terms += found.keys()
            ns += found.values()
            held += map(docs[lang, source].__getitem__, found)
        columns = [*(pa.array(c, pa.binary()) for c in (langs, sources, terms)), *(pa.array(c, pa.int64()) for c in (ns, held))]
        table = pa.table(columns, ["lang", "source", "term", "n", "docs"])
        yield from table.sort_by([(c, "ascending") for c in ("term", "lang", "source")]).combine_chunks().to_batches(50_000)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            group = lang.as_py(), source.as_py()
            found, distinct = counts[group], {b""}
            size -= len(found)
            found[b""] += 0
            for part in text_parts(text.as_py().lower()):
                terms = _TERM.findall(part)
                found.update(terms)
                distinct.update(terms)
            docs[group].update(distinct)
            size += len(found)
            if size >= BLOCK:
                yield from run()
                size = 0
    if counts:
        yield from run()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept term of a language with its counts by source, from runs sorted by term, language and source."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not len(table):
            continue
        new_term = _changes(table["term"]) | _changes(table["lang"])
        starts = np.flatnonzero(new_term | _changes(table["source"]))
        sums = [pa.array(np.add.reduceat(table[c].to_numpy(), starts)) for c in ("n", "docs")]
        rows = pa.RecordBatch.from_arrays([*(table[c].take(pa.array(starts)).combine_chunks() for c in ("lang", "source", "term")), *sums], table.column_names)
        terms = np.flatnonzero(new_term[starts])
        rest = rows.slice(terms[-1])  # the last term may go on
        if len(terms) > 1:
            yield _postings(rows.slice(0, terms[-1]), terms[:-1])
    if rest is not None:
        yield _postings(rest, np.zeros(1, np.int64))


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([[True], pc.not_equal(column[1:], column[:-1]).to_numpy()])


def _postings(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
    kept = np.add.reduceat(rows["docs"].to_numpy(), starts) >= LEAST_DOCS
    kept |= pc.equal(rows["term"].take(pa.array(starts)), b"").to_numpy(zero_copy_only=False)
    sizes = np.diff(np.append(starts, len(rows)))
    entries = rows.filter(pa.array(np.repeat(kept, sizes)))
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes[kept])]).astype(np.int32))
    first = rows.take(pa.array(starts[kept]))
    lists = (pa.ListArray.from_arrays(offsets, entries[c]) for c in ("source", "n"))
    return pa.RecordBatch.from_arrays([first["lang"], first["term"], *lists], ["lang", "term", "sources", "counts"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``sources`` and ``counts`` (arrays) of all terms in at least 3 documents of a language.

    ``docs`` has the columns ``lang``, ``source`` and ``text``; NULL counts as ''. A term is a run of letters, A-Z
    in lower case, and characters beyond ASCII. The term '' lists all sources of a language, with counts of 0.
    Repeated rows count each. All but the counts are binary.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")))
    runs = rows.mapInArrow(_blocks, _RUN).repartition("term", "lang").sortWithinPartitions("term", "lang", "source")
    return runs.mapInArrow(_merged, "lang binary, term binary, sources array<binary>, counts array<bigint>")


@dataclass
class _Groups:
    """All sources by language: how many words they have, and how many terms their language keeps."""

    index: dict[tuple[bytes, bytes], int]
    totals: np.ndarray  # what counts are divided by
    terms: np.ndarray
    begin: np.ndarray  # the first source of the same language
    size: np.ndarray

    def find(self, langs: pa.Array, sources: pa.Array) -> np.ndarray:
        langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
        pairs = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        distinct, place = np.unique(pairs, return_inverse=True)
        names = langs.dictionary.to_pylist(), sources.dictionary.to_pylist()
        ids = [self.index[names[0][p // len(names[1])], names[1][p % len(names[1])]] for p in distinct.tolist()]
        return np.array(ids, np.int64)[place]

    def share(self, count: np.ndarray, group: np.ndarray) -> np.ndarray:
        """1 + floor(PARTS * (count + 1) / total), in two steps that stay within 64 bits."""
        whole, left = np.divmod((count + 1) * 10**5, self.totals[group])
        return 1 + whole * 10**4 + left * 10**4 // self.totals[group]

    def differences(self, group: np.ndarray, other: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        pairs, place = np.unique(group * len(self.totals) + other, return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, value)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "value"])


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _partners(begin: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with each of its partners ``begin`` to ``begin + size``, about PAIRS at a time."""
    total = np.cumsum(size)
    at = 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, side="right")))
        row = np.repeat(np.arange(at, to), size[at:to])
        yield row, np.arange(len(row)) - np.repeat(total[at:to] - size[at:to] - (total[at - 1] if at else 0), size[at:to]) + begin[row]
        at = to


def _pair_sums(counts: DataFrame, groups: _Groups) -> DataFrame:
    """``pair`` (number of a source times their number, plus that of the other) and parts of its ``value``."""

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Terms by their count in one source, as if no other source had them; a count of 0 stands for the source.
        for batch in batches:
            group = groups.find(batch["lang"], batch["source"])
            n, terms = batch["n"].to_numpy(), batch["terms"].to_numpy()
            p, none = groups.share(n, group), groups.share(np.zeros_like(n), group)
            for row, other in _partners(groups.begin[group], groups.size[group]):
                row, other = row[other != group[row]], other[other != group[row]]
                q = groups.share(np.zeros_like(other), other)
                start = np.where(n[row] == 0, groups.terms[other] * _apart(none[row], q), 0)
                yield groups.differences(group[row], other, start + terms[row] * (_apart(p[row], q) - _apart(none[row], q)))
                yield groups.differences(other, group[row], terms[row] * (_apart(q, p[row]) - _apart(q, none[row])))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Terms that two sources share were taken as missing in one of them each time.
        for batch in batches:
            size = pc.list_value_length(batch["counts"]).to_numpy().astype(np.int64)
            group = groups.find(batch["lang"].take(pa.array(np.repeat(np.arange(len(size)), size))), batch["sources"].flatten())
            n = batch["counts"].flatten().to_numpy()
            p, none = groups.share(n, group), groups.share(np.zeros_like(n), group)
            for row, other in _partners(np.repeat(np.cumsum(size) - size, size), np.repeat(size, size)):
                row, other = row[other != row], other[other != row]
                value = _apart(p[row], p[other]) - _apart(p[row], none[other]) - _apart(none[row], p[other]) + _apart(none[row], none[other])
                yield groups.differences(group[row], group[other], value)

    posted = counts.select("lang", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    by_count = posted.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    shared = counts.where("term <> X'' AND size(sources) > 1").select("lang", "sources", "counts")
    sums = by_count.mapInArrow(one, "pair bigint, value bigint").union(shared.mapInArrow(both, "pair bigint, value bigint"))
    return sums.groupBy("pair").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("bigint").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    The share p of a term is 1 + floor(10^9 (count + 1) / (words + terms)), over the terms that ``term_counts``
    keeps. Part ``pair`` compares a source with every other one (``item``) of its language by the sum of
    floor((p - q)^2 / q) over all terms; it is 0 if the language keeps none. Part ``term`` lists the terms that a
    source has more often than its language, at most ``top_terms``. Larger values rank first, then smaller items.
    A language with one source has no pairs. The driver holds one row for each source, as results have one for
    each two of them.
    """
    spark = docs.sparkSession
    counts = write_parquet(term_counts(docs), fresh_dir(spark, "term-counts"))
    posted = counts.select("lang", "term", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    words = posted.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    terms = counts.where("term <> X''").groupBy("lang").agg(F.count("*").alias("terms"))
    found = words.join(terms, "lang", "left").na.fill(0, ["terms"]).select("lang", "source", "words", "terms").collect()
    found = sorted((bytes(r.lang), bytes(r.source), r.words, r.terms) for r in found)
    by_lang = Counter(r[0] for r in found)
    in_lang = Counter()
    for lang, _, n, _ in found:
        in_lang[lang] += n
    first = {lang: k for k, (lang, *_) in reversed(list(enumerate(found)))}
    groups = _Groups(
        {r[:2]: k for k, r in enumerate(found)},
        np.array([max(1, r[2] + r[3]) for r in found], np.int64),
        np.array([r[3] for r in found], np.int64),
        np.array([first[r[0]] for r in found], np.int64),
        np.array([by_lang[r[0]] for r in found], np.int64),
    )
    rows = [(k, lang, source, n + v, in_lang[lang] + v) for k, (lang, source, n, v) in enumerate(found)]
    names = spark.createDataFrame(rows, "number bigint, lang binary, source binary, total bigint, lang_total bigint")

    pairs = _pair_sums(counts, groups).select(F.expr(f"pair div {max(1, len(found))}").alias("number"), (F.col("pair") % max(1, len(found))).alias("other"), "value")
    pairs = pairs.join(names, "number").join(names.select(F.col("number").alias("other"), F.col("source").alias("item")), "other")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))

    in_all = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)
    own = counts.where("term <> X''").select("lang", "term", in_all.alias("all"), F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    shares = own.join(names, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("all", "lang_total").alias("q"))
    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.union(above).select(
        F.col("lang").cast("string"), F.col("source").cast("string"), "part", F.col("item").cast("string"), "value", "rank"
    )


def _share(count: str, total: str) -> F.Column:
    return F.expr(f"1 + CAST({count} + 1 AS DECIMAL(20, 0)) * {PARTS} div {total}")


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of ``documents`` apart within each language."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))

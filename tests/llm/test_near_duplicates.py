import random

import numpy as np
import xxhash

from reviewlens.llm import simhash
from reviewlens.llm.components import connected_components


def _plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + 4]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints():
    for text in ("", " \n", "A", "a b c", "a b c d", "A b  c d\te É x x", "x " * 30):
        assert simhash.fingerprint_text(text) == _plain_fingerprint(text)


def test_bit_slices_give_all_distances():
    draw = np.random.default_rng(0)
    for n in (1, 3, 64, 65, 300):
        prints = draw.integers(0, 1 << 63, max(1, n // 9), np.uint64)[draw.integers(0, max(1, n // 9), n)]
        for _ in range(4):
            prints = prints ^ (np.uint64(1) << draw.integers(0, 64, n, np.uint64))
        distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
        for radius in (0, 1, 3, 4, 7):
            bits = np.unpackbits(simhash.within_radius(prints, radius).view(np.uint8), axis=1, bitorder="little")
            assert (bits[:, :n].astype(bool) == (distance <= radius)).all()


def test_groups_equal_brute_force_also_in_tiles(spark, odd_docs, monkeypatch):
    draw = random.Random(4)
    rows, words = [], [f"w{i}" for i in range(400)]
    for i in range(300):
        text = list(words)
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(400)] = f"new{draw.randrange(50)}"
        rows.append((i + 10, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    plain = [(r.doc_id, simhash.fingerprint_text(r.text or "")) for r in docs.collect()]
    prints = sorted({p for _, p in plain})
    root = _roots(prints, [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4])
    first = {}
    for i, p in plain:
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    expected = sorted(((i, first.get(root[p])) for i, p in plain), key=str)
    assert len(set(root.values())) < len(prints)
    for tile in (2048, 20):
        monkeypatch.setattr(simhash, "TILE", tile)
        assert sorted(((r.id, r.component) for r in simhash.near_duplicates(docs).collect()), key=str) == expected


def test_one_of_each_group_stays_whole(odd_docs, no_docs):
    kept = simhash.one_of_each(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert simhash.one_of_each(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    whole = [x for x in links if None not in x]
    assert {r.node: r.root for r in found.collect()} == _roots({n for x in whole for n in x}, whole)
    assert found.count() == found.select("node").distinct().count()
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

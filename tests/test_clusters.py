"""Near-duplicate clusters against a brute-force union-find over all pairs."""

from reviewlens.operators.clusters import near_duplicate_clusters

BASE = "the sourdough was fresh and the staff were kind to us "  # 55 characters


def _brute(keys: dict[int, str], min_prefix: int) -> dict[int, tuple[int, int]]:
    parent = {i: i for i in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(keys)
    for a in ids:
        for b in ids:
            ka, kb = keys[a], keys[b]
            if ka == kb or (len(ka) >= min_prefix and kb.startswith(ka)):
                parent[find(b)] = find(a)
    groups: dict[int, list[int]] = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_clusters_match_all_pairs(spark):
    # Made-up review texts: copies, chains of extensions, short texts that only match exactly.
    texts = [
        BASE, BASE + "again", BASE + "again and again", BASE + "b", "short one", "short one", "short",
        "short one more", "x" * 39, "x" * 39 + "y", "x" * 40, "x" * 40 + "z", "x" * 41, "zzz unique text",
        BASE[:-1], "a" * 60, "a" * 60, "a" * 45 + "b" * 20, "a" * 45,
    ]
    keys = {i + 1: t for i, t in enumerate(texts)}
    df = spark.createDataFrame(list(keys.items()), "id long, k string")
    for parts in (1, 3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in near_duplicate_clusters(df, "id", "k").collect()}
        assert got == _brute(keys, 40)
    spark.conf.set("spark.sql.shuffle.partitions", "8")

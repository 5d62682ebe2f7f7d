import random
from itertools import combinations

import numpy as np
import xxhash

from nftlens.llm import simhash
from tests.llm.builders import documents
from tests.test_components import union_find


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_classes(spark):
    rng = random.Random(1)
    vocab = [f"word{i}" for i in range(300)]
    texts = [None, "", " \n ", "One two", "ONE  two", "é É x y z"]
    for _ in range(12):
        base = [rng.choice(vocab) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(6):
            edited = list(base)
            edited[rng.randrange(400)] = "other"
            texts.append(" ".join(edited))
    texts.append(" ".join(rng.choice(vocab) for _ in range(20_000)))
    df = documents(spark, texts)
    df = df.unionByName(df.limit(3))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    comp = {i: i for i in range(len(texts))} | union_find(links)
    rows = simhash.near_duplicate_classes(df).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", comp[r.doc_id])
    kept = simhash.keep_one_per_class(df.withColumn("row", df.text).withColumn("fingerprint", df.lang))
    assert kept.columns == df.columns + ["row", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(comp.values()))


def test_trie_join_finds_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = int(rng.integers(0, 1 << 63))
    values = {base ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 64, (400, 3))}
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = [tuple(sorted(r)) for r in simhash.near_fingerprints(df).collect()]
    want = {tuple(sorted(p)) for p in combinations(values, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 2}
    assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    df = documents(spark, ["x"]).where("false")
    assert simhash.near_duplicate_classes(df).count() == 0
    assert simhash.keep_one_per_class(df).count() == 0

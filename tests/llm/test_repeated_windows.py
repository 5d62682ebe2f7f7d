import random
from collections import Counter

from nftlens.llm import repeated_windows
from tests.llm.builders import documents


def test_against_brute_force(spark):
    rng = random.Random(9)
    fresh = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    shared, other = fresh(400), fresh(210)
    texts = [None, "", fresh(199), fresh(5000), "x" * 600, "ab" * 300, other, other[:190], fresh(20_000)]
    for i in range(25):
        a, b = sorted(rng.randrange(401) for _ in range(2))
        texts.append(fresh(rng.randrange(300)) + shared[a:b] + fresh(rng.randrange(300)))
        edited = list(shared)
        edited[rng.randrange(400)] = "Z"
        texts.append("".join(edited) + (other if i % 5 == 0 else ""))
    texts += [texts[3]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    rows = repeated_windows.without_repeats(documents(spark, texts).withColumn("row", repeated_windows.F.lit("r"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        d = data[r.doc_id]
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        assert bytes(r.kept) == bytes(c for c, g in zip(d, gone) if not g), r.doc_id
        assert r.n_bytes == len(d)
        assert sum(s.end - s.start for s in r.spans) == sum(gone)
        assert len(r.spans) == sum(g and not p for g, p in zip(gone, [False, *gone]))


def test_empty_table(spark):
    assert repeated_windows.without_repeats(documents(spark, ["x"]).where("false")).count() == 0

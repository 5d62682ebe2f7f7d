import random
import re

import numpy as np

from nftlens.llm import decontaminate
from tests.llm.builders import documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    w = words(text)
    hit, found = [False] * len(w), set()
    for item, t in items:
        iw = words(t)
        n = min(13, len(iw))
        for p in {tuple(iw[i : i + n]) for i in range(len(iw) - n + 1)} if iw else ():
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) == p:
                    hit[i : i + n] = [True] * n
                    found.add(str(item))
    return len(w), sum(hit), sorted(found), any(hit) and 20 * sum(hit) >= len(w)


def test_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 60)
    rng = random.Random(3)
    vocab = [f"w{i}é" for i in range(12)]
    text = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    items = [(i, text(rng.randrange(15, 40))) for i in range(12)] + [(90, "Two words"), (91, ""), (92, None), (93, "--"), (3, "W1é, w2é!")]
    items.append((95, items[0][1]))
    texts = [None, "", "two-WORDS", "two words two words", "two", items[0][1], text(5000)]
    for _ in range(40):
        passage = words(rng.choice(items[:12])[1])
        a = rng.randrange(len(passage))
        texts.append(". ".join([text(rng.randrange(0, 300)), " ".join(passage[a : a + 16]), "zzz", text(rng.randrange(0, 300))]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    df = documents(spark, texts).withColumn("found", decontaminate.F.lit(1)).withColumn("items", decontaminate.F.lit("x"))
    rows = decontaminate.contamination(df, bench).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == brute(texts[r.doc_id], items), texts[r.doc_id]
        assert all(a.end <= b.start for a, b in zip(r.spans, r.spans[1:]))
    kept = decontaminate.drop_contaminated(df, bench)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.contaminated}


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    seq = rng.integers(1, 4, 500)
    phrases = np.array([[0, 1, 2], [3, 3, 3], [1, 2, 1]])
    which, place = decontaminate.FMIndex(seq).find(phrases, np.array([2, 3, 3]))
    got = set(zip(which.tolist(), place.tolist()))
    want = {(k, i) for k, p in enumerate([[1, 2], [3, 3, 3], [1, 2, 1]]) for i in range(500) if seq[i : i + len(p)].tolist() == p}
    assert got == want and len(which) == len(got)


def test_empty_tables(spark):
    df, bench = documents(spark, ["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination(df, bench).collect()] == [0, 0]
    assert decontaminate.drop_contaminated(df, bench).count() == 2
    assert decontaminate.contamination(df.where("false"), bench).count() == 0

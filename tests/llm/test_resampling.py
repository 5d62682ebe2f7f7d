import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from nftlens.llm import resampling
from tests.llm.builders import documents


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text, longest):
    w = words(text)
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected(docs, target, longest, percent, least):
    s, t = (Counter(crc32(f.encode()) % 10_000 for x in texts for f in features(x, longest)) for texts in ([d[1] for d in docs], target))
    S, T = s.total(), t.total()
    out = []
    for i, text in docs:
        found = [math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
                 for b in (crc32(f.encode()) % 10_000 for f in features(text, longest))]
        weight = sum(found) // len(found) if found else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    drawn = sorted((-d[4], d[0]) for d in out if d[1] >= least)
    rank = {i: r for r, (_, i) in enumerate(drawn[: percent * len(drawn) // 100], 1)}
    return sorted(tuple(d) + (rank.get(d[0]),) for d in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_counts(spark, longest):
    rng = random.Random(2)
    vocab = [f"Word{i}" for i in range(80)] + ["é", "Ünder", "x-y", "漢字", "42"]
    lines = [" ".join(rng.choices(vocab, k=rng.randrange(9))) for _ in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 14))) + rng.choice(["", "\n", "\r\n \n"]) for _ in range(150)]
    texts += [None, "", " \n\n ", "a\nb\nc\nd", "a\x00b\x7fc", " ".join(rng.choices(vocab, k=50_000))]
    target = rng.choices(lines, k=20) + [None]
    df = documents(spark, texts).withColumnRenamed("lang", "rank").withColumnRenamed("source", "score")
    rows = resampling.draw(df, documents(spark, target), percent=25, longest=longest).select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows)) == expected(list(enumerate(texts)), target, longest, 25, 20)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = documents(spark, [text] * 6, [1, 1, 1, 2, 3, None])
    rows = resampling.draw(df, df.limit(0), percent=50).collect()
    assert len(rows) == 6 and sorted(r["rank"] or 9 for r in rows) == [1, 2, 3, 9, 9, 9]
    assert len({r.score for r in rows if r.doc_id == 1}) == 1
    assert resampling.draw(df.limit(0), df).count() == 0

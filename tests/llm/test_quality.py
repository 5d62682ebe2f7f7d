import math
import random
import re
from collections import Counter

from nftlens.llm import quality
from tests.llm.builders import documents


def brute(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(grams)
    covered = {j for i, g in enumerate(grams) if seen[g] > 1 for j in range(i, i + 5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_counts_against_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a\x0bb\x1cc", "x y\nx y\n\nx y ", "🙂é #1 |<>", "a b c d e " * 3, "a a a a a a a a a a a a"]
    texts += ["".join(rng.choice("ab") + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(5, 60))) for _ in range(60)]
    texts.append(" ".join(str(rng.randrange(3000)) for _ in range(30_000)) + " q w e r t q w e r t")
    rows = quality.measured(documents(spark, texts), "doc_id").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == brute(texts[r.doc_id]), texts[r.doc_id]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500), (3, 1000), (7, 2000), (10, 2000), (11, 2000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(quality.F.col("k"), quality.F.col("n"), 0.005).alias("p")).collect()
    for r in rows:
        want = sum(math.comb(r.n, i) * 0.005**i * 0.995 ** (r.n - i) for i in range(r.k + 1)) if r.k <= r.n * 0.005 else 1
        assert abs(r.p - want) < 1e-9


def test_binomial_tail_does_not_underflow(spark):
    k, n, rate = 960, 200_000, 0.005
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log(1 - rate)
    F = quality.F
    got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), rate).alias("p")).first().p
    assert got > 0.05 and abs(got - sum(math.exp(log(i)) for i in range(k + 1))) < 1e-8


def test_small_stratum_among_many_labels_gets_cutoffs(spark):
    F = quality.F
    ids = spark.range(100_000)
    rows = ids.select(F.col("id").alias("doc_id"), F.when(F.col("id") % 20 == 0, "small").otherwise("large").alias("stratum"),
                      F.lit(False).alias("base_failed"), *[F.lit(0.01).alias(m) for m in quality.MEASURES])
    labels = ids.select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = {(r.stratum, r.measure) for r in quality.cutoffs(rows, labels).collect()}
    assert found == {(s, m) for s in ("small", "large") for m in quality.MEASURES}


def test_cutoffs_spare_clean_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    clean = lambda: " ".join(word() for _ in range(20)) + rng.choice(["", "", " #"])
    noisy = lambda: " ".join(word() + "$$$" for _ in range(20))
    texts = [clean() for _ in range(5000)] + [noisy() for _ in range(200)]
    df = documents(spark, texts).withColumn("kept", quality.F.lit(0))
    labels = spark.createDataFrame([(i, int(i < 5000)) for i in range(5200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = quality.judge(df, labels).collect()
    assert len(rows) == len(texts)
    lost = sum(not r.kept for r in rows if r.doc_id < 5000)
    assert lost <= 0.02 * 5000 and not any(r.kept for r in rows if r.doc_id >= 5000)
    # Too few labels: only the base rules reject.
    assert all(r.kept for r in quality.judge(df, labels.where("doc_id < 100")).collect())
    assert quality.judge(df.where("false"), labels).count() == 0

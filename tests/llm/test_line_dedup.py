import random
import time

from nftlens.llm import line_dedup
from tests.llm.builders import documents


def test_repeated_and_similar_lines_go(spark):
    rng = random.Random(7)
    vocab = ["".join(rng.choice("abcdeéfghij") for _ in range(rng.randrange(3, 12))) for _ in range(3000)]
    fresh = lambda n=40: " ".join(rng.choice(vocab) for _ in range(n))
    base = [fresh() for _ in range(6)]

    def variant(line):
        w = line.split()
        w[rng.randrange(len(w))] = "changed"
        return " ".join(w)

    texts, kept = [None, "", "short line\nshort line", "\n\n"], [None, "", "short line", "\n\n"]
    for i in range(60):
        own = [fresh(), fresh(8)]
        common = base[i % 6]
        first = i < 6
        texts.append("\n".join([own[0], common if first or i % 2 else variant(common), "ok", own[1]]))
        kept.append("\n".join([own[0], *([common] if first else []), *(["ok"] if i == 0 else []), own[1]]))
    long = " ".join(str(rng.randrange(10**9)) for _ in range(20_000))
    texts += [long, long + "\n" + fresh(), "漢字" * 500]
    kept += [long, texts[-2].split("\n")[1], "漢字" * 500]
    df = documents(spark, texts).coalesce(1).orderBy("doc_id").withColumn("row", line_dedup.F.lit("r")).withColumn("gone", line_dedup.F.lit(None).cast("int"))
    out = line_dedup.dedup_lines(df)
    assert out.columns == df.columns
    rows = out.collect()
    got = {r.doc_id: r.text for r in rows}
    assert len(rows) == len(texts)
    wrong = [i for i, k in enumerate(kept) if got[i] != k]
    assert len(wrong) <= 1, wrong  # banding may miss a similar pair
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    report = {r.doc_id: r for r in line_dedup.line_dedup_report(df.limit(20)).collect()}
    assert (report[0].n_lines, report[2].n_lines, report[2].n_removed) == (0, 2, 1)


def test_same_line_twice_in_one_document_and_repeated_rows(spark):
    line = "one two three four five six seven eight"
    df = documents(spark, [f"{line}\n{line}", f"{line}\nend"], [None, None]).coalesce(1)
    texts = sorted(r.text for r in line_dedup.dedup_lines(df.unionByName(df)).collect())
    assert sum(t.count(line) for t in texts) == 1 and len(texts) == 4
    assert line_dedup.dedup_lines(df.where("false")).count() == 0


def test_short_lines_go_as_exact_copies_only(spark):
    texts = ["All rights reserved.\n\none", "two\n\nAll rights reserved.", "All rights reversed.\n \n "]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts).coalesce(1).orderBy("doc_id")).collect()}
    assert got == {0: texts[0], 1: "two\n", 2: texts[2]}


def test_inserted_character_in_text_without_spaces(spark):
    rng = random.Random(5)
    line = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(200))
    texts = [line, line[:20] + "新" + line[20:]]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts).coalesce(1).orderBy("doc_id")).collect()}
    assert got == {0: line, 1: ""}


def test_links_match_brute_force_with_chains_and_unlike_lines(spark):
    # All lines share every bucket, so each similar pair has to be found there.
    F = line_dedup.F
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(8))
    lines = [" ".join(word() for _ in range(40)) for _ in range(90)]
    for _ in range(5):
        chain = [word() for _ in range(40)]
        for i in range(20):
            chain[2 * i] = word()
            lines.append(" ".join(chain))
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(F.xxhash64("line").alias("id"), "line")
    keyed = df.select("id", F.array(*[F.lit(b).cast("long") for b in range(line_dedup.BANDS)]).alias("keys"))
    got = {r.node: r.component for r in line_dedup.similar_lines(keyed, df).collect()}
    sets = {r.id: set(r.h) for r in df.select("id", line_dedup.shingles(F.col("line")).alias("h")).collect()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                lo, hi = sorted((root[a], root[b]))
                root = {i: lo if r == hi else r for i, r in root.items()}
    assert len(set(root.values())) == 95
    assert {i: got.get(i, i) for i in sets} == root


def test_very_many_repeated_lines_in_one_document(spark):
    texts = ["\n".join(f"a line that stands here many times {i % 50}" for i in range(100_000)), "\n" * 100_000]
    began = time.time()
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert got[0].count("\n") < 50 and got[1] == texts[1]
    assert time.time() - began < 60


def test_bands_find_most_pairs_that_all_shingles_link(spark):
    """Recall against the Jaccard similarity of the shingles at every character."""
    F = line_dedup.F
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 12)))
    pairs = []
    while len(pairs) < 400:
        a = [word() for _ in range(rng.randrange(20, 90))]
        b = [word() if rng.random() < 0.03 else w for w in a]
        a, b = " ".join(a), " ".join(b)
        x, y = ({s[i : i + 9] for i in range(len(s) - 8)} for s in (a, b))
        if a != b and len(x & y) >= 0.8 * len(x | y):
            pairs.append((a, b))
    df = spark.createDataFrame([(x,) for p in pairs for x in p], "line string").select(F.xxhash64("line").alias("id"), "line")
    linked = {r.line: r.component for r in df.join(line_dedup.similar_lines(df.select("id", line_dedup.band_keys(F.col("line")).alias("keys")), df), F.col("id") == F.col("node")).collect()}
    found = sum(a in linked and linked[a] == linked.get(b) for a, b in pairs)
    assert found >= 0.9 * len(pairs), found


def test_shingles_start_at_every_character(spark):
    """Many short words beside a changed letter don't hide a near copy."""
    F = line_dedup.F
    rng = random.Random(9)
    line = "a b c d e f g h " + " ".join("".join(rng.choice("abcdefghij") for _ in range(9)) for _ in range(20))
    texts = [line, line.replace("e", "x", 1)]
    df = documents(spark, texts).coalesce(1).orderBy("doc_id")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(df).collect()} == {0: line, 1: ""}
    got = {r.doc_id: len(r.h) for r in df.select("doc_id", line_dedup.shingles(F.col("text")).alias("h")).collect()}
    padded = ["\n" * 8 + x + "\n" * 8 for x in texts]
    assert got == {i: len({x[j : j + 9] for j in range(len(x) - 8)}) for i, x in enumerate(padded)}

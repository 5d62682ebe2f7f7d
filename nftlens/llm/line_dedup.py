"""Fuzzy de-duplication of lines across a corpus, by MinHash.

1. A line's shingles are its windows of nine characters, at every position.
   Those that reach past either end count too, so each character is in nine.
   Equal lines count once from here on. Short lines, of fewer than five words
   and without long runs, only go as exact copies, and blank lines stay.
2. MinHash values in bands put similar lines into common buckets: a pair with
   a Jaccard similarity of 0.8 meets in one with a probability of 98 %, at 0.9
   with 99.9 %. Each band orders the quarters of the hashes in
   another way and takes the least and the greatest hash.
3. In each bucket, all pairs are compared by the exact Jaccard similarity of
   their shingles, save those that other links join already. First, each line is
   compared with the smallest of each of its buckets. Each later round compares
   some lines with the whole bucket, drawn from those that are
   still apart from the bucket's largest component. So thousands of variants
   cost a few comparisons each, and only lines that are unlike cost one per pair.
4. Linked lines form components; the first line of each, by document row and
   place, stays, and the others are removed from their documents.

All steps are DataFrame operations without Python code. Lines are stored as
text, which takes far less disk than the hashes of all their windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.llm.common import packed, stored
from nftlens.operators.components import star_components

SIMILARITY = 0.8
BANDS = 4
#: What turns the order of the quarters of all 64-bit hashes, for each band.
QUARTERS = [0, 1 << 62, -(1 << 63), -(1 << 62)]
#: Lines per bucket that the first round after the smallest compares with all others.
PIVOTS = 64
SHINGLE, PADDING = r"(?s)(?=(.{9})).", "\n" * 8
#: Five words; a run of more than nine characters counts as several.
LONG_ENOUGH = r"(?:(?>\S{1,9}+(?!\S)|\S)\s*+){5}"


def shingles(line: Column, hashed=F.xxhash64) -> Column:
    """Hashes of the line's shingles, each once."""
    padded = F.concat(F.lit(PADDING), F.lower(line), F.lit(PADDING))
    return F.array_distinct(F.transform(F.regexp_extract_all(padded, F.lit(SHINGLE), 1), lambda s: hashed(s)))


def band_keys(line: Column) -> Column:
    """One key per band; null for a short line."""

    def key(h: Column, band: int) -> Column:
        turned = F.transform(h, lambda x: x.bitwiseXOR(F.lit(QUARTERS[band]))) if band else h
        return F.xxhash64(F.array_min(turned), F.array_max(turned))

    hashes = F.transform(F.array(line), lambda x: F.when(x.rlike(LONG_ENOUGH), shingles(x)))
    return F.transform(hashes, lambda h: F.when(h.isNotNull(), F.array(*[key(h, band) for band in range(BANDS)])))[0]


def _lines(rows: DataFrame) -> DataFrame:
    """(row, at, line, id) of all lines; ``id`` is the line's 64-bit hash."""
    lines = rows.select("row", F.posexplode(F.split("doc.text", "\n")).alias("at", "line"))
    return lines.withColumn("id", F.xxhash64("line"))


def _sketch(hashes: Column) -> Column:
    """256 bits, each set if an odd number of hashes falls on it. Two sets differ
    in at least as many hashes as their sketches do in bits."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(F.lit(63)).cast("int"))
    return F.array(*[F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, x: F.when(
        F.shiftright(x, 6).bitwiseAND(F.lit(3)) == part, bits.bitwiseXOR(bit(x))).otherwise(bits)) for part in range(4)])


def alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether the shingles of two lines have at least this Jaccard similarity."""
    pair = F.array(F.struct(shingles(a, F.hash).alias("a"), shingles(b, F.hash).alias("b")))
    return F.exists(pair, lambda p: F.size(F.array_intersect(p.a, p.b)) * (1 + similarity) >= similarity * (F.size(p.a) + F.size(p.b)) - 1e-6)


def similar_lines(keyed: DataFrame, lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) of the ids of ``lines(id, line)`` that similar lines
    link to others; their band keys are ``keyed(id, keys)``."""
    distinct = keyed.select("id", *[F.col("keys")[b].alias(f"k{b}") for b in range(BANDS)]).distinct()
    members = distinct.select("id", F.explode(F.array_distinct(F.array(*[f"k{b}" for b in range(BANDS)]))).alias("key")).repartition("key")
    shared = members.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    members = stored(members.join(shared.select("key", "lo"), "key"))
    texts = stored(lines.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("line").alias("line")))
    # Near copies share their smallest line in most bands, and meet it once.
    first = members.where("id != lo").select("id", "lo").distinct().join(texts, "id")
    links = first.join(texts.select(F.col("id").alias("lo"), F.col("line").alias("other")), "lo").where(alike(F.col("line"), F.col("other"), similarity))
    known, pivots = star_components(links.select(F.col("id").alias("a"), F.col("lo").alias("b"))), PIVOTS
    left = members.where("id != lo").select("key", "id")
    while True:
        parted = left.join(known, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("part"))
        parts = parted.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"))
        buckets = parts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")) \
            .select("key", F.col("main.part").alias("main"), (F.col("n") - F.col("main.n")).alias("others")).where("others > 0")
        left = stored(parted.join(buckets, "key"))
        if left.isEmpty():
            return known
        drawn = (F.col("part") != F.col("main")) & (F.pmod(F.xxhash64("id", F.lit(pivots)), F.ceil(F.col("others") / pivots)) == 0)
        sketched = texts.join(left.select("id").distinct(), "id", "left_semi").select("id", "line", F.inline(F.transform(
            F.array(shingles(F.col("line"))), lambda h: F.struct(F.size(h).alias("n"), _sketch(h).alias("bits")))))
        rows = left.join(sketched, "id").select("key", "id", "part", "line", "n", "bits", drawn.alias("pivot"))
        a, b = rows.alias("a"), rows.where("pivot").alias("b")
        differing = sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(4)), F.lit(0))
        close = differing * (1 + similarity) <= (1 - similarity) * (F.col("a.n") + F.col("b.n")) + 1e-6
        # Two pivots meet once.
        other = (F.col("a.part") != F.col("b.part")) & (~F.col("a.pivot") | (F.col("a.id") < F.col("b.id")))
        links = a.join(b, (F.col("a.key") == F.col("b.key")) & other & close & alike(F.col("a.line"), F.col("b.line"), similarity)).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        known = star_components(links.unionByName(known.toDF("a", "b")))
        left = left.where(F.col("others") > pivots).select("key", "id")
        pivots *= 64


def repeated_lines(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(row, gone): places of the lines to remove from each of ``rows(row, doc)``."""
    lines = _lines(rows)
    keyed = stored(lines.where(F.col("line").rlike(r"\S")).select("id", "row", "at", band_keys(F.col("line")).alias("keys")))
    linked = similar_lines(keyed.where("keys is not null"), lines.select("id", "line"), similarity).withColumnRenamed("node", "id")
    places = stored(keyed.select("id", "row", "at").join(linked, "id", "left").select(F.coalesce("component", "id").alias("id"), "row", "at"))
    first = places.groupBy("id").agg(F.min(F.struct("row", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = places.join(first, "id").where("row != first.row or at != first.at")
    return gone.groupBy("row").agg(F.collect_list("at").alias("gone"))


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines at the places ``gone``, in time linear in its lines."""
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda at: F.get(lines, at))
    return F.array_join(F.transform(F.array(F.split(text, "\n")), left)[0], "\n")


def _cleaned(docs: DataFrame, similarity: float) -> DataFrame:
    rows = stored(packed(docs))
    return rows.join(repeated_lines(rows, similarity), "row", "left").withColumn(
        "text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(_without(F.col("doc.text"), F.col("gone"))))


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that repeat an earlier one, in the same
    columns; ``n_chars``, if there, is counted anew where lines went.

    No document is dropped, but one whose lines all went has an empty text.
    Null texts stay null. Of repeated rows, the first keeps its lines.
    """
    new = _cleaned(docs, similarity)
    changed = {"text": F.col("text")} | ({"n_chars": F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(
        F.length("text")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return new.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def line_dedup_report(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, the new ``text``, its lines before and how many were removed."""
    return _cleaned(docs.select("doc_id", "text"), similarity).select(
        F.col("doc.doc_id").alias("doc_id"), "text",
        F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))

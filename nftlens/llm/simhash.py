"""SimHash near-duplicates, linked by a binary trie self-join.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and each connected group is one class.

The join: a fingerprint has eight blocks of eight bits. Two fingerprints that
differ in at most ``max_bits`` bits agree outside some ``max_bits`` of the
blocks. So each distinct fingerprint is dealt out once per choice of that many
free blocks, keyed by its other bits. Those who share a key form a binary trie
over the free bits (at most 65,536 leaves for two blocks, whatever the number
of documents), and node pairs of the trie are walked down together: the
differing bits add up, and a pair of nodes is dropped once they exceed the
budget. Equal fingerprints are one leaf, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import packed, stored
from nftlens.operators.components import star_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCKS, BLOCK_BITS = 8, 8


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 of all word shingles, A-Z lower-cased.
    A shorter text is one shingle; no words give 0."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[n - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a (signed) long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_in_tries(trie: np.ndarray, leaf: np.ndarray, bits: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of leaves of the same trie that differ in at most
    ``budget`` of their ``bits`` bits. Rows are sorted by (trie, leaf) and
    distinct; ``trie`` counts up from 0."""
    code = (trie.astype(np.int64) << bits) | leaf
    first = np.flatnonzero(np.diff(trie, prepend=-1))
    last = np.append(first[1:], len(trie))
    many = last - first > 1
    a0, a1 = first[many], last[many]
    b0, b1, used = a0, a1, np.zeros(len(a0), np.int8)
    for bit in range(bits - 1, -1, -1):
        def middle(lo, hi):
            return np.clip(np.searchsorted(code, (code[lo] >> (bit + 1) << (bit + 1)) | (1 << bit)), lo, hi)

        am, bm = middle(a0, a1), middle(b0, b1)
        apart = a0 != b0  # a node paired with itself has its mixed children once
        parts = [(a0, am, b0, bm, used), (am, a1, bm, b1, used), (a0, am, bm, b1, used + 1),
                 tuple(x[apart] for x in (am, a1, b0, bm, used + 1))]
        a0, a1, b0, b1, used = (np.concatenate(x) for x in zip(*parts))
        keep = (a1 > a0) & (b1 > b0) & (used <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, used = (x[keep] for x in (a0, a1, b0, b1, used))
    return a0, b0


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct longs ``fingerprint`` that differ in 1
    to ``max_bits`` bits (at most 4), each pair once."""
    if not 1 <= max_bits <= 4:
        raise ValueError("max_bits must be 1 to 4")
    free = list(combinations(range(BLOCKS), max_bits))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [signed(~sum(255 << (BLOCK_BITS * k) for k in c) & (1 << 64) - 1) for c in free]
    dealt = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("free"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest"))
        for i, m in enumerate(masks)])).alias("k")).select("k.free", "k.rest", "fingerprint")
    dealt = dealt.repartition("free", "rest").sortWithinPartitions("free", "rest")

    # A pair that differs in fewer blocks than are free meets for several
    # choices; it counts where the others are the lowest.
    owner = np.zeros(1 << BLOCKS, np.int64)
    for s in range(1 << BLOCKS):
        blocks = [k for k in range(BLOCKS) if s >> k & 1]
        blocks += [k for k in range(BLOCKS) if not s >> k & 1][: max(0, max_bits - len(blocks))]
        owner[s] = free.index(tuple(sorted(blocks))) if len(blocks) == max_bits else -1
    shifts = np.array(free, np.uint64) * np.uint64(BLOCK_BITS)

    def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
        which, rest = rows["free"].to_numpy(np.int64), rows["rest"].to_numpy(np.int64)
        prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        starts = np.ones(len(rows), bool)
        starts[1:] = (which[1:] != which[:-1]) | (rest[1:] != rest[:-1])
        alone = starts & np.append(starts[1:], True)
        which, prints, trie = which[~alone], prints[~alone], np.cumsum(starts[~alone]) - 1
        leaf = np.zeros(len(which), np.int64)
        for k in range(max_bits):
            leaf = leaf << BLOCK_BITS | (prints >> shifts[which, k] & np.uint64(255)).astype(np.int64)
        order = np.lexsort((leaf, trie))
        which, prints, leaf = which[order], prints[order], leaf[order]
        a, b = near_in_tries(trie, leaf, BLOCK_BITS * max_bits, max_bits)
        differs = (prints[a] ^ prints[b])[:, None].view(np.uint8).reshape(-1, 8) != 0
        mine = owner[np.packbits(differs, axis=1, bitorder="little")[:, 0]] == which[a] if len(a) else np.zeros(0, bool)
        return pd.DataFrame({"a": prints[a][mine].view(np.int64), "b": prints[b][mine].view(np.int64)})

    def walk(batches):
        open_rows = None  # the last key's rows may go on in the next batch
        for rows in batches:
            rows = rows if open_rows is None else pd.concat([open_rows, rows], ignore_index=True)
            if rows.empty:
                continue
            last = (rows["free"] == rows["free"].iloc[-1]) & (rows["rest"] == rows["rest"].iloc[-1])
            open_rows = rows[last]
            yield pairs_of(rows[~last])
        if open_rows is not None:
            yield pairs_of(open_rows)

    return dealt.mapInPandas(walk, "a long, b long")


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id) from rows (doc_id, fingerprint)."""
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = star_components(near_fingerprints(first.select("fingerprint"), max_bits))
    rooted = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(ids, "root").select("fingerprint", "root", "component_id")


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id among all it is linked with, itself included.

    One row per input row, repeated rows included. Null and empty texts have
    fingerprint zero and are linked like others. Null doc_ids count only if
    their class has no other; then ``component_id`` is null.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    return prints.join(_classes(prints, max_bits), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row of each near-duplicate class: the smallest
    doc_id (nulls last), of repeated rows the first. Columns stay as they are."""
    rows = stored(packed(docs, fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = rows.select(F.col("doc.doc_id").alias("doc_id"), "fingerprint", "row")
    kept = (
        prints.join(_classes(prints, max_bits), "fingerprint")
        .groupBy("root")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("k"))
        .select("k.row")
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")


ship_by_value(__name__)

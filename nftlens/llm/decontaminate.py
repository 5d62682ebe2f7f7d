"""Benchmark passages in training text, found with FM-indexes.

Each task indexes the words of its documents, a shard of about four million
characters at a time, and searches all test phrases in it at once:

1. Words outside the test phrases' vocabulary end a stretch; stretches shorter
   than the shortest phrase can hold none and stay out of the index.
2. The index is the Burrows-Wheeler transform of the stretches in a wavelet
   matrix, with every eighth text position kept.
3. Backward search narrows the suffix range of every phrase by one word a step.
4. Each row left walks back to the next kept position, which gives the place.

The phrases reach the tasks in blocks of bounded size; a task holds one block
at a time, so the benchmark may outgrow an executor's memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.encoding import slices

WINDOW_WORDS = 13
#: A document counts as contaminated from this share of hit words on.
CONTAMINATED_PERCENT = 5
BLOCK_WORDS = 200_000
SHARD_CHARS = 4_000_000
KEPT_EVERY = 8


def plain_words(text: str) -> list[bytes]:
    """Lower-cased runs of a-z, 0-9 and non-ASCII characters, in UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling; shorter suffixes come first."""
    rank, step, n = seq, 1, len(seq)
    while True:
        nxt = np.zeros(n, np.int64)
        nxt[: n - step] = rank[step:] + 1 if step < n else 0
        code = rank.astype(np.int64) * (int(rank.max()) + 2) + nxt
        order = np.argsort(code, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(code[order], prepend=code[order[0]]) != 0)
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, step * 2


class FMIndex:
    """Of a sequence of numbers from 1 up."""

    def __init__(self, seq: np.ndarray):
        seq = np.append(seq, 0)
        order = suffix_order(seq)
        last = seq[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(seq))))  # rows of smaller first symbols
        self.bits = max(1, int(seq.max()).bit_length())
        self.levels, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append(np.concatenate(([0], np.cumsum(ones, dtype=np.int32))))
            self.zeros.append(len(seq) - int(self.levels[-1][-1]))
            last = np.concatenate((last[~ones], last[ones]))
        self.kept = np.full(len(seq), -1, np.int32)
        rows = np.flatnonzero(order % KEPT_EVERY == 0)
        self.kept[rows] = order[rows]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of ``symbol`` plus its occurrences before ``row``."""
        start = np.zeros_like(row)
        for k, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            bit = (symbol >> (self.bits - 1 - k) & 1).astype(bool)
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return self.before[symbol] + row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol before each row's suffix."""
        out = np.zeros_like(row)
        for ones, zeros in zip(self.levels, self.zeros):
            bit = ones[row + 1] - ones[row]
            row = np.where(bit == 1, zeros + ones[row], row - ones[row])
            out = out << 1 | bit
        return out

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``phrases`` has one right-aligned row each. Returns which phrase
        occurs at which position, for all occurrences."""
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept), np.int64)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[hi[live] > lo[live]]
            at = live[lengths[live] >= back]
            symbol = phrases[at, -back]
            known = symbol < len(self.before) - 1
            hi[at[~known]] = lo[at[~known]] = 0
            at, symbol = at[known], symbol[known]
            lo[at], hi[at] = self.step(symbol, lo[at]), self.step(symbol, hi[at])
        count = np.maximum(hi - lo, 0)
        which = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(lo - (np.cumsum(count) - count), count) + np.arange(count.sum())
        place, walked = self.kept[row].astype(np.int64), 0
        while len(open_ := np.flatnonzero(place < 0)):
            row[open_] = self.step(self.symbol(row[open_]), row[open_])
            walked += 1
            found = self.kept[row[open_]]
            place[open_[found >= 0]] = found[found >= 0] + walked
        return which, place


class Phrases:
    """One block: the distinct windows of some items, as numbers of words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        of: dict[tuple, set] = {}
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in words]  # 1 ends a stretch
            for i in range(max(1, len(ids) - window + 1)):
                of.setdefault(tuple(ids[i : i + window]), set()).add(item)
        self.lengths = np.array([len(p) for p in of], np.int64)
        self.rows = np.zeros((len(of), window), np.int64)
        for row, p in zip(self.rows, of):
            row[window - len(p) :] = p
        self.items = [sorted(s) for s in of.values()]

    def search(self, numbers: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the shard's words (0 if unknown here) and their documents:
        phrase, first word and length of each occurrence."""
        edge = np.ones(len(numbers), bool)
        edge[1:] = (doc[1:] != doc[:-1]) | ((numbers[1:] == 0) != (numbers[:-1] == 0))
        starts = np.flatnonzero(edge)
        sizes = np.diff(np.append(starts, len(numbers)))
        good = (numbers[starts] > 0) & (sizes >= self.lengths.min()) if len(starts) else np.zeros(0, bool)
        starts, sizes = starts[good], sizes[good] + 1
        if not len(starts):
            return (np.zeros(0, np.int64),) * 3
        ends = np.cumsum(sizes)
        word = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
        seq = np.append(numbers, 0)[word]
        seq[ends - 1] = 1
        which, place = FMIndex(seq).find(self.rows, self.lengths)
        return which, word[place], self.lengths[which]


def phrase_blocks(benchmark: DataFrame, window: int) -> list:
    """The items' phrases as broadcasts of about BLOCK_WORDS words each; the
    driver holds one block at a time. Items without words are left out."""
    context, blocks, items, size = benchmark.sparkSession.sparkContext, [], [], 0
    for r in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").toLocalIterator():
        if words := plain_words(r[1]):
            items.append((r[0], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            blocks.append(context.broadcast(Phrases(items, window)))
            items, size = [], 0
    return blocks + ([context.broadcast(Phrases(items, window))] if items else [])


FOUND = "n_words long, items array<string>, spans array<struct<start: long, end: long>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with a column ``found``: their number of words, the
    benchmark items that have a window of ``window`` words there (shorter items
    are one window), and the merged stretches of hit words (end exclusive).

    Null texts have no words. Repeated documents are searched each; repeated
    items count once. Without items nothing is found.
    """
    blocks = phrase_blocks(benchmark, window)

    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        texts, out = ["" if t is None else t for t in texts], []
        for a, b in slices(texts, SHARD_CHARS):
            words = [plain_words(t) for t in texts[a:b]]
            counts = np.array([len(w) for w in words], np.int64)
            begins, total = np.cumsum(counts) - counts, int(counts.sum())
            doc = np.repeat(np.arange(b - a), counts)
            change, items = np.zeros(total + 1, np.int64), [set() for _ in words]
            for block in blocks:
                phrases = block.value
                get = phrases.numbers.get
                numbers = np.fromiter((get(w, 0) for ws in words for w in ws), np.int64, total)
                which, first, length = phrases.search(numbers, doc)
                np.add.at(change, first, 1)
                np.add.at(change, first + length, -1)
                for d, p in set(zip(doc[first].tolist(), which.tolist())):
                    items[d].update(phrases.items[p])
            hit = np.cumsum(change)[:-1] > 0
            edge = np.diff(np.concatenate(([False], hit)).astype(np.int8), append=0) if total else np.zeros(1, np.int8)
            # A stretch of hit words ends with its document.
            starts = np.flatnonzero(hit & ((edge[:-1] == 1) | np.isin(np.arange(total), begins)))
            stops = np.flatnonzero(hit & ~np.append(hit[1:], False) | hit & np.isin(np.arange(1, total + 1), begins)) + 1
            spans = [[] for _ in words]
            for s, e in zip(starts.tolist(), stops.tolist()):
                spans[doc[s]].append((s - int(begins[doc[s]]), e - int(begins[doc[s]])))
            out += zip(counts.tolist(), map(sorted, items), spans)
        return pd.DataFrame(out, columns=["n_words", "items", "spans"])

    return docs.select("*", of("text").alias("found"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  percent: int = CONTAMINATED_PERCENT) -> DataFrame:
    """Per document: doc_id, ``n_words``, hit words ``n_hit``, ``items``,
    ``spans``, and ``contaminated`` if at least ``percent`` % are hit."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, window).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      percent: int = CONTAMINATED_PERCENT) -> DataFrame:
    """The documents that aren't contaminated, with their columns as they are."""
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")
    found = find_passages(inner, benchmark, window)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.where((hit == 0) | (100 * hit < percent * F.col("found.n_words"))).select("doc.*")


ship_by_value(__name__)

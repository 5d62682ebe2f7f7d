"""Token ids of a corpus in grammar-compressed files.

The documents are sorted by doc_id and cut into blocks. Each block is
compressed by Re-Pair: frequent pairs of neighbouring ids become new symbols,
again and again, until no pair is frequent. A block's file record holds the
rules, the length each expands to, the remaining symbols and where each
document begins among them, so one document can be decoded without the others.

Record layout (little-endian): ``TRP1``; 32-bit counts of levels, rules,
documents and symbols; the first rule's symbol; then as 32-bit arrays the rules
per level, left sides, right sides, expansion lengths, symbols per document;
last the symbols, 16 bits each if they fit, else 32.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.encoding import gather, slices, text_encoder, with_end

END_ID = 2
#: A pair becomes a rule if it occurs this often in its block.
FREQUENT = 16
MAGIC = b"TRP1"
HEAD = "<4s5I"


def compress(ids: np.ndarray, lengths: np.ndarray, frequent: int = FREQUENT) -> bytes:
    """Record of documents whose ids lie in a row in ``ids``. Pairs never
    cross documents."""
    seq = ids.astype(np.int64)
    last = np.zeros(len(seq), bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    first = symbol = int(seq.max(initial=0)) + 1
    sizes = np.ones(0, np.int64)
    levels, lefts, rights = [], [], []
    # Places whose pair may be frequent: at first all; later those beside a new
    # symbol or left over, since any other pair only gets rarer.
    open_ = np.flatnonzero(~last)
    while len(open_):
        # Most pairs are rare: counting them by a hash first leaves few to sort.
        hashed = (seq[open_] * 0x9E3779B1 + seq[open_ + 1]) & 0x3FFFF
        open_ = open_[np.bincount(hashed)[hashed] >= frequent]
        codes = seq[open_] << 32 | seq[open_ + 1]
        ordered = np.sort(codes)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        pairs = ordered[starts][np.diff(np.append(starts, len(ordered))) >= frequent]
        if not len(pairs):
            break
        which = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        found = pairs[which] == codes
        left_over, which = open_[found], which[found]
        # Of neighbouring pairs that overlap, every other one is replaced.
        run = np.maximum.accumulate(np.where(np.diff(left_over, prepend=-2) > 1, np.arange(len(left_over)), 0))
        take = (np.arange(len(left_over)) - run) % 2 == 0
        take &= np.bincount(which[take], minlength=len(pairs))[which] >= frequent // 2
        at = left_over[take]
        if not len(at):
            break
        rules, rule = np.unique(which[take], return_inverse=True)
        left, right = pairs[rules] >> 32, pairs[rules] & 0xFFFFFFFF
        size = lambda s: np.where(s < first, 1, np.append(sizes, 1)[np.maximum(s - first, 0).clip(max=len(sizes))])
        sizes = np.concatenate((sizes, size(left) + size(right)))
        levels.append(len(rules))
        lefts.append(left)
        rights.append(right)
        seq[at] = symbol + rule
        symbol += len(rules)
        last[at] = last[at + 1]
        keep, near = np.ones(len(seq), bool), np.zeros(len(seq), bool)
        keep[at + 1] = False
        near[left_over] = True
        seq, last, near = seq[keep], last[keep], near[keep]
        near[:-1] |= seq[1:] >= symbol - len(rules)
        open_ = np.flatnonzero(near & ~last)
    ends = np.flatnonzero(last) + 1
    counts = np.zeros(len(lengths), np.int64)
    counts[lengths > 0] = np.diff(ends, prepend=0)
    word = lambda *x: np.concatenate([np.asarray(a) for a in x] or [[]]).astype("<u4").tobytes()
    return b"".join((struct.pack(HEAD, MAGIC, len(levels), len(sizes), len(lengths), len(seq), first), word(levels), word(*lefts),
                     word(*rights), word(sizes), word(counts), seq.astype("<u2" if symbol <= 1 << 16 else "<u4").tobytes()))


class Record:
    """Reads documents of one record."""

    def __init__(self, data: bytes):
        magic, levels, rules, docs, symbols, self.first = struct.unpack_from(HEAD, data)
        if magic != MAGIC:
            raise ValueError("not a token record")
        at = struct.calcsize(HEAD)

        def take(n, kind="<u4"):
            nonlocal at
            out = np.frombuffer(data, kind, n, at)
            at += out.nbytes
            return out.astype(np.int64)

        per_level, left, right, self.sizes, self.counts = (take(n) for n in (levels, rules, rules, rules, docs))
        self.symbols = take(symbols, "<u2" if self.first + rules <= 1 << 16 else "<u4")
        self.begins = np.cumsum(self.counts) - self.counts
        # What each rule stands for, level by level: both sides are known by then.
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.zeros(int(self.sizes.sum()), np.int64)
        done = 0
        for n in per_level.tolist():
            both = np.stack((left[done : done + n], right[done : done + n]), axis=1).ravel()
            a = int(self.starts[done])
            part = self.expand(both)
            self.flat[a : a + len(part)] = part
            done += n

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that the symbols stand for."""
        plain = np.flatnonzero(symbols < self.first)
        source = np.concatenate((self.flat, symbols[plain]))
        starts, sizes = np.empty_like(symbols), np.ones_like(symbols)
        starts[plain] = len(self.flat) + np.arange(len(plain))
        rule = symbols >= self.first
        starts[rule], sizes[rule] = self.starts[symbols[rule] - self.first], self.sizes[symbols[rule] - self.first]
        return gather(source, starts, sizes)

    def document(self, i: int) -> np.ndarray:
        return self.expand(self.symbols[self.begins[i] : self.begins[i] + self.counts[i]])

    def lengths(self) -> np.ndarray:
        """How many ids each document has, from the expansion lengths alone."""
        rule = self.symbols >= self.first
        sizes = np.ones_like(self.symbols)
        sizes[rule] = self.sizes[self.symbols[rule] - self.first]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return total[self.begins + self.counts] - total[self.begins]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and write Parquet files of block records
    to the new folder ``path``, in ascending doc_id order (nulls first, equal
    ids in the order of their texts).

    A null or empty text has only the end id. One row per block: its ``shard``
    and ``block`` numbers, the doc_ids, ids in the shard before it, ids in it,
    and the record. An empty table writes no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # The text's hash lets a range split between rows of equal doc_id.
    order = ["doc_id", F.xxhash64("text"), "text"]
    dealt = docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)

    def run(batches):
        encoder, shard, block, before = text_encoder(tokenizer_file, spaced=True), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            doc_ids = [None if pd.isna(i) else i for i in batch["doc_id"]]
            for a, b in slices(texts):
                ids, lengths = with_end(*encoder.encode(texts[a:b]), end_id)
                yield pd.DataFrame({"shard": [shard], "block": [block], "doc_ids": [doc_ids[a:b]], "ids_before": [before],
                                    "n_ids": [len(ids)], "record": [compress(ids, lengths)]})
                block, before = block + 1, before + len(ids)

    dealt.mapInPandas(run, f"shard int, block int, doc_ids array<{kind}>, ids_before long, n_ids long, record binary") \
        .write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and its ``ids`` (little-endian, 32 bits each)."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard, of which there are as many as write tasks.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))

    def run(batches):
        for batch in batches:
            for doc_ids, start, data in zip(batch["doc_ids"], batch["start"], batch["record"]):
                record = Record(data)
                lengths = record.lengths()
                ids = record.expand(record.symbols).astype("<u4")
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(doc_ids), dtype=object), "start": start + ends - lengths, "n_tokens": lengths,
                    "ids": [ids[e - n : e].tobytes() for e, n in zip(ends.tolist(), lengths.tolist())]})

    return blocks.join(shards, "shard").select("doc_ids", (F.col("shard_start") + F.col("ids_before")).alias("start"), "record") \
        .mapInPandas(run, f"doc_id {kind}, start long, n_tokens long, ids binary")


ship_by_value(__name__)

"""Packing of documents into training sequences of several context sizes.

Each task packs the documents of its partition, block by block:

1. Stretches of a document that fill the longest window are cut off as they are.
2. What is left is routed to the smallest context size (tier) that holds it.
3. Each tier packs its documents, longest tier first. The gap after a document
   is filled with the largest fitting documents of shorter tiers, and the last
   of it with a piece cut to measure, whose rest stays in its tier.
4. What doesn't fill a window of the shortest tier waits for the next block.

So every sequence is full but the last of each task, and no data is shuffled.
The sequences of a block are dealt to training steps of equal token counts.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from nftlens.functions.workers import ship_by_value
from nftlens.llm.encoding import slices, text_encoder, with_end

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 16 * 4096
SCHEMA = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context_size int, step_id long")


class Packer:
    """Packs pieces ``(length, document, start)`` into lists of pieces."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.waiting: list[list[tuple]] = [[] for _ in self.tiers]

    def route(self, piece: tuple) -> None:
        if piece[0]:
            insort(self.waiting[next(i for i, size in enumerate(self.tiers) if piece[0] <= size)], piece)

    def fill(self, tier: int, gap: int, into: list[tuple]) -> int:
        """Fill ``gap`` from this tier down; returns what stays empty."""
        for docs in reversed(self.waiting[: tier + 1]):
            while gap and docs and docs[0][0] <= gap:
                into.append(docs.pop(bisect_right(docs, gap, key=lambda p: p[0]) - 1))
                gap -= into[-1][0]
        if gap:
            for docs in self.waiting[: tier + 1]:
                if docs:
                    length, doc, start = docs.pop()
                    into.append((gap, doc, start))
                    self.route((length - gap, doc, start + gap))
                    return 0
        return gap

    def pack(self, lengths, last: bool = False):
        """Yield ``(size, pieces)`` for all full sequences after adding the
        documents ``(document, length)``; with ``last``, the rest too."""
        top = self.tiers[-1]
        for doc, length in lengths:
            whole = length // top * top
            for start in range(0, whole, top):
                yield top, [(top, doc, start)]
            self.route((length - whole, doc, whole))
        for tier in range(len(self.tiers) - 1, -1, -1):
            size, docs = self.tiers[tier], self.waiting[tier]
            while docs and sum(p[0] for below in self.waiting[: tier + 1] for p in below[-size:]) >= size:
                pieces = [docs.pop()]
                self.fill(tier, size - pieces[0][0], pieces)
                yield size, pieces
            if tier and docs:  # too few tokens for a window: cut to the shorter ones
                for length, doc, start in docs:
                    below = self.tiers[tier - 1]
                    self.route((below, doc, start))
                    self.route((length - below, doc, start + below))
                docs.clear()
        rest = [p for docs in self.waiting for p in docs]
        if last and rest:
            self.waiting = [[] for _ in self.tiers]
            yield self.tiers[-1], rest


def pack_documents(docs: DataFrame, tokenizer_file: str, tiers: tuple[int, ...] = TIERS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which ids (little-endian 32-bit ``ids``) of which
    document lie where in which sequence.

    ``start`` and ``offset`` count from 0 in the document and the sequence;
    ``context_size`` is the tier. Each document's ids end with ``end_id``; a
    null or empty text has only that. Repeated rows and null doc_ids are packed
    like others. Other columns are ignored. An empty table gives no rows.
    """

    def run(batches):
        encoder, packer = text_encoder(tokenizer_file, spaced=False), Packer(tiers)
        made = steps = TaskContext.get().partitionId() << 36
        held: dict[int, list] = {}  # document: [doc_id, ids, tokens not yet packed]
        number = 0

        def rows(sequences):
            nonlocal made, steps
            sequences = sorted(sequences, key=lambda s: -s[0])
            loads = [(0, steps + i) for i in range(-(-sum(s[0] for s in sequences) // STEP_TOKENS))]
            steps += len(loads)
            out = []
            for size, pieces in sequences:
                load, step = heapq.heappop(loads)
                heapq.heappush(loads, (load + size, step))
                offset = 0
                for length, doc, start in pieces:
                    doc_id, ids, _ = held[doc]
                    out.append((doc_id, start, length, ids[start : start + length].tobytes(), len(ids), made, offset, size, step))
                    offset += length
                    held[doc][2] -= length
                    if not held[doc][2]:
                        del held[doc]
                made += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                                              "context_size", "step_id"]).astype({"doc_id": object})

        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            doc_ids = [None if pd.isna(i) else int(i) if whole else i for i in batch["doc_id"]]
            for a, b in slices(texts):
                ids, lengths = with_end(*encoder.encode(texts[a:b]), end_id)
                new, at = [], 0
                for doc_id, length in zip(doc_ids[a:b], lengths.tolist()):
                    held[number] = [doc_id, ids[at : at + length].astype("<u4"), length]
                    new.append((number, length))
                    number, at = number + 1, at + length
                yield rows(packer.pack(new))
        yield rows(packer.pack([], last=True))

    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = kind in ("tinyint", "smallint", "int", "bigint")
    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA.format(id=kind))


ship_by_value(__name__)

"""Token counts of whole texts under a SentencePiece BPE model.

A text falls into pre-tokens that no vocabulary piece spans (white-space marks
with the characters after them). A worker counts each distinct pre-token once:
a batch of them lies in flat arrays, and in every round each pre-token merges
its best-ranked pair of neighbours, all at the same time. What is left when no
pair can merge are its tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.encoding import slices

REMEMBERED = 1_000_000
#: A pre-token needs up to as many rounds as it has characters; the library
#: counts those above this length.
LONGEST = 400
MARK = "▁"


class TokenCounter:
    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        sp = self.library = SentencePieceProcessor(model_file=model_file)
        named = {sp.id_to_piece(i): i for i in range(sp.get_piece_size())
                 if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in named):
            raise ValueError("pieces of this model span white space")
        # Pairs of pieces that make a piece: sorted codes, merged piece, rank (equal scores share one).
        self.size = sp.get_piece_size()
        pairs = sorted((named[p[:k]] * self.size + named[p[k:]], i, -sp.get_score(i))
                       for p, i in named.items() for k in range(1, len(p)) if p[:k] in named and p[k:] in named)
        self.codes, self.merged = (np.array([p[k] for p in pairs], np.int64) for k in (0, 1))
        self.ranks = np.unique([p[2] for p in pairs], return_inverse=True)[1].astype(np.int64)
        self.never = len(pairs) + 1
        self.symbols = {p: i for p, i in named.items() if len(p) == 1}
        self.known: dict[str, int] = {}

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbours; rank ``never`` if none."""
        code = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        found = self.codes[at] == code
        return np.where(found, self.ranks[at], self.never), self.merged[at]

    def merge(self, tokens: list[str]) -> np.ndarray:
        """How many symbols are left of each pre-token."""
        counts = np.zeros(len(tokens), np.int64)
        chars = "".join(tokens)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        owner = np.repeat(np.arange(len(tokens)), lengths)
        get = self.symbols.get
        symbol = np.fromiter((get(c, -1) for c in chars), np.int64, len(chars))
        # A character without a piece becomes its UTF-8 bytes.
        for i in np.flatnonzero(symbol < 0):
            counts[owner[i]] += len(chars[i].encode()) - 1
        last = np.append(owner[1:] != owner[:-1], True)
        rank, into = self.pair(symbol, np.roll(symbol, -1))
        rank[last] = self.never
        while len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            size = np.diff(np.append(first, len(owner)))
            best = np.minimum.reduceat(rank, first)
            done = best == self.never
            counts[owner[first[done]]] += size[done]
            hits = np.flatnonzero(rank == np.repeat(np.where(done, -1, best), size))
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]  # each pre-token's leftmost
            symbol[hits] = into[hits]
            last[hits] = last[hits + 1]
            keep = ~np.repeat(done, size)
            keep[hits + 1] = False
            moved = np.cumsum(keep) - 1
            hits = moved[hits]
            symbol, owner, last, rank, into = (x[keep] for x in (symbol, owner, last, rank, into))
            before = hits[hits > 0] - 1
            for at in (hits, before[owner[before] == owner[before + 1]]):
                rank[at], into[at] = self.pair(symbol[at], symbol[np.minimum(at + 1, len(symbol) - 1)])
            rank[last] = self.never
        return counts

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = []
        for text in self.library.normalize(texts):
            if MARK + MARK in text or text[:1] != MARK:
                cut.append(re.findall(f"{MARK}*[^{MARK}]+|{MARK}+", text))
            else:
                cut.append([MARK + w for w in text[1:].split(MARK)])
        known = self.known
        new = [t for t in {t for c in cut for t in c} if t not in known]
        short = [t for t in new if len(t) <= LONGEST]
        for at in range(0, len(short), 50_000):
            part = short[at : at + 50_000]
            known.update(zip(part, self.merge(part).tolist()))
        long = {t for t in new if len(t) > LONGEST}
        whole = [i for i, c in enumerate(cut) if long and not long.isdisjoint(c)]
        counts = [0 if i in whole else sum(map(known.__getitem__, c)) for i, c in enumerate(cut)]
        for i in whole:
            counts[i] = len(self.library.encode(texts[i], num_threads=1))
        return counts


def token_count(text: Column, model_file: str) -> Column:
    """How many tokens the model's library makes of each text, without begin
    and end tokens; null and empty texts have 0."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model_file)
        for batch in batches:
            texts = ["" if t is None else t for t in batch]
            yield pd.Series([n for a, b in slices(texts) for n in counter.count(texts[a:b])], dtype="int64")

    return of(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row: doc_id, UTF-8 bytes, tokens, and whether they exceed ``limit``.
    A null text counts as empty; repeated rows are counted each."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model_file).alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > limit)


ship_by_value(__name__)

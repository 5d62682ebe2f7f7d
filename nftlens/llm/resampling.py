"""Resampling towards a target: draw documents that read like the target's texts.

Words and word runs fall into hashed buckets. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the documents; a document
weighs the mean gain of its features. A Gumbel draw added to the weight makes
the highest scores a sample without replacement, in proportion to the weights.

Counting costs little where texts share passages: newlines cut texts into
lines, the features of each distinct line are counted once and multiplied by
how often the line occurs, and the word runs that reach over a line's end are
added separately.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import stored
from nftlens.llm.encoding import slices
from nftlens.operators.ranking import group_row_number

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Features a worker remembers before it starts anew (about 100 MB).
REMEMBERED = 1_000_000
#: ASCII letters in lower case, digits, newlines and all bytes of other
#: characters stay; the rest separates words.
PLAIN = bytes(b if b >= 128 or b == 10 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class Remembered(dict):
    """Values of ``of(key)``, each worked out once."""

    def __init__(self, of):
        super().__init__()
        self.of = of

    def __missing__(self, key):
        if len(self) > REMEMBERED:
            self.clear()
        value = self[key] = self.of(key)
        return value


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by a space."""
    return words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def runs_over_line_ends(lines: list[list[bytes]], longest: int) -> list[bytes]:
    """The runs of 2 to ``longest`` words that don't lie within one line."""
    if longest < 2:
        return []
    words, found, before = list(chain.from_iterable(lines)), [], 0
    end = 0
    for line in lines[:-1]:
        end += len(line)
        # A run counts at the first line end it reaches over.
        for start in range(max(before, end - longest + 1), end):
            found += [b" ".join(words[start : start + n]) for n in range(end - start + 1, min(longest, len(words) - start) + 1)]
        before = end
    return found


def lines_of(text: str) -> list[bytes]:
    return [line for line in text.encode().translate(PLAIN).split(b"\n") if line and not line.isspace()]


def segments(docs: DataFrame, longest: int) -> DataFrame:
    """Distinct lines, and runs over line ends as segments that are one
    feature (``whole``), with their occurrences in all texts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t for t in batch["text"] if t]
            for a, b in slices(texts):
                seen: Counter = Counter()
                for text in texts[a:b]:
                    lines = lines_of(text)
                    seen.update((line, False) for line in lines)
                    if longest > 1:
                        seen.update((r, True) for r in runs_over_line_ends([x.split() for x in lines], longest))
                yield pd.DataFrame([(s, whole, n) for (s, whole), n in seen.items()], columns=["segment", "whole", "n"])

    found = docs.select("text").mapInPandas(cut, "segment binary, whole boolean, n long")
    return found.groupBy("segment", "whole").agg(F.sum("n").alias("n"))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): features of all texts of ``docs`` in each bucket that has any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket_of, total = Remembered(lambda feature: crc32(feature) % buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            found = [[s] if whole else runs(s.split(), longest) for s, whole in zip(batch["segment"], batch["whole"])]
            at = np.fromiter(map(bucket_of.__getitem__, chain.from_iterable(found)), np.int64)
            np.add.at(total, at, np.repeat(batch["n"].to_numpy(np.int64), [len(f) for f in found]))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    return segments(docs, longest).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, target to documents."""
    both = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    for name, table in (("s", docs), ("t", target)):
        both = both.join(bucket_counts(table, longest, buckets).withColumnRenamed("n", name), "bucket", "left")
    # One row per bucket, whatever the number of documents.
    rows = both.fillna(0).select("bucket", F.col("s").cast("double"), F.col("t").cast("double")).toPandas().sort_values("bucket")
    s, t = rows["s"].to_numpy(), rows["t"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64).tolist()


def document_weight(text: Column, gains: list[int], longest: int = 1) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain_of = Remembered(lambda feature: gains[crc32(feature) % len(gains)])

        def line_sums(line: bytes) -> tuple[int, int, int]:
            words = line.split()
            features = runs(words, longest)
            return len(words), len(features), sum(map(gain_of.__getitem__, features))

        for batch in batches:
            known, out = Remembered(line_sums), []
            for text in batch:
                lines = lines_of(text or "")
                over = runs_over_line_ends([x.split() for x in lines], longest) if longest > 1 else []
                sums = [known[line] for line in lines] + [(0, len(over), sum(map(gain_of.__getitem__, over)))]
                words, features, gain = map(sum, zip(*sums))
                out.append((words, features, gain // features if features else 0))
            yield pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return of(text)


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = LEAST_WORDS, seed: int = 2024) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents with ``least_words`` words are drawn, highest
    scores first and ties to the smaller doc_id (null first); ``rank`` is null
    for the others. Null and empty texts have no features and weigh 0. A
    repeated row is a document of its own, with the same score. Without
    documents the result is empty; without target texts, rare features gain.
    """
    gains = bucket_gains(docs, target, longest)
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((luck.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(docs.select("doc_id", document_weight(F.col("text"), gains, longest).alias("w")).select("doc_id", "w.*")
                    .withColumn("score", F.col("weight") + gumbel))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranked = group_row_number(eligible, [], [("score", False), "doc_id"], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


ship_by_value(__name__)

"""Removal of every 200-byte passage that occurs more than once in a corpus.

The suffixes of all texts are ordered only as deep as the threshold, by most
significant digits first; a digit is a fixed part of the window, as a hash.
After each pass, suffixes that are alone with their digits drop out:

1. The anchor: of the 32-byte strings in a window, the one with the smallest
   hash. Equal windows have equal anchors, and neighbours mostly share theirs,
   so one row stands for about 85 suffixes.
2. The anchor's whole surroundings, that is, all windows that share it. If they
   occur twice, so do all windows in them.
3. For surroundings that differ somewhere, parts of eight windows: first what all
   eight share, then the whole part.
4. The window itself, for parts that differ.

Groups that are left after the last pass are exactly the repeated windows. Each
pass is a count by hash, so a passage that millions of texts share costs each
task one row. Hashes of two passes together have 128 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import stored
from nftlens.llm.encoding import slices

WINDOW, ANCHOR, PART = 200, 32, 8
PLACE_BITS = 30
DIGITS = np.random.default_rng(200).integers(1, 1 << 63, 256, np.uint64)


def joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from theirs."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31)))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def string_hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hashes of all strings of 2, 4, .. 128 bytes in ``data``, and of all windows, by their start."""
    h, size, kept = DIGITS[data], 1, {}
    while size < 128:
        h, size = joined_hash(h[:-size], h[size:]), size * 2
        kept[size] = h
    n = len(data) - WINDOW + 1
    kept[WINDOW] = joined_hash(joined_hash(h[:n], kept[64][128 : 128 + n]), kept[8][192 : 192 + n])
    return kept


def stretch_hash(whole: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of all text in the windows from ``first`` to ``last``, which touch or overlap."""
    return joined_hash(whole[first], whole[last] + (last - first).astype(np.uint64)).view(np.int64)


def anchors(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of windows with one anchor, of texts that end at ``ends``:
    first window, number of windows, place and hash of the anchor, hash of all."""
    hashes = string_hashes(data)
    small, whole = hashes[ANCHOR], hashes[WINDOW]
    span = WINDOW - ANCHOR + 1
    order = (small >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(small), dtype=np.uint64)
    blocks = np.append(order, np.full(-len(order) % span, ~np.uint64(0))).reshape(-1, span)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(whole)
    place = (np.minimum(since[:n], upto[span - 1 : span - 1 + n]) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), side="right")
    inside = np.arange(n) + WINDOW <= ends[text]
    new = inside & np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return {"first": first, "n": last - first + 1, "place": place[first], "core": small[place[first]].view(np.int64),
            "around": stretch_hash(whole, first, last)}


def parts(data: np.ndarray, ends: np.ndarray, first: np.ndarray, n: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """The stretches cut into parts of up to PART windows, at fixed distances
    from their anchors, so that equal windows lie in parts with equal cores."""
    shift = (first - place) % PART
    counts = (shift + n + PART - 1) // PART
    of = np.repeat(np.arange(len(first)), counts)
    start = (first - shift)[of] + PART * (np.arange(len(of)) - (np.cumsum(counts) - counts)[of])
    a, b = np.maximum(start, first[of]), np.minimum(start + PART, (first + n)[of]) - 1
    hashes = string_hashes(data)
    # The bytes that all windows of a full part share, by two strings that overlap.
    core = joined_hash(hashes[128][start + PART - 1], hashes[128][start + WINDOW - 128])
    return {"first": a, "n": b - a + 1, "place": a, "core": core.view(np.int64), "around": stretch_hash(hashes[WINDOW], a, b)}


def windows(data: np.ndarray, ends: np.ndarray, first: np.ndarray, n: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
    """Every window of the stretches by itself."""
    at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    window = string_hashes(data)[WINDOW][at].view(np.int64)
    return {"first": at, "n": np.ones_like(at), "place": at, "core": window, "around": window}


STRETCHES = "row long, first long, n long, place long, core long, around long"


def one_pass(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of STRETCHES: those that occur again as a whole, and one place of each
    kind of those that share only their core, gathered by row.

    No grouping follows a join by core, so Spark may split a core that very
    many texts share among tasks.
    """
    found = stored(found)
    # All four values come from the same place, whichever is seen first.
    kinds = stored(found.groupBy("core", "around").agg(
        F.count(F.lit(1)).alias("times"), *[F.first(c).alias(c) for c in ("row", "first", "n", "place")]))
    again = kinds.where("times > 1").select("core", "around")
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    return (found.join(again, ["core", "around"], "left_semi").select("row", "first", "n"),
            by_row(kinds.join(mixed, "core", "left_semi"), "first", "n", "place"))


def by_row(stretches: DataFrame, *columns: str) -> DataFrame:
    """Each row's values as one array per column, in the same order."""
    all_ = stretches.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("all"))
    return all_.select("row", *[F.col("all")[c].alias(c) for c in columns])


def repeated_starts(rows: DataFrame) -> DataFrame:
    """(row, first, n): stretches of windows in ``rows(row, text)`` that occur
    elsewhere, too."""

    def cut_by(cut):
        """Run ``cut(bytes, ends, stretches)`` on the joined texts of a slice; places count from each text's start."""
        def run(batches):
            for batch in batches:
                texts = [("" if t is None else t).encode() for t in batch["text"]]
                row = batch["row"].to_numpy()
                for a, b in slices(texts):
                    sizes = np.fromiter(map(len, texts[a:b]), np.int64, b - a)
                    if sizes.sum() < WINDOW:
                        continue
                    ends = np.cumsum(sizes)
                    given = {}
                    if "first" in batch:
                        begins = np.repeat(ends - sizes, [len(x) for x in batch["first"].iloc[a:b]])
                        given = {k: np.concatenate(batch[k].iloc[a:b].to_list()) + (begins if k != "n" else 0) for k in ("first", "n", "place")}
                    found = cut(np.frombuffer(b"".join(texts[a:b]), np.uint8), ends, **given)
                    text = np.searchsorted(ends, found["first"], side="right")
                    for k in ("first", "place"):
                        found[k] = found[k] - (ends - sizes)[text]
                    yield pd.DataFrame({"row": row[a + text], **found})

        return run

    texts = rows.select("row", "text")
    whole, open_ = one_pass(texts.mapInPandas(cut_by(anchors), STRETCHES))
    for cut in (parts, windows):
        more, open_ = one_pass(texts.join(open_, "row").mapInPandas(cut_by(cut), STRETCHES))
        whole = whole.unionByName(more)
    return whole


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``n_bytes``, the removed stretches ``spans`` (of
    bytes, end exclusive) and ``kept``, the other bytes joined.

    Repeats count within a text, too. Null texts are empty; texts under 200
    bytes stay whole. Repeated rows lose all their windows, each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    starts = by_row(repeated_starts(rows), "first", "n")

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, first, n in zip(batch["doc_id"].astype(object), batch["text"], batch["first"], batch["n"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 2, np.int64)
                if first is not None:
                    np.add.at(change, first + 1, 1)
                    np.add.at(change, first + n + WINDOW, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(gone[1:] != gone[:-1])
                out.append((None if pd.isna(doc_id) else doc_id, len(data), list(zip(edges[::2].tolist(), edges[1::2].tolist())),
                            data[~gone[1:-1]].tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": object})

    return rows.join(starts, "row", "left").select("doc_id", "text", "first", "n").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


ship_by_value(__name__)

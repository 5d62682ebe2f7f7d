"""The named text jobs on a small folder of tables (all texts made up), checksums included."""

import os
import random
import re
import tempfile
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from nftlens.llm import queries
from tests.llm.builders import documents

ids_crc32 = lambda ids: crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    vocab = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(900)]
    fresh = lambda n: " ".join(rng.choices(vocab, k=n))
    shared, item = fresh(70), fresh(30)
    out = [None, "", " ", "one two", fresh(6000)] + [fresh(rng.randrange(20, 300)) + "\n" + fresh(25) for _ in range(40)]
    out += [f"{fresh(30)} {shared}. {fresh(20)}", f"{fresh(10)} {shared}! {fresh(5)}", f"{fresh(15)}, {item.upper()}; {fresh(15)}"]
    # Insults, made up for the test, are what the labels below mark.
    out += [f"You are a stupid idiot, {fresh(4)}. {fresh(25)}" for _ in range(12)]
    return out + [out[7]], [item, fresh(13), "one  TWO", None, ""]


@pytest.fixture(scope="module")
def root(spark, texts):
    folder = tempfile.mkdtemp(prefix="nftlens-test-")
    docs, items = texts
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(f"i{n}", t) for n, t in enumerate(items)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int("idiot" in (t or ""))) for i, t in enumerate(docs)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def encoded(texts, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def pieces_match(rows, ids):
    """Every id lies in one piece, and every sequence is full or a power of two."""
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == ids_crc32(ids[r.doc_id][r.start : r.start + r.length])
        found[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, pieces in found.items():
        assert [s for s, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) == len(ids[doc])
    for pieces in sequences.values():
        assert [s for s, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist() and sum(n for _, n in pieces) <= 4096
    return set(found)


def test_packed_sequences(spark, root, texts):
    assert pieces_match(queries.packed_sequences(spark, root).collect(), encoded(texts[0], "word_bpe_49k.json")) == set(range(len(texts[0])))


def test_token_archive(spark, root, texts):
    at = 0
    rows = {r.doc_id: r for r in queries.token_archive(spark, root).collect()}
    for doc, ids in enumerate(encoded(texts[0], "byte_bpe_50k.json")):
        assert (rows[doc].start, rows[doc].n_tokens, rows[doc].ids_crc32) == (at, len(ids), ids_crc32(ids))
        at += len(ids)


def test_repeated_passages(spark, root, texts):
    data, starts = [(t or "").encode() for t in texts[0]], defaultdict(int)
    for d in data:
        for i in range(len(d) - 199):
            starts[d[i : i + 200]] += 1
    removed = 0
    for r in queries.repeated_passages(spark, root).collect():
        gone = bytearray(len(data[r.doc_id]))
        for i in range(len(gone) - 199):
            if starts[data[r.doc_id][i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data[r.doc_id], gone) if not g)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(gone), sum(gone), sha256(kept).hexdigest())
        removed += r.n_removed
    assert removed > 1000


def test_benchmark_contamination(spark, root, texts):
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows = {}
    for n, t in enumerate(texts[1]):
        w = words(t)
        windows[f"i{n}"] = {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} if w else set()
    caught = 0
    for r in queries.benchmark_contamination(spark, root).collect():
        w = words(texts[0][r.doc_id])
        hit, items = set(), []
        for item, found in windows.items():
            at = {i + k for x in found for i in range(len(w) - len(x) + 1) if tuple(w[i : i + len(x)]) == x for k in range(len(x))}
            hit |= at
            items += [item] if at else []
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(w), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest())
        assert r.contaminated == bool(hit and 20 * len(hit) >= len(w))
        caught += r.contaminated
    assert caught >= 2

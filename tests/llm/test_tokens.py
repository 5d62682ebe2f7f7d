import os
import random
from collections import defaultdict

import numpy as np
import pytest

from nftlens.llm import packing, token_counts, token_files
from nftlens.llm.encoding import TextEncoder
from tests.llm.builders import documents

ODD = [None, "", " ", "  ", "a  b   c", "x \n y\n\n z \t", "don't  it's", "<|endoftext|> a<|endoftext|>b", "<s> é́ ﬁ ▁x▁▁y 漢字 🙂🙂",
       "a  b  c", "aaaa" * 300, "trailing ", "\x1c \x85 q", "Ünï cödé ΣΑΣ ΣΑΣ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocab = ["".join(rng.choice(["th", "er", "on", "é", "in", "1", "-"]) for _ in range(rng.randrange(1, 6))) for _ in range(400)]
    return ODD + [rng.choice([" ", " ", "\n"]).join(rng.choice(vocab) for _ in range(rng.randrange(1, 900))) for _ in range(60)] + [
        " ".join(rng.choice(vocab) for _ in range(20_000))]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, texts):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer_file(name))
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_chunked_encoding_equals_whole_texts(texts, name, spaced):
    encoder = TextEncoder(tokenizer_file(name), spaced)
    for _ in range(2):
        ids, lengths = encoder.encode([t or "" for t in texts])
        got = [a.tolist() for a in np.split(ids, np.cumsum(lengths)[:-1])]
        assert got == library_ids(name, texts)


@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_plain_chunks_skip_splitting_by_the_tokenizer(monkeypatch, name, spaced):
    """Made-up texts: plain words, then signs on which the tokenizers split in special ways."""
    encoder, draw = TextEncoder(tokenizer_file(name), spaced), random.Random(5)
    with monkeypatch.context() as m:
        m.setattr(encoder, "tokenizer", None)
        encoder.learn(["Übermut,", "2024", "(ALL)", "caps!!"])
    signs = [*"ab  \n\n\t.,!'<|>_-09ÀéßªºİΣ×´\u0301²中\r~^\x7f\x85", "'s", "<|endoftext|>", " The"]
    odd = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]
    ids, lengths = encoder.encode(odd)
    assert [a.tolist() for a in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(name, odd)


def test_token_counts(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    sp = SentencePieceProcessor(model_file=model)
    texts = [*texts, "".join(random.Random(4).choice("abcdeéth漢") for _ in range(3000))]
    rows = token_counts.count_tokens(documents(spark, texts).withColumn("n_tokens", token_counts.F.lit("x")), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = texts[r.doc_id] or ""
        n = len(sp.encode(t))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(t.encode()), n, n > 4096)


def test_packing_holds_every_id_once(spark, texts):
    df = documents(spark, texts, [None, *range(1, len(texts))])
    want = {i or None: ids + [2] for i, ids in enumerate(library_ids("word_bpe_49k.json", texts))}
    rows = packing.pack_documents(df, tokenizer_file("word_bpe_49k.json")).collect()
    pieces, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length, r.context_size))
        steps[r.step_id].add(r.sequence_id)
    assert {d: sum((p[1] for p in sorted(ps)), []) for d, ps in pieces.items()} == want
    not_full = 0
    for s in sequences.values():
        end = 0
        for offset, length, size in sorted(s):
            assert offset == end
            end += length
        assert end <= size <= 4096
        not_full += end < size
    assert not_full <= 3  # one for each partition
    assert sum(len(s) for s in steps.values()) == len(sequences)


def test_token_files_round_trip(spark, texts, tmp_path):
    ids = library_ids("byte_bpe_50k.json", texts)
    df = documents(spark, texts)
    df = df.unionByName(df.where("doc_id = 20"))
    path = str(tmp_path / "ids")
    token_files.write_token_files(df, path, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    start = 0
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id] + [2]
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]) + 1)
        start += r.n_tokens
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 20])


def test_grammar_decodes_single_documents():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 5, n) for n in (0, 1, 900, 0, 2000, 3)] + [np.full(1000, 7), np.array([70_000, 1])]
    data = token_files.compress(np.concatenate(docs), np.array([len(d) for d in docs]))
    record = token_files.Record(data)
    assert len(record.sizes) and record.lengths().tolist() == [len(d) for d in docs]
    for i, d in enumerate(docs):
        assert record.document(i).tolist() == d.tolist()


def test_empty_tables(spark, tmp_path):
    df = documents(spark, ["x"]).where("false")
    assert packing.pack_documents(df, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(df, tokenizer_file("piece_bpe_32k.model")).count() == 0
    token_files.write_token_files(df, str(tmp_path / "none"), tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0

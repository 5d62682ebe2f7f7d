"""Token ids of many texts, encoding each distinct chunk between spaces once.

Natural text repeats its words, so a worker keeps the ids of the chunks it has
seen and only asks the tokenizer for new ones. The ids equal those of encoding
the whole texts: chunks are cut only where the tokenizer's own split pattern
always cuts. Most of the tokenizer's time goes into normalising and splitting
text, so plain chunks are split here and go straight to its model.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np

from nftlens.functions.workers import ship_by_value

#: Chunks a worker remembers before it starts anew (about 250 MB).
REMEMBERED = 600_000
#: Characters of text worked on at a time.
SLICE_CHARS = 1_000_000
#: Stands between chunks that are encoded together; no other text has its id.
MARK = "\0"
#: Plain chunks: Latin letters, digits and punctuation, but no apostrophe (contractions) and no "<" (special tokens).
LETTERS, SIGNS = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:;=-@\[-`{-~"
#: The stand-ins of byte-level vocabularies for bytes that don't print.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def slices(texts: list, chars: int = SLICE_CHARS):
    """Index ranges of ``texts`` of about ``chars`` characters each."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def byte_level(piece: str) -> str:
    """A plain piece as byte-level vocabularies spell it."""
    if piece.isascii():
        return piece.replace(" ", "Ġ").replace("\n", "Ċ")
    return piece.encode().decode("latin-1").translate(BYTE_SIGNS)


def text_encoder(tokenizer_file: str, spaced: bool) -> TextEncoder:
    """This worker's encoder, with the chunks that earlier tasks taught it.

    It is kept with the tokenizers library, since each task brings its own copy
    of this module.
    """
    import tokenizers

    key = (tokenizer_file, os.stat(tokenizer_file).st_mtime_ns, spaced)
    last = getattr(tokenizers, "last_text_encoder", None)
    if last is None or last[0] != key:
        last = tokenizers.last_text_encoder = (key, TextEncoder(tokenizer_file, spaced))
    return last[1]


class TextEncoder:
    """``spaced`` tells whether the tokenizer joins a word with the space
    before it (byte-level BPE) or drops white space (BPE with word ends)."""

    def __init__(self, tokenizer_file: str, spaced: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.spaced = Tokenizer.from_file(tokenizer_file), spaced
        self.model = self.tokenizer.model
        self.space_after_white = re.compile(r"\s ")
        self.plain = re.compile(f"[{LETTERS}{SIGNS}0-9{chr(10) if spaced else ''}]+").fullmatch
        self.split = re.compile(f" ?[{LETTERS}]+| ?[0-9]+| ?[{SIGNS}]+|\\s+(?!\\S)|\\s+" if spaced else f"[{LETTERS}]+|[0-9]|[{SIGNS}]+").findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces: dict[str, list[int]] = {}
        self.flat = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def chunks(self, text: str) -> list[str]:
        """A key for each chunk. With ``spaced``, a chunk takes the space
        before it, which the key leaves out; the first has none, which the key
        shows by a space. A run of white space before a space isn't cut."""
        if not self.spaced:
            return text.replace("\n", " ").split(" ")
        text = " " + text
        if self.space_after_white.search(text, 1):
            return [text]
        keys = text.split(" ")[1:]
        keys[0] = " " + keys[0]
        return keys

    def marked(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each chunk, encoded as one text with a
        mark after each chunk: far cheaper than a call's result for each."""
        (mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        ids = np.array(self.tokenizer.encode(f" {MARK} ".join([*chunks, ""]), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(ids == mark)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def modelled(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each plain chunk, from the tokenizer's model."""
        ids, counts, tokenize, pieces = [], [], self.model.tokenize, self.pieces
        for chunk in chunks:
            before = len(ids)
            for piece in self.split(chunk if self.spaced else chunk.lower()):
                found = pieces.get(piece)
                if found is None:
                    found = pieces[piece] = [t.id for t in tokenize(byte_level(piece))]
                ids += found
            counts.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def tokenized(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each chunk, from the whole tokenizer."""
        if not self.spaced and not any(MARK in c for c in chunks):
            return self.marked(chunks)
        found = [e.ids for e in self.tokenizer.encode_batch(chunks, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for f in found for i in f), np.uint32, int(counts.sum())), counts

    def learn(self, keys: list[str]) -> None:
        ids, lengths = [self.flat], [self.lengths]
        plain, other = [], []
        for k in keys:
            (plain if self.plain(k) else other).append(k)
        for some, encoded in ((plain, self.modelled), (other, self.tokenized)):
            for at in range(0, len(some), 5000):
                part = some[at : at + 5000]
                flat, counts = encoded([k[1:] if k[:1] == " " else " " + k for k in part] if self.spaced else part)
                ids.append(flat)
                lengths.append(counts)
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(keys))))
        self.flat, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many each text has."""
        if len(self.known) > REMEMBERED:
            self.forget()
        cut = [self.chunks(t) for t in texts]
        keys = [k for c in cut for k in c]
        at = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(at < 0).tolist()
        if missing:
            new = [keys[i] for i in missing]
            self.learn(list(dict.fromkeys(new)))
            at[missing] = [self.known[k] for k in new]
        lengths = self.lengths[at]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        return gather(self.flat, self.starts[at], lengths), np.add.reduceat(lengths, np.cumsum(counts) - counts)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text's ids."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


ship_by_value(__name__)

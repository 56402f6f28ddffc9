"""Token ids of whole texts, with the ids of words that come again remembered."""

from __future__ import annotations

import gc
import os
import struct
from functools import lru_cache
from itertools import islice

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 700_000


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for the characters
    from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Words(dict):
    """The ids of each word behind ``lead`` as bytes, worked out when the word first comes up.

    The value is None for words after which a text can't be cut: empty ones and those that end in
    white space.
    """

    def __init__(self, tokenizer, lead: bytes):
        self.tokenizer, self.tokens_of, self.letters = tokenizer, tokenizer.model.tokenize, _byte_letters()
        self.lead, self.shown_lead = lead, lead.decode().translate(self.letters)
        self.marks = {m: encode_all(tokenizer, [m])[0] for m in ".,\n"}
        self.after_line = _Words(tokenizer, b"") if lead else self

    def __missing__(self, word: str) -> bytes | None:
        if word.isalpha():  # one unit for the tokenizer, so its merges can be asked for directly
            if word.isascii():  # these letters stand for themselves
                shown = self.shown_lead + word
            else:
                shown = (self.lead + word.encode()).decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokens_of(shown)]
            out = struct.pack(f"<{len(ids)}I", *ids)
        elif not word or word[-1].isspace():
            out = None
        elif word[-1] in self.marks and word[:-1].isalpha():  # a unit of letters, and one for the mark
            out = self[word[:-1]] + self.marks[word[-1]]
        else:
            line, end, rest = word.partition("\n")
            if end and line and not line[-1].isspace() and not rest[0].isspace():  # a lone line end is a unit
                out = self[line] + self.marks[end] + self.after_line[rest]
            else:
                out = encode_all(self.tokenizer, [self.lead.decode() + word])[0]
        self[word] = out
        return out


def encode_all(tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, word by word.

    Such a tokenizer never joins a space to what stands before it, so a text can be cut before every
    space that follows another character than white space. Most words come again and again; their
    ids are kept, up to a number of words, the earliest first as those are the most frequent. The name
    of a special token in a text is that token, as the tokenizer has it by default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = _Words(self.tokenizer, b" ")

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        gc.disable()  # nothing here forms cycles, and each search for some would visit all known words
        try:
            for words in (t.split(" ") for t in texts):
                ids = [self.known.after_line[words[0]], *map(self.known.__getitem__, islice(words, 1, None))]
                try:
                    out.append(b"".join(ids))
                except TypeError:  # one of them is None
                    out.append(b"".join(encode_all(self.tokenizer, _cut(words))))
        finally:
            gc.enable()
        for known in (self.known, self.known.after_line):
            if len(known) > REMEMBERED_WORDS:
                kept = list(islice(known.items(), REMEMBERED_WORDS // 2))
                known.clear()
                known.update(kept)
        return out


def _cut(words: list[str]) -> list[str]:
    """The pieces of a text split at its spaces, parted only where a space follows no white space."""
    pieces, begun = [], words[0]
    for w in words[1:]:
        if begun and not begun[-1].isspace():
            pieces.append(begun)
            begun = ""
        begun += " " + w
    return [*pieces, begun]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once in each Python worker."""
    return WordEncoder(path)


def batches(texts: list[str], chars: int = 1 << 20):
    """Runs of ``texts`` of about ``chars`` characters, one text at least."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run

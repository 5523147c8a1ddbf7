"""Fast encoding of many texts with one ``tokenizers`` file.

A tokenizer encodes each word by itself, and most words of a corpus repeat,
so a worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Words whose ids a worker keeps: the first it meets, so nearly all frequent ones.
KEPT_WORDS = 700_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: A word of Latin letters with any ASCII punctuation after it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Ids of a word with the blank before it; None where the blank may belong to a longer run of white space."""

    def __init__(self, tokenizer, kept: int):
        super().__init__()
        self.kept = kept
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = tokenizer.model.tokenize
        self.lower = self.normalize("A") == "a"
        self.blank = self.split(self.normalize(" a"))[0][0][:-1]
        self.newline = self.encode("\n")
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return b"".join(self.ids(part) for part, _ in self.split(self.normalize(text)))

    def ids(self, part: str) -> bytes:
        return array("I", [t.id for t in self.model(part)]).tobytes()

    def part(self, text: str) -> bytes:
        found = self.parts.get(text)
        if found is None:
            found = self.ids(text)
            if len(self.parts) < self.kept:
                self.parts[text] = found
        return found

    def line(self, text: str, blank: str) -> bytes | None:
        """Ids of a plain word, without calling the slower splitting rules; None for any other text."""
        found = _PLAIN.fullmatch(text)
        if not found:
            return None
        word, marks = found.groups()
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return self.part(blank + word) + (self.part(marks) if marks else b"")

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            ids = None
        else:
            first, *rest = word.split("\n")
            lines = [self.line(first, self.blank), *(self.line(x, "") for x in rest)]
            ids = self.encode(f" {word}") if None in lines else self.newline.join(lines)
        if len(self) < self.kept:
            self[word] = ids
        return ids


@lru_cache(maxsize=4)
def encoder(path: str, kept: int = KEPT_WORDS) -> Callable[[str], bytes]:
    """A function from text to its ids, little-endian unsigned 32-bit, without special tokens.

    Gives what the tokenizer gives for the whole text; strings of special
    tokens are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    words = _Words(tokenizer, kept)

    def encode(text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return words.encode(first) + b"".join(map(words.__getitem__, rest))
        except TypeError:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode

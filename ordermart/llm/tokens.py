"""Token ids of whole texts with a public tokenizer file.

The tokenizer of ``word_bpe_49k.json`` drops white space and never joins
characters across it, so a text's ids are the ids of its words in order.
Each worker keeps the ids of words it has seen and encodes only new ones.
"""

from __future__ import annotations

import os
import re
from array import array

import pyarrow as pa
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"

#: Letters whose normal form and small letter are one character each.
_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile(rf"[!-~À-ÖØ-öø-ÿ]+")
#: The file's split rule, for the characters that _PLAIN allows.
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default the one that
    the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the bytes of each accented Latin-1
    letter: printable Latin-1 bytes stand for themselves, the rest for the
    characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    spelled = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian 32-bit integers.

    New words are split into runs of letters, digits and marks as the
    tokenizer does, and the ids of letter runs are kept too, since one run
    stands in many words. Both tables forget everything when they hold
    ``limit`` entries, which bounds the memory and changes no result."""

    def __init__(self, path: str, limit: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.limit = limit
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        if len(self.parts) >= self.limit:
            self.parts.clear()
        spelled = part if part.isascii() else part.translate(self.letters)
        self.parts[part] = ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            parts = (word.lower().decode(),)
        elif _PLAIN.fullmatch(text := word.decode()) and "<|" not in text:
            parts = _PARTS.findall(text.lower())
        else:
            parts = ()
        known = self.parts
        if parts:
            ids = b"".join([known.get(p) or self._part(p) for p in parts])
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    return batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()

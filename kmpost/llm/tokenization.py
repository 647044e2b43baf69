"""Token ids of whole texts, encoding each distinct word of a worker once.

The tokenizers of the library ``tokenizers`` used here never merge across the start of a run of
white space. A text is therefore cut there, and the ids of its pieces are looked up; only pieces
that a worker has not met yet are encoded. The ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata

import numpy as np

from kmpost.llm.worker_models import worker_model

WHITE = "\t-\r \x85\xa0  -     　"
#: What follows the first character of a piece that holds more white space, or nothing else.
WHITE_RUN = ("", *(chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                    0x205F, 0x3000)))
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
RARE_WHITE = re.compile("[\t\x0b-\r\x85\xa0  -     　]")
#: Pieces whose ids a worker remembers, a bound on its memory (about 150 bytes each).
REMEMBERED = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: b if b in PRINTABLE else 256 + sum(x not in PRINTABLE for x in range(b)) for b in range(256)}


class _Remembered(dict):
    """Ids (little-endian unsigned 32-bit) by piece; pieces without a leading line feed follow a space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = self.ids(" Ab") == self.ids("ab")
        self.marks = {mark: self.ids(mark) for mark in ",."}
        self.model = self.tokenizer.model

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word_ids(self, word: str) -> bytes:
        """Ids of a word of letters only: it is one unit to the tokenizer, so its merges apply at once."""
        written = word if self.plain else " " + word
        if not written.isascii() or not self.plain:
            written = written.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        tokens = self.model.tokenize(written)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def __missing__(self, piece: str) -> bytes:
        # A comma or full stop after a letter is a token of its own, so words share their ids with and without it.
        if len(piece) > 1 and piece[-1] in self.marks and piece[-2].isalpha():
            found = self[piece[:-1]] + self.marks[piece[-1]]
        elif self.plain and piece[:1] == "\n":
            found = self[piece[1:]]
        elif self.plain and piece.isascii() and not piece.islower() and piece.lower() != piece:
            found = self[piece.lower()]
        elif piece.isalpha() and (not self.plain or piece.islower() and unicodedata.is_normalized("NFC", piece)):
            found = self.word_ids(piece)
        else:
            found = self.ids(piece if piece[:1] == "\n" else " " + piece)
        self[piece] = found
        return found


class WordCachingTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does; the strings of special
    tokens in a text give their ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known = _Remembered(path)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text as unsigned 32-bit integers; none for null."""
        if not text:
            return np.empty(0, np.uint32)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        if any([token in text for token in known.special]):
            return np.frombuffer(known.ids(text), "<u4")
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or RARE_WHITE.search(text):
            pieces = PIECES.findall(text)
            head, rest = pieces[0], pieces[1:]
            parts = [known[p.removeprefix(" ")] if p[0] in " \n" and p[1:2] not in WHITE_RUN else known.ids(p)
                     for p in rest]
        else:
            head, *rest = text.replace("\n", " \n").split(" ")
            parts = map(known.__getitem__, rest)
        return np.frombuffer(known.ids(head) + b"".join(parts), "<u4")


def shared_tokenizer(path: str) -> WordCachingTokenizer:
    """The tokenizer of a Python worker, which keeps its remembered pieces from task to task."""
    return worker_model(WordCachingTokenizer, path)

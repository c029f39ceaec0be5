"""Fast encoding of whole texts with a word-level tokenizer file.

The tokenizer splits at white space, so a text's ids are the ids of its
space-separated pieces in order. Most pieces repeat, so each worker remembers
the ids of the pieces it has seen and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

from tillflow.llm.common import ASCII_LOWER

#: Pieces a worker remembers before it starts afresh (about 200 bytes each).
REMEMBERED = 700_000

_BREAKS = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")


def default_tokenizer() -> str:
    """The tokenizer file used when the caller names none."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Byte-level BPE writes each byte as one printable character: printable bytes
# as themselves, the others as the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - _PRINTABLE))}
BYTE_OF_CHARACTER = {character: b for b, character in _BYTE_CHARACTERS.items()}


def _normalized(piece: bytes) -> str:
    """The piece as the tokenizer sees it. A letter may end in a combining mark then, which belongs to the punctuation after it."""
    return "".join(map(str.lower, unicodedata.normalize("NFC", piece.decode())))


class TextEncoder(dict):
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    The tokenizer must lower-case and split at white space, as word-level BPE
    files do. As a dict it maps each known piece to its packed ids.
    """

    _loaded: dict[str, TextEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    @classmethod
    def load(cls, path: str) -> TextEncoder:
        """The worker's encoder for this file, kept between tasks."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __missing__(self, piece: bytes) -> bytes:
        if piece.isalpha():  # plain letters: no need for the tokenizer's own splitting
            ids = self.model.tokenize(piece.decode())
        elif piece[-1:] in (b".", b",") and (piece[-2:-1].isalpha() or _normalized(piece[:-1])[-1:].isalpha()):
            self[piece] = packed = self[piece[:-1]] + self[piece[-1:]]
            return packed
        else:
            word = _normalized(piece)
            if word.isalpha():
                ids = self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
            else:
                ids = None
        if ids is None:
            packed = array("I", self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids).tobytes()
        else:
            packed = array("I", [t.id for t in ids]).tobytes()
        self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        lowered = raw.translate(ASCII_LOWER)
        if any(s in lowered for s in self.special):  # lower-casing could forge or hide a special token
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, lowered.translate(_BREAKS).split(b" ")))

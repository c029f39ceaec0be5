"""White-space separated words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillflow.llm.common import ASCII_LOWER

#: Bytes of text hashed together: few enough to stay in a core's cache.
CHUNK = 1 << 18

#: Lower-cases A-Z and leaves white space alone to separate words.
BY_SPACE = ASCII_LOWER
#: Lower-cases A-Z and makes all ASCII characters but letters and digits spaces.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(1 << 16, _MULTIPLIER, np.uint64))


class Words(NamedTuple):
    """The words of some texts in order: text ``i`` has the words from
    ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    endings: np.ndarray  # the last two bytes of each word, as one number


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hash_words(texts: list[str], table: bytes = BY_SPACE) -> Words:
    """Hash the words of ``texts``: what ASCII white space separates once
    ``table`` has translated each byte."""
    encoded = [t.encode() for t in texts]
    starts_of_texts = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    raw = np.frombuffer((b"\n".join(encoded) + b"\n").translate(table) if texts else b"", np.uint8)
    inside = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, starts_of_texts)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, np.zeros(0, np.uint32))
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(at, lengths)
    terms = (raw[inside].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 0xFFFF]
    endings = raw[ends - 1].astype(np.uint32) << np.uint32(8) | np.where(lengths > 1, raw[ends - 2], 0)
    return Words(mix(np.add.reduceat(terms, at)), first, endings)


def chunks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about :data:`CHUNK` characters, or one longer text."""
    at = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK:
            yield slice(at, i)
            at, size = i, 0
        size += len(text or "")
    if texts:
        yield slice(at, len(texts))

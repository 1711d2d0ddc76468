"""Words of many texts at once, as numbers in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: ASCII white space, and all ASCII other than letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: One random factor per place in a word; longer words use them again.
FACTORS = np.random.default_rng(20).integers(0, 2**64, 1024, np.uint64) | np.uint64(1)

#: Bytes of text that are handled together.
GROUP_BYTES = 1 << 21


class Words(NamedTuple):
    """Words of several texts: their hashes, the first word of each text (and the end),
    and the letters of all words in a row with the place where each word begins."""

    hashes: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    begins: np.ndarray


def find_words(texts: list[bytes], separators: np.ndarray) -> Words:
    """Words between ``separators`` (true for each byte that is one), A-Z in lower case."""
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    inside = ~separators[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    ends = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    parts = FACTORS[place & 1023] * (letters.astype(np.uint64) + np.uint64(1))
    hashes = np.add.reduceat(parts, begins) if len(begins) else np.zeros(0, np.uint64)
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(mixed(hashes), np.searchsorted(starts, edges), letters, begins)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def as_bytes(texts: Iterable[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def text_groups(texts: list[bytes]) -> Iterator[slice]:
    """Consecutive texts of about GROUP_BYTES together, at least one."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > GROUP_BYTES:
            yield slice(first, i)
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield slice(first, len(texts))

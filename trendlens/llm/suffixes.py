"""Suffix sorting of bytes in two stages, to a fixed depth."""

from __future__ import annotations

import numpy as np

#: Bytes up to which suffixes are told apart.
DEPTH = 200


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order of their first DEPTH bytes.

    Suffixes smaller than their successor are sorted directly. The others follow from
    them: scanning the buckets of first bytes upwards, the byte before each suffix tells
    where the suffix that begins there comes next.
    """
    n = len(text)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    last = np.repeat(changes, np.diff(np.concatenate(([-1], changes))))
    after = np.append(text.astype(np.int16), -1)
    smaller = text < after[last + 1]
    direct = sorted_directly(text, np.flatnonzero(smaller))
    ends = np.searchsorted(text[direct], np.arange(257))
    larger = np.append(~smaller, False)
    waiting = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        found = [*waiting[byte]]
        wave = np.concatenate(found) if found else np.zeros(0, np.int64)
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[larger[wave] & (text[wave] == byte)]
            found.append(wave)
        bucket = np.concatenate([*found, direct[ends[byte]:ends[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0].astype(np.int64) - 1
        before = before[larger[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for value, part in zip(values, np.split(before, starts[1:])):
            waiting[value].append(part)
    return np.concatenate(out).astype(np.int64)


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, zeros past the end."""
    padded = np.concatenate((text, np.zeros(8 + DEPTH, np.uint8))).astype(np.uint64)
    n = len(text) + DEPTH
    out = np.zeros(n, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:n + i]
    return out


def sorted_directly(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort suffixes eight bytes at a time, each time only those that are still equal."""
    words = eights(text)
    order = starts[np.argsort(words[starts], kind="stable")]
    place, rows, key = np.arange(len(order)), order, words[order]
    group = np.zeros(len(order), np.int64)
    for depth in range(8, DEPTH + 8, 8):
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
        group = np.cumsum(new)
        tied = ~new | ~np.append(new[1:], True)
        place, rows, group = place[tied], rows[tied], group[tied]
        if not len(rows):
            break
        key = words[np.minimum(rows + depth, len(words) - 1)]
        by = np.lexsort((key, group))
        rows, key = rows[by], key[by]
        order[place] = rows
    return order


def repeated_starts(text: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Whether the DEPTH bytes from each place on start at another ``valid`` place too."""
    order = sort_suffixes(text)
    order = order[valid[order]]
    words = eights(text)
    pairs = np.arange(len(order) - 1)
    for depth in range(0, DEPTH, 8):
        pairs = pairs[words[order[pairs] + depth] == words[order[pairs + 1] + depth]]
    out = np.zeros(len(text), bool)
    out[order[pairs]] = True
    out[order[pairs + 1]] = True
    return out

"""Hashes of word and character runs of a text, computed for the whole text at once with numpy.

A text is lowercased and reduced to its words (runs of letters, digits and combining marks),
separated by one space each. A polynomial hash over that sequence gives the hash of any run of
words from two prefix sums, so no string is ever built for a shingle.
"""

from __future__ import annotations

import unicodedata

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = 32

_in_word: np.ndarray | None = None
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _word_characters() -> np.ndarray:
    """Flags of the first 65,536 code points that belong to words; all later ones count as such."""
    global _in_word
    if _in_word is None:
        _in_word = np.array([unicodedata.category(chr(i))[0] in "LNM" for i in range(1 << 16)] + [True])
    return _in_word


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        tables = []
        for factor in (BASE, INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_sequence(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(code points of the words with single spaces between them, flags of word characters)."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _word_characters()[np.minimum(codes, 1 << 16)]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    inside = inside[kept]
    return np.where(inside, codes[kept], np.uint32(SPACE)), inside


def word_shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    codes, inside = word_sequence(text)
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, np.uint64)
    width = min(width, len(starts))
    power, inverse = _powers_up_to(len(codes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes.astype(np.uint64) * power[: len(codes)])))
    first, last = starts[: len(starts) - width + 1], ends[width - 1:]
    return np.unique(mix((sums[last] - sums[first]) * inverse[first]))


def character_counts(text: str | None, size: int, longest: int = 3) -> np.ndarray:
    """Counts of the hashed runs of 1 to ``longest`` characters, in ``size`` buckets (a power of two)."""
    codes, inside = word_sequence(text)
    letters = codes.astype(np.uint32)
    digits = (letters >= 48) & (letters <= 57)
    letters[digits] = 48
    total = np.zeros(size, np.int64)
    run = np.zeros(len(letters), np.uint32)
    shift = np.uint32(32 - (size.bit_length() - 1))
    for n in range(1, longest + 1):
        if len(letters) < n:
            break
        run = (run[: len(letters) - n + 1] * np.uint32(0x01000193)) ^ letters[n - 1:]
        run = run + np.uint32(n)
        total += np.bincount((run * np.uint32(0x9E3779B1)) >> shift, minlength=size)
    return total

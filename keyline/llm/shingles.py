"""Documents as sets of hashed word n-grams, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts hashed together, unless one alone is longer.
STEP_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32  # only A to Z change case
_FACTOR = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        factors = np.full(2 * length, _FACTOR, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; a word is a run of bytes that aren't ASCII white space."""
    codes = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # A word's hash is a polynomial of its bytes.
    letters = np.flatnonzero(inside)
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    terms = _LOWER[codes[letters]] * _power_table(int(lengths.max()))[places]
    return starts, mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words."""
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_FACTOR) + words[k:len(words) - size + 1 + k]
    return mix(total + np.uint64(size))


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    at = 0
    while at < len(texts):
        some, total = [], 0
        while at < len(texts) and (not some or total < STEP_BYTES):
            some.append((texts[at] or "").encode())
            total += len(some[-1])
            at += 1
        starts, words = _word_hashes(b" ".join(some))
        ends = np.cumsum([len(data) + 1 for data in some])
        bounds = np.concatenate([[0], np.searchsorted(starts, ends)])
        shingles = _joined(words, size) if len(words) >= size else np.zeros(0, np.uint64)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= size:
                yield np.unique(shingles[first:last - size + 1])
            elif last > first:
                yield _joined(words[first:last], last - first)
            else:
                yield np.zeros(0, np.uint64)

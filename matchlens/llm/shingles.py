"""Word n-grams of whole texts as 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd numbers, so that multiplying by them can be undone among 64-bit integers.
BASE, INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


#: Longer lists of powers are made anew each time, as a worker would keep their memory.
KEPT_POWERS = 1 << 21


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n - 1."""
    return _kept_powers(base)[:n] if n <= KEPT_POWERS else _powers(base, n)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=4)
def _kept_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, KEPT_POWERS)


def word_codes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z lower-cased, and where each text's words begin.

    Words are runs of other characters than ASCII white space. The sum of byte codes times powers of
    the base over a word, divided by the power at its start, depends on the word alone.
    """
    inked = ~BLANK[data]
    starts, ends = inked.copy(), inked.copy()
    starts[1:] &= ~inked[:-1]
    ends[:-1] &= ~inked[1:]
    edges = begins[(begins > 0) & (begins < len(data))]
    starts[edges] = inked[edges]
    ends[edges - 1] = inked[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))))
    return mix((sums[last + 1] - sums[first]) * powers(INVERSE, len(data))[first]), np.searchsorted(first, begins)


def shingle_sets(data: np.ndarray, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, ascending, and where each text's set begins.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words, first = word_codes(data, begins)
    counts = np.diff(first)
    full = max(0, len(words) - n + 1)
    code = np.zeros(full, np.uint64)
    for i in range(n):
        code = code * BASE + words[i : i + full]
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = owner[:full] == owner[n - 1 :] if full else np.zeros(0, bool)
    code, owner = mix(code[inside]), owner[:full][inside]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.full(len(short), n, np.uint64)
        for i in range(n - 1):
            more = counts[short] > i
            whole[more] = (whole[more] + np.uint64(i + 1)) * BASE + words[first[short[more]] + i]
        code, owner = np.concatenate((code, mix(whole))), np.concatenate((owner, short))
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    kept = np.ones(len(code), bool)
    kept[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[kept], np.searchsorted(owner[kept], np.arange(len(counts) + 1))

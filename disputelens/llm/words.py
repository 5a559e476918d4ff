"""Words and word shingles of a text as 64-bit hashes, found on its UTF-8 bytes.

A word is a run of letters, digits and characters outside ASCII.  Case is
folded for A-Z and the accented Latin-1 letters, which keeps byte positions.
"""

from __future__ import annotations

import numpy as np

GOLD = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x100000001B3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folding() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


FOLD = _folding()
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word; empty arrays for null or wordless text."""
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")
    raw = FOLD[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = IN_WORD[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # À to Þ are 0xC3 0x80 to 0xC3 0x9E in UTF-8 and lie 32 below their lower-case forms; × does not.
    upper = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)) + 1
    raw[upper] += 32
    at = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(raw)]])))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, BASE, np.uint64))
    value = (raw.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(at, len(powers) - 1)]
    value[inside[1:-1] == 0] = 0
    return mix(np.add.reduceat(value, starts)), starts, ends


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * GOLD + words[i:len(words) - size + 1 + i]
    return mix(runs)

"""Sets of word shingles, hashed a block of texts at a time."""

from __future__ import annotations

import numpy as np

from frameyard.llm.common import RollingHash, mix

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_rolling = RollingHash()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block of texts, A-Z in lower case, and where each text's words begin, with the end."""
    cut = np.ones(len(data) + 1, bool)
    cut[1:] = SPACE[data] if len(data) else True
    cut[offsets] = True
    visible = ~SPACE[data]
    starts = np.flatnonzero(visible & cut[:-1])
    after = np.ones(len(data) + 1, bool)
    after[:-1] = ~visible
    after[offsets] = True
    ends = np.flatnonzero(visible & after[1:]) + 1
    return _rolling.slices(_rolling.prefixes(LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` words."""
    n = max(len(words) - width + 1, 0)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : n + k])
    return out


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The distinct shingles of each text of a block, ascending; a shorter text is one shingle, a wordless one has none."""
    words, edges = word_hashes(data, offsets)
    shingles = runs(words, width)
    return [np.unique(shingles[a : b - width + 1]) if b - a >= width else runs(words[a:b], b - a) if b > a else words[:0] for a, b in zip(edges, edges[1:])]

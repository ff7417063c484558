"""Hashes of words and word shingles for whole Arrow columns of text, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**64, 16, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# Bytes of text hashed at once; a longer text is hashed alone.
SLICE = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of texts that lie end to end in ``data``, text i from ``bounds[i]`` to ``bounds[i + 1]``.

    Returns the hashes and the index of the first word of each text (and the number of words, last).
    """
    inside = ~_SPACE[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    start[cuts] = inside[cuts]
    at = np.flatnonzero(start)
    firsts = np.searchsorted(at, bounds)
    if not len(at):
        return np.zeros(0, np.uint64), firsts
    letters = np.flatnonzero(inside)
    word = np.searchsorted(letters, at)
    lengths = np.diff(word, append=len(letters))
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR, np.uint64))
    places = np.arange(len(letters)) - np.repeat(word, lengths)
    return mixed(np.add.reduceat(_BYTE[data[letters]] * powers[places], word) + lengths.astype(np.uint64)), firsts


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``k`` words.

    A text of fewer words has one shingle, the whole sequence; without words, or null, it has none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + SLICE, "right")) - 1)
        words, firsts = word_hashes(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
        runs = len(words) - k + 1
        shingles = mixed(sum(words[p:runs + p] * _PLACES[p] for p in range(k))) if runs > 0 else words[:0]
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if end - first >= k:
                yield np.unique(shingles[first:end - k + 1])
            elif end > first:
                short = words[first:end]
                yield mixed((short * _PLACES[k:k + len(short)]).sum(keepdims=True))
            else:
                yield words[:0]
        i = j

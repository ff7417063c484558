"""Finds stretches of text that repeat themselves with a fixed period, and collapses them to one period.

The words of many texts lie end to end. For periods from B to 2B, with B doubling, every aligned block of B
words is compared with all its shifts in the window that follows: the sum of squared differences, by a number-theoretic
transform over integers, is zero where the block occurs again. (A block that holds a word which does not occur again within
reach can't, so it is not transformed.) Each such distance is a seed that is extended, word by word, to both sides as far as
the period holds. A repeat of three periods always holds a whole block that occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A repeat has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
FIRST_BLOCK = 8
# A prime whose roots of unity reach blocks of 2**22 words, and a generator of its residues.
PRIME, GENERATOR = 998_244_353, 3
# Bytes of text handled at once, and numbers transformed or compared at once.
SLICE, CELLS = 1 << 20, 1 << 19

_roots: dict[tuple[int, bool], np.ndarray] = {}


def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    if (size, inverse) not in _roots:
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(max(1, size // 2), np.int64)
        done = 1
        while done < len(powers):
            more = min(done, len(powers) - done)
            powers[done:done + more] = powers[:more] * pow(root, done, PRIME) % PRIME
            done += more
        _roots[size, inverse] = powers
    return _roots[size, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row modulo PRIME, in bit-reversed order; the length is a power of two."""
    shape, width = rows.shape, rows.shape[1]
    while width > 1:
        halves = rows.reshape(-1, 2, width // 2)
        low, high = halves[:, 0], halves[:, 1]
        both = low + high
        rows = np.stack([np.where(both >= PRIME, both - PRIME, both), (low - high + PRIME) * _powers(width, False) % PRIME], axis=1)
        width //= 2
    return rows.reshape(shape)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    shape, width = rows.shape, 2
    while width <= shape[1]:
        halves = rows.reshape(-1, 2, width // 2)
        low, high = halves[:, 0], halves[:, 1] * _powers(width, True) % PRIME
        both, less = low + high, low - high
        rows = np.stack([np.where(both >= PRIME, both - PRIME, both), np.where(less < 0, less + PRIME, less)], axis=1)
        width *= 2
    return rows.reshape(shape) * pow(shape[1], -1, PRIME) % PRIME


def recurrences(values: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of ``size`` values at ``starts`` that occur again ``low`` to ``high - 1`` places on: indexes and distances."""
    window = high - low + size - 1
    width = 1 << (window - 1).bit_length()
    values = np.concatenate([values, np.zeros(high + size, np.int64)])
    squares = np.concatenate([[0], np.cumsum(values * values % PRIME)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    rows = max(1, CELLS // width)
    for first in range(0, len(starts), rows):
        at = starts[first:first + rows, None]
        blocks, windows = np.zeros((2, len(at), width), np.int64)
        blocks[:, :size] = values[at + np.arange(size)[::-1]]
        windows[:, :window] = values[at + low + np.arange(window)]
        products = restore(transform(blocks) * transform(windows) % PRIME)[:, size - 1:size - 1 + high - low]
        shifted = at + np.arange(low, high)
        differences = squares[at + size] - squares[at] + squares[shifted + size] - squares[shifted] - 2 * products
        block, distance = np.nonzero(differences % PRIME == 0)
        found.append((block + first, distance + low))
    return np.concatenate([b for b, _ in found]), np.concatenate([d for _, d in found])


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """For how many places from ``at`` on, in the direction of ``step``, words equal those ``distance`` later; at most ``room``."""
    reach, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(active):
        going = []
        rows = max(1, CELLS // width)
        for part in (active[i:i + rows] for i in range(0, len(active), rows)):
            places = reach[part, None] + np.arange(width)
            inside = places < room[part, None]
            here = np.where(inside, at[part, None] + step * places, 0)
            same = inside & (words[here] == words[np.where(inside, here + distance[part, None], 0)])
            whole = same.all(axis=1)
            reach[part] += np.where(whole, width, same.argmin(axis=1))
            going.append(part[whole])
        active, width = np.concatenate(going), min(2 * width, CELLS)
    return reach


def _next(words: np.ndarray) -> np.ndarray:
    """How far each word is from where it occurs next; the number of all words if it doesn't."""
    order = np.argsort(words, kind="stable")
    apart = np.full(len(words), len(words))
    again = words[order[1:]] == words[order[:-1]]
    apart[order[:-1][again]] = np.diff(order)[again]
    return apart


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All repeats in texts that lie end to end, text i from ``bounds[i]`` to ``bounds[i + 1]``: start, length and period.

    Sorted by start and period. ``words`` are numbers, equal for equal words.
    """
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lengths = np.diff(bounds)
    # random values make unequal blocks differ by a multiple of PRIME only by chance, which the extension then notices
    values = np.random.default_rng(11).integers(0, PRIME, int(words.max(initial=0)) + 1)[words]
    runs = np.zeros((0, 3), np.int64)
    apart_next = _next(words)
    size = FIRST_BLOCK
    while LEAST_PERIODS * size <= lengths.max(initial=0):
        low = 1 if size == FIRST_BLOCK else size
        starts = np.arange(0, len(words) - size + 1, size)
        least = max(LEAST_WORDS, LEAST_PERIODS * low)
        farthest = apart_next[:len(starts) * size].reshape(-1, size).max(axis=1, initial=0)
        starts = starts[(lengths[texts[starts]] >= least) & (farthest < 2 * size)]
        block, distance = recurrences(values, starts, size, low, 2 * size)
        at = starts[block]
        # what lies inside a repeat of a shorter period has a multiple of that as its own
        ends = np.zeros(len(words), np.int64)
        np.maximum.at(ends, runs[:, 0], runs[:, 0] + runs[:, 1])
        last = at + distance + size
        kept = (last <= bounds[texts[at] + 1]) & (last > np.maximum.accumulate(ends)[at])
        order = np.lexsort((at[kept], distance[kept]))
        at, distance = at[kept][order], distance[kept][order]
        while len(at):
            # blocks that follow each other at one distance belong to one repeat
            head = np.ones(len(at), bool)
            head[1:] = (at[1:] != at[:-1] + size) | (distance[1:] != distance[:-1])
            first, apart, text = at[head], distance[head], texts[at[head]]
            before = _reach(words, first - 1, apart, first - bounds[text], -1)
            after = _reach(words, first, apart, bounds[text + 1] - apart - first, 1)
            long = before + after + apart
            good = long >= np.maximum(LEAST_WORDS, LEAST_PERIODS * apart)
            runs = np.concatenate([runs, np.stack([first - before, long, apart], axis=1)[good]])
            # a seed that chance made ends its repeat early; go on behind it
            rest = at >= (first + np.maximum(after, 1))[np.cumsum(head) - 1]
            at, distance = at[rest], distance[rest]
        size *= 2
    # a repeat of one period is also found by its multiples
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """The repeats of each text, and the text with one period of each."""
    split = [(text or "").encode().split() for text in texts]
    bounds = np.cumsum([0, *map(len, split)])
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for part in split for w in part), np.int64, int(bounds[-1]))
    runs = find_runs(words, bounds)
    cuts = np.searchsorted(runs[:, 0], bounds)
    for i, part in enumerate(split):
        own = runs[cuts[i]:cuts[i + 1]] - [bounds[i], 0, 0]
        if len(own):
            drops = np.zeros(len(part) + 1, np.int64)
            np.add.at(drops, own[:, 0] + own[:, 2], 1)
            np.add.at(drops, own[:, 0] + own[:, 1], -1)
            part = [part[j] for j in np.flatnonzero(np.cumsum(drops)[:-1] == 0)]
        yield [dict(zip(("start", "length", "period"), run)) for run in own.tolist()], b" ".join(part).decode()


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (start, length and period of each repeat, in words) and ``text``.

    A repeat is a stretch of at least LEAST_WORDS words and LEAST_PERIODS periods that can't be longer; its period is the
    smallest one. In ``text`` each repeat keeps its first period, and the remaining words are joined by one space. Words end at
    ASCII white space. Null and empty texts have no repeats and an empty ``text``; rows that repeat all come out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            sizes = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
            while first < batch.num_rows:
                end = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE, "right")))
                part = batch.slice(first, end - first)
                found = list(_collapsed(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "runs": pa.array([r for r, _ in found], RUNS),
                                                  "text": pa.array([t for _, t in found], pa.string())})
                first = end

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

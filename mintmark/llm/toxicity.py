"""Scores the toxicity of documents by their nearest labelled examples.

Documents are TF-IDF vectors over all terms of the examples. A term weighs more the less chance explains how it is split over
toxic and other examples. Similar examples lie next to each other in small blocks. For terms that few examples have,
an inverted index gives exact shares of all similarities; for the others, the greatest weight in a block bounds what its
examples can add, and only blocks that can still hold one of the nearest are opened. Their labels vote by cosine similarity.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import NULL_ID, SEPARATORS, keyed, stored

# Labelled documents to learn from, chosen by a hash.
MAX_EXAMPLES = 2_000
NEIGHBOURS, BLOCK = 10, 8
# Terms that more than one in so many examples have are bounded by blocks.
COMMON = 16
# Blocks opened before the others are judged, and documents that look for their neighbours together.
FIRST_BLOCKS, QUERIES = 8, 256
# Besides whole words, their beginnings of these lengths are terms, which joins the forms of a word.
BEGINNINGS = range(3, 9)
# Marks a beginning; words can't hold it.
CUT = "-"
# Scripts without spaces between words (Thai to Lao, Burmese, Khmer, kana, Han), where every window of these lengths is a term.
UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]")
WINDOWS = range(2, 5)
# Votes that every document has for the share of toxic examples.
PRIOR_VOTES = 0.05
# The log-likelihood ratio that chance alone reaches for one term in twenty, and the weight that such terms keep.
CHANCE, LEAST_WEIGHT = 3.84, 0.1
# Words whose terms a task remembers.
REMEMBERED = 300_000

# All separators are single bytes, which no other character holds in UTF-8.
_TO_SPACES = re.sub(SEPARATORS.encode(), lambda found: b" " * len(found[0]), bytes(range(256)))


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text in order, among empty ones."""
    return (text or "").lower().encode().translate(_TO_SPACES).decode().split(" ")


def terms_of(word: str) -> list[str]:
    """The terms that a word counts for."""
    if not word.isascii() and UNSPACED.search(word):
        return [word[i:i + n] for n in WINDOWS for i in range(len(word) - n + 1)] or [word]
    return [word, *[word[:n] + CUT for n in BEGINNINGS if n < len(word)]]


class Terms(dict):
    """Numbers the terms of texts; with ``listed``, only those it has. As a dictionary it holds the numbers of the words it remembers."""

    def __init__(self, listed: dict[str, int] | None = None):
        super().__init__()
        self.open, self.listed = listed is None, {} if listed is None else listed

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = self[word] = tuple(self._numbers(word)) if word else ()
        return found

    def _numbers(self, word: str) -> list[int]:
        if self.open:
            return [self.listed.setdefault(t, len(self.listed)) for t in terms_of(word)]
        if word.isascii() or not UNSPACED.search(word):
            found = [self.listed[word]] if word in self.listed else []
            for n in BEGINNINGS:
                number = self.listed.get(word[:n] + CUT) if n < len(word) else None
                if number is None:  # then no longer beginning is listed
                    break
                found.append(number)
            return found
        return [self.listed[t] for t in terms_of(word) if t in self.listed]

    def _found(self, words: Iterable[str]) -> list[tuple[int, ...]]:
        """The numbers of the terms of each word."""
        if len(self) > REMEMBERED:
            self.clear()
        return list(map(self.__getitem__, words))

    def numbers(self, text: str | None) -> np.ndarray:
        """The numbers of a text's terms, in any order; those that several words share repeat."""
        return np.fromiter(chain.from_iterable(self._found(set(words_of(text)))), np.int32)

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's terms in order, and how often each occurs."""
        words = Counter(words_of(text))
        found = self._found(words)
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.fromiter(map(len, found), np.int64, len(found)))
        # a number and its times share an integer, as plain integers sort fastest
        both = np.sort((np.fromiter(chain.from_iterable(found), np.int64, len(times)) << 32) | times)
        numbers = (both >> 32).astype(np.int32)
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        return numbers[first], np.add.reduceat(both & 0xFFFFFFFF, first).astype(np.float32) if len(first) else np.zeros(0, np.float32)


class BlockMaxIndex:
    """An index over unit vectors that finds the examples nearest to a query by cosine."""

    def __init__(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], terms: int):
        """``vectors`` are pairs of term numbers below ``terms`` and their weights."""
        vectors = list(vectors)
        self.size = len(vectors)
        self.order = np.arange(self.size)
        self._lay_out(vectors, terms)
        # with each leader, those that resemble it most
        leaders = [vectors[i] for i in range(0, self.size, max(1, self.size // 64))]
        if leaders:
            shares, common = self._shares(leaders)
            likeness = (shares + common @ self.rows.T)[:, :self.size].T
            self.order = np.lexsort((-likeness.max(axis=1), likeness.argmax(axis=1)))
            self._lay_out([vectors[i] for i in self.order], terms)

    @classmethod
    def restored(cls, parts: dict) -> BlockMaxIndex:
        """The index that had these attributes."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def _lay_out(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> None:
        numbers = np.concatenate([np.zeros(0, np.int32), *[n for n, _ in vectors]])
        weights = np.concatenate([np.zeros(0, np.float32), *[w for _, w in vectors]]).astype(np.float32)
        examples = np.repeat(np.arange(self.size, dtype=np.int32), [len(n) for n, _ in vectors])
        times = np.bincount(numbers, minlength=terms)
        common = np.flatnonzero(times * COMMON > self.size)
        self.column = np.full(terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        blocks = -(-self.size // BLOCK)
        self.rows = np.zeros((blocks * BLOCK, len(common)), np.float32)
        full = self.column[numbers] >= 0
        self.rows[examples[full], self.column[numbers[full]]] = weights[full]
        self.bounds = self.rows.reshape(blocks, BLOCK, len(common)).max(axis=1, initial=0)
        numbers, examples, weights = numbers[~full], examples[~full], weights[~full]
        order = np.argsort(numbers, kind="stable")
        self.examples, self.weights = examples[order], weights[order]
        self.starts = np.searchsorted(numbers[order], np.arange(terms + 1)).astype(np.int32)

    def _rare(self, numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The share of the rare terms in the similarity to each example."""
        first, lengths = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(self.examples[at], self.weights[at] * np.repeat(weights, lengths), len(self.rows)).astype(np.float32)

    def _shares(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """A row per query: the shares of the rare terms in all similarities, and the weights of the common terms."""
        scores, common = np.zeros((len(queries), len(self.rows)), np.float32), np.zeros((len(queries), self.rows.shape[1]), np.float32)
        for i, (numbers, weights) in enumerate(queries):
            column = self.column[numbers]
            common[i, column[column >= 0]] = weights[column >= 0]
            scores[i] = self._rare(numbers[column < 0], weights[column < 0])
        return scores, common

    def _open(self, wanted: np.ndarray, scores: np.ndarray, common: np.ndarray) -> None:
        """Complete the similarities of queries to the blocks that they want; each block is read once for all of them."""
        for block in np.flatnonzero(wanted.any(axis=0)).tolist():
            queries, part = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            scores[queries, part] += common[queries] @ self.rows[part].T

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[list[list[tuple[float, int]]], float]:
        """For each query the ``k`` examples of the greatest positive similarity, and all that tie with the last; and the share of blocks opened."""
        if not queries or not self.size:
            return [[] for _ in queries], 0.0
        scores, common = self._shares(queries)
        limits = scores.reshape(len(queries), -1, BLOCK).max(axis=2) + common @ self.bounds.T + 1e-4
        # a part of a similarity is a lower bound of it, so the k-th greatest so far can only grow
        last = lambda: np.partition(scores, -k, axis=1)[:, -k:][:, :1] if scores.shape[1] > k else np.zeros((len(queries), 1), np.float32)
        opened = limits >= np.partition(limits, -min(FIRST_BLOCKS, limits.shape[1]), axis=1)[:, -min(FIRST_BLOCKS, limits.shape[1])][:, None]
        self._open(opened, scores, common)
        more = ~opened & (limits >= last())
        self._open(more, scores, common)
        opened |= more
        scores[~np.repeat(opened, BLOCK, axis=1)] = 0
        scores = np.round(scores, 5)
        found = []
        for row, least in zip(scores, last()[:, 0]):
            kept = np.flatnonzero((row > 0) & (row >= least))
            kept = kept[np.argsort(-row[kept], kind="stable")]
            found.append(list(zip(row[kept].tolist(), self.order[kept].tolist())))
        return found, float(opened.mean())


def _unit(terms: np.ndarray, times: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = (1 + np.log(times)) * weights[terms]
    return terms, (found / (np.linalg.norm(found) or 1)).astype(np.float32)


def telling(vectors: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, terms: int) -> np.ndarray:
    """A weight per term: the square root of how far its log-likelihood ratio, which tells how badly chance explains its
    split over toxic and other examples, exceeds what chance reaches.
    """
    numbers = np.concatenate([np.zeros(0, np.int32), *[n for n, _ in vectors]])
    times = np.bincount(numbers, minlength=terms).astype(float)
    hits = np.bincount(numbers, np.repeat(toxic, [len(n) for n, _ in vectors]), terms)
    share = min(max(toxic.mean() if len(toxic) else 0, 1e-9), 1 - 1e-9)
    part = lambda n, share: n * np.log(np.maximum(n, 1) / (np.maximum(times, 1) * share))
    return np.sqrt(np.maximum(0, 2 * (part(hits, share) + part(times - hits, 1 - share)) - CHANCE)) + LEAST_WEIGHT


def _model(shared: Broadcast):
    """What was learned, unpacked once per worker, with its list of terms as ``Terms``: tasks share the words that these remember."""
    value = shared.value
    if "model" not in value:
        listed, *others = pickle.loads(zlib.decompress(value["packed"]))
        value["model"] = Terms(listed), *others
    return value["model"]


def _packed(rows: DataFrame, learn) -> Broadcast:
    """What ``learn`` makes of all batches of a small table; one task runs it, and the driver only passes it on."""
    packed = lambda batches: zlib.compress(pickle.dumps(learn(batches)), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"packed": pa.array([packed(batches)], pa.binary())})

    row = rows.coalesce(1).mapInArrow(run, "packed binary").first()
    # an empty table has no task
    return rows.sparkSession.sparkContext.broadcast({"packed": bytes(row[0]) if row else packed(iter(()))})


def _learned(batches: Iterator[pa.RecordBatch]):
    """The terms of the examples, each example's numbers and times, its label and its id."""
    terms, vectors, toxic, ids = Terms(), [], [], []
    for batch in batches:
        vectors += [terms.count(text) for text in batch.column("text").to_pylist()]
        toxic += batch.column("toxic").to_pylist()
        ids += batch.column("_id").to_pylist()
    return terms.listed, vectors, np.array(toxic, float), ids


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples).

    ``labels`` has the doc_id and toxic (0 or 1) of documents of ``docs`` to learn from; of these,
    MAX_EXAMPLES different texts at most are used. Rows with a null label or id teach nothing. A document that shares no
    term with any example, such as an empty or null text, scores the share of toxic examples, and has no
    evidence; without any labels all scores are 0. Document frequencies count all documents.
    """
    keys = keyed(docs)
    chosen = stored(labels.where("toxic is not null and doc_id is not null")
                    .groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
                    .orderBy(F.xxhash64("_id")).limit(2 * MAX_EXAMPLES), "labels")
    examples = (keys.join(F.broadcast(chosen), "_id").groupBy("_hash").agg(F.min("_id").alias("_id"), F.max("toxic").alias("toxic"), F.first("text").alias("text"))
                .orderBy(F.xxhash64("_id"), "_hash").limit(MAX_EXAMPLES).select("_id", "toxic", "text"))
    learned = _packed(stored(examples, "examples"), _learned)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _model(learned)[0]
        total = np.zeros(len(terms.listed) + 1, np.int64)  # the last is the number of documents
        for batch in batches:
            for text in batch.column("text").to_pylist():
                total[terms.numbers(text)] += 1  # numpy adds once where numbers repeat
            total[-1] += len(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"number": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    def index(batches: Iterator[pa.RecordBatch]):
        terms, vectors, toxic, ids = _model(learned)
        uses = np.zeros(len(terms.listed) + 1)
        for batch in batches:
            uses[batch.column("number").to_numpy()] = batch.column("n").to_numpy()
        weights = np.log((1 + uses[-1]) / (1 + uses[:-1])) * telling(vectors, toxic, len(terms.listed))
        return terms.listed, weights, vars(BlockMaxIndex((_unit(*v, weights) for v in vectors), len(terms.listed))), toxic, ids

    uses = keys.select("text").mapInArrow(frequencies, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    shared = _packed(stored(uses, "document-frequencies"), index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, parts, toxic, ids = _model(shared)
        index = BlockMaxIndex.restored(parts)
        prior = float(toxic.mean()) if len(toxic) else 0.0
        for batch in batches:
            scores, evidence = [], []
            texts = batch.column("text")
            found = (near for first in range(0, len(texts), QUERIES)
                     for near in index.nearest([_unit(*terms.count(t), weights) for t in texts.slice(first, QUERIES).to_pylist()], NEIGHBOURS + 1)[0])
            for own, near in zip(batch.column("_id").to_pylist(), found):
                near = [(s, i) for s, i in near if ids[i] != own]  # an example is no evidence for itself
                votes = sum(s for s, _ in near)
                scores.append(float(sum(s * toxic[i] for s, i in near) + PRIOR_VOTES * prior) / (votes + PRIOR_VOTES))
                evidence.append([ids[i] for _, i in near[:NEIGHBOURS]])
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array([None if i == NULL_ID else i for i in batch.column("_id").to_pylist()], pa.int64()),
                                              "score": pa.array(scores, pa.float64()), "evidence": pa.array(evidence, pa.list_(pa.int64()))})

    scored = stored(keys.select("_id", "text").mapInArrow(run, "doc_id long, score double, evidence array<bigint>"), "scores")
    learned.destroy()
    shared.destroy()
    return scored

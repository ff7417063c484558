"""Groups the spelling variants of words under their most frequent form.

Words are near if one letter inserted, deleted or replaced turns one into the other. All words of the
vocabulary are in Bloom filters, one per length, which every task gets. A task makes the edits of its words as hashes and
looks them up there, one 64-bit block per edit; only those that a filter knows are written out and joined with the
vocabulary, which removes the filter's errors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Words counted in a task before their counts are sent on.
COUNTED = 200_000
# 64-bit blocks per word, and the most that all filters have together (32 MB). A larger vocabulary fills them
# more, so that more edits go to the join; results stay the same.
BLOCKS_PER_WORD, MAX_BLOCKS = 0.5, 1 << 22
# The bits that words can set in their block: five, or fewer where two are the same.
_MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(5).integers(0, 64, (4096, 5), dtype=np.uint64), axis=1)
# Filter blocks sent to the driver in one row.
CHUNK = 1 << 13
_FACTOR = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, least_length: int = 5, least_times: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of all texts that are long and frequent enough. Only A-Z are lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            words = [w for w in total if len(w) >= least_length]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([total[w] for w in words], pa.int64())})

        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                total.update(LETTERS.findall((text or b"").lower().decode()))  # bytes lower A-Z only
                if len(total) > COUNTED:
                    yield sent()
                    total.clear()
        yield sent()

    counts = docs.selectExpr("cast(text as string) text").mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _by_length(words: pa.Array) -> Iterator[np.ndarray]:
    """The code points of the words, one array per length."""
    parts: dict[int, list[str]] = {}
    for word in words.to_pylist():
        parts.setdefault(len(word), []).append(word)
    for length, part in parts.items():
        yield np.array(part, f"U{length}").view(np.uint32).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.array([pow(_FACTOR, i + 1, 1 << 64) for i in range(length)], np.uint64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """A sum per word, to which each letter adds its code point times a power for its place."""
    return (letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


def _slots(sums: np.ndarray, first: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word among the ``size`` blocks from ``first`` on, and its bits in there."""
    h = (sums ^ (sums >> np.uint64(29))) * np.uint64(_FACTOR)
    place = (h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
    return first + place.view(np.int64), _MASKS[(h >> np.uint64(16)) & np.uint64(len(_MASKS) - 1)]


def _filters(words: DataFrame) -> tuple[np.ndarray, dict[int, tuple[int, int]]]:
    """All filters in one array, with the first block and the number of blocks of each length."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    scale = min(BLOCKS_PER_WORD, MAX_BLOCKS / (sum(counts.values()) or 1))
    shards, end = {}, 0
    for length, count in sorted(counts.items()):
        shards[length] = (end, int(count * scale) + 1)
        end += shards[length][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in _by_length(batch.column("word")):
                block, bits = _slots(_sums(letters), *shards[letters.shape[1]])
                yield pa.RecordBatch.from_pydict({"block": block, "bits": bits.view(np.int64)})

    chunk = F.floor(F.col("block") / CHUNK)
    rows = (words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
            .groupBy(chunk.alias("chunk")).agg(F.collect_list("block").alias("blocks"), F.collect_list("bits").alias("bits")))
    blocks = np.zeros(end, np.uint64)
    for part in rows.toLocalIterator():  # MAX_BLOCKS in all
        blocks[part["blocks"]] = np.array(part["bits"], np.int64).view(np.uint64)
    return blocks, shards


def _edits(letters: np.ndarray, alphabet: np.ndarray, blocks: np.ndarray, shards: dict[int, tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and those of their edits, as code points, that the filters know.

    Edits drop a letter or replace it by a greater one; the others are the same pairs seen from their second word.
    """
    count, length = letters.shape
    powers, sums = _powers(length), _sums(letters)

    def known(edited: np.ndarray, size: int) -> np.ndarray:
        block, bits = _slots(edited, *shards[size])
        return np.flatnonzero(blocks[block] & bits == bits)

    if length - 1 in shards:
        # behind the dropped letter, all move up by one place
        moved = letters[:, 1:] * powers[:-1]
        tails = np.concatenate([np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1], np.zeros((count, 1), np.uint64)], axis=1)
        heads = np.cumsum(np.concatenate([np.zeros((count, 1), np.uint64), letters[:, :-1] * powers[:-1]], axis=1), axis=1, dtype=np.uint64)
        for place in range(length):
            # dropping any letter of a row of equal ones gives the same word
            rows = np.flatnonzero(letters[:, place] != letters[:, place - 1]) if place else np.arange(count)
            rows = rows[known(heads[rows, place] + tails[rows, place], length - 1)]
            yield rows, np.delete(letters[rows], place, axis=1)
    for place in range(length):
        for letter in alphabet.tolist():
            rows = np.flatnonzero(letters[:, place] < letter)
            change = (np.uint64(letter) - letters[rows, place]) * powers[place]
            rows = rows[known(sums[rows] + change, length)]
            edited = letters[rows]
            edited[:, place] = letter
            yield rows, edited


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words of a vocabulary (``word``, ``n``): ``word``, ``n``, ``near`` and ``near_n``."""
    spark = words.sparkSession
    blocks, shards = _filters(words)
    # at most the letters there are
    alphabet = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint32)
    shared = spark.sparkContext.broadcast((blocks, shards, alphabet))

    def text(letters: np.ndarray) -> pa.Array:
        return pa.array(np.ascontiguousarray(letters, np.uint32).view(f"U{letters.shape[1]}").ravel().tolist(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, shards, alphabet = shared.value
        for batch in batches:
            for letters in _by_length(batch.column("word")):
                for rows, edited in _edits(letters, alphabet, blocks, shards):
                    if len(rows):
                        yield pa.RecordBatch.from_pydict({"word": text(letters[rows]), "near": text(edited)})

    tasks = max(spark.sparkContext.defaultParallelism, int(sum(size for _, size in shards.values()) / BLOCKS_PER_WORD / 20_000))
    edits = words.select("word").repartition(tasks).mapInArrow(run, "word string, near string")
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").join(words, "word")
    pairs = stored(pairs.select("word", "n", "near", "near_n"), "near-words")
    shared.unpersist()
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def group_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Every word of a vocabulary (``word``, ``n``) with the form it is a variant of.

    Returns ``word``, ``n``, ``n_near`` (its near words), ``form`` (the most frequent of these, the first in code-point order
    of several, if it is at least ``factor`` (2 or more) times as frequent; else null), ``form_n`` and ``root`` (where forms lead in the end; the word
    itself if it has none). An empty vocabulary gives no rows.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("likely", -F.col("best.less") >= factor * F.col("n"))
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("likely"), F.col("best.near")).alias("form"),
                                F.when(F.col("likely"), -F.col("best.less")).alias("form_n")), "forms")
    # each round doubles the steps taken; as counts double with every step, there are few
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").take(1):
            break
        roots = roots.drop("moved")
    return (found.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Identifies languages by cross-parsing: how few phrases of a language's sample text make up a document.

Each language's sample becomes a suffix automaton, which follows a text for as long as it matches some
part of the sample. Where it can't go on, a phrase ends and the next one begins. A text in the sample's
language is parsed into fewer, longer phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmark.llm.frames import NULL_ID, keyed

# Sample per language: documents, characters of each, and characters in all.
SAMPLE_DOCUMENTS, SAMPLE_EACH, SAMPLE_CHARS = 60, 3000, 40_000
# Symbols: one for all that separates words, one for rare letters, and the frequent letters.
SYMBOLS = 64
SPACE, RARE, PAD = 0, 1, SYMBOLS - 1
# Texts are parsed side by side in pieces of so many symbols.
WIDTH = 256
NEW_PHRASE = np.int32(1 << 30)


def alphabet(texts: list[str]) -> np.ndarray:
    """A table from code points to symbols; upper and lower case share one."""
    letters = [c for c, _ in Counter(c for t in texts for c in t.lower() if c.isalpha()).most_common(SYMBOLS - 3)]
    symbols = {c: i for i, c in enumerate(letters, RARE + 1)}
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            table[point] = symbols.get(c.lower(), RARE)
    return table


def encode(text: str, table: np.ndarray) -> np.ndarray:
    """The symbols of a text, with one space for each run of other characters."""
    symbols = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = symbols != SPACE
    keep[1:] |= symbols[:-1] != SPACE
    return symbols[keep]


def automaton(sample: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``sample`` as a table from state and symbol to the next state.

    Where there is no way on, the entry leads to where the symbol leads from the start, plus NEW_PHRASE.
    """
    ways, links, lengths, last = [{}], [-1], [0], 0
    for symbol in sample.tolist():
        new = len(ways)
        ways.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at != -1 and symbol not in ways[at]:
            ways[at][symbol] = new
            at = links[at]
        if at != -1:
            to = ways[at][symbol]
            if lengths[to] == lengths[at] + 1:
                links[new] = to
            else:
                copy = len(ways)
                ways.append(dict(ways[to]))
                lengths.append(lengths[at] + 1)
                links.append(links[to])
                while at != -1 and ways[at].get(symbol) == to:
                    ways[at][symbol] = copy
                    at = links[at]
                links[to] = links[new] = copy
        last = new
    table = np.full((len(ways), SYMBOLS), -1, np.int32)
    for state, row in enumerate(ways):
        table[state, list(row)] = list(row.values())
    start = np.where(table[0] < 0, 0, table[0])
    table = np.where(table < 0, start | NEW_PHRASE, table).astype(np.int32)
    table[:, RARE] = NEW_PHRASE
    table[:, PAD] = 0
    return table.ravel()


def phrases(texts: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """The number of phrases of each text."""
    pieces = np.array([-(-len(t) // WIDTH) for t in texts])
    grid = np.full((int(pieces.sum()), WIDTH), PAD, np.uint8)
    flat, starts = grid.ravel(), np.cumsum([0, *pieces[:-1]]) * WIDTH
    for text, start in zip(texts, starts.tolist()):
        flat[start:start + len(text)] = text
    state, found = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int32)
    for column in np.ascontiguousarray(grid.T):
        state = table.take(state * SYMBOLS + column)
        found += state >> 30
        state &= NEW_PHRASE - 1
    owner = np.repeat(np.arange(len(texts)), pieces)
    return np.bincount(owner, found, len(texts)) + pieces


def _scored(table: np.ndarray, automata: dict[str, np.ndarray]):
    names = sorted(automata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("_id").to_pylist(), batch.column("text").to_pylist()
            first = 0
            while first < len(texts):
                end, size, symbols = first, 0, []
                while end < len(texts) and (size < 1 << 20):  # a longer text is parsed alone
                    symbols.append(encode(texts[end] or "", table))
                    size += len(symbols[-1])
                    end += 1
                counts = np.stack([phrases(symbols, automata[n]) for n in names]) if names else np.zeros((1, len(symbols)))
                letters = np.array([bool((s != SPACE).any()) for s in symbols]) & bool(names)
                best = counts.argmin(axis=0)
                sure = 1 / np.exp(np.minimum(0, counts.min(axis=0) - counts)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if i == NULL_ID else i for i in ids[first:end]], pa.int64()),
                    "lang_pred": pa.array([names[b] if ok else "und" for b, ok in zip(best.tolist(), letters.tolist())], pa.string()),
                    "score": pa.array(np.where(letters, sure, 0.0), pa.float64())})
                first = end

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document of ``docs``: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    ``labelled`` (doc_id, text, lang) gives a bounded sample per language: of SAMPLE_DOCUMENTS documents,
    chosen by a hash of their ids, the first SAMPLE_EACH characters, SAMPLE_CHARS in all. Every text is
    parsed whole. Texts that are null or have no letter are ``und`` with score 0, as all are without
    labelled text. Of equally good languages the first in the alphabet wins.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "text")
    rows = (labelled.where("lang is not null and text rlike '\\\\p{L}'")
            .select("doc_id", F.substring("text", 1, SAMPLE_EACH).alias("text"), F.col("lang").cast("string").alias("lang"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS).orderBy("lang", "n").collect())
    samples: dict[str, str] = {}
    for row in rows:
        samples[row["lang"]] = (samples.get(row["lang"], "") + " " + row["text"])[:SAMPLE_CHARS]
    table = alphabet(list(samples.values()))
    automata = {name: automaton(encode(text, table)) for name, text in samples.items()}
    shared = docs.sparkSession.sparkContext.broadcast((table, automata))

    def run(batches):
        yield from _scored(*shared.value)(batches)

    return keyed(docs).select("_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")

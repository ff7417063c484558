"""Fingerprints of documents that survive shifts, and how much two documents have in common.

A gear hash over the last 32 bytes cuts a text where its content says so, so an edit only changes the
chunks around it. Cuts are normalised: they need more zero bits before the usual chunk size than after
it, which keeps sizes close together. A fingerprint is the set of chunk digests with their lengths.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import NULL_ID, keyed

GEAR = np.random.default_rng(31).integers(0, 2**32, 256, dtype=np.uint32)
# Bytes of a chunk: at least, usually, at most.
LEAST, USUAL, MOST = 12, 32, 128
STRICT, LOOSE = np.uint32(0b111111 << 26), np.uint32(0b1111 << 26)


def cuts(data: bytes) -> list[int]:
    """The ends of the chunks of ``data``."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # from the last `width` bytes to twice as many
        h[width:] += h[:-width] << np.uint32(width)
    places = np.flatnonzero((h & LOOSE) == 0)
    ends, last = [], 0
    for end, strict in zip((places + 1).tolist(), ((h[places] & STRICT) == 0).tolist()):
        while end - last > MOST:
            last += MOST
            ends.append(last)
        if end - last >= (LEAST if strict else USUAL):
            last = end
            ends.append(end)
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def fingerprint(text: str) -> dict[int, int]:
    """The digest of each distinct chunk with its length; empty for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return {}
    ends, view = cuts(data), memoryview(data)
    return {zlib.crc32(view[a:b]): b - a for a, b in zip([0, *ends], ends)}


def encoded(chunks: dict[int, int]) -> str:
    """A fingerprint as text: five bytes a chunk, by digest, in base 64."""
    rows = np.array(sorted(chunks.items()), np.uint32).reshape(-1, 2)
    packed = np.empty((len(rows), 5), np.uint8)
    packed[:, :4] = rows[:, 0].astype(">u4").view(np.uint8).reshape(-1, 4)
    packed[:, 4] = rows[:, 1]
    return base64.b64encode(packed.tobytes()).decode()


def decoded(text: str) -> dict[int, int]:
    packed = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 5)
    return dict(zip(packed[:, :4].copy().view(">u4").ravel().tolist(), packed[:, 4].tolist()))


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """The part of the longer document that the other contains, by length; two empty ones are alike."""
    if not a and not b:
        return 1.0
    return sum(a[x] for x in a.keys() & b.keys()) / max(sum(a.values()), sum(b.values()))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=COLUMNS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents that come in order, each with a look at the next; a block's last rows are only looked at."""
    before, out = None, []
    for batch in batches:
        for block, ahead, key, text in zip(*(batch.column(c).to_pylist() for c in ("block", "ahead", "_id", "text"))):
            chunks = fingerprint(text)
            if before and before[0] == block:
                _, key0, text0, chunks0 = before
                moved = len(text0) // 4
                edited = text0[:len(text0) - moved] + text[:moved]
                edited_chunks = fingerprint(edited)
                out.append((None if key0 == NULL_ID else key0, len(text0), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), encoded(chunks0),
                            encoded(edited_chunks), likeness(chunks0, edited_chunks), likeness(chunks0, chunks)))
            before = None if ahead else (block, key, text, chunks)
            if len(out) >= 2000:
                yield _batch(out)
                out = []
    if out:
        yield _batch(out)


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, and of its text with the last quarter replaced by the next one's start.

    Returns ``doc_id``, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited text and to the next document). Documents follow
    each other by id, null ids first, equal ids by a hash of the text, and the first follows the last. A null
    text is empty.
    """
    spark = docs.sparkSession
    docs = keyed(docs).withColumn("text", F.coalesce("text", F.lit("")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(parts)]
    found = docs.select(F.min("_id"), F.percentile_approx("_id", steps)).first()
    starts = np.unique(np.array([found[0], *found[1]] if found[0] is not None else [0], np.int64))
    last = len(starts) - 1

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), "right") - 1)

    @F.pandas_udf("boolean")
    def is_start(ids: pd.Series) -> pd.Series:
        return pd.Series(np.isin(ids.to_numpy(), starts))

    # the first rows of a block also go to the end of the one before, as what comes next
    own = F.struct(F.col("own").alias("block"), F.lit(False).alias("ahead"))
    next_to = F.struct(F.when(F.col("own") == 0, last).otherwise(F.col("own") - 1).alias("block"), F.lit(True).alias("ahead"))
    placed = (docs.withColumn("own", block_of("_id")).withColumn("starts", is_start("_id"))
              .withColumn("to", F.explode(F.when(F.col("starts"), F.array(own, next_to)).otherwise(F.array(own))))
              .select("to.block", "to.ahead", "_id", "_hash", "text"))
    return (placed.repartition(parts, "block").sortWithinPartitions("block", "ahead", "_id", "_hash")
            .mapInArrow(_compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                   "near_edited double, near_next double"))

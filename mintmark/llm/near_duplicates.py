"""Finds groups of near-duplicate documents by SuperMinHash signatures.

1. Every shingle of a document ranks all places of the signature in an order of its own, and a place keeps the
   shingle that ranks it first. As the ranks of one shingle are a permutation, places depend less on chance than
   with independent hashes, and ranking stops once every place is taken.
2. Bands of the signature are buckets. Two sets of 85 % similarity share none of them about once in 400 million times,
   of 80 % once in 300,000.
3. In each bucket the most typical set is compared with one set of every component there, as long as that joins some.
   Where components still meet, their members are compared if sizes, one-bit sketches and the number of shingles that no other
   of them has allow a link. All comparisons use the full sets, so every link is real, and no step lists the pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import keyed, original_id, stored
from mintmark.llm.graph import components
from mintmark.llm.ngram_join import _sets, _signature, _verified
from mintmark.llm.shingles import mixed, shingle_sets

PLACES, BANDS, ROWS = 256, 42, 6
# Standard deviations by which the sketches of linked sets may differ more than expected.
SLACK = 6
# Shingles whose ranks are drawn at once.
SLICE = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_FREE = np.uint64(2**64 - 1)
_MIX = np.random.default_rng(7).integers(1, 2**64, ROWS, dtype=np.uint64) | np.uint64(1)


def _place(key: np.ndarray, rank: int) -> np.ndarray:
    """The place that each shingle ranks at ``rank``; over all ranks, a permutation chosen by the shingle's ``key``."""
    byte = lambda i: (key >> np.uint64(8 * i)) & np.uint64(255)
    x = np.full(len(key), rank, np.uint64)
    for i in (0, 2, 4):
        x = ((byte(i) | np.uint64(1)) * x + byte(i + 1)) & np.uint64(PLACES - 1)
        x ^= x >> np.uint64(4)
    return x.astype(np.int64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of PLACES values per set of shingle hashes; two sets agree at a place with the probability of their similarity."""
    rows = np.full((len(sets), PLACES), _FREE)
    flat = rows.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    keys = mixed(shingles ^ np.uint64(_STEP))
    for rank in range(PLACES):
        if not len(shingles):
            break
        at = owner * PLACES + _place(keys, rank)
        free = flat[at] == _FREE if rank else slice(None)
        draw = mixed(shingles[free] + np.uint64(_STEP * (rank + 1) % 2**64)) >> np.uint64(8)
        np.minimum.at(flat, at[free], draw | np.uint64(rank) << np.uint64(56))
        left = (rows == _FREE).any(axis=1)[owner]
        if not left.all():
            owner, shingles, keys = owner[left], shingles[left], keys[left]
    return rows


def _signed(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands, sketches, waiting, size = [], [], [], [], [], 0

            def sign() -> None:
                rows = signatures(waiting)
                parts = rows[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
                bands.extend(mixed((parts * _MIX).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                sketches.extend(np.packbits((rows & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64))
                waiting.clear()

            for shingles in shingle_sets(batch.column("text"), k):
                sizes.append(len(shingles))
                names.append(_signature(shingles))
                waiting.append(shingles)
                size += len(shingles)
                if size > SLICE:
                    sign()
                    size = 0
            sign()
            # smaller sets are equal to all that they are linked with
            bands = [b if n * (100 - percent) >= percent else b[:0] for b, n in zip(bands, sizes)]
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column("_id"), "_hash": batch.column("_hash"), "n": pa.array(sizes, pa.int32()), "node": pa.array(names, pa.binary()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return run


def _likely(percent: int) -> Column:
    """Whether the sets of x and y can be linked, by their sizes, lonely shingles and sketches."""
    differ = (100 - percent) / 200  # of the bits of two sets on the threshold
    most = PLACES * differ + SLACK * (PLACES * differ * (1 - differ)) ** 0.5
    bits = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(PLACES // 64))
    x, y = F.col("x.n") - F.col("x.lonely"), F.col("y.n") - F.col("y.lonely")
    return (100 * F.least(x, y) >= percent * (F.col("x.lonely") + F.col("y.lonely") + F.greatest(x, y))) & (bits <= most)


def _lonely(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """How many shingles of each of ``nodes`` no other of them has: ``node`` and ``lonely``."""
    names = [F.xxhash64("node", F.lit(i)).alias(f"name{i}") for i in range(2)]
    single = (sets.join(nodes, "node").select(*names, F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("times"), *[F.min(f"name{i}").alias(f"name{i}") for i in range(2)]).where("times = 1"))
    counts = single.groupBy("name0", "name1").agg(F.count(F.lit(1)).alias("lonely"))
    return nodes.select("node", *names).join(counts, ["name0", "name1"], "left").select("node", F.coalesce("lonely", F.lit(0)).alias("lonely"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of ``k``-word shingles is ``percent`` (80 at least)
    or more; ``component_id`` is the smallest id reachable over links. A text of fewer words is one shingle; null and empty
    texts have none, and no links. Words end at ASCII white space, and A-Z count as a-z. Rows that repeat all come out;
    a null id sorts before all others.
    """
    docs = keyed(docs)
    every = stored(docs.mapInArrow(_signed(k, percent), "_id long, _hash long, n int, node binary, sketch array<bigint>, bands array<bigint>"), "signatures")
    nodes = stored(every.where(F.size("bands") > 0).dropDuplicates(["node"]), "distinct-sets")
    keys = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    at = stored(keys.join(shared, "bucket"), "buckets")
    # a set that meets many others is the least edited of its copies
    known = stored(at.groupBy("node").agg(F.sum("times").alias("typical")).join(nodes, "node").drop("bands"), "candidates")
    at = at.select("bucket", "node")
    sets = stored(docs.join(known.select("_id", "_hash", "node"), ["_id", "_hash"]).select("node", "text").dropDuplicates(["node"])
                  .mapInArrow(_sets(k), "node binary, n int, shingles array<bigint>"), "shingle-sets")

    roots = sets.sparkSession.createDataFrame([], "node binary, root binary")
    tried = sets.sparkSession.createDataFrame([], "a binary, b binary")
    while True:
        placed = known.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        placed = stored(placed.select("node", "n", "sketch", "typical", "root"), "placed")
        met = at.join(placed.select("node", "root", "typical"), "node").groupBy("bucket", "root").agg(F.max(F.struct("typical", "node")).alias("best"))
        met = stored(met, "met")
        centres = stored(met.groupBy("bucket").agg(F.max("best").alias("centre"), F.count(F.lit(1)).alias("times")).where("times > 1"), "centres")
        pairs = (met.join(centres, "bucket").where("best.node != centre.node")
                 .select(F.least("best.node", "centre.node").alias("a"), F.greatest("best.node", "centre.node").alias("b")).distinct())
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "compared")
        links = stored(_verified(pairs, sets, percent), "links")
        tried = tried.union(pairs)
        if not links.take(1):
            break
        roots = components(roots.toDF("a", "b").union(links))
    meeting = stored(at.join(centres.select("bucket"), "bucket"), "meeting")
    lonely = stored(_lonely(sets, meeting.select("node").distinct()), "lonely")
    buckets = meeting.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))
    side = meeting.join(placed.drop("typical").join(lonely, "node").join(buckets, "node"), "node")
    # two sets that share many buckets meet in the smallest one only
    first = F.col("x.bucket") == F.array_min(F.array_intersect("x.buckets", "y.buckets"))
    rest = (side.alias("x").join(side.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") < F.col("y.root")) & _likely(percent) & first)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .join(tried, ["a", "b"], "left_anti"))
    links = stored(_verified(rest, sets, percent), "links")
    if links.take(1):
        roots = components(roots.toDF("a", "b").union(links))

    joined = every.select("_id", "n", "node").join(roots, "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    least = joined.where("n > 0").groupBy("root").agg(F.min("_id").alias("least"))
    return (joined.join(least, "root", "left").withColumn("_least", F.coalesce("least", "_id"))
            .select(original_id(), F.col("n").cast("long").alias("n_shingles"), original_id("_least", "component_id")))

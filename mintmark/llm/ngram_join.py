"""Links documents whose sets of word shingles have a high Jaccard similarity, and names their groups.

The result is exact, and no step lists the pairs of a group:

1. Each shingle is counted over all documents. A shingle that no other document has can't be shared, so
   a document with too many of them has no links. This first count covers a fixed part of all hashes,
   the same for every document, and drops most documents.
2. Documents with equal sets are one node. For the nodes that are left all shingles are counted, and
   each node orders its own from rare to frequent. Two sets over the threshold share a shingle among their
   first ones, the prefix; nodes of one size and prefix form a group.
3. Every group is compared with the most typical group at each prefix shingle, and its members with its
   own most typical one. Components are drawn from these links.
4. Only where several components still meet at a prefix shingle, and their bounds allow a link, are these
   compared: first one set of each, as long as that joins some, then all that is left. The bounds take the shingle for the first that two sets share, so all
   rarer ones of either set count as differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import keyed, original_id, stored
from mintmark.llm.graph import components
from mintmark.llm.shingles import shingle_sets

# Of eight parts of the hash space, so many are counted first.
COUNTED = 3
# Documents whose shingles are sent on together; their places fit 16 bits.
CHUNK = 8192
MANY = 0xFFFF


def _signature(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    with np.errstate(over="ignore"):
        spread = shingles * np.uint64(0xD6E8FEB86659FD93)
        both = np.array([np.bitwise_xor.reduce(spread ^ (spread >> np.uint64(32))), (shingles * (shingles | np.uint64(1))).sum(dtype=np.uint64)])
    return both.tobytes()


def _chunks(k: int, parts: int):
    """Turn documents into one row per chunk and part of the hash space: shingles and the places of their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(first, CHUNK)
                sizes, names, found, owners = [], [], [], []
                for place, shingles in enumerate(shingle_sets(rows.column("text"), k)):
                    sizes.append(len(shingles))
                    names.append(_signature(shingles))
                    some = shingles[(shingles & np.uint64(7)) < COUNTED]
                    found.append(some)
                    owners.append(np.full(len(some), place, np.uint16))
                shingles, owner = np.concatenate(found), np.concatenate(owners)
                # one row per shingle: a document's place, or MANY if several here have it
                shingles, index, times = np.unique(shingles, return_index=True, return_counts=True)
                owner = np.where(times == 1, owner[index], MANY).astype(np.uint16)
                part = ((shingles >> np.uint64(3)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                short = (shingles >> np.uint64(32)).astype(np.uint32)[order]
                owner = owner[order]
                filled = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(filled, pa.int32()), "chunk": pa.array(np.full(len(filled), chunk), pa.int64()),
                    "shingles": pa.array([short[ends[p]:ends[p + 1]].tobytes() for p in filled], pa.binary()),
                    "places": pa.array([owner[ends[p]:ends[p + 1]].tobytes() for p in filled], pa.binary()),
                    "documents": pa.nulls(len(filled), DOCUMENTS)})
                documents = [{"_id": i, "_hash": h, "n": n, "node": s} for i, h, n, s in
                             zip(rows.column("_id").to_pylist(), rows.column("_hash").to_pylist(), sizes, names)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([chunk % parts], pa.int32()), "chunk": pa.array([chunk], pa.int64()),
                    "shingles": pa.nulls(1, pa.binary()), "places": pa.nulls(1, pa.binary()),
                    "documents": pa.array([documents], DOCUMENTS)})
                chunk += 1

    return run


DOCUMENTS = pa.list_(pa.struct([("_id", pa.int64()), ("_hash", pa.int64()), ("n", pa.int32()), ("node", pa.binary())]))
_DOCUMENTS = "array<struct<_id:bigint,_hash:bigint,n:int,node:binary>>"


def _lonely(rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, the places of documents with a shingle that is in no other document; once per shingle."""
    sent = rows[rows["shingles"].notna()]
    out = rows.loc[rows["shingles"].isna(), ["chunk", "places", "documents"]]
    if len(sent):
        parts = [np.frombuffer(x, np.uint32) for x in sent["shingles"]]
        values, index, times = np.unique(np.concatenate(parts), return_index=True, return_counts=True)
        single = np.zeros(sum(map(len, parts)), bool)
        single[index[times == 1]] = True
        places = np.concatenate([np.frombuffer(x, np.uint16) for x in sent["places"]])
        single &= places != MANY
        ends = np.cumsum([len(x) for x in parts])
        cut = [places[a:b][single[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        out = pd.concat([out, pd.DataFrame({"chunk": sent["chunk"].to_numpy(), "places": cut, "documents": None})])
    return out


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one chunk with their numbers of lonely shingles."""
    documents = pd.DataFrame([tuple(d.values()) if isinstance(d, dict) else tuple(d) for d in next(x for x in rows["documents"] if x is not None)],
                             columns=["_id", "_hash", "n", "node"])
    places = np.frombuffer(b"".join(x for x in rows["places"] if x is not None), np.uint16)
    documents["lonely"] = np.bincount(places, minlength=len(documents))[:len(documents)]
    return documents


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), k)]
                ends = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_pydict({
                    "node": batch.column("node"), "n": pa.array([len(s) for s in sets], pa.int32()),
                    "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets), pa.int64()))})

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose sets, a and b, are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b")).alias("common")
    return (pairs.join(left, "a").join(right, "b").select(*pairs.columns, "n_a", "n_b", common)
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select(*pairs.columns))


def _possible(percent: int, a: str, b: str) -> Column:
    """Whether two sets, or any two of two groups of sets, can be similar enough if this is their first common shingle.

    ``a`` and ``b`` name structs of ``low`` and ``high``, the least and greatest size, and ``left``, the greatest
    number of shingles from this one on.
    """
    low, high, left = (lambda side: F.col(f"{side}.low")), (lambda side: F.col(f"{side}.high")), F.least(f"{a}.left", f"{b}.left")
    return ((100 * high(a) >= percent * low(b)) & (100 * high(b) >= percent * low(a))
            & ((100 + percent) * left >= percent * (low(a) + low(b))))


def _merged(placed: DataFrame, links: DataFrame) -> DataFrame:
    """``placed`` with one root for all components that ``links`` join; only their roots, ``root_a`` and ``root_b``, are searched."""
    roots = components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).toDF("root", "new")
    return stored(placed.join(roots, "root", "left").select("node", "same", F.coalesce("new", "root").alias("root")), "placed")


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Documents are linked when the Jaccard similarity of their sets of ``k``-word shingles is ``percent`` or
    more; ``component_id`` is the smallest id reachable over links. A text of fewer words is one shingle;
    null and empty texts have none, and no links. Words end at ASCII white space, and A-Z count as a-z.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = keyed(docs)
    counted = (docs.mapInArrow(_chunks(k, parts), f"part int, chunk long, shingles binary, places binary, documents {_DOCUMENTS}")
               .groupBy("part").applyInPandas(_lonely, f"chunk long, places binary, documents {_DOCUMENTS}")
               .groupBy("chunk").applyInPandas(_summed, "_id long, _hash long, n int, node binary, lonely int"))
    every = stored(counted, "shingle-counts")
    linkable = (every.where(f"n > 0 and 100 * (n - lonely) >= {percent} * n").groupBy("node")
                .agg(F.min(F.struct("_id", "_hash")).alias("d")).select("node", "d.*"))
    sets = stored(docs.join(stored(linkable, "linkable"), ["_id", "_hash"]).select("node", "text").dropDuplicates(["node"])
                  .mapInArrow(_sets(k), "node binary, n int, shingles array<bigint>"), "shingle-sets")

    one = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    often = one.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # 100 (n - least overlap) shingles may be missing; the one after these is shared at the latest
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    nodes = (one.join(often, "shingle").groupBy("node", "n")
             .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("order"))
             .withColumn("lonely", F.col("n") - F.size("order")).where(reach > F.col("lonely"))
             .withColumn("order", F.slice("order", F.lit(1), (reach - F.col("lonely")).cast("int")))
             .select("node", "n", "lonely", F.aggregate("order", F.lit(0).cast("long"), lambda total, x: total + x["times"]).alias("typical"),
                     F.col("order.shingle").alias("prefix"))
             .withColumn("same", F.xxhash64("n", "prefix")))
    nodes = stored(nodes, "prefixes")
    # of edited copies, the set whose rarest shingles are the least rare has the fewest edits
    groups = nodes.groupBy("same", "n", "lonely", "prefix").agg(F.max(F.struct("typical", "node")).alias("best"))
    at = stored(groups.select("same", "best", "n", "lonely", F.posexplode("prefix").alias("place", "shingle"))
                .select("same", "best", "shingle", "n", (F.col("n") - F.col("lonely") - F.col("place")).alias("left")), "groups")
    centres = at.groupBy("shingle").agg(F.max("best").alias("centre"), F.count(F.lit(1)).alias("times")).where("times > 1")
    stars = (at.join(centres, "shingle").select(F.col("centre.node").alias("a"), F.col("best.node").alias("b"))
             .union(nodes.join(groups.select("same", "best"), "same").select("best.node", "node"))
             .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    tried = stored(stars, "compared")
    roots = components(stored(_verified(tried, sets, percent), "links"))
    placed = stored(nodes.join(roots, "node", "left").select("node", "same", F.coalesce("root", "node").alias("root")), "placed")

    # where components still meet, compare the likeliest set of each, as long as that joins some
    while True:
        met = stored(at.join(placed.groupBy("same", "root").agg(F.min("node").alias("node")), "same").groupBy("shingle", "root")
                     .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("left").alias("left"), F.max_by("node", "left").alias("node")), "met")
        meeting = stored(met.alias("x").join(met.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root"))
                                             & _possible(percent, "x", "y"))
                         .select("x.shingle", F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b"),
                                 F.struct("x.low", "x.high", "x.left").alias("bounds_a"), F.struct("y.low", "y.high", "y.left").alias("bounds_b"),
                                 F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")), "meeting")
        likely = meeting.select("a", "b", "root_a", "root_b").distinct().join(tried, ["a", "b"], "left_anti")
        likely = stored(likely, "likely")
        links = stored(_verified(likely, sets, percent), "links")
        tried = tried.union(likely.select("a", "b"))
        if not links.take(1):
            break
        placed = _merged(placed, links)
    # then compare all that could still be linked
    member = at.join(placed, "same").select("shingle", "root", F.struct("node", F.col("n").alias("low"), F.col("n").alias("high"), "left").alias("set"))
    rest = (meeting.drop("a", "b").join(member.withColumnsRenamed({"root": "root_a", "set": "x"}), ["shingle", "root_a"])
            .where(_possible(percent, "x", "bounds_b"))
            .join(member.withColumnsRenamed({"root": "root_b", "set": "y"}), ["shingle", "root_b"])
            .where(_possible(percent, "x", "y"))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"), "root_a", "root_b").distinct()
            .join(tried, ["a", "b"], "left_anti"))
    more = stored(_verified(rest, sets, percent), "links")
    placed = _merged(placed, more) if more.take(1) else placed

    joined = every.join(placed.drop("same"), "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    known = original_id()
    sizes = joined.where("n > 0").groupBy("root").agg(F.min(known).alias("component_id"), F.count(F.lit(1)).alias("component_size"))
    return (joined.join(sizes, "root", "left")
            .select(known, F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", known).alias("component_id"),
                    F.coalesce("component_size", F.lit(1)).alias("component_size")))

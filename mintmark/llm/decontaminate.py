"""Finds and removes passages of benchmark items in documents.

Words are runs of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z. A
window is ``n`` consecutive words of an item; an item of fewer words is one window of its own. The
hashes of all windows are broadcast, and every position of every document is looked up in them. The words at
matching positions are then compared one by one, so no text is ever shuffled. If there are too many windows to
broadcast, the hashes of all positions are shuffled, and texts with matches are split once more.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import keyed, original_id, restored, stored, words

# A word with the separators before it; the pieces of a text in order make up the text up to its last word.
PIECE = r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"
# Windows up to this number are broadcast (16 bytes each); above it Spark shuffles both sides.
MAX_BROADCAST_WINDOWS = 4_000_000


def _folded(text: Column) -> Column:
    """A-Z lower-cased, all other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def benchmark_windows(items: DataFrame, n: int) -> DataFrame:
    """One row per distinct window and item: ``item_id``, ``length`` and ``window`` (words joined by spaces)."""
    split = items.select("item_id", words(_folded(F.col("text"))).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(n))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - length + 1))
    return (split.select("item_id", "w", length.alias("length"), starts.alias("start"))
            .select("item_id", "length", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("window"))
            .distinct())


def _matches(docs: DataFrame, windows: DataFrame, length: int, small: bool) -> DataFrame:
    """Positions of ``docs`` whose next ``length`` words hash like a window: ``_id``, ``_hash``, ``at`` and ``length``.

    If the windows are ``small`` enough to broadcast, ``window`` holds those words, joined by spaces.
    """
    window_hash = F.xxhash64(*[F.col("w")[i] for i in range(length)])
    wanted = windows.where(F.col("length") == length).select(F.split("window", " ").alias("w")).select(window_hash.alias("_window")).distinct()
    position_hash = F.xxhash64(*[F.col("w")[F.col("at") + i] for i in range(length)])
    # short texts have no positions; a filter on the words would make Spark split every text again
    positions = F.when(F.size("w") >= length, F.sequence(F.lit(0), F.size("w") - length))
    scanned = docs.select("_id", "_hash", words(_folded(F.col("text"))).alias("w")).select("_id", "_hash", "w", F.explode(positions).alias("at"))
    found = ["_id", "_hash", "at", F.lit(length).alias("length")]
    if small:
        # never null, or a later join would look for nulls at every position
        window = F.coalesce(F.array_join(F.slice("w", F.col("at") + 1, length), " "), F.lit("")).alias("window")
        return scanned.withColumn("_window", position_hash).join(F.broadcast(wanted), "_window", "left_semi").select(*found, window)
    return scanned.select("_id", "_hash", "at", position_hash.alias("_window")).join(wanted, "_window", "left_semi").select(*found)


def _compared(docs: DataFrame, likely: DataFrame) -> DataFrame:
    """``likely`` positions with the words of their documents as ``window``."""
    likely = stored(likely.groupBy("_id", "_hash").agg(F.collect_set(F.struct("at", "length")).alias("ranges")), "likely-passages")
    # as the argument of a function, a text is split once for all its ranges
    compared = F.transform(F.array(words(_folded(F.col("text")))), lambda w: F.transform(
        "ranges", lambda r: F.struct(r["at"].alias("at"), r["length"].alias("length"), F.array_join(F.slice(w, r["at"] + 1, r["length"]), " ").alias("window"))))[0]
    return docs.join(likely, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"]).select("_id", "_hash", F.inline(compared))


def find_contamination(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """Spans of benchmark text per document, for documents that have any.

    Returns ``_id`` and ``_hash`` (see ``frames.keyed``), ``item_ids`` (sorted as strings), and
    ``spans``: disjoint word ranges (``first``, ``last``, from 0) in order. A null or empty text, an
    item without words and an empty table match nothing. Items of equal text are all reported.
    """
    windows = stored(benchmark_windows(items, n), "benchmark-windows")
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # n rows at most
    small = sum(sizes.values()) <= MAX_BROADCAST_WINDOWS
    docs = keyed(docs)
    likely = reduce(DataFrame.union, [_matches(docs, windows, k, small) for k in sorted(sizes) or [n]])
    hits = (likely if small else _compared(docs, likely)).join(windows, ["length", "window"])
    covered = F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))
    # a span begins at each covered word whose neighbour isn't covered, and ends likewise
    spans = F.transform(F.array(F.sort_array(F.array_distinct("covered"))), lambda w: F.arrays_zip(
        F.filter(w, lambda x, i: (i == 0) | (F.get(w, i - 1) != x - 1)).alias("first"),
        F.filter(w, lambda x, i: (i == F.size(w) - 1) | (F.get(w, i + 1) != x + 1)).alias("last")))[0]
    return (hits.groupBy("_id", "_hash").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"), covered.alias("covered"))
            .select("_id", "_hash", "item_ids", spans.cast("array<struct<first:int,last:int>>").alias("spans")))


def contamination_report(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside benchmark windows), ``item_ids``, ``spans``.

    A null text has no words. Documents without hits have null ``item_ids`` and ``spans``.
    """
    found = find_contamination(docs, items, n)
    counted = keyed(docs).select("_id", "_hash", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).alias("n_words"))
    hit = F.aggregate("spans", F.lit(0), lambda total, s: total + s["last"] - s["first"] + 1)
    return (counted.join(found, ["_id", "_hash"], "left")
            .select(original_id(), F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"),
                    F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"), "item_ids", "spans"))


def remove_contamination(docs: DataFrame, items: DataFrame, n: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs``, with all their columns, without benchmark text.

    Spans are cut out of documents with the separators before them; a document of which more than
    ``max_share`` of the words are hit is dropped. Other documents, empty and null texts included,
    stay exactly as they are.
    """
    found = find_contamination(docs, items, n)
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(1))
    tail = F.regexp_extract("text", r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)\z", 1)
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))

    def rest(pieces: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), hit)
        return F.when(F.size(kept) >= (1 - max_share) * F.size(pieces), F.array_join(F.transform(kept, lambda i: pieces[i]), ""))

    # as the argument of a function the pieces are found once per text; as a column, Spark would find them again for each word kept
    cleaned = F.ltrim(F.concat(F.transform(F.array(pieces), rest)[0], tail))
    joined = keyed(docs, carry=True).join(found, ["_id", "_hash"], "left")
    return (joined.withColumn("cleaned", F.when(F.col("spans").isNotNull(), cleaned))
            .where(F.col("spans").isNull() | F.col("cleaned").isNotNull())
            .select(*restored(docs.columns, F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.col("cleaned")))))

"""Deletes runs of lines that repeat an earlier run, within and across documents.

All documents together are one sequence of lines. Prefix doubling sorts its suffixes: the rank of a
position at level k orders it by its first 2^k lines, so equal ranks are an interval of the suffix
array whose longest common prefix is at least 2^k lines. Positions whose rank is their own have no
repeat and leave the sort. Two ranks that overlap name a run of any length, as in a sparse table.

A run counts once it has ``min_words`` words. A maximal repeated run is the union of its shortest
runs of that size, from each line forward and from each line back, so these are what is compared;
since every line has a word, they are never longer than ``min_words`` lines, and the doubling ends
after log2(min_words) levels, however long the documents are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.llm.frames import keyed, restored, stored


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with words: its place ``at`` among them, 96 bits of its digest, and the lengths ``ahead`` and
    ``behind``, in lines, of the shortest runs of ``min_words`` words from it on and up to it."""
    numbered = F.transform(F.split("text", "\n"), lambda line: F.trim(line))
    counts = F.transform("lines", lambda line: F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    # words before each line, and in all
    totals = F.aggregate("words", F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    before = F.col("before")

    def measured(line, at):
        on = F.filter(F.slice(before, at + 2, min_words), lambda total: total - before[at] < min_words)
        start = F.greatest(at - min_words + 2, F.lit(1))
        back = F.filter(F.slice(before, start, at - start + 2), lambda total: before[at + 1] - total < min_words)
        # most lines are long enough alone
        alone = before[at + 1] - before[at] >= min_words
        return F.struct(F.xxhash64(line).alias("digest"), F.hash(line).alias("digest2"), F.when(alone, 1).otherwise(F.size(on) + 1).alias("ahead"),
                        F.when(alone, 1).otherwise(F.size(back) + 1).alias("behind"))

    return (keyed(docs).select("_id", "_hash", F.filter(numbered, lambda line: line != "").alias("lines"))
            .select("_id", "_hash", "lines", counts.alias("words"))
            .select("_id", "_hash", "lines", totals.alias("before"))
            .select("_id", "_hash", F.size("lines").alias("n_lines"), F.posexplode(F.transform("lines", measured)).alias("at", "line"))
            .select("_id", "_hash", "n_lines", "at", "line.*"))


def _ranked(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Rank the distinct values of ``by`` that occur more than once, in their order."""
    repeated = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1").drop("_times")
    # these ids grow with the partition, and partitions follow the order; writing them fixes both
    return stored(repeated.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "run-ranks")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that repeat an earlier one: ``_id``, ``_hash``, ``first`` and ``last`` (among the lines with words, from 0).

    Earlier means a smaller document id, then an earlier line. Where a run overlaps its own first copy,
    only what lies beyond that copy counts. Rows that repeat whole are one document.
    """
    place = ["_id", "_hash", "at"]
    lines = stored(_lines(docs, min_words), "lines")
    lines = stored(lines.join(_ranked(lines, ["digest", "digest2"]), ["digest", "digest2"]).drop("digest", "digest2").dropDuplicates(place), "repeated-lines")
    level = lines.select(*place, "rank")
    suffixes = level.withColumn("level", F.lit(0))
    for k in range(1, int(math.log2(min_words)) + 1):
        after = level.select("_id", "_hash", (F.col("at") - 2 ** (k - 1)).alias("at"), F.col("rank").alias("rank2"))
        pairs = level.withColumnRenamed("rank", "rank1").join(after, place)
        level = stored(pairs.join(_ranked(pairs, ["rank1", "rank2"]), ["rank1", "rank2"]).select(*place, "rank"), "suffixes")
        suffixes = suffixes.union(level.withColumn("level", F.lit(k)))

    on = F.struct(F.col("at").alias("at"), F.col("ahead").alias("n"))
    back = F.struct((F.col("at") - F.col("behind") + 1).alias("at"), F.col("behind").alias("n"))
    runs = (lines.select("_id", "_hash", "n_lines", F.explode(F.array(on, back)).alias("run"))
            .where("run.at >= 0 and run.at + run.n <= n_lines").select("_id", "_hash", "run.*").distinct()
            .withColumn("level", F.floor(F.log2("n") + 1e-9).cast("int"))
            .withColumn("tail", F.col("at") + F.col("n") - F.pow(F.lit(2), F.col("level")).cast("int")))
    tails = suffixes.select("_id", "_hash", F.col("at").alias("tail"), "level", F.col("rank").alias("rank2"))
    named = stored(runs.join(suffixes, [*place, "level"]).join(tails, ["_id", "_hash", "tail", "level"])
                   .select(*place, "n", "rank", "rank2"), "runs")
    name = ["n", "rank", "rank2"]
    firsts = (named.groupBy(*name).agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*place)).alias("source"))
              .where("times > 1").drop("times"))
    same = (F.col("_id") == F.col("source._id")) & (F.col("_hash") == F.col("source._hash"))
    begin = F.when(same, F.greatest("at", F.col("source.at") + F.col("n"))).otherwise(F.col("at"))
    return (named.join(firsts, name).where(~same | (F.col("at") > F.col("source.at")))
            .select("_id", "_hash", begin.alias("first"), (F.col("at") + F.col("n") - 1).alias("last")))


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more.

    Returns the columns of ``docs``. Lines are compared without the white space
    around them, and have one word more than spaces; blank lines are never compared or removed. A text whose lines all repeat
    earlier ones becomes empty. Null and empty texts stay as they are.
    """
    ranges = (repeated_runs(docs, min_words).groupBy("_id", "_hash")
              .agg(F.collect_set(F.struct("first", "last")).alias("ranges")))
    rows = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.when(F.trim(line) != "", i)), lambda i: i.isNotNull())
    gone = F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"]))))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.transform("gone", lambda i: F.col("rows")[i]))
    removed = F.col("ranges").isNotNull()
    shorter = F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    return (keyed(docs, carry=True).join(ranges, ["_id", "_hash"], "left")
            .withColumns({"rows": F.when(removed, rows), "gone": F.when(removed, gone), "lines": F.when(removed, lines)})
            .select(*restored(docs.columns, F.when(removed, shorter).otherwise(F.col("text")))))

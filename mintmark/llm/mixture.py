"""Mixes sources to target weights under one token budget.

The target weights form a tree of domains, languages and sources. The budget flows down it: each
node shares its tokens among its children by weight, and a child that can't use its share, even with
all repeats allowed, leaves the rest to its siblings. Only when all siblings are full does a shortage
reach the level above. Each leaf then takes whole epochs of its documents and a prefix, in seeded
order, of one more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmark.llm.frames import stored

LEVELS = ("domain", "lang", "source")
# Seeded slices of a leaf; only the slice in which its budget ends is ordered row by row.
SLICES = 4096


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Give each node its ``tokens`` of its parent's ``budget``: the weighted share, its capacity at most.

    Nodes are filled in the order of capacity to weight: while the share of what is left exceeds the
    capacity, a node is full and leaves more to the others. One row per node, so windows stay small.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    per_weight = left / F.sum("weight").over(after)
    # the first node whose share fits sets the rate for all after it
    fits = F.when(per_weight * F.col("weight") <= F.col("capacity"), per_weight)
    return (nodes.withColumn("_fits", fits)
            .withColumn("_rate", F.first("_fits", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("tokens", F.when(F.col("_rate").isNull(), F.col("capacity"))
                        .otherwise(F.least(F.col("capacity"), F.col("_rate") * F.col("weight"))))
            .drop("_fits", "_rate"))


def _weight(weights: Mapping[tuple, float], columns: list[str]) -> Column:
    """The weight of a node by its path; nodes that ``weights`` doesn't list weigh 1."""
    path = F.to_json(F.array(*columns), {"ignoreNullFields": "false"})
    listed = [(k, float(v)) for k, v in weights.items() if len(k) == len(columns)]
    if not listed:
        return F.lit(1.0)
    table = F.create_map(*[x for k, v in listed for x in (F.to_json(F.array(*[F.lit(p).cast("string") for p in k])), F.lit(v))])
    return F.coalesce(table[path], F.lit(1.0))


def plan_budget(leaves: DataFrame, weights: Mapping[tuple, float], budget: float | None, max_epochs: float) -> DataFrame:
    """The token budget of every leaf.

    ``leaves`` has the columns domain, lang, source and ``available`` tokens, one row per leaf. Without
    ``budget`` the mix is as large as the leaves together. Leaves of weight 0 and empty ones get nothing.
    """
    rows = leaves.where("available > 0").withColumn("capacity", F.col("available") * max_epochs)
    for depth in (3, 2, 1):
        rows = rows.withColumn(f"_w{depth}", _weight(weights, list(LEVELS[:depth]))).where(F.col(f"_w{depth}") > 0)
    total = F.lit(float(budget)) if budget is not None else F.sum("available").over(Window.partitionBy(F.lit(0)))
    given = rows.withColumn("budget", total.cast("double"))
    for depth in (1, 2, 3):
        path, above = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        nodes = given.groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.first(f"_w{depth}").alias("weight"),
                                         F.first("budget").alias("budget"))
        shared = _share(nodes, above or [F.lit(0)]).select(*[F.col(c).alias(f"_{c}") for c in path], "tokens")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in path]
        given = given.join(shared, same).withColumn("budget", F.col("tokens")).drop("tokens", *[f"_{c}" for c in path])
    return given.select(*LEVELS, "available", F.col("budget").alias("tokens"))


def mix(docs: DataFrame, weights: Mapping[tuple, float], budget: float | None = None,
        max_epochs: float = 4.0, seed: int = 17, carry: tuple[str, ...] = ()) -> DataFrame:
    """The documents of the mix, once per epoch in which they are taken.

    ``docs`` has doc_id, domain, lang, source and ``n_tokens``. Returns those columns, those
    that ``carry`` names, and ``epoch`` (from 0). ``weights`` maps paths, (domain,), (domain, lang) or (domain, lang, source), to weights
    among siblings. Null names are nodes of their own. Documents without tokens are never taken. Every
    leaf comes within one document of its budget, from below. Repeated rows are taken as often as they stand.
    """
    docs = docs.select("doc_id", *[F.col(c).cast("string").alias(c) for c in LEVELS],
                       F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long").alias("n_tokens"), *carry)
    docs = stored(docs, "mix-documents").where("n_tokens > 0")  # texts are counted once
    leaves = stored(docs.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available")), "mix-leaves")
    plan = stored(plan_budget(leaves, weights, budget, max_epochs)
                  .withColumn("whole", F.floor(F.col("tokens") / F.col("available") + 1e-9).cast("int"))
                  .withColumn("rest", F.greatest(F.lit(0.0), F.col("tokens") - F.col("whole") * F.col("available"))), "mix-plan")
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in LEVELS], "whole", "rest")
    # The order of an epoch depends on the seed, the epoch and the document alone.
    drawn = F.xxhash64(F.lit(seed), "whole", F.coalesce("doc_id", F.lit(-1)), "n_tokens")
    rows = (docs.join(plan, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]).drop(*[f"_{c}" for c in LEVELS])
            .withColumn("_order", drawn).withColumn("_slice", F.pmod("_order", F.lit(SLICES))))
    leaf = [F.coalesce(F.col(c), F.lit("\0")).alias(f"_{c}") for c in LEVELS]
    sums = rows.groupBy(*leaf, "_slice").agg(F.sum("n_tokens").alias("_sum"), F.first("rest").alias("_rest"))
    by_slice = Window.partitionBy(*[f"_{c}" for c in LEVELS]).orderBy("_slice")
    ends = stored(sums.withColumn("_upto", F.sum("_sum").over(by_slice))
                  .where("_upto > _rest").groupBy(*[f"_{c}" for c in LEVELS])
                  .agg(F.min_by(F.struct("_slice", (F.col("_upto") - F.col("_sum")).alias("_before")), "_slice").alias("_end")),
                  "mix-ends")
    rows = rows.withColumns({f"_{c}": F.coalesce(F.col(c), F.lit("\0")) for c in LEVELS}).join(
        ends, [f"_{c}" for c in LEVELS], "left")
    last = F.col("_slice") == F.col("_end")["_slice"]
    inside = Window.partitionBy(*[f"_{c}" for c in LEVELS]).orderBy("_order", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    cut = (rows.where(last).withColumn("_run", F.col("_end")["_before"] + F.sum("n_tokens").over(inside))
           .withColumn("_more", (F.col("_run") <= F.col("rest")).cast("int")).drop("_run"))
    clear = rows.where(F.coalesce(~last, F.lit(True))).withColumn(
        "_more", F.coalesce(F.col("_slice") < F.col("_end")["_slice"], F.lit(True)).cast("int"))
    taken = clear.unionByName(cut).withColumn("_times", F.col("whole") + F.col("_more")).where("_times > 0")
    return taken.select("doc_id", *LEVELS, "n_tokens", *carry, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))

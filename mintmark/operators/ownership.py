"""Ownership: the data has no seller column, so a sale's seller is the buyer of
the same token's previous sale.

The previous sale is a ``lag`` over each token's time series. A plain window
partitioned by token would send a hot token (one token may hold a third of
all sales) to a single task. ``previous_event`` therefore splits every token
into hour buckets: the window runs per (token, hour), and the first sale of a
bucket takes its predecessor from the last sale of the token's previous
bucket ("carry-in"), a lag over at most one row per token-hour. The big input
is shuffled once, on (token, hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmark.functions.parsing import hour_bucket
from mintmark.schema import SALE_ORDER, TRADE_COLUMNS, TRADE_KEY
from mintmark.session import materialize

_BUCKET = "_hour"
_CARRY = "_carry_in"
# Rank blocks up to this number are broadcast (about 20 bytes each); above it Spark shuffles both sides.
MAX_BROADCAST_BLOCKS = 2_000_000


def previous_event(df: DataFrame, carry: Sequence[str], key: str = "token_id",
                   order: Sequence[str] = SALE_ORDER, time_col: str = "sold_at",
                   out_col: str = "prev") -> DataFrame:
    """Add ``out_col``: a struct of ``carry`` columns of the previous row of the same key.

    The order columns must identify a row within its key (they do for sales
    and for distinct ownership events). ``out_col`` is null on a key's first
    row; it is never null because a carried value is null.

    One shuffle on (key, hour) feeds a window pass that yields the in-bucket
    predecessor of every row and marks each bucket's first and last row. Only
    those edge rows (at most two per key-hour) take a second, per-key window:
    there a bucket's first row directly follows the previous bucket's last
    row. No join is needed and the big input is shuffled once.
    """
    value = F.struct(*[F.col(c).alias(c) for c in carry])
    ordered = [F.col(c) for c in order]
    in_bucket = Window.partitionBy(key, _BUCKET).orderBy(*ordered)
    win = (df.withColumn(_BUCKET, hour_bucket(F.col(time_col)))
           .withColumn("_in", F.lag(value).over(in_bucket))
           .withColumn("_last", F.lead(F.lit(True)).over(in_bucket).isNull()))
    across = Window.partitionBy(key).orderBy(F.col(_BUCKET), *ordered)
    firsts = (win.where(F.col("_in").isNull() | F.col("_last"))
              .withColumn(out_col, F.lag(value).over(across))
              .where(F.col("_in").isNull()))
    rest = win.where(F.col("_in").isNotNull()).withColumn(out_col, F.col("_in"))
    return rest.unionByName(firsts).drop(_BUCKET, "_in", "_last")


def infer_sellers(sales: DataFrame) -> DataFrame:
    """Every sale with ``seller``: the buyer of the token's previous sale, null on its first."""
    prev = previous_event(sales, carry=["buyer"])
    return prev.select(*TRADE_COLUMNS, F.col("prev.buyer").alias("seller"))


def resale_gains(sales: DataFrame) -> DataFrame:
    """Every sale but a token's first: seller, previous price and exact profit."""
    prev = previous_event(sales, carry=["buyer", "price", "sold_at"])
    return prev.where(F.col("prev").isNotNull()).select(
        *TRADE_COLUMNS,
        F.col("prev.buyer").alias("seller"),
        F.col("prev.price").alias("previous_price"),
        (F.col("price") - F.col("prev.price")).cast("decimal(21,2)").alias("profit"),
        F.col("prev.sold_at").alias("acquired_at"),
    )


def holding_periods(sales: DataFrame) -> DataFrame:
    """How long each seller held the token: time between the previous sale and this one."""
    gains = resale_gains(sales)
    return gains.select(
        "transaction_hash", "token_id", "sold_at", "buyer", "seller", "acquired_at",
        F.expr("timestampdiff(SECOND, acquired_at, sold_at)").cast("long").alias("held_seconds"),
    )


def current_owners(sales: DataFrame) -> DataFrame:
    """Per token: the buyer of its last sale, that sale's time and price, and its sale count."""
    last = F.max(F.struct(*[F.col(c) for c in SALE_ORDER], F.col("price"))).alias("last")
    return sales.groupBy("token_id").agg(last, F.count(F.lit(1)).alias("sales")).select(
        "token_id",
        F.col("last.buyer").alias("owner"),
        F.col("last.sold_at").alias("last_sold_at"),
        F.col("last.price").alias("last_price"),
        "sales",
    )


EVENT_COLUMNS = ("token_id", "sold_at", "buyer", "transaction_hash")


def ownership_events(typed: DataFrame) -> DataFrame:
    """Distinct ownership events (token, sale time, buyer, hash) of typed rows, nulls kept."""
    return typed.select(*EVENT_COLUMNS).dropDuplicates()


def history_for_tokens(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Only the events of tokens traded in the batch (a semi join).

    The token set is bounded by the collection size; once its size is
    checked it is broadcast, so a hot token's history is never shuffled to
    one task for this filter.
    """
    from mintmark.operators.dimensions import maybe_broadcast

    tokens = maybe_broadcast(batch.select("token_id").distinct())
    return history.join(tokens, "token_id", "left_semi")


def ownership_timeline(new_events: DataFrame, history: DataFrame) -> DataFrame:
    """One distinct timeline of new and past events of the new events' tokens."""
    past = history_for_tokens(history.select(*EVENT_COLUMNS), new_events)
    return new_events.select(*EVENT_COLUMNS).unionByName(past).dropDuplicates()


def sellers_from_events(events: DataFrame) -> DataFrame:
    """For every event with a token and a time: the buyer of the token's previous event."""
    usable = events.where(F.col("token_id").isNotNull() & F.col("sold_at").isNotNull())
    prev = previous_event(usable.select(*EVENT_COLUMNS), carry=["buyer"])
    return prev.select(*EVENT_COLUMNS, F.col("prev.buyer").alias("seller"))


def attach_sellers(batch: DataFrame, events: DataFrame) -> DataFrame:
    """Give batch sales their sellers from an event timeline that contains them.

    The join is on the full trade key, so sales of one token in one second
    each keep their own predecessor and nothing is multiplied.
    """
    sellers = sellers_from_events(events)
    return batch.join(sellers, list(TRADE_KEY), "left").select(*TRADE_COLUMNS, "seller")


def seller_history_disagreement(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Sales whose seller differs between cleaned sales and all landed events."""
    clean = infer_sellers(sales).select(*TRADE_KEY, F.col("seller").alias("seller_clean"))
    hist = sellers_from_events(events).select(*TRADE_KEY, F.col("seller").alias("seller_history"))
    both = clean.join(hist, list(TRADE_KEY), "left")
    return both.where(~F.col("seller_clean").eqNullSafe(F.col("seller_history"))).select(
        "transaction_hash", "token_id", "sold_at", "buyer", "seller_clean", "seller_history")


def address_roles(with_sellers: DataFrame) -> DataFrame:
    """Per address: buys and sells with their volumes (exact sums), from sales with sellers."""
    buys = with_sellers.select(F.col("buyer").alias("address"), F.lit(1).alias("b"),
                               F.col("price").alias("bv"), F.lit(0).alias("s"),
                               F.lit(None).cast("decimal(20,2)").alias("sv"))
    sells = with_sellers.where(F.col("seller").isNotNull()).select(
        F.col("seller").alias("address"), F.lit(0).alias("b"),
        F.lit(None).cast("decimal(20,2)").alias("bv"), F.lit(1).alias("s"),
        F.col("price").alias("sv"))
    return buys.unionByName(sells).groupBy("address").agg(
        F.sum("b").cast("long").alias("buys"),
        F.sum("bv").alias("buy_volume_exact"),
        F.sum("s").cast("long").alias("sells"),
        F.sum("sv").alias("sell_volume_exact"),
    )


def _rank_blocks(first, end, levels: int):
    """The fewest aligned blocks of ranks that make up ``[first, end)``: structs of a level and a block number."""
    blocks = []
    for k in range(levels):
        lo, hi = F.shiftright(first + (2 ** k - 1), k), F.shiftright(end, k)
        for odd, block in ((lo, lo), (hi, hi - 1)):
            blocks.append(F.when((lo < hi) & (odd % 2 == 1), F.struct(F.lit(k).alias("lvl"), block.alias("blk"))))
    return F.array_compact(F.array(*blocks))


def visible_predecessor(queries: DataFrame, events: DataFrame, query_rank: str, event_rank: str,
                        payload: Sequence[str] = ("buyer",), key: str = "token_id",
                        order: Sequence[str] = SALE_ORDER, time_col: str = "sold_at",
                        out_col: str = "prev") -> DataFrame:
    """For every query row, the last event of its key before it among events visible to it.

    An event is visible to a query when ``event_rank <= query_rank`` (for
    example: the event's file had landed by the time the query's file was
    loaded). This answers "what did the history look like when this sale was
    loaded" for many load steps at once, instead of replaying them one by one.
    Queries are events too, visible from their own rank. Events equal in key
    and order are one, visible from the smallest rank.

    Queries and events form one timeline per key. Where the direct predecessor
    is visible, it is the answer; only queries that were loaded before their
    predecessor landed go on. Their answer is an event whose successor they
    don't see either, so each event followed by one of a higher rank answers
    the ranks between the two. These ranges are split into aligned blocks, and
    only blocks that hold the rank of such a query are kept. Within a (key,
    level, block) partition the answer is a plain "last before" window, run
    per hour bucket with a carry-in from earlier buckets so that no key funnels
    into a single task. No pairs are ever formed, and an event is copied only
    for queries that its successor hides it from.

    ``queries`` must carry ``key`` and ``time_col`` (never null), the other
    ``order`` columns, ``payload`` and ``query_rank``;
    ``out_col`` is a struct of ``payload`` (null when nothing is visible).
    """
    value = F.struct(*[F.col(c).alias(c) for c in payload])
    payload_type = events.select(value.alias("v")).schema["v"].dataType
    q_max = queries.agg(F.max(query_rank)).first()[0]
    if q_max is None:
        return queries.withColumn(out_col, F.lit(None).cast(payload_type))
    never = int(q_max) + 1
    place = [key, *order]
    others = [c for c in queries.columns if c not in place]
    asked = queries.select(*place, F.col(query_rank).cast("long").alias("_rank"), value.alias("_v"), F.struct(*others).alias("_q"))
    told = events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull() & (F.col(event_rank) < never)).select(
        *place, F.col(event_rank).cast("long").alias("_rank"), value.alias("_v"), F.lit(None).cast(asked.schema["_q"].dataType).alias("_q"))
    timeline = (told.unionByName(asked).groupBy(*place)
                .agg(F.min(F.struct("_rank", "_v")).alias("_seen"), F.collect_list("_q").alias("_asked"))
                .select(*place, "_seen._rank", "_seen._v", "_asked"))
    timeline = materialize(previous_event(timeline, carry=["_rank", "_v"], key=key, order=order, time_col=time_col, out_col="_before")
                           .drop("_v"))

    asking = timeline.select(*place, "_before", F.explode("_asked").alias("_q"))
    hidden = (F.col("_before._rank") > F.col(f"_q.{query_rank}"))
    columns = [F.col(c) if c in place else F.col(f"_q.{c}").alias(c) for c in queries.columns]
    direct = asking.where(~F.coalesce(hidden, F.lit(False))).select(*columns, F.col("_before._v").alias(out_col))
    qs = materialize(asking.where(hidden).select(*columns).withColumn("_qid", F.monotonically_increasing_id()))
    late = qs.count()
    if late == 0:
        return direct

    levels = never.bit_length()
    o = F.struct(*[F.col(c).alias(c) for c in order])
    part = [key, "_lvl", "_blk"]
    rank = F.col(query_rank).cast("long")
    qrows = qs.select(key, F.col(time_col).alias("_t"), o.alias("_o"), F.lit(0).alias("_kind"), "_qid",
                      F.posexplode(F.array(*[F.shiftright(rank, k) for k in range(levels)])).alias("_lvl", "_blk"))
    wanted = qrows.select(*part).distinct()
    ev = (timeline.where(F.col("_before._rank") < F.col("_rank"))
          .select(key, F.col(time_col).alias("_t"), o.alias("_o"), F.struct(o.alias("o"), F.col("_before._v").alias("v")).alias("_ev"),
                  F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_qid"),
                  F.inline(_rank_blocks(F.col("_before._rank"), F.col("_rank"), levels)).alias("_lvl", "_blk"))
          .join(F.broadcast(wanted) if late * levels <= MAX_BROADCAST_BLOCKS else wanted, part, "left_semi"))
    qrows = qrows.withColumn("_ev", F.lit(None).cast(ev.schema["_ev"].dataType))
    both = (ev.unionByName(qrows).select(key, "_t", "_o", "_ev", "_kind", "_qid", "_lvl", "_blk")
            .withColumn(_BUCKET, hour_bucket(F.col("_t"))))
    per_bucket = both.groupBy(*part, _BUCKET).agg(F.max("_ev").alias("_last"))
    carry = per_bucket.select(
        *part, _BUCKET,
        F.last("_last", ignorenulls=True).over(
            Window.partitionBy(*part).orderBy(_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)).alias(_CARRY))
    before = (Window.partitionBy(*part, _BUCKET).orderBy("_o", "_kind")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (both.join(carry, [*part, _BUCKET], "left")
             .withColumn("_found", F.coalesce(F.last("_ev", ignorenulls=True).over(before), F.col(_CARRY)))
             .where(F.col("_kind") == 0)
             .groupBy("_qid").agg(F.max("_found").alias("_best")))
    return direct.unionByName(qs.join(found, "_qid", "left").select(*queries.columns, F.col("_best.v").alias(out_col)))

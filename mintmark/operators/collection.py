"""What the sales say about the collection over time: answers as of any moment, its daily worth, and tokens sent in circles.

Running totals per token come in two parts, one within each day and one over whole days, so a token with a large
share of all sales is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmark.functions.intervals import INTERVAL_DAYS
from mintmark.schema import MAX_TOKEN_ID, SALE_ORDER, TRADE_COLUMNS, TRADE_KEY

LOOP_DAYS = 30


def valid_token(token: Column) -> Column:
    return F.coalesce(token.between(0, MAX_TOKEN_ID), F.lit(False))


def answer_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Totals and last sale of each request's token, per look-back interval ending at the request's own time.

    ``requests`` has a unique ``response_id``, a ``token_id`` and ``as_of``; those for a token the collection
    can't have get no rows. Each request looks up four running totals, at its own time and where each bounded interval
    begins, so it never meets the sales one by one.
    """
    requests = requests.where(valid_token(F.col("token_id")))
    none = F.lit(None)
    # at one moment: starts of intervals, then sales, then requests
    starts = [F.struct(F.lit(code).alias("code"), F.expr(f"as_of - interval {days} days").alias("at"), F.lit(0).alias("turn"))
              for code, days in INTERVAL_DAYS.items() if days is not None]
    end = F.struct(F.lit(-1).alias("code"), F.col("as_of").alias("at"), F.lit(2).alias("turn"))
    points = requests.select("response_id", "token_id", F.explode(F.array(end, *starts)).alias("p")).select(
        "token_id", "p.at", "p.turn", "response_id", "p.code", none.cast("decimal(20,2)").alias("price"), none.cast("string").alias("transaction_hash"), none.cast("string").alias("buyer"))
    rows = points.unionByName(sales.select("token_id", F.col("sold_at").alias("at"), F.lit(1).alias("turn"), "price", "transaction_hash", "buyer"), allowMissingColumns=True)
    sale = F.col("turn") == 1
    rows = rows.withColumn("day", F.to_date("at")).withColumn("last", F.when(sale, F.struct("at", "transaction_hash", "buyer", "price")))
    total = lambda: (F.sum(sale.cast("long")), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)"), F.max("last"))
    names = ("n", "volume", "last")

    before = Window.partitionBy("token_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("token_id", "day").agg(*[x.alias(name) for x, name in zip(total(), names)]).select(
        "token_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("volume").over(before), F.lit(0)).cast("decimal(38,2)").alias("volume0"), F.max("last").over(before).alias("last0"))
    so_far = Window.partitionBy("token_id", "day").orderBy("at", "turn", "transaction_hash", "buyer").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("*", F.sum(sale.cast("long")).over(so_far).alias("n"), F.coalesce(F.sum("price").over(so_far), F.lit(0)).alias("volume"),
                          F.max("last").over(so_far).alias("latest")).where(~sale)
    found = running.join(days, ["token_id", "day"]).select(
        "response_id", "code", "at", (F.col("n") + F.col("n0")).alias("n"), (F.col("volume") + F.col("volume0")).cast("decimal(38,2)").alias("volume"),
        F.coalesce("latest", "last0").alias("last"))
    at = lambda code, field: F.max(F.when(F.col("code") == code, F.col(field)))
    wide = found.groupBy("response_id").agg(*[at(-1, c).alias(c) for c in ("n", "volume", "last")],
                                            *[at(code, c).alias(f"{c}{code}") for code, days in INTERVAL_DAYS.items() if days is not None for c in ("n", "volume", "at")])

    def answer(code: int, days: int | None) -> Column:
        first = lambda c: F.col(f"{c}{code}") if days is not None else F.lit(0)
        last = F.col("last") if days is None else F.when(F.col("last.at") >= F.col(f"at{code}"), F.col("last"))
        return F.struct(F.lit(code).alias("interval"), (F.col("n") - first("n")).cast("long").alias("transaction_count"),
                        (F.col("volume") - first("volume")).cast("double").alias("total_volume"), last["price"].alias("last_price"), last["buyer"].alias("last_buyer"))

    answers = F.array(*[answer(code, days) for code, days in INTERVAL_DAYS.items()])
    return wide.select("response_id", F.explode(answers).alias("a")).select("response_id", "a.*")


def collection_value_by_day(sales: DataFrame) -> DataFrame:
    """For every date from the first to the last with sales, at its end: tokens sold so far, their holders, the largest holding and total worth.

    Holdings change only when a token changes hands. How many addresses hold how many tokens is kept per
    number of tokens, of which there are no more than tokens in the collection, so the largest holding can fall as well as rise.
    """
    last = F.max(F.struct(*SALE_ORDER, "price")).alias("last")
    daily = sales.groupBy("token_id", F.to_date("sold_at").alias("day")).agg(last).select("token_id", "day", "last.buyer", "last.price")
    in_turn = Window.partitionBy("token_id").orderBy("day")
    changes = daily.select("day", "buyer", "price", F.lag(F.struct("buyer", "price")).over(in_turn).alias("before"))
    worth = changes.groupBy("day").agg(F.sum(F.col("before").isNull().cast("long")).alias("tokens"),
                                       F.sum(F.col("price") - F.coalesce("before.price", F.lit(0))).cast("decimal(38,2)").alias("value"))

    moves = changes.where(~F.col("buyer").eqNullSafe(F.col("before.buyer"))).select("day", F.explode(F.array(
        F.struct(F.col("buyer").alias("address"), F.lit(1).alias("moved")), F.struct(F.col("before.buyer").alias("address"), F.lit(-1).alias("moved")))).alias("m"))
    moves = moves.select("day", "m.*").where("address is not null").groupBy("address", "day").agg(F.sum("moved").alias("moved")).where("moved != 0")
    held = moves.select("day", "moved", F.sum("moved").over(Window.partitionBy("address").orderBy("day")).alias("held"))
    levels = held.select("day", F.explode(F.array(F.struct(F.col("held").alias("level"), F.lit(1).alias("holders")),
                                                  F.struct((F.col("held") - F.col("moved")).alias("level"), F.lit(-1).alias("holders")))).alias("l"))
    levels = levels.select("day", "l.*").where("level > 0").groupBy("level", "day").agg(F.sum("holders").alias("holders"))
    holders = levels.groupBy("day").agg(F.sum("holders").alias("holders"))

    calendar = sales.agg(F.to_date(F.min("sold_at")).alias("first"), F.to_date(F.max("sold_at")).alias("last")).where("first is not null")
    by_day = Window.partitionBy("level").orderBy("day")
    spans = levels.select("level", "day", F.sum("holders").over(by_day).alias("holders"), F.lead("day").over(by_day).alias("next"))
    largest = (spans.where("holders > 0").join(F.broadcast(calendar.select("last")))
               .select("level", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "last"))).alias("day")).groupBy("day").agg(F.max("level").alias("largest_holding")))
    # one row per date from here on
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dates = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    return (dates.join(worth, "day", "left").join(holders, "day", "left").join(largest, "day", "left")
            .select("day", F.sum("tokens").over(so_far).alias("tokens"), F.sum("holders").over(so_far).alias("holders"), F.col("largest_holding").cast("long").alias("largest_holding"),
                    F.sum("value").over(so_far).cast("double").alias("total_value")))


def circular_sales(with_sellers: DataFrame, days: int = LOOP_DAYS) -> DataFrame:
    """Sales that lie on a way of a token from an address back to it, ignoring letter case, within ``days``.

    An address' purchases of a token are a sequence. If any two of them with different hashes enclose a stretch, so do two next
    to it in that sequence: one of them ends or begins a row of equal hashes. Only these are marked as the start and end of a
    loop; a sale lies on a loop where more loops have started before it than ended.
    """
    me = F.struct(*[F.col(c) for c in SALE_ORDER])
    own = Window.partitionBy("token_id", "address").orderBy(*SALE_ORDER)
    marked = with_sellers.select("token_id", *SALE_ORDER, F.lower("buyer").alias("address"), me.alias("me"))
    marked = marked.withColumn("before", F.lag("me").over(own)).withColumn("after", F.lead("me").over(own))
    differs = lambda other: F.col(f"{other}.transaction_hash") != F.col("transaction_hash")
    marked = marked.select(
        "token_id", "me", F.last(F.when(differs("before"), F.col("before")), ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, 0)).alias("from"),
        F.first(F.when(differs("after"), F.col("after")), ignorenulls=True).over(own.rowsBetween(0, Window.unboundedFollowing)).alias("to"))
    near = lambda a, b: F.col(f"{b}.sold_at") <= F.col(f"{a}.sold_at") + F.expr(f"interval {days} days")
    loops = marked.select("token_id", F.explode(F.array(F.when(near("from", "me"), F.struct(F.col("from").alias("a"), F.col("me").alias("b"))),
                                                        F.when(near("me", "to"), F.struct(F.col("me").alias("a"), F.col("to").alias("b"))))).alias("l")).where("l is not null")
    ends = loops.select("token_id", F.explode(F.array(F.struct("l.a.*", F.lit(1).alias("opened")), F.struct("l.b.*", F.lit(-1).alias("opened")))).alias("e"))
    ends = ends.select("token_id", "e.*").groupBy(*TRADE_KEY).agg(F.sum("opened").alias("opened"))
    rows = with_sellers.join(ends, list(TRADE_KEY), "left").withColumn("opened", F.coalesce("opened", F.lit(0))).withColumn("_day", F.to_date("sold_at"))
    earlier = Window.partitionBy("token_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("token_id", "_day").agg(F.sum("opened").alias("n")).select("token_id", "_day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried"))
    today = Window.partitionBy("token_id", "_day").orderBy(*SALE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_open", F.coalesce(F.sum("opened").over(today), F.lit(0))).join(carried, ["token_id", "_day"])
    return inside.where(F.col("_open") + F.col("carried") > 0).select(*TRADE_COLUMNS, "seller")

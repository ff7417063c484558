"""Interval analytics of the sales page, and whole-history reports.

Per-interval reports tag each sale with every interval it falls in (an
explode in the scan stage), so the grouping that follows is combined
map-side and needs one shuffle. Top-k reports rank with ``row_number() <= k``,
which Spark plans with a partial group limit before the shuffle: only k rows
per task and interval travel. Whole-interval summaries are one global
aggregation with conditional aggregates, no shuffle of rows at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmark.functions.intervals import ALL_INTERVALS, check_intervals, inside, within_intervals
from mintmark.functions.labels import address_label, volume_label
from mintmark.functions.parsing import ntz_text
from mintmark.operators.ids import number_rows
from mintmark.operators.ownership import address_roles, infer_sellers, resale_gains
from mintmark.schema import DEFAULT_AS_OF, MAX_TOKEN_ID, TRADE_COLUMNS

AsOf = dt.datetime | str


def _dbl(c: Column) -> Column:
    return c.cast("double")


def top_k(df: DataFrame, partition: Iterable[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each partition in ``order``, numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def within_interval(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                    as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One row per (interval, sale inside it)."""
    return within_intervals(sales, intervals, as_of)


# ---------------------------------------------------------------- summary

def _highest_key() -> Column:
    """Ordering struct of the top sale: price high, then earliest, smallest hash, token, buyer."""
    return F.struct(
        (-F.col("price")).alias("neg_price"), F.col("sold_at"), F.col("transaction_hash"),
        F.col("token_id"), F.col("buyer"), F.col("action"), F.col("marketplace"), F.col("price"))


def _per_interval_rows(sales: DataFrame, codes: tuple[int, ...], as_of: AsOf) -> DataFrame:
    """One global aggregation with a set of conditional aggregates per interval, unpivoted."""
    aggs = []
    for code in codes:
        hit = inside(F.col("sold_at"), code, as_of)
        aggs += [
            F.sum(F.when(hit, F.col("price"))).alias(f"vol{code}"),
            F.count_if(hit).alias(f"cnt{code}"),
            F.min(F.when(hit, _highest_key())).alias(f"top{code}"),
        ]
    wide = sales.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(code).alias("interval"), F.col(f"vol{code}").alias("volume"),
                 F.col(f"cnt{code}").alias("count"), F.col(f"top{code}").alias("top"))
        for code in codes])
    return wide.select(F.inline(rows))


def sales_summary(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                  as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per interval: volume, average, count and the top-priced sale; 0/'N/A' when empty."""
    codes = check_intervals(intervals)
    rows = _per_interval_rows(sales, codes, as_of)
    volume = F.coalesce(_dbl(F.col("volume")), F.lit(0.0))
    count = F.col("count").cast("long")
    return rows.select(
        F.col("interval").cast("int").alias("interval"),
        volume.alias("total_volume"),
        F.when(count > 0, volume / count).otherwise(F.lit(0.0)).alias("average_price"),
        count.alias("transaction_count"),
        F.coalesce(F.col("top.token_id").cast("string"), F.lit("N/A")).alias("highest_price_token_id"),
        F.coalesce(_dbl(F.col("top.price")), F.lit(0.0)).alias("highest_price"),
    )


def highest_sale(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                 as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The single most expensive sale of each interval that has sales."""
    codes = check_intervals(intervals)
    rows = _per_interval_rows(sales, codes, as_of).where(F.col("top").isNotNull())
    return rows.select(F.col("interval").cast("int").alias("interval"),
                       *[F.col(f"top.{c}").alias(c) for c in TRADE_COLUMNS])


# ---------------------------------------------------------------- rankings

def _group_volume(tagged: DataFrame, key: str) -> DataFrame:
    return tagged.groupBy("interval", key).agg(
        F.sum("price").alias("volume_exact"), F.count(F.lit(1)).alias("transaction_count"))


def top_addresses(tagged: DataFrame, key: str, n: int) -> DataFrame:
    grouped = _group_volume(tagged, key)
    ranked = top_k(grouped, ["interval"],
                   [F.col("volume_exact").desc(), F.col(key).asc()], n)
    return ranked.select(
        "interval", F.col("rank").cast("int").alias("rank"), F.col(key).alias("address"),
        _dbl(F.col("volume_exact")).alias("total_volume"), "transaction_count")


def top_buyers(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
               as_of: AsOf = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """The n biggest spenders of each interval, by exact buyer text."""
    return top_addresses(within_intervals(sales, intervals, as_of), "buyer", n)


def top_sellers(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                as_of: AsOf = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """The n inferred sellers with the most volume per interval; sellers come first, filters after."""
    sold = infer_sellers(sales).where(F.col("seller").isNotNull())
    return top_addresses(within_intervals(sold, intervals, as_of), "seller", n)


def top_buyers_report(top: DataFrame) -> DataFrame:
    """Top-buyer rows with the page's labels: floored USD and a shortened address."""
    return top.select("interval", "rank", address_label(F.col("address")).alias("address_label"),
                      volume_label(F.col("total_volume")).alias("volume_label"),
                      "transaction_count")


def marketplace_comparison(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                           as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Volume, average price and count per marketplace and interval, ranked by volume."""
    grouped = _group_volume(within_intervals(sales, intervals, as_of), "marketplace")
    w = Window.partitionBy("interval").orderBy(F.col("volume_exact").desc(), F.col("marketplace"))
    return grouped.select(
        "interval", "marketplace", F.row_number().over(w).cast("int").alias("rank"),
        _dbl(F.col("volume_exact")).alias("total_volume"),
        (_dbl(F.col("volume_exact")) / F.col("transaction_count")).alias("average_price"),
        "transaction_count")


def marketplace_share(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                      as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each marketplace's percentage of an interval's volume and sale count."""
    grouped = _group_volume(within_intervals(sales, intervals, as_of), "marketplace")
    whole = Window.partitionBy("interval")
    return grouped.select(
        "interval", "marketplace",
        F.try_divide(F.lit(100.0) * _dbl(F.col("volume_exact")),
                     _dbl(F.sum("volume_exact").over(whole))).alias("volume_share_pct"),
        F.try_divide(F.lit(100.0) * F.col("transaction_count"),
                     F.sum("transaction_count").over(whole).cast("double")).alias("count_share_pct"))


def top_resales(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                as_of: AsOf = DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """The n single resales with the largest gain per interval; gains computed before filtering."""
    gains = within_intervals(resale_gains(sales), intervals, as_of)
    ranked = top_k(gains, ["interval"], [F.col("profit").desc(), F.col("sold_at"),
                                         F.col("transaction_hash"), F.col("token_id")], n)
    return ranked.select(
        "interval", F.col("rank").cast("int").alias("rank"),
        F.col("token_id").cast("string").alias("token_id"),
        _dbl(F.col("profit")).alias("total_profit"), "seller", "sold_at", "transaction_hash")


def check_token_id(token) -> int:
    """A token argument must be an integer in 0..MAX_TOKEN_ID."""
    if isinstance(token, bool):
        raise ValueError(f"token id must be an integer in 0-{MAX_TOKEN_ID}, got {token!r}")
    try:
        value = int(str(token).strip())
    except ValueError:
        raise ValueError(f"token id must be an integer in 0-{MAX_TOKEN_ID}, got {token!r}") from None
    if not 0 <= value <= MAX_TOKEN_ID:
        raise ValueError(f"token id must be an integer in 0-{MAX_TOKEN_ID}, got {token!r}")
    return value


def token_history(sales: DataFrame, token, intervals: Iterable[int] = ALL_INTERVALS,
                  as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """All sales of one token per interval, newest first, numbered by position.

    Numbering is range-partitioned, so a token holding a large share of all
    sales is still listed by many tasks.
    """
    token_id = check_token_id(token)
    rows = within_intervals(sales.where(F.col("token_id") == F.lit(token_id)), intervals, as_of)
    numbered = number_rows(rows, [F.col("sold_at").desc(), F.col("transaction_hash"),
                                  F.col("buyer")], "position", group=["interval"])
    return numbered.select(
        "interval", F.col("position").cast("int").alias("position"),
        F.col("sold_at").alias("sold_date"), _dbl(F.col("price")).alias("price"),
        "transaction_hash", F.col("buyer").alias("buyer_address"))


# ---------------------------------------------------------------- whole history

def daily_volume(sales: DataFrame) -> DataFrame:
    """Per calendar date with sales: count, volume, average price, distinct buyers."""
    return sales.groupBy(F.to_date("sold_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("v"),
        F.count_distinct("buyer").alias("distinct_buyers"),
    ).select("sale_date", "sales", _dbl(F.col("v")).alias("volume"),
             (_dbl(F.col("v")) / F.col("sales")).alias("average_price"), "distinct_buyers")


def monthly_marketplace_volume(sales: DataFrame) -> DataFrame:
    """Per (month, marketplace): sale count and volume."""
    return sales.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"), "marketplace").agg(
        F.count(F.lit(1)).alias("sales"), _dbl(F.sum("price")).alias("volume"))


def token_activity(sales: DataFrame) -> DataFrame:
    """Per token: sales, distinct buyers, volume, first and last sale."""
    return sales.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("buyer").alias("distinct_buyers"),
        _dbl(F.sum("price")).alias("volume"), F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"))


def address_activity(sales: DataFrame) -> DataFrame:
    """Per address: buys and sells (sellers inferred) with their volumes."""
    roles = address_roles(infer_sellers(sales))
    return roles.select(
        "address", "buys", F.coalesce(_dbl(F.col("buy_volume_exact")), F.lit(0.0)).alias("buy_volume"),
        "sells", F.coalesce(_dbl(F.col("sell_volume_exact")), F.lit(0.0)).alias("sell_volume"))


def address_universe(sales: DataFrame) -> DataFrame:
    """Every buyer or inferred seller address, with its roles."""
    roles = address_roles(infer_sellers(sales))
    return roles.select("address", (F.col("buys") > 0).alias("is_buyer"),
                        (F.col("sells") > 0).alias("is_seller"))


def wallet_realized_profit(sales: DataFrame) -> DataFrame:
    """Per selling address: resales, proceeds and total realized profit."""
    return resale_gains(sales).groupBy(F.col("seller").alias("address")).agg(
        F.count(F.lit(1)).alias("resales"), _dbl(F.sum("price")).alias("proceeds"),
        _dbl(F.sum("profit")).alias("total_profit"))


def token_profit_totals(sales: DataFrame) -> DataFrame:
    """Per token with resales: count, total and best profit, ranked by total profit."""
    per_token = resale_gains(sales).groupBy("token_id").agg(
        F.count(F.lit(1)).alias("resales"), F.sum("profit").alias("total_exact"),
        F.max("profit").alias("best_exact"))
    ranked = number_rows(per_token, [F.col("total_exact").desc(), F.col("token_id")], "rank")
    return ranked.select("token_id", "resales", _dbl(F.col("total_exact")).alias("total_profit"),
                         _dbl(F.col("best_exact")).alias("best_profit"),
                         F.col("rank").cast("int").alias("rank"))


def distinct_members(sales: DataFrame) -> DataFrame:
    """Markets, actions, buyers, sale times and tokens present, with their sale counts."""
    members = F.array(
        F.struct(F.lit("market").alias("kind"), F.col("marketplace").alias("member")),
        F.struct(F.lit("action").alias("kind"), F.col("action").alias("member")),
        F.struct(F.lit("buyer").alias("kind"), F.col("buyer").alias("member")),
        F.struct(F.lit("time").alias("kind"),
                 ntz_text(F.col("sold_at")).alias("member")),
        F.struct(F.lit("token").alias("kind"), F.col("token_id").cast("string").alias("member")),
    )
    return (sales.select(F.inline(members)).groupBy("kind", "member")
            .agg(F.count(F.lit(1)).alias("sales")))


# ---------------------------------------------------------------- estimates

def approx_distinct_buyers(sales: DataFrame, intervals: Iterable[int] = ALL_INTERVALS,
                           as_of: AsOf = DEFAULT_AS_OF, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per (interval, marketplace); exact sale counts."""
    tagged = within_intervals(sales, intervals, as_of)
    return tagged.groupBy("interval", "marketplace").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("buyer", rsd).cast("double").alias("distinct_buyers_estimate"))


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 price per marketplace and over all sales (marketplace null)."""
    q = F.percentile_approx(_dbl(F.col("price")), [0.5, 0.9, 0.99], accuracy)
    out = sales.rollup("marketplace").agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
    return out.select("marketplace", "sales", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))

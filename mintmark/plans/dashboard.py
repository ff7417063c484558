"""Everything the sales page shows for one look-back interval, in one job.

The deduplicated sales and their inferred sellers are computed once and
checkpointed; every panel (summary, highest sale, top buyers and sellers,
marketplaces with shares, top resales with token images) reads that one
materialized frame. The panels come back as one long table with a
``section`` column, ready for a page or a BI tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.functions.intervals import check_intervals
from mintmark.functions.labels import address_label, rarity_label
from mintmark.operators import analytics as A
from mintmark.operators.ownership import previous_event
from mintmark.plans.inputs import sales
from mintmark.schema import DEFAULT_AS_OF, TRADE_COLUMNS
from mintmark.session import materialize
from mintmark.sources.tables import read_table
from mintmark.sources.token_metadata import metadata_for_tokens, parse_token_metadata

DEFAULT_INTERVAL = 0
PANEL_COLUMNS = (
    ("section", "string"), ("rank", "int"), ("item", "string"), ("item_label", "string"),
    ("volume", "double"), ("average_price", "double"), ("transaction_count", "bigint"),
    ("volume_share_pct", "double"), ("count_share_pct", "double"), ("image_url", "string"),
    ("rarity_rank", "int"), ("rarity_label", "string"),
)


def _panel(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    out = []
    for name, dtype in PANEL_COLUMNS:
        if name == "section":
            out.append(F.lit(section).alias(name))
        else:
            out.append(cols.get(name, F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def dashboard(sales_df: DataFrame, responses: DataFrame, interval: int = DEFAULT_INTERVAL,
              as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """All panels of the sales page for one interval as one long table."""
    check_intervals([interval])
    ivs = [interval]
    with_prev = materialize(previous_event(sales_df, carry=["buyer", "price"]).select(
        *TRADE_COLUMNS, F.col("prev.buyer").alias("seller"), F.col("prev.price").alias("previous_price")
    ))
    base = with_prev.select(*TRADE_COLUMNS)

    summary = A.sales_summary(base, ivs, as_of)
    highest = A.highest_sale(base, ivs, as_of)
    buyers = A.top_buyers(base, ivs, as_of, n)
    sellers = A.top_addresses(
        A.within_intervals(with_prev.where(F.col("seller").isNotNull()), ivs, as_of), "seller", n)
    markets = A.marketplace_comparison(base, ivs, as_of).join(
        A.marketplace_share(base, ivs, as_of), ["interval", "marketplace"])
    gains = with_prev.where(F.col("previous_price").isNotNull()).withColumn(
        "profit", F.col("price") - F.col("previous_price"))
    resales = A.top_k(A.within_intervals(gains, ivs, as_of), ["interval"],
                      [F.col("profit").desc(), F.col("sold_at"), F.col("transaction_hash"),
                       F.col("token_id")], n)

    tokens = (highest.select(F.col("token_id").cast("string").alias("token_id"))
              .unionByName(resales.select(F.col("token_id").cast("string").alias("token_id"))))
    meta = metadata_for_tokens(parse_token_metadata(responses), tokens).select(
        F.col("token_id").alias("_t"), "image_url", "rarity_rank")

    def with_meta(df: DataFrame) -> DataFrame:
        return df.withColumn("_t", F.col("token_id").cast("string")).join(meta, "_t", "left")

    panels = [
        _panel(summary, "summary", rank=F.lit(1), item=F.col("highest_price_token_id"),
               volume=F.col("total_volume"), average_price=F.col("average_price"),
               transaction_count=F.col("transaction_count")),
        _panel(with_meta(highest), "highest_sale", rank=F.lit(1), item=F.col("token_id"),
               item_label=F.col("buyer"), volume=F.col("price"), transaction_count=F.lit(1),
               image_url=F.col("image_url"), rarity_rank=F.col("rarity_rank"),
               rarity_label=rarity_label(F.col("rarity_rank"))),
        _panel(buyers, "top_buyers", rank=F.col("rank"), item=F.col("address"),
               item_label=address_label(F.col("address")), volume=F.col("total_volume"),
               transaction_count=F.col("transaction_count")),
        _panel(sellers, "top_sellers", rank=F.col("rank"), item=F.col("address"),
               item_label=address_label(F.col("address")), volume=F.col("total_volume"),
               transaction_count=F.col("transaction_count")),
        _panel(markets, "marketplaces", rank=F.col("rank"), item=F.col("marketplace"),
               item_label=F.col("marketplace"), volume=F.col("total_volume"),
               average_price=F.col("average_price"), transaction_count=F.col("transaction_count"),
               volume_share_pct=F.col("volume_share_pct"), count_share_pct=F.col("count_share_pct")),
        _panel(with_meta(resales), "top_resales", rank=F.col("rank"), item=F.col("token_id"),
               item_label=address_label(F.col("seller")), volume=F.col("profit"),
               image_url=F.col("image_url"), rarity_rank=F.col("rarity_rank"),
               rarity_label=rarity_label(F.col("rarity_rank"))),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def dashboard_refresh(spark: SparkSession, root: str, interval: int | str = DEFAULT_INTERVAL,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """The sales page for one look-back interval, by default the last seven days, before the as-of time."""
    return dashboard(sales(spark, root), read_table(spark, root, "token_responses"), int(interval), as_of)

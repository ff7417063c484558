"""Laws the jobs must keep: replay equals one pass, keys round-trip, totals agree,
results do not depend on partitioning."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mintmark.operators import analytics as A
from mintmark.operators import dimensions as D
from mintmark.plans.inputs import sales
from mintmark.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_store_keys_round_trip(spark, odd):
    s = sales(spark, odd)
    markets, actions, addresses = (read_table(spark, odd, t) for t in ("markets", "actions", "addresses"))
    keyed = D.normalize_trades(s, markets, actions, addresses).where(
        F.col("market_id").isNotNull() & F.col("action_id").isNotNull() & F.col("buyer_id").isNotNull())
    keyed = keyed.withColumn("transaction_id", F.monotonically_increasing_id())
    back = D.rebuild_trades_from_store(keyed, markets, actions, addresses)
    cols = ["transaction_hash", "sold_at", "action", "price", "marketplace", "buyer", "token_id"]
    named = s.join(markets.select(F.col("name").alias("marketplace")), "marketplace", "left_semi") \
        .join(actions.select(F.col("name").alias("action")), "action", "left_semi") \
        .join(addresses.select(F.col("address").alias("buyer")), "buyer", "left_semi")
    assert _rows(back, cols) == _rows(named, cols)


def test_market_volumes_add_up_to_the_summary(spark, odd):
    s = sales(spark, odd)
    summary = {r["interval"]: r for r in A.sales_summary(s).collect()}
    markets = A.marketplace_comparison(s).groupBy("interval").agg(
        F.sum("total_volume").alias("v"), F.sum("transaction_count").alias("n")).collect()
    for r in markets:
        assert r["n"] == summary[r["interval"]]["transaction_count"]
        assert abs(r["v"] - summary[r["interval"]]["total_volume"]) < 1e-6 * max(1.0, r["v"])


def test_results_do_not_depend_on_partitioning(spark, odd):
    cols = ["interval", "rank", "token_id", "total_profit", "seller"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(A.top_resales(sales(spark, odd)), cols)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = _rows(A.top_resales(sales(spark, odd)), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many

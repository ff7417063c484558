"""Seller inference, resale gains and the interval reports on hand-written sales."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mintmark.operators import analytics as A
from mintmark.operators.cleaning import dedupe_trades
from mintmark.operators.ids import number_rows
from mintmark.operators.ownership import infer_sellers, previous_event, resale_gains, visible_predecessor

SALES_DDL = ("transaction_hash string, sold_at timestamp_ntz, action string, price decimal(20,2), "
             "marketplace string, buyer string, token_id bigint")


def T(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def ownership(spark):
    # addresses and hashes are made up for the test
    rows = [
        ("h1", T("2024-01-01 00:00:00"), "Bought", Decimal("100"), "M", "A", 1),
        ("h2", T("2024-06-24 00:00:00"), "Bought", Decimal("250"), "M", "B", 1),
        ("h3", T("2024-06-30 12:00:00"), "Bought", Decimal("200"), "M", "C", 1),
        ("h4", T("2024-06-30 12:00:00"), "Bought", Decimal("260"), "M", "D", 1),
        ("h4", T("2024-06-30 12:00:00"), "Bought", Decimal("260"), "M", "D", 2),
    ]
    return spark.createDataFrame(rows, SALES_DDL)


AS_OF = "2024-07-01 00:00:00"


def test_sellers_follow_previous_buyer(ownership):
    got = {(r["transaction_hash"], r["token_id"]): r["seller"] for r in infer_sellers(ownership).collect()}
    assert got == {("h1", 1): None, ("h2", 1): "A", ("h3", 1): "B", ("h4", 1): "C", ("h4", 2): None}


def test_summary_of_last_week(ownership):
    row = A.sales_summary(ownership, [0], AS_OF).collect()[0]
    assert (row["total_volume"], row["average_price"], row["transaction_count"]) == (970.0, 242.5, 4)
    assert (row["highest_price_token_id"], row["highest_price"]) == ("1", 260.0)


def test_empty_interval_gives_defaults(ownership):
    row = A.sales_summary(ownership, [0], "2025-01-01 00:00:00").collect()[0]
    assert tuple(row)[1:] == (0.0, 0.0, 0, "N/A", 0.0)
    assert A.highest_sale(ownership, [0], "2025-01-01 00:00:00").count() == 0


def test_top_sellers_count_each_sale_once(ownership):
    got = [(r["address"], r["total_volume"], r["transaction_count"])
           for r in A.top_sellers(ownership, [0], AS_OF).orderBy("rank").collect()]
    assert got == [("C", 260.0, 1), ("A", 250.0, 1), ("B", 200.0, 1)]


def test_top_resales_rank_single_gains(ownership):
    got = [(r["token_id"], r["total_profit"], r["seller"])
           for r in A.top_resales(ownership, [0], AS_OF).orderBy("rank").collect()]
    assert got == [("1", 150.0, "A"), ("1", 60.0, "C"), ("1", -50.0, "B")]


def test_same_second_sales_of_two_tokens_survive_dedupe(ownership):
    assert dedupe_trades(ownership).where(F.col("transaction_hash") == "h4").count() == 2


@pytest.mark.parametrize("bad", [4, -1, "2", None])
def test_bad_interval_is_an_error(ownership, bad):
    with pytest.raises(ValueError):
        A.sales_summary(ownership, [bad], AS_OF)


@pytest.mark.parametrize("bad", ["abc", -1, 10000, "1.5"])
def test_bad_token_is_an_error(ownership, bad):
    with pytest.raises(ValueError):
        A.token_history(ownership, bad)


def _random_sales(spark, n, seed):
    rnd = random.Random(seed)
    rows = []
    start = T("2024-01-01 00:00:00")
    for i in range(n):
        token = 7 if rnd.random() < 0.4 else rnd.randrange(20)  # token 7 is a hot token
        when = start + dt.timedelta(seconds=rnd.randrange(0, 3 * 24 * 3600) // 600 * 600)
        rows.append((f"0x{rnd.randrange(16**6):06x}", when, "Bought",
                     Decimal(rnd.randrange(1, 10**6)) / 100, "M", f"b{rnd.randrange(50)}", token))
    return dedupe_trades(spark.createDataFrame(rows, SALES_DDL))


def test_bucketed_lag_equals_plain_lag(spark):
    sales = _random_sales(spark, 800, 1)
    w = Window.partitionBy("token_id").orderBy("sold_at", "transaction_hash", "buyer")
    plain = sales.select("transaction_hash", "token_id", "sold_at", "buyer",
                         F.lag("buyer").over(w).alias("seller"), F.lag("price").over(w).alias("pp"))
    ours = previous_event(sales, carry=["buyer", "price"]).select(
        "transaction_hash", "token_id", "sold_at", "buyer", F.col("prev.buyer").alias("seller"),
        F.col("prev.price").alias("pp"))
    assert sorted(plain.collect()) == sorted(ours.collect())


def test_resale_gains_are_exact(spark):
    sales = _random_sales(spark, 300, 2)
    for r in resale_gains(sales).collect():
        assert r["profit"] == r["price"] - r["previous_price"]


def test_visible_predecessor_matches_brute_force(spark):
    rnd = random.Random(3)
    start = T("2024-03-01 00:00:00")
    events = []
    for i in range(400):
        token = 1 if rnd.random() < 0.5 else rnd.randrange(6)
        events.append((token, start + dt.timedelta(minutes=rnd.randrange(0, 5000)),
                       None if rnd.random() < 0.05 else f"b{rnd.randrange(30)}",
                       f"h{i:04d}", rnd.randrange(0, 40)))
    ev = spark.createDataFrame(events, "token_id long, sold_at timestamp_ntz, buyer string, "
                                       "transaction_hash string, rank long")
    queries = [e for e in events if e[2] is not None][:150]
    qs = spark.createDataFrame([(t, s, b, h, r + rnd.randrange(0, 5)) for t, s, b, h, r in queries],
                               "token_id long, sold_at timestamp_ntz, buyer string, "
                               "transaction_hash string, rank long")
    got = {(r["transaction_hash"], r["rank"]): (r["prev"]["buyer"] if r["prev"] else "<none>")
           for r in visible_predecessor(qs, ev, "rank", "rank").collect()}

    def key(e):
        return (e[1], e[3], e[2] is not None, e[2] or "")

    for t, s, b, h, r in qs.collect():
        seen = [e for e in events if e[0] == t and e[4] <= r and key(e) < key((t, s, b, h))]
        want = max(seen, key=key)[2] if seen else "<none>"
        assert got[(h, r)] == want, (h, r)


def test_visible_predecessor_copies_no_event_that_landed_in_order(spark):
    # sales made up for the test: each lands after the one before it
    rows = [(i % 3, T("2024-03-01 00:00:00") + dt.timedelta(hours=7 * i), f"b{i}", f"h{i:03d}", i // 2) for i in range(60)]
    sales = spark.createDataFrame(rows, "token_id long, sold_at timestamp_ntz, buyer string, transaction_hash string, rank long")
    found = visible_predecessor(sales, sales, "rank", "rank")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r["transaction_hash"]: r["prev"] and r["prev"]["buyer"] for r in found.collect()} == {
        f"h{i:03d}": f"b{i - 3}" if i > 2 else None for i in range(60)}


def test_number_rows_equals_row_number(spark):
    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 2003).alias("v"))
    ours = number_rows(df, [F.col("v").desc()], "n", group=["g"], start=10, partitions=5)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    plain = df.withColumn("n", F.row_number().over(w) + 10)
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_ties_follow_the_stated_order(spark):
    # sales made up for the test: equal volumes and equal prices everywhere
    rows = [
        ("h2", T("2024-06-30 10:00:00"), "Bought", Decimal("10"), "M", "b", 3),
        ("h1", T("2024-06-30 10:00:00"), "Bought", Decimal("10"), "M", "a", 3),
        ("h3", T("2024-06-30 09:00:00"), "Bought", Decimal("10"), "N", "c", 4),
        ("h0", T("2024-06-30 10:00:00"), "Bought", Decimal("10"), "N", "d", 2),
    ]
    s = spark.createDataFrame(rows, SALES_DDL)
    buyers = [r["address"] for r in A.top_buyers(s, [0], AS_OF).orderBy("rank").collect()]
    assert buyers == ["a", "b", "c", "d"]
    top = A.highest_sale(s, [0], AS_OF).collect()[0]
    assert (top["transaction_hash"], top["token_id"]) == ("h3", 4)
    markets = [r["marketplace"] for r in A.marketplace_comparison(s, [0], AS_OF).orderBy("rank").collect()]
    assert markets == ["M", "N"]
    history = [(r["position"], r["transaction_hash"], r["buyer_address"])
               for r in A.token_history(s, 3, [0], AS_OF).orderBy("position").collect()]
    assert history == [(1, "h1", "a"), (2, "h2", "b")]

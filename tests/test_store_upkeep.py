"""Loads that continue each other and corrections that are made once. Tables with few rows are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import compare
from mintmark.operators.late_sellers import correct_sellers, overtaken_sales
from mintmark.plans import store_upkeep
from mintmark.plans.inputs import latest_landed_day
from mintmark.sources.tables import STORE_SCHEMAS, TableStore


def test_late_sellers_are_corrected_once(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    first = store_upkeep.correct_late_sellers(spark, root, str(tmp_path / "s"))
    assert not compare(first, root, store_upkeep.CORRECT_LATE_SELLERS_SQL)
    again = store_upkeep.correct_late_sellers(spark, root, str(tmp_path / "s"))
    assert again.count() == first.count() and again.agg(F.sum("facts_corrected")).first()[0] == 0
    before, after = TableStore(spark, root).read("transactions_fact"), TableStore(spark, str(tmp_path / "s"), base=root).read("transactions_fact")
    assert before.drop("seller_id").exceptAll(after.drop("seller_id")).count() == 0 and before.count() == after.count()


def test_late_predecessor_gives_its_buyer(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    row = lambda h, day, buyer, landed: (f"f{landed}", at(landed), h, str(at(day)), "Bought", "1 USDC", "M", buyer, "7")
    raw = spark.createDataFrame([row("a", 1, "0xA", 2), row("c", 5, "0xC", 6), row("b", 3, "0xB", 9), row("d", 6, "0xD", 7)],
                                "batch_file string, landed_at timestamp_ntz, transaction_hash string, datetime_utc string, action string, price string, market string, buyer string, token_id string")
    store = TableStore(spark, str(tmp_path))
    store.append("time_dim", spark.createDataFrame([(i, at(i)) for i in range(1, 8)], STORE_SCHEMAS["time_dim"]))
    store.append("addresses_dim", spark.createDataFrame([(1, "0xA"), (3, "0xC")], STORE_SCHEMAS["addresses_dim"]))
    facts = [(5, 3, 1, 7, 1, 1, 1.0, "c")] * 2 + [(6, 4, 3, 7, 1, 1, 1.0, "d")]
    store.append("transactions_fact", spark.createDataFrame(facts, STORE_SCHEMAS["transactions_fact"]))
    got = correct_sellers(store, overtaken_sales(raw)).collect()
    assert [(r["transaction_hash"], r["late_hash"], r["new_seller"], r["facts_corrected"]) for r in got] == [("c", "b", "0xb", 2)]
    assert {(r["address_id"], r["address"]) for r in store.read("addresses_dim").collect()} == {(1, "0xA"), (3, "0xC"), (4, "0xb")}
    assert sorted(r["seller_id"] for r in store.read("transactions_fact").collect()) == [3, 4, 4]
    again = correct_sellers(store, overtaken_sales(raw)).collect()
    assert [(r["transaction_hash"], r["facts_corrected"]) for r in again] == [("c", 0)]


def test_adjoining_loads_leave_the_same_store(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    last = latest_landed_day(spark, root)
    first, middle = last - dt.timedelta(days=20), last - dt.timedelta(days=9)
    whole = store_upkeep.run_daily_loads(spark, root, str(tmp_path / "a"), first, last)
    counts = {(r["run_date"], r["table_name"]): (r["rows_appended"], r["volume"]) for r in whole.collect()}
    assert len(counts) % 9 == 0 and sum(n for n, _ in counts.values()) > 0
    parts = store_upkeep.run_daily_loads(spark, root, str(tmp_path / "b"), first, middle).unionByName(
        store_upkeep.run_daily_loads(spark, root, str(tmp_path / "b"), middle + dt.timedelta(days=1), last))
    assert {(r["run_date"], r["table_name"]): (r["rows_appended"], r["volume"]) for r in parts.collect()} == counts
    one, two = (TableStore(spark, str(tmp_path / x), base=root) for x in "ab")
    for name in STORE_SCHEMAS:
        assert one.read(name).exceptAll(two.read(name)).count() == 0 and one.read(name).count() == two.read(name).count(), name
    again = store_upkeep.run_daily_loads(spark, root, str(tmp_path / "a"), first, last)
    assert again.agg(F.sum("rows_appended")).first()[0] == 0 and again.count() == len(counts)

"""Load jobs: reruns append nothing, restarts read only new files, repairs are idempotent."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mintmark.operators import store_quality as Q
from mintmark.operators.dimensions import upsert_dimension
from mintmark.plans.serving_load import load_serving
from mintmark.sources.tables import TableStore, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _work():
    return tempfile.mkdtemp(prefix="run-")


def test_serving_load_twice_appends_once(spark, odd):
    work = _work()
    store = TableStore(spark, f"{work}/store", base=odd)
    raw = read_table(spark, odd, "raw_trades")
    run = dt.datetime(2025, 1, 2, 1, 0, 0)
    first = load_serving(spark, raw, store, f"{work}/landing", f"{work}/archive", run).count()
    assert first > 0
    again = load_serving(spark, raw, store, f"{work}/landing", f"{work}/archive", run)
    assert again.count() == 0
    ids = store.read("transactions").groupBy("transaction_id").count().where("count > 1")
    assert ids.count() == 0
    names = store.read("addresses").groupBy("address").count().where("count > 1")
    assert names.count() == 0


def test_repairs_are_idempotent(spark, odd):
    tx = read_table(spark, odd, "transactions")
    once = Q.repair_serving_duplicates(tx)
    assert sorted(once.collect()) == sorted(Q.repair_serving_duplicates(once).collect())
    facts = read_table(spark, odd, "transactions_fact")
    fonce = Q.repair_fact_duplicates(facts)
    assert fonce.count() == Q.repair_fact_duplicates(fonce).count() <= facts.count()


def test_upsert_twice_adds_nothing(spark, odd):
    addresses = read_table(spark, odd, "addresses")
    buyers = read_table(spark, odd, "raw_trades").select(F.col("buyer").alias("address"))
    added, table = upsert_dimension(addresses, buyers, "address", "id")
    assert added.count() > 0
    added2, table2 = upsert_dimension(table, buyers, "address", "id")
    assert added2.count() == 0
    assert table2.select("id").distinct().count() == table2.count()

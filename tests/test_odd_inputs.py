"""Inputs at the edges: nothing kept, nothing rejected, interrupted writes, references in page text. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from mintmark.operators.cleaning import clean_trades, quarantine_rejected_rows
from mintmark.plans import raw_reports, sales_reports
from mintmark.sources.tables import TableStore

SCHEMA = ("batch_file string, landed_at timestamp_ntz, transaction_hash string, datetime_utc string, action string, price string, "
          "market string, buyer string, token_id string")


def raw_row(price="1 ETH ($3,000.00)", name="raw-data/transactions_20240105_010000.csv"):
    return (name, dt.datetime(2024, 1, 5, 1), "0x1", "2024-01-04 10:00:00", "Bought", price, "M", "0xb", "7")


def landed(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/raw_trades.parquet")
    return str(folder)


def test_every_row_is_clean_or_quarantined(spark):
    raw = spark.createDataFrame([raw_row(), raw_row("1 ETH ($" + "9" * 30 + ".00)"), raw_row("--")], SCHEMA)
    assert (clean_trades(raw).count(), quarantine_rejected_rows(raw).count()) == (1, 2)


def test_empty_results_are_tables(spark, tmp_path):
    good, bad, none = (landed(spark, tmp_path / n, rows) for n, rows in (("good", [raw_row()]), ("bad", [raw_row("--")]), ("none", [])))
    assert (raw_reports.clean_trades(spark, good).count(), raw_reports.quarantine_rejected_rows(spark, good).count()) == (1, 0)
    assert (raw_reports.clean_trades(spark, bad).count(), raw_reports.quarantine_rejected_rows(spark, bad).count()) == (0, 1)
    for job in (raw_reports.clean_trades, raw_reports.history_for_tokens, raw_reports.ownership_timeline, raw_reports.attach_sellers,
                sales_reports.sales_snapshot):
        assert job(spark, none).count() == 0


def test_an_unfinished_replacement_is_ignored(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    markets = lambda *names: spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")
    store.replace("markets", markets("a"))
    (tmp_path / "markets.g2.parquet" / "_temporary").mkdir(parents=True)
    assert store.read("markets").count() == 1
    store.replace("markets", markets("a", "b"))
    assert store.read("markets").count() == 2

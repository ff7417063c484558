"""Jobs that keep one store up to date: daily loads that continue each other, and corrections of late sellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mintmark.operators import dimensions as D
from mintmark.operators.ids import number_rows
from mintmark.operators.late_sellers import correct_sellers, overtaken_sales
from mintmark.plans.inputs import latest_landed_day, raw_trades
from mintmark.plans.oracle_sql import sale_time_sql, token_sql
from mintmark.plans.serving_load import NAME_TABLES
from mintmark.plans.warehouse_load import BACKFILL_FROM, append_steps, landed_events, occurrences, ranked_by_day, stamp_day
from mintmark.schema import TRADE_COLUMNS
from mintmark.session import materialize, new_work_dir
from mintmark.sources.tables import STORE_SCHEMAS, TableStore

PROGRESS = "load_progress"
PROGRESS_SCHEMA = "run_date date, table_name string, rows_appended bigint, volume double"


def correct_late_sellers(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Correct stored sellers that a late trade has changed; ``store`` is the folder that keeps the corrected tables."""
    tables = TableStore(spark, store or new_work_dir(spark, "late-sellers"), base=root)
    return correct_sellers(tables, overtaken_sales(raw_trades(spark, root))).select(
        "transaction_hash", "token_id", "sold_at", "late_hash", "late_landed_at", "new_seller", "facts_corrected")


CORRECT_LATE_SELLERS_SQL = f"""WITH typed AS (
  SELECT transaction_hash, {token_sql('token_id')} AS token_id, {sale_time_sql('datetime_utc')} AS sold_at, lower(buyer) AS buyer, landed_at FROM raw_trades),
trades AS (SELECT transaction_hash, token_id, sold_at, min(landed_at) AS landed_at, min(buyer) AS owner FROM typed
  WHERE transaction_hash IS NOT NULL AND token_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1, 2, 3),
turns AS (SELECT *, lag(transaction_hash) OVER w AS late_hash, lag(landed_at) OVER w AS late_landed_at, lag(owner) OVER w AS new_seller
  FROM trades WINDOW w AS (PARTITION BY token_id ORDER BY sold_at, transaction_hash))
SELECT t.transaction_hash, t.token_id, t.sold_at, late_hash, late_landed_at, new_seller,
  (SELECT count(*) FROM transactions_fact f JOIN time_dim d USING (time_id) LEFT JOIN addresses_dim a ON a.address_id = f.seller_id
   WHERE f.transaction_hash = t.transaction_hash AND f.token_id = t.token_id AND d.datetime = t.sold_at
     AND lower(a.address) IS DISTINCT FROM t.new_seller) AS facts_corrected
FROM turns t WHERE late_landed_at > landed_at AND new_seller IS NOT NULL"""


def _append_newer(store: TableStore, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append each day's sales that are newer than all stored before it; returns them with their ``rank``, and the new names per day.

    ``sales`` has a ``rank`` per load day. A day's watermark is the latest sale of the store and of the days before, so all
    days can be loaded together. Names come before trades.
    """
    stored = D.scalar_max(store.read("transactions"), "time")
    latest = sales.groupBy("rank").agg(F.max("sold_at").alias("latest"))
    earlier = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    marks = latest.select("rank", F.greatest(F.max("latest").over(earlier), F.lit(stored).cast("timestamp_ntz")).alias("watermark"))
    fresh = materialize(sales.join(F.broadcast(marks), "rank").where(F.col("watermark").isNull() | (F.col("sold_at") > F.col("watermark"))).drop("watermark"))
    grown = D.grow_dimensions(store, {table: fresh.select(F.col(column).alias(name), "rank") for table, column, name in NAME_TABLES},
                              {table: ("id", name) for table, _, name in NAME_TABLES})
    markets, actions, addresses = (store.read(table) for table, _, _ in NAME_TABLES)
    start = D.scalar_max(store.read("transactions"), "transaction_id") or 0
    numbered = number_rows(fresh, ["rank", "sold_at", "transaction_hash", "buyer", "token_id"], "transaction_id", start=int(start))
    rows = materialize(D.normalize_trades(numbered, markets, actions, addresses, keep=("transaction_id", "rank")))
    store.append("transactions", rows.drop("rank"))
    return rows, grown


def run_daily_loads(spark: SparkSession, root: str, store: str | None = None, first: dt.date | str = BACKFILL_FROM, last: dt.date | str | None = None) -> DataFrame:
    """Run the serving and the warehouse load for every landed day from ``first`` to ``last``, by default the latest one.

    ``store`` is the folder that all runs share; a new one starts from the stored tables. Returns how many rows each day
    appended to each table, 0 for days that an earlier run has finished. A run that was stopped is continued by
    the next one: days count as finished once their counts are stored, and what they had appended is not appended again.
    """
    as_date = lambda day: dt.date.fromisoformat(day) if isinstance(day, str) else day
    first, last = as_date(first), as_date(last) or latest_landed_day(spark, root) or as_date(first)
    tables, raw = TableStore(spark, store or new_work_dir(spark, "daily-loads"), base=root), raw_trades(spark, root)
    finished = tables.read(PROGRESS, PROGRESS_SCHEMA).select("run_date").distinct()
    dates = materialize(raw.select(stamp_day(F.col("batch_file")).alias("run_date")).distinct().where(F.col("run_date").between(F.lit(first), F.lit(last))))
    due = materialize(dates.join(finished, "run_date", "left_anti"))
    every = spark.createDataFrame([(name,) for name in STORE_SCHEMAS], "table_name string")
    volumes = F.col("table_name").isin("transactions", "transactions_fact")
    if due.isEmpty():
        counts = spark.createDataFrame([], PROGRESS_SCHEMA)
    else:
        occ = materialize(ranked_by_day(occurrences(raw, first, last).join(F.broadcast(due), F.col("load_day") == F.col("run_date"), "left_semi")))
        trades, names = _append_newer(tables, occ.select(*TRADE_COLUMNS, "rank"))
        facts, members = append_steps(tables, occ, landed_events(raw))
        added = names.unionByName(members).withColumn("volume", F.lit(None).cast("double"))
        for name, rows in (("transactions", trades), ("transactions_fact", facts)):
            added = added.unionByName(rows.groupBy("rank").agg(F.count(F.lit(1)).alias("added"), F.sum(F.col("price").cast("decimal(38,2)")).cast("double").alias("volume"))
                                      .withColumn("table_name", F.lit(name)))
        counts = added.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("rank").cast("int")).alias("run_date"), "table_name", F.col("added").alias("rows_appended"), "volume")
        # a row per day and table: few, whatever the size of the tables
        counts = materialize(due.join(F.broadcast(every)).join(counts, ["run_date", "table_name"], "left").select(
            "run_date", "table_name", F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended"), F.when(volumes, F.coalesce("volume", F.lit(0.0))).alias("volume")))
        tables.append(PROGRESS, counts)
    before = dates.join(due, "run_date", "left_anti").join(F.broadcast(every)).select("run_date", "table_name", F.lit(0).cast("long").alias("rows_appended"), F.when(volumes, 0.0).alias("volume"))
    return counts.unionByName(before)

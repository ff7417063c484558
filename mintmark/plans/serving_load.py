"""The daily serving load.

Take the sales newer than the stored high-water mark, land their raw rows as
a timestamped CSV batch, archive the cleaned batch, grow the three name
tables, then append the keyed trades. Names are written before trades, and
trades already stored (by trade key) are skipped, so a failed run can simply
be repeated and a second run appends nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.functions.parsing import parse_sale_time
from mintmark.operators import dimensions as D
from mintmark.operators.cleaning import clean_trades, dedupe_trades
from mintmark.plans.inputs import raw_trades
from mintmark.plans.oracle_sql import SALES_CTE
from mintmark.schema import RAW_COLUMNS, TRADE_COLUMNS
from mintmark.session import materialize, new_work_dir
from mintmark.sources.raw_batches import write_raw_batch
from mintmark.sources.tables import TableStore

# Name tables of the serving store: (table, sale column, stored column).
NAME_TABLES = (("markets", "marketplace", "name"), ("actions", "action", "name"),
               ("addresses", "buyer", "address"))


def append_trades(store: TableStore, trades: DataFrame) -> DataFrame:
    """Grow the name tables, then append trades whose key is not stored yet.

    Returns the appended ``transactions`` rows as written.
    """
    trades = materialize(trades.select(*TRADE_COLUMNS))
    D.grow_dimensions(
        store, {table: trades.select(F.col(column).alias(stored)) for table, column, stored in NAME_TABLES},
        {table: ("id", stored) for table, _, stored in NAME_TABLES})
    markets, actions, addresses = (store.read(t) for t, _, _ in NAME_TABLES)
    stored_keys = D.rebuild_trades_from_store(
        D.possible_repeats(store.read("transactions"), trades), markets, actions, addresses)
    fresh = D.not_yet_stored(trades, stored_keys)
    start = D.scalar_max(store.read("transactions"), "transaction_id") or 0
    numbered = D.sequence_trades(fresh, start)
    rows = D.normalize_trades(numbered, markets, actions, addresses, keep=("transaction_id",))
    rows = materialize(rows)
    store.append("transactions", rows)
    return store.read("transactions").where(F.col("transaction_id") > F.lit(start))


def load_serving(spark: SparkSession, raw: DataFrame, store: TableStore, landing_root: str,
                 archive_root: str, run_at: dt.datetime) -> DataFrame:
    """One serving load over landed raw rows; returns the appended trades."""
    watermark = D.scalar_max(store.read("transactions"), "time")
    if watermark is not None:
        cutoff = F.lit(watermark.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        raw_new = raw.where(parse_sale_time(F.col("datetime_utc")) > cutoff)
    else:
        raw_new = raw
    raw_new = materialize(raw_new)
    if write_raw_batch(raw_new.select(*RAW_COLUMNS), landing_root, run_at) is None:
        return spark.createDataFrame([], store.read("transactions").schema)
    batch = dedupe_trades(clean_trades(raw_new, keep=("batch_file", "landed_at")))
    batch = D.newer_than(batch, watermark)
    (batch.withColumn("run_at", F.lit(run_at.strftime("%Y%m%d_%H%M%S")))
     .write.mode("append").partitionBy("run_at").parquet(f"{archive_root}/clean"))
    return append_trades(store, batch)


def load_serving_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the daily serving load once over all landed rows against the stored tables.

    ``store`` is a folder that keeps what this and earlier runs appended, with their landed and
    archived batches; without it the run starts from the stored tables alone.
    """
    work = store or new_work_dir(spark, "serving-load")
    tables = TableStore(spark, f"{work}/store", base=root)
    raw = raw_trades(spark, root)
    run_at = raw.agg(F.max("landed_at")).first()[0] or dt.datetime(1970, 1, 1)
    return load_serving(spark, raw, tables, f"{work}/landing", f"{work}/archive", run_at)


LOAD_SERVING_STORE_SQL = f"""WITH {SALES_CTE},
st AS (SELECT t.transaction_hash, t.token_id, t.time, a.address FROM transactions t
       JOIN addresses a ON a.id = t.buyer_id),
batch AS (SELECT * FROM sales s
          WHERE ((SELECT max(time) FROM transactions) IS NULL OR s.sold_at > (SELECT max(time) FROM transactions))
            AND NOT EXISTS (SELECT 1 FROM st WHERE st.transaction_hash = s.transaction_hash
                            AND st.token_id = s.token_id AND st.time = s.sold_at AND st.address = s.buyer)),
m AS (SELECT id, name FROM markets UNION ALL
      SELECT (SELECT max(id) FROM markets) + row_number() OVER (ORDER BY v), v
      FROM (SELECT DISTINCT marketplace AS v FROM batch WHERE marketplace NOT IN (SELECT name FROM markets))),
a AS (SELECT id, name FROM actions UNION ALL
      SELECT (SELECT max(id) FROM actions) + row_number() OVER (ORDER BY v), v
      FROM (SELECT DISTINCT action AS v FROM batch WHERE action NOT IN (SELECT name FROM actions))),
b AS (SELECT id, address FROM addresses UNION ALL
      SELECT (SELECT max(id) FROM addresses) + row_number() OVER (ORDER BY v), v
      FROM (SELECT DISTINCT buyer AS v FROM batch WHERE buyer NOT IN (SELECT address FROM addresses)))
SELECT (SELECT coalesce(max(transaction_id), 0) FROM transactions)
         + row_number() OVER (ORDER BY s.sold_at, s.transaction_hash, s.buyer, s.token_id) AS transaction_id,
       s.transaction_hash, s.sold_at AS time, a.id AS action_id, b.id AS buyer_id, s.token_id, s.price,
       m.id AS market_id
FROM batch s JOIN m ON m.name = s.marketplace JOIN a ON a.name = s.action JOIN b ON b.address = s.buyer"""

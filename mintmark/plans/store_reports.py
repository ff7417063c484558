"""Named jobs over the serving store and the warehouse star.

Each function takes ``(spark, root)``. Jobs that change a table (upserts,
appends, repairs) write into a ``TableStore`` under a fresh folder of the
shared checkpoint root, layered over the tables in ``root``, and return the
rows they wrote or the table as it stands afterwards.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.functions.intervals import ALL_INTERVALS, within_intervals
from mintmark.operators import analytics as A
from mintmark.operators import dimensions as D
from mintmark.operators import ownership as O
from mintmark.operators import store_quality as Q
from mintmark.plans.inputs import sales
from mintmark.plans.oracle_sql import INTERVALS_CTE, SALES_CTE, SELLERS_CTE
from mintmark.plans.sales_reports import SALES_SUMMARY_SQL
from mintmark.schema import TRADE_COLUMNS
from mintmark.session import materialize, new_work_dir
from mintmark.sources.tables import STORE_SCHEMAS, TableStore, read_table

_TRADES = ", ".join(TRADE_COLUMNS)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def work_store(spark: SparkSession, root: str, purpose: str) -> TableStore:
    """A writable store for one run, layered over the (read-only) tables of ``root``."""
    return TableStore(spark, new_work_dir(spark, purpose), base=root)


def store_trades(spark: SparkSession, root: str) -> DataFrame:
    return D.rebuild_trades_from_store(_t(spark, root, "transactions"), _t(spark, root, "markets"),
                                       _t(spark, root, "actions"), _t(spark, root, "addresses"))


def warehouse_trades(spark: SparkSession, root: str) -> DataFrame:
    return D.rebuild_trades_from_warehouse(
        _t(spark, root, "transactions_fact"), _t(spark, root, "time_dim"),
        _t(spark, root, "addresses_dim"), _t(spark, root, "marketplaces_dim"),
        _t(spark, root, "actions_dim"))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return D.high_water_mark(_t(spark, root, "transactions"))


HIGH_WATER_MARK_SQL = "SELECT max(time) AS watermark FROM transactions"


def newer_than(spark: SparkSession, root: str) -> DataFrame:
    watermark = D.scalar_max(_t(spark, root, "transactions"), "time")
    return D.newer_than(sales(spark, root), watermark)


NEWER_THAN_SQL = f"""WITH {SALES_CTE}
SELECT {_TRADES} FROM sales
WHERE (SELECT max(time) FROM transactions) IS NULL OR sold_at > (SELECT max(time) FROM transactions)"""


def rebuild_trades_from_store(spark: SparkSession, root: str) -> DataFrame:
    return store_trades(spark, root)


_STORE_TRADES_SQL = """SELECT t.transaction_id, t.transaction_hash, t.time AS sold_at, a.name AS action, t.price,
       m.name AS marketplace, ad.address AS buyer, t.token_id
FROM transactions t JOIN actions a ON a.id = t.action_id JOIN addresses ad ON ad.id = t.buyer_id
JOIN markets m ON m.id = t.market_id"""

REBUILD_TRADES_FROM_STORE_SQL = _STORE_TRADES_SQL


def rebuild_trades_from_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_trades(spark, root)


REBUILD_TRADES_FROM_WAREHOUSE_SQL = """SELECT f.transaction_hash, t.datetime AS sold_at, b.address AS buyer,
       s.address AS seller, f.token_id, m.marketplace_name AS marketplace, a.action_name AS action, f.price
FROM transactions_fact f JOIN time_dim t USING (time_id) JOIN addresses_dim b ON b.address_id = f.buyer_id
JOIN marketplaces_dim m USING (market_id) JOIN actions_dim a USING (action_id)
LEFT JOIN addresses_dim s ON s.address_id = f.seller_id"""


def append_trades_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Select sales the store lacks by trade key, then append them to the stored table.

    The selection is written first, so the returned rows stay what was
    selected even though the store has them afterwards.
    """
    from mintmark.plans.serving_load import append_trades

    store = work_store(spark, root, "serving")
    keys = D.rebuild_trades_from_store(store.read("transactions"), store.read("markets"),
                                       store.read("actions"), store.read("addresses"))
    missing = materialize(D.not_yet_stored(sales(spark, root), keys).select(*TRADE_COLUMNS))
    append_trades(store, missing)
    return missing


APPEND_TRADES_IDEMPOTENT_SQL = f"""WITH {SALES_CTE}, st AS ({_STORE_TRADES_SQL})
SELECT {_TRADES} FROM sales s WHERE NOT EXISTS (
  SELECT 1 FROM st WHERE st.transaction_hash = s.transaction_hash AND st.token_id = s.token_id
  AND st.sold_at = s.sold_at AND st.buyer = s.buyer)"""


def store_duplicate_trades(spark: SparkSession, root: str) -> DataFrame:
    return Q.store_duplicate_trades(_t(spark, root, "transactions"))


STORE_DUPLICATE_TRADES_SQL = """SELECT transaction_hash, token_id, time, buyer_id, count(*) AS copies,
       min(transaction_id) AS first_transaction_id, count(DISTINCT price) AS price_values
FROM transactions GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""


def new_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    s = sales(spark, root)
    kinds = [
        ("market", "marketplace", _t(spark, root, "markets"), "name"),
        ("action", "action", _t(spark, root, "actions"), "name"),
        ("address", "buyer", _t(spark, root, "addresses"), "address"),
    ]
    parts = [D.new_members(s, dim, col, dim_col).select(F.lit(kind).alias("kind"),
                                                        F.col(col).alias("member"))
             for kind, col, dim, dim_col in kinds]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


NEW_DIMENSION_MEMBERS_SQL = f"""WITH {SALES_CTE}
SELECT DISTINCT 'market' AS kind, marketplace AS member FROM sales WHERE marketplace NOT IN (SELECT name FROM markets)
UNION ALL SELECT DISTINCT 'action', action FROM sales WHERE action NOT IN (SELECT name FROM actions)
UNION ALL SELECT DISTINCT 'address', buyer FROM sales WHERE buyer NOT IN (SELECT address FROM addresses)"""


def upsert_address_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent of buyer addresses; the new rows are appended to the stored table."""
    store = work_store(spark, root, "serving")
    added, _ = D.upsert_dimension(store.read("addresses"), sales(spark, root).select(
        F.col("buyer").alias("address")), "address", "id")
    store.append("addresses", added)
    return store.read("addresses")


def _new_ids_sql(values: str, table: str, value_col: str, id_col: str) -> str:
    return f"""SELECT {id_col}, {value_col} FROM {table}
UNION ALL
SELECT (SELECT coalesce(max({id_col}), 0) FROM {table}) + row_number() OVER (ORDER BY v),
       v FROM (SELECT DISTINCT {values} AS v FROM sales WHERE {values} NOT IN (SELECT {value_col} FROM {table}))"""


UPSERT_ADDRESS_DIMENSION_SQL = f"WITH {SALES_CTE}\n" + _new_ids_sql("buyer", "addresses", "address", "id")


def upsert_markets_case_insensitive(spark: SparkSession, root: str) -> DataFrame:
    store = work_store(spark, root, "serving")
    added, _ = D.upsert_case_insensitive(store.read("markets"), sales(spark, root),
                                         "marketplace", "id", "name")
    store.append("markets", added)
    return store.read("markets")


UPSERT_MARKETS_CASE_INSENSITIVE_SQL = f"""WITH {SALES_CTE},
cand AS (SELECT DISTINCT marketplace AS v FROM sales
         WHERE NOT EXISTS (SELECT 1 FROM markets m WHERE lower(strip_accents(m.name)) = lower(strip_accents(marketplace)))),
one AS (SELECT min(v) AS v FROM cand GROUP BY lower(strip_accents(v)))
SELECT id, name FROM markets
UNION ALL
SELECT (SELECT max(id) FROM markets) + row_number() OVER (ORDER BY v), v FROM one"""


def upsert_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    store = work_store(spark, root, "warehouse")
    added, _ = D.upsert_dimension(store.read("time_dim"), sales(spark, root).select(
        F.col("sold_at").alias("datetime")), "datetime", "time_id")
    store.append("time_dim", added)
    return store.read("time_dim")


UPSERT_TIME_DIMENSION_SQL = f"""WITH {SALES_CTE}
SELECT time_id, datetime FROM time_dim
UNION ALL
SELECT (SELECT max(time_id) FROM time_dim) + row_number() OVER (ORDER BY v), v
FROM (SELECT DISTINCT sold_at AS v FROM sales WHERE sold_at NOT IN (SELECT datetime FROM time_dim))"""


def normalize_trades(spark: SparkSession, root: str) -> DataFrame:
    return D.normalize_trades(sales(spark, root), _t(spark, root, "markets"),
                              _t(spark, root, "actions"), _t(spark, root, "addresses"))


NORMALIZE_TRADES_SQL = f"""WITH {SALES_CTE}
SELECT s.transaction_hash, s.sold_at AS time, a.id AS action_id, b.id AS buyer_id, s.token_id, s.price,
       m.id AS market_id
FROM sales s LEFT JOIN markets m ON m.name = s.marketplace LEFT JOIN actions a ON a.name = s.action
LEFT JOIN addresses b ON b.address = s.buyer"""


def sequence_trades(spark: SparkSession, root: str) -> DataFrame:
    start = D.scalar_max(_t(spark, root, "transactions"), "transaction_id")
    return D.sequence_trades(sales(spark, root), start)


SEQUENCE_TRADES_SQL = f"""WITH {SALES_CTE}
SELECT coalesce((SELECT max(transaction_id) FROM transactions), 0)
       + row_number() OVER (ORDER BY sold_at, transaction_hash, buyer, token_id) AS transaction_id, {_TRADES}
FROM sales"""


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    return D.build_fact(O.infer_sellers(sales(spark, root)), _t(spark, root, "time_dim"),
                        _t(spark, root, "addresses_dim"), _t(spark, root, "marketplaces_dim"),
                        _t(spark, root, "actions_dim"))


BUILD_FACT_SQL = f"""WITH {SELLERS_CTE}
SELECT t.time_id, b.address_id AS buyer_id, sa.address_id AS seller_id, s.token_id, m.market_id,
       a.action_id, s.price::DOUBLE AS price, s.transaction_hash
FROM with_sellers s LEFT JOIN time_dim t ON t.datetime = s.sold_at
LEFT JOIN addresses_dim b ON b.address = s.buyer LEFT JOIN addresses_dim sa ON sa.address = s.seller
LEFT JOIN marketplaces_dim m ON m.marketplace_name = s.marketplace LEFT JOIN actions_dim a ON a.action_name = s.action"""


def audit_store_constraints(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_store_constraints({name: _t(spark, root, name) for name in STORE_SCHEMAS})


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    return Q.reconcile_stores(_t(spark, root, "transactions"), _t(spark, root, "transactions_fact"),
                              _t(spark, root, "time_dim"))


RECONCILE_STORES_SQL = """WITH s AS (SELECT time::DATE AS d, count(*) AS n, sum(price)::DOUBLE AS v FROM transactions GROUP BY 1),
w AS (SELECT t.datetime::DATE AS d, count(*) AS n, sum(f.price)::DOUBLE AS v
      FROM transactions_fact f JOIN time_dim t USING (time_id) GROUP BY 1)
SELECT coalesce(s.d, w.d) AS sale_date, coalesce(s.n, 0) AS serving_count, coalesce(s.v, 0)::DOUBLE AS serving_volume,
       coalesce(w.n, 0) AS warehouse_count, coalesce(w.v, 0)::DOUBLE AS warehouse_volume
FROM s FULL JOIN w ON s.d = w.d"""


def repair_serving_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the trade table without rerun repeats and return the repaired table."""
    store = work_store(spark, root, "serving")
    store.replace("transactions", Q.repair_serving_duplicates(store.read("transactions")))
    return store.read("transactions")


REPAIR_SERVING_DUPLICATES_SQL = """SELECT transaction_id, transaction_hash, time, action_id, buyer_id, token_id, price, market_id
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_hash, token_id, time, buyer_id ORDER BY transaction_id) rn
      FROM transactions) WHERE rn = 1"""


def repair_fact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    store = work_store(spark, root, "warehouse")
    store.replace("transactions_fact", Q.repair_fact_duplicates(store.read("transactions_fact")))
    return store.read("transactions_fact")


REPAIR_FACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM transactions_fact"


def _repaired_facts_with_times(spark: SparkSession, root: str) -> DataFrame:
    facts = Q.repair_fact_duplicates(_t(spark, root, "transactions_fact"))
    times = _t(spark, root, "time_dim").select("time_id", F.col("datetime").alias("sold_at"))
    return facts.join(times, "time_id")


def warehouse_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    facts = _repaired_facts_with_times(spark, root).where(F.col("seller_id").isNotNull())
    sellers = _t(spark, root, "addresses_dim").select(
        F.col("address_id").alias("seller_id"), F.col("address").alias("seller"))
    named = facts.join(sellers, "seller_id")
    tagged = within_intervals(named, ALL_INTERVALS)
    return A.top_addresses(tagged, "seller", 5)


WAREHOUSE_TOP_SELLERS_SQL = f"""WITH {INTERVALS_CTE},
f AS (SELECT DISTINCT * FROM transactions_fact),
s AS (SELECT t.datetime AS sold_at, a.address AS seller, f.price FROM f JOIN time_dim t USING (time_id)
      JOIN addresses_dim a ON a.address_id = f.seller_id)
SELECT interval::INT AS interval, rnk::INT AS rank, address, total_volume, transaction_count FROM (
  SELECT interval, address, v AS total_volume, n AS transaction_count,
         row_number() OVER (PARTITION BY interval ORDER BY v DESC, address) rnk
  FROM (SELECT iv.interval, s.seller AS address, sum(s.price)::DOUBLE AS v, count(*) AS n
        FROM s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff GROUP BY 1, 2)) WHERE rnk <= 5"""


def warehouse_marketplace_volume(spark: SparkSession, root: str) -> DataFrame:
    facts = _repaired_facts_with_times(spark, root)
    markets = D.maybe_broadcast(_t(spark, root, "marketplaces_dim"))
    return (facts.join(markets, "market_id")
            .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"), "marketplace_name")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("double").alias("volume")))


WAREHOUSE_MARKETPLACE_VOLUME_SQL = """WITH f AS (SELECT DISTINCT * FROM transactions_fact)
SELECT date_trunc('month', t.datetime)::DATE AS month, m.marketplace_name, count(*) AS sales,
       sum(f.price)::DOUBLE AS volume
FROM f JOIN time_dim t USING (time_id) JOIN marketplaces_dim m USING (market_id) GROUP BY 1, 2"""


def store_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.sales_summary(store_trades(spark, root))


STORE_SALES_SUMMARY_SQL = SALES_SUMMARY_SQL.replace(
    f"WITH {SALES_CTE},", f"WITH sales AS ({_STORE_TRADES_SQL}),", 1)


def _audit_sql() -> str:
    parts = []
    for name, ddl in STORE_SCHEMAS.items():
        cols = [c.strip().split(" ")[0] for c in re.split(r",(?![^(]*\))", ddl)]
        for c in cols:
            if (name, c) not in Q.NOT_NULL_EXEMPT:
                parts.append(f"SELECT '{name}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {name}")
        for t, c, limit in Q.MAX_LENGTHS:
            if t == name:
                parts.append(f"SELECT '{name}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {limit}) FROM {name}")
        for t, c in Q.NON_NEGATIVE:
            if t == name:
                parts.append(f"SELECT '{name}', 'non_negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM {name}")
        key = Q.COMPOSITE_KEYS.get(name, (cols[0],))
        parts.append(f"SELECT '{name}', 'primary_key', '{','.join(key)}', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {name} GROUP BY {', '.join(key)} HAVING count(*) > 1)")
        if name in Q.UNIQUE_TABLES:
            parts.append(f"SELECT '{name}', 'unique', '{cols[1]}', coalesce(sum(n), 0) FROM "
                         f"(SELECT count(*) AS n FROM {name} GROUP BY {cols[1]} HAVING count(*) > 1)")
    for table, column, target in Q.FOREIGN_KEYS:
        pk = STORE_SCHEMAS[target].strip().split(" ")[0]
        parts.append(f"SELECT '{table}', 'foreign_key', '{column}', count(*) FROM {table} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {pk} FROM {target})")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT col0 AS table_name, col1 AS check_name, col2 AS column_list, col3::BIGINT AS violations "
            f"FROM (SELECT * FROM ({body}) t(col0, col1, col2, col3))")


AUDIT_STORE_CONSTRAINTS_SQL = _audit_sql()

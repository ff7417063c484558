"""Named reports over the sales of every landed row (``raw_trades``).

Each function takes ``(spark, root)``. The ``*_SQL`` constants restate the
same result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.operators import analytics as A
from mintmark.operators import ownership as O
from mintmark.plans.inputs import sales
from mintmark.plans.oracle_sql import INTERVALS_CTE, SALES_CTE, SELLERS_CTE
from mintmark.schema import TRADE_COLUMNS

HISTORY_TOKEN = 4217


def within_interval(spark: SparkSession, root: str) -> DataFrame:
    return A.within_interval(sales(spark, root))


WITHIN_INTERVAL_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE}
SELECT iv.interval::INT AS interval, s.* FROM sales s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff"""


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.sales_summary(sales(spark, root))


SALES_SUMMARY_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE},
w AS (SELECT iv.interval, s.* FROM sales s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff),
top AS (SELECT interval, token_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY interval ORDER BY price DESC, sold_at, transaction_hash, token_id, buyer) rn
  FROM w) WHERE rn = 1),
agg AS (SELECT interval, sum(price)::DOUBLE AS v, count(*) AS n FROM w GROUP BY interval)
SELECT iv.interval::INT AS interval, coalesce(agg.v, 0)::DOUBLE AS total_volume,
       CASE WHEN coalesce(agg.n, 0) > 0 THEN agg.v / agg.n ELSE 0 END::DOUBLE AS average_price,
       coalesce(agg.n, 0)::BIGINT AS transaction_count,
       coalesce(top.token_id::VARCHAR, 'N/A') AS highest_price_token_id,
       coalesce(top.price::DOUBLE, 0)::DOUBLE AS highest_price
FROM iv LEFT JOIN agg USING (interval) LEFT JOIN top USING (interval)"""


def _top_address_sql(source: str, key: str) -> str:
    return f"""SELECT interval::INT AS interval, rnk::INT AS rank, address, total_volume, transaction_count FROM (
  SELECT interval, address, v::DOUBLE AS total_volume, n AS transaction_count,
         row_number() OVER (PARTITION BY interval ORDER BY v DESC, address) AS rnk
  FROM (SELECT iv.interval, s.{key} AS address, sum(s.price) AS v, count(*) AS n
        FROM {source} s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff
        WHERE s.{key} IS NOT NULL GROUP BY 1, 2)) WHERE rnk <= 5"""


def top_buyers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_buyers(sales(spark, root))


TOP_BUYERS_SQL = f"WITH {SALES_CTE}, {INTERVALS_CTE}\n" + _top_address_sql("sales", "buyer")


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    return A.top_sellers(sales(spark, root))


TOP_SELLERS_SQL = f"WITH {SELLERS_CTE}, {INTERVALS_CTE}\n" + _top_address_sql("with_sellers", "seller")


def top_buyers_report(spark: SparkSession, root: str) -> DataFrame:
    return A.top_buyers_report(A.top_buyers(sales(spark, root)))


def marketplace_comparison(spark: SparkSession, root: str) -> DataFrame:
    return A.marketplace_comparison(sales(spark, root))


_MARKET_GROUPS = """m AS (SELECT iv.interval, s.marketplace, sum(s.price) AS v, count(*) AS n
  FROM sales s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff GROUP BY 1, 2)"""

MARKETPLACE_COMPARISON_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE}, {_MARKET_GROUPS}
SELECT interval::INT AS interval, marketplace,
       (row_number() OVER (PARTITION BY interval ORDER BY v DESC, marketplace))::INT AS rank,
       v::DOUBLE AS total_volume, v::DOUBLE / n AS average_price, n AS transaction_count FROM m"""


def marketplace_share(spark: SparkSession, root: str) -> DataFrame:
    return A.marketplace_share(sales(spark, root))


MARKETPLACE_SHARE_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE}, {_MARKET_GROUPS}
SELECT interval::INT AS interval, marketplace,
       100.0 * v::DOUBLE / nullif(sum(v) OVER (PARTITION BY interval), 0)::DOUBLE AS volume_share_pct,
       100.0 * n / nullif(sum(n) OVER (PARTITION BY interval), 0)::DOUBLE AS count_share_pct FROM m"""


def highest_sale(spark: SparkSession, root: str) -> DataFrame:
    return A.highest_sale(sales(spark, root))


HIGHEST_SALE_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE}
SELECT interval::INT AS interval, transaction_hash, sold_at, action, price, marketplace, buyer, token_id FROM (
  SELECT iv.interval, s.*, row_number() OVER (PARTITION BY iv.interval
         ORDER BY s.price DESC, s.sold_at, s.transaction_hash, s.token_id, s.buyer) rn
  FROM sales s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff) WHERE rn = 1"""


def top_resales(spark: SparkSession, root: str) -> DataFrame:
    return A.top_resales(sales(spark, root))


TOP_RESALES_SQL = f"""WITH {SELLERS_CTE}, {INTERVALS_CTE}
SELECT interval::INT AS interval, rnk::INT AS rank, token_id::VARCHAR AS token_id,
       profit::DOUBLE AS total_profit, seller, sold_at, transaction_hash FROM (
  SELECT iv.interval, s.*, s.price - s.previous_price AS profit,
         row_number() OVER (PARTITION BY iv.interval ORDER BY s.price - s.previous_price DESC,
                            s.sold_at, s.transaction_hash, s.token_id) AS rnk
  FROM with_sellers s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff
  WHERE s.nth > 1) WHERE rnk <= 5"""


def token_history(spark: SparkSession, root: str, token: int | str = HISTORY_TOKEN) -> DataFrame:
    return A.token_history(sales(spark, root), token)


TOKEN_HISTORY_SQL = f"""WITH {SALES_CTE}, {INTERVALS_CTE}
SELECT iv.interval::INT AS interval,
       (row_number() OVER (PARTITION BY iv.interval ORDER BY s.sold_at DESC, s.transaction_hash, s.buyer))::INT AS position,
       s.sold_at AS sold_date, s.price::DOUBLE AS price, s.transaction_hash, s.buyer AS buyer_address
FROM sales s JOIN iv ON iv.cutoff IS NULL OR s.sold_at >= iv.cutoff
WHERE s.token_id = {HISTORY_TOKEN}"""


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_volume(sales(spark, root))


DAILY_VOLUME_SQL = f"""WITH {SALES_CTE}
SELECT sold_at::DATE AS sale_date, count(*) AS sales, sum(price)::DOUBLE AS volume,
       sum(price)::DOUBLE / count(*) AS average_price, count(DISTINCT buyer) AS distinct_buyers
FROM sales GROUP BY 1"""


def monthly_marketplace_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_marketplace_volume(sales(spark, root))


MONTHLY_MARKETPLACE_VOLUME_SQL = f"""WITH {SALES_CTE}
SELECT date_trunc('month', sold_at)::DATE AS month, marketplace, count(*) AS sales,
       sum(price)::DOUBLE AS volume FROM sales GROUP BY 1, 2"""


def token_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.token_activity(sales(spark, root))


TOKEN_ACTIVITY_SQL = f"""WITH {SALES_CTE}
SELECT token_id, count(*) AS sales, count(DISTINCT buyer) AS distinct_buyers,
       sum(price)::DOUBLE AS volume, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM sales GROUP BY 1"""


def infer_sellers(spark: SparkSession, root: str) -> DataFrame:
    return O.infer_sellers(sales(spark, root))


INFER_SELLERS_SQL = f"""WITH {SELLERS_CTE}
SELECT transaction_hash, sold_at, action, price, marketplace, buyer, token_id, seller FROM with_sellers"""


def resale_gains(spark: SparkSession, root: str) -> DataFrame:
    return O.resale_gains(sales(spark, root)).drop("acquired_at")


RESALE_GAINS_SQL = f"""WITH {SELLERS_CTE}
SELECT transaction_hash, sold_at, action, price, marketplace, buyer, token_id, seller, previous_price,
       (price - previous_price)::DECIMAL(21,2) AS profit
FROM with_sellers WHERE nth > 1"""


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    return O.holding_periods(sales(spark, root))


HOLDING_PERIODS_SQL = f"""WITH {SELLERS_CTE}
SELECT transaction_hash, token_id, sold_at, buyer, seller, acquired_at,
       date_diff('second', acquired_at, sold_at)::BIGINT AS held_seconds
FROM with_sellers WHERE nth > 1"""


def current_owners(spark: SparkSession, root: str) -> DataFrame:
    return O.current_owners(sales(spark, root))


CURRENT_OWNERS_SQL = f"""WITH {SALES_CTE}
SELECT token_id, owner, last_sold_at, last_price, sales FROM (
  SELECT token_id, buyer AS owner, sold_at AS last_sold_at, price AS last_price,
         count(*) OVER (PARTITION BY token_id) AS sales,
         row_number() OVER (PARTITION BY token_id ORDER BY sold_at DESC, transaction_hash DESC, buyer DESC) rn
  FROM sales) WHERE rn = 1"""


def wallet_realized_profit(spark: SparkSession, root: str) -> DataFrame:
    return A.wallet_realized_profit(sales(spark, root))


WALLET_REALIZED_PROFIT_SQL = f"""WITH {SELLERS_CTE}
SELECT seller AS address, count(*) AS resales, sum(price)::DOUBLE AS proceeds,
       sum(price - previous_price)::DOUBLE AS total_profit
FROM with_sellers WHERE nth > 1 GROUP BY 1"""


def token_profit_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.token_profit_totals(sales(spark, root))


TOKEN_PROFIT_TOTALS_SQL = f"""WITH {SELLERS_CTE},
t AS (SELECT token_id, count(*) AS resales, sum(price - previous_price) AS tp,
             max(price - previous_price) AS bp FROM with_sellers WHERE nth > 1 GROUP BY 1)
SELECT token_id, resales, tp::DOUBLE AS total_profit, bp::DOUBLE AS best_profit,
       (row_number() OVER (ORDER BY tp DESC, token_id))::INT AS rank FROM t"""


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.address_activity(sales(spark, root))


ADDRESS_ACTIVITY_SQL = f"""WITH {SELLERS_CTE},
r AS (SELECT buyer AS address, 1 AS b, price AS bv, 0 AS s, NULL::DECIMAL(20,2) AS sv FROM with_sellers
      UNION ALL
      SELECT seller, 0, NULL, 1, price FROM with_sellers WHERE seller IS NOT NULL)
SELECT address, sum(b)::BIGINT AS buys, coalesce(sum(bv), 0)::DOUBLE AS buy_volume,
       sum(s)::BIGINT AS sells, coalesce(sum(sv), 0)::DOUBLE AS sell_volume FROM r GROUP BY 1"""


def address_universe(spark: SparkSession, root: str) -> DataFrame:
    return A.address_universe(sales(spark, root))


ADDRESS_UNIVERSE_SQL = f"""WITH {SELLERS_CTE},
r AS (SELECT buyer AS address, true AS b, false AS s FROM with_sellers
      UNION ALL SELECT seller, false, true FROM with_sellers WHERE seller IS NOT NULL)
SELECT address, bool_or(b) AS is_buyer, bool_or(s) AS is_seller FROM r GROUP BY 1"""


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_members(sales(spark, root))


DISTINCT_MEMBERS_SQL = f"""WITH {SALES_CTE}
SELECT kind, member, count(*) AS sales FROM (
  SELECT 'market' AS kind, marketplace AS member FROM sales
  UNION ALL SELECT 'action', action FROM sales
  UNION ALL SELECT 'buyer', buyer FROM sales
  UNION ALL SELECT 'time', strftime(sold_at, '%Y-%m-%d %H:%M:%S') FROM sales
  UNION ALL SELECT 'token', token_id::VARCHAR FROM sales) GROUP BY 1, 2"""


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_buyers(sales(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_price_quantiles(sales(spark, root))


def dedupe_trades(spark: SparkSession, root: str) -> DataFrame:
    return sales(spark, root)


DEDUPE_TRADES_SQL = f"""WITH {SALES_CTE}
SELECT {', '.join(TRADE_COLUMNS)} FROM sales"""




TOP_BUYERS_REPORT_SQL = f"""SELECT interval, rank,
       CASE WHEN length(address) <= 10 THEN address ELSE left(address, 6) || '...' || right(address, 4) END AS address_label,
       format('{{:,}}', floor(total_volume)::BIGINT) || ' USD' AS volume_label, transaction_count
FROM ({TOP_BUYERS_SQL})"""


DAILY_MARKETPLACE_TOTALS_SQL = f"""WITH {SALES_CTE}
SELECT sold_at::DATE AS sale_date, marketplace, count(*) AS sales, sum(price)::DOUBLE AS volume
FROM sales GROUP BY 1, 2"""


def sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish every sale with its seller, previous price and gain, partitioned by sale month.

    Reports that run many times a day can read this snapshot instead of
    re-deriving sales from raw text; month folders let interval filters skip
    old data. The written rows are read back and returned.
    """
    from mintmark.functions.parsing import ntz_text
    from mintmark.session import new_work_dir

    with_prev = O.previous_event(sales(spark, root), carry=["buyer", "price", "sold_at"])
    snapshot = with_prev.select(
        *TRADE_COLUMNS,
        F.col("prev.buyer").alias("seller"),
        F.col("prev.price").alias("previous_price"),
        (F.col("price") - F.col("prev.price")).cast("decimal(21,2)").alias("profit"),
        F.expr("timestampdiff(SECOND, prev.sold_at, sold_at)").cast("long").alias("held_seconds"),
        F.substring(ntz_text(F.col("sold_at")), 1, 7).alias("sale_month"))
    path = f"{new_work_dir(spark, 'sales-snapshot')}/sales.parquet"
    snapshot.write.partitionBy("sale_month").parquet(path)
    return spark.read.schema(snapshot.schema).parquet(path).select(*TRADE_COLUMNS, "seller", "previous_price", "profit",
                                           "held_seconds")


SALES_SNAPSHOT_SQL = f"""WITH {SELLERS_CTE}
SELECT transaction_hash, sold_at, action, price, marketplace, buyer, token_id, seller, previous_price,
       (price - previous_price)::DECIMAL(21,2) AS profit,
       date_diff('second', acquired_at, sold_at)::BIGINT AS held_seconds
FROM with_sellers"""

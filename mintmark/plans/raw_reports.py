"""Named jobs over the landed raw rows: typing, cleaning rule sets, quality reports,
landing and reading CSV batches, and ownership events.

Each function takes ``(spark, root)``; the ``*_SQL`` constants restate the
result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.operators import cleaning as C
from mintmark.operators import ownership as O
from mintmark.operators.landing import archived, late_trades as _late_trades
from mintmark.plans.inputs import latest_landed_day, raw_trades, sales
from mintmark.plans.oracle_sql import (
    CLEAN_CTE,
    SALES_CTE,
    excluded_default_sql,
    excluded_substring_sql,
    sale_time_sql,
    token_sql,
    usd_lenient_sql,
    usd_strict_sql,
)
from mintmark.schema import RAW_COLUMNS, TRADE_COLUMNS
from mintmark.session import new_work_dir
from mintmark.sources.raw_batches import (
    land_batches,
    read_raw_batches,
    select_daily_batch,
)

_TRADES = ", ".join(TRADE_COLUMNS)


def standardize_trades(spark: SparkSession, root: str) -> DataFrame:
    return C.standardize_trades(raw_trades(spark, root))


STANDARDIZE_TRADES_SQL = f"""SELECT transaction_hash, {sale_time_sql('datetime_utc')} AS sold_at, action, price,
       market AS marketplace, buyer, {token_sql('token_id')} AS token_id FROM raw_trades"""


def normalize_usd_prices(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_usd_prices(raw_trades(spark, root))


NORMALIZE_USD_PRICES_SQL = f"""SELECT price AS price_text, {usd_lenient_sql('price')} AS usd,
       {excluded_default_sql('price')} AS excluded FROM raw_trades"""


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    """Default cleaning; the clean rows are archived with their batch and read back."""
    clean = C.clean_trades(raw_trades(spark, root), keep=("batch_file", "landed_at"))
    return archived(clean, new_work_dir(spark, "clean-archive")).select(*TRADE_COLUMNS)


CLEAN_TRADES_SQL = f"WITH {CLEAN_CTE}\nSELECT {_TRADES} FROM clean"


def _rule_sql(usd: str, excluded: str, required: tuple[str, ...]) -> str:
    conds = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f"""SELECT {_TRADES} FROM (
  SELECT transaction_hash, {sale_time_sql('datetime_utc')} AS sold_at, action, {usd} AS price,
         market AS marketplace, buyer, {token_sql('token_id')} AS token_id, {excluded} AS excluded
  FROM raw_trades) WHERE price IS NOT NULL AND NOT excluded AND {conds}"""


def clean_trades_serving_rules(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_trades(raw_trades(spark, root), rules="serving")


CLEAN_TRADES_SERVING_RULES_SQL = _rule_sql(usd_lenient_sql("price"), excluded_substring_sql("price"),
                                           ("price", "buyer"))


def clean_trades_warehouse_rules(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_trades(raw_trades(spark, root), rules="warehouse")


CLEAN_TRADES_WAREHOUSE_RULES_SQL = _rule_sql(usd_strict_sql("price"), excluded_substring_sql("price"),
                                             TRADE_COLUMNS)


def price_rule_differences(spark: SparkSession, root: str) -> DataFrame:
    return C.price_rule_differences(raw_trades(spark, root))


def _verdict_sql(usd: str, excluded: str, required: tuple[str, ...]) -> str:
    typed = {"transaction_hash": "transaction_hash", "sold_at": sale_time_sql("datetime_utc"),
             "action": "action", "price": usd, "marketplace": "market", "buyer": "buyer",
             "token_id": token_sql("token_id")}
    conds = " AND ".join(f"({typed[c]}) IS NOT NULL" for c in required)
    return f"CASE WHEN ({usd}) IS NOT NULL AND NOT ({excluded}) AND {conds} THEN ({usd}) END"


PRICE_RULE_DIFFERENCES_SQL = f"""SELECT * FROM (
  SELECT batch_file, transaction_hash, price AS price_text,
    {_verdict_sql(usd_lenient_sql('price'), excluded_default_sql('price'), TRADE_COLUMNS)} AS default_usd,
    {_verdict_sql(usd_lenient_sql('price'), excluded_substring_sql('price'), ('price', 'buyer'))} AS serving_usd,
    {_verdict_sql(usd_strict_sql('price'), excluded_substring_sql('price'), TRADE_COLUMNS)} AS warehouse_usd
  FROM raw_trades)
WHERE NOT (default_usd IS NOT DISTINCT FROM serving_usd AND default_usd IS NOT DISTINCT FROM warehouse_usd)"""


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the default cleaning drops, archived with their batch and read back."""
    rejected = C.quarantine_rejected_rows(raw_trades(spark, root), keep=("landed_at",))
    return archived(rejected, new_work_dir(spark, "quarantine")).select(
        "batch_file", *RAW_COLUMNS, "reason")


QUARANTINE_REJECTED_ROWS_SQL = f"""SELECT * FROM (
  SELECT batch_file, transaction_hash, datetime_utc, action, price, market, buyer, token_id,
    CASE WHEN transaction_hash IS NULL OR datetime_utc IS NULL OR action IS NULL OR price IS NULL
              OR market IS NULL OR buyer IS NULL OR token_id IS NULL THEN 'missing_value'
         WHEN ({sale_time_sql('datetime_utc')}) IS NULL THEN 'bad_time'
         WHEN ({token_sql('token_id')}) IS NULL THEN 'bad_token'
         WHEN {excluded_default_sql('price')} THEN 'excluded_price'
         WHEN ({usd_lenient_sql('price')}) IS NULL THEN 'no_usd_price' END AS reason
  FROM raw_trades) WHERE reason IS NOT NULL"""


def price_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return C.price_format_profile(raw_trades(spark, root))


PRICE_FORMAT_PROFILE_SQL = f"""SELECT regexp_replace(price, '[0-9]+', '9', 'g') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE ({usd_lenient_sql('price')}) IS NOT NULL AND NOT {excluded_default_sql('price')}) AS usable_rows,
       min(price) AS example
FROM raw_trades GROUP BY 1"""


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return C.batch_quality_report(raw_trades(spark, root))


BATCH_QUALITY_REPORT_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT batch_file, count(*) AS n FROM (SELECT DISTINCT * FROM raw_trades) GROUP BY 1),
c AS (SELECT batch_file, count(*) AS n FROM clean GROUP BY 1)
SELECT r.batch_file, min(r.landed_at) AS landed_at, count(*) AS rows,
       sum((r.transaction_hash IS NULL)::INT + (r.datetime_utc IS NULL)::INT + (r.action IS NULL)::INT
           + (r.price IS NULL)::INT + (r.market IS NULL)::INT + (r.buyer IS NULL)::INT
           + (r.token_id IS NULL)::INT)::BIGINT AS null_cells,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows, coalesce(any_value(c.n), 0)::BIGINT AS clean_rows,
       min({sale_time_sql('r.datetime_utc')}) AS min_sold_at, max({sale_time_sql('r.datetime_utc')}) AS max_sold_at
FROM raw_trades r JOIN d USING (batch_file) LEFT JOIN c USING (batch_file) GROUP BY r.batch_file"""


def late_trades(spark: SparkSession, root: str) -> DataFrame:
    return _late_trades(raw_trades(spark, root))


LATE_TRADES_SQL = f"""WITH {CLEAN_CTE},
firsts AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_hash, token_id, sold_at, buyer
                               ORDER BY landed_at, batch_file, price, marketplace, action) rn FROM clean) WHERE rn = 1),
wm AS (SELECT l.landed_at, (SELECT max(c.sold_at) FROM clean c WHERE c.landed_at < l.landed_at) AS prior_watermark
       FROM (SELECT DISTINCT landed_at FROM clean) l)
SELECT {_TRADES}, batch_file, f.landed_at, prior_watermark,
       floor(date_diff('second', sold_at, f.landed_at) / 86400)::INT AS days_late
FROM firsts f JOIN wm USING (landed_at) WHERE sold_at <= prior_watermark"""


def read_raw_trades(spark: SparkSession, root: str) -> DataFrame:
    """Land every batch as headered CSV, then read all landed files back as text."""
    landing = new_work_dir(spark, "landing")
    land_batches(raw_trades(spark, root), landing)
    return read_raw_batches(spark, landing).select("batch_file", *RAW_COLUMNS)


READ_RAW_TRADES_SQL = """SELECT batch_file, nullif(transaction_hash, '') AS transaction_hash,
       nullif(datetime_utc, '') AS datetime_utc, nullif(action, '') AS action, nullif(price, '') AS price,
       nullif(market, '') AS market, nullif(buyer, '') AS buyer, nullif(token_id, '') AS token_id
FROM raw_trades"""


def read_daily_batch(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The rows of the batch files stamped on ``day`` (default: the latest landing date)."""
    day = day or latest_landed_day(spark, root)
    raw = raw_trades(spark, root)
    if day is None:
        return raw.where(F.lit(False)).select("batch_file", *RAW_COLUMNS)
    return select_daily_batch(raw, day).select("batch_file", *RAW_COLUMNS)


_LATEST_DAY_SQL = "(SELECT strftime(max(landed_at)::DATE, '%Y%m%d') FROM raw_trades)"

READ_DAILY_BATCH_SQL = f"""SELECT batch_file, transaction_hash, datetime_utc, action, price, market, buyer, token_id
FROM raw_trades WHERE starts_with(batch_file, 'raw-data/transactions_' || {_LATEST_DAY_SQL} || '_')"""


def read_ownership_history(spark: SparkSession, root: str) -> DataFrame:
    return O.ownership_events(C.standardize_trades(raw_trades(spark, root)))


_EVENTS_SQL = f"""SELECT DISTINCT {token_sql('token_id')} AS token_id, {sale_time_sql('datetime_utc')} AS sold_at,
       buyer, transaction_hash FROM raw_trades"""

READ_OWNERSHIP_HISTORY_SQL = _EVENTS_SQL


def _day_batch(spark: SparkSession, root: str):
    """(day, deduplicated sales of the files stamped on the latest landing day, raw rows)."""
    day = latest_landed_day(spark, root)
    raw = raw_trades(spark, root)
    # without any landed file there is no day, and the batch is empty
    batch_raw = raw.where(F.lit(False)) if day is None else select_daily_batch(raw, day)
    batch = C.dedupe_trades(C.clean_trades(batch_raw, keep=("batch_file", "landed_at")))
    return day, batch, raw


_BATCH_CTE = f"""{CLEAN_CTE},
batch AS (SELECT {_TRADES} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_hash, token_id, sold_at, buyer
                               ORDER BY landed_at, batch_file, price, marketplace, action) rn
  FROM clean WHERE starts_with(batch_file, 'raw-data/transactions_' || {_LATEST_DAY_SQL} || '_')) WHERE rn = 1)"""


def history_for_tokens(spark: SparkSession, root: str) -> DataFrame:
    _, batch, raw = _day_batch(spark, root)
    return O.history_for_tokens(O.ownership_events(C.standardize_trades(raw)), batch)


HISTORY_FOR_TOKENS_SQL = f"""WITH {_BATCH_CTE}, ev AS ({_EVENTS_SQL})
SELECT * FROM ev WHERE token_id IN (SELECT token_id FROM batch)"""


def _timeline(spark: SparkSession, root: str):
    day, batch, raw = _day_batch(spark, root)
    before = raw.where(F.to_date("landed_at") < F.lit(day))
    history = O.ownership_events(C.standardize_trades(before))
    return batch, O.ownership_timeline(batch, history)


_TIMELINE_CTE = f"""{_BATCH_CTE},
past AS (SELECT DISTINCT {token_sql('token_id')} AS token_id, {sale_time_sql('datetime_utc')} AS sold_at,
         buyer, transaction_hash FROM raw_trades
         WHERE landed_at::DATE < (SELECT max(landed_at)::DATE FROM raw_trades)),
timeline AS (SELECT token_id, sold_at, buyer, transaction_hash FROM batch
             UNION SELECT * FROM past WHERE token_id IN (SELECT token_id FROM batch))"""


def ownership_timeline(spark: SparkSession, root: str) -> DataFrame:
    return _timeline(spark, root)[1]


OWNERSHIP_TIMELINE_SQL = f"WITH {_TIMELINE_CTE}\nSELECT * FROM timeline"


def attach_sellers(spark: SparkSession, root: str) -> DataFrame:
    batch, timeline = _timeline(spark, root)
    return O.attach_sellers(batch, timeline)


ATTACH_SELLERS_SQL = f"""WITH {_TIMELINE_CTE},
s AS (SELECT *, lag(buyer) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_hash NULLS FIRST, buyer NULLS FIRST) AS seller
      FROM timeline WHERE token_id IS NOT NULL AND sold_at IS NOT NULL)
SELECT b.*, s.seller FROM batch b LEFT JOIN s USING (token_id, sold_at, buyer, transaction_hash)"""


def seller_history_disagreement(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_trades(spark, root)
    events = O.ownership_events(C.standardize_trades(raw))
    return O.seller_history_disagreement(sales(spark, root), events)


SELLER_HISTORY_DISAGREEMENT_SQL = f"""WITH {SALES_CTE},
ev AS ({_EVENTS_SQL}),
hs AS (SELECT *, lag(buyer) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_hash NULLS FIRST, buyer NULLS FIRST) AS seller_history
       FROM ev WHERE token_id IS NOT NULL AND sold_at IS NOT NULL),
cs AS (SELECT *, lag(buyer) OVER (PARTITION BY token_id ORDER BY sold_at, transaction_hash, buyer) AS seller_clean
       FROM sales)
SELECT cs.transaction_hash, cs.token_id, cs.sold_at, cs.buyer, seller_clean, seller_history
FROM cs LEFT JOIN hs USING (token_id, sold_at, buyer, transaction_hash)
WHERE seller_clean IS DISTINCT FROM seller_history"""

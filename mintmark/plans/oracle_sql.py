"""DuckDB statements that restate, in plain SQL, what the named jobs compute.

They serve as an independent check of the Spark plans: the tests register
each table of a folder as a DuckDB view under its own name and compare the
results row for row. The fragments below are shared by the statements kept
next to each job.
"""

from __future__ import annotations

import datetime as dt

from mintmark.functions.intervals import INTERVAL_DAYS
from mintmark.schema import DEFAULT_AS_OF


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def sale_time_sql(expr: str) -> str:
    return (rf"CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
            rf"THEN TRY_CAST({expr} AS TIMESTAMP) END")


def token_sql(expr: str) -> str:
    t = strip_sql(expr)
    return rf"CASE WHEN regexp_matches({t}, '^-?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"


def usd_lenient_sql(expr: str) -> str:
    t = strip_sql(expr)
    cand = (rf"CASE WHEN contains({t}, '($') THEN regexp_extract({t}, '\(\$([^)]*)\)', 1) "
            rf"WHEN contains({t}, 'USD') THEN regexp_extract({t}, '[0-9,.]+', 0) END")
    amt = f"replace({cand}, ',', '')"
    return (rf"CASE WHEN regexp_matches({amt}, '^[0-9]+(\.[0-9]{{1,2}})?$') "
            rf"THEN TRY_CAST({amt} AS DECIMAL(20,2)) END")


def usd_strict_sql(expr: str) -> str:
    cand = (rf"CASE WHEN contains({expr}, '($') THEN regexp_extract({expr}, '\(\$([0-9,]+\.[0-9]+)\)', 1) "
            rf"WHEN contains({expr}, 'USD') THEN regexp_extract({expr}, '([0-9,]+\.[0-9]+)', 1) END")
    return f"TRY_CAST(NULLIF(replace({cand}, ',', ''), '') AS DECIMAL(20,2))"


def excluded_default_sql(expr: str) -> str:
    crypto = (rf"TRY_CAST(NULLIF(replace(regexp_extract({expr}, '([0-9][0-9,]*(\.[0-9]+)?)\s*W?ETH', 1), "
              rf"',', ''), '') AS DECIMAL(38,18))")
    usd = usd_lenient_sql(expr)
    return (f"coalesce(contains({expr}, 'EDC') OR coalesce({crypto} = 0, false) "
            f"OR coalesce(({usd}) = 0, false), false)")


def excluded_substring_sql(expr: str) -> str:
    return (f"coalesce(contains({expr}, '0 ETH') OR contains({expr}, '0 WETH') "
            f"OR contains({expr}, 'EDC'), false)")


# Every raw row, typed, with the default verdict.
TYPED_CTE = f"""typed AS (
  SELECT batch_file, landed_at, transaction_hash,
         {sale_time_sql('datetime_utc')} AS sold_at,
         action, {usd_lenient_sql('price')} AS price, market AS marketplace, buyer,
         {token_sql('token_id')} AS token_id,
         {excluded_default_sql('price')} AS excluded
  FROM raw_trades)"""

CLEAN_CTE = f"""{TYPED_CTE},
clean AS (
  SELECT * FROM typed
  WHERE transaction_hash IS NOT NULL AND sold_at IS NOT NULL AND action IS NOT NULL
    AND price IS NOT NULL AND marketplace IS NOT NULL AND buyer IS NOT NULL
    AND token_id IS NOT NULL AND NOT excluded)"""

SALES_CTE = f"""{CLEAN_CTE},
sales AS (
  SELECT transaction_hash, sold_at, action, price, marketplace, buyer, token_id FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_hash, token_id, sold_at, buyer
                                 ORDER BY landed_at, batch_file, price, marketplace, action) AS rn
    FROM clean) WHERE rn = 1)"""

SELLERS_CTE = f"""{SALES_CTE},
with_sellers AS (
  SELECT *, lag(buyer) OVER w AS seller, lag(price) OVER w AS previous_price,
         lag(sold_at) OVER w AS acquired_at,
         row_number() OVER w AS nth
  FROM sales
  WINDOW w AS (PARTITION BY token_id ORDER BY sold_at, transaction_hash, buyer))"""


def intervals_cte(as_of: str = DEFAULT_AS_OF) -> str:
    base = dt.datetime.fromisoformat(as_of)
    rows = []
    for code, days in INTERVAL_DAYS.items():
        if days is None:
            rows.append(f"({code}, NULL::TIMESTAMP)")
        else:
            cut = (base - dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
            rows.append(f"({code}, TIMESTAMP '{cut}')")
    return f"iv AS (SELECT * FROM (VALUES {', '.join(rows)}) t(interval, cutoff))"


INTERVALS_CTE = intervals_cte()

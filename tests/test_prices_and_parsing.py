"""Price text, sale time and token id parsing on hand-written rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mintmark.operators.cleaning import (
    clean_trades,
    normalize_usd_prices,
    quarantine_rejected_rows,
    standardize_trades,
)
from mintmark.schema import RAW_COLUMNS

RAW_DDL = "batch_file string, landed_at timestamp_ntz, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)

# (price text, default usd, excluded by default rule)
PRICE_CASES = [
    ("12.25 ETH ($41,234.56)", Decimal("41234.56"), False),
    ("1.5 WETH ($3,000)", Decimal("3000.00"), False),
    ("45,000.50 USDC", Decimal("45000.50"), False),
    ("150,000 USDC", Decimal("150000.00"), False),
    ("100.00 USDC ($99.98)", Decimal("99.98"), False),
    ("80 ETH ($250,000.00)", Decimal("250000.00"), False),
    ("12.50 ETH ($40,000.00)", Decimal("40000.00"), False),
    ("0 WETH ($0.00)", Decimal("0.00"), True),
    ("0 ETH ($0.00)", Decimal("0.00"), True),
    ("5,000 EDC ($1.00)", Decimal("1.00"), True),
    ("5,000 EDC", None, True),
    ("12.5 APE", None, False),
    ("12.5 QRX", None, False),
    ("  1.16 ETH ($4,454.11) ", Decimal("4454.11"), False),
    ("--", None, False),
    ("", None, False),
    ("N/A", None, False),
    ("0.5 ETH", None, False),
    (None, None, False),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def _row(price, **kw):
    base = dict(batch_file="raw-data/transactions_20241201_010000.csv", landed_at=None,
                transaction_hash="0xaa", datetime_utc="2024-12-01 09:05:07", action="Bought",
                price=price, market="Seabright", buyer="0xbb", token_id="42")
    base.update(kw)
    return tuple(base[c] for c in ("batch_file", "landed_at", *RAW_COLUMNS))


def test_lenient_usd_and_exclusion(spark):
    raw = _raw(spark, [_row(p) for p, _, _ in PRICE_CASES])
    got = {r["price_text"]: (r["usd"], r["excluded"]) for r in normalize_usd_prices(raw).collect()}
    for text, usd, excluded in PRICE_CASES:
        assert got[text] == (usd, excluded), text


@pytest.mark.parametrize("rules,text,expected", [
    ("default", "80 ETH ($250,000.00)", Decimal("250000.00")),
    ("serving", "80 ETH ($250,000.00)", None),
    ("warehouse", "80 ETH ($250,000.00)", None),
    ("default", "150,000 USDC", Decimal("150000.00")),
    ("serving", "150,000 USDC", Decimal("150000.00")),
    ("warehouse", "150,000 USDC", None),
    ("warehouse", "1.5 WETH ($3,000)", None),
    ("warehouse", "45,000.50 USDC", Decimal("45000.50")),
    ("warehouse", "100.00 USDC ($99.98)", Decimal("99.98")),
    ("serving", "12.50 ETH ($40,000.00)", None),
])
def test_rule_sets(spark, rules, text, expected):
    out = clean_trades(_raw(spark, [_row(text)]), rules=rules).collect()
    assert [r["price"] for r in out] == ([expected] if expected is not None else [])


def test_serving_rules_keep_rows_with_missing_fields(spark):
    raw = _raw(spark, [_row("1.5 ETH ($10.00)", token_id="abc", market=None, datetime_utc="yesterday")])
    assert clean_trades(raw, rules="serving").count() == 1
    assert clean_trades(raw).count() == 0


def test_time_and_token_typing(spark):
    rows = [_row("1 ETH ($1.00)", datetime_utc=t, token_id=k) for t, k in [
        ("2024-12-01 09:05:07", " 662"), ("2023-02-30 10:00:00", "9344 "), ("yesterday", "#9137"),
        ("", "abc"), (None, ""), ("2024-13-01 00:00:00", None), ("2024-02-29 23:59:59", "0042")]]
    out = standardize_trades(_raw(spark, rows)).collect()
    assert [r["sold_at"] is not None for r in out] == [True, False, False, False, False, False, True]
    assert [r["token_id"] for r in out] == [662, 9344, None, None, None, None, 42]


def test_quarantine_and_clean_partition_every_row(spark):
    rows = [_row(p) for p, _, _ in PRICE_CASES] + [_row("1 ETH ($5.00)", buyer=None),
                                                  _row("1 ETH ($5.00)", datetime_utc="2024-02-30 00:00:00"),
                                                  _row("1 ETH ($5.00)", token_id="#7")]
    raw = _raw(spark, rows)
    kept = clean_trades(raw).count()
    rejected = quarantine_rejected_rows(raw)
    assert kept + rejected.count() == len(rows)
    reasons = {r["reason"] for r in rejected.collect()}
    assert reasons == {"missing_value", "bad_time", "bad_token", "excluded_price", "no_usd_price"}
    assert rejected.where(F.col("reason") == "excluded_price").count() == 4

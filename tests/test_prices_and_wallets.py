"""Price levels, traits and yearly statements against rows worked out by hand. All sales and replies are made up for the test."""

import datetime as dt
import json
import os
import random
from decimal import Decimal

import numpy as np
import pytest
from mintmark.operators.valuations import token_valuations
from mintmark.operators.wallets import year_statements

SALES = "transaction_hash string, sold_at timestamp_ntz, action string, price decimal(20,2), marketplace string, buyer string, token_id bigint"
RAW = ("batch_file string, landed_at timestamp_ntz, transaction_hash string, datetime_utc string, action string, price string, market string, "
       "buyer string, token_id string")


def sales_of(spark, rows):
    """Sales from (token, date, buyer, price), hashes numbered in the order given."""
    return spark.createDataFrame([(f"h{i:05}", dt.datetime.fromisoformat(at), "Bought", Decimal(str(price)), "M", buyer, token)
                                  for i, (token, at, buyer, price) in enumerate(rows)], SALES)


def test_statements_carry_holdings_over_quiet_years(spark):
    rows = [(1, "2020-03-01", "A", 10), (2, "2020-04-01", "A", 7), (1, "2023-01-01", "B", 25), (1, "2023-02-01", "B", 20), (3, "2021-01-01", "C", 4), (3, "2021-06-01", "A", 1)]
    got = sorted(tuple(r) for r in year_statements(sales_of(spark, rows)).collect())
    assert got == [  # opening, bought, spent, sold, proceeds, profit, closing, closing cost
        ("A", 2020, 0, 2, 17.0, 0, 0.0, 0.0, 2, 17.0),
        ("A", 2021, 2, 1, 1.0, 0, 0.0, 0.0, 3, 18.0),
        ("A", 2022, 3, 0, 0.0, 0, 0.0, 0.0, 3, 18.0),
        ("A", 2023, 3, 0, 0.0, 1, 25.0, 15.0, 2, 8.0),
        ("B", 2023, 0, 2, 45.0, 1, 20.0, -5.0, 1, 20.0),
        ("C", 2021, 0, 1, 4.0, 1, 1.0, -3.0, 0, 0.0),
    ]


def test_valuations_use_nothing_later(spark):
    past = [(1, "2024-01-01", "0xa", 100), (1, "2024-01-20", "0xb", 400), (2, "2024-01-20", "0xb", 50)]
    reply = lambda token, day, rank: (token, dt.datetime(2024, 1, day), str(token), None, rank)
    replies = lambda rows: spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp_ntz, token_id string, image_url string, rarity_rank int")
    value = lambda rows, known, as_of="2024-02-01": {r["token_id"]: (r["sales_seen"], round(r["estimated_price"], 6)) for r in token_valuations(sales_of(spark, rows), replies(known), as_of).collect()}
    known = [reply(1, 2, 10), reply(3, 2, 12), reply(2, 2, 9000)]
    now = value(past, known)
    assert now == value(past + [(2, "2024-02-01", "0xc", 9999)], known + [(9, dt.datetime(2024, 2, 1), "2", None, 1)])
    assert now[1][0] == 2 and now[3][0] == 0 and now[1][1] > now[3][1] > now[4][1] > now[2][1]
    assert value(past, known, "2023-01-01") == {}

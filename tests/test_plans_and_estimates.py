"""Physical plans stay in the JVM and push work down; estimates stay within their bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from mintmark.functions.intervals import within_intervals
from mintmark.operators import analytics as A
from mintmark.plans.inputs import sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def sales_df(spark, root):
    return sales(spark, root).checkpoint(eager=True)


def test_no_python_in_the_core_plans(spark, root):
    s = sales(spark, root)
    for df in (A.top_resales(s), A.sales_summary(s), A.top_sellers(s), A.token_history(s, 4217)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_the_shuffle(spark, root):
    plan = _plan(A.top_buyers(sales(spark, root)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_interval_cutoff_reaches_the_parquet_scan(spark, root):
    tx = spark.read.parquet(os.path.join(root, "transactions.parquet")).withColumnRenamed("time", "sold_at")
    plan = _plan(within_intervals(tx, [0]))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan


def test_summary_is_one_global_aggregate(spark, root):
    plan = _plan(A.sales_summary(sales(spark, root)))
    # one exchange for dedupe, one to gather the partial aggregates; no join
    assert "Join" not in plan


def test_distinct_buyer_estimates_within_five_percent(sales_df):
    est = A.approx_distinct_buyers(sales_df)
    exact = (within_intervals(sales_df).groupBy("interval", "marketplace")
             .agg(F.count_distinct("buyer").alias("exact")))
    rows = est.join(exact, ["interval", "marketplace"]).collect()
    assert rows
    for r in rows:
        assert abs(r["distinct_buyers_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_price_quantiles_within_rank_bounds(sales_df):
    got = {r["marketplace"]: r for r in A.approx_price_quantiles(sales_df).collect()}
    prices = {}
    for r in sales_df.select("marketplace", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r["marketplace"], []).append(r["p"])
        prices.setdefault(None, []).append(r["p"])
    assert set(got) == set(prices)
    for market, values in prices.items():
        values.sort()
        n = len(values)
        assert got[market]["sales"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got[market][col] <= hi, (market, col)

"""Checks and repairs of the stored tables, which as files enforce no constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared constraints of the serving store and the warehouse star.
NOT_NULL_EXEMPT = {("transactions_fact", "seller_id")}
COMPOSITE_KEYS = {"transactions_fact": ("time_id", "buyer_id", "token_id", "market_id", "action_id")}
UNIQUE_TABLES = ("markets", "actions", "addresses", "time_dim", "addresses_dim",
                 "marketplaces_dim", "actions_dim")
FOREIGN_KEYS = (
    ("transactions", "action_id", "actions"),
    ("transactions", "buyer_id", "addresses"),
    ("transactions", "market_id", "markets"),
    ("transactions_fact", "time_id", "time_dim"),
    ("transactions_fact", "buyer_id", "addresses_dim"),
    ("transactions_fact", "seller_id", "addresses_dim"),
    ("transactions_fact", "market_id", "marketplaces_dim"),
    ("transactions_fact", "action_id", "actions_dim"),
)
MAX_LENGTHS = (
    ("markets", "name", 25), ("actions", "name", 25),
    ("marketplaces_dim", "marketplace_name", 25), ("actions_dim", "action_name", 25),
    ("addresses", "address", 255), ("addresses_dim", "address", 255),
    ("transactions", "transaction_hash", 255), ("transactions_fact", "transaction_hash", 255),
)
NON_NEGATIVE = (("transactions", "price"), ("transactions_fact", "price"))

_ROW = "table_name string, check_name string, column_list string, violations bigint"


def _check(table: str, check: str, cols, count: F.Column):
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.lit(",".join(cols)).alias("column_list"),
                    count.cast("long").alias("violations"))


def _repeated_rows(df: DataFrame, cols) -> DataFrame:
    """Rows whose value of ``cols`` occurs more than once (combined map-side)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")))


def audit_store_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check, columns) with its violation count, zeros included."""
    parts: list[DataFrame] = []
    for name, df in tables.items():
        checks = []
        for c in df.columns:
            if (name, c) not in NOT_NULL_EXEMPT:
                checks.append(_check(name, "not_null", [c], F.count_if(F.col(c).isNull())))
        for t, c, limit in MAX_LENGTHS:
            if t == name:
                checks.append(_check(name, "max_length", [c], F.count_if(F.length(c) > limit)))
        for t, c in NON_NEGATIVE:
            if t == name:
                checks.append(_check(name, "non_negative", [c], F.count_if(F.col(c) < 0)))
        parts.append(df.agg(F.array(*checks).alias("c")).select(F.inline("c")))

        key = COMPOSITE_KEYS.get(name, (df.columns[0],))
        parts.append(_repeated_rows(df, key).select(
            F.inline(F.array(_check(name, "primary_key", key, F.col("v"))))))
        if name in UNIQUE_TABLES:
            parts.append(_repeated_rows(df, [df.columns[1]]).select(
                F.inline(F.array(_check(name, "unique", [df.columns[1]], F.col("v"))))))
    for table, column, target in FOREIGN_KEYS:
        if table in tables and target in tables:
            ref = tables[target]
            pk = ref.select(F.col(ref.columns[0]).alias("_ref")).distinct()
            # count rows per referenced value first (map-side), so a hot value is one row
            used = (tables[table].where(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n")))
            orphans = used.join(pk, "_ref", "left_anti")
            parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v")).select(
                F.inline(F.array(_check(table, "foreign_key", [column], F.col("v"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_duplicate_trades(transactions: DataFrame) -> DataFrame:
    """Trades stored more than once under different transaction ids."""
    key = ["transaction_hash", "token_id", "time", "buyer_id"]
    return (transactions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("transaction_id").alias("first_transaction_id"),
        F.count_distinct("price").alias("price_values"))
        .where(F.col("copies") >= 2))


def repair_serving_duplicates(transactions: DataFrame) -> DataFrame:
    """One row per (hash, token, time, buyer): the one with the smallest transaction id."""
    key = ["transaction_hash", "token_id", "time", "buyer_id"]
    cols = transactions.columns
    rest = [c for c in cols if c not in key]
    pick = F.min(F.struct(*[F.col(c) for c in rest])).alias("p")
    return transactions.groupBy(*key).agg(pick).select(
        *[F.col(f"p.{c}").alias(c) if c in rest else F.col(c) for c in cols])


def repair_fact_duplicates(facts: DataFrame) -> DataFrame:
    """Exact repeated fact rows collapsed to one (nulls equal to nulls)."""
    return facts.dropDuplicates()


def reconcile_stores(transactions: DataFrame, facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Per sale date: counts and volumes as the serving store and the warehouse hold them."""
    serving = transactions.groupBy(F.to_date("time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("serving_count"), F.sum("price").alias("sv"))
    per_time = facts.groupBy("time_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("v"))
    warehouse = (per_time.join(time_dim, "time_id")
                 .groupBy(F.to_date("datetime").alias("sale_date"))
                 .agg(F.sum("n").alias("warehouse_count"), F.sum("v").alias("warehouse_volume")))
    return serving.join(warehouse, "sale_date", "full").select(
        "sale_date",
        F.coalesce("serving_count", F.lit(0)).cast("long").alias("serving_count"),
        F.coalesce(F.col("sv").cast("double"), F.lit(0.0)).alias("serving_volume"),
        F.coalesce("warehouse_count", F.lit(0)).cast("long").alias("warehouse_count"),
        F.coalesce("warehouse_volume", F.lit(0.0)).cast("double").alias("warehouse_volume"))

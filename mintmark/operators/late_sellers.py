"""Corrects the stored seller of sales whose predecessor landed after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.functions.parsing import ntz_text, parse_sale_time, parse_token_id
from mintmark.operators import dimensions as D
from mintmark.operators.ownership import previous_event
from mintmark.session import materialize
from mintmark.sources.tables import TableStore

KEY = ("transaction_hash", "token_id", "sold_at")


def overtaken_sales(raw: DataFrame) -> DataFrame:
    """Trades whose direct predecessor landed later than they did, with the seller that it gives them.

    Every landed row counts, cleaned or not; copies of a trade are one, which landed with the first of them. A
    predecessor without a buyer gives no seller, so such trades are left out.
    """
    trades = (raw.select("transaction_hash", parse_token_id(F.col("token_id")).alias("token_id"), parse_sale_time(F.col("datetime_utc")).alias("sold_at"),
                         F.lower("buyer").alias("owner"), "landed_at").dropna(subset=list(KEY))
              .groupBy(*KEY).agg(F.min("landed_at").alias("landed_at"), F.min("owner").alias("owner")))
    found = previous_event(trades, carry=["transaction_hash", "landed_at", "owner"], order=("sold_at", "transaction_hash"))
    return found.where((F.col("prev.landed_at") > F.col("landed_at")) & F.col("prev.owner").isNotNull()).select(
        *KEY, F.col("prev.transaction_hash").alias("late_hash"), F.col("prev.landed_at").alias("late_landed_at"), F.col("prev.owner").alias("new_seller"))


def correct_sellers(store: TableStore, overtaken: DataFrame) -> DataFrame:
    """Give the stored facts of ``overtaken`` sales their new sellers; returns those sales with ``facts_corrected``.

    Sellers missing from ``addresses_dim`` are added before the facts are replaced. A fact whose seller is the new one but for letter case stays as it
    is. Nothing is written if all are right, so a second run corrects none.
    """
    overtaken = materialize(overtaken)
    facts, addresses = store.read("transactions_fact"), store.read("addresses_dim")
    times = store.read("time_dim").select("time_id", F.col("datetime").alias("sold_at"))
    old = addresses.select(F.col("address_id").alias("seller_id"), F.lower("address").alias("old_seller"))
    wrong = materialize(D.possible_repeats(facts, overtaken).join(times, "time_id").join(overtaken, list(KEY)).join(old, "seller_id", "left")
                        .where(~F.col("old_seller").eqNullSafe(F.col("new_seller"))).select(*KEY, "time_id", "seller_id", "new_seller"))
    if not wrong.isEmpty():
        D.grow_dimensions(store, {"addresses_dim": wrong.select(F.col("new_seller").alias("address"))}, {"addresses_dim": ("address_id", "address")})
        known = store.read("addresses_dim").select(F.col("address").alias("new_seller"), F.col("address_id").alias("new_id"))
        right = wrong.distinct().join(known, "new_seller").select("transaction_hash", "token_id", "time_id", F.col("seller_id").alias("_old"), "new_id")
        same = [facts[c] == right[c] for c in ("transaction_hash", "token_id", "time_id")]
        corrected = facts.join(D.maybe_broadcast(right), [*same, facts["seller_id"].eqNullSafe(right["_old"])], "left").select(
            *[F.coalesce(right["new_id"], facts[c]).alias(c) if c == "seller_id" else facts[c] for c in facts.columns])
        month = F.substring(ntz_text(F.col("sold_at")), 1, 7)
        store.replace("transactions_fact", corrected.join(times, "time_id", "left").withColumn("sale_month", month).drop("sold_at"), partition_by=["sale_month"])
    counts = wrong.groupBy(*KEY).agg(F.count(F.lit(1)).alias("facts_corrected"))
    return overtaken.join(counts, list(KEY), "left").withColumn("facts_corrected", F.coalesce("facts_corrected", F.lit(0)).cast("long"))

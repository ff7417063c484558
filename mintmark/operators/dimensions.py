"""Name tables, keyed trades and the warehouse star.

Dimensions grow by insert-if-absent: members not stored yet (an anti join)
get ids ``max(id) + 1, + 2, ...`` in ascending member order, and existing ids
never change. Ids are assigned with ``number_rows``, which never funnels the
new members through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintmark.operators.ids import number_rows
from mintmark.schema import TRADE_COLUMNS, TRADE_KEY

# Largest estimated size of a table broadcast to every task without a shuffle.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and projections; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a lookup table only when its estimated size is under the bound.

    Beyond the bound the join is left to the planner and AQE (sort-merge,
    with skew splitting), so a table that outgrows its expected size degrades
    to a shuffle instead of exhausting executor memory.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def scalar_max(df: DataFrame, column: str):
    """The largest value of a column (None for an empty table); one value reaches the driver."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def high_water_mark(transactions: DataFrame) -> DataFrame:
    """One row: the latest stored sale time, null for an empty table."""
    return transactions.agg(F.max("time").alias("watermark"))


def newer_than(sales: DataFrame, watermark) -> DataFrame:
    """Sales strictly after the watermark; all sales when there is none."""
    if watermark is None:
        return sales
    return sales.where(F.col("sold_at") > F.lit(watermark.strftime("%Y-%m-%d %H:%M:%S"))
                       .cast("timestamp_ntz"))


# ---------------------------------------------------------------- keyed <-> named

def rebuild_trades_from_store(transactions: DataFrame, markets: DataFrame, actions: DataFrame,
                              addresses: DataFrame) -> DataFrame:
    """Keyed serving trades back to named trades; rows with an unmatched id are left out."""
    m = maybe_broadcast(markets.select(F.col("id").alias("market_id"), F.col("name").alias("marketplace")))
    a = maybe_broadcast(actions.select(F.col("id").alias("action_id"), F.col("name").alias("action")))
    b = addresses.select(F.col("id").alias("buyer_id"), F.col("address").alias("buyer"))
    return (transactions.join(a, "action_id").join(b, "buyer_id").join(m, "market_id")
            .select("transaction_id", "transaction_hash", F.col("time").alias("sold_at"),
                    "action", "price", "marketplace", "buyer", "token_id"))


def rebuild_trades_from_warehouse(facts: DataFrame, time_dim: DataFrame, addresses_dim: DataFrame,
                                  marketplaces_dim: DataFrame, actions_dim: DataFrame) -> DataFrame:
    """Warehouse facts back to named trades with their stored sellers."""
    t = time_dim.select("time_id", F.col("datetime").alias("sold_at"))
    b = addresses_dim.select(F.col("address_id").alias("buyer_id"), F.col("address").alias("buyer"))
    s = addresses_dim.select(F.col("address_id").alias("seller_id"), F.col("address").alias("seller"))
    m = maybe_broadcast(marketplaces_dim.select("market_id", F.col("marketplace_name").alias("marketplace")))
    a = maybe_broadcast(actions_dim.select("action_id", F.col("action_name").alias("action")))
    return (facts.join(t, "time_id").join(b, "buyer_id").join(m, "market_id").join(a, "action_id")
            .join(s, "seller_id", "left")
            .select("transaction_hash", "sold_at", "buyer", "seller", "token_id", "marketplace",
                    "action", "price"))


def stored_trade_keys(rebuilt: DataFrame) -> DataFrame:
    return rebuilt.select(*TRADE_KEY)


def possible_repeats(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Stored trades that share their hash and token with one of ``sales``.

    No other stored trade can be a repeat, so only these need their names looked up.
    """
    keys = sales.select("transaction_hash", "token_id").distinct()
    return stored.join(maybe_broadcast(keys), ["transaction_hash", "token_id"], "left_semi")


def not_yet_stored(sales: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Sales whose trade key the store does not hold (exact text), late ones included."""
    return sales.join(stored_keys.select(*TRADE_KEY), list(TRADE_KEY), "left_anti")


# ---------------------------------------------------------------- dimensions

def new_members(values: DataFrame, dim: DataFrame, value_col: str, dim_col: str) -> DataFrame:
    """Distinct non-null values not equal (exactly) to any stored member."""
    stored = dim.select(F.col(dim_col).alias(value_col))
    return (values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
            .join(stored, value_col, "left_anti"))


def assign_ids(new: DataFrame, value_col: str, id_col: str, start) -> DataFrame:
    """Number new members from ``start + 1`` in ascending (binary) member order."""
    return number_rows(new, [F.col(value_col)], id_col, start=int(start or 0)).select(id_col, value_col)


def upsert_dimension(dim: DataFrame, values: DataFrame, value_col: str, id_col: str,
                     dim_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent: returns (rows to append, whole table after the upsert)."""
    dim_col = dim_col or value_col
    fresh = new_members(values.select(F.col(value_col)), dim, value_col, dim_col)
    added = assign_ids(fresh, value_col, id_col, scalar_max(dim, id_col)).select(
        F.col(id_col), F.col(value_col).alias(dim_col))
    return added, dim.select(id_col, dim_col).unionByName(added)


def upsert_case_insensitive(dim: DataFrame, values: DataFrame, value_col: str, id_col: str,
                            dim_col: str, collation: str = "UNICODE_CI_AI") -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent under a collation (case and accents ignored, spaces kept).

    Of several new values equal under the collation, the smallest exact text
    is added.
    """
    def key(c):
        return F.collate(F.col(c), collation)

    candidates = values.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    stored = dim.select(F.col(dim_col).alias("_s"))
    fresh = candidates.join(stored, key("_v") == key("_s"), "left_anti")
    one_each = fresh.groupBy(key("_v").alias("_k")).agg(
        F.min(F.collate(F.col("_v"), "UTF8_BINARY")).alias(value_col))
    added = assign_ids(one_each.select(value_col), value_col, id_col, scalar_max(dim, id_col)).select(
        F.col(id_col), F.col(value_col).cast("string").alias(dim_col))
    return added, dim.select(id_col, dim_col).unionByName(added)


def normalize_trades(sales: DataFrame, markets: DataFrame, actions: DataFrame,
                     addresses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace market, action and buyer text with stored ids (null when not stored).

    ``keep`` columns (such as an assigned ``transaction_id``) pass through first.
    """
    m = maybe_broadcast(markets.select(F.col("name").alias("marketplace"), F.col("id").alias("market_id")))
    a = maybe_broadcast(actions.select(F.col("name").alias("action"), F.col("id").alias("action_id")))
    b = addresses.select(F.col("address").alias("buyer"), F.col("id").alias("buyer_id"))
    return (sales.join(m, "marketplace", "left").join(a, "action", "left").join(b, "buyer", "left")
            .select(*keep, "transaction_hash", F.col("sold_at").alias("time"), "action_id",
                    "buyer_id", "token_id", "price", "market_id"))


def sequence_trades(sales: DataFrame, start) -> DataFrame:
    """Number sales from ``start + 1`` in (sold_at, hash, buyer, token) order; dense, no gaps."""
    order = [F.col("sold_at"), F.col("transaction_hash"), F.col("buyer"), F.col("token_id")]
    numbered = number_rows(sales, order, "transaction_id", start=int(start or 0))
    return numbered.select("transaction_id", *TRADE_COLUMNS)


def build_fact(with_sellers: DataFrame, time_dim: DataFrame, addresses_dim: DataFrame,
               marketplaces_dim: DataFrame, actions_dim: DataFrame) -> DataFrame:
    """The eight fact columns, by exact lookups in the current dimensions."""
    t = time_dim.select(F.col("datetime").alias("sold_at"), "time_id")
    b = addresses_dim.select(F.col("address").alias("buyer"), F.col("address_id").alias("buyer_id"))
    s = addresses_dim.select(F.col("address").alias("seller"), F.col("address_id").alias("seller_id"))
    m = maybe_broadcast(marketplaces_dim.select(F.col("marketplace_name").alias("marketplace"), "market_id"))
    a = maybe_broadcast(actions_dim.select(F.col("action_name").alias("action"), "action_id"))
    return (with_sellers.join(t, "sold_at", "left").join(b, "buyer", "left")
            .join(s, "seller", "left").join(m, "marketplace", "left").join(a, "action", "left")
            .select(*[F.col(c).cast("long").alias(c) for c in
                      ("time_id", "buyer_id", "seller_id", "token_id", "market_id", "action_id")],
                    F.col("price").cast("double").alias("price"), "transaction_hash"))


def grow_dimensions(store, members: dict[str, DataFrame], columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Insert-if-absent into several dimensions of a store with one numbering pass.

    ``members[table]`` holds candidate values in the table's value column and
    optionally a ``rank`` (the load step that brings them; ids follow
    (first rank, value) order). ``columns[table]`` is ``(id column, value
    column)``. New members of all tables are numbered together, grouped by
    table and starting after each table's largest id, then appended table by
    table; existing ids never change. Returns how many members each step added
    to each table: ``table_name``, ``rank`` and ``added``.
    """
    from mintmark.session import materialize

    parts, starts = [], []
    for table, df in members.items():
        id_col, value_col = columns[table]
        current = store.read(table)
        rank = F.col("rank") if "rank" in df.columns else F.lit(0).cast("long")
        firsts = (df.select(F.col(value_col), rank.alias("rank")).where(F.col(value_col).isNotNull())
                  .groupBy(value_col).agg(F.min("rank").alias("rank"))
                  .join(current.select(value_col), value_col, "left_anti"))
        is_time = dict(current.dtypes)[value_col].startswith("timestamp")
        parts.append(firsts.select(
            F.lit(table).alias("_dim"), "rank",
            (F.col(value_col) if is_time else F.lit(None).cast("timestamp_ntz")).alias("_t"),
            (F.lit(None).cast("string") if is_time else F.col(value_col)).alias("_s")))
        starts.append(current.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_start"))
                      .select(F.lit(table).alias("_dim"), "_start"))
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    start_table = starts[0]
    for s in starts[1:]:
        start_table = start_table.unionByName(s)
    # one row per table: a proven-tiny broadcast
    new = new.join(F.broadcast(start_table), "_dim")
    numbered = materialize(number_rows(new, [F.col("rank"), F.col("_t"), F.col("_s")], "_id",
                                       group=["_dim"], start=F.col("_start")))
    for table in members:
        id_col, value_col = columns[table]
        is_time = dict(store.read(table).dtypes)[value_col].startswith("timestamp")
        store.append(table, numbered.where(F.col("_dim") == table).select(
            F.col("_id").alias(id_col), F.col("_t" if is_time else "_s").alias(value_col)))
    return numbered.groupBy(F.col("_dim").alias("table_name"), "rank").agg(F.count(F.lit(1)).alias("added"))

"""From crawled text rows to typed USD sales.

The stages are plain projections and filters (no shuffle) until
``dedupe_trades``, which groups on the trade key with map-side combining, so
a trade landed many times is collapsed before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmark.functions.parsing import parse_sale_time, parse_token_id
from mintmark.functions.prices import (
    excluded_default,
    excluded_substring,
    price_shape,
    usd_lenient,
    usd_strict,
)
from mintmark.schema import RAW_COLUMNS, TRADE_COLUMNS, TRADE_KEY

# Rule presets: which fields must be present, how prices are read and which
# prices are excluded. "default" is ours; the other two reproduce the
# legacy serving load and the legacy warehouse load, kept for comparison.
RULE_SETS = {
    "default": {"required": TRADE_COLUMNS, "price_rule": "lenient", "zero_rule": "amount"},
    "serving": {"required": ("price", "buyer"), "price_rule": "lenient", "zero_rule": "substring"},
    "warehouse": {"required": TRADE_COLUMNS, "price_rule": "strict", "zero_rule": "substring"},
}


def standardize_trades(raw: DataFrame) -> DataFrame:
    """Rename the crawled columns, type sale time and token id; every row kept."""
    return raw.select(
        F.col("transaction_hash"),
        parse_sale_time(F.col("datetime_utc")).alias("sold_at"),
        F.col("action"),
        F.col("price"),
        F.col("market").alias("marketplace"),
        F.col("buyer"),
        parse_token_id(F.col("token_id")).alias("token_id"),
    )


def normalize_usd_prices(raw: DataFrame, price_col: str = "price") -> DataFrame:
    """``price_text``, its USD amount (lenient rule) and the default exclusion flag."""
    text = F.col(price_col)
    return raw.select(
        text.alias("price_text"),
        usd_lenient(text).alias("usd"),
        excluded_default(text).alias("excluded"),
    )


def _usd(text: Column, price_rule: str) -> Column:
    if price_rule == "lenient":
        return usd_lenient(text)
    if price_rule == "strict":
        return usd_strict(text)
    raise ValueError(f"unknown price_rule {price_rule!r}")


def _excluded(text: Column, usd: Column, zero_rule: str) -> Column:
    if zero_rule == "amount":
        return excluded_default(text)
    if zero_rule == "substring":
        return excluded_substring(text)
    raise ValueError(f"unknown zero_rule {zero_rule!r}")


def typed_with_usd(raw: DataFrame, price_rule: str = "lenient", zero_rule: str = "amount",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardized trades with ``usd`` and ``excluded``; ``keep`` raw columns ride along."""
    text = F.col("price")
    usd = _usd(text, price_rule)
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("transaction_hash"),
        parse_sale_time(F.col("datetime_utc")).alias("sold_at"),
        F.col("action"),
        usd.alias("usd"),
        _excluded(text, usd, zero_rule).alias("excluded"),
        F.col("market").alias("marketplace"),
        F.col("buyer"),
        parse_token_id(F.col("token_id")).alias("token_id"),
    )


def clean_trades(raw: DataFrame, rules: str = "default", required: tuple[str, ...] | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed USD sales from raw rows; repeats kept, text values unchanged.

    A row is dropped when a required field is null after typing, when its
    price is excluded, or when no USD amount can be read. A row's fate never
    depends on other rows, so this stage never shuffles.
    """
    preset = RULE_SETS[rules]
    need = tuple(required) if required is not None else preset["required"]
    typed = typed_with_usd(raw, preset["price_rule"], preset["zero_rule"], keep)
    conds = [F.col("usd" if c == "price" else c).isNotNull() for c in need]
    conds.append(F.col("usd").isNotNull())
    conds.append(~F.col("excluded"))
    keep_row = conds[0]
    for cond in conds[1:]:
        keep_row = keep_row & cond
    row = F.struct(*[F.col(c) for c in keep],
                   *[F.col("usd").alias("price") if c == "price" else F.col(c) for c in TRADE_COLUMNS])
    # surviving rows leave through a generator, not a filter: a filter would be pushed
    # below the typing projection and parse every price and time a second time
    return typed.select(F.explode(F.when(keep_row, F.array(row))).alias("r")).select("r.*")


def rejection_reason(raw: DataFrame) -> Column:
    """The first default-cleaning rule a raw row breaks, or null when it is kept."""
    missing = F.lit(False)
    for c in RAW_COLUMNS:
        missing = missing | F.col(c).isNull()
    text = F.col("price")
    return (
        F.when(missing, "missing_value")
        .when(parse_sale_time(F.col("datetime_utc")).isNull(), "bad_time")
        .when(parse_token_id(F.col("token_id")).isNull(), "bad_token")
        .when(excluded_default(text), "excluded_price")
        .when(usd_lenient(text).isNull(), "no_usd_price")
    )


def quarantine_rejected_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row the default cleaning drops, with the first rule it breaks; ``keep`` raw columns ride along."""
    tagged = raw.select(*keep, "batch_file", *RAW_COLUMNS, rejection_reason(raw).alias("reason"))
    row = F.struct(*[F.col(c) for c in tagged.columns])
    # a generator instead of a filter keeps the rule checks from being evaluated twice
    return tagged.select(F.explode(F.when(F.col("reason").isNotNull(), F.array(row))).alias("r")).select("r.*")


def dedupe_trades(clean: DataFrame, prefer: tuple[str, ...] = ("landed_at", "batch_file"),
                  keep_origin: bool = False) -> DataFrame:
    """One row per trade key; among copies keep the first landed, then the smallest values.

    ``prefer`` names the columns that decide first (earliest wins) before
    price, marketplace and action; columns absent from the input are skipped.
    With ``keep_origin`` the kept copy's ``prefer`` columns are returned too.
    The grouping combines copies map-side, so a trade repeated millions of
    times never reaches a single task in full.
    """
    first = [c for c in prefer if c in clean.columns]
    order = first + ["price", "marketplace", "action"]
    pick = F.min(F.struct(*[F.col(c) for c in order])).alias("pick")
    chosen = ("price", "marketplace", "action")
    out = [F.col(f"pick.{c}").alias(c) if c in chosen else F.col(c) for c in TRADE_COLUMNS]
    if keep_origin:
        out += [F.col(f"pick.{c}").alias(c) for c in first]
    return clean.groupBy(*TRADE_KEY).agg(pick).select(*out)


def sales_from_raw(raw: DataFrame) -> DataFrame:
    """The sales every analysis uses: default cleaning, then dedupe on the trade key."""
    return dedupe_trades(clean_trades(raw, keep=("batch_file", "landed_at")))


def price_rule_differences(raw: DataFrame) -> DataFrame:
    """Raw rows on which the default, serving and warehouse cleanings disagree.

    The typed fields and both price readings are computed once per row; the
    three verdicts are cheap combinations of them.
    """
    text = F.col("price")
    typed = raw.select(
        "batch_file", "transaction_hash", text.alias("price_text"),
        parse_sale_time(F.col("datetime_utc")).isNotNull().alias("has_time"),
        parse_token_id(F.col("token_id")).isNotNull().alias("has_token"),
        (F.col("transaction_hash").isNotNull() & F.col("action").isNotNull()
         & F.col("market").isNotNull()).alias("has_text"),
        F.col("buyer").isNotNull().alias("has_buyer"),
        usd_lenient(text).alias("lenient"),
        usd_strict(text).alias("strict"),
        excluded_default(text).alias("zero_excluded"),
        excluded_substring(text).alias("substring_excluded"),
    )
    complete = F.col("has_time") & F.col("has_token") & F.col("has_text") & F.col("has_buyer")

    def verdict(usd: str, excluded: str, all_fields: bool) -> Column:
        ok = F.col(usd).isNotNull() & ~F.col(excluded) & (complete if all_fields else F.col("has_buyer"))
        return F.when(ok, F.col(usd))

    out = typed.select(
        "batch_file", "transaction_hash", "price_text",
        verdict("lenient", "zero_excluded", True).alias("default_usd"),
        verdict("lenient", "substring_excluded", False).alias("serving_usd"),
        verdict("strict", "substring_excluded", True).alias("warehouse_usd"),
    )
    same = (F.col("default_usd").eqNullSafe(F.col("serving_usd"))
            & F.col("default_usd").eqNullSafe(F.col("warehouse_usd")))
    # keep differing rows through a generator rather than a filter: a filter would be
    # pushed below the projections and re-evaluate every parse inside its condition
    kept = F.when(~same, F.array(F.struct(*[F.col(c) for c in out.columns])))
    return out.select(F.explode(kept).alias("r")).select("r.*")


def price_format_profile(raw: DataFrame) -> DataFrame:
    """Row counts per price shape, how many are usable, and the smallest example."""
    prices = normalize_usd_prices(raw)
    usable = F.col("usd").isNotNull() & ~F.col("excluded")
    return (prices.groupBy(price_shape(F.col("price_text")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(usable).alias("usable_rows"),
                 F.min(F.col("price_text").cast("binary")).cast("string").alias("example")))


def batch_quality_report(raw: DataFrame) -> DataFrame:
    """Per landed batch: size, null cells, exact repeats, clean rows, sale-time range.

    Rows are first grouped on their full content (map-side combined), which
    gives exact repeats; every other measure is a property of the row, so one
    more grouping by batch finishes the report without any join.
    """
    nulls = sum((F.col(c).isNull().cast("long") for c in RAW_COLUMNS), F.lit(0).cast("long"))
    distinct_rows = raw.groupBy("batch_file", "landed_at", *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    per_row = distinct_rows.select(
        "batch_file", "landed_at", "n",
        (nulls * F.col("n")).alias("null_cells"),
        F.when(rejection_reason(distinct_rows).isNull(), F.col("n")).otherwise(0).alias("clean"),
        parse_sale_time(F.col("datetime_utc")).alias("sold_at"),
    )
    return per_row.groupBy("batch_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("n").cast("long").alias("rows"),
        F.sum("null_cells").cast("long").alias("null_cells"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("clean").cast("long").alias("clean_rows"),
        F.min("sold_at").alias("min_sold_at"),
        F.max("sold_at").alias("max_sold_at"),
    )

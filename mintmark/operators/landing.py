"""Landing-order questions: which sales arrived late, and archives of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmark.functions.parsing import ntz_text
from mintmark.operators.dimensions import maybe_broadcast
from mintmark.operators.cleaning import clean_trades, dedupe_trades
from mintmark.schema import TRADE_COLUMNS


def late_trades(raw: DataFrame) -> DataFrame:
    """Sales that landed after a newer sale had already landed.

    The watermark before a landing is the latest clean sale time of all files
    landed earlier. It is computed on one row per landing time (a small
    table), then joined back to the sales.
    """
    clean = clean_trades(raw, keep=("batch_file", "landed_at"))
    per_landing = clean.groupBy("landed_at").agg(F.max("sold_at").alias("landed_max"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = per_landing.select(
        "landed_at", F.max("landed_max").over(earlier).alias("prior_watermark"))
    sales = dedupe_trades(clean, keep_origin=True)
    # one row per landing run: small, and broadcasting it keeps a landing that
    # holds a large share of all rows from landing in one task
    joined = sales.join(maybe_broadcast(watermarks), "landed_at", "inner")
    return joined.where(F.col("sold_at") <= F.col("prior_watermark")).select(
        *TRADE_COLUMNS, "batch_file", "landed_at", "prior_watermark",
        F.floor(F.expr("timestampdiff(SECOND, sold_at, landed_at)") / F.lit(86400))
        .cast("int").alias("days_late"))


def archived(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` (with ``landed_at``) to a new archive laid out by landing month, and read them back.

    The schema is given on reading, so an archive of no rows reads as an empty table.
    """
    month = F.substring(ntz_text(F.col("landed_at")), 1, 7)
    rows.withColumn("landed_month", month).write.partitionBy("landed_month").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

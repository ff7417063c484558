"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.operators.cleaning import sales_from_raw
from mintmark.sources.tables import read_table


def raw_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_trades")


def sales(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated, cleaned sales of every landed row."""
    return sales_from_raw(raw_trades(spark, root))


def latest_landed_day(spark: SparkSession, root: str):
    """The date of the latest ``landed_at`` (one scalar, read from file statistics)."""
    row = raw_trades(spark, root).agg(F.to_date(F.max("landed_at")).alias("d")).first()
    return row["d"] if row else None

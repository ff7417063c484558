"""Stored tables: the serving store and the warehouse star as Parquet folders.

``read_table`` scans one table of a folder. ``TableStore`` is a writable
folder of tables for the load jobs. It may sit on top of a read-only snapshot
(``base``): reading a table then sees the snapshot plus every row appended
under ``root``. Replacing a table never deletes anything; it starts a new
generation folder ``<name>.g<N>.parquet`` that later reads and appends use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mintmark.sources.hadoop_fs import glob_paths, path_exists

# Declared schemas of the serving store and the warehouse star.
STORE_SCHEMAS: dict[str, str] = {
    "markets": "id bigint, name string",
    "actions": "id bigint, name string",
    "addresses": "id bigint, address string",
    "transactions": ("transaction_id bigint, transaction_hash string, time timestamp_ntz, "
                     "action_id bigint, buyer_id bigint, token_id bigint, "
                     "price decimal(20,2), market_id bigint"),
    "time_dim": "time_id bigint, datetime timestamp_ntz",
    "addresses_dim": "address_id bigint, address string",
    "marketplaces_dim": "market_id bigint, marketplace_name string",
    "actions_dim": "action_id bigint, action_name string",
    "transactions_fact": ("time_id bigint, buyer_id bigint, seller_id bigint, token_id bigint, "
                          "market_id bigint, action_id bigint, price double, "
                          "transaction_hash string"),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(STORE_SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Project to the declared column order and types (drops layout columns)."""
    if name not in STORE_SCHEMAS:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in table_schema(name).fields])


class TableStore:
    """A writable folder of tables, optionally over a read-only snapshot."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    # -- locations -----------------------------------------------------
    def _generation(self, name: str, finished: bool = True) -> int:
        """The latest generation of a table, 0 for none; a write that was cut short never counts as finished."""
        pattern = f"{self.root}/{name}.g*.parquet"
        gens = [int(m.group(1)) for p in glob_paths(self.spark, pattern)
                if (m := re.search(rf"/{re.escape(name)}\.g(\d+)\.parquet$", p))
                and (not finished or path_exists(self.spark, f"{p}/_SUCCESS"))]
        return max(gens, default=0)

    def _write_location(self, name: str) -> str:
        gen = self._generation(name)
        if gen == 0:
            return f"{self.root}/{name}.parquet"
        return f"{self.root}/{name}.g{gen}.parquet"

    def _read_locations(self, name: str) -> list[str]:
        gen = self._generation(name)
        if gen:
            return [f"{self.root}/{name}.g{gen}.parquet"]
        found = []
        if self.base and path_exists(self.spark, f"{self.base}/{name}.parquet"):
            found.append(f"{self.base}/{name}.parquet")
        if path_exists(self.spark, f"{self.root}/{name}.parquet"):
            found.append(f"{self.root}/{name}.parquet")
        return found

    # -- reads and writes ---------------------------------------------
    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """All current rows of a table; an absent table reads as empty.

        ``schema`` (DDL) is needed only for tables outside the declared store.
        """
        frames = [_conform(self.spark.read.parquet(p), name) for p in self._read_locations(name)]
        if not frames:
            return self.spark.createDataFrame([], schema or table_schema(name))
        out = frames[0]
        for more in frames[1:]:
            out = out.unionByName(more)
        return out

    def read_appended(self, name: str) -> DataFrame:
        """Only the rows written under ``root`` (appended by jobs), not the snapshot's."""
        gen = self._generation(name)
        path = (f"{self.root}/{name}.g{gen}.parquet" if gen else f"{self.root}/{name}.parquet")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], table_schema(name))
        return _conform(self.spark.read.parquet(path), name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Append rows; ``partition_by`` columns lay out folders (e.g. a sale month)."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._write_location(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Make ``df`` the table's content in a new generation; nothing is deleted."""
        target = f"{self.root}/{name}.g{self._generation(name, finished=False) + 1}.parquet"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

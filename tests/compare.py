"""Row-for-row comparison of a Spark result with a DuckDB statement over the same tables.

Used by the tests and available to data teams who keep SQL restatements of
their reports. Tables are registered in DuckDB as views named after their
Parquet files; the Spark side is collected, so use it on test-sized data.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 2))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if value == 0:
            return ("num", 0.0)
        mag = math.floor(math.log10(abs(value)))
        return ("num", round(value, digits - 1 - mag))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(df: DataFrame, tables_dir: str, sql: str, digits: int = 12) -> list[str]:
    """Differences between the two results (empty when equal as multisets of rows)."""
    cols = df.columns
    spark_rows = [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]
    sql_cols, rows = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in sql_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} sql {sql_cols}")
        return problems
    duck_rows = [tuple(_norm(v, digits) for v in r) for r in rows]
    left = Counter(spark_rows)
    right = Counter(duck_rows)
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} sql {len(duck_rows)}")
    only_spark = sorted((left - right).elements(), key=_key)
    only_sql = sorted((right - left).elements(), key=_key)
    if only_spark or only_sql:
        problems.append(f"{len(only_spark)} rows only in spark, e.g. {only_spark[:3]}")
        problems.append(f"{len(only_sql)} rows only in sql, e.g. {only_sql[:3]}")
    return problems

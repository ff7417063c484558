"""Dense, gap-free numbering of rows in a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Here rows are
range-partitioned on the order (so a huge group is split across tasks),
materialized with a reliable checkpoint so partition contents are fixed, and
numbered in two parts: the position inside the partition (from
``monotonically_increasing_id``, which counts rows per partition) plus the
number of rows of the same group in earlier partitions. The offsets table
has one row per (partition, group) and is all that is aggregated centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mintmark.session import materialize

_PID = "_pid"
_LOCAL = "_local"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order: Sequence[str | Column], out_col: str,
                group: Sequence[str] = (), start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start + position (from 1) of each row within its group, in ``order``.

    ``order`` must make rows of a group distinct for the numbers to be
    deterministic. ``start`` may be a literal or a column (for example a
    stored maximum id joined in beforehand).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [_as_col(c) for c in order]
    ranged = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
    # spark_partition_id and the per-partition counter are read in the same projection
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    counts = tagged.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first"))
    spec = Window.partitionBy(*group).orderBy(_PID) if group else Window.orderBy(_PID)
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, *group, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    # without groups the offsets are one row per partition, so the numbered rows need no second shuffle
    return (tagged.join(offsets if group else F.broadcast(offsets), [_PID, *group], "inner")
            .withColumn(out_col, (start_col + F.col("_offset") + F.col(_LOCAL) - F.col("_first")
                                  + F.lit(1)).cast("long"))
            .drop(_PID, _LOCAL, "_first", "_offset"))

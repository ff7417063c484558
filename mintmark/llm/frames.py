"""Helpers shared by the document operators: row identity and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmark.session import new_work_dir

# Everything between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What stands for a null document id inside joins; it sorts before every other id.
NULL_ID = -(2**63)


def keyed(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Columns ``_id``, ``_hash`` and ``text`` of a document table.

    The pair (``_id``, ``_hash``) is never null and tells rows apart that share an id but not a
    text. Rows that repeat exactly share it, and so share every result. With ``carry``, ``_rest`` holds
    the other columns for ``restored``.
    """
    rest = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_rest")] if carry else []
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"),
                       F.xxhash64("text").alias("_hash"), "text", *rest)


def restored(columns: list[str], text: Column) -> list[Column]:
    """The columns a document table came with, in their order, with another ``text``."""
    return [text.alias("text") if c == "text" else F.col(f"_rest.`{c}`") for c in columns]


def original_id(column: str = "_id", name: str = "doc_id") -> Column:
    """The document id that ``column`` stands for."""
    return F.when(F.col(column) != NULL_ID, F.col(column)).alias(name)


def words(text: Column) -> Column:
    """The words of a text in order: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then read one fixed version of the rows, also after an executor is lost, and Spark
    knows the table's size when it chooses between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""mintmark: Spark-native sales analytics for one NFT collection.

The library turns crawled trade rows into clean USD-priced sales, infers each
sale's seller from the token's ownership history, loads a keyed serving store
and a warehouse star incrementally, and answers interval questions (volume,
top buyers and sellers, marketplace share, resale gains, token history) as
composable DataFrame operations.

Layout:

* ``functions``  column expressions (price parsing, time parsing, labels).
* ``sources``    readers and writers: landed CSV batches, stored tables,
  listing pages, token-metadata replies.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      named jobs over a folder of tables, ``fn(spark, root)``.
* ``streaming``  Structured Streaming ingestion of landed batch files.
"""

__all__ = ["session"]

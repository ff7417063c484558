"""Named jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (``raw_trades.parquet``,
``transactions.parquet``, ...). Jobs that write (landing, loads, repairs)
write under a fresh folder of the session's shared checkpoint root and never
into ``root``.
"""

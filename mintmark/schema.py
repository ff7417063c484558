"""Column names and schemas shared across the library."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Header of a landed raw batch, in file order, and the column names we use.
RAW_HEADER = ("Transaction Hash", "DateTime (UTC)", "Action", "Price", "Market", "Buyer", "Token ID")
RAW_COLUMNS = ("transaction_hash", "datetime_utc", "action", "price", "market", "buyer", "token_id")
RAW_CSV_SCHEMA = StructType([StructField(name, StringType(), True) for name in RAW_HEADER])

# The canonical sales frame every analysis takes.
TRADE_COLUMNS = ("transaction_hash", "sold_at", "action", "price", "marketplace", "buyer", "token_id")
# A trade's identity: the hash alone is no key (one hash can move two tokens).
TRADE_KEY = ("transaction_hash", "token_id", "sold_at", "buyer")
# Order of a token's sales; ties within one second go by hash, then buyer.
SALE_ORDER = ("sold_at", "transaction_hash", "buyer")

DEFAULT_AS_OF = "2024-12-22 00:00:00"
MAX_TOKEN_ID = 9999

"""Typing of crawled text: sale times, token ids, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of a crawled sale time.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def squeeze_ws(col: Column) -> Column:
    """Make every run of white space one space and trim the ends."""
    return strip_ws(F.regexp_replace(col, r"\s+", " "))


def parse_sale_time(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; null when malformed or impossible."""
    return F.when(col.rlike(SALE_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def parse_token_id(col: Column) -> Column:
    """Token id text, trimmed, as a base-10 ``bigint``; null for anything else."""
    text = strip_ws(col)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def hour_bucket(ts: Column) -> Column:
    """Hours since 1970-01-01 of a zone-less time; monotone, independent of the session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(24) + F.hour(ts).cast("bigint")


def ntz_text(ts: Column) -> Column:
    """A zone-less time as ``yyyy-MM-dd HH:mm:ss`` text.

    A plain cast keeps the wall clock; ``date_format`` would first convert to
    the session zone and shift times that fall into a daylight-saving gap.
    """
    return F.substring(ts.cast("string"), 1, 19)


def quote_json_numbers(text: Column) -> Column:
    """JSON text with its numbers turned into strings, so that parsing keeps ``1.50`` and ``1e3`` as they are written.

    Strings are matched along with numbers, to leave digits inside them alone. The mark can't stand in valid JSON.
    """
    mark = "\x01"
    tokens = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
    marked = F.regexp_replace(text, tokens, f"$1{mark}$2{mark}")
    return F.replace(F.replace(marked, F.lit(mark * 2), F.lit("")), F.lit(mark), F.lit('"'))

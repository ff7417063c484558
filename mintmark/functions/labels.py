"""Display labels of the sales page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def volume_label(volume: Column) -> Column:
    """``1,234,567 USD``: the volume rounded down, thousands grouped."""
    return F.concat(F.format_number(F.floor(volume), 0), F.lit(" USD"))


def address_label(address: Column) -> Column:
    """``0xabcd...3456``; addresses of ten characters or fewer are shown whole."""
    return F.when(F.length(address) <= 10, address).otherwise(
        F.concat(F.substring(address, 1, 6), F.lit("..."), F.substring(address, -4, 4))
    )


def rarity_label(rank: Column) -> Column:
    """The rarity rank as text, ``N/A`` when unknown."""
    return F.coalesce(rank.cast("string"), F.lit("N/A"))

"""Free-text price parsing.

Crawled prices read like ``12.25 ETH ($41,234.56)``, ``45,000.50 USDC`` or
``5,000 EDC``. Three rule sets turn them into a USD ``decimal(20,2)``:

* lenient (the default): a bracketed dollar amount, else the first number of
  a USD-denominated text; whole dollars allowed.
* strict (the legacy warehouse load): the amount must carry decimals.
* exclusion rules: the default drops zero amounts and EDC trades; the
  ``substring`` rule of the legacy loads drops any text containing
  ``0 ETH``, ``0 WETH`` or ``EDC``, which also hits real sales like ``80 ETH``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


USD = "decimal(20,2)"

# A cleaned dollar amount: digits, optionally a dot and one or two decimals.
_AMOUNT = r"^([0-9]+(?:\.[0-9]{1,2})?)$"
# Digits and commas, a dot and digits.
_WITH_DECIMALS = r"[0-9,]+\.[0-9]+"
# Texts of the legacy loads' exclusion, matched anywhere in the price.
SUBSTRING_EXCLUSIONS = ("0 ETH", "0 WETH", "EDC")


def _stated_usd(price: Column, number: str) -> Column:
    """What stands between ``($`` and ``)``; without such a bracket, the first ``number`` of a text that names USD."""
    return (F.when(price.contains("($"), F.regexp_extract(price, r"\(\$([^)]*)\)", 1))
            .when(price.contains("USD"), F.regexp_extract(price, number, 0)))


def usd_text(price: Column) -> Column:
    """The USD amount of the default rule as plain text, '' when there is none.

    Padding around the price changes neither the markers nor what lies
    between them, so the text is read as it is.
    """
    amount = F.regexp_extract(F.replace(_stated_usd(price, "[0-9,.]+"), F.lit(","), F.lit("")), _AMOUNT, 1)
    return F.coalesce(amount, F.lit(""))


def usd_lenient(price: Column) -> Column:
    """USD amount by the default rule, or null when the text has none."""
    return F.nullif(usd_text(price), F.lit("")).try_cast(USD)


def usd_strict(price: Column) -> Column:
    """USD amount by the legacy warehouse rule, which reads only amounts with decimals; else null."""
    stated = _stated_usd(price, _WITH_DECIMALS)
    return F.when(stated.rlike(f"^{_WITH_DECIMALS}$"), F.replace(stated, F.lit(","), F.lit("")).try_cast(USD))


def crypto_amount(price: Column) -> Column:
    """The number written before ``ETH`` or ``WETH``, as a decimal; null when absent."""
    number = F.regexp_extract(price, r"([0-9][0-9,]*(\.[0-9]+)?)\s*W?ETH", 1)
    return F.nullif(F.regexp_replace(number, ",", ""), F.lit("")).try_cast("decimal(38,18)")


def quoted_ether(price: Column) -> Column:
    """The amount of a price that starts with a number and ``ETH`` or ``WETH`` after one space; null for other prices."""
    number = F.regexp_extract(price, r"^\s*([0-9,]*\.?[0-9]+) W?ETH", 1)
    return F.replace(number, F.lit(","), F.lit("")).try_cast("double")


# A zero amount: digits that are all zeros, with or without zero decimals.
_ZERO = r"^0+(\.0*)?$"


def excluded_default(price: Column, usd: Column | None = None) -> Column:
    """Default exclusion: EDC trades, zero ETH/WETH amounts, zero USD.

    Each test is a regular expression on the text, so the rule costs a few
    scans of a short string and needs no parsed number.
    """
    crypto = F.regexp_extract(price, r"([0-9][0-9,]*(\.[0-9]+)?)\s*W?ETH", 1)
    zero_usd = (usd == 0) if usd is not None else usd_text(price).rlike(_ZERO)
    return F.coalesce(
        price.contains("EDC") | F.replace(crypto, F.lit(","), F.lit("")).rlike(_ZERO) | zero_usd,
        F.lit(False),
    )


def excluded_substring(price: Column) -> Column:
    """The legacy loads' exclusion: any of the substrings anywhere in the text."""
    hit = F.lit(False)
    for text in SUBSTRING_EXCLUSIONS:
        hit = hit | price.contains(text)
    return F.coalesce(hit, F.lit(False))


def price_shape(price: Column) -> Column:
    """The price with each run of digits replaced by one ``9``."""
    return F.regexp_replace(price, r"[0-9]+", "9")

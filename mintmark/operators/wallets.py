"""What single addresses hold, buy and sell over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmark.operators.ownership import previous_event
from mintmark.session import materialize


def year_statements(sales: DataFrame) -> DataFrame:
    """Per address and year in which it held a token at the start or bought one: holdings, purchases, sales and profit.

    Every sale is a purchase of its buyer and a sale of the token's previous buyer, who had paid the previous price. These are summed
    up per address and year before anything runs over an address' years, so a very active address stays small. A year without
    purchases or sales repeats what was held before it.
    """
    none = F.lit(0).cast("decimal(20,2)")
    bought = F.struct(F.col("buyer").alias("address"), F.lit(1).alias("bought"), F.col("price").alias("spent"), F.lit(0).alias("sold"), none.alias("proceeds"), none.alias("cost"))
    sold = F.struct(F.col("prev.buyer").alias("address"), F.lit(0).alias("bought"), none.alias("spent"), F.lit(1).alias("sold"),
                    F.col("price").alias("proceeds"), F.col("prev.price").alias("cost"))
    sides = previous_event(sales, carry=["buyer", "price"]).select(
        F.year(F.to_date("sold_at")).alias("year"), F.explode(F.array(bought, F.when(F.col("prev").isNotNull(), sold))).alias("s")).where("s is not null")
    sums = ("bought", "spent", "sold", "proceeds", "cost")
    active = materialize(sides.select("year", "s.*").groupBy("address", "year").agg(*[F.sum(c).alias(c) for c in sums]))

    years = Window.partitionBy("address").orderBy("year")
    held = active.select("*", F.sum(F.col("bought") - F.col("sold")).over(years).alias("closing_tokens"),
                         F.sum(F.col("spent") - F.col("cost")).over(years).alias("closing_cost"), F.lead("year").over(years).alias("next"))
    until = F.when(F.col("closing_tokens") > 0, F.coalesce(F.col("next") - 1, "last")).otherwise(F.col("year"))
    # one row with the last year of all
    spread = held.join(F.broadcast(active.agg(F.max("year").alias("last")))).select("*", F.explode(F.sequence("year", until)).alias("in_year"))
    here = F.col("in_year") == F.col("year")
    this = lambda c: F.when(here, F.col(c)).otherwise(F.lit(0))
    money = lambda c: c.cast("double")
    return spread.select(
        "address", F.col("in_year").alias("year"), (F.col("closing_tokens") - this("bought") + this("sold")).alias("opening_tokens"),
        this("bought").alias("bought"), money(this("spent")).alias("spent"), this("sold").alias("sold"), money(this("proceeds")).alias("proceeds"),
        money(this("proceeds") - this("cost")).alias("profit"), "closing_tokens", money(F.col("closing_cost")).alias("closing_cost"))

"""What each token of the collection would sell for, judged by its own sales, its rarity and the state of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintmark.schema import MAX_TOKEN_ID
from mintmark.session import materialize
from mintmark.sources.token_metadata import latest_token_metadata

# Days of one market level, and after which a sale says half as much about the present one.
PERIOD_DAYS, HALF_LIFE_DAYS = 30, 15
# Rarity ranks of one band, and how many sales at the market level each band and token starts from.
BAND_RANKS, BAND_PRIOR, TOKEN_PRIOR = 250, 5, 5


def token_valuations(sales: DataFrame, replies: DataFrame, as_of: str) -> DataFrame:
    """The USD price expected of every token soon after ``as_of``, from what was known before it; no rows if nothing was sold by then.

    A token's premium is how far its sales lay above the market of their time, in logarithms. It leans towards that of its band of rarity
    ranks, and that towards none, the more so the fewer sales there are. The premium is put on the present market level, in which recent
    sales count most. Sales are first summed up per token and day, so a token with a large share of them stays small.
    """
    until = F.lit(as_of).cast("timestamp_ntz")
    age = F.datediff(F.to_date(until), F.to_date("sold_at"))
    past = sales.where((F.col("sold_at") < until) & F.col("token_id").between(0, MAX_TOKEN_ID)).select("token_id", age.alias("age"), F.log(F.col("price").cast("double")).alias("log"))
    by_day = materialize(past.groupBy("token_id", "age").agg(F.count(F.lit(1)).alias("n"), F.sum("log").alias("log")))
    period = F.floor(F.col("age") / PERIOD_DAYS)
    levels = by_day.groupBy(period.alias("period")).agg((F.sum("log") / F.sum("n")).alias("level"))
    above = by_day.withColumn("period", period).join(levels, "period").groupBy("token_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("log") - F.col("n") * F.col("level")).alias("above"))

    ranks = latest_token_metadata(replies.where(F.col("fetched_at") < until)).select(
        F.col("token_id").try_cast("bigint").alias("token_id"), F.floor(F.col("rarity_rank") / BAND_RANKS).alias("band")).groupBy("token_id").agg(F.min("band").alias("band"))
    tokens = sales.sparkSession.range(MAX_TOKEN_ID + 1).select(F.col("id").alias("token_id"))
    known = tokens.join(above, "token_id", "left").join(ranks, "token_id", "left").fillna(0, ["n", "above"])
    band = Window.partitionBy("band")
    usual = F.when(F.col("band").isNotNull(), F.sum("above").over(band) / (F.sum("n").over(band) + BAND_PRIOR)).otherwise(F.lit(0.0))
    premiums = known.withColumn("usual", usual).select(
        "token_id", "n", ((F.col("above") + TOKEN_PRIOR * F.col("usual")) / (F.col("n") + TOKEN_PRIOR)).alias("premium"))

    newest = by_day.agg(F.min("age").alias("newest"))
    weight = F.pow(F.lit(0.5), (F.col("age") - F.col("newest")) / HALF_LIFE_DAYS)
    now = by_day.join(F.broadcast(newest)).join(premiums.select("token_id", "premium"), "token_id").agg(
        (F.sum(weight * (F.col("log") - F.col("n") * F.col("premium"))) / F.sum(weight * F.col("n"))).alias("now")).where("now is not null")
    return premiums.join(F.broadcast(now)).select("token_id", F.col("n").alias("sales_seen"), F.exp(F.col("now") + F.col("premium")).alias("estimated_price"))

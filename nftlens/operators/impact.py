"""What happens to a collection after whales buy it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_date
from nftlens.operators.market import nearest_rank_values
from nftlens.schemas import USD_SUM
from nftlens.session import stored


def whale_buys(trades: DataFrame, whales: DataFrame, k: int = 100) -> DataFrame:
    """(date, nft_contract_address, whale_buyers, whale_usd): what each day's top ``k`` buyers bought."""
    buyers = whales.where((F.col("bought_rank") <= k) & (F.col("total_bought_amount") > 0)).select("date", F.col("address").alias("buyer"))
    bought = trades.select(utc_date("block_time").alias("date"), "nft_contract_address", "buyer", "amount_usd").join(buyers, ["date", "buyer"], "left_semi")
    return bought.groupBy("date", "nft_contract_address").agg(
        F.count_distinct("buyer").alias("whale_buyers"), F.sum("amount_usd").cast(USD_SUM).alias("whale_usd"))


def whale_buy_impact(trades: DataFrame, whales: DataFrame, days: int = 7, k: int = 100) -> DataFrame:
    """Per day and collection that a top buyer bought: trades and exact median
    single-item price in the ``days`` before and after.

    The days after one day are the days before a later one, so each collection
    has one median per window end. Prices are dealt out by (collection, price),
    and each task copies them to their windows itself; one busy collection is
    worked on by many tasks.
    """
    keys, day = ["date", "nft_contract_address"], utc_date("block_time").alias("date")
    events = whale_buys(trades, whales, k)
    # One row per collection and calendar day.
    daily = trades.groupBy(day, "nft_contract_address").agg(F.count(F.lit(1)).alias("n")).join(events, keys, "full").withColumn("_day", F.unix_date("date"))
    order = Window.partitionBy("nft_contract_address").orderBy("_day")

    def traded(first: int, last: int) -> Column:
        return F.coalesce(F.sum("n").over(order.rangeBetween(first, last)), F.lit(0)).cast("bigint")

    counted = daily.select(*keys, "whale_buyers", "whale_usd", traded(-days, -1).alias("trades_before"), traded(1, days).alias("trades_after")).where("whale_buyers > 0")
    single = trades.where(F.col("number_of_items") == 1).select(day, "nft_contract_address", "amount_usd")
    ends = F.sequence(F.date_add("date", 1), F.date_add("date", days))
    medians = stored(nearest_rank_values(single, ["nft_contract_address"], "amount_usd", {"median": 0.5}, ("end", ends)).select("nft_contract_address", "end", "median"))
    earlier = medians.select(F.col("end").alias("date"), "nft_contract_address", F.col("median").alias("median_before"))
    later = medians.select(F.date_sub("end", days + 1).alias("date"), "nft_contract_address", F.col("median").alias("median_after"))
    before, after = F.col("median_before"), F.col("median_after")
    return counted.join(earlier, keys, "left").join(later, keys, "left").select(
        *keys, "whale_buyers", "whale_usd", "trades_before", "trades_after",
        before, after, F.when(before != 0, after.cast("double") / before.cast("double")).alias("price_ratio"))

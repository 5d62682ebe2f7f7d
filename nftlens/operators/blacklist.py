"""Wallets around the blacklist: other spellings of listed ones, and where their money went."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.schemas import USD, USD_SUM
from nftlens.session import checkpoint_dir


def without_case(address: str) -> Column:
    """The address with the letters A-Z in lower case; nothing else changes."""
    return F.translate(address, ascii_uppercase, ascii_lowercase)


def blacklist_spelling_gaps(trades: DataFrame, blacklist: DataFrame, whales: DataFrame) -> DataFrame:
    """Trading addresses that are no participant, but differ from one only in
    letter case: their trades, volumes and days as a whale.

    Trades are summed per address before any join, so a busy wallet is one row.
    """
    zero, usd = F.lit(0).cast(USD), F.col("amount_usd")
    leg = lambda address, n, bought, sold: F.struct(F.col(address).alias("address"), n.alias("n"), bought.alias("bought"), sold.alias("sold"))
    # A self-trade counts once.
    legs = trades.select(F.inline(F.array(
        leg("buyer", F.lit(1), usd, zero), leg("seller", (F.col("seller") != F.col("buyer")).cast("int"), zero, usd))))
    wallets = legs.groupBy("address").agg(
        F.sum("n").alias("trades"), F.sum("bought").cast(USD_SUM).alias("bought_usd"), F.sum("sold").cast(USD_SUM).alias("sold_usd"))
    listed = blacklist.groupBy(without_case("participant").alias("plain")).agg(F.min("written_date").alias("written_date"))
    found = wallets.withColumn("plain", without_case("address")).join(listed, "plain").join(
        blacklist.select(F.col("participant").alias("address")), "address", "left_anti")
    days = whales.groupBy("address").agg(F.count(F.lit(1)).alias("whale_days"))
    return found.join(days, "address", "left").select(
        "address", "written_date", "trades", "bought_usd", "sold_usd", F.coalesce("whale_days", F.lit(0)).cast("bigint").alias("whale_days"))


def blacklist_money_trail(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Wallets that money of blacklisted ones can have reached: fewest payments,
    earliest arrival, and what participants paid them directly.

    Round k knows each wallet's earliest arrival over at most k payments. The
    next round only follows wallets that were reached earlier than before, so
    the work fades out; it ends when no arrival changes. Each wallet keeps one
    row, however many trails lead to it.
    """
    checkpoint_dir(trades.sparkSession)
    payments = (
        trades.where((F.col("amount_usd") > 0) & (F.col("buyer") != F.col("seller")))
        .groupBy("buyer", "seller", "block_time").agg(F.sum("amount_usd").cast(USD_SUM).alias("usd")).checkpoint()
    )
    listed = blacklist.select(F.col("participant").alias("address")).distinct()
    others = payments.join(listed, F.col("seller") == F.col("address"), "left_anti")
    direct = others.join(listed, F.col("buyer") == F.col("address"), "left_semi")
    reached = direct.groupBy(F.col("seller").alias("address")).agg(
        F.lit(1).cast("long").alias("steps"), F.min("block_time").alias("reached_at"), F.sum("usd").cast(USD_SUM).alias("direct_usd")).checkpoint()
    # A trail through a participant is never shorter or earlier than the one that starts there.
    moved, steps = reached, 1
    while not moved.isEmpty():
        steps += 1
        onward = (
            others.join(moved.select(F.col("address").alias("buyer"), "reached_at"), "buyer")
            .where(F.col("block_time") > F.col("reached_at"))
            .groupBy(F.col("seller").alias("address")).agg(F.min("block_time").alias("now"))
        )
        merged = reached.join(onward, "address", "full").select(
            "address", F.coalesce("steps", F.lit(steps).cast("long")).alias("steps"), F.least("reached_at", "now").alias("reached_at"),
            F.coalesce("direct_usd", F.lit(0).cast(USD_SUM)).alias("direct_usd"),
            (F.col("reached_at").isNull() | (F.col("now") < F.col("reached_at"))).alias("moved")).checkpoint()
        reached, moved = merged.drop("moved"), merged.where("moved")
    return reached

"""Refresh of everything that depends on the trade feed, in one run.

The feed is loaded, then wash pairs, blacklist and whales follow, in that
order. Only periods that changed are worked on: the days of the loaded
batches' old and new rows, their months' wash pairs, and the days on which
newly blacklisted wallets traded.

A run notes its changed days before it touches a table. So a run that was
stopped and is started again with the same ``run_id`` and the same blacklist
brings the same periods up to date. A run after a complete one changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.functions.columns import month_start, utc_date
from nftlens.operators.wash import merge_blacklist, wash_pairs
from nftlens.operators.whales import daily_whales
from nftlens.plans.ingest import loaded_batch_rows, run_ingest, with_loaded
from nftlens.schemas import NFT_TRADES, WASH_PAIRS, WHALES
from nftlens.session import checkpoint_dir
from nftlens.sources import paths
from nftlens.sources.sinks import insert_if_absent, replace_partitions

AMOUNTS = ["total_bought_amount", "total_sold_amount", "bought_rank", "sold_rank"]
SHORT = ["bought", "sold", "bought_rank", "sold_rank"]


def whale_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Whale rows that were added, removed or changed, with the old and new
    amounts and ranks; equal rows are left out."""
    keys = ["date", "address"]
    a = old.select(*keys, F.struct(*AMOUNTS).alias("old"))
    b = new.select(*keys, F.struct(*AMOUNTS).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    return (
        a.join(b, keys, "full")
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*keys, "change", *[F.col(f"{side}.{c}").alias(f"{side}_{s}") for side in ("old", "new") for c, s in zip(AMOUNTS, SHORT)])
    )


def days_of(trades: DataFrame) -> DataFrame:
    return trades.select(utc_date("block_time").alias("date")).distinct()


def on_days(trades: DataFrame, days: DataFrame) -> DataFrame:
    """Trades of a table of days (one row per calendar day, so it is broadcast)."""
    return trades.join(F.broadcast(days), utc_date("block_time") == days["date"], "left_semi")


def days_with_wallets(trades: DataFrame, wallets: DataFrame) -> DataFrame:
    """Days on which one of ``wallets(participant)`` bought or sold."""
    legs = trades.select(utc_date("block_time").alias("date"), F.explode(F.array("buyer", "seller")).alias("participant")).distinct()
    return legs.join(wallets, "participant", "left_semi").select("date").distinct()


def refreshed_whale_changes(trades: DataFrame, responses: DataFrame, blacklist: DataFrame) -> DataFrame:
    """What a refresh changes in the daily whales, without writing a table."""
    checkpoint_dir(trades.sparkSession)
    rows, loaded = (df.checkpoint() for df in loaded_batch_rows(responses))
    after = with_loaded(trades, rows, loaded)
    merged = merge_blacklist(blacklist, wash_pairs(after)).checkpoint()
    flagged = merged.join(blacklist, "participant", "left_anti")
    reloaded = trades.join(loaded, "batch_id", "left_semi")
    days = days_of(reloaded).union(days_of(rows)).union(days_with_wallets(after, flagged)).distinct().checkpoint()
    return whale_changes(daily_whales(on_days(trades, days), blacklist), daily_whales(on_days(after, days), merged))


def run_refresh(spark: SparkSession, responses: DataFrame, warehouse: str, opening_ledger: DataFrame, blacklist: DataFrame, run_id: str) -> DataFrame:
    """Load the feed into ``<warehouse>/trades`` and bring ``wash_pairs``,
    ``blacklist`` (snapshot ``run_id``) and ``whales`` up to date; returns the
    whale rows that changed. ``blacklist`` is the one from before the run.
    A missing wash or whale table is built for the whole history."""
    checkpoint_dir(spark)
    at = {name: os.path.join(warehouse, name) for name in ("trades", "wash_pairs", "blacklist", "whales", "changed_days")}
    known = {name: paths.exists(spark, location) for name, location in at.items()}

    def read(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(at[name]) if paths.exists(spark, at[name]) else spark.createDataFrame([], schema)

    def noted(days: DataFrame) -> DataFrame:
        """These days and those that earlier attempts of the run noted."""
        insert_if_absent(spark, days.select("date", F.lit(run_id).alias("run")), at["changed_days"], ["run", "date"])
        return read("changed_days", "date date, run string").where(F.col("run") == run_id).select("date").checkpoint()

    rows, loaded = (df.checkpoint() for df in loaded_batch_rows(responses))
    noted(days_of(read("trades", NFT_TRADES).join(loaded, "batch_id", "left_semi")).union(days_of(rows)))
    run_ingest(spark, responses, warehouse, opening_ledger, run_id)
    trades = read("trades", NFT_TRADES)
    # A table's first build covers every day.
    days = noted(days_of(trades) if not (known["wash_pairs"] and known["whales"]) else days_of(rows))

    def text(column: str) -> Column:
        return F.col(column).cast("string").alias(column)

    months = days.select(F.trunc("date", "month").alias("month")).distinct()
    in_months = trades.join(F.broadcast(months), month_start("block_time") == months["month"], "left_semi")
    pairs = wash_pairs(in_months)
    replace_partitions(spark, pairs.withColumn("start_date", text("start_date")), at["wash_pairs"], "start_date",
                       replaced=months.select(F.col("month").cast("string").alias("start_date")))
    merged = merge_blacklist(blacklist, read("wash_pairs", WASH_PAIRS)).checkpoint()
    replace_partitions(spark, merged.withColumn("snapshot", F.lit(run_id)), at["blacklist"], "snapshot")

    flagged = merged.join(blacklist, "participant", "left_anti")
    days = days.union(days_with_wallets(trades, flagged)).distinct().checkpoint()
    old = read("whales", WHALES).join(F.broadcast(days), "date", "left_semi").checkpoint()
    new = daily_whales(on_days(trades, days), merged).checkpoint()
    replace_partitions(spark, new.withColumn("date", text("date")), at["whales"], "date", replaced=days.select(text("date")))
    return whale_changes(old, new)

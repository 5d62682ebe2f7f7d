"""Monthly wash-trade job: store a month's wash pairs, then blacklist their wallets.

The month's pairs replace that month's partition of the wash-pair table,
so rerunning a month leaves the table as it was. New participants are
added to the blacklist with the month as written date; existing wallets
keep their first-written date. The merged blacklist is written as a new
snapshot folder, because a Parquet table cannot be updated in place.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_date
from nftlens.operators.wash import merge_blacklist, wash_pairs
from nftlens.schemas import WASH_PAIRS
from nftlens.session import checkpoint_dir
from nftlens.sources import paths
from nftlens.sources.sinks import replace_partitions


def run_monthly_wash_trades(spark: SparkSession, trades: DataFrame, blacklist: DataFrame, month: dt.date | None,
                            warehouse: str, snapshot: str, min_trades: int = 2) -> DataFrame:
    """Write ``<warehouse>/wash_pairs`` (partitioned by start_date) and the
    merged blacklist ``<warehouse>/blacklist/snapshot=<snapshot>``; returns
    the merged blacklist as written. ``month=None`` backfills every month:
    new wallets then take their earliest month."""
    checkpoint_dir(spark)
    pairs = wash_pairs(trades, month, min_trades).checkpoint()
    loc = os.path.join(warehouse, "wash_pairs")
    # Months that have no pairs, or no trades, any more are cleared, too.
    months = trades.select(F.trunc(utc_date("block_time"), "month").alias("start_date")).distinct()
    if paths.exists(spark, loc):
        months = months.union(spark.read.schema(WASH_PAIRS).parquet(loc).select("start_date").distinct())
    if month is not None:
        months = spark.createDataFrame([(month,)], "start_date date")
    replace_partitions(spark, pairs.withColumn("start_date", F.col("start_date").cast("string")), loc, "start_date",
                       replaced=months.select(F.col("start_date").cast("string")).checkpoint())
    merged = merge_blacklist(blacklist, pairs)
    out = os.path.join(warehouse, "blacklist")
    replace_partitions(spark, merged.withColumn("snapshot", F.lit(snapshot)), out, "snapshot")
    return spark.read.parquet(out).where(F.col("snapshot") == snapshot).drop("snapshot")

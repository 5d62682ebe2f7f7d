"""Daily whale job: rank a day (or a range of days) and store it.

An empty result is an error and writes nothing. Each day's rows replace
that day's partition of the whale table, so a rerun gives the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_date
from nftlens.operators.whales import daily_whales
from nftlens.schemas import WHALES
from nftlens.session import checkpoint_dir
from nftlens.sources import paths
from nftlens.sources.sinks import replace_partitions


def run_daily_whales(spark: SparkSession, trades: DataFrame, blacklist: DataFrame, first_day: dt.date | None,
                     last_day: dt.date | None, warehouse: str, k: int = 100) -> DataFrame:
    """Compute and store whales; raises ``ValueError`` when there are none."""
    checkpoint_dir(spark)
    whales = daily_whales(trades, blacklist, first_day, last_day, k).checkpoint(eager=True)
    if whales.isEmpty():
        raise ValueError("no whales for the requested days; nothing written")
    loc = os.path.join(warehouse, "whales")
    # Days of the range that have no whales, or no trades, any more are cleared.
    days = trades.select(utc_date("block_time").alias("date")).distinct()
    if paths.exists(spark, loc):
        days = days.union(spark.read.schema(WHALES).parquet(loc).select("date").distinct())
    if first_day is not None:
        days = days.where(F.col("date") >= F.lit(first_day))
    if last_day is not None:
        days = days.where(F.col("date") <= F.lit(last_day))
    replace_partitions(spark, whales.withColumn("date", F.col("date").cast("string")), loc, "date",
                       replaced=days.select(F.col("date").cast("string")).checkpoint())
    return whales

"""Hourly trades, USD and items per collection from trades read as a stream.

A streaming aggregation keyed by (UTC hour, collection) keeps running
totals in the checkpointed state store, so late trades fold into their
hour whenever they arrive and a restart never counts a row twice. No
watermark is set because every row must count however late it is; the
state holds one row per collection-hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_hour
from nftlens.schemas import USD_SUM
from nftlens.streaming.common import latest_per_key, read_changelog, run_folder, stream_table, write_changelog

KEYS = ["hour_start", "nft_contract_address"]


OUTPUT_SCHEMA = "hour_start timestamp, nft_contract_address string, trades long, usd_volume decimal(38,8), items long"


def hourly_volume(trades: DataFrame) -> DataFrame:
    """The aggregation itself; works on a batch or a streaming DataFrame."""
    return trades.groupBy(utc_hour("block_time").alias("hour_start"), "nft_contract_address").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("amount_usd").cast(USD_SUM).alias("usd_volume"),
        F.sum("number_of_items").cast("bigint").alias("items"),
    )


def start(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
          files_per_trigger: int | None = None):
    """Start the stream; returns the StreamingQuery."""
    changelog = os.path.join(out, "changelog")
    q = (
        hourly_volume(stream_table(spark, source, "nft_trades", files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: write_changelog(df, bid, changelog))
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def current(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly table from the changelog."""
    log = read_changelog(spark, os.path.join(out, "changelog"), OUTPUT_SCHEMA)
    return latest_per_key(log, KEYS).select(*KEYS, "trades", "usd_volume", "items")


def run_to_end(spark: SparkSession, source: str) -> DataFrame:
    """Process everything in ``source`` once and return the resulting table."""
    folder = run_folder(spark, "hourly_volume")
    start(spark, source, folder, os.path.join(folder, "checkpoint")).awaitTermination()
    return current(spark, folder)

"""Wash-trade alerts from trades read as a stream.

A group is (month, contract, token, unordered wallet pair). Its state is
its trade count at each block time. Each micro-batch is reduced to those
counts with a map-side combine, so many copies of a trade cost one row per
task. The batch's counts are stored under their month; the groups the batch
touched are then counted through from the stored rows of their months only,
and every group that now has two trades is (re)emitted as an alert, at the time
its running count reached two. A replayed micro-batch stores equal counts,
which count once, and rewrites its own alerts.

A month closes when earlier micro-batches held trades of a month more than
``open_months`` later: its partials are removed. Trades that still arrive for a
closed month raise no alert; they are kept in ``too_late`` for a batch job.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nftlens.functions.columns import canonical_pair, month_start
from nftlens.sources import paths
from nftlens.sources.sinks import append_table, replace_partitions
from nftlens.streaming.common import latest_per_key, read_changelog, run_folder, stream_table, touched_periods, write_changelog

KEYS = ["month", "nft_contract_address", "token_id", "participant1", "participant2"]
#: Months before the newest one that can still receive trades. The feed delivers
#: within days; the rest is room for files that are read in another order.
OPEN_MONTHS = 3
EVER = dt.date(1000, 1, 1)
PARTIAL_SCHEMA = (
    "nft_contract_address string, token_id string, participant1 string, participant2 string, "
    "block_time timestamp, n long, _batch long, month date"
)
OUTPUT_SCHEMA = (
    "month date, nft_contract_address string, token_id string, participant1 string, participant2 string, "
    "alert_time timestamp, trade_count long"
)


def keyed_trades(trades: DataFrame) -> DataFrame:
    p1, p2 = canonical_pair("buyer", "seller")
    return trades.select(
        month_start("block_time").alias("month"), "nft_contract_address", "token_id",
        p1.alias("participant1"), p2.alias("participant2"), "block_time",
    )


def second_trades(partials: DataFrame, batch_id: int) -> DataFrame:
    """Groups of two trades or more that a micro-batch touched, with the time of
    their second trade. The rows are dealt out by group once, for all steps; a
    group has at most one row per block time of its month and micro-batch."""
    in_order = Window.partitionBy(*KEYS).orderBy("block_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partials.repartition(*KEYS).dropDuplicates([*KEYS, "block_time", "_batch"])
        .withColumn("_so_far", F.sum("n").over(in_order))
        .groupBy(*KEYS)
        .agg(
            F.min(F.when(F.col("_so_far") >= 2, F.col("block_time"))).alias("alert_time"), F.sum("n").alias("trade_count"),
            F.max(F.col("_batch") == batch_id).alias("_touched"),
        )
        .where((F.col("trade_count") >= 2) & F.col("_touched")).drop("_touched")
    )


def close_months(spark: SparkSession, partial_loc: str, batch_id: int, open_months: int) -> dt.date:
    """Remove the partials of months closed by the micro-batches before this
    one; returns the first month that is open. A replay closes the same months."""
    if not paths.exists(spark, partial_loc):
        return EVER
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(partial_loc)
    first_open = partials.where(F.col("_batch") < batch_id).agg(F.add_months(F.max("month"), -open_months)).first()[0] or EVER
    closed = partials.where(F.col("month") < F.lit(first_open)).select(F.col("month").cast("string")).distinct()
    nothing = spark.createDataFrame([], PARTIAL_SCHEMA.replace("month date", "month string"))
    replace_partitions(spark, nothing, partial_loc, "month", replaced=closed)
    return first_open


def _on_batch(spark: SparkSession, out: str, open_months: int):
    partial_loc = os.path.join(out, "partials")
    alert_loc = os.path.join(out, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first_open = close_months(spark, partial_loc, batch_id, open_months)
        is_open = month_start("block_time") >= F.lit(first_open)
        write_changelog(batch.where(~is_open), batch_id, os.path.join(out, "too_late"))
        part = keyed_trades(batch.where(is_open)).groupBy(*KEYS, "block_time").agg(F.count(F.lit(1)).alias("n")).withColumn("_batch", F.lit(batch_id).cast("long"))
        append_table(part, partial_loc, ["month"])
        partials = spark.read.schema(PARTIAL_SCHEMA).parquet(partial_loc)
        alerts = second_trades(touched_periods(partials, batch_id, "month"), batch_id)
        (
            alerts.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch").parquet(alert_loc)
        )

    return handle


def start(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
          files_per_trigger: int | None = None, open_months: int = OPEN_MONTHS):
    q = (
        stream_table(spark, source, "nft_trades", files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_on_batch(spark, out, open_months))
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def current(spark: SparkSession, out: str) -> DataFrame:
    """Latest alert of every group."""
    log = read_changelog(spark, os.path.join(out, "alerts"), OUTPUT_SCHEMA)
    return latest_per_key(log, KEYS).select(*KEYS, "alert_time", "trade_count")


def run_to_end(spark: SparkSession, source: str) -> DataFrame:
    folder = run_folder(spark, "wash_alerts")
    start(spark, source, folder, os.path.join(folder, "checkpoint")).awaitTermination()
    return current(spark, folder)

"""Continuous feed ingest: landed responses in, batch loads and charges out.

Each micro-batch of landed responses is appended to a landed table
(partitioned by delivery day, so that later ones read the days they touch only,
and by micro-batch, so that a replay rewrites its own part). For every
feed batch the micro-batch touches, the choice of response is redone over
all responses landed so far: the lowest-attempt 200 response wins even if a
higher attempt arrived first. When the choice is readable the batch's typed
complete rows replace its rows in the load table, and its charge replaces
its row in the charge table, so each batch is charged once, for the
response finally loaded. Batches whose chosen response is unreadable load
nothing and keep their old warehouse rows; what a response that was chosen
before had loaded and charged is taken back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.operators.metering import usage_update
from nftlens.plans.ingest import TRADE_TABLE_COLUMNS, loaded_batch_rows
from nftlens.schemas import FEED_RESPONSES, NFT_TRADES
from nftlens.sources import feed as FD
from nftlens.sources import paths
from nftlens.sources.sinks import replace_partitions
from nftlens.streaming.common import run_folder, stream_table, touched_periods, write_changelog


def _on_batch(spark: SparkSession, out: str):
    landed_loc = os.path.join(out, "landed")
    loads_loc = os.path.join(out, "loads")
    charges_loc = os.path.join(out, "charges")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changelog(batch.withColumn("day", F.substring_index("batch_id", "/", 1)), batch_id, landed_loc, "day")
        landed_schema = T.StructType(FEED_RESPONSES.fields + [T.StructField("day", T.StringType()), T.StructField("_batch", T.LongType())])
        log = touched_periods(spark.read.schema(landed_schema).parquet(landed_loc), batch_id, "day")
        # Touched batches come from the written micro-batch, not a second
        # read of the source files.
        touched = log.where(F.col("_batch") == batch_id).select("batch_id").distinct()
        responses = log.drop("_batch", "day").join(touched, "batch_id", "left_semi")
        rows, loaded = loaded_batch_rows(responses)
        replace_partitions(spark, rows, loads_loc, "batch_id", replaced=touched)
        charges = FD.batch_charges(responses)
        replace_partitions(spark, charges.select("account", "credits", "batch_id"), charges_loc, "batch_id", replaced=touched)
        # Mark every loaded batch, also those loaded with no rows.
        replace_partitions(spark, loaded.withColumn("loaded", F.lit(True)), os.path.join(out, "loaded"), "batch_id", replaced=touched)

    return handle


def start(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
          files_per_trigger: int | None = None):
    q = (
        stream_table(spark, source, "feed_responses", files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_on_batch(spark, out))
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def warehouse_view(spark: SparkSession, trades: DataFrame, out: str) -> DataFrame:
    """The trade table as the stream left it: old rows of batches never
    loaded, plus the loaded rows of every loaded batch."""
    loaded_loc = os.path.join(out, "loaded")
    if not paths.exists(spark, loaded_loc):
        return trades.select(*TRADE_TABLE_COLUMNS)
    # Schemas are given: every partition may have been cleared.
    loaded = spark.read.schema("loaded boolean, batch_id string").parquet(loaded_loc).select("batch_id")
    kept = trades.join(loaded, "batch_id", "left_anti").select(*TRADE_TABLE_COLUMNS)
    loads_loc = os.path.join(out, "loads")
    if not paths.exists(spark, loads_loc):
        return kept
    return kept.unionByName(spark.read.schema(NFT_TRADES).parquet(loads_loc).select(*TRADE_TABLE_COLUMNS))


def ledger_view(spark: SparkSession, ledger: DataFrame, out: str) -> DataFrame:
    loc = os.path.join(out, "charges")
    if not paths.exists(spark, loc):
        return ledger
    return usage_update(ledger, spark.read.schema("account string, credits bigint, batch_id string").parquet(loc))


def run_to_end(spark: SparkSession, source: str, trades: DataFrame) -> DataFrame:
    folder = run_folder(spark, "feed_ingest")
    start(spark, source, folder, os.path.join(folder, "checkpoint")).awaitTermination()
    return warehouse_view(spark, trades, folder)

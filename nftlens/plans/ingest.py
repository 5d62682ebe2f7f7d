"""Trade ingest: load landed feed batches into the trade warehouse.

Per batch the lowest-attempt 200 response is used. Its rows are flattened,
rows missing any key the response uses are dropped, the rest are typed and
replace the batch's old rows. Batches whose chosen body is unreadable, or
that have no 200 response, keep their old rows. Each loaded batch's credits
are recorded once, keyed by batch, and the ledger snapshot is derived from
the opening ledger plus all recorded charges, so a rerun charges nothing
twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators.metering import usage_update
from nftlens.operators.sets import union_batches
from nftlens.schemas import NFT_TRADES
from nftlens.sources import feed as FD
from nftlens.sources.sinks import insert_if_absent, replace_partitions

TRADE_TABLE_COLUMNS = [f.name for f in NFT_TRADES.fields]


def loaded_batch_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new typed rows of loaded batches, loaded batch ids)."""
    chosen = FD.chosen_responses(responses)
    loaded = chosen.where(F.col("rows").isNotNull()).select("batch_id")
    rows = FD.explode_chosen(chosen).where("complete").select(*FD.typed_trade_columns(), "batch_id")
    return rows.select(*TRADE_TABLE_COLUMNS), loaded


def with_loaded(trades: DataFrame, new_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Old rows of batches not in ``loaded``, plus the new rows."""
    kept_old = trades.join(loaded, "batch_id", "left_anti").select(*TRADE_TABLE_COLUMNS)
    return union_batches(kept_old, new_rows)


def ingested_trades(trades: DataFrame, responses: DataFrame) -> DataFrame:
    """The trade table after the load: old rows of batches not loaded now,
    plus the kept rows of every loaded batch."""
    return with_loaded(trades, *loaded_batch_rows(responses))


@dataclass
class IngestResult:
    report: DataFrame
    rejected: DataFrame
    ledger: DataFrame


def run_ingest(spark: SparkSession, responses: DataFrame, warehouse: str, opening_ledger: DataFrame,
               run_id: str) -> IngestResult:
    """Load every landed batch into ``<warehouse>/trades`` (partitioned by
    batch_id), quarantine rejected responses, record charges and write a new
    ledger snapshot ``<warehouse>/ledger/run_id=<run_id>``."""
    trades_loc = os.path.join(warehouse, "trades")
    new_rows, loaded = loaded_batch_rows(responses)
    replace_partitions(spark, new_rows, trades_loc, "batch_id", replaced=loaded)

    rejected = FD.feed_rejected_responses(responses)
    replace_partitions(spark, rejected, os.path.join(warehouse, "feed_quarantine"), "batch_id")

    insert_if_absent(spark, FD.batch_charges(responses), os.path.join(warehouse, "charges"), ["batch_id"])
    charges = spark.read.parquet(os.path.join(warehouse, "charges"))
    ledger = usage_update(opening_ledger, charges)
    replace_partitions(spark, ledger.withColumn("run_id", F.lit(run_id)), os.path.join(warehouse, "ledger"), "run_id")
    report = FD.feed_batch_report(responses)
    return IngestResult(report=report, rejected=rejected, ledger=ledger)

"""Repair of the trade table where batches were loaded more than once.

Only the partitions of repaired batches are replaced. A stopped run can be
started again: batches that it already replaced count as loaded once. A second
run finds nothing to repair.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nftlens.operators import repeats
from nftlens.schemas import NFT_TRADES
from nftlens.session import checkpoint_dir
from nftlens.sources.sinks import replace_partitions


@dataclass
class RepairResult:
    """``report``: loads and rows removed per repaired batch. ``removed_pairs``:
    wash pairs that only the extra loads had produced."""

    report: DataFrame
    removed_pairs: DataFrame


def run_undo_repeated_loads(spark: SparkSession, warehouse: str) -> RepairResult:
    """Keep one load of every batch in ``<warehouse>/trades``."""
    checkpoint_dir(spark)
    location = os.path.join(warehouse, "trades")
    trades = spark.read.schema(NFT_TRADES).parquet(location)
    # All results are written before the partitions they come from are replaced.
    single = repeats.single_loads(trades).checkpoint()
    pairs = repeats.pairs_from_repeats(trades, repeats.undo_repeated_loads(trades, single), single).checkpoint()
    replace_partitions(spark, repeats.with_copies(single), location, "batch_id")
    return RepairResult(report=repeats.repair_report(single), removed_pairs=pairs)

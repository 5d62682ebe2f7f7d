"""History of holdings, extended by every fetch run.

``<warehouse>/holding_history`` lies in three tables, each partitioned by run:
``closed`` has the periods that the run ended, ``open`` all periods that go on
after it, and ``complete`` the wallets it listed completely. A run only reads
the open periods of the run before and writes its own partitions, so old history
is never touched and a rerun changes nothing. Runs are added in order; after a
rerun of an earlier one, the later ones are due again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators.history import PERIOD, complete_holdings
from nftlens.session import checkpoint_dir
from nftlens.sources import paths
from nftlens.sources.pages import runs_only
from nftlens.sources.sinks import replace_partitions

COLUMNS = [*PERIOD, "first_run", "last_run", "runs", "absent_before", "absent_after"]
PERIODS = "owner_address string, contract_address string, first_run date, last_run date, runs long, absent_before date, absent_after date, run string"


def _read(spark: SparkSession, warehouse: str, name: str, schema: str = PERIODS) -> DataFrame:
    location = os.path.join(warehouse, "holding_history", name)
    return spark.read.schema(schema).parquet(location) if paths.exists(spark, location) else spark.createDataFrame([], schema)


def extend_holding_history(spark: SparkSession, pages: DataFrame, run: dt.date, warehouse: str) -> None:
    """Add the fetch run of the UTC day ``run`` to the history."""
    checkpoint_dir(spark)
    day, name = F.lit(run), str(run)
    complete, held = complete_holdings(runs_only(pages, [run]))
    wallets = complete.select("owner_address", F.lit(True).alias("listed"))
    held = held.select(*PERIOD, F.lit(True).alias("held"))
    open_before = _read(spark, warehouse, "open").where(F.col("run") < name)
    before = open_before.where(F.col("run") == (open_before.agg(F.max("run")).first()[0] or "")).drop("run")
    seen = _read(spark, warehouse, "complete", "owner_address string, run string").where(F.col("run") < name)
    last_seen = seen.groupBy("owner_address").agg(F.max("run").cast("date").alias("seen"))

    known = before.join(wallets, "owner_address", "left").join(held, PERIOD, "left").checkpoint()
    goes_on = known.where("held").select(*PERIOD, "first_run", day.alias("last_run"), (F.col("runs") + 1).alias("runs"), "absent_before", "absent_after")
    unknown = known.where("listed is null").select(*COLUMNS)
    ended = known.where("listed and held is null").withColumn("absent_after", day).select(*COLUMNS)
    begun = held.join(before.select(*PERIOD), PERIOD, "left_anti").join(last_seen, "owner_address", "left").select(
        *PERIOD, day.alias("first_run"), day.alias("last_run"), F.lit(1).cast("long").alias("runs"), F.col("seen").alias("absent_before"), F.lit(None).cast("date").alias("absent_after"))
    this_run = spark.createDataFrame([(name,)], "run string")
    for table, rows in (("closed", ended), ("open", goes_on.union(unknown).union(begun)), ("complete", complete.select("owner_address"))):
        replace_partitions(spark, rows.withColumn("run", F.lit(name)).checkpoint(), os.path.join(warehouse, "holding_history", table), "run", replaced=this_run)


def holding_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """All periods as of the latest run."""
    last = _read(spark, warehouse, "complete", "run string").agg(F.max("run")).first()[0] or ""
    now_open = _read(spark, warehouse, "open").where(F.col("run") == last)
    return _read(spark, warehouse, "closed").unionByName(now_open).select(*COLUMNS)

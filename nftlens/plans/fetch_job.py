"""Fetch from the listing provider: what recent whales hold, and who owns the
collections traded lately.

Each wallet and contract is fetched once per run. All pages are written with
their status before any is parsed, so a failure while parsing never sends a
request again. A rerun replaces the run's pages.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators.whales import trades_since
from nftlens.session import checkpoint_dir
from nftlens.sources.fetch import Transport, paged_fetch
from nftlens.sources.pages import fetch_failure_report
from nftlens.sources.sinks import replace_partitions


def fetch_keys(whales: DataFrame, trades: DataFrame, since: dt.date) -> tuple[DataFrame, DataFrame]:
    """(key) of every whale since a day, and of every contract traded since."""
    wallets = whales.where(F.col("date") >= F.lit(since)).select(F.col("address").alias("key")).distinct()
    return wallets, trades_since(trades, since).select(F.col("nft_contract_address").alias("key")).distinct()


def land_pages(spark: SparkSession, keys: DataFrame, key_col: str, transport: Transport, run_time: dt.datetime, location: str,
               pause: float = 0) -> DataFrame:
    """Fetch every key of the column ``key_col`` and write all pages to
    ``location``; returns the run's pages as written.

    Pages carry the run's time, so a fetch that lasts past midnight stays one run.
    """
    checkpoint_dir(spark)
    run = str(run_time.astimezone(dt.timezone.utc).date())
    fetched = paged_fetch(keys, transport, key_col, pause=pause).checkpoint()  # read twice, requested once
    pages = fetched.select(
        F.col("key").alias(key_col), "request_cursor", "attempts", "status", F.lit(run_time).alias("fetched_at"), "body", F.lit(run).alias("run"))
    this_run = spark.createDataFrame([(run,)], "run string")
    replace_partitions(spark, pages, location, "run", replaced=this_run)
    return spark.read.schema(pages.schema).parquet(location).where(F.col("run") == run).drop("run")


def run_provider_fetch(spark: SparkSession, whales: DataFrame, trades: DataFrame, since: dt.date, run_time: dt.datetime, warehouse: str,
                       holdings: Transport, owners: Transport, pause: float = 1) -> DataFrame:
    """Land ``<warehouse>/holding_pages`` and ``<warehouse>/owner_pages``;
    returns the keys whose fetch did not end cleanly, and how it ended."""
    wallets, contracts = fetch_keys(whales, trades, since)
    landed = [land_pages(spark, keys.withColumnRenamed("key", column), column, transport, run_time, os.path.join(warehouse, table), pause)
              for keys, column, transport, table in ((wallets, "owner_address", holdings, "holding_pages"), (contracts, "contract", owners, "owner_pages"))]
    return fetch_failure_report(*landed)

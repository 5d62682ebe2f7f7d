"""Holdings snapshot of recent whales.

Top sellers and top buyers since a day are read from the whale table; each
wallet is fetched once per run, even when listed on several days or on
both sides. With a transport, the job fetches the wallets itself and lands
their pages, whatever their status, before it parses them. The collections on
the reached pages are written to the seller and buyer holdings tables, tagged
with a snapshot time of the run time minus one day. A rerun replaces the run's
own partitions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.operators import holdings as H
from nftlens.operators.whales import top_buyers, top_sellers
from nftlens.plans.fetch_job import land_pages
from nftlens.session import checkpoint_dir
from nftlens.sources.fetch import Transport
from nftlens.sources.pages import fetch_failure_report, runs_only
from nftlens.sources.sinks import json_columns, replace_partitions

SNAPSHOT_LAG = dt.timedelta(days=1)
JSON_COLUMNS = ["opensea_floor_price", "contract", "display_nft", "image"]


def listed_wallets(whales: DataFrame, since: dt.date, k: int = 100) -> DataFrame:
    """(side, address) of every wallet on the seller or buyer list."""
    sellers = top_sellers(whales, since, k).distinct().withColumn("side", F.lit("seller"))
    buyers = top_buyers(whales, since, k).distinct().withColumn("side", F.lit("buyer"))
    return sellers.unionByName(buyers)


def whale_holdings_snapshot(whales: DataFrame, holding_pages: DataFrame, since: dt.date, run: dt.date,
                            run_time: dt.datetime, k: int = 100, full: bool = False) -> DataFrame:
    """One row per side and collection item of each listed wallet in run ``run``."""
    # At most 2k rows per day, read by the page scan and the tagging join:
    # computed once instead of re-ranking the days for each.
    checkpoint_dir(whales.sparkSession)
    lists = listed_wallets(whales, since, k).checkpoint(eager=True)
    wallets = lists.select(F.col("address").alias("owner_address")).distinct()
    pages = holding_pages.join(wallets, "owner_address", "left_semi")
    items = H.items_of_run(pages, run)
    tagged = items.join(lists.withColumnRenamed("address", "owner_address"), "owner_address")
    extra = ["display_nft", "contract", "image", "extra"] if full else []
    rows = tagged.select("side", "owner_address", "page_no", "item_no", *H.ITEM_COLUMNS, *extra)
    return H.stamp_snapshot(rows, run_time, SNAPSHOT_LAG)


def run_whale_holdings(spark: SparkSession, whales: DataFrame, holding_pages: DataFrame | None, since: dt.date,
                       run: dt.date, run_time: dt.datetime, warehouse: str, k: int = 100,
                       transport: Transport | None = None) -> DataFrame:
    """Replace run ``run`` in ``seller_holdings`` and ``buyer_holdings``;
    returns the listed wallets whose fetch failed or is absent.

    Pages come from ``holding_pages`` or, with a ``transport``, from a fetch of
    the listed wallets at ``run_time``, whose UTC date must then be ``run``.
    """
    checkpoint_dir(spark)
    wallets = listed_wallets(whales, since, k).select(F.col("address").alias("owner_address")).distinct().checkpoint()
    if transport is not None:
        if run_time.astimezone(dt.timezone.utc).date() != run:
            raise ValueError("a fetching run is named by the UTC date of its run_time")
        holding_pages = land_pages(spark, wallets, "owner_address", transport, run_time, os.path.join(warehouse, "holding_pages"))
    snap = whale_holdings_snapshot(whales, holding_pages, since, run, run_time, k, full=True).checkpoint()
    this_run = spark.createDataFrame([(str(run),)], "run string")
    for side in ("seller", "buyer"):
        rows = json_columns(snap.where(F.col("side") == side).drop("side"), JSON_COLUMNS + ["extra"])
        replace_partitions(spark, rows.withColumn("run", F.lit(str(run))), os.path.join(warehouse, f"{side}_holdings"), "run", replaced=this_run)
    scoped = runs_only(holding_pages, [run]).join(wallets, "owner_address", "left_semi")
    failed = fetch_failure_report(scoped, scoped.limit(0).withColumnRenamed("owner_address", "contract"))
    absent = wallets.join(scoped, "owner_address", "left_anti").select(
        F.lit("holdings").alias("source"), F.lit(run).alias("run_date"), F.col("owner_address").alias("key"), F.lit(0).alias("pages"),
        F.lit(None).cast("int").alias("last_status"), F.lit("no_first_page").alias("stop_reason"))
    return failed.unionByName(absent)

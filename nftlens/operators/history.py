"""Holdings and owners over many fetch runs.

A run tells something about a wallet or contract only if its listing was read
to its end; failed and missing runs are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.columns import utc_date
from nftlens.operators.holdings import ended_fetches, holdings_chains, owner_collection_items, owners_of_run
from nftlens.operators.wash import pair_trade_counts
from nftlens.schemas import USD_SUM
from nftlens.session import checkpoint_dir
from nftlens.sources.pages import cursor_chains

PERIOD = ["owner_address", "contract_address"]


def with_earlier_runs(past: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages of both tables; a run that both have is taken from ``pages``."""
    # One row per fetch run.
    runs = F.broadcast(pages.select(utc_date("fetched_at").alias("run_date")).distinct())
    return past.join(runs, utc_date("fetched_at") == runs["run_date"], "left_anti").unionByName(pages)


def complete_holdings(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(run_date, owner_address) of complete listings, and (run_date,
    owner_address, contract_address) of the collections on them."""
    chains = holdings_chains(pages).checkpoint()
    complete = ended_fetches(chains).checkpoint()
    held = owner_collection_items(pages, chains).where(F.col("contract_address").isNotNull()).select("run_date", *PERIOD).distinct()
    return complete, held.join(complete, ["run_date", "owner_address"], "left_semi")


def holding_periods(pages: DataFrame) -> DataFrame:
    """When each wallet held each collection: one row per unbroken series of its complete runs.

    A wallet's runs, and a collection's runs within a wallet, are no more than
    the days of the history, so their windows are small.
    """
    checkpoint_dir(pages.sparkSession)
    complete, held = complete_holdings(pages)
    by_run = Window.partitionBy("owner_address").orderBy("run_date")
    runs = complete.select("*", F.row_number().over(by_run).alias("n"), F.lag("run_date").over(by_run).alias("before"), F.lead("run_date").over(by_run).alias("after"))
    numbered = held.join(runs, ["run_date", "owner_address"]).withColumn(
        "series", F.col("n") - F.row_number().over(Window.partitionBy(*PERIOD).orderBy("run_date")))
    return numbered.groupBy(*PERIOD, "series").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"), F.count(F.lit(1)).alias("runs"),
        F.min_by("before", "run_date").alias("absent_before"), F.max_by("after", "run_date").alias("absent_after")).drop("series")


def owner_retention(pages: DataFrame) -> DataFrame:
    """Per contract, group of owners first listed in the same run, and later
    run: how many of them are listed there."""
    checkpoint_dir(pages.sparkSession)
    chains = cursor_chains(pages, "contract", "owners")
    runs = chains.where(F.col("stop_reason") == "end").select(F.col("key").alias("contract"), "run_date").checkpoint()
    listed = owners_of_run(pages).join(runs, ["contract", "run_date"], "left_semi")
    joined = listed.groupBy("contract", "owner_address").agg(F.min("run_date").alias("cohort_run"), F.collect_list("run_date").alias("runs"))
    counts = joined.select("contract", "cohort_run", F.explode("runs").alias("run_date")).groupBy("contract", "cohort_run", "run_date").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    cohorts = counts.where(F.col("run_date") == F.col("cohort_run")).select("contract", "cohort_run", F.col("n").alias("owners"))
    first = runs.groupBy("contract").agg(F.min("run_date").alias("first"))
    return (
        cohorts.join(runs, "contract").where(F.col("run_date") >= F.col("cohort_run"))
        .join(counts, ["contract", "cohort_run", "run_date"], "left").join(first, "contract")
        .select("contract", "cohort_run", "run_date", (F.col("cohort_run") == F.col("first")).alias("from_start"), "owners",
                F.coalesce("n", F.lit(0)).cast("bigint").alias("remaining"), (F.coalesce("n", F.lit(0)) / F.col("owners")).alias("retention"))
    )


def wallet_collection_exposure(trades: DataFrame, pages: DataFrame, min_trades: int = 2) -> DataFrame:
    """Per wallet and fetch run: how much of the wallet's traded volume fell on
    collections it holds, and how much of that on wash trades.

    Trades are first summed per pair of wallets and token, which also tells wash
    trades, then per wallet and collection. So the joins see one row per
    collection a wallet traded.
    """
    checkpoint_dir(trades.sparkSession)
    chains = holdings_chains(pages).checkpoint()
    fetched = chains.where(F.col("status") == 200).select("run_date", F.col("key").alias("owner_address")).distinct()
    held = owner_collection_items(pages, chains).where(F.col("contract_address").isNotNull()).select(
        "run_date", *PERIOD, F.lit(True).alias("held")).distinct()
    wash = F.col("trade_count") >= min_trades
    traded = pair_trade_counts(trades).select(
        F.explode(F.array_distinct(F.array("participant1", "participant2"))).alias("owner_address"),
        F.col("nft_contract_address").alias("contract_address"), F.col("usd_volume").alias("usd"), F.when(wash, F.col("usd_volume")).alias("wash"))
    traded = traded.groupBy(*PERIOD).agg(F.sum("usd").alias("usd"), F.sum("wash").alias("wash"))
    # A wallet's traded and held collections side by side, in each of its runs.
    both = fetched.join(traded, "owner_address").join(held, ["run_date", *PERIOD], "full")
    zero = F.lit(0).cast(USD_SUM)
    total = lambda column, only_held: F.coalesce(F.sum(F.when(F.col("held") | F.lit(not only_held), F.col(column))), zero).cast(USD_SUM)
    sums = both.groupBy("run_date", "owner_address").agg(
        F.count_if("held").alias("held_collections"), total("usd", False).alias("traded_usd"), total("usd", True).alias("held_usd"),
        total("wash", True).alias("wash_held_usd"), F.count_if(F.col("held") & F.col("wash").isNotNull()).alias("wash_held_collections"))
    counts, amounts = ["held_collections", "wash_held_collections"], ["traded_usd", "held_usd", "wash_held_usd"]
    filled = fetched.join(sums, ["run_date", "owner_address"], "left").select(
        "run_date", "owner_address", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], *[F.coalesce(c, zero).alias(c) for c in amounts])
    share = F.when(F.col("traded_usd") != 0, F.col("held_usd").cast("double") / F.col("traded_usd").cast("double"))
    return filled.select("run_date", "owner_address", "held_collections", "traded_usd", "held_usd", share.alias("held_share"), "wash_held_usd", "wash_held_collections")


def collection_catalog(trades: DataFrame, pages: DataFrame) -> DataFrame:
    """One record per collection that was listed or traded.

    Each fact is taken from the latest run that knows it, where the value of
    most items wins and ties go to the smallest. Values are counted before they
    are compared, so a collection that every wallet holds costs a row per value.
    """
    items = owner_collection_items(pages).where(F.col("contract_address").isNotNull())
    price = F.from_json("opensea_floor_price", "floorPrice double")["floorPrice"]
    none = F.lit(None)
    texts = ["collection_name", "opensea_slug", "external_url", "twitter_username", "discord_url", "is_spam"]
    fact = lambda name, text, number: F.struct(F.lit(name).alias("fact"), text.cast("string").alias("text"), number.cast("double").alias("number"))
    facts = items.select("contract_address", "run_date", F.inline(F.array(
        *[fact(name, F.col(name), none) for name in texts], fact("floor_price", none, F.when(F.abs(price) < float("inf"), price)), fact("listed", none, none))))
    counted = facts.where("fact = 'listed' or text is not null or number is not null").groupBy("contract_address", "fact", "run_date", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.unix_date("run_date"), -F.col("n"), "number", "text", "run_date"))
    chosen = counted.groupBy("contract_address", "fact").agg(best.alias("best"), F.count_distinct("text").alias("texts"))
    of = lambda name, value: F.max(F.when(F.col("fact") == name, F.col(value)))
    listed = chosen.groupBy("contract_address").agg(
        *[of(name, "best.text").alias(name) for name in texts], of("floor_price", "best.number").alias("floor_price"),
        of("collection_name", "texts").alias("names"), of("listed", "best.run_date").alias("last_listed"))
    traded = trades.groupBy(F.col("nft_contract_address").alias("contract_address")).agg(F.count(F.lit(1)).alias("trades"), F.max("block_time").alias("last_trade"))
    return listed.join(traded, "contract_address", "full").select(
        "contract_address", *texts[:-1], F.col("is_spam").cast("boolean"), "floor_price", F.coalesce("names", F.lit(0)).cast("bigint").alias("names"),
        "last_listed", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"), "last_trade")

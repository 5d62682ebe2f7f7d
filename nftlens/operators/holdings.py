"""Holdings snapshots: parse collection items and contract owner listings.

Items arrive as JSON objects on reached 200 pages. They are parsed as open
``map<string,string>`` records, so nested objects keep their JSON text and
unknown fields survive in an ``extra`` map, then renamed to the warehouse
column names and coerced to numbers where the provider sends loose text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.columns import coerce_numeric, utc_date
from nftlens.sources.pages import cursor_chains, reached_pages, runs_only

ITEMS_SCHEMA = "struct<collections: array<map<string,string>>>"
OWNERS_SCHEMA = "struct<owners: array<string>>"

# Provider item keys and the warehouse column each one becomes.
RENAMES = {
    "name": "collection_name",
    "openSeaSlug": "opensea_slug",
    "openSea": "opensea_floor_price",
    "externalUrl": "external_url",
    "twitterUsername": "twitter_username",
    "discordUrl": "discord_url",
    "totalBalance": "total_balance",
    "numDistinctTokensOwned": "num_distinct_tokens_owned",
    "isSpam": "is_spam",
    "displayNft": "display_nft",
}
# Item fields the snapshot never stores.
DROPPED = ["bannerImageUrl"]
# Item keys read into their own columns; everything else goes to ``extra``.
READ_KEYS = list(RENAMES) + ["contract", "image"] + DROPPED

ITEM_COLUMNS = [
    "collection_name",
    "opensea_slug",
    "contract_address",
    "opensea_floor_price",
    "external_url",
    "twitter_username",
    "discord_url",
    "total_balance",
    "num_distinct_tokens_owned",
    "is_spam",
]


def rename_collection_columns(df: DataFrame) -> DataFrame:
    """Provider field names to warehouse names; absent names are ignored."""
    return df.withColumnsRenamed(RENAMES)


def drop_optional_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Drop columns if present (``bannerImageUrl`` by default)."""
    return df.drop(*(cols or DROPPED))


def stamp_snapshot(df: DataFrame, run_time: dt.datetime, lag: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Add one ``data_created_at`` for the whole run: run time minus ``lag``."""
    return df.withColumn("data_created_at", F.lit(run_time - lag))


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per collection item of each reached 200 page.

    Input: reached pages (run_date, key, page_no, status, body). Output adds
    item_no and the item map ``m``.
    """
    ok = pages.where(F.col("status") == 200)
    return ok.select(
        "run_date", "key", "page_no",
        F.posexplode(F.from_json("body", ITEMS_SCHEMA)["collections"]).alias("item_no", "m"),
    )


def item_columns(m: str = "m") -> list:
    """Typed warehouse columns of an item map."""
    item = F.col(m)
    return [
        item["name"].alias("collection_name"),
        item["openSeaSlug"].alias("opensea_slug"),
        F.get_json_object(item["contract"], "$.address").alias("contract_address"),
        item["openSea"].alias("opensea_floor_price"),
        item["externalUrl"].alias("external_url"),
        item["twitterUsername"].alias("twitter_username"),
        item["discordUrl"].alias("discord_url"),
        coerce_numeric(item["totalBalance"]).alias("total_balance"),
        coerce_numeric(item["numDistinctTokensOwned"]).alias("num_distinct_tokens_owned"),
        item["isSpam"].try_cast("boolean").alias("is_spam"),
    ]


def parse_items(items: DataFrame) -> DataFrame:
    """Item rows -> warehouse columns plus JSON objects and an ``extra`` map."""
    m = F.col("m")
    extra = F.map_filter(m, lambda k, v: ~k.isin(*READ_KEYS))
    return items.select(
        "run_date",
        F.col("key").alias("owner_address"),
        F.col("page_no").cast("int"),
        F.col("item_no").cast("int"),
        *item_columns(),
        m["displayNft"].alias("display_nft"),
        m["contract"].alias("contract"),
        m["image"].alias("image"),
        extra.alias("extra"),
    )


def holdings_chains(holding_pages: DataFrame) -> DataFrame:
    """Cursor chains of holdings fetches (key = owner_address)."""
    return cursor_chains(holding_pages, "owner_address", "collections")


def owner_collection_items(holding_pages: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Every collection item on reached holdings pages, parsed and coerced.
    ``chains`` may pass ``holdings_chains`` of the same pages."""
    return parse_items(explode_items(reached_pages(holding_pages, "owner_address", "collections", chains)))


def items_of_run(holding_pages: DataFrame, run: dt.date) -> DataFrame:
    """Items of one fetch run (the run's landings only are scanned)."""
    return owner_collection_items(runs_only(holding_pages, [run]))


def owners_of_run(owner_pages: DataFrame, run: dt.date | None = None) -> DataFrame:
    """Distinct (run_date, contract, owner_address) of reached 200 owner pages."""
    scoped = owner_pages if run is None else runs_only(owner_pages, [run])
    pages = reached_pages(scoped, "contract", "owners").where(F.col("status") == 200)
    listed = pages.select(
        "run_date", F.col("key").alias("contract"), F.explode(F.from_json("body", OWNERS_SCHEMA)["owners"]).alias("owner_address")
    )
    return listed.where(F.col("owner_address").isNotNull()).distinct()


def contract_owner_snapshot(owner_pages: DataFrame, run: dt.date, run_time: dt.datetime) -> DataFrame:
    """Every owner of every fetched contract in one run, stamped with the run time."""
    return owners_of_run(owner_pages, run).select("contract", "owner_address", F.lit(run_time).alias("data_created_at"))


def collection_owner_counts(owner_pages: DataFrame) -> DataFrame:
    """Per contract and run: reached pages, listed and distinct owners,
    completeness. A fetch without a first page has zeros."""
    pages = reached_pages(owner_pages, "contract", "owners")
    listed = pages.select(
        "run_date", "key", "page_no", "stop_reason",
        F.when(F.col("status") == 200, F.from_json("body", OWNERS_SCHEMA)["owners"]).alias("owners"),
    )
    per_fetch = listed.groupBy("run_date", "key").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.coalesce(F.sum(F.size(F.coalesce("owners", F.array().cast("array<string>")))), F.lit(0)).cast("bigint").alias("listed"),
        F.max(F.when(F.col("stop_reason").isNotNull(), F.col("stop_reason") == "end")).alias("complete"),
    )
    distinct_owners = (
        listed.select("run_date", "key", F.explode("owners").alias("o"))
        .where(F.col("o").isNotNull())
        .groupBy("run_date", "key")
        .agg(F.count_distinct("o").alias("owners"))
    )
    fetches = owner_pages.select(utc_date("fetched_at").alias("run_date"), F.col("contract").alias("key")).distinct()
    counted = fetches.join(per_fetch, ["run_date", "key"], "left").join(distinct_owners, ["run_date", "key"], "left")
    return counted.select(
        "run_date",
        F.col("key").alias("contract"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("listed", F.lit(0).cast("bigint")).alias("listed"),
        F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
    )


def ended_fetches(chains: DataFrame) -> DataFrame:
    """(run_date, owner_address) of fetches whose chain (``holdings_chains``)
    reached a 200 page and stopped with 'end'."""
    return chains.groupBy("run_date", F.col("key").alias("owner_address")).agg(
        F.max(F.col("status") == 200).alias("_any_ok"), F.max(F.col("stop_reason") == "end").alias("_ended")
    ).where("_any_ok AND _ended").select("run_date", "owner_address")


def holdings_snapshot_diff(holding_pages: DataFrame, r1: dt.date, r2: dt.date) -> DataFrame:
    """Collections each cleanly fetched wallet gained or lost between two
    runs. Only the two runs' pages are read, and their chains are followed
    once for both the clean-fetch check and the items."""
    scoped = runs_only(holding_pages, [r1, r2])
    chains = holdings_chains(scoped)
    ok = ended_fetches(chains)
    both = (
        ok.where(F.col("run_date") == F.lit(r1)).select("owner_address")
        .join(ok.where(F.col("run_date") == F.lit(r2)).select("owner_address"), "owner_address")
    )
    items = owner_collection_items(scoped, chains)
    sets = items.where(F.col("contract_address").isNotNull()).groupBy("owner_address", "contract_address").agg(
        F.max(F.col("run_date") == F.lit(r1)).alias("in1"), F.max(F.col("run_date") == F.lit(r2)).alias("in2")
    )
    changed = sets.join(both, "owner_address", "left_semi").where(F.col("in1") != F.col("in2"))
    return changed.select(
        "owner_address", "contract_address", F.when(F.col("in2"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def spam_share_by_wallet(items: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per fetch with a reached 200 page: items, spam items and their share.

    ``fetched`` lists (run_date, owner_address) of fetches that reached a 200
    page, so wallets with an empty collection list still get a row.
    """
    per = items.groupBy("run_date", "owner_address").agg(
        F.count(F.lit(1)).alias("collections"),
        F.count_if(F.col("is_spam")).alias("spam"),
        F.count_if(F.col("is_spam").isNull()).alias("unknown"),
    )
    j = fetched.join(per, ["run_date", "owner_address"], "left")
    n = F.coalesce("collections", F.lit(0)).cast("bigint")
    return j.select(
        "run_date", "owner_address",
        n.alias("collections"),
        F.coalesce("spam", F.lit(0)).cast("bigint").alias("spam"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.when(n > 0, F.coalesce("spam", F.lit(0)).cast("double") / n.cast("double")).alias("spam_share"),
    )


def fetches_with_page(chains: DataFrame) -> DataFrame:
    """(run_date, owner_address) of fetches whose chain (``holdings_chains``)
    reached at least one 200 page."""
    return chains.where(F.col("status") == 200).select("run_date", F.col("key").alias("owner_address")).distinct()


def holdings_floor_value(items: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per fetch: balance x floor price summed over priced, non-spam items."""
    floor = coerce_numeric(F.get_json_object("opensea_floor_price", "$.floorPrice"))
    v = items.select(
        "run_date", "owner_address", "is_spam",
        (F.col("total_balance") * floor).alias("value"),
    )
    not_spam = F.coalesce(F.col("is_spam"), F.lit(False)) == F.lit(False)
    counted = not_spam & F.col("value").isNotNull()
    per = v.groupBy("run_date", "owner_address").agg(
        F.count_if(counted).alias("valued_items"),
        F.sum(F.when(counted, F.col("value"))).alias("floor_value"),
        F.count_if(not_spam & ~counted).alias("unpriced_items"),
    )
    j = fetched.join(per, ["run_date", "owner_address"], "left")
    return j.select(
        "run_date", "owner_address",
        F.coalesce("valued_items", F.lit(0)).cast("bigint").alias("valued_items"),
        F.coalesce("floor_value", F.lit(0.0)).alias("floor_value"),
        F.coalesce("unpriced_items", F.lit(0)).cast("bigint").alias("unpriced_items"),
    )


def whale_collection_popularity(items: DataFrame, whale_wallets: DataFrame) -> DataFrame:
    """Per collection: whale wallets holding it, spam flags, summed balances."""
    held = items.join(whale_wallets.select(F.col("address").alias("owner_address")).distinct(), "owner_address", "left_semi")
    held = held.where(F.col("contract_address").isNotNull())
    return held.groupBy("contract_address").agg(
        F.min(F.struct("owner_address", "page_no", "item_no", "collection_name")).alias("_first"),
        F.count_distinct("owner_address").alias("whales"),
        F.count_distinct(F.when(F.col("is_spam"), F.col("owner_address"))).alias("spam_whales"),
        F.sum("total_balance").alias("total_balance"),
    ).select(
        "contract_address", F.col("_first.collection_name").alias("collection_name"), "whales", "spam_whales", "total_balance"
    )


def whale_owner_share(owners: DataFrame, whale_wallets: DataFrame) -> DataFrame:
    """Per contract: owners, owners that were whales, and their share."""
    w = whale_wallets.select(F.col("address").alias("_w")).distinct()
    j = owners.join(w, owners["owner_address"] == w["_w"], "left")
    per = j.groupBy("contract").agg(
        F.count(F.lit(1)).alias("owners"), F.count_if(F.col("_w").isNotNull()).alias("whale_owners")
    )
    return per.withColumn("whale_share", F.col("whale_owners").cast("double") / F.col("owners").cast("double"))


def traded_vs_held(items: DataFrame, fetched: DataFrame, trades: DataFrame) -> DataFrame:
    """Per fetched wallet: held, bought, both and the two differences."""
    held = items.where(F.col("contract_address").isNotNull()).select(
        "owner_address", F.col("contract_address").alias("c")
    ).distinct().withColumn("h", F.lit(True))
    wallets = fetched.select("owner_address").distinct()
    bought = (
        trades.select(F.col("buyer").alias("owner_address"), F.col("nft_contract_address").alias("c"))
        .join(wallets, "owner_address", "left_semi")
        .distinct()
        .withColumn("b", F.lit(True))
    )
    both = held.join(bought, ["owner_address", "c"], "full")
    per = both.groupBy("owner_address").agg(
        F.count_if(F.col("h").isNotNull()).alias("held"),
        F.count_if(F.col("b").isNotNull()).alias("bought"),
        F.count_if(F.col("h").isNotNull() & F.col("b").isNotNull()).alias("both"),
    )
    j = wallets.join(per, "owner_address", "left").select(
        "owner_address",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("held", "bought", "both")],
    )
    return j.withColumn("bought_not_held", F.col("bought") - F.col("both")).withColumn(
        "held_not_bought", F.col("held") - F.col("both")
    )

"""Market, collection, token and wallet analytics over the trade warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.columns import month_start, utc_date
from nftlens.operators.ranking import group_previous, group_running_max, group_running_share
from nftlens.schemas import NFT_TRADES, USD_SUM



def _address_legs(trades: DataFrame, *cols: str) -> DataFrame:
    """Two rows per trade, one per side: ``cols`` plus address and is_buy."""
    keep = [F.col(c) for c in cols]
    return trades.select(
        *keep,
        F.inline(F.array(
            F.struct(F.col("buyer").alias("address"), F.lit(True).alias("is_buy")),
            F.struct(F.col("seller").alias("address"), F.lit(False).alias("is_buy")),
        )),
    )


def collection_daily_volume(trades: DataFrame) -> DataFrame:
    """Per day and collection: trades, items, USD, distinct buyers and sellers."""
    return trades.groupBy(utc_date("block_time").alias("date"), "nft_contract_address").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("number_of_items").cast("bigint").alias("items"),
        F.sum("amount_usd").cast(USD_SUM).alias("usd_volume"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("seller").alias("sellers"),
    )


def market_daily_summary(trades: DataFrame) -> DataFrame:
    """Per day, marketplace and chain: trades, USD, bundles, distinct wallets.

    Trade-level sums come from the buy leg only, so one pass over the legs
    yields both the sums and the distinct wallet count.
    """
    t = trades.select(
        utc_date("block_time").alias("date"), "market", "blockchain", "amount_usd", "trade_type", "buyer", "seller"
    )
    legs = _address_legs(t, "date", "market", "blockchain", "amount_usd", "trade_type")
    buy = F.col("is_buy")
    return legs.groupBy("date", "market", "blockchain").agg(
        F.count_if(buy).alias("trades"),
        F.sum(F.when(buy, F.col("amount_usd"))).cast(USD_SUM).alias("usd_volume"),
        F.count_if(buy & (F.col("trade_type") == "Bundle Trade")).alias("bundle_trades"),
        F.count_distinct("address").alias("wallets"),
    )


def token_last_sale(trades: DataFrame) -> DataFrame:
    """Latest sale per token and its number of sales.

    ``max`` over a struct ordered (time, usd, buyer, seller) picks the latest
    trade with the documented tie-breaks in one partial-aggregating pass.
    """
    latest = F.max(F.struct("block_time", "amount_usd", "buyer", "seller", "currency_symbol"))
    agg = trades.groupBy("nft_contract_address", "token_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("sales"))
    return agg.select(
        "nft_contract_address",
        "token_id",
        F.col("_l.block_time").alias("last_time"),
        F.col("_l.amount_usd").alias("last_usd"),
        F.col("_l.currency_symbol").alias("currency_symbol"),
        F.col("_l.buyer").alias("buyer"),
        F.col("_l.seller").alias("seller"),
        "sales",
    )


def token_flip_profit(trades: DataFrame) -> DataFrame:
    """Each resale compared with the seller's latest earlier purchase.

    Purchases and sales of one wallet and token are merged into one ordered
    stream; a running ``max(struct(time, usd))`` over earlier purchases gives
    the matching purchase. Sales sort before purchases at the same instant,
    so only strictly earlier purchases are seen.
    """
    single = trades.where(F.col("number_of_items") == 1).select(
        "nft_contract_address", "token_id", "block_time", "amount_usd", "buyer", "seller"
    )
    events = single.select(
        "nft_contract_address", "token_id", "block_time", "amount_usd",
        F.inline(F.array(
            F.struct(F.col("buyer").alias("wallet"), F.lit(1).alias("kind"), F.lit(False).alias("self_sale")),
            F.struct(F.col("seller").alias("wallet"), F.lit(0).alias("kind"), (F.col("buyer") == F.col("seller")).alias("self_sale")),
        )),
    )
    purchase = F.when(F.col("kind") == 1, F.struct(F.col("block_time").alias("t"), F.col("amount_usd").alias("usd")))
    # A running max spread over many tasks: one wallet flipping one token
    # very often is still handled by many tasks.
    seen = group_running_max(events, ["nft_contract_address", "token_id", "wallet"], ["block_time", "kind"], purchase, "_p")
    sales = seen.where((F.col("kind") == 0) & ~F.col("self_sale") & F.col("_p").isNotNull())
    return sales.select(
        "nft_contract_address",
        "token_id",
        F.col("wallet").alias("seller"),
        F.col("_p.t").alias("bought_time"),
        F.col("block_time").alias("sold_time"),
        F.col("_p.usd").alias("bought_usd"),
        F.col("amount_usd").alias("sold_usd"),
        (F.col("amount_usd") - F.col("_p.usd")).cast("decimal(29,8)").alias("profit_usd"),
        F.datediff(utc_date("block_time"), utc_date(F.col("_p.t"))).alias("held_days"),
    )


def nearest_rank_values(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: dict[str, float], copied: tuple[str, Column] | None = None
) -> DataFrame:
    """Exact nearest-rank quantiles per group, plus n, min and max.

    The q-quantile is the value at 1-based position ceil(q * n) of the
    sorted group. Rows first collapse to (group, value, copies), so repeated
    prices cost one row; a distributed running sum of copies then gives the
    position range [cum - copies + 1, cum] each value covers. Even a group
    holding a large share of the rows is spread over many tasks. ``copied``
    names one more group column and an array of its values, made of other
    columns, for rows that count in several groups.
    """
    known = df.dropna(subset=list(group_cols))
    groups = list(group_cols) + ([copied[0]] if copied else [])
    if copied:
        known = known.withColumn("_in", copied[1])
    counts = known.groupBy(*group_cols, value, *(["_in"] if copied else [])).agg(F.count(F.lit(1)).alias("_c"))
    cum = group_running_share(counts, group_cols, [value], "_c", "_cum", "n", (copied[0], F.col("_in")) if copied else None)

    def covers(q):
        k = F.ceil(F.lit(q) * F.col("n"))
        return (F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))

    picks = [F.max(F.when(covers(q), F.col(value))).alias(name) for name, q in quantiles.items()]
    return cum.groupBy(*groups).agg(F.max("n").alias("n"), F.min(value).alias("min"), *picks, F.max(value).alias("max"))


def collection_price_percentiles(trades: DataFrame) -> DataFrame:
    """Exact monthly median and 90th percentile of single-item USD prices."""
    single = trades.where(F.col("number_of_items") == 1).select(
        month_start("block_time").alias("month"), "nft_contract_address", "amount_usd"
    )
    q = nearest_rank_values(single, ["month", "nft_contract_address"], "amount_usd", {"p50_usd": 0.5, "p90_usd": 0.9})
    return q.select(
        "month", "nft_contract_address", "n",
        F.col("min").alias("min_usd"), "p50_usd", "p90_usd", F.col("max").alias("max_usd"),
    )


def price_outlier_trades(trades: DataFrame, min_trades: int = 5, factor: int = 10) -> DataFrame:
    """Single-item trades priced above factor x or below 1/factor of the
    collection's nearest-rank median that day."""
    single = trades.where(F.col("number_of_items") == 1).withColumn("date", utc_date("block_time"))
    med = nearest_rank_values(
        single.select("date", "nft_contract_address", "amount_usd"),
        ["date", "nft_contract_address"], "amount_usd", {"m": 0.5},
    ).where((F.col("n") >= min_trades) & (F.col("m") != 0)).select("date", "nft_contract_address", "m")
    j = single.join(med, ["date", "nft_contract_address"])
    out = j.where((F.col("amount_usd") > F.col("m") * factor) | (F.col("amount_usd") < F.col("m") / factor))
    return out.select(
        "block_time", "nft_contract_address", "token_id", "buyer", "seller", "amount_usd",
        F.col("m").alias("day_median"),
        (F.col("amount_usd").cast("double") / F.col("m").cast("double")).alias("ratio"),
    )


def wallet_activity_summary(trades: DataFrame) -> DataFrame:
    """One profile row per wallet over the whole history.

    Each distinct count has an aggregation of its own. In a common one, a task
    would keep the sums beside every wallet's collections and days in memory.
    """
    t = trades.select("block_time", "amount_usd", "nft_contract_address", "buyer", "seller")
    legs = _address_legs(t, "block_time", "amount_usd", "nft_contract_address")
    buy, sell = F.col("is_buy"), ~F.col("is_buy")
    profile = legs.groupBy("address").agg(
        F.min("block_time").alias("first_trade"),
        F.max("block_time").alias("last_trade"),
        F.count_if(buy).alias("buys"),
        F.count_if(sell).alias("sells"),
        F.coalesce(F.sum(F.when(buy, F.col("amount_usd"))), F.lit(0).cast(USD_SUM)).cast(USD_SUM).alias("bought_usd"),
        F.coalesce(F.sum(F.when(sell, F.col("amount_usd"))), F.lit(0).cast(USD_SUM)).cast(USD_SUM).alias("sold_usd"),
    )
    for name, value in {"collections": F.col("nft_contract_address"), "active_days": utc_date("block_time")}.items():
        counted = legs.groupBy(F.col("address").alias("_wallet")).agg(F.count_distinct(value).alias(name))
        profile = profile.join(counted, F.col("address").eqNullSafe(F.col("_wallet"))).drop("_wallet")
    return profile


def new_wallets_daily(trades: DataFrame) -> DataFrame:
    """Per day: active wallets, first-time wallets and the running total."""
    legs = _address_legs(trades.select(utc_date("block_time").alias("date"), "buyer", "seller"), "date")
    active_pairs = legs.select("date", "address").distinct()
    active = active_pairs.groupBy("date").agg(F.count(F.lit(1)).alias("active"))
    first = active_pairs.groupBy("address").agg(F.min("date").alias("date")).groupBy("date").agg(F.count(F.lit(1)).alias("new"))
    # One row per calendar day: the running sum is over a calendar-bounded table.
    days = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = active.join(first, "date", "left").withColumn("new", F.coalesce("new", F.lit(0)).cast("bigint"))
    return j.withColumn("cumulative", F.sum("new").over(days).cast("bigint")).select("date", "active", "new", "cumulative")


def market_concentration_daily(trades: DataFrame) -> DataFrame:
    """Per day: number of collections, top collection, its share and the HHI."""
    per = trades.groupBy(utc_date("block_time").alias("date"), "nft_contract_address").agg(
        F.sum("amount_usd").cast(USD_SUM).alias("coll_usd")
    )
    day = per.groupBy("date").agg(
        F.sum("coll_usd").cast(USD_SUM).alias("day_usd"),
        F.count(F.lit(1)).alias("collections"),
        F.min(F.struct((-F.col("coll_usd")).alias("neg_usd"), F.col("nft_contract_address").alias("c"))).alias("_top"),
    ).where(F.col("day_usd") > 0)
    # One row per day joins back: a calendar-bounded table.
    share = per.join(day.select("date", "day_usd"), "date").select(
        "date", ((F.col("coll_usd").cast("double") / F.col("day_usd").cast("double")) ** 2).alias("s2")
    )
    hhi = share.groupBy("date").agg(F.sum("s2").alias("hhi"))
    return day.join(hhi, "date").select(
        "date",
        F.col("collections").cast("bigint"),
        F.col("_top.c").alias("top_contract"),
        ((-F.col("_top.neg_usd")).cast("double") / F.col("day_usd").cast("double")).alias("top_share"),
        "hhi",
    )


def batch_duplication_report(trades: DataFrame) -> DataFrame:
    """Per loaded batch: rows, distinct rows and copy counts of repeated rows."""
    cols = [f.name for f in NFT_TRADES.fields]
    copies = trades.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    return copies.groupBy("batch_id").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("c").cast("bigint").alias("max_copies"),
        F.min("c").cast("bigint").alias("min_copies"),
        F.bool_and(F.col("c") % 2 == 0).alias("loaded_twice"),
    )


def late_arrival_report(trades: DataFrame) -> DataFrame:
    """Rows and USD by delivery day and days between block date and delivery."""
    delivery = F.to_date(F.substring_index("batch_id", "/", 1))
    t = trades.select(delivery.alias("delivery_day"), utc_date("block_time").alias("_d"), "amount_usd")
    return t.groupBy("delivery_day", F.datediff("delivery_day", "_d").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_usd").cast(USD_SUM).alias("usd_volume")
    )


def trade_lineage_graph(trades: DataFrame) -> DataFrame:
    """Per token: hops, first seller, last buyer, broken links, wallets, price change."""
    order = ["block_time", "buyer", "seller", "amount_usd"]
    single = trades.where(F.col("number_of_items") == 1).select("nft_contract_address", "token_id", *order)
    # The previous owner comes from the distributed numbering, so one busy
    # token is not chained by a single task.
    linked = group_previous(single, ["nft_contract_address", "token_id"], order, ["buyer"], prefix="_prev_")
    broken = F.col("_prev_buyer").isNotNull() & (F.col("_prev_buyer") != F.col("seller"))
    agg = linked.groupBy("nft_contract_address", "token_id").agg(
        F.count(F.lit(1)).alias("hops"),
        F.min(F.struct(*order)).alias("_first"),
        F.max(F.struct(*order)).alias("_last"),
        F.count_if(broken).alias("broken_links"),
    )
    wallets = (
        _address_legs(single, "nft_contract_address", "token_id")
        .groupBy("nft_contract_address", "token_id")
        .agg(F.count_distinct("address").alias("wallets"))
    )
    return agg.join(wallets, ["nft_contract_address", "token_id"]).select(
        "nft_contract_address", "token_id", "hops",
        F.col("_first.seller").alias("first_seller"),
        F.col("_last.buyer").alias("last_buyer"),
        "broken_links", "wallets",
        (F.col("_last.amount_usd") - F.col("_first.amount_usd")).cast("decimal(29,8)").alias("price_change_usd"),
    )

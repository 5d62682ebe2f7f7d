"""Wash-trade detection: month windows, wallet-pair counts, blacklist merge.

A wash pair is an unordered wallet pair that traded the same token of the
same contract at least twice inside one calendar month. Direction, price,
market and chain are ignored. The month job only runs when the month has an
anchor trade stamped exactly at 00:00:00 UTC on its first day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.columns import MICROS_PER_DAY, canonical_pair, is_utc_midnight, month_start, utc_date, utc_day_bounds
from nftlens.operators.ranking import group_previous
from nftlens.schemas import USD_SUM

PAIR_KEYS = ["nft_contract_address", "token_id", "participant1", "participant2"]


def _last_day_of_month(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def trades_in_months(trades: DataFrame, month: dt.date | None) -> DataFrame:
    """Trades of one calendar month (literal bounds reach the scan), or all."""
    if month is None:
        return trades
    lo, hi = utc_day_bounds(month, _last_day_of_month(month))
    return trades.where((F.col("block_time") >= F.lit(lo)) & (F.col("block_time") < F.lit(hi)))


def month_window(trades: DataFrame) -> DataFrame:
    """Per calendar month with trades: anchor flag, window bounds, trade count."""
    m = month_start("block_time")
    anchored = is_utc_midnight("block_time") & (utc_date("block_time") == m)
    per_month = trades.groupBy(m.alias("month")).agg(
        F.max(anchored).alias("has_anchor"), F.count(F.lit(1)).alias("trades")
    )
    return per_month.select(
        "month",
        "has_anchor",
        F.when(F.col("has_anchor"), F.col("month")).alias("start_date"),
        F.when(F.col("has_anchor"), F.last_day("month")).alias("end_date"),
        "trades",
    )


def anchored_windows(trades: DataFrame, month: dt.date | None = None, require_anchor: bool = True) -> DataFrame:
    """(start_date, end_date) of months whose wash window exists."""
    w = month_window(trades_in_months(trades, month))
    if require_anchor:
        w = w.where("has_anchor")
    return w.select(F.col("month").alias("start_date"), F.last_day("month").alias("end_date"))


def with_pair(trades: DataFrame) -> DataFrame:
    """Add participant1 <= participant2 (byte order) from buyer and seller."""
    p1, p2 = canonical_pair("buyer", "seller")
    return trades.withColumn("participant1", p1).withColumn("participant2", p2)


def pair_trade_counts(trades: DataFrame) -> DataFrame:
    """Trades and USD per month, contract, token and unordered pair."""
    return (
        with_pair(trades)
        .groupBy(month_start("block_time").alias("month"), *PAIR_KEYS)
        .agg(F.count(F.lit(1)).alias("trade_count"), F.sum("amount_usd").cast(USD_SUM).alias("usd_volume"))
    )


def trades_in_window(trades: DataFrame, windows: DataFrame) -> DataFrame:
    """Trades whose UTC date lies in [start_date, end_date] of a window.

    Windows here are whole calendar months, so the range condition becomes an
    equi-join on the month start plus the date bounds. The window table has
    one row per month, a calendar bound, so it is broadcast.
    """
    t = trades.withColumn("_month", month_start("block_time")).withColumn("_d", utc_date("block_time"))
    w = F.broadcast(windows.withColumn("_month", F.trunc("start_date", "month")))
    j = t.join(w, "_month").where((F.col("_d") >= F.col("start_date")) & (F.col("_d") <= F.col("end_date")))
    return j.drop("_month", "_d")


def wash_pairs(
    trades: DataFrame, month: dt.date | None = None, min_trades: int = 2, require_anchor: bool = True
) -> DataFrame:
    """Wash pairs of one month (or of every month when ``month`` is None)."""
    scoped = trades_in_months(trades, month)
    windows = anchored_windows(scoped, None, require_anchor)
    return (
        with_pair(trades_in_window(scoped, windows))
        .groupBy("start_date", "end_date", *PAIR_KEYS)
        .agg(F.count(F.lit(1)).alias("trade_count"))
        .where(F.col("trade_count") >= min_trades)
    )


def pair_participants(pairs: DataFrame) -> DataFrame:
    """Two (start_date, participant) rows per wash pair."""
    return pairs.select("start_date", F.explode(F.array("participant1", "participant2")).alias("participant"))


def wallet_first_flagged(participants: DataFrame) -> DataFrame:
    """One row per participant with its earliest month as written_date."""
    return participants.groupBy("participant").agg(F.min("start_date").alias("written_date"))


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Existing rows plus incoming rows whose key is new; existing rows win."""
    new = incoming.join(existing.select(*keys), keys, "left_anti")
    return existing.unionByName(new)


def merge_blacklist(blacklist: DataFrame, pairs: DataFrame) -> DataFrame:
    """Blacklist after adding the participants of wash pairs."""
    flagged = wallet_first_flagged(pair_participants(pairs))
    return insert_if_absent(blacklist.select("participant", "written_date"), flagged, ["participant"])


def wash_wallets_monthly(pairs: DataFrame) -> DataFrame:
    """Per month and wallet: wash pairs it is in and their trades."""
    part = pairs.select(
        "start_date", "trade_count", F.explode(F.array_distinct(F.array("participant1", "participant2"))).alias("wallet")
    )
    return part.groupBy("start_date", "wallet").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("trade_count").cast("bigint").alias("trades")
    )


def self_trades(trades: DataFrame) -> DataFrame:
    """Per month and wallet: self-trades, distinct tokens and USD volume."""
    own = trades.where(F.col("buyer") == F.col("seller"))
    return own.groupBy(month_start("block_time").alias("month"), F.col("buyer").alias("wallet")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("nft_contract_address", "token_id").alias("tokens"),
        F.sum("amount_usd").cast(USD_SUM).alias("usd_volume"),
    )


def wash_volume_share(trades: DataFrame, min_trades: int = 2) -> DataFrame:
    """Per month and collection: volume and the part on wash pairs.

    Two aggregations and no join: pair groups first, then their sums per
    collection, split by whether the group reached the threshold.
    """
    groups = pair_trade_counts(trades)
    wash = F.col("trade_count") >= min_trades
    zero = F.lit(0).cast(USD_SUM)
    agg = groups.groupBy("month", "nft_contract_address").agg(
        F.sum("trade_count").cast("bigint").alias("trades"),
        F.sum("usd_volume").cast(USD_SUM).alias("usd_volume"),
        F.sum(F.when(wash, F.col("trade_count")).otherwise(0)).cast("bigint").alias("wash_trades"),
        F.coalesce(F.sum(F.when(wash, F.col("usd_volume"))), zero).cast(USD_SUM).alias("wash_usd"),
    )
    return agg.withColumn(
        "wash_share",
        F.when(F.col("usd_volume") != 0, F.col("wash_usd").cast("double") / F.col("usd_volume").cast("double")),
    )


def blacklisted_trade_exposure(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per day and collection: all trades and those touching a blacklisted wallet.

    Two left joins against the unique participant column flag the buyer
    and seller sides without multiplying rows.
    """
    bl_b = blacklist.select(F.col("participant").alias("_pb"))
    bl_s = blacklist.select(F.col("participant").alias("_ps"))
    t = trades.select("block_time", "nft_contract_address", "amount_usd", "buyer", "seller")
    flagged = t.join(bl_b, t["buyer"] == bl_b["_pb"], "left").join(bl_s, t["seller"] == bl_s["_ps"], "left")
    exposed = F.col("_pb").isNotNull() | F.col("_ps").isNotNull()
    zero = F.lit(0).cast(USD_SUM)
    return flagged.groupBy(utc_date("block_time").alias("date"), "nft_contract_address").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("amount_usd").cast(USD_SUM).alias("usd_volume"),
        F.count_if(exposed).alias("exposed_trades"),
        F.coalesce(F.sum(F.when(exposed, F.col("amount_usd"))), zero).cast(USD_SUM).alias("exposed_usd"),
    )


def round_trip_trades(trades: DataFrame, max_days: int = 30) -> DataFrame:
    """Trades that send a token straight back to the wallet it came from.

    Each token's trades are ordered by (block_time, buyer, seller,
    amount_usd); a round trip is a trade whose previous trade had the two
    wallets the other way round, within ``max_days``.
    """
    order = ["block_time", "buyer", "seller", "amount_usd"]
    # One busy token must not land in one task: the previous trade comes from
    # the distributed numbering, not from a window over the whole token.
    t = group_previous(
        trades.select("nft_contract_address", "token_id", *order),
        ["nft_contract_address", "token_id"], order, order, prefix="_p",
    ).withColumnsRenamed({"_pbuyer": "_pb", "_pseller": "_ps", "_pblock_time": "_pt", "_pamount_usd": "_pu"})
    hit = (
        (F.col("_ps") == F.col("buyer"))
        & (F.col("_pb") == F.col("seller"))
        & (F.col("buyer") != F.col("seller"))
        & (F.unix_micros("block_time") - F.unix_micros("_pt") <= F.lit(max_days * MICROS_PER_DAY))
    )
    gap_hours = (F.unix_micros("block_time") - F.unix_micros("_pt")).cast("double") / 3.6e9
    return t.where(hit).select(
        "nft_contract_address",
        "token_id",
        F.col("_ps").alias("wallet_a"),
        F.col("_pb").alias("wallet_b"),
        F.col("_pt").alias("first_time"),
        F.col("block_time").alias("second_time"),
        F.col("_pu").alias("first_usd"),
        F.col("amount_usd").alias("second_usd"),
        gap_hours.alias("gap_hours"),
    )


def three_wallet_rings(trades: DataFrame) -> DataFrame:
    """Rings a -> b -> c -> a of three distinct wallets on one token in one month.

    Directed edges (seller -> buyer) are first reduced to one row per month,
    token and wallet pair with its trade count, so the triangle joins work on
    distinct edges. Each ring is reported once, rotated to start at its
    smallest wallet.
    """
    keys = ["month", "nft_contract_address", "token_id"]
    edges = (
        trades.where(F.col("buyer") != F.col("seller"))
        .groupBy(month_start("block_time").alias("month"), "nft_contract_address", "token_id",
                 F.col("seller").alias("src"), F.col("buyer").alias("dst"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ab = edges.select(*keys, F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("n_ab"))
    bc = edges.select(*keys, F.col("src").alias("b"), F.col("dst").alias("c"), F.col("n").alias("n_bc"))
    ca = edges.select(*keys, F.col("src").alias("c"), F.col("dst").alias("a"), F.col("n").alias("n_ca"))
    # Only walks starting at their smallest wallet are kept, so a < b and a < c.
    ab = ab.where(F.col("a") < F.col("b"))
    path = ab.join(bc, keys + ["b"]).where((F.col("c") > F.col("a")) & (F.col("c") != F.col("b")))
    ring = path.join(ca, keys + ["c", "a"])
    return ring.select(
        *keys,
        F.col("a").alias("wallet_a"),
        F.col("b").alias("wallet_b"),
        F.col("c").alias("wallet_c"),
        (F.col("n_ab") + F.col("n_bc") + F.col("n_ca")).cast("bigint").alias("trades"),
    )


def blacklist_growth_monthly(trades: DataFrame, blacklist: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per flagging month: wallets the month job newly blacklists (first
    flagged that month and absent from the given blacklist), how many of
    them trade again in a later month, and those later trades.

    Trades are first reduced to (wallet, month, trades), which absorbs a
    busy wallet in partial aggregation before the join with the new wallets.
    A self-trade counts once for its wallet.
    """
    flagged = wallet_first_flagged(pair_participants(pairs))
    new = flagged.join(blacklist.select("participant"), "participant", "left_anti")
    activity = (
        trades.select(month_start("block_time").alias("month"),
                      F.explode(F.array_distinct(F.array("buyer", "seller"))).alias("participant"))
        .groupBy("participant", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = (
        new.join(activity, "participant")
        .where(F.col("month") > F.col("written_date"))
        .groupBy("written_date", "participant")
        .agg(F.sum("n").alias("n"))
        .groupBy("written_date")
        .agg(F.count(F.lit(1)).alias("traded_later"), F.sum("n").cast("bigint").alias("later_trades"))
    )
    counts = new.groupBy("written_date").agg(F.count(F.lit(1)).alias("new_wallets"))
    return counts.join(later, "written_date", "left").select(
        F.col("written_date").alias("month"),
        "new_wallets",
        F.coalesce("traded_later", F.lit(0)).cast("bigint").alias("traded_later"),
        F.coalesce("later_trades", F.lit(0)).cast("bigint").alias("later_trades"),
    )

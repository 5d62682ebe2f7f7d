"""Per-wallet daily flow, blacklist exclusion, ranks and whale selections.

The flow of a wallet on a day is what it bought and sold in USD. It is built
from one scan of the trades: each trade yields a buy leg and a sell leg
(``inline``), and one ``groupBy(date, address)`` sums both sides. Partial
aggregation runs before the shuffle, so a wallet present in a large share of
trades costs one row per map task, not one per trade.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.functions.columns import utc_date, utc_day_bounds
from nftlens.operators.ranking import group_running_sums, top_ranked, top_rows
from nftlens.schemas import USD, USD_SUM
from nftlens.session import checkpoint_dir, stored


# Operand type of a difference of two sums: one digit narrower than the sums,
# so the difference keeps all eight decimals instead of being rounded to seven.
NET_OPERAND = T.DecimalType(37, 8)


RANKS = {
    "sold_rank": [("total_sold_amount", False), "address"],
    "bought_rank": [("total_bought_amount", False), "address"],
}


def _zero():
    return F.lit(0).cast(USD)


def trades_on_days(trades: DataFrame, first_day: dt.date, last_day: dt.date | None = None) -> DataFrame:
    """Trades whose UTC date of block_time lies in [first_day, last_day].

    The literal instant bounds reach the Parquet scan as pushed filters.
    """
    lo, hi = utc_day_bounds(first_day, last_day)
    return trades.where((F.col("block_time") >= F.lit(lo)) & (F.col("block_time") < F.lit(hi)))


def trades_since(trades: DataFrame, first_day: dt.date) -> DataFrame:
    """Trades on ``first_day`` (UTC) or later, as a pushed scan filter."""
    lo, _hi = utc_day_bounds(first_day)
    return trades.where(F.col("block_time") >= F.lit(lo))


def trades_before(trades: DataFrame, day: dt.date) -> DataFrame:
    """Trades before ``day`` (UTC), as a pushed scan filter."""
    return trades.where(F.col("block_time") < F.lit(utc_day_bounds(day)[0]))


def trade_legs(trades: DataFrame, grain: str = "day") -> DataFrame:
    """Buy and sell leg of every trade: (date, address, bought, sold).

    ``grain='day'`` keys legs by UTC date; ``grain='instant'`` by the exact
    block_time, the literal per-timestamp grouping.
    """
    key = utc_date("block_time") if grain == "day" else F.col("block_time")
    return trades.select(
        key.alias("date"),
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("address"), F.col("amount_usd").alias("bought"), _zero().alias("sold")),
                F.struct(F.col("seller").alias("address"), _zero().alias("bought"), F.col("amount_usd").alias("sold")),
            )
        ),
    )


def wallet_daily_flow(trades: DataFrame, grain: str = "day") -> DataFrame:
    """USD bought and sold per (date, address); self-trades count on both sides."""
    return (
        trade_legs(trades, grain)
        .groupBy("date", "address")
        .agg(
            F.sum("bought").cast(USD_SUM).alias("total_bought_amount"),
            F.sum("sold").cast(USD_SUM).alias("total_sold_amount"),
        )
    )


def buyer_totals(trades: DataFrame) -> DataFrame:
    """total_bought_amount per (date, buyer)."""
    return trades.groupBy(utc_date("block_time").alias("date"), F.col("buyer").alias("address")).agg(
        F.sum("amount_usd").cast(USD_SUM).alias("total_bought_amount")
    )


def seller_totals(trades: DataFrame) -> DataFrame:
    """total_sold_amount per (date, seller)."""
    return trades.groupBy(utc_date("block_time").alias("date"), F.col("seller").alias("address")).agg(
        F.sum("amount_usd").cast(USD_SUM).alias("total_sold_amount")
    )


def wallet_daily_flow_joined(trades: DataFrame) -> DataFrame:
    """The same flow as a full outer join of buyer and seller totals.

    Kept as the textbook form; ``wallet_daily_flow`` scans trades once and
    is the one the jobs use.
    """
    zero = F.lit(0).cast(USD_SUM)
    return buyer_totals(trades).join(seller_totals(trades), ["date", "address"], "full").select(
        "date",
        "address",
        F.coalesce("total_bought_amount", zero).alias("total_bought_amount"),
        F.coalesce("total_sold_amount", zero).alias("total_sold_amount"),
    )


def exclude_blacklisted(flow: DataFrame, blacklist: DataFrame, column: str = "address") -> DataFrame:
    """Drop rows whose address equals any blacklist participant (any date).

    A left anti join on exact strings. Spark broadcasts the blacklist while
    its runtime size is under the broadcast threshold and shuffles both
    sides once it grows past it. Participants are never NULL (the merge
    never writes one), so this equals SQL ``NOT IN``.
    """
    participants = blacklist.select(F.col("participant"))
    return flow.join(participants, flow[column] == participants["participant"], "left_anti")


def wallet_ranks(flow: DataFrame, group: str = "date") -> DataFrame:
    """Add sold_rank and bought_rank: 1..N per group by amount descending,
    ties by address ascending (byte order). Zero amounts are ranked too."""
    return group_running_sums(flow, [group], RANKS)


def top_either_side(ranked: DataFrame, k: int = 100) -> DataFrame:
    """Rows ranked within the top k as a seller or as a buyer."""
    return ranked.where((F.col("sold_rank") <= k) | (F.col("bought_rank") <= k))


def _whale_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.select(
        F.col(date_col).alias(date_col), "address", "total_bought_amount", "total_sold_amount", "sold_rank", "bought_rank"
    )


def daily_wallet_ranks(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Full daily ranks of every non-blacklisted wallet."""
    return _whale_columns(wallet_ranks(exclude_blacklisted(wallet_daily_flow(trades), blacklist)))


def daily_whales(
    trades: DataFrame,
    blacklist: DataFrame,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    k: int = 100,
    grain: str = "day",
) -> DataFrame:
    """Top-k buyers and sellers of each day (or each instant), blacklist removed.

    With no day given, every day of the history is ranked in one job; days
    are independent groups of the ranking.
    """
    if first_day is not None:
        trades = trades_on_days(trades, first_day, last_day or first_day)
    flow = exclude_blacklisted(wallet_daily_flow(trades, grain), blacklist)
    if grain == "instant":
        # Most instants have few wallets, so nearly all rows are among the top.
        return _whale_columns(top_either_side(wallet_ranks(flow), k))
    return _whale_columns(top_ranked(stored(flow), "date", RANKS, k))


def rolling_whales(trades: DataFrame, blacklist: DataFrame, days: int = 7, k: int = 100) -> DataFrame:
    """Top-k buyers and sellers over a sliding window of ``days`` days ending
    on each date from the first to the last trade date.

    Each daily flow row is copied to the ``days`` windows that contain it
    (a fixed fan-out), then summed per window end. A wallet's rows are dealt to
    one task before, at most one per calendar day, so the copies don't move.
    """
    checkpoint_dir(trades.sparkSession)
    parts = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    daily = exclude_blacklisted(wallet_daily_flow(trades), blacklist).repartition(parts, "address").checkpoint()
    last = trades.select(F.max(utc_date("block_time"))).scalar()
    ends = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("end_date"),
        "address",
        "total_bought_amount",
        "total_sold_amount",
    ).where(F.col("end_date") <= last)
    window_flow = ends.groupBy("end_date", "address").agg(
        F.sum("total_bought_amount").cast(USD_SUM).alias("total_bought_amount"),
        F.sum("total_sold_amount").cast(USD_SUM).alias("total_sold_amount"),
    )
    return _whale_columns(top_ranked(window_flow, "end_date", RANKS, k), "end_date")


def net_accumulators(trades: DataFrame, blacklist: DataFrame, k: int = 100) -> DataFrame:
    """Each day's k wallets with the largest net USD buying."""
    flow = exclude_blacklisted(wallet_daily_flow(trades), blacklist).select(
        "date", "address", (F.col("total_bought_amount").cast(NET_OPERAND) - F.col("total_sold_amount").cast(NET_OPERAND)).cast(USD_SUM).alias("net_usd")
    )
    return top_rows(flow, ["date"], [("net_usd", False), "address"], "net_rank", k)


def whale_days(trades: DataFrame, blacklist: DataFrame, k: int = 100) -> DataFrame:
    """(date, address) of every daily whale over the whole history."""
    return daily_whales(trades, blacklist, k=k).select("date", "address")


def top_trader_lists(whales: DataFrame, since: dt.date, k: int = 100) -> DataFrame:
    """Seller and buyer address lists since a day, one row per whale day."""
    recent = whales.where(F.col("date") >= F.lit(since))
    sellers = recent.where(F.col("sold_rank") <= k).select(F.lit("seller").alias("side"), "date", "address")
    buyers = recent.where(F.col("bought_rank") <= k).select(F.lit("buyer").alias("side"), "date", "address")
    return sellers.unionByName(buyers)


def top_sellers(whales: DataFrame, since: dt.date, k: int = 100) -> DataFrame:
    """Addresses ranked <= k as sellers on a day >= since; repeats kept."""
    return whales.where((F.col("date") >= F.lit(since)) & (F.col("sold_rank") <= k)).select("address")


def top_buyers(whales: DataFrame, since: dt.date, k: int = 100) -> DataFrame:
    """Addresses ranked <= k as buyers on a day >= since; repeats kept."""
    return whales.where((F.col("date") >= F.lit(since)) & (F.col("bought_rank") <= k)).select("address")


def whale_streaks(whale_day_rows: DataFrame) -> DataFrame:
    """Longest run of consecutive whale days per wallet.

    Gaps and islands: date minus the wallet's running day number is constant
    within a run. A wallet's rows are bounded by the number of calendar days.
    """
    w = Window.partitionBy("address").orderBy("date")
    runs = whale_day_rows.select("address", "date").withColumn(
        "_island", F.date_sub("date", F.row_number().over(w))
    )
    per_run = runs.groupBy("address", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start"), F.max("date").alias("_end")
    )
    return per_run.groupBy("address").agg(
        F.sum("_len").cast("bigint").alias("whale_days"),
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start").alias("start"))).alias("_best"),
        F.max("_end").alias("last_whale_day"),
    ).select(
        "address",
        "whale_days",
        (-F.col("_best.neg_len")).cast("bigint").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
        "last_whale_day",
    )


def whale_day_summary(trades: DataFrame, whales: DataFrame) -> DataFrame:
    """Per day: total USD and the whales' share of bought and sold volume."""
    day = trades.groupBy(utc_date("block_time").alias("date")).agg(F.sum("amount_usd").cast(USD_SUM).alias("day_usd"))
    w = whales.groupBy("date").agg(
        F.count(F.lit(1)).alias("whales"),
        F.sum("total_bought_amount").cast(USD_SUM).alias("whale_bought_usd"),
        F.sum("total_sold_amount").cast(USD_SUM).alias("whale_sold_usd"),
    )
    zero = F.lit(0).cast(USD_SUM)
    j = day.join(w, "date", "left")

    def share(x):
        return F.when(F.col("day_usd") != 0, F.coalesce(F.col(x), zero).cast("double") / F.col("day_usd").cast("double"))

    return j.select(
        "date",
        "day_usd",
        F.coalesce("whales", F.lit(0)).cast("bigint").alias("whales"),
        F.coalesce("whale_bought_usd", zero).alias("whale_bought_usd"),
        F.coalesce("whale_sold_usd", zero).alias("whale_sold_usd"),
        share("whale_bought_usd").alias("bought_share"),
        share("whale_sold_usd").alias("sold_share"),
    )


def whale_counterparties(trades: DataFrame, whales: DataFrame, k: int = 5) -> DataFrame:
    """Each daily whale's k largest counterparties that day by USD traded.

    Trades are pre-aggregated per (date, wallet, counterparty) in both
    directions, then semi-joined to the whale list. The whale list holds at
    most 2k rows per day (two top-k sides), which bounds its broadcast.
    """
    legs = trades.where(F.col("buyer") != F.col("seller")).select(
        utc_date("block_time").alias("date"),
        F.inline(
            F.array(
                F.struct(F.col("buyer").alias("whale"), F.col("seller").alias("counterparty"), F.col("amount_usd").alias("usd")),
                F.struct(F.col("seller").alias("whale"), F.col("buyer").alias("counterparty"), F.col("amount_usd").alias("usd")),
            )
        ),
    )
    w = whales.select("date", F.col("address").alias("whale")).distinct()
    pairs = legs.join(w, ["date", "whale"], "left_semi").groupBy("date", "whale", "counterparty").agg(
        F.sum("usd").cast(USD_SUM).alias("usd"), F.count(F.lit(1)).alias("trades")
    )
    return top_rows(pairs, ["date", "whale"], [("usd", False), "counterparty"], "cp_rank", k)

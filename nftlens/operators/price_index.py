"""Market price index from repeat sales.

Comparing a token only with itself keeps the index still when the mix of traded
tokens changes. Every pair of successive weeks in which a token was sold says
how much its price grew between them; the index is the line of weekly levels
that fits all these growths best, in the sense of least squares.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.columns import month_start, utc_date
from nftlens.operators.wash import PAIR_KEYS, with_pair


def week_start(ts) -> Column:
    """Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week").cast("date")


def weekly_token_prices(trades: DataFrame) -> DataFrame:
    """(nft_contract_address, token_id, week, price): mean log USD price of a
    token's single-item trades that are not wash trades.

    A trade is no wash trade if it is the month's only one between its two
    wallets for that token. So one aggregation both finds and returns them.
    """
    alone = (
        with_pair(trades)
        .groupBy(month_start("block_time").alias("month"), *PAIR_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("block_time", "number_of_items", "amount_usd")).alias("t"))
        .where((F.col("n") == 1) & (F.col("t.number_of_items") == 1) & (F.col("t.amount_usd") > 0))
    )
    return alone.groupBy("nft_contract_address", "token_id", week_start("t.block_time").alias("week")).agg(
        F.avg(F.log(F.col("t.amount_usd").cast("double"))).alias("price"))


def weekly_growth(prices: DataFrame) -> DataFrame:
    """(week_from, week_to, pairs, growth): summed log growth of all tokens
    between two successive weeks with a price. A token has at most one row per
    week of the history, so its window is small."""
    by_week = Window.partitionBy("nft_contract_address", "token_id").orderBy("week")
    pairs = prices.select(F.lag("week").over(by_week).alias("week_from"), F.col("week").alias("week_to"),
                          (F.col("price") - F.lag("price").over(by_week)).alias("growth"))
    return pairs.where(F.col("week_from").isNotNull()).groupBy("week_from", "week_to").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("growth").alias("growth"))


def fitted_levels(growth: list[tuple[dt.date, dt.date, int, float]]) -> dict[dt.date, float]:
    """The level of each week that pairs link to the earliest one, whose level is 0."""
    weeks = sorted({w for row in growth for w in row[:2]})
    at = {w: i for i, w in enumerate(weeks)}
    normal, right = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for start, end, pairs, total in growth:
        a, b = at[start], at[end]
        normal[[a, b], [a, b]] += pairs
        normal[[a, b], [b, a]] -= pairs
        right[b] += total
        right[a] -= total
    linked = np.zeros(len(weeks), bool)
    linked[:1] = True
    while (more := linked | (normal[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = more
    rest = np.flatnonzero(linked)[1:]
    levels = np.linalg.solve(normal[np.ix_(rest, rest)], right[rest])
    return dict(zip(weeks[:1], [0.0])) | {weeks[i]: float(b) for i, b in zip(rest, levels)}


def market_price_index(trades: DataFrame) -> DataFrame:
    """(week, price_index, pairs), with 100 for the earliest week. Weeks that no
    chain of pairs links to it are left out."""
    # At most one row per two weeks of the calendar, however many trades there are.
    growth = [tuple(r) for r in weekly_growth(weekly_token_prices(trades)).collect()]
    rows = [(week, float(100 * np.exp(level)), sum(n for a, b, n, _ in growth if week in (a, b)))
            for week, level in fitted_levels(growth).items()]
    return trades.sparkSession.createDataFrame(rows, "week date, price_index double, pairs long")

"""Named queries: each takes (spark, root) and returns a lazy DataFrame.

``root`` is a folder of the warehouse tables (``<root>/<name>.parquet``).
Queries with a period use the defaults in ``nftlens.params``; the jobs in
this package take the period as an argument instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from nftlens.functions.columns import utc_date
from nftlens.operators import holdings as H
from nftlens.operators import market as M
from nftlens.operators import metering as MT
from nftlens.operators import wash as W
from nftlens.operators import whales as WH
from nftlens.sources import pages as PG
from nftlens.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---- feed ----------------------------------------------------------------


def quota_eligible_accounts(spark, root):
    """Feed accounts that may still be used, in the order they are tried."""
    return MT.quota_eligible(_t(spark, root).api_accounts)


def ingest_trade_feed(spark, root):
    """The trade table after loading every landed feed batch."""
    from nftlens.plans.ingest import ingested_trades

    t = _t(spark, root)
    return ingested_trades(t.nft_trades, t.feed_responses)


def refresh_marts_after_ingest(spark, root):
    """Whale rows that change when the landed feed is loaded and wash pairs, blacklist and whales follow."""
    from nftlens.plans.refresh_job import refreshed_whale_changes

    t = _t(spark, root)
    return refreshed_whale_changes(t.nft_trades, t.feed_responses, t.blacklist)


def undo_repeated_loads(spark, root):
    """The trade table with one load of every batch."""
    from nftlens.operators.repeats import undo_repeated_loads as run

    return run(_t(spark, root).nft_trades)


# ---- wash trades -----------------------------------------------------------

def month_window(spark, root):
    """The wash-trade window of every calendar month with trades."""
    return W.month_window(_t(spark, root).nft_trades)


def pair_trade_counts(spark, root):
    """Trades per month, token and unordered wallet pair."""
    return W.pair_trade_counts(_t(spark, root).nft_trades)


def wash_trades_backfill(spark, root):
    """Wash pairs of every month of the history."""
    return W.wash_pairs(_t(spark, root).nft_trades, None)


def blacklist_growth_monthly(spark, root):
    """Per month, wallets newly blacklisted and how many traded again later."""
    t = _t(spark, root)
    return W.blacklist_growth_monthly(t.nft_trades, t.blacklist, W.wash_pairs(t.nft_trades, None))


def wash_wallets_monthly(spark, root):
    """Per month, every wallet in a wash pair."""
    return W.wash_wallets_monthly(W.wash_pairs(_t(spark, root).nft_trades, None))


def self_trades(spark, root):
    """Wallets that bought from themselves, per month."""
    return W.self_trades(_t(spark, root).nft_trades)


def round_trip_trades(spark, root):
    """Tokens sold straight back within 30 days."""
    return W.round_trip_trades(_t(spark, root).nft_trades)


def three_wallet_rings(spark, root):
    """Tokens passed around a ring of three wallets within a month."""
    return W.three_wallet_rings(_t(spark, root).nft_trades)


def wash_volume_share(spark, root):
    """Per collection and month, the volume on wash pairs."""
    return W.wash_volume_share(_t(spark, root).nft_trades)


def blacklisted_trade_exposure(spark, root):
    """Per collection and day, trades touching a blacklisted wallet."""
    t = _t(spark, root)
    return W.blacklisted_trade_exposure(t.nft_trades, t.blacklist)


def blacklist_spelling_gaps(spark, root):
    """Trading wallets that differ from a blacklisted one in letter case only."""
    from nftlens.operators.blacklist import blacklist_spelling_gaps as run

    t = _t(spark, root)
    return run(t.nft_trades, t.blacklist, WH.whale_days(t.nft_trades, t.blacklist))


def blacklist_money_trail(spark, root):
    """Wallets that money of blacklisted ones can have reached."""
    from nftlens.operators.blacklist import blacklist_money_trail as run

    t = _t(spark, root)
    return run(t.nft_trades, t.blacklist)


# ---- whales ----------------------------------------------------------------


def daily_whales_backfill(spark, root):
    """Daily whales of every day of the history."""
    t = _t(spark, root)
    return WH.daily_whales(t.nft_trades, t.blacklist)


def wallet_daily_flow(spark, root):
    """USD bought and sold per day and wallet."""
    return WH.wallet_daily_flow(_t(spark, root).nft_trades)


def wallet_daily_ranks(spark, root):
    """Full daily sold and bought ranks of non-blacklisted wallets."""
    t = _t(spark, root)
    return WH.daily_wallet_ranks(t.nft_trades, t.blacklist)


def whale_streaks(spark, root):
    """Longest run of consecutive whale days per wallet."""
    t = _t(spark, root)
    return WH.whale_streaks(WH.whale_days(t.nft_trades, t.blacklist))


def rolling_7d_whales(spark, root):
    """Top buyers and sellers over a sliding seven-day window."""
    t = _t(spark, root)
    return WH.rolling_whales(t.nft_trades, t.blacklist)


def net_accumulators_daily(spark, root):
    """Each day's top net buyers."""
    t = _t(spark, root)
    return WH.net_accumulators(t.nft_trades, t.blacklist)


def whale_counterparties(spark, root):
    """Each daily whale's five largest counterparties."""
    t = _t(spark, root)
    trades = t.nft_trades
    return WH.whale_counterparties(trades, WH.daily_whales(trades, t.blacklist))


def whale_day_summary(spark, root):
    """Per day, the whales' share of volume."""
    t = _t(spark, root)
    trades = t.nft_trades
    return WH.whale_day_summary(trades, WH.daily_whales(trades, t.blacklist))


# ---- market analytics ------------------------------------------------------

def collection_daily_volume(spark, root):
    """Per collection and day: trades, items, USD, distinct buyers and sellers."""
    return M.collection_daily_volume(_t(spark, root).nft_trades)


def market_daily_summary(spark, root):
    """Per marketplace, chain and day: trades, USD, bundles, wallets."""
    return M.market_daily_summary(_t(spark, root).nft_trades)


def token_last_sale(spark, root):
    """The latest sale of every token."""
    return M.token_last_sale(_t(spark, root).nft_trades)


def token_flip_profit(spark, root):
    """Realised profit of every resale."""
    return M.token_flip_profit(_t(spark, root).nft_trades)


def collection_price_percentiles(spark, root):
    """Exact monthly median and p90 of single-item prices per collection."""
    return M.collection_price_percentiles(_t(spark, root).nft_trades)


def price_outlier_trades(spark, root):
    """Single-item trades far from their collection's daily median."""
    return M.price_outlier_trades(_t(spark, root).nft_trades)


def wallet_activity_summary(spark, root):
    """One profile row per wallet."""
    return M.wallet_activity_summary(_t(spark, root).nft_trades)


def new_wallets_daily(spark, root):
    """Per day: active, first-time and cumulative wallets."""
    return M.new_wallets_daily(_t(spark, root).nft_trades)


def market_concentration_daily(spark, root):
    """Per day: top collection share and Herfindahl index."""
    return M.market_concentration_daily(_t(spark, root).nft_trades)


def batch_duplication_report(spark, root):
    """Per loaded batch: rows, distinct rows and copy counts."""
    return M.batch_duplication_report(_t(spark, root).nft_trades)


def late_arrival_report(spark, root):
    """Rows by delivery day and lateness."""
    return M.late_arrival_report(_t(spark, root).nft_trades)


def trade_lineage_graph(spark, root):
    """Per token, its chain of owners."""
    return M.trade_lineage_graph(_t(spark, root).nft_trades)


def market_price_index(spark, root):
    """Weekly price index from repeat sales of the same tokens."""
    from nftlens.operators.price_index import market_price_index as run

    return run(_t(spark, root).nft_trades)


def whale_buy_impact(spark, root):
    """Price and trading of a collection before and after whales bought it."""
    from nftlens.operators.impact import whale_buy_impact as run

    t = _t(spark, root)
    return run(t.nft_trades, WH.daily_whales(t.nft_trades, t.blacklist))


# ---- holdings --------------------------------------------------------------

def paged_fetch_chains(spark, root):
    """Reached pages of every landed holdings fetch."""
    return PG.paged_fetch_chains(_t(spark, root).holding_pages)


def owner_collection_items(spark, root):
    """Every collection item on reached holdings pages."""
    return H.owner_collection_items(_t(spark, root).holding_pages).drop("display_nft", "contract", "image", "extra")


def fetch_failure_report(spark, root):
    """Fetches that did not end cleanly."""
    t = _t(spark, root)
    return PG.fetch_failure_report(t.holding_pages, t.owner_pages)


def spam_share_by_wallet(spark, root):
    """Per wallet and run, the share of spam collections."""
    hp = _t(spark, root).holding_pages
    chains = H.holdings_chains(hp)
    return H.spam_share_by_wallet(H.owner_collection_items(hp, chains), H.fetches_with_page(chains))


def holdings_floor_value(spark, root):
    """Per wallet and run, balances times floor prices."""
    hp = _t(spark, root).holding_pages
    chains = H.holdings_chains(hp)
    return H.holdings_floor_value(H.owner_collection_items(hp, chains), H.fetches_with_page(chains))


def collection_owner_counts(spark, root):
    """Per contract and run, listed and distinct owners."""
    return H.collection_owner_counts(_t(spark, root).owner_pages)


def holding_periods(spark, root):
    """When each wallet held each collection, over all fetch runs."""
    from nftlens.operators import history

    t = _t(spark, root)
    return history.holding_periods(history.with_earlier_runs(t.past_holding_pages, t.holding_pages))


def collection_catalog(spark, root):
    """Names, links, spam mark, floor price and trades of every collection."""
    from nftlens.operators import history

    t = _t(spark, root)
    return history.collection_catalog(t.nft_trades, history.with_earlier_runs(t.past_holding_pages, t.holding_pages))


def owner_retention(spark, root):
    """How many of a run's new owners later runs still list."""
    from nftlens.operators import history

    t = _t(spark, root)
    return history.owner_retention(history.with_earlier_runs(t.past_owner_pages, t.owner_pages))


def wallet_collection_exposure(spark, root):
    """Share of each wallet's traded volume on collections it holds, and its wash trades there."""
    from nftlens.operators import history

    t = _t(spark, root)
    return history.wallet_collection_exposure(t.nft_trades, t.holding_pages)


# ---- approximate and graph analytics -------------------------------------

def approx_distinct_traders_daily(spark, root):
    """Estimated distinct wallets per day and collection-day."""
    from nftlens.operators.approx import approx_distinct_traders_daily as run

    return run(_t(spark, root).nft_trades)


def approx_price_quantiles(spark, root):
    """Approximate monthly USD price quantiles per collection."""
    from nftlens.operators.approx import approx_price_quantiles as run

    return run(_t(spark, root).nft_trades)


def heavy_hitter_wallets(spark, root):
    """Most active wallets per month."""
    from nftlens.operators.approx import heavy_hitter_wallets as run

    return run(_t(spark, root).nft_trades)


def wallet_trade_pagerank(spark, root):
    """PageRank of every wallet in the money-flow graph."""
    from nftlens.operators.graph import wallet_trade_pagerank as run

    return run(_t(spark, root).nft_trades)


def wash_ring_components(spark, root):
    """Connected components of the wash-pair graph across all months."""
    from nftlens.operators.graph import wash_ring_components as run

    return run(W.wash_pairs(_t(spark, root).nft_trades, None))


# ---- models ----------------------------------------------------------------


def wallet_behavior_clusters(spark, root):
    """Behaviour cluster of every wallet."""
    from nftlens.operators.ml import wallet_behavior_clusters as run

    return run(_t(spark, root).nft_trades)


# ---- streaming -------------------------------------------------------------

def _path(root, name):
    from nftlens.sources.tables import table_path

    return table_path(root, name)


def streaming_collection_volume_hourly(spark, root):
    """Hourly collection volume maintained by a stream over the trades."""
    from nftlens.streaming import hourly_volume

    return hourly_volume.run_to_end(spark, _path(root, "nft_trades"))


def streaming_wash_alerts(spark, root):
    """Wash-pair alerts raised by a stream over the trades."""
    from nftlens.streaming import wash_alerts

    return wash_alerts.run_to_end(spark, _path(root, "nft_trades"))


def streaming_feed_ingest(spark, root):
    """The trade table after a stream has loaded every landed feed response."""
    from nftlens.streaming import feed_ingest

    return feed_ingest.run_to_end(spark, _path(root, "feed_responses"), _t(spark, root).nft_trades)

"""Steps that rank, link or window the trades write little more than the trades
themselves, and give the same rows as plain windows."""

import os

import pytest
from pyspark.sql import functions as F

from nftlens.operators import graph
from nftlens.operators.impact import whale_buy_impact
from nftlens.operators.market import trade_lineage_graph, wallet_activity_summary
from nftlens.operators.ml import wallet_features
from nftlens.operators.wash import round_trip_trades
from nftlens.operators.whales import daily_whales, rolling_whales, top_either_side, wallet_daily_flow, wallet_ranks
from nftlens.session import checkpoint_dir
from tests.builders import blacklist, trades


@pytest.fixture(scope="module")
def many(spark):
    """Made-up trades: 20,000 over 40 days, of 30 collections and 3,000 wallets."""
    mixed = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    wallet = lambda salt: F.concat(F.lit("0x"), F.substring(F.sha2(mixed(salt, 3000).cast("string"), 256), 1, 40))
    like = trades(spark, [("2024-03-01", "c", 1, "a", "b", 1)])
    made = spark.range(20_000).select(
        F.timestamp_seconds(1_709_251_200 + mixed(1, 40 * 86_400)).alias("block_time"), wallet(2).alias("buyer"), wallet(3).alias("seller"),
        (mixed(4, 10**7) / 100).cast("decimal(28,8)").alias("amount_usd"), F.concat(F.lit("c"), mixed(5, 30)).alias("nft_contract_address"),
        mixed(6, 50).cast("string").alias("token_id"))
    rows = like.drop(*made.columns).crossJoin(made).select(like.columns)
    return spark.createDataFrame(rows.toPandas(), like.schema)


def written(spark, run):
    """MB that a query adds to the checkpoint folder."""
    def size():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(checkpoint_dir(spark).removeprefix("file:")) for f in files)

    before = size()
    run().write.format("noop").mode("overwrite").save()
    return (size() - before) / 1e6


def test_whale_buy_impact_copies_no_price_to_disk(spark, many):
    none = blacklist(spark, [])
    whales = daily_whales(many, none).localCheckpoint()
    assert written(spark, lambda: whale_buy_impact(many, whales)) < 2


def test_rolling_whales_write_each_day_once(spark, many):
    assert written(spark, lambda: rolling_whales(many, blacklist(spark, []))) < 10


def test_daily_whales_write_the_flow_once(spark, many):
    assert written(spark, lambda: daily_whales(many, blacklist(spark, []))) < 3


def test_lineage_writes_compressed_rows(spark, many):
    assert written(spark, lambda: trade_lineage_graph(many)) < 2


def test_round_trips_write_compressed_rows(spark, many):
    assert written(spark, lambda: round_trip_trades(many)) < 2


def test_pagerank_steps_ship_numbers_for_wallets(spark, monkeypatch):
    steps, types = graph.pagerank, []
    monkeypatch.setattr(graph, "pagerank", lambda nodes, edges: types.extend([nodes.dtypes, edges.dtypes[:2]]) or steps(nodes, edges))
    paid = trades(spark, [("2024-03-01", "c", 1, "a", "b", 1), ("2024-03-02", "c", 1, "b", "a", 1)])
    assert {r.address: round(r.pagerank, 9) for r in graph.wallet_trade_pagerank(paid).collect()} == {"a": 0.5, "b": 0.5}
    assert types == [[("node", "bigint")], [("src", "bigint"), ("dst", "bigint")]]


def test_top_positions_equal_full_ranks(spark, many):
    for k in (1, 7, 100):
        top = daily_whales(many, blacklist(spark, []), k=k)
        full = top_either_side(wallet_ranks(wallet_daily_flow(many)), k).select(top.columns)
        assert top.exceptAll(full).isEmpty() and full.exceptAll(top).isEmpty()


def test_medians_of_the_week_around_a_whale_buy(spark):
    sales = [(f"2024-03-{d:02d}", "c", i, f"b{i}", "s", usd) for d, prices in {1: [90, 5], 3: [10, 10, 30], 9: [50], 10: [7, 9], 17: [1]}.items() for i, usd in enumerate(prices)]
    t = trades(spark, sales)
    rows = {str(r.date): r for r in whale_buy_impact(t, daily_whales(t, blacklist(spark, []))).collect()}
    assert len(rows) == 5
    nine = rows["2024-03-09"]
    assert (nine.whale_buyers, nine.trades_before, nine.trades_after, nine.median_before, nine.median_after) == (1, 3, 2, 10, 7)
    assert nine.price_ratio == pytest.approx(0.7)
    last = rows["2024-03-17"]
    assert (last.trades_before, last.trades_after, last.median_before, last.median_after, last.price_ratio) == (2, 0, 7, None, None)


def test_wallet_profiles_count_collections_and_days_apart(spark, many):
    """One common aggregation would copy each trade for every distinct count and hold the copies with all sums."""
    assert "Expand" not in wallet_activity_summary(many)._jdf.queryExecution().executedPlan().toString()


def test_wallet_features_copy_no_trade_for_each_distinct_count(spark, many):
    assert "Expand" not in wallet_features(many)._jdf.queryExecution().executedPlan().toString()

"""Approximate, graph and model queries against brute-force answers."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nftlens.operators import approx, graph, ml
from nftlens.operators import holdings as H
from nftlens.operators import wash as W
from nftlens.operators import whales as WH
from nftlens.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def trade_rows(t):
    return t.nft_trades.select("block_time", "buyer", "seller", "amount_usd", "nft_contract_address").collect()


def test_distinct_traders_within_bounds(t, trade_rows):
    exact = defaultdict(set)
    for r in trade_rows:
        d = r.block_time.date()
        for a in (r.buyer, r.seller):
            exact[(d, r.nft_contract_address)].add(a)
            exact[(d, None)].add(a)
    got = {(r.date, r.nft_contract_address): r.wallets for r in approx.approx_distinct_traders_daily(t.nft_trades).collect()}
    assert set(got) == set(exact)
    for k, s in exact.items():
        n = len(s)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.1 * n


def test_price_quantiles_rank_error(t, trade_rows):
    vals = defaultdict(list)
    for r in trade_rows:
        vals[(r.block_time.date().replace(day=1), r.nft_contract_address)].append(float(r.amount_usd))
    for r in approx.approx_price_quantiles(t.nft_trades).collect():
        v = sorted(vals[(r.month, r.nft_contract_address)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_heavy_hitters_bounds(t, trade_rows):
    counts = defaultdict(lambda: defaultdict(int))
    for r in trade_rows:
        m = r.block_time.date().replace(day=1)
        counts[m][r.buyer] += 1
        counts[m][r.seller] += 1
    got = defaultdict(dict)
    for r in approx.heavy_hitter_wallets(t.nft_trades).collect():
        got[r.month][r.wallet] = r.est_trades
    for m, c in counts.items():
        n = sum(c.values())
        assert len(got[m]) <= 100
        for w, k in c.items():
            if k > n / 100:
                assert w in got[m]
        for w, est in got[m].items():
            assert c[w] >= n / 200 and c[w] <= est <= c[w] + n / 1000


def test_owner_jaccard_bounds(spark, t):
    owners = H.owners_of_run(t.owner_pages).where("run_date = DATE'2024-03-31'")
    sets = defaultdict(set)
    for r in owners.collect():
        sets[r.contract].add(r.owner_address)
    got = {(r.contract_a, r.contract_b): r.est_jaccard for r in approx.approx_owner_jaccard(owners.drop("run_date")).collect()}
    cs = sorted(sets)
    for i, a in enumerate(cs):
        for b in cs[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.6:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1


def test_pagerank_matches_power_iteration(t, trade_rows):
    nodes = sorted({a for r in trade_rows for a in (r.buyer, r.seller)})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in trade_rows:
        if r.buyer != r.seller:
            w[idx[r.buyer], idx[r.seller]] += float(r.amount_usd)
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        nxt = (1 - 0.85) / n + 0.85 * ((pr / np.where(out == 0, 1, out)) @ w + dangling / n)
        done = np.abs(nxt - pr).sum() < 1e-12
        pr = nxt
        if done:
            break
    got = {r.address: (r.pagerank, r.rank) for r in graph.wallet_trade_pagerank(t.nft_trades).collect()}
    assert len(got) == n
    assert max(abs(got[a][0] - pr[idx[a]]) for a in nodes) < 1e-9
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    assert sorted(v[1] for v in got.values()) == list(range(1, n + 1))


def test_pagerank_of_busy_wallets_in_parts(spark):
    """Two hubs whose links are dealt into many parts (edges made up for the test)."""
    edges = [("hub", f"w{i}", 1 + i % 5) for i in range(60)] + [(f"w{i}", "hub" if i % 2 else "sink", 2) for i in range(50)]
    edges = spark.createDataFrame(edges, "src string, dst string, w long")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    whole, dealt = ({r.node: r.pagerank for r in graph.pagerank(nodes, edges, links_per_part=n).collect()} for n in (10**6, 4))
    assert len(whole) == 62 and abs(sum(whole.values()) - 1) < 1e-9
    assert whole.keys() == dealt.keys() and all(abs(whole[n] - dealt[n]) < 1e-9 for n in whole)


def test_similar_owner_sets_are_found(spark):
    """Owner sets made up for the test, from nearly equal to apart."""
    sets = {"a": range(200), "b": range(10, 210), "c": [*range(100), *range(1000, 1100)], "d": range(5000, 5100)}
    owners = spark.createDataFrame([(c, f"o{i}") for c, ids in sets.items() for i in ids], "contract string, owner_address string")
    got = {(r.contract_a, r.contract_b): r.est_jaccard for r in approx.approx_owner_jaccard(owners).collect()}
    assert ("a", "b") in got and not any("d" in pair for pair in got)
    assert abs(got["a", "b"] - 190 / 210) < 0.1


def test_heavy_hitters_beyond_the_sketch(spark):
    """More wallets than a sketch tracks; two are above the share."""
    trades = spark.range(60_000).select(
        F.timestamp_seconds(F.lit(1_710_000_000)).alias("block_time"),
        F.when(F.col("id") % 20 == 0, "big").when(F.col("id") % 45 == 1, "mid").otherwise(F.concat(F.lit("b"), "id")).alias("buyer"),
        F.concat(F.lit("s"), "id").alias("seller"))
    exact = {r[0]: r[1] for r in trades.where("buyer in ('big', 'mid')").groupBy("buyer").count().collect()}
    got = {r.wallet: r.est_trades for r in approx.heavy_hitter_wallets(trades).collect()}
    assert got.keys() == exact.keys() and all(exact[w] <= n <= exact[w] + 120 for w, n in got.items())


def test_components_match_union_find(t):
    pairs = W.wash_pairs(t.nft_trades, None)
    rows = pairs.select("participant1", "participant2").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r.participant1), find(r.participant2)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    expect = {x: (min(ms), len(ms)) for ms in members.values() for x in ms}
    got = {r.wallet: (r.component, r.size) for r in graph.wash_ring_components(pairs).collect()}
    assert got == expect


def test_risk_foresees_later_flags(t):
    month = dt.date(2024, 3, 1)
    scores, auc = ml.wash_wallet_classifier(t.nft_trades, t.blacklist, month)
    assert auc > 0.6
    assert scores.columns == ["address", "flagged_before", "flagged_later", "risk"]
    # Without the later trades, the same wallets have the same risks.
    past, none = ml.wash_wallet_classifier(WH.trades_before(t.nft_trades, month), t.blacklist, month)
    assert none is None
    risks = {r.address: r.risk for r in scores.collect()}
    assert all(abs(risks[r.address] - r.risk) < 1e-9 for r in past.collect())


def test_clusters_named(t):
    c = ml.wallet_behavior_clusters(t.nft_trades)
    names = {r.cluster_name for r in c.select("cluster_name").distinct().collect()}
    assert names == {"washers", "market_makers", "flippers", "collectors"}
    assert c.count() == t.nft_trades.selectExpr("explode(array(buyer, seller)) AS a").distinct().count()
    active = {r.cluster_name: r.m for r in c.groupBy("cluster_name").agg(F.median("trades").alias("m")).collect()}
    assert active["market_makers"] == max(active[x] for x in ("market_makers", "flippers", "collectors"))

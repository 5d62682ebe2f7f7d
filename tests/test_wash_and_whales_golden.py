"""Hand-worked wash-trade, blacklist and ranking cases."""

import datetime as dt

from nftlens.operators import wash as W
from nftlens.operators import whales as WH
from tests.builders import blacklist, trades

GOLDEN = [
    ("2024-02-01 00:00:00", "c1", 1, "a", "b", 100),  # anchor
    ("2024-02-29 00:00:00", "c1", 1, "b", "a", 110),  # round trip on the last day
    ("2024-02-10 00:00:00", "c1", 2, "c", "d", 500),  # same direction
    ("2024-02-10 00:00:00", "c1", 2, "c", "d", 500),  # identical row
    ("2024-02-10 00:00:00", "c1", 3, "e", "e", 5),  # self-trade
    ("2024-02-11 00:00:00", "c1", 3, "e", "e", 5),  # second self-trade
    ("2024-02-10 00:00:00", "c1", 4, "f", "g", 70),  # not flagged
    ("2024-03-01 00:00:00", "c1", 4, "g", "f", 70),  # returns next month
    ("2024-02-10 00:00:00", "c2", 4, "f", "g", 30),  # same token id, other contract
    ("2024-02-10 00:00:00", "c1", 5, "h", "i", 100),  # three-wallet ring
    ("2024-02-12 00:00:00", "c1", 5, "j", "h", 20),
    ("2024-02-13 00:00:00", "c1", 5, "i", "j", 20),
]
FEB = dt.date(2024, 2, 1)


def pairs_of(df):
    return sorted((r.nft_contract_address, r.token_id, r.participant1, r.participant2, r.trade_count) for r in df.collect())


def test_february_wash_pairs(spark):
    got = W.wash_pairs(trades(spark, GOLDEN), FEB)
    assert pairs_of(got) == [("c1", "1", "a", "b", 2), ("c1", "2", "c", "d", 2), ("c1", "3", "e", "e", 2)]
    r = got.collect()[0]
    assert (r.start_date, r.end_date) == (FEB, dt.date(2024, 2, 29))


def test_no_anchor_no_window(spark):
    no_anchor = trades(spark, GOLDEN[1:])
    assert W.wash_pairs(no_anchor, FEB).count() == 0
    calendar = W.wash_pairs(no_anchor, FEB, require_anchor=False)
    assert pairs_of(calendar) == [("c1", "2", "c", "d", 2), ("c1", "3", "e", "e", 2)]


def test_late_trade_on_last_day_counts(spark):
    moved = [("2024-02-29 12:00:00",) + GOLDEN[1][1:] if i == 1 else r for i, r in enumerate(GOLDEN)]
    got = W.wash_pairs(trades(spark, moved), FEB)
    assert ("c1", "1", "a", "b", 2) in pairs_of(got)


def test_swapping_sides_keeps_pairs(spark):
    swapped = [(bt, c, tok, s, b, usd) for bt, c, tok, b, s, usd in GOLDEN]
    assert pairs_of(W.wash_pairs(trades(spark, swapped), FEB)) == pairs_of(W.wash_pairs(trades(spark, GOLDEN), FEB))


def test_blacklist_merge_keeps_first_date(spark):
    t = trades(spark, GOLDEN)
    merged = W.merge_blacklist(blacklist(spark, [("a", "2024-01-01")]), W.wash_pairs(t, FEB))
    got = sorted((r.participant, r.written_date.isoformat()) for r in merged.collect())
    assert got == [("a", "2024-01-01"), ("b", "2024-02-01"), ("c", "2024-02-01"), ("d", "2024-02-01"), ("e", "2024-02-01")]
    again = W.merge_blacklist(merged, W.wash_pairs(t, FEB))
    assert again.count() == merged.count()


def _ranks(spark, k):
    t = trades(spark, GOLDEN)
    bl = blacklist(spark, [("a", "2024-01-01"), ("b", "2024-02-01"), ("c", "2024-02-01"), ("d", "2024-02-01"), ("e", "2024-02-01")])
    day = dt.date(2024, 2, 10)
    return {r.address: r for r in WH.daily_whales(t, bl, day, day, k).collect()}


def test_ranks_on_feb_10(spark):
    got = _ranks(spark, 100)
    assert {a: (float(r.total_bought_amount), float(r.total_sold_amount), r.sold_rank, r.bought_rank) for a, r in got.items()} == {
        "f": (100.0, 0.0, 3, 1),
        "g": (0.0, 100.0, 1, 3),
        "h": (100.0, 0.0, 4, 2),
        "i": (0.0, 100.0, 2, 4),
    }
    assert sorted(_ranks(spark, 1)) == ["f", "g"]
    assert "f" in _ranks(spark, 3) and _ranks(spark, 3)["f"].sold_rank == 3


def test_daily_totals_balance(spark):
    flow = WH.wallet_daily_flow(trades(spark, GOLDEN))
    for r in flow.groupBy("date").agg({"total_bought_amount": "sum", "total_sold_amount": "sum"}).collect():
        assert r["sum(total_bought_amount)"] == r["sum(total_sold_amount)"]


def test_three_wallet_ring_found_once(spark):
    rings = W.three_wallet_rings(trades(spark, GOLDEN)).collect()
    # i sells to h, h to j, j to i: the ring h -> j -> i -> h
    assert [(r.wallet_a, r.wallet_b, r.wallet_c, r.trades) for r in rings] == [("h", "j", "i", 3)]

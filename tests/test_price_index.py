"""The repeat-sales index against a plain least-squares fit (trades made up for the test)."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np

from nftlens.operators.price_index import market_price_index
from tests.builders import trades


def plain_index(rows):
    month = Counter((t[:7], c, k, min(b, s), max(b, s)) for t, c, k, b, s, *_ in rows)
    prices = defaultdict(list)
    for t, c, k, b, s, usd, items in rows:
        if items == 1 and usd > 0 and month[t[:7], c, k, min(b, s), max(b, s)] == 1:
            day = dt.date.fromisoformat(t[:10])
            prices[c, k, day - dt.timedelta(days=day.weekday())].append(math.log(usd))
    tokens = defaultdict(list)
    for (c, k, week), p in sorted(prices.items()):
        tokens[c, k].append((week, sum(p) / len(p)))
    pairs = [(a, b) for p in tokens.values() for a, b in zip(p, p[1:])]
    linked = {min(a[0] for a, _ in pairs)}
    for _ in pairs:
        linked |= {w for a, b in pairs for w in (a[0], b[0]) if a[0] in linked or b[0] in linked}
    weeks = sorted(linked)
    used = [(a, b) for a, b in pairs if a[0] in linked]
    x = np.array([[(b[0] == w) - (a[0] == w) for w in weeks[1:]] for a, b in used], float)
    fit = np.linalg.lstsq(x, np.array([b[1] - a[1] for a, b in used]), rcond=None)[0]
    n = Counter(w for a, b in pairs for w in (a[0], b[0]))
    return {w: (100 * math.exp(v), n[w]) for w, v in zip(weeks, [0.0, *fit])}


def test_index_equals_least_squares(spark):
    rng = random.Random(5)
    day = lambda d: (dt.datetime(2024, 1, 1) + dt.timedelta(days=d, minutes=rng.randrange(1440))).isoformat()
    rows = [(day(rng.randrange(70)), rng.choice("cd"), str(rng.randrange(60)), f"w{rng.randrange(40)}", f"w{rng.randrange(40)}",
             rng.choice([0, 1, 3.5, 20, 400]), rng.choice([1, 1, 1, 2])) for _ in range(500)]
    # Weeks linked only to each other, far from the rest.
    rows += [(day(100), "z", "1", "a", "b", 5, 1), (day(110), "z", "1", "b", "c", 9, 1)]
    want = plain_index(rows)
    got = {r.week: (r.price_index, r.pairs) for r in market_price_index(trades(spark, rows)).collect()}
    assert got.keys() == want.keys() and len(got) < 13
    for week, (index, pairs) in want.items():
        assert math.isclose(got[week][0], index, rel_tol=1e-9) and got[week][1] == pairs
    dearer = [(*r[:5], r[5] * 7, r[6]) for r in rows]
    assert all(math.isclose(r.price_index, want[r.week][0], rel_tol=1e-6) for r in market_price_index(trades(spark, dearer)).collect())


def test_no_pairs(spark):
    assert market_price_index(trades(spark, [("2024-01-01T00:00:00", "c", 1, "a", "b", 5)])).count() == 0

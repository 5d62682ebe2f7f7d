"""Money trails against a search over all payments (trades made up for the test)."""

import datetime as dt
import random

from nftlens.operators.blacklist import blacklist_money_trail
from tests.builders import UTC, blacklist, trades


def plain_trail(rows, listed):
    """Earliest arrival and fewest payments by trying all payments until nothing changes."""
    pays = [(dt.datetime.fromisoformat(t).replace(tzinfo=UTC), b, s, usd) for t, _, _, b, s, usd in rows if usd > 0 and b != s and s not in listed]
    at, steps, k = {}, {}, 0
    while True:
        k += 1
        now = dict(at)
        for t, b, s, _ in pays:
            if (b in listed or b in at and at[b] < t) and t < now.get(s, t + dt.timedelta(1)):
                now[s] = t
        steps |= {w: k for w in now if w not in steps}
        if now == at:
            return {w: (steps[w], at[w], sum(u for _, b, s, u in pays if s == w and b in listed)) for w in at}
        at = now


def test_trails(spark):
    rng = random.Random(4)
    rows = [(f"2024-01-{rng.randrange(1, 31):02}T{rng.randrange(3):02}:00:00", "c", 1, f"w{rng.randrange(60)}", f"w{rng.randrange(60)}", rng.randrange(3)) for _ in range(260)]
    rows += [(f"2024-02-01T00:{i:02}:00", "c", 1, f"chain{i}", f"chain{i + 1}", 1) for i in range(12)] + [("2024-02-01T00:05:00", "c", 1, "chain7", "early", 1)]
    listed = {"w1", "w2", "chain0", "idle"}
    got = {r.address: (r.steps, r.reached_at.replace(tzinfo=UTC), int(r.direct_usd)) for r in blacklist_money_trail(trades(spark, rows), blacklist(spark, [(p, "2024-01-01") for p in listed])).collect()}
    assert got == plain_trail(rows, listed)
    assert got["chain12"][0] == 12 and "early" not in got and len(got) > 20


def test_nobody_listed(spark):
    rows = trades(spark, [("2024-01-01T00:00:00", "c", 1, "a", "b", 1)])
    assert blacklist_money_trail(rows, blacklist(spark, [])).count() == 0

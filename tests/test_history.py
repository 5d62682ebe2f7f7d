"""Holdings and owners over many runs, against plain Python on the same pages."""

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from nftlens.operators import history
from nftlens.plans import queries as Q
from nftlens.plans.history_job import extend_holding_history, holding_history
from nftlens.schemas import HOLDING_PAGES
from nftlens.sources.tables import Tables
from tests.conftest import norm_rows

UTC = dt.timezone.utc


def plain_listings(pages, items):
    """{(run, key): (whether a page was read, whether it ended, items)}."""
    fetches = defaultdict(dict)
    for key, cursor, status, at, body in sorted(pages, key=lambda r: r[3]):
        fetches[at.astimezone(UTC).date(), key][cursor] = (status, body)
    out = {}
    for fetch, requests in fetches.items():
        cursor, sent, found, ok, end = None, {None}, [], False, False
        while cursor in requests:
            status, body = requests[cursor]
            try:
                doc = json.loads(body)
            except (ValueError, TypeError):
                doc = None
            if status != 200 or not isinstance(doc, dict):
                break
            ok = True
            found += doc.get(items) or []
            cursor = doc["pageKey"] if doc.get("pageKey") is not None else doc.get("page_key")
            end = not cursor
            if end or cursor in sent:
                break
            sent.add(cursor)
        out[fetch] = ok, end, found
    return out


def both_tables(t, past, pages):
    now = getattr(t, pages).collect()
    runs = {r.fetched_at.astimezone(UTC).date() for r in now}
    return now + [r for r in getattr(t, past).collect() if r.fetched_at.astimezone(UTC).date() not in runs]


def plain_periods(listings):
    runs = defaultdict(dict)
    for (run, wallet), (_, end, items) in listings.items():
        if end:
            runs[wallet][run] = {i["contract"]["address"] for i in items if (i.get("contract") or {}).get("address")}
    out = []
    for wallet, held in runs.items():
        days = sorted(held)
        for contract in set().union(*held.values()):
            start = None
            for i, day in enumerate([*days, None]):
                if day and contract in held[day]:
                    start = i if start is None else start
                elif start is not None:
                    out.append((wallet, contract, days[start], days[i - 1], i - start, days[start - 1] if start else None, day))
                    start = None
    return norm_rows(out)


@pytest.fixture(params=["sf0.001", "odd"])
def t(request, spark, data_dir):
    return Tables(spark, os.path.join(data_dir, request.param))


def test_holding_periods(spark, t):
    want = plain_periods(plain_listings(both_tables(t, "past_holding_pages", "holding_pages"), "collections"))
    assert want and norm_rows(Q.holding_periods(spark, t.root).collect()) == want


def test_owner_retention(spark, t):
    runs = defaultdict(dict)
    for (run, contract), (_, end, owners) in plain_listings(both_tables(t, "past_owner_pages", "owner_pages"), "owners").items():
        if end:
            runs[contract][run] = set(owners) - {None}
    want = []
    for contract, listed in runs.items():
        known = set()
        for cohort in sorted(listed):
            new = listed[cohort] - known
            known |= new
            want += [(contract, cohort, run, cohort == min(listed), len(new), len(new & listed[run]), len(new & listed[run]) / len(new))
                     for run in listed if new and run >= cohort]
    assert want and norm_rows(Q.owner_retention(spark, t.root).collect()) == norm_rows(want)


def test_wallet_collection_exposure(spark, t):
    trades = t.nft_trades.collect()
    pairs = defaultdict(list)
    for r in trades:
        month = r.block_time.astimezone(UTC).strftime("%Y-%m")
        pairs[month, r.nft_contract_address, r.token_id, frozenset((r.buyer, r.seller))].append(r.amount_usd)
    want = []
    for (run, wallet), (ok, _, items) in plain_listings(t.holding_pages.collect(), "collections").items():
        if ok:
            held = {i["contract"]["address"] for i in items if (i.get("contract") or {}).get("address")}
            mine = [(k[1], usd) for k, usd in pairs.items() if wallet in k[3]]
            traded, inside = (sum((x for c, usd in mine if c in among for x in usd), Decimal(0)) for among in ({c for c, _ in mine}, held))
            wash = [(c, usd) for c, usd in mine if c in held and len(usd) > 1]
            want.append((run, wallet, len(held), traded, inside, float(inside) / float(traded) if traded else None,
                         sum((x for _, usd in wash for x in usd), Decimal(0)), len({c for c, _ in wash})))
    assert want and norm_rows(Q.wallet_collection_exposure(spark, t.root).collect()) == norm_rows(want)


def test_collection_catalog(spark, t):
    values, listed = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    keys = {"name": str, "openSeaSlug": str, "externalUrl": str, "twitterUsername": str, "discordUrl": str, "isSpam": bool}
    for (run, _), (_, _, items) in plain_listings(both_tables(t, "past_holding_pages", "holding_pages"), "collections").items():
        for i in items:
            contract = (i.get("contract") or {}).get("address")
            if contract:
                listed[contract].add(run)
                floor = (i.get("openSea") or {}).get("floorPrice")
                facts = {k: i.get(k) for k in keys} | {"floor": floor if isinstance(floor, (int, float)) else None}
                for k, v in facts.items():
                    if v is not None:
                        values[contract, k][run].append(v)

    def best(contract, key):
        found = values[contract, key]
        latest = found[max(found)] if found else [None]
        return min(set(latest), key=lambda v: (-latest.count(v), v))

    times = defaultdict(list)
    for r in t.nft_trades.collect():
        times[r.nft_contract_address].append(r.block_time)
    want = [(c, *[best(c, k) for k in keys], best(c, "floor"), len({v for found in values[c, "name"].values() for v in found}),
             max(listed[c], default=None), len(times[c]), max(times[c], default=None)) for c in listed.keys() | times.keys()]
    assert want and norm_rows(Q.collection_catalog(spark, t.root).collect()) == norm_rows(want)


def test_history_job_equals_full_rebuild(spark):
    """Listings made up for the test: a gap, a failed run, a return, an empty wallet."""
    held = {"a": ["xy", "x", None, "xz", "yz"], "b": ["", "q", "q", "q", ""], "c": [None, None, "k", None, None]}
    rows = [(w, None, 503 if h is None else 200, dt.datetime(2024, 3, 1 + i, 5, tzinfo=UTC),
             "busy" if h is None else json.dumps({"collections": [{"contract": {"address": c}} for c in h]}))
            for w, runs in held.items() for i, h in enumerate(runs)]
    pages, warehouse = spark.createDataFrame(rows, HOLDING_PAGES), tempfile.mkdtemp(prefix="nftlens-test-")
    for i in range(5):
        for _ in range(1 + i % 2):  # some runs twice
            extend_holding_history(spark, pages, dt.date(2024, 3, 1 + i), warehouse)
        so_far = pages.where(f"fetched_at < timestamp'2024-03-{2 + i:02} 00:00:00'")
        want = norm_rows(history.holding_periods(so_far).collect())
        assert norm_rows(holding_history(spark, warehouse).collect()) == want
    assert want == plain_periods(plain_listings(rows, "collections"))

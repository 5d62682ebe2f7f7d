"""Fetching from the listing provider, and replaying a fetch (answers made up for the test)."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest

from nftlens.plans.fetch_job import run_provider_fetch
from nftlens.schemas import HOLDING_PAGES
from nftlens.sources.fetch import StaticTransport, paged_fetch, replayed_fetch
from nftlens.sources.pages import paged_fetch_chains
from nftlens.sources.tables import Tables
from tests.builders import trades

RUN = dt.date(2024, 3, 31)
T0 = dt.datetime(2024, 3, 31, 3, tzinfo=dt.timezone.utc)
COLUMNS = ["key", "page_no", "request_cursor", "attempts", "status", "body"]


def page(cursor=None, field="pageKey"):
    return json.dumps({"collections": [{"name": "n"}], field: cursor})


def served_by(landed):
    """The transport that answers with the landings of the run, in order."""
    answers = {}
    for key, cursor, at, status, body in sorted({tuple(r) for r in landed}, key=lambda r: r[2]):
        if at.astimezone(dt.timezone.utc).date() == RUN:
            answers.setdefault((key, cursor), []).append((status, body))
    return StaticTransport(answers)


def fetched_and_replayed(spark, keys, pages, key_col):
    transport = served_by(pages.select(key_col, "request_cursor", "fetched_at", "status", "body").collect())
    keys = spark.createDataFrame([(k,) for k in keys], "key string")
    fetched = {tuple(r) for r in paged_fetch(keys, transport).select(*COLUMNS).collect()}
    replayed = [tuple(r) for r in replayed_fetch(keys, pages, key_col, RUN).select(*COLUMNS).collect()]
    assert len(replayed) == len(set(replayed))
    # A request that never landed has no body when replayed.
    return {(*r[:5], None if r[4] == 404 else r[5]) for r in fetched}, set(replayed)


def test_retries_and_ends(spark):
    rows = [
        ("retried", None, 500, "x"), ("retried", None, 429, "y"), ("retried", None, 200, page("a")), ("retried", "a", 200, page("gone", "page_key")),
        ("fails", None, 503, "busy"), ("html", None, 200, "<html>"), ("loops", None, 200, page("a")), ("loops", "a", 200, page("a")), ("empty", None, 200, page("")),
        ("late", None, 200, page())] + [("eleven", None, 500, str(i)) for i in range(10)] + [("eleven", None, 200, page())]
    landed = [(k, c, s, T0 + dt.timedelta(seconds=i, days=k == "late"), b) for i, (k, c, s, b) in enumerate(rows)]
    pages = spark.createDataFrame(landed + landed[:3], HOLDING_PAGES)  # copies count once
    keys = sorted({r[0] for r in rows}) + ["never", "never"]
    fetched, replayed = fetched_and_replayed(spark, keys, pages, "owner_address")
    assert fetched == replayed
    assert {(r[0], r[1], r[3], r[4]) for r in replayed} == {
        ("retried", 0, 3, 200), ("retried", 1, 1, 200), ("retried", 2, 10, 404), ("fails", 0, 10, 503), ("html", 0, 1, 200), ("loops", 0, 1, 200), ("loops", 1, 1, 200),
        ("empty", 0, 1, 200), ("late", 0, 10, 404), ("eleven", 0, 10, 500), ("never", 0, 10, 404)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_fetch_on_tables(spark, data_dir, scale):
    t = Tables(spark, os.path.join(data_dir, scale))
    for pages, column in ((t.holding_pages, "owner_address"), (t.owner_pages, "contract")):
        keys = [r[0] for r in pages.select(column).distinct().collect()] + ["0xnone"]
        fetched, replayed = fetched_and_replayed(spark, keys, pages, column)
        assert fetched == replayed


def test_many_short_loops_beside_a_long_listing(spark):
    rng = random.Random(1)
    rows = [("long", f"c{i}" if i else None, 200, T0, page(f"c{i + 1}" if i < 1499 else None)) for i in range(1500)]
    rows += [(f"w{k}", None, 200, T0, page("a")) for k in range(3000)] + [(f"w{k}", "a", 200, T0, page("a")) for k in range(3000)]
    rng.shuffle(rows)
    got = paged_fetch_chains(spark.createDataFrame(rows, HOLDING_PAGES)).groupBy("stop_reason").count().collect()
    assert {r[0]: r[1] for r in got} == {None: 1499 + 3000, "end": 1, "loop": 3000}


def test_job_lands_wallets_and_contracts(spark):
    day = dt.date(2024, 3, 30)
    whales = spark.createDataFrame([(day, "w1"), (day, "w1"), (day, "w2"), (dt.date(2024, 3, 1), "old")], "date date, address string")
    traded = trades(spark, [("2024-03-30T01:00:00", "c1", 1, "x", "y", 1), ("2024-03-01T01:00:00", "c2", 1, "x", "y", 1)])
    holdings = StaticTransport({("w1", None): [(500, "x"), (200, page("k"))], ("w1", "k"): (200, page()), ("w2", None): (503, "busy")})
    owners = StaticTransport({("c1", None): (200, json.dumps({"owners": ["a", "b"], "pageKey": "gone"}))})
    warehouse = tempfile.mkdtemp(prefix="nftlens-test-")
    for _ in range(2):  # a rerun replaces the run's pages
        failed = run_provider_fetch(spark, whales, traded, day, T0, warehouse, holdings, owners, pause=0)
        assert {(r.source, r.key, r.last_status, r.stop_reason) for r in failed.collect()} == {("holdings", "w2", 503, "error"), ("owners", "c1", 404, "error")}
        landed = spark.read.parquet(os.path.join(warehouse, "holding_pages"))
        assert sorted((r.owner_address, r.request_cursor or "", r.status) for r in landed.collect()) == [("w1", "", 200), ("w1", "k", 200), ("w2", "", 503)]
        assert spark.read.parquet(os.path.join(warehouse, "owner_pages")).count() == 2

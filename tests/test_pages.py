"""Cursor chains of landed pages and the paged fetch (bodies made up for the test)."""

import datetime as dt
import json
import os

import pytest

from nftlens.schemas import HOLDING_PAGES
from nftlens.sources import fetch, pages

T0 = dt.datetime(2024, 3, 31, 3, 0, tzinfo=dt.timezone.utc)


def page(items, cursor=None, field="pageKey"):
    doc = {"collections": [{"name": f"n{i}", "contract": {"address": f"0x{i}"}} for i in range(items)]}
    if cursor is not None:
        doc[field] = cursor
    return json.dumps(doc)


def land(spark, rows):
    out = [(w, c, s, T0 + dt.timedelta(seconds=i), b) for i, (w, c, s, b) in enumerate(rows)]
    return spark.createDataFrame(out, HOLDING_PAGES)


def chains(spark, rows):
    got = {}
    for r in pages.paged_fetch_chains(land(spark, rows)).collect():
        got.setdefault(r.owner_address, []).append((r.page_no, r.request_cursor, r.items, r.stop_reason))
    return {k: sorted(v) for k, v in got.items()}


def test_chain_cases(spark):
    rows = [
        ("w1", None, 200, page(2, "k1")), ("w1", "k1", 200, page(1, "k2", "page_key")), ("w1", "k2", 200, page(1)),
        ("w2", None, 200, page(1, "k1")), ("w2", "k1", 200, page(1, "k1")),
        ("w3", None, 200, page(1, "k1")), ("w3", "k1", 200, page(1, "k2")), ("w3", "k2", 200, page(1, "k1")),
        ("w4", None, 200, page(1, "gone")),
        ("w5", None, 500, "oops"), ("w5", None, 200, page(3)),
        ("w6", "k9", 200, page(1)),
        ("w7", None, 200, page(0, "")),
    ]
    got = chains(spark, rows)
    assert got["w1"] == [(0, None, 2, None), (1, "k1", 1, None), (2, "k2", 1, "end")]
    assert got["w2"] == [(0, None, 1, None), (1, "k1", 1, "loop")]
    assert [p[3] for p in got["w3"]] == [None, None, "loop"] and len(got["w3"]) == 3
    assert got["w4"] == [(0, None, 1, "missing")]
    assert got["w5"] == [(0, None, 3, "end")]  # the later landing of a request wins
    assert "w6" not in got
    assert got["w7"] == [(0, None, 0, "end")]


def test_paged_fetch_offline(spark):
    served = {
        ("w1", None): (200, page(2, "k1")), ("w1", "k1"): (200, page(1, "k2")), ("w1", "k2"): (200, page(1)),
        ("w2", None): (200, page(1, "k1")), ("w2", "k1"): (200, page(1, "k1")),
        ("w3", None): (503, "busy"),
    }
    keys = spark.createDataFrame([("w1",), ("w2",), ("w3",), ("w1",)], "key string")
    got = fetch.paged_fetch(keys, fetch.StaticTransport(served), partitions=2).collect()
    per = {}
    for r in got:
        per.setdefault(r.key, []).append(r.page_no)
    assert sorted(per["w1"]) == [0, 1, 2] and sorted(per["w2"]) == [0, 1] and per["w3"] == [0]


def walk(meta_rows):
    """Brute-force chain walk over collected page metadata, one fetch at a
    time, in plain Python."""
    fetches = {}
    for r in meta_rows:
        fetches.setdefault((r.run_date, r.key), {})[r.request_cursor] = r
    out = set()
    for (run, key), requests in fetches.items():
        if None not in requests:
            continue
        seen, cursor, page_no = {None}, None, 0
        while True:
            r = requests[cursor]
            nxt = r.next_cursor
            if r.status != 200 or not r.readable:
                stop = "error"
            elif not nxt:
                stop = "end"
            elif nxt in seen:
                stop = "loop"
            elif nxt not in requests:
                stop = "missing"
            else:
                stop = None
            out.add((run, key, page_no, cursor, r.status, r.items, stop))
            if stop:
                break
            seen.add(nxt)
            cursor, page_no = nxt, page_no + 1
    return out


def brute_force_chains(df, key, field):
    return walk(pages.page_metadata(pages.latest_landings(df, key), field).collect())


def test_long_chains_match_walk(spark):
    # A 41-page chain ending cleanly, one looping back after 23 pages, one
    # broken by an error page, and stray pages no chain reaches.
    rows = [("long", None, 200, page(1, "c1"))]
    rows += [("long", f"c{i}", 200, page(i % 3, f"c{i + 1}" if i < 40 else None)) for i in range(1, 41)]
    rows += [("ring", None, 200, page(1, "r1"))]
    rows += [("ring", f"r{i}", 200, page(1, f"r{i + 1}" if i < 22 else "r5")) for i in range(1, 23)]
    rows += [("bad", None, 200, page(2, "b1")), ("bad", "b1", 200, page(1, "b2")), ("bad", "b2", 404, "nope")]
    rows += [("bad", "b3", 200, page(1, "b4")), ("long", "zz", 200, page(5, "c3"))]
    df = land(spark, rows)
    got = {tuple(r) for r in pages.cursor_chains(df, "owner_address", "collections").collect()}
    assert got == brute_force_chains(df, "owner_address", "collections")
    per = chains(spark, rows)
    assert len(per["long"]) == 41 and per["long"][-1][3] == "end"
    assert len(per["ring"]) == 23 and per["ring"][-1][3] == "loop"
    assert [p[3] for p in per["bad"]] == [None, None, "error"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chains_match_walk_on_tables(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    for table, key, field in [("holding_pages", "owner_address", "collections"), ("owner_pages", "contract", "owners")]:
        df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
        got = {tuple(r) for r in pages.cursor_chains(df, key, field).collect()}
        assert got == brute_force_chains(df, key, field)

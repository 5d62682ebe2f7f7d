"""Refreshing the marts after an ingest, on tables made up for the test."""

import datetime as dt
import json
import os
import tempfile

import pytest

from nftlens.operators.whales import daily_whales
from nftlens.plans.refresh_job import refreshed_whale_changes, run_refresh
from tests.builders import blacklist, trades
from tests.conftest import norm_rows

TABLES = ["trades", "wash_pairs", "whales", "charges"]


def feed(spark, batches):
    """{batch: [(time, token, buyer, seller, usd)]} as landed responses."""
    out = []
    for i, (batch, rows) in enumerate(batches.items()):
        rows = [{"block_time": f"{t}.000 UTC", "number_of_items": 1, "amount_original": u, "amount_usd": u, "token_id": k, "buyer": b, "seller": s,
                 "market": "m", "trade_category": "Buy", "trade_type": "Single Item Trade", "blockchain": "ethereum",
                 "currency_symbol": "ETH", "nft_contract_address": "c"} for t, k, b, s, u in rows]
        out.append((batch, 1, "acc", 200, dt.datetime(2024, 4, 1, i, tzinfo=dt.timezone.utc), json.dumps({"result": {"rows": rows, "metadata": {"datapoint_count": 9000}}})))
    return spark.createDataFrame(out, "batch_id string, attempt int, account string, status int, fetched_at timestamp, body string")


def content(spark, warehouse):
    return {t: norm_rows(spark.read.parquet(os.path.join(warehouse, t)).collect()) for t in TABLES}


def test_hand_worked_refresh(spark):
    old = trades(spark, [
        ("2024-03-01T00:00:00", "c", 1, "ann", "bob", 10), ("2024-03-02T10:00:00", "c", 2, "cat", "dan", 50),
        ("2024-03-05T10:00:00", "c", 3, "eve", "dan", 7)])
    # The batch of all old trades stays; a new one sells token 2 back, so cat and dan become wash traders.
    responses = feed(spark, {"2024-03-06/s0000": [("2024-03-06 08:00:00", "2", "dan", "cat", 60), ("2024-03-06 09:00:00", "9", "eve", "ann", 5)]})
    got = sorted((str(r.date)[5:], r.address, r.change, r.old_bought_rank, r.new_bought_rank) for r in refreshed_whale_changes(old, responses, blacklist(spark, [("old", "2023-01-01")])).collect())
    assert got == [
        ("03-02", "cat", "removed", 1, None), ("03-02", "dan", "removed", 2, None), ("03-05", "dan", "removed", 2, None), ("03-05", "eve", "changed", 1, 1),
        ("03-06", "ann", "added", None, 2), ("03-06", "eve", "added", None, 1)]


def test_first_run_builds_all_tables(spark):
    warehouse = tempfile.mkdtemp(prefix="nftlens-test-")
    responses = feed(spark, {"2024-03-01/s0000": [("2024-03-01 00:00:00", "1", "a", "b", 3), ("2024-03-02 00:00:00", "1", "b", "a", 4), ("2024-03-02 01:00:00", "2", "x", "y", 1)]})
    ledger = spark.createDataFrame([("acc", "team", 0)], "address string, owner string, usage long")
    changes = run_refresh(spark, responses, warehouse, ledger, blacklist(spark, []), "r1").collect()
    assert sorted((r.address, r.change) for r in changes) == [("x", "added"), ("y", "added")]

"""Writing: partition replacement, keyed inserts, and rerunning jobs."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from nftlens.operators import holdings as H
from nftlens.operators.sets import union_batches
from nftlens.operators.whales import wallet_daily_flow, wallet_daily_flow_joined
from nftlens.plans.holdings_job import run_whale_holdings
from nftlens.plans.ingest import run_ingest
from nftlens.plans.wash_job import run_monthly_wash_trades
from nftlens.plans.whales_job import run_daily_whales
from nftlens.sources.fetch import StaticTransport
from nftlens.sources.tables import Tables
from tests.builders import UTC, blacklist, trades


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="nftlens-test-")


def test_collection_columns_and_batches(spark):
    df = spark.createDataFrame([("n", 1, "b", "c")], "name string, totalBalance int, bannerImageUrl string, contract string")
    renamed = H.drop_optional_columns(H.rename_collection_columns(df))
    assert renamed.columns == ["collection_name", "total_balance", "contract"]
    assert H.drop_optional_columns(renamed).columns == renamed.columns
    both = union_batches(renamed, renamed.drop("total_balance"), renamed)
    assert sorted(r.total_balance or 0 for r in both.collect()) == [0, 1, 1]


def test_flow_from_buyer_and_seller_totals(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    joined, flow = wallet_daily_flow_joined(t.nft_trades), wallet_daily_flow(t.nft_trades)
    assert joined.exceptAll(flow).count() == flow.exceptAll(joined).count() == 0 < flow.count()


def test_jobs_are_rerunnable(spark, scratch, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    # ingest twice: same table, each batch charged once
    r1 = run_ingest(spark, t.feed_responses, scratch, t.api_accounts, "r1")
    first = spark.read.parquet(os.path.join(scratch, "trades")).count()
    run_ingest(spark, t.feed_responses, scratch, t.api_accounts, "r2")
    assert spark.read.parquet(os.path.join(scratch, "trades")).count() == first
    ledger = spark.read.parquet(os.path.join(scratch, "ledger"))
    a = {r.address: r.usage for r in ledger.where("run_id = 'r1'").collect()}
    b = {r.address: r.usage for r in ledger.where("run_id = 'r2'").collect()}
    assert a == b and r1.report.count() > 0
    # wash month twice: same pairs, same blacklist
    feb = dt.date(2024, 2, 1)
    bl1 = run_monthly_wash_trades(spark, t.nft_trades, t.blacklist, feb, scratch, "s1")
    n_pairs = spark.read.parquet(os.path.join(scratch, "wash_pairs")).count()
    bl2 = run_monthly_wash_trades(spark, t.nft_trades, bl1, feb, scratch, "s2")
    assert spark.read.parquet(os.path.join(scratch, "wash_pairs")).count() == n_pairs
    assert bl2.count() == bl1.count()
    # whales of a day twice: same rows; an empty day is an error
    day = dt.date(2024, 3, 15)
    w = run_daily_whales(spark, t.nft_trades, t.blacklist, day, day, scratch).count()
    run_daily_whales(spark, t.nft_trades, t.blacklist, day, day, scratch)
    assert spark.read.parquet(os.path.join(scratch, "whales")).count() == w
    with pytest.raises(ValueError):
        run_daily_whales(spark, t.nft_trades.where(F.lit(False)), t.blacklist, day, day, scratch)


def test_holdings_job_fetches_each_listed_wallet(spark, scratch):
    day = dt.date(2024, 3, 30)
    whales = spark.createDataFrame(
        [(day, "both", 1, 1), (day, "seller", 500, 2), (day, "fails", 2, 500), (day, "unlisted", 500, 500)],
        "date date, address string, bought_rank int, sold_rank int")
    # Bodies made up for the test.
    page = lambda name, cursor=None: json.dumps({"collections": [{"name": name, "contract": {"address": name}}], "pageKey": cursor})
    served = {("both", None): (200, page("a", "c1")), ("both", "c1"): (200, page("b")), ("seller", None): (200, page("a")),
              ("fails", None): (503, "busy"), ("unlisted", None): (200, page("z"))}
    now = dt.datetime(2024, 3, 31, 5, tzinfo=UTC)
    read = lambda side: sorted((r.owner_address, r.collection_name) for r in spark.read.parquet(os.path.join(scratch, f"{side}_holdings")).collect())
    for _ in range(2):  # a rerun replaces the run
        failed = run_whale_holdings(spark, whales, None, day, now.date(), now, scratch, transport=StaticTransport(served))
        assert [(r.key, r.last_status, r.stop_reason) for r in failed.collect()] == [("fails", 503, "error")]
        assert read("seller") == [("both", "a"), ("both", "b"), ("seller", "a")]
        assert read("buyer") == [("both", "a"), ("both", "b")]
    landed = spark.read.parquet(os.path.join(scratch, "holding_pages"))
    assert sorted((r.owner_address, r.status) for r in landed.collect()) == [("both", 200), ("both", 200), ("fails", 503), ("seller", 200)]
    failed = run_whale_holdings(spark, whales, landed.where("owner_address != 'seller'").drop("run"), day, now.date(), now, scratch)
    assert sorted((r.key, r.stop_reason) for r in failed.collect()) == [("fails", "error"), ("seller", "no_first_page")]


def test_backfills_clear_emptied_periods(spark, scratch):
    rows = [("2024-01-01T00:00:00", "c", 1, "a", "b", 5), ("2024-01-03T00:00:00", "c", 1, "b", "a", 5),
            ("2024-02-01T00:00:00", "c", 2, "d", "e", 5), ("2024-02-03T00:00:00", "c", 2, "e", "d", 5)]
    none = blacklist(spark, [("nobody", "2023-01-01")])
    run_monthly_wash_trades(spark, trades(spark, rows), none, None, scratch, "s1")
    run_monthly_wash_trades(spark, trades(spark, rows[:3]), none, None, scratch, "s2")
    assert {str(r.start_date) for r in spark.read.parquet(os.path.join(scratch, "wash_pairs")).collect()} == {"2024-01-01"}
    first, last = dt.date(2024, 1, 1), dt.date(2024, 2, 3)
    run_daily_whales(spark, trades(spark, rows), none, first, last, scratch)
    run_daily_whales(spark, trades(spark, rows), blacklist(spark, [("d", "2024-02-01"), ("e", "2024-02-01")]), first, last, scratch)
    assert {str(r.date)[:7] for r in spark.read.parquet(os.path.join(scratch, "whales")).collect()} == {"2024-01"}
    # Periods that lost all their trades.
    run_monthly_wash_trades(spark, trades(spark, rows[2:]), none, None, scratch, "s3")
    run_daily_whales(spark, trades(spark, rows[2:]), none, None, None, scratch)
    assert {str(r.start_date) for r in spark.read.parquet(os.path.join(scratch, "wash_pairs")).collect()} == {"2024-02-01"}
    assert {str(r.date)[:7] for r in spark.read.parquet(os.path.join(scratch, "whales")).collect()} == {"2024-02"}

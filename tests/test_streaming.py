"""Streams over out-of-order files, stopped and resumed, equal the batch results."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from nftlens.schemas import FEED_RESPONSES, NFT_TRADES
from nftlens.plans.ingest import ingested_trades
from nftlens.sources.tables import Tables
from nftlens.streaming import feed_ingest, wash_alerts
from tests.builders import trades


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split(spark, data_dir):
    """Trades in three files, newest block times first; the third file
    lands only after the stream has stopped once."""
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    root = tempfile.mkdtemp(prefix="nftlens-stream-")
    parts = t.nft_trades.withColumn("_p", F.when(F.month("block_time") == 3, 0).when(F.month("block_time") == 2, 1).otherwise(2))
    paths = []
    for p in range(3):
        loc = os.path.join(root, f"part{p}")
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(loc)
        paths.append(loc)
    return t, root, paths


def _feed(spark, root, files):
    src = os.path.join(root, "src")
    os.makedirs(src, exist_ok=True)
    for i, loc in enumerate(files):
        for f in os.listdir(loc):
            if f.endswith(".parquet"):
                os.link(os.path.join(loc, f), os.path.join(src, f"f{i}-{f}"))
    return src


def test_feed_stream_prefers_lowest_attempt(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    root = tempfile.mkdtemp(prefix="nftlens-feedstream-")
    resp = t.feed_responses
    # Higher attempts land first: one file per attempt, highest first.
    src = os.path.join(root, "src")
    for i, a in enumerate([3, 2, 1]):
        resp.where(F.col("attempt") == a).coalesce(1).write.parquet(os.path.join(root, f"a{a}"))
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(os.path.join(root, f"a{a}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(root, f"a{a}", f), os.path.join(src, f"{i}-{f}"))
    out = os.path.join(root, "out")
    feed_ingest.start(spark, src, out, out + "-ck", files_per_trigger=1).awaitTermination()
    got = feed_ingest.warehouse_view(spark, t.nft_trades, out)
    assert same(got, ingested_trades(t.nft_trades, spark.read.schema(FEED_RESPONSES).parquet(src)))


def test_feed_stream_takes_back_a_batch_that_became_unreadable(spark):
    """Attempt 2 lands readable; after a stop, attempt 1 lands unreadable (both made up for the test)."""
    root = tempfile.mkdtemp(prefix="nftlens-feedstream-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    row = {"block_time": "2024-03-28 01:00:00.000 UTC", "number_of_items": 1, "amount_original": 0.5, "amount_usd": 9, "token_id": "1",
           "buyer": "a", "seller": "b", "market": "m", "trade_category": "Buy", "trade_type": "Single Item Trade", "blockchain": "ethereum",
           "currency_symbol": "ETH", "nft_contract_address": "c"}
    body = json.dumps({"result": {"rows": [row], "metadata": {"datapoint_count": 2000}}})
    ledger = spark.createDataFrame([("k1", "o", 10), ("k2", "o", 20)], "address string, owner string, usage bigint")
    old = spark.createDataFrame([], NFT_TRADES)

    def land(attempt, text):
        at = dt.datetime(2024, 3, 28, 5, attempt, tzinfo=dt.timezone.utc)
        values = {"batch_id": "2024-03-28/s0000", "attempt": attempt, "account": f"k{attempt}", "status": 200, "fetched_at": at, "body": text}
        spark.createDataFrame([tuple(values[f.name] for f in FEED_RESPONSES)], FEED_RESPONSES).coalesce(1).write.mode("append").parquet(src)
        feed_ingest.start(spark, src, out, out + "-ck").awaitTermination()
        return (feed_ingest.warehouse_view(spark, old, out).count(),
                {r.address: r.usage for r in feed_ingest.ledger_view(spark, ledger, out).collect()})

    loaded, usage = land(2, body)
    assert loaded == 1 and usage["k2"] > 20 and usage["k1"] == 10
    assert land(1, "<html>") == (0, {"k1": 10, "k2": 20})


def test_wash_alerts_close_old_months(spark):
    """Trades made up for the test, one file per micro-batch."""
    root = tempfile.mkdtemp(prefix="nftlens-closing-")
    src, out = os.path.join(root, "src"), os.path.join(root, "out")
    stored = lambda: {str(r[0]) for r in spark.read.schema(wash_alerts.PARTIAL_SCHEMA).parquet(os.path.join(out, "partials")).select("month").distinct().collect()}

    def land(*rows):
        trades(spark, rows).coalesce(1).write.mode("append").parquet(src)
        wash_alerts.start(spark, src, out, out + "-ck", open_months=1).awaitTermination()
        return sorted((str(r.month), r.token_id, str(r.alert_time), r.trade_count) for r in wash_alerts.current(spark, out).collect())

    t = lambda when, token=1, buyer="a", seller="b": (when, "c", token, buyer, seller, 5)
    assert land(t("2024-01-05T01:00:00"), t("2024-02-01T01:00:00", 2)) == []
    # The later trade landed first; the alert has the pair's second trade in time.
    january = ("2024-01-01", "1", "2024-01-05 01:00:00", 2)
    assert land(t("2024-01-02T01:00:00", 1, "b", "a"), t("2024-04-01T01:00:00", 3)) == [january]
    assert stored() == {"2024-01-01", "2024-02-01", "2024-04-01"}
    # April came with the last micro-batch, so January and February are closed now.
    march = ("2024-03-01", "4", "2024-03-01 01:00:00", 2)
    assert land(t("2024-01-03T01:00:00"), t("2024-03-01T01:00:00", 4), t("2024-03-01T01:00:00", 4)) == [january, march]
    assert stored() == {"2024-03-01", "2024-04-01"}
    assert [str(r.block_time) for r in spark.read.parquet(os.path.join(out, "too_late")).collect()] == ["2024-01-03 01:00:00"]


def test_wash_alerts_deal_out_stored_trades_once(spark):
    """Counts made up for the test: two micro-batches, the first one stored twice."""
    at = lambda minute: dt.datetime(2024, 3, 1, 1, minute)
    stored = [("c", "1", "a", "b", at(5), 1, 0), ("c", "1", "a", "b", at(5), 1, 0), ("c", "1", "a", "b", at(2), 1, 1), ("c", "2", "a", "b", at(1), 2, 0),
              ("c", "3", "a", "b", at(1), 1, 1), ("c", "4", "a", "b", at(9), 3, 1)]
    partials = spark.createDataFrame([(*r, dt.date(2024, 3, 1)) for r in stored], wash_alerts.PARTIAL_SCHEMA)
    alerts = wash_alerts.second_trades(partials, 1)
    assert sorted((r.token_id, r.alert_time.minute, r.trade_count) for r in alerts.collect()) == [("1", 5, 2), ("4", 9, 3)]
    assert alerts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1

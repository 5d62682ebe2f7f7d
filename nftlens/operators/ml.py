"""Wallet behaviour models: wash-trading risk and behaviour clusters.

Features are per-wallet aggregates of the trade warehouse (DataFrame
aggregations and joins, one row per wallet). Models are Spark ML
estimators, so training and scoring run distributed: logistic regression
aggregates gradients across partitions, k-means assigns points per
partition and aggregates centroids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.columns import canonical_pair, full_address, month_start, short_address, utc_date
from nftlens.operators.market import token_flip_profit
from nftlens.operators.wash import merge_blacklist, wash_pairs
from nftlens.operators.whales import trades_before
from nftlens.session import checkpoint_dir

FEATURES = [
    "trades",
    "buy_share",
    "self_trade_share",
    "repeat_pair_share",
    "max_pair_token_trades",
    "counterparties_per_trade",
    "tokens_per_trade",
    "collections",
    "active_days",
    "log_usd",
    "flip_share",
]
SEED = 7


def wallet_features(trades: DataFrame) -> DataFrame:
    """One row per wallet with the behaviour features in ``FEATURES``.

    Trades are first counted by month, token and pair of wallets, and these
    counts are added up by wallet. Addresses are short until the end.
    """
    trades = trades.select("number_of_items", "block_time", "amount_usd", "token_id", *[
        short_address(c).alias(c) for c in ("nft_contract_address", "buyer", "seller")])
    p1, p2 = canonical_pair("buyer", "seller")
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth(utc_date("block_time")) - 1)
    groups = trades.groupBy(
        month_start("block_time").alias("month"), "nft_contract_address", "token_id", p1.alias("p1"), p2.alias("p2"),
    ).agg(F.count(F.lit(1)).alias("g"), F.count_if(F.col("buyer") == p1).alias("bought"), F.bit_or(day).alias("days"), F.sum("amount_usd").alias("usd"))
    # Both sides of a self-trade are the same wallet's.
    legs = groups.select("month", "g", "days", "usd", (F.col("p1") == F.col("p2")).alias("is_self"), F.inline(F.array(
        F.struct(F.col("p1").alias("address"), F.col("bought").alias("buys")),
        F.struct(F.col("p2").alias("address"), (F.col("g") - F.col("bought")).alias("buys")),
    )))
    share = lambda n: F.sum(n) / F.sum("trades")
    months = legs.groupBy("address", "month").agg(
        F.sum("g").alias("trades"), F.sum("buys").alias("buys"), F.sum(F.when(F.col("is_self"), F.col("g")).otherwise(0)).alias("self"),
        F.sum(F.when(F.col("g") >= 2, F.col("g")).otherwise(0)).alias("repeated"), F.max("g").alias("most"),
        F.bit_or("days").alias("days"), F.sum("usd").alias("usd"))
    sums = months.groupBy("address").agg(
        F.sum("trades").alias("trades"), share("buys").alias("buy_share"), share("self").alias("self_trade_share"),
        share("repeated").alias("repeat_pair_share"), F.max("most").cast("double").alias("max_pair_token_trades"),
        F.sum(F.bit_count("days")).cast("double").alias("active_days"), F.log1p(F.sum("usd").cast("double")).alias("log_usd"))
    # Distinct counts read the trades again, which ships less than the groups with their wallets and tokens would.
    partners = trades.select(F.inline(F.array(
        F.struct(F.col("buyer").alias("address"), F.col("seller").alias("other")), F.struct(F.col("seller").alias("address"), F.col("buyer").alias("other")),
    ))).groupBy("address").agg(F.count_distinct("other").alias("_cp"))
    held = trades.select(F.explode(F.array("buyer", "seller")).alias("address"), "nft_contract_address", "token_id")
    tokens = held.groupBy("address", "nft_contract_address").agg(F.count_distinct("token_id").alias("n")) \
        .groupBy("address").agg(F.sum("n").alias("_tokens"), F.count(F.lit(1)).cast("double").alias("collections"))
    flips = token_flip_profit(trades).groupBy(F.col("seller").alias("address")).agg(F.count(F.lit(1)).alias("_flips"))
    return sums.join(partners, "address").join(tokens, "address").join(flips, "address", "left").select(
        full_address("address").alias("address"),
        F.col("trades").cast("double").alias("trades"),
        "buy_share", "self_trade_share", "repeat_pair_share", "max_pair_token_trades",
        (F.col("_cp") / F.col("trades")).alias("counterparties_per_trade"),
        (F.col("_tokens") / F.col("trades")).alias("tokens_per_trade"),
        "collections", "active_days", "log_usd",
        (F.coalesce("_flips", F.lit(0)) / F.col("trades")).alias("flip_share"),
    )


RISK_FEATURES = ["trades", "partners", "tokens", "days", "usd", "repeated_tokens", "repeated_partners", "buy_share"]


def risk_features(trades: DataFrame, until: dt.date) -> DataFrame:
    """One row per wallet with ``RISK_FEATURES`` of its trades before ``until``.

    Counts are per month of the history, on a log scale, so a model fitted to
    a shorter history holds for a longer one.
    """
    past = trades_before(trades, until)
    first = past.agg(F.min(month_start("block_time"))).first()[0]
    months = max(1, (until.year - first.year) * 12 + until.month - first.month) if first else 1
    legs = past.select("block_time", "amount_usd", "nft_contract_address", "token_id", F.inline(F.array(
        F.struct(F.col("buyer").alias("address"), F.col("seller").alias("other"), F.lit(1).alias("is_buy")),
        F.struct(F.col("seller").alias("address"), F.col("buyer").alias("other"), F.lit(0).alias("is_buy")))))
    sums = legs.groupBy("address").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("other").alias("partners"),
        F.count_distinct("nft_contract_address", "token_id").alias("tokens"),
        F.count_distinct(utc_date("block_time")).alias("days"),
        F.sum(F.col("amount_usd").cast("double")).alias("usd"), F.avg("is_buy").alias("buy_share"))
    rate = lambda c: F.log1p(c / months)
    return sums.select(
        "address", rate(F.col("n")).alias("trades"), *[rate(F.col(c)).alias(c) for c in ("partners", "tokens", "days", "usd")],
        rate(F.col("n") - F.col("tokens")).alias("repeated_tokens"), rate(F.col("n") - F.col("partners")).alias("repeated_partners"), "buy_share")


def wash_wallet_classifier(trades: DataFrame, blacklist: DataFrame, month: dt.date) -> tuple[DataFrame, float | None]:
    """Risk of every wallet to be blacklisted from ``month`` (a first day) on.

    The model learns from the month before: the trades up to it, of wallets not
    blacklisted by then, against who was blacklisted in it. It then scores the
    trades before ``month``. Later trades and flags change no risk; wallets
    without an earlier trade share the average risk.

    Returns (address, flagged_before, flagged_later, risk), where flags come
    from the blacklist merged with every month's wash pairs, and the area under
    ROC of ``risk`` for later flags among wallets that had traded and weren't
    flagged before; None if they are all alike.
    """
    checkpoint_dir(trades.sparkSession)
    earlier = (month - dt.timedelta(days=1)).replace(day=1)
    flags = lambda t, b: merge_blacklist(b, wash_pairs(t, None)).groupBy(F.col("participant").alias("address")) \
        .agg(F.min("written_date").alias("flagged"))
    known = flags(trades_before(trades, month), blacklist.where(F.col("written_date") < F.lit(month)))
    train = (
        risk_features(trades, earlier).join(known, "address", "left")
        .where(F.col("flagged").isNull() | (F.col("flagged") >= F.lit(earlier)))
        .withColumn("label", F.col("flagged").isNotNull().cast("double")).checkpoint()
    )
    average = train.agg(F.avg("label")).first()[0] or 0.0
    seen = risk_features(trades, month)
    if 0 < average < 1:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]).fit(train)
        seen = model.transform(seen).select("address", vector_to_array("probability")[1].alias("estimate"))
    else:
        seen = seen.select("address", F.lit(average).alias("estimate"))
    wallets = trades.select(F.explode(F.array("buyer", "seller")).alias("address")).distinct()
    scored = (
        wallets.join(seen, "address", "left").join(flags(trades, blacklist), "address", "left")
        .select("address", F.coalesce(F.col("flagged") < F.lit(month), F.lit(False)).alias("flagged_before"),
                F.coalesce(F.col("flagged") >= F.lit(month), F.lit(False)).alias("flagged_later"),
                F.coalesce("estimate", F.lit(average)).alias("risk"), F.col("estimate").isNotNull().alias("traded"))
        .checkpoint()
    )
    judged = scored.where("traded and not flagged_before").select("risk", F.col("flagged_later").cast("double").alias("label"))
    alike = judged.select("label").distinct().count() < 2
    auc = None if alike else BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(judged)
    return scored.drop("traded"), auc


# Behaviours a named cluster stands out on, in naming order.
CLUSTER_TRAITS = [
    ("washers", ["repeat_pair_share", "self_trade_share"]),
    ("market_makers", ["activity", "balance"]),
    ("flippers", ["flip_share"]),
    ("collectors", ["buy_share"]),
]
CLUSTER_FEATURES = ["activity", "balance", "buy_share", "self_trade_share", "repeat_pair_share", "flip_share", "log_usd"]


def wallet_behavior_clusters(trades: DataFrame, k: int = 4) -> DataFrame:
    """Cluster wallets by behaviour with k-means on standardized features
    and name each cluster by the trait its centre stands out on most.

    Returns address, cluster, cluster_name and the features.
    """
    checkpoint_dir(trades.sparkSession)
    feats = wallet_features(trades).checkpoint(eager=True)
    # A log scale, so that a few very busy wallets don't stretch it; balance is 1 for as many sales as purchases.
    feats = feats.withColumn("activity", F.log1p("trades")).withColumn("balance", 1 - F.abs(2 * F.col("buy_share") - 1))
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    centers = model.stages[-1].clusterCenters()
    # Greedy naming: each trait takes the unnamed cluster whose centre is
    # highest on its traits together (centres are in standardized units).
    names = {}
    for name, traits in CLUSTER_TRAITS[:k]:
        at = [CLUSTER_FEATURES.index(x) for x in traits]
        free = [c for c in range(len(centers)) if c not in names]
        if free:
            names[max(free, key=lambda c: sum(centers[c][at]))] = name
    spark = feats.sparkSession
    name_df = spark.createDataFrame([(int(c), n) for c, n in names.items()], "cluster int, cluster_name string")
    out = model.transform(feats).join(F.broadcast(name_df), "cluster", "left")
    return out.select(
        "address", F.col("cluster").cast("int"), F.coalesce("cluster_name", F.lit("other")).alias("cluster_name"), *FEATURES
    )

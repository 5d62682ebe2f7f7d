"""Approximate aggregates for dashboards over the whole history.

* Distinct wallets use HyperLogLog sketches (Apache DataSketches, built into
  Spark). One sketch per collection-day is built in a single pass, and the
  per-day figure merges those sketches instead of re-reading trades.
* Price quantiles use Spark's Greenwald-Khanna ``percentile_approx``, whose
  per-group state is bounded by its accuracy, not by the group's size.
* Heavy hitters come from a frequent-items sketch per month, built in one pass.
* Owner-set similarity uses MinHash signatures with LSH banding, so only
  contracts that collide in some band are compared, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlens.functions.columns import month_start, utc_date

HLL_LG_K = 13  # 2^13 registers: relative standard error about 1.2%
QUANTILE_ACCURACY = 1000  # rank error at most n / 1000
ITEMS_TRACKED = 10_000  # wallets a frequent-items sketch keeps: error below total / 2000
MINHASH_PERMUTATIONS = 400
MINHASH_BAND_ROWS = 4  # 100 bands of 4 rows: a pair with J = 0.6 collides with probability > 0.999999


def approx_distinct_traders_daily(trades: DataFrame) -> DataFrame:
    """Estimated distinct wallets and exact trades per day and collection,
    plus one row per day over all collections (nft_contract_address NULL)."""
    legs = trades.select(
        utc_date("block_time").alias("date"),
        "nft_contract_address",
        F.inline(F.array(
            F.struct(F.col("buyer").alias("address"), F.lit(1).alias("t")),
            F.struct(F.col("seller").alias("address"), F.lit(0).alias("t")),
        )),
    )
    per = legs.groupBy("date", "nft_contract_address").agg(
        F.hll_sketch_agg("address", HLL_LG_K).alias("sk"), F.sum("t").cast("bigint").alias("trades")
    )
    daily = per.groupBy("date").agg(
        F.hll_union_agg("sk").alias("sk"), F.sum("trades").cast("bigint").alias("trades")
    ).select("date", F.lit(None).cast("string").alias("nft_contract_address"), "sk", "trades")
    both = per.unionByName(daily)
    return both.select(
        "date", "nft_contract_address",
        F.round(F.hll_sketch_estimate("sk")).cast("bigint").alias("wallets"),
        "trades",
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p10/p50/p90/p99 of USD price per month and collection."""
    qs = F.percentile_approx(F.col("amount_usd").cast("double"), [0.1, 0.5, 0.9, 0.99], accuracy)
    agg = trades.groupBy(month_start("block_time").alias("month"), "nft_contract_address").agg(
        F.count(F.lit(1)).alias("n"), qs.alias("q")
    )
    return agg.select(
        "month", "nft_contract_address", "n",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"), F.col("q")[3].alias("p99"),
    )


def heavy_hitter_wallets(trades: DataFrame, share: float = 0.01, k: int = 100) -> DataFrame:
    """Per month, wallets appearing in more than ``share`` of the month's
    trade sides (at most ``k``), with their estimated appearances.

    One pass over the trades fills a frequent-items sketch and the month's
    total. An estimate is never below the true count and exceeds it by at most
    4.7 / ITEMS_TRACKED of the total, so no wallet above the share is missed.
    """
    legs = trades.select(month_start("block_time").alias("month"), F.explode(F.array("buyer", "seller")).alias("wallet"))
    top = F.expr(f"approx_top_k(wallet, {k}, {ITEMS_TRACKED})")
    months = legs.groupBy("month").agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    listed = months.select("month", "n", F.inline("top")).where(F.col("count") > F.col("n") * F.lit(share))
    return listed.select("month", F.col("item").alias("wallet"), F.col("count").alias("est_trades"))


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, permutations: int = MINHASH_PERMUTATIONS) -> DataFrame:
    """(set, i, h): the i-th MinHash of each set's distinct items.

    Each item is hashed with ``permutations`` seeds; the minimum per seed
    and set is taken by a partially aggregated ``groupBy``.
    """
    items = members.select(set_col, item_col).distinct()
    hashed = items.select(
        set_col,
        F.posexplode(F.array(*[F.xxhash64(F.col(item_col), F.lit(i)) for i in range(permutations)])).alias("i", "h"),
    )
    return hashed.groupBy(set_col, "i").agg(F.min("h").alias("h"))


def similar_pairs(signatures: DataFrame, set_col: str, threshold: float = 0.5,
                  permutations: int = MINHASH_PERMUTATIONS, band_rows: int = MINHASH_BAND_ROWS) -> DataFrame:
    """Pairs of sets (a < b) whose estimated Jaccard is at least ``threshold``.

    Signatures are cut into bands; sets sharing a band's values land in the
    same bucket and become candidates. Candidates are scored by the share of
    equal signature positions.
    """
    bands = signatures.withColumn("band", (F.col("i") / band_rows).cast("int")).groupBy(set_col, "band").agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "h")))).alias("bucket")
    )
    a = bands.select(F.col(set_col).alias("a"), "band", "bucket")
    b = bands.select(F.col(set_col).alias("b"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = signatures.select(F.col(set_col).alias("a"), "i", F.col("h").alias("ha"))
    sb = signatures.select(F.col(set_col).alias("b"), "i", F.col("h").alias("hb"))
    scored = (
        candidates.join(sa, "a")
        .join(sb, ["b", "i"])
        .groupBy("a", "b")
        .agg((F.count_if(F.col("ha") == F.col("hb")) / F.lit(permutations)).alias("est_jaccard"))
    )
    return scored.where(F.col("est_jaccard") >= threshold)


def approx_owner_jaccard(owners: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Contract pairs with strongly overlapping owner sets (MinHash + LSH)."""
    sig = minhash_signatures(owners, "contract", "owner_address")
    return similar_pairs(sig, "contract", threshold).select(
        F.col("a").alias("contract_a"), F.col("b").alias("contract_b"), "est_jaccard"
    )

"""Batches that were loaded into the trade table more than once.

Loading a batch k times multiplies the copies of each of its rows by k. So k is
the greatest common divisor of the copy counts of all its distinct rows, and
one load is left when every count is divided by it. Rows that repeat within one
load stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.operators.wash import wash_pairs
from nftlens.schemas import NFT_TRADES
from nftlens.session import checkpoint_dir

COLUMNS = [f.name for f in NFT_TRADES.fields]
#: Euclid's algorithm ends within so many steps for any two longs.
STEPS = 92


def greatest_common_divisor(numbers: Column) -> Column:
    """Greatest common divisor of an array of positive longs; 0 if it is empty."""

    def of_two(a: Column, b: Column) -> Column:
        pair = F.struct(a.alias("a"), b.alias("b"))
        step = lambda p, _: F.when(p["b"] == 0, p).otherwise(F.struct(p["b"].alias("a"), F.try_mod(p["a"], p["b"]).alias("b")))
        return F.aggregate(F.array_repeat(F.lit(0), STEPS), pair, step, lambda p: p["a"])

    # One is reached at once where some row has a single copy.
    return F.when(F.array_contains(numbers, F.lit(1).cast("long")), F.lit(1).cast("long")).otherwise(
        F.aggregate(numbers, F.lit(0).cast("long"), of_two))


def loads(copies: DataFrame) -> DataFrame:
    """(batch_id, loads) from rows (batch_id, copies), one per distinct row. A
    batch of n rows has less than sqrt(2n) different counts, so the set stays small."""
    return copies.groupBy("batch_id").agg(greatest_common_divisor(F.collect_set("copies")).alias("loads"))


def single_loads(trades: DataFrame) -> DataFrame:
    """Distinct rows of the batches loaded more than once, with the number of
    loads and the copies that one load had; written once to the checkpoint folder.

    Most batches are told apart by counting row hashes, which moves a few bytes
    per row. Equal hashes of different rows can only raise a divisor, never
    lower it, so no repeated batch is missed; the rows of the rest are counted exactly.
    """
    checkpoint_dir(trades.sparkSession)
    hashed = trades.groupBy("batch_id", F.xxhash64(*COLUMNS).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    suspects = loads(hashed).where(F.col("loads") > 1).select("batch_id")
    copies = trades.join(suspects, "batch_id", "left_semi").groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    return copies.join(loads(copies).where(F.col("loads") > 1), "batch_id").withColumn(
        "copies", F.expr("copies div loads")).select(*COLUMNS, "copies", "loads")


def with_copies(rows: DataFrame) -> DataFrame:
    """Each row ``copies`` times."""
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS)


def undo_repeated_loads(trades: DataFrame, single: DataFrame | None = None) -> DataFrame:
    """The trade table with one load of every batch. Other batches stay as they
    are, also where their rows repeat, and so do rows without a batch."""
    single = single_loads(trades) if single is None else single
    untouched = trades.join(single.select("batch_id").distinct(), "batch_id", "left_anti")
    return untouched.select(*COLUMNS).unionByName(with_copies(single))


def repair_report(single: DataFrame) -> DataFrame:
    """Per repaired batch: how often it was loaded, and its rows before and after."""
    after = F.sum("copies")
    return single.groupBy("batch_id", "loads").agg((after * F.col("loads")).alias("rows_before"), after.alias("rows_after"),
                                                   (after * (F.col("loads") - 1)).alias("rows_removed"))


def pairs_from_repeats(trades: DataFrame, repaired: DataFrame, single: DataFrame) -> DataFrame:
    """Wash pairs that only the extra loads produced. Only tokens of repaired
    batches can have lost any."""
    keys = ["start_date", "nft_contract_address", "token_id", "participant1", "participant2"]
    tokens = single.select("nft_contract_address", "token_id").distinct()
    before = wash_pairs(trades).join(tokens, ["nft_contract_address", "token_id"], "left_semi")
    return before.join(wash_pairs(repaired).select(*keys), keys, "left_anti")

"""Undoing repeated loads, on trades made up for the test."""

import math
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from nftlens.operators import repeats
from tests.builders import trades


def test_greatest_common_divisor(spark):
    rng = random.Random(1)
    lists = [[rng.randrange(1, 10 ** rng.randrange(1, 18)) * k for _ in range(rng.randrange(1, 5))] for k in (1, 2, 6, 35) for _ in range(20)]
    lists += [[], [7], [12, 18], [2880067194370816120, 4660046610375530309]]  # neighbouring Fibonacci numbers take the most steps
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<long>")
    got = {r.i: r.k for r in df.select("i", repeats.greatest_common_divisor(F.col("x")).alias("k")).collect()}
    assert got == {i: math.gcd(*x) for i, x in enumerate(lists)}


def batches(spark):
    """Copy counts 2, 2, 4; 1, 3; 3, 3; and one pair that only repeats made."""
    t = lambda token, buyer, seller, hour=1: (f"2024-03-01T{hour:02}:00:00", "c", token, buyer, seller, 5)
    groups = {"a": [t(1, "x", "y")] * 2 + [t(2, "x", "y")] * 2 + [t(3, "x", "y")] * 4, "b": [t(4, "p", "q")] + [t(5, "p", "q")] * 3,
              "d": [t(6, "m", "n", 0)] * 3 + [t(7, "m", "n")] * 3}
    parts = [trades(spark, rows).withColumn("batch_id", F.lit(b)) for b, rows in groups.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def copies(df):
    return sorted((b, t, n) for (b, t), n in Counter((r.batch_id, int(r.token_id)) for r in df.collect()).items())


def test_rows_without_a_batch_and_empty_table(spark):
    df = batches(spark).withColumn("batch_id", F.lit(None).cast("string"))
    assert repeats.undo_repeated_loads(df).count() == df.count()
    assert repeats.undo_repeated_loads(df.limit(0)).count() == 0

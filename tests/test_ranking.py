"""Distributed row numbers, running maxima and previous rows equal windowed
ones, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nftlens.operators.ranking import (
    _with_ranges,
    group_previous,
    group_row_number,
    group_running_max,
    group_running_sum,
    window_row_number,
)


def data(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", rnd.randint(0, 50), f"a{i:05d}") for i in range(3000)]
    return spark.createDataFrame(rows, "g string, v int, a string")


def test_matches_window(spark):
    df = data(spark)
    order = [("v", False), "a"]
    for parts in (1, 3, 16):
        got = group_row_number(df, ["g"], order, "rn", partitions=parts).select("g", "a", "rn")
        exp = window_row_number(df, ["g"], order, "rn").select("g", "a", "rn")
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_running_sum_of_counts(spark):
    df = data(spark).groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = {(r.g, r.v): r.cum for r in group_running_sum(df, ["g"], ["v"], "c", "cum", partitions=5).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.g, r.v))
    acc = {}
    for r in rows:
        acc[r.g] = acc.get(r.g, 0) + r.c
        assert got[(r.g, r.v)] == acc[r.g]


def test_hot_group_spreads_after_joins(spark):
    keys = spark.range(20_000).withColumn("g", F.lit("hot")).join(spark.range(20_000).withColumnRenamed("id", "b"), F.col("id") == F.col("b"))
    df = keys.join(spark.range(20_000).withColumnRenamed("id", "c"), F.col("b") == F.col("c"))
    sizes = [r["count"] for r in _with_ranges(df, ["g"], ["id"], 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_previous_row_matches_lag(spark):
    # A null group key forms its own group, as in a window.
    df = data(spark).union(spark.createDataFrame([(None, 5, "n1"), (None, 2, "n2")], "g string, v int, a string"))
    order = [("v", False), "a"]
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "a")
    exp = df.select("g", "a", F.lag("a").over(w).alias("prev_a"), F.lag("v").over(w).alias("prev_v"))
    for parts in (1, 4, 16):
        got = group_previous(df, ["g"], order, ["a", "v"], partitions=parts)
        assert same(got.select("g", "a", "prev_a", "prev_v"), exp)
    assert same(group_previous(df, ["g"], order, ["a", "v"]).select("g", "a", "prev_a", "prev_v"), exp)


def test_running_max_matches_window(spark):
    df = data(spark).withColumn("x", F.when(F.col("v") % 4 == 0, F.struct(F.col("v").alias("v"), F.col("a").alias("a"))))
    order = ["a"]
    w = Window.partitionBy("g").orderBy("a").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.select("g", "a", F.max("x").over(w).alias("m"))
    for parts in (1, 5):
        got = group_running_max(df, ["g"], order, F.col("x"), "m", partitions=parts)
        assert same(got.select("g", "a", "m"), exp)

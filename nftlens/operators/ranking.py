"""Exact ROW_NUMBER, running sums, running max and previous rows within
groups, spread over many tasks.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of
a group to one task. A daily ranking of all active wallets makes each day a
group, so one busy day would be sorted by a single task. The operators here
cut the whole key space (group, order) into ``n`` contiguous ranges instead:

1. Spark's range partitioner deals the rows out by (group, order); equal keys
   stay together.
2. Each row keeps the number of its range. The rows are written once, so that
   number stays the same in every later read and task retry.
3. A window over (range, group) gives the position inside the range. Only a
   group that a range begins with can have rows in earlier ranges; the totals
   of those are a tiny table, sent to all tasks.

Because ranges follow the sort key and not the group, a group holding a
large share of the rows is sorted by many tasks. The same ranges give a
running max (the offset is the max of earlier ranges) and the previous row
of each row.

``top_ranked`` gives the exact positions of the first rows only, without
sorting all rows across tasks.

``top_rows`` is the cheap form for a top-k cut of one ordering: Spark plans a
partial per-partition limit (WindowGroupLimit) before the shuffle, so each
group ships at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.session import stored

#: The lower bits of a place: the row's number inside its range.
PLACE_IN_RANGE = (1 << 33) - 1

# An order item is a column name (ascending) or (name, ascending).
OrderItem = "str | tuple[str, bool]"


def _order_items(order) -> list[tuple[str, bool]]:
    return [(o, True) if isinstance(o, str) else (o[0], bool(o[1])) for o in order]


def _sort_columns(order) -> list[Column]:
    return [F.col(n).asc() if asc else F.col(n).desc() for n, asc in _order_items(order)]


def _same(left: Sequence[Column], prefix: str) -> Column:
    """Null-safe equality with the columns ``prefix0``, ``prefix1``...: a null
    group is a group of its own, as in a window."""
    return reduce(and_, [c.eqNullSafe(F.col(f"{prefix}{i}")) for i, c in enumerate(left)], F.lit(True))


def _taken_over(df: DataFrame, dealt_by: Sequence[str]) -> DataFrame:
    """Rows of the groups that a range begins with. Only these can lie in
    several ranges, so their totals are a table of about one row per range."""
    if not dealt_by:
        return df
    begun = df.where(F.col("_at").bitwiseAND(F.lit(PLACE_IN_RANGE)) == 0).select(*[F.col(g).alias(f"_bg{i}") for i, g in enumerate(dealt_by)]).distinct()
    return df.join(F.broadcast(begun), _same([F.col(g) for g in dealt_by], "_bg"), "left_semi")


def _running_in_ranges(df, group_cols, order, value, how, name, total=None, dealt_by=None):
    """Running ``how`` ("sum" or "max") of the ``value`` column expression,
    computed inside each range and completed with the totals of earlier
    ranges of the same group. ``total`` names a column for the group's whole
    sum. ``dealt_by`` are the group columns that the ranges follow (all)."""
    agg = F.sum if how == "sum" else F.max
    inside = Window.partitionBy("_range", *group_cols)
    numbered = df.withColumn("_local", agg(value).over(inside.orderBy(*_sort_columns(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if total:
        numbered = numbered.withColumn("_all", agg(value).over(inside))
    per_range = _taken_over(df, group_cols if dealt_by is None else dealt_by).groupBy("_range", *group_cols).agg(agg(value).alias("_n"))
    whole = Window.partitionBy(*group_cols)
    offsets = per_range.select(
        F.col("_range").alias("_or"), *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group_cols)],
        agg("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"), agg("_n").over(whole).alias("_whole"))
    joined = numbered.join(F.broadcast(offsets), (F.col("_range") == F.col("_or")) & _same([F.col(g) for g in group_cols], "_og"), "left")
    if how == "sum":
        done = (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
    else:
        # greatest() skips nulls, as max() does.
        done = F.greatest(F.col("_local"), F.col("_offset"))
    if total:
        joined = joined.withColumn(total, F.coalesce("_whole", "_all").cast("bigint"))
    return joined.withColumn(name, done).drop("_range", "_at", "_local", "_all", "_offset", "_whole", "_or", *[f"_og{i}" for i in range(len(group_cols))])


def _with_ranges(df: DataFrame, group_cols: Sequence[str], order, partitions: int | None = None) -> DataFrame:
    """``df`` dealt out and sorted by (group, order), with each row's range in
    ``_range`` and its place in ``_at``, written once."""
    keys = [*[F.col(g) for g in group_cols], *_sort_columns(order)]
    dealt = df.repartitionByRange(_partitions(df, partitions), *keys).sortWithinPartitions(*keys)
    return stored(dealt.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    orders: dict,
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """For each ``name: order`` in ``orders``, add ``name`` = running sum of
    ``weight`` (1 per row when None) over the rows of each group up to and
    including this one.

    With unique order keys inside a group this is an exact
    ROW_NUMBER (or a cumulative count); rows with equal keys share a range,
    so ties only need equal results, as for counts of equal values.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    for name, order in orders.items():
        df = _running_in_ranges(_with_ranges(df, group_cols, order, partitions), group_cols, order, w, "sum", name)
    return df


def group_running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order,
    value: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows of each group up to and
    including this one in ``order`` (nulls skipped): a running
    ``max(value).over(window)`` that stays spread over many tasks when one
    group holds a large share of the rows. Rows tied on the whole order must
    not change the running max between them for the result to be exact.
    """
    return _running_in_ranges(_with_ranges(df, group_cols, order, partitions), group_cols, order, value, "max", name)


def group_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order,
    cols: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the group
    in ``order`` (null on a group's first row), as ``lag(c)`` over a window.

    Inside a range the previous row comes from a window; the first row of a
    group that goes on from an earlier range takes that range's last row, so no
    task holds a whole group. Rows tied on the whole order must agree on
    ``cols`` for the result to be deterministic.
    """
    ranged = _with_ranges(df, group_cols, order, partitions)
    row = F.struct(*cols)
    before = ranged.withColumn("_before", F.lag(row).over(Window.partitionBy("_range", *group_cols).orderBy("_at")))
    ends = _taken_over(ranged, group_cols).groupBy("_range", *group_cols).agg(F.min("_at").alias("_first"), F.max_by(row, "_at").alias("_end"))
    carried = ends.select("_first", F.lag("_end").over(Window.partitionBy(*group_cols).orderBy("_range")).alias("_carried"))
    joined = before.join(F.broadcast(carried), F.col("_at") == F.col("_first"), "left").withColumn("_before", F.coalesce("_before", "_carried"))
    return joined.select(*df.columns, *[F.col("_before")[c].alias(prefix + c) for c in cols])


def top_ranked(df: DataFrame, group: str, orders: dict, k: int) -> DataFrame:
    """Rows among the first ``k`` of their group in any of the ``orders``, with
    their exact position in each of them, as ``group_running_sums`` numbers
    all rows. For distinct rows and few groups, such as calendar days.

    Only the chosen rows, at most ``k`` per order and group, are sent to all
    tasks. The others are counted by the chosen rows they lie between.
    Order columns are numbers, descending, or any type, ascending.
    """
    def key(order) -> Column:
        return F.struct(*[(F.col(n) if asc else -F.col(n)).alias(f"k{i}") for i, (n, asc) in enumerate(_order_items(order))])

    columns = df.columns
    chosen = reduce(DataFrame.unionByName, [top_rows(df, [group], order, "_top", k).drop("_top") for order in orders.values()]).distinct()
    chosen = stored(chosen)
    marks = chosen.groupBy(F.col(group).alias("_group")).agg(*[F.sort_array(F.collect_list(key(o))).alias(f"_marks{i}") for i, o in enumerate(orders.values())])
    placed = df.join(F.broadcast(marks), F.col(group).eqNullSafe(F.col("_group")))
    for i, order in enumerate(orders.values()):
        # Binary search for the number of chosen rows that come before this one.
        placed = placed.withColumn("_key", key(order)).withColumn("_slot", F.lit(0))
        for bit in reversed(range((k * len(orders)).bit_length())):
            further = F.col("_slot") + (1 << bit)
            placed = placed.withColumn("_slot", F.when(F.get(f"_marks{i}", further - 1) < F.col("_key"), further).otherwise(F.col("_slot")))
        placed = placed.withColumnRenamed("_slot", f"_slot{i}")
    slots = placed.select("_group", F.inline(F.array(*[F.struct(F.lit(i).alias("_order"), F.col(f"_slot{i}").alias("_slot")) for i in range(len(orders))])))
    counts = slots.groupBy("_group", "_order", "_slot").agg(F.count(F.lit(1)).alias("_n"))
    reached = stored(counts.withColumn("_position", F.sum("_n").over(Window.partitionBy("_group", "_order").orderBy("_slot"))))
    for i, (name, order) in enumerate(orders.items()):
        place = F.row_number().over(Window.partitionBy(group).orderBy(*_sort_columns(order))) - 1
        at = reached.where(F.col("_order") == i).select("_group", "_slot", F.col("_position").alias(name))
        chosen = chosen.withColumn("_place", place).join(at, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_place") == F.col("_slot"))).drop("_group", "_slot", "_place")
    return chosen.select(*columns, *orders)


def group_running_sum(df, group_cols, order, weight, name, partitions=None) -> DataFrame:
    """Running sum of ``weight`` in ``order`` within each group (see above)."""
    return group_running_sums(df, group_cols, {name: order}, weight, partitions)


def group_running_share(
    df: DataFrame,
    group_cols: Sequence[str],
    order,
    weight: str,
    name: str,
    total: str,
    copied: tuple[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``weight`` as ``name``, and the group's whole sum as ``total``.

    ``copied`` names one more group column and an array of its values, for
    rows that belong to several groups, such as sliding windows. Each task
    makes these copies itself, after the rows were dealt out.
    """
    ranged, groups = _with_ranges(df, group_cols, order, partitions), list(group_cols)
    if copied:
        ranged = ranged.repartition(_partitions(df, partitions), "_range", *groups).withColumn(copied[0], F.explode(copied[1]))
        groups.append(copied[0])
    return _running_in_ranges(ranged, groups, order, F.col(weight), "sum", name, total, dealt_by=group_cols)


def group_row_number(df: DataFrame, group_cols: Sequence[str], order, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group.

    ``order`` must be a total order within a group (end it with a unique
    column) for the numbering to be deterministic.
    """
    return group_running_sums(df, group_cols, {name: order}, None, partitions)


def window_row_number(df: DataFrame, group_cols: Sequence[str], order, name: str) -> DataFrame:
    """Plain windowed ROW_NUMBER; right when groups are known to be small."""
    w = Window.partitionBy(*group_cols).orderBy(*_sort_columns(order))
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_rows(df: DataFrame, group_cols: Sequence[str], order, name: str, k: int) -> DataFrame:
    """Rows with ROW_NUMBER <= k per group, numbered in ``name``."""
    return window_row_number(df, group_cols, order, name).where(F.col(name) <= k)

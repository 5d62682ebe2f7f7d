"""Graph analytics over wallets: PageRank of money flow, wash-pair components.

Both algorithms iterate DataFrame joins and aggregations; the driver only
loops over iterations and reads one or two scalars per iteration (a
convergence measure), never graph data. Each iteration's state is written to
shared files, so a lost executor replays at most one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.operators.components import star_components
from nftlens.operators.ranking import group_row_number
from nftlens.session import checkpoint_dir, stored

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000
#: Links of one wallet that a task holds at most, about.
LINKS_PER_PART = 50_000
#: Links that a task of a PageRank step reads, about (some 100 MB).
LINKS_PER_TASK = 4_000_000


def money_flow_edges(trades: DataFrame) -> DataFrame:
    """(src, dst, w): USD paid by buyer src to seller dst, self-trades and
    zero-weight edges dropped."""
    return (
        trades.where(F.col("buyer") != F.col("seller"))
        .groupBy(F.col("buyer").alias("src"), F.col("seller").alias("dst"))
        .agg(F.sum("amount_usd").alias("w"))
        .where(F.col("w") != 0)
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_iter: int = MAX_ITERATIONS, links_per_part: int = LINKS_PER_PART) -> DataFrame:
    """PageRank with weighted out-edges and uniform redistribution of the
    rank held by nodes without out-edges. Returns (node, pagerank).

    Iterates until the total absolute change is below ``tol``. The links stay
    where they are, in few large tasks: a step sends them the ranks and ships
    back one sum per task and node. Numbers as nodes make both small.

    A busy node's links are dealt into parts of about ``links_per_part``; its
    rank is copied to each part, so no task holds all links of one node.
    """
    spark = nodes.sparkSession
    # Nodes and edges feed the links, the start vector and the out-weights:
    # each is computed once from the trades.
    nodes, edges = stored(nodes), stored(edges)
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("pagerank"))
    out = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("w").cast("double").alias("_out"), (1 + F.floor(F.count(F.lit(1)) / links_per_part)).cast("int").alias("_parts"))
    pr = stored(nodes.dropna().join(out, "node", "left").select("node", "_out", F.coalesce("_parts", F.lit(0)).alias("_parts"), F.lit(1.0 / n_nodes).alias("pr")))
    # At most one row per ``links_per_part`` edges.
    busy = pr.where(F.col("_parts") > 1).select(F.col("node").alias("src"), "_parts")
    tasks = max(spark.sparkContext.defaultParallelism, 1 + edges.count() // LINKS_PER_TASK)
    links = (
        edges.join(F.broadcast(busy), "src", "left")
        .select("src", F.coalesce(F.pmod(F.hash("dst"), "_parts"), F.lit(0)).alias("part"), "dst", F.col("w").cast("double").alias("w"))
        .repartition(tasks, "src", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Filled here, so that its shuffle files outlast the steps, which free theirs.
    links.count()
    dangling = pr.where(F.col("_parts") == 0).count() / n_nodes
    for _ in range(max_iter):
        teleport = (1.0 - damping) / n_nodes + damping * dangling / n_nodes
        shares = pr.where(F.col("_parts") > 0).select(
            F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("part"), (F.col("pr") / F.col("_out")).alias("share"))
        # Hashing the ranks spares sorting the links in every step.
        received = (
            links.join(shares.repartition(tasks, "src", "part").hint("shuffle_hash"), ["src", "part"])
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("w")).alias("_in"))
        )
        pr = stored(pr.join(received, "node", "left").select(
            "node", "_out", "_parts", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("pr"),
            F.col("pr").alias("_old")))
        stats = pr.agg(
            F.sum(F.abs(F.col("pr") - F.col("_old"))).alias("delta"),
            F.coalesce(F.sum(F.when(F.col("_parts") == 0, F.col("pr"))), F.lit(0.0)).alias("dangling"),
        ).first()
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"no convergence to {tol} in {max_iter} steps")
    links.unpersist()
    return pr.select("node", F.col("pr").alias("pagerank"))


def numbered_wallets(trades: DataFrame, salt: int = 0) -> tuple[DataFrame, Callable[[str], Column]]:
    """All wallets as (address, node), and the function of an address column
    that gives ``node``: a 64-bit hash, salted anew if two wallets share one."""
    def number(address: str) -> Column:
        return F.when(F.col(address).isNotNull(), F.xxhash64(F.lit(salt), address))

    wallets = stored(trades.select(F.explode(F.array("buyer", "seller")).alias("address")).distinct().withColumn("node", number("address")))
    shared = wallets.groupBy("node").count().where("count > 1")
    return (wallets, number) if shared.isEmpty() else numbered_wallets(trades, salt + 1)


def wallet_trade_pagerank(trades: DataFrame) -> DataFrame:
    """PageRank of every wallet over buyer-to-seller USD edges, with its
    rank by score (descending, ties by address)."""
    wallets, number = numbered_wallets(trades)
    payments = trades.select(number("buyer").alias("buyer"), number("seller").alias("seller"), "amount_usd")
    pr = pagerank(wallets.select("node"), money_flow_edges(payments)).join(wallets, "node").select("address", "pagerank")
    return group_row_number(pr.withColumn("_all", F.lit(0)), ["_all"], [("pagerank", False), "address"], "rank").drop("_all")


def wash_ring_components(pairs: DataFrame) -> DataFrame:
    """Wallets linked by wash pairs across months, grouped into components."""
    # Pairs feed the edges, the nodes and the per-component pair counts:
    # computed once from the trades.
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.select("participant1", "participant2").checkpoint(eager=True)
    edges = pairs.select(F.col("participant1").alias("a"), F.col("participant2").alias("b"))
    alone = edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    # A wallet paired only with itself has no link, but is a component.
    comp = star_components(edges).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    pair_counts = (
        pairs.join(comp.select(F.col("node").alias("participant1"), "component"), "participant1")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return comp.join(sizes, "component").join(pair_counts, "component", "left").select(
        F.col("node").alias("wallet"), "component", F.col("size").cast("bigint"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )

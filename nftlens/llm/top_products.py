"""Exact search for the vectors with the highest inner products.

Vectors are dealt into slices by length and compared in blocks: every slice
meets every block of queries once, so no task holds more than one of each.
Within a slice, buckets of vectors of similar length come longest first. What a
query has found so far gives a bucket the cosine that its vectors must reach:

- above 1, the query skips the bucket;
- if high, only vectors whose coordinate along the query's largest one lies in
  the range that such a cosine allows are multiplied;
- if low, that range would hold nearly all, so only too short vectors are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.functions.workers import ship_by_value
from nftlens.llm.common import stored

#: Components that a slice of vectors and a block of queries hold.
SLICE_SIZE, QUERY_SIZE = 1 << 22, 1 << 20
BUCKET, BLOCK = 4_096, 1_024
#: Cosine from which coordinates are compared before vectors are multiplied.
HIGH_COSINE = 0.8
#: Rounding allowance where a vector is left out unseen.
SLACK = 1e-9
#: Stands for no score; a long holds it and its negative.
NONE = -float(1 << 62)


def scaled(vector: Column, scale: int) -> Column:
    """Each component as floor(scale * x); null if the vector or a component
    is null or not finite, or if products could exceed a long."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < 2.0**31 / F.sqrt(F.greatest(F.size(vector), F.lit(1)))))
    return F.when(fits, whole)


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's ``k`` highest scores stand; of equal ones the leftmost."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        take = scores > least
        ties = scores == least
        many = ties.sum(1) + take.sum(1) > k
        ties[many] &= np.cumsum(ties[many], axis=1) <= (k - take[many].sum(1))[:, None]
        take |= ties
    else:
        take = np.ones(scores.shape, bool)
    return np.nonzero(take & (scores > NONE))


class Found:
    """The best products of a block of queries so far, highest first."""

    def __init__(self, queries: int, k: int, kind: type):
        self.k = k
        self.score = np.full((queries, k), NONE, kind)
        self.id = np.zeros((queries, k), np.int64)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of the queries ``rows`` with the vectors ``ids``, which ascend."""
        at, column = best_columns(scores, self.k)
        fresh_score, fresh_id = np.full((len(rows), self.k), NONE, scores.dtype), np.zeros((len(rows), self.k), np.int64)
        place = np.arange(len(at)) - np.searchsorted(at, at)
        fresh_score[at, place], fresh_id[at, place] = scores[at, column], ids[column]
        score, id_ = np.hstack([self.score[rows], fresh_score]), np.hstack([self.id[rows], fresh_id])
        order = np.lexsort((id_, -score))[:, : self.k]
        self.score[rows], self.id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(id_, order, 1)


def coordinate_range(along: float, cosine: float) -> tuple[float, float]:
    """Which coordinates along an axis a unit vector can have if it has at least
    that cosine with another one, whose own coordinate there is ``along``."""
    between, allowed = math.acos(max(-1.0, min(1.0, along))), math.acos(cosine)
    return math.cos(min(math.pi, between + allowed)) - SLACK, math.cos(max(0.0, between - allowed)) + SLACK


def search(queries: tuple, vectors: tuple, k: int) -> Found:
    """The ``k`` best of ``vectors`` for each of ``queries``; both are (rows, ids, matrix)."""
    q_rows, _, q = queries
    rows, ids, m = vectors
    q_length, length = (np.maximum(np.linalg.norm(x, axis=1), SLACK) for x in (q, m))
    # Doubles hold whole products exactly below 2^53, and multiply much faster.
    kind = float if q_length.max() * length.max() < 1 << 53 else np.int64
    q, m, found = q.astype(kind), m.astype(kind), Found(len(q), k, kind)
    by_length = np.argsort(-length, kind="stable")
    for at in range(0, len(m), BUCKET):
        bucket = by_length[at : at + BUCKET]
        bucket = bucket[np.argsort(ids[bucket], kind="stable")]  # ties go to the smaller id
        b_ids, b_rows, b, b_length = ids[bucket], rows[bucket], m[bucket], length[bucket]
        need = found.score[:, -1] / q_length * (1 - SLACK * np.sign(found.score[:, -1]))
        cosine = need / b_length.max()
        high = (cosine >= HIGH_COSINE) & (cosine <= 1)
        for i in np.flatnonzero(high):
            axis = np.abs(q[i]).argmax()
            low, top = coordinate_range(q[i, axis] / q_length[i], min(1.0, cosine[i]))
            along = b[:, axis] / b_length
            near = np.flatnonzero((along >= low) & (along <= top) & (b_length >= need[i]) & (b_rows != q_rows[i]))
            if len(near):
                found.add(np.array([i]), (b[near] @ q[i])[None], b_ids[near])
        low = np.flatnonzero(cosine < HIGH_COSINE)
        if len(low):
            near = np.flatnonzero(b_length >= need[low].min())
            for part in np.array_split(low, -(-len(low) // BLOCK)):
                scores = q[part] @ b[near].T
                scores[q_rows[part][:, None] == b_rows[near]] = NONE
                better = (scores >= found.score[part, -1, None]).any(axis=1)
                if better.any():
                    found.add(part[better], scores[better], b_ids[near])
    return found


def by_size(table: pa.Table) -> dict[int, tuple]:
    """(rows, ids, matrix) of the vectors of each number of components."""
    column = table.column("v").combine_chunks()
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts, out = np.cumsum(sizes) - sizes, {}
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        out[int(size)] = table.column("row").to_numpy()[at], table.column("id").to_numpy()[at], flat[starts[at, None] + np.arange(size)]
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner
    product for each row that ``is_query`` picks, the row itself left out.

    Components count as floor(scale * x), so scores are whole numbers; ties go
    to the smaller id. Rows take no part if the id is null, if the vector is
    null or has a null or infinite component, or if products could exceed a
    long. Vectors are compared with those of as many components. A repeated row
    is a vector of its own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")) \
        .where(F.col("id").isNotNull() & F.col("v").isNotNull())
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size, asking = rows.agg(F.sum(F.size("v")), F.sum(F.when(F.col("q"), F.size("v")))).first()
    slices, blocks = 1 + (size or 0) // SLICE_SIZE, 1 + (asking or 0) // QUERY_SIZE
    sliced = stored(rows.repartitionByRange(slices, F.size("v"), length.desc(), "id", "row").withColumn("slice", F.spark_partition_id()))
    last = sliced.agg(F.max("slice")).first()[0] or 0
    # Each slice meets each block of queries once.
    asked = sliced.where("q").withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(last)))) \
        .withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    held = sliced.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = asked.select("slice", "block", "row", "id", "v").groupBy("slice", "block").cogroup(
        held.select("slice", "block", "row", "id", "v").groupBy("slice", "block"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        asked, held, out = by_size(left), by_size(right), [np.zeros((4, 0), np.int64)]
        for size in asked.keys() & held.keys():
            found = search(asked[size], held[size], k)
            at, place = np.nonzero(found.score > NONE)
            out.append(np.array([asked[size][0][at], asked[size][1][at], found.id[at, place], found.score[at, place].astype(np.int64)]))
        return pa.table(list(np.hstack(out)), ["query", "query_id", "vec_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.applyInArrow(meet, "query long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


ship_by_value(__name__)

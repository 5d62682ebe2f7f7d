"""Set operations on batches of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from a batch is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)

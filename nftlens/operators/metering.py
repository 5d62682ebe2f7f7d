"""Feed account ledger: eligibility for the next fetch and credit charging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2500  # credits per feed account
RESERVE = 500  # credits an account must still have to be tried


def quota_eligible(ledger: DataFrame, budget: int = BUDGET, reserve: int = RESERVE) -> DataFrame:
    """Accounts with at least ``reserve`` credits left, in the order tried:
    owner descending with NULL owners first, then address ascending.

    The ledger has one row per account (a fixed, small table), so a single
    ordered window over it is fine.
    """
    kept = ledger.where(F.lit(budget) - F.col("usage") >= F.lit(reserve))
    order = Window.orderBy(F.col("owner").desc_nulls_first(), F.col("address").asc())
    return kept.select("address", "owner", "usage", F.row_number().over(order).cast("bigint").alias("position"))


def usage_update(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """New ledger snapshot: usage plus all charges billed to each account.

    Charges to labels absent from the ledger change nothing; accounts keep
    their rows, and a NULL usage stays NULL.
    """
    per_account = charges.groupBy(F.col("account").alias("address")).agg(F.sum("credits").alias("_c"))
    j = ledger.join(per_account, "address", "left")
    return j.select("address", "owner", (F.col("usage") + F.coalesce("_c", F.lit(0))).cast("bigint").alias("usage"))

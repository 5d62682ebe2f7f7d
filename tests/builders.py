"""Small hand-built tables for the tests (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from nftlens.schemas import NFT_TRADES

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def trades(spark, rows):
    """rows: (block_time, contract, token, buyer, seller, usd[, items])."""
    out = []
    for r in rows:
        bt, c, tok, b, s, usd = r[:6]
        items = r[6] if len(r) > 6 else 1
        out.append((ts(bt), items, Decimal(str(usd)), Decimal(str(usd)), str(tok), b, "mkt", "Buy",
                    "Single Item Trade" if items == 1 else "Bundle Trade", s, "ethereum", "ETH", c, "2024-03-01/s0000"))
    return spark.createDataFrame(out, NFT_TRADES)


def blacklist(spark, rows):
    return spark.createDataFrame([(p, dt.date.fromisoformat(d)) for p, d in rows], "participant string, written_date date")

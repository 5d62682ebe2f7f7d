"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlens.session import stored

__all__ = ["WHITE", "packed", "stored", "words"]

#: ASCII white space, as a pattern's character class.
WHITE = r"\x20\x09-\x0D"


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """Each document as one struct ``doc``, with its row number ``row``, so
    that columns added later can't clash with the table's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.monotonically_increasing_id().alias("row"), *more)


def words(text: Column) -> Column:
    """The text's runs of other characters than ASCII white space."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")

"""Table scans with declared schemas.

A table is a Parquet file or directory ``<root>/<name>.parquet``. Reading
with the declared schema (instead of inferring it) keeps types stable and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nftlens import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def table_scan(spark: SparkSession, location: str, schema=None) -> DataFrame:
    """Scan any Parquet location, optionally with an explicit schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(location)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Scan a database table in parallel ranges of a numeric partition column."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})


class Tables:
    """Lazily opened tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Loading and storing the domain tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part
files).  Reads always use the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import path_exists
from hirelens.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's newest version that was written to its end; None for a table without versions."""
    number, newest = 0, None
    while path_exists(spark, f"{path}/version={number}"):
        if path_exists(spark, f"{path}/version={number}/_SUCCESS"):
            newest = f"{path}/version={number}"
        number += 1
    return newest


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, or its newest version, with its declared schema."""
    path = table_path(root, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(newest_version(spark, path) or path)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version of a table below ``path`` and return its rows.  Earlier versions stay."""
    spark, number = df.sparkSession, 0
    while path_exists(spark, f"{path}/version={number}"):
        number += 1
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/version={number}")
    return spark.read.schema(df.schema).parquet(f"{path}/version={number}")  # also if it has no rows


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest version of a table.  One that is partitioned and may have no rows needs a schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(newest_version(spark, path) or path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).jobs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

"""Named warehouse tables stored as Parquet under one folder.

Reads are lazy: Catalyst prunes the columns a job uses and pushes its
filters (dates, keys) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SourceTables:
    """The raw tables of one source folder, by name.

    ``tables.ft_posting_f`` reads ``<folder>/ft_posting_f.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

"""Stored tables in the session catalog, for SQL users.

The jobs store Parquet folders; ``register_table`` exposes one as an
external catalog table (partitions recovered from the folder layout), so
``SELECT ... FROM dm.dm_account_turnover_f`` works in any session.
``create_like`` makes an empty table with another's schema, and
``insert_columns`` inserts a query into some columns of a table, leaving
the others NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_cols: tuple[str, ...] = ()) -> None:
    """Expose the Parquet folder ``path`` as the external table ``name``."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({cols}) USING parquet {parts} "
              f"LOCATION '{path}'")
    if partition_cols:
        spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")


def create_like(spark: SparkSession, source: str, target: str, path: str | None = None) -> None:
    """An empty table ``target`` with the schema of ``source``."""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(target)} LIKE {_quote(source)} "
              f"USING parquet{location}")


def insert_columns(spark: SparkSession, target: str, df: DataFrame, columns: list[str]) -> None:
    """Append ``df`` into ``columns`` of ``target``; other columns get NULL."""
    view = "_insert_" + target.replace(".", "_")
    df.select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {_quote(target)} ({cols}) SELECT {cols} FROM `{view}`")
    spark.catalog.dropTempView(view)

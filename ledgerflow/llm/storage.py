"""Intermediate tables in the shared folder, from which lost work is read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.session import fresh_folder


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new shared folder and return them as read back."""
    path = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

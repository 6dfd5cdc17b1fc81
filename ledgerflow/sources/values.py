"""Small driver-built tables as literal rows.

Log entries, job summaries and empty frames with a given schema are built
from Spark literals on a one-partition range: the rows are part of the
plan, so no task has to start a Python worker to decode them.  Timestamps
without a zone and dates are passed as ISO text and cast, so the session
time zone cannot shift them.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(value, (dt.date, decimal.Decimal)):
        return F.lit(str(value)).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """``rows`` (tuples in ``schema`` order) as a one-partition DataFrame."""
    base = spark.range(0, 1, 1, 1)
    if not rows:
        return base.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).where(
            F.lit(False))
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema)])
               for row in rows]
    return base.select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return literal_rows(spark, [], schema)

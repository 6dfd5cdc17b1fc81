"""Append-only audit logs stored as Parquet.

A log is never rewritten: every entry is one append.  Record numbers are
assigned on write, above the largest number already stored, so entries of
later writes sort after earlier ones.  Log rows describe jobs (a few per
run), so they are built on the driver.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.values import literal_rows

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("message_type", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("application_id", T.StringType()),
])

# Message levels of the message log.
NOTICE, WARNING, ERROR, DEBUG = 1, 2, 3, 4


def now() -> dt.datetime:
    """Wall-clock time without time zone, as the logs store it."""
    return dt.datetime.now()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished write; works on any file system that Spark reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and len(files.listStatus(folder)) > 0


def next_record_id(spark: SparkSession, path: str, id_col: str = "record_id") -> int:
    """One more than the largest record number stored at ``path`` (1 if none)."""
    if not path_exists(spark, path):
        return 1
    top = spark.read.parquet(path).agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def append_numbered(df: DataFrame, path: str, id_col: str = "record_id") -> None:
    """Append ``df`` to the log at ``path`` with fresh, increasing record numbers.

    Numbers are unique and above every stored one; they are computed per
    partition, so a large append is not funnelled through one task.
    """
    base = next_record_id(df.sparkSession, path, id_col)
    numbered = df.withColumn(id_col, F.monotonically_increasing_id() + F.lit(base))
    cols = [id_col] + [c for c in df.columns if c != id_col]
    numbered.select(*cols).write.mode("append").parquet(path)


def append_rows(spark: SparkSession, path: str, rows: list[tuple],
                schema: T.StructType) -> None:
    """Append a few driver-built rows to the log at ``path``."""
    literal_rows(spark, rows, schema).write.mode("append").parquet(path)


def session_user(spark: SparkSession) -> str:
    return spark.sparkContext.sparkUser()


def clock_record_id() -> int:
    """A record number from the clock (microseconds since the epoch): unique
    and increasing for the single-row appends of one writer, with no read
    of the log."""
    return time.time_ns() // 1000


def log_message(spark: SparkSession, path: str, source: str, message: str,
                message_type: int = NOTICE) -> None:
    """Append one message, keeping the caller's level."""
    df = literal_rows(
        spark, [(clock_record_id(), now(), source, message_type, message, session_user(spark),
                 spark.sparkContext.applicationId)], MESSAGE_LOG_SCHEMA)
    df.write.mode("append").parquet(path)

"""Numbered delta directories.

A delta root holds folders named by number (``995``, ``996``, ... ``1000``),
each with CSV files of changed rows.  One lazy read covers every folder; the
folder number is taken from each row's file path, so no folder listing runs
on the driver and new folders are picked up by the same glob.  Spark's CSV
reader accepts files ending lines with CR, LF or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELTA_GLOB = "[0-9]*/*.csv"


def _tag(raw: DataFrame, columns: list[str]) -> DataFrame:
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"/([0-9]+)/[^/]*$", 1).try_cast("long").alias("delta_id"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        *[F.col(c) for c in columns])


def read_delta_dirs(spark: SparkSession, root: str, sep: str = ";",
                    encoding: str = "UTF-8") -> DataFrame:
    """Every row of every ``<root>/<number>/*.csv`` with ``delta_id`` and ``file_name``.

    Columns are the header names lower-cased, all as text; empty fields are
    NULL.  ``delta_id`` is the folder number as a long, so 1000 sorts after
    999.
    """
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("encoding", encoding).option("inferSchema", False)
           .csv(f"{root.rstrip('/')}/{DELTA_GLOB}"))
    tagged = _tag(raw, raw.columns)
    return tagged.toDF(*[c.lower() for c in tagged.columns])


def read_delta_stream(spark: SparkSession, root: str, columns: list[str], sep: str = ";",
                      encoding: str = "UTF-8") -> DataFrame:
    """A stream of the rows of delta folders as they appear under ``root``.

    Streams need a schema up front: ``columns`` names the file's columns in
    order (the header row is skipped), all read as text.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (spark.readStream.schema(schema).option("header", True).option("enforceSchema", True)
           .option("sep", sep).option("encoding", encoding)
           .csv(f"{root.rstrip('/')}/{DELTA_GLOB}"))
    return _tag(raw, columns)


def list_delta_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``delta_id`` and ``file_name`` of every delta file; the files are not opened."""
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{DELTA_GLOB}").select("path")
    return files.select("path", F.regexp_extract("path", r"/([0-9]+)/[^/]*$", 1).cast("long").alias("delta_id"),
                        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))


def read_delta_files(spark: SparkSession, paths: list[str], columns: list[str], sep: str = ";",
                     encoding: str = "UTF-8") -> DataFrame:
    """The rows of some delta files, whatever their line ends; ``columns`` names the fields in order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _tag(spark.read.schema(schema).option("header", True).option("enforceSchema", True)
                .option("sep", sep).option("encoding", encoding).csv(paths), columns)
